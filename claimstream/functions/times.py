"""Parsing of the landing zone's text dates and timestamps.

Timestamps land as ``YYYY-MM-DD HH:MM:SS`` with an optional fraction of one to
nine digits and no zone; dates as ``YYYY-MM-DD``.  Parsing is strict: blanks,
a ``T`` separator, other layouts or impossible calendar values give null.
Fractions beyond microseconds are dropped, which is Spark's timestamp
precision.  Text is read in the session time zone, which
:func:`claimstream.session.use_utc` pins to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]"
DATE_PATTERN = "yyyy-MM-dd"
# Exact layouts accepted as landing time text.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$"
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: str | Column) -> Column:
    """Strictly parse landing timestamp text; null when it does not parse."""
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_TEXT), F.try_to_timestamp(c, F.lit(TIMESTAMP_PATTERN)))


def parse_date(c: str | Column) -> Column:
    """Strictly parse landing date text; null when it does not parse."""
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT), F.to_date(F.try_to_timestamp(c, F.lit(DATE_PATTERN))))


def unparsable_timestamp(c: str | Column) -> Column:
    """True for non-null text that is not a valid landing timestamp."""
    c = _col(c)
    return c.isNotNull() & parse_timestamp(c).isNull()


def unparsable_date(c: str | Column) -> Column:
    """True for non-null text that is not a valid landing date."""
    c = _col(c)
    return c.isNotNull() & parse_date(c).isNull()


def epoch_seconds(c: str | Column) -> Column:
    """Whole seconds since the epoch, rounding down (fractions dropped)."""
    return F.floor(F.unix_micros(_col(c)) / F.lit(1_000_000)).cast("bigint")
