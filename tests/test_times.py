"""Strict parsing of landing time text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from claimstream.catalog import CLAIMS
from claimstream.functions.times import parse_date, parse_timestamp, unparsable_date, unparsable_timestamp
from claimstream.sources.landing import schema_from_json

# Deliberately malformed time text, made up for the test.
TIMESTAMPS = [
    ("2026-08-31 22:00:00", dt.datetime(2026, 8, 31, 22)),
    ("2026-08-31 22:00:00.1", dt.datetime(2026, 8, 31, 22, 0, 0, 100000)),
    ("2026-08-31 22:00:00.123", dt.datetime(2026, 8, 31, 22, 0, 0, 123000)),
    ("2026-08-31 22:00:03.162651999", dt.datetime(2026, 8, 31, 22, 0, 3, 162651)),
    ("2026-08-31 22:00:00.1234567891", None),
    ("2026-08-31 22:00:00.", None),
    ("0000-00-00 00:00:00", None),
    ("2026-02-30 10:00:00", None),
    ("31/12/2026 14:05", None),
    ("", None),
    (" 2026-08-31 22:00:00", None),
    ("2026-08-31 22:00:00 ", None),
    ("2026-08-31T22:00:00", None),
    ("2026-08-31", None),
]
DATES = [("2026-02-28", dt.date(2026, 2, 28)), ("2024-02-29", dt.date(2024, 2, 29)), ("2026-02-29", None),
         ("0000-00-00", None), ("2026-1-1", None), (" 2026-01-01", None), ("2026-01-01 00:00:00", None)]


def test_timestamps_parse_strictly(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIMESTAMPS] + [(None,)], "s string")
    got = {r.s: (r.t, r.bad) for r in df.select("s", parse_timestamp("s").alias("t"),
                                                unparsable_timestamp("s").alias("bad")).collect()}
    for text, expected in TIMESTAMPS:
        assert got[text] == (expected, expected is None), text
    assert got[None] == (None, False)


def test_dates_parse_strictly(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATES], "s string")
    got = {r.s: (r.d, r.bad) for r in df.select("s", parse_date("s").alias("d"),
                                                unparsable_date(F.col("s")).alias("bad")).collect()}
    for text, expected in DATES:
        assert got[text] == (expected, expected is None), text


def test_schema_round_trips_through_json():
    schema = CLAIMS.landing_schema()
    assert schema_from_json(schema.json()) == schema
