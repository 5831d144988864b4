"""Silver cleaning: rename, type and default the columns of a bronze table.

One operator, :func:`standardize`, reads the column kinds declared in
:mod:`claimstream.catalog`:

* the key gets its business name (``id`` -> ``claim_id``);
* counts and ids become ``bigint`` (cast toward zero), null -> -1;
* measures stay ``double``, null -> 0.0;
* text is upper-cased (white space kept), null -> ``NÃO INFORMADO``;
* dates and timestamps are parsed strictly; null or unparsable text becomes
  1900-01-01 (00:00:00);
* the change-capture columns are dropped and no row is removed.

Vehicles are only renamed and typed: nulls stay null and text stays as landed.

Cleaning is row by row, so the same function cleans a whole table and the
changed rows of a micro-batch (extra columns such as the change type are
passed through with ``keep``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimstream import catalog
from claimstream.catalog import CAPTURED_AT, DATE, INT, NUM, TEXT, TS, Table
from claimstream.functions.times import parse_date, parse_timestamp


def _clean_column(name: str, kind: str, standard: bool) -> Column:
    c = F.col(name)
    if kind == INT:
        typed = c.try_cast("bigint")
        return F.coalesce(typed, F.lit(catalog.MISSING_INT).cast("bigint")) if standard else typed
    if kind == NUM:
        typed = c.cast("double")
        return F.coalesce(typed, F.lit(catalog.MISSING_NUM)) if standard else typed
    if kind == TEXT:
        return F.coalesce(F.upper(c), F.lit(catalog.MISSING_TEXT)) if standard else c
    if kind == DATE:
        parsed = parse_date(c)
        return F.coalesce(parsed, F.lit(catalog.MISSING_DATE).cast("date")) if standard else parsed
    if kind == TS:
        parsed = parse_timestamp(c)
        return F.coalesce(parsed, F.lit(catalog.MISSING_TS).cast("timestamp")) if standard else parsed
    raise ValueError(f"unknown column kind {kind!r}")


def silver_columns(table: Table) -> list[str]:
    """Column names of the cleaned table, in order."""
    return [table.silver_key] + [c.silver_name for c in table.columns] + [CAPTURED_AT]


def standardize(df: DataFrame, table: Table, keep: Sequence[str] = ()) -> DataFrame:
    """Clean bronze rows of ``table`` into silver rows; ``keep`` columns pass through."""
    standard = table.cleaning == "standard"
    projection = [F.col(table.key).cast("bigint").alias(table.silver_key)]
    projection += [_clean_column(c.name, c.kind, standard).alias(c.silver_name) for c in table.columns]
    projection.append(_clean_column(CAPTURED_AT, TS, standard).alias(CAPTURED_AT))
    projection += [F.col(k) for k in keep]
    return df.select(*projection)


def clean_customers(df: DataFrame) -> DataFrame:
    return standardize(df, catalog.CUSTOMERS)


def clean_policies(df: DataFrame) -> DataFrame:
    return standardize(df, catalog.POLICIES)


def clean_vehicles(df: DataFrame) -> DataFrame:
    return standardize(df, catalog.VEHICLES)


def clean_claims(df: DataFrame) -> DataFrame:
    return standardize(df, catalog.CLAIMS)


def clean_claim_history(df: DataFrame) -> DataFrame:
    return standardize(df, catalog.CLAIM_HISTORY)


def clean_inspections(df: DataFrame) -> DataFrame:
    return standardize(df, catalog.INSPECTIONS)


def clean_payments(df: DataFrame) -> DataFrame:
    return standardize(df, catalog.PAYMENTS)


def clean_fraud_signals(df: DataFrame) -> DataFrame:
    return standardize(df, catalog.FRAUD_SIGNALS)
