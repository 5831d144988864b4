"""Silver layer: the bronze tables renamed, typed and cleaned."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimstream.catalog import CAPTURED_AT, OP_TS, OP_TYPE, POS, Table, table as lookup
from claimstream.functions.times import parse_timestamp
from claimstream.operators import cdc
from claimstream.operators.cleaning import standardize
from claimstream.plans import bronze
from claimstream.session import new_work_dir
from claimstream.sources.store import VersionedTable


def _needed(log: DataFrame, t: Table, columns: Sequence[str]) -> DataFrame:
    """The log with only what the silver ``columns``, the key and the order of records need."""
    landed = {c.silver_name: c.name for c in t.columns} | {t.silver_key: t.key, CAPTURED_AT: CAPTURED_AT}
    return log.select(*dict.fromkeys([t.key, OP_TYPE, OP_TS, POS, *(landed[c] for c in columns)]))


def _cleaned(rows: DataFrame, t: Table, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Silver ``columns`` of bronze rows that may lack the others."""
    absent = {f.name: F.lit(None).cast(f.dataType) for f in t.image_schema() if f.name not in rows.columns}
    return standardize(rows.withColumns(absent) if absent else rows, t, keep).select(*keep, *columns)


def _fold(log: DataFrame, t: Table, columns: Sequence[str] | None = None) -> DataFrame:
    """Silver rows folded from a change log.  With ``columns`` (silver names) only these, the key and
    what orders the records are read, sorted and shuffled."""
    if columns is None:
        return standardize(cdc.landing_snapshot(log, t), t)
    return _cleaned(cdc.cdc_snapshot(_needed(log, t, columns), [t.key]), t, columns)


def full_load(spark: SparkSession, landing_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Silver table built from the landing table's change log; name the ``columns`` where not all are needed."""
    return _fold(bronze.landing_log(spark, landing_dir, name), lookup(name), columns)


def valued_load(spark: SparkSession, landing_dir: str, name: str, instants: Sequence[str],
                columns: Sequence[str]) -> DataFrame:
    """Silver rows as they stood just before each of ``instants``, with the instant as ``valued_at``."""
    t = lookup(name)
    log = _needed(bronze.landing_log(spark, landing_dir, name), t, columns)
    return _cleaned(cdc.states_before(log, [t.key], instants), t, columns, ["valued_at"])


def recent_load(spark: SparkSession, landing_dir: str, name: str, as_of: str, lookback: str,
                columns: Sequence[str] | None = None) -> DataFrame:
    """Silver rows of the keys that can be captured within ``lookback`` (such as ``30 minutes``) of ``as_of``.

    A key's current row has a capture time in the look-back only if one
    of its records does, so only those keys are folded; the caller still
    filters the current rows on the exact capture time.  The keys come from a
    text comparison that reaches the Parquet scan (landing timestamps sort as
    text in time order) and the exact parsed comparison; they are a small set
    for a short look-back, which Spark broadcasts when its measured size
    allows.
    """
    t = lookup(name)
    log = bronze.landing_log(spark, landing_dir, name)
    since = F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {lookback}")
    recent_keys = (log.where((F.col(CAPTURED_AT) >= cdc.landing_second(since))
                             & (parse_timestamp(CAPTURED_AT) >= since))
                   .select(t.key))
    return _fold(log.join(recent_keys, t.key, "left_semi"), t, columns)


def keyed_load(spark: SparkSession, landing_dir: str, name: str, keys: DataFrame) -> DataFrame:
    """Silver rows of the keys listed in ``keys`` (a column named like the
    silver key).  All records of those keys are folded, so their rows equal
    the full build's; the key set is meant to be small and is broadcast when
    its measured size allows."""
    t = lookup(name)
    log = bronze.landing_log(spark, landing_dir, name)
    wanted = keys.select(F.col(t.silver_key).alias(t.key))
    return standardize(cdc.landing_snapshot(log.join(wanted, t.key, "left_semi"), t), t)


def silver_schema(spark: SparkSession, t: Table) -> T.StructType:
    empty = spark.createDataFrame([], t.image_schema())
    return standardize(empty, t).schema


def silver_table(spark: SparkSession, path: str, t: Table) -> VersionedTable:
    return VersionedTable(spark, path, silver_schema(spark, t))


def write_full_load(spark: SparkSession, bronze_path: str, name: str, target: str) -> VersionedTable:
    """Create the silver table from the newest bronze version only if it is missing.

    The rows are also written as ``insert`` changes of version 0, so readers of
    the silver change feed start from them.  A stream over the bronze feed may
    follow: what it replays leads to the same rows.
    """
    t = lookup(name)
    out = silver_table(spark, target, t)
    if not out.exists():
        source = bronze.bronze_table(spark, bronze_path, t)
        version = source.latest()
        if version is None:
            raise FileNotFoundError(f"bronze table {bronze_path} has no version")
        if not out.has_changes(0):
            out.write_changes(cdc.as_insert_feed(standardize(source.read(version), t), 0), 0)
        out.write(spark.read.parquet(out.changes_path(0)).select(*out.schema.names), 0)
    return out


def silver_tables(spark: SparkSession, landing_dir: str, names=None) -> dict[str, DataFrame]:
    """Silver DataFrames of several tables, keyed by short name."""
    from claimstream.catalog import TABLES
    names = list(TABLES) if names is None else names
    return {n: full_load(spark, landing_dir, n) for n in names}


def first_load(spark: SparkSession, landing_dir: str, name: str, target: str | None = None) -> DataFrame:
    """The silver table at ``target`` (by default a new one), written from a bronze first load if it is missing."""
    work = new_work_dir(spark, "silver")
    target = target or f"{work}/silver_{name}"
    if not silver_table(spark, target, lookup(name)).exists():
        bronze.write_full_load(spark, landing_dir, name, f"{work}/bronze_{name}")
    return write_full_load(spark, f"{work}/bronze_{name}", name, target).read()


# One cleaning job per table.


def full_load_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Silver customers: bronze customers renamed, typed and cleaned."""
    return first_load(spark, landing_dir, "customers")


def full_load_policies(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Silver policies: bronze policies renamed, typed and cleaned."""
    return first_load(spark, landing_dir, "policies")


def full_load_vehicles(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Silver vehicles: bronze vehicles renamed, typed and cleaned."""
    return first_load(spark, landing_dir, "vehicles")


def full_load_claims(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Silver claims: bronze claims renamed, typed and cleaned."""
    return first_load(spark, landing_dir, "claims")


def full_load_claim_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Silver claim_history: bronze claim_history renamed, typed and cleaned."""
    return first_load(spark, landing_dir, "claim_history")


def full_load_inspections(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Silver inspections: bronze inspections renamed, typed and cleaned."""
    return first_load(spark, landing_dir, "inspections")


def full_load_payments(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Silver payments: bronze payments renamed, typed and cleaned."""
    return first_load(spark, landing_dir, "payments")


def full_load_fraud_signals(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Silver fraud_signals: bronze fraud_signals renamed, typed and cleaned."""
    return first_load(spark, landing_dir, "fraud_signals")
