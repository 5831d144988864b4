"""Bronze layer: current-state tables folded from the landing change logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstream.catalog import Table, table as lookup
from claimstream.operators import cdc
from claimstream.session import new_work_dir, use_utc
from claimstream.sources.landing import landing_path, read_landing
from claimstream.sources.store import VersionedTable


def landing_log(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """Every change record of one landing table, under its declared schema."""
    use_utc(spark)
    t = lookup(name)
    return read_landing(spark, landing_path(landing_dir, t), t)


def full_load(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """First load of a bronze table: the current row of every live key.

    The newest record of each key (latest commit instant, ties by log
    position, replays once) is kept unless it is a delete, as landed and
    without ``current_ts`` and ``pos``.
    """
    t = lookup(name)
    return cdc.landing_snapshot(landing_log(spark, landing_dir, name), t)


def latest_events(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """The newest change record of every key, deletes included, all columns as landed."""
    t = lookup(name)
    return cdc.latest_per_key(landing_log(spark, landing_dir, name), [t.key], cdc.landing_order())


def as_of(spark: SparkSession, landing_dir: str, name: str, at: str) -> DataFrame:
    """The bronze table as it stood at instant ``at``, rebuilt from the change log."""
    t = lookup(name)
    return cdc.state_as_of(landing_log(spark, landing_dir, name), [t.key], at).select(*t.image_columns)


HISTORY_AT = "2026-11-15 00:00:00"


def latest_claim_events(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The newest change record of every claim, deletes included: where each merge starts."""
    return latest_events(spark, landing_dir, "claims")


def claims_as_of(spark: SparkSession, landing_dir: str, at: str = HISTORY_AT) -> DataFrame:
    """The bronze claims table as it stood at instant ``at``."""
    return as_of(spark, landing_dir, "claims", at)


def bronze_table(spark: SparkSession, path: str, t: Table) -> VersionedTable:
    return VersionedTable(spark, path, t.image_schema())


def write_full_load(spark: SparkSession, landing_dir: str, name: str, target: str,
                    before: str | None = None) -> VersionedTable:
    """Create the bronze table by a first load only if it is missing.

    The rows are also written as ``insert`` changes of version 0, so readers of
    the change feed start from the initial rows.  With ``before``, only records
    committed before that instant are loaded.
    """
    t = lookup(name)
    out = bronze_table(spark, target, t)
    if not out.exists():
        if not out.has_changes(0):
            log = landing_log(spark, landing_dir, name)
            if before is not None:
                log = log.where(cdc.committed(before=F.lit(before).cast("timestamp")))
            out.write_changes(cdc.as_insert_feed(cdc.landing_snapshot(log, t), 0), 0)
        out.write(spark.read.parquet(out.changes_path(0)).select(*t.image_columns), 0)
    return out


def first_load(spark: SparkSession, landing_dir: str, name: str, target: str | None = None) -> DataFrame:
    """The bronze table at ``target`` (by default a new one), written by a first load if it is missing."""
    return write_full_load(spark, landing_dir, name, target or f"{new_work_dir(spark, 'bronze')}/{name}").read()


# One first-load job per landing table.


def full_load_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Bronze customers: the current row of every live key of cdc_customers."""
    return first_load(spark, landing_dir, "customers")


def full_load_policies(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Bronze policies: the current row of every live key of cdc_policies."""
    return first_load(spark, landing_dir, "policies")


def full_load_vehicles(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Bronze vehicles: the current row of every live key of cdc_vehicles."""
    return first_load(spark, landing_dir, "vehicles")


def full_load_claims(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Bronze claims: the current row of every live key of cdc_claims."""
    return first_load(spark, landing_dir, "claims")


def full_load_claim_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Bronze claim_history: the current row of every live key of cdc_claim_history."""
    return first_load(spark, landing_dir, "claim_history")


def full_load_inspections(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Bronze inspections: the current row of every live key of cdc_inspections."""
    return first_load(spark, landing_dir, "inspections")


def full_load_payments(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Bronze payments: the current row of every live key of cdc_payments."""
    return first_load(spark, landing_dir, "payments")


def full_load_fraud_signals(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Bronze fraud_signals: the current row of every live key of cdc_fraud_signals."""
    return first_load(spark, landing_dir, "fraud_signals")
