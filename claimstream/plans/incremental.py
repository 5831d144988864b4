"""Incremental loads run to completion: drain the landing folder through the
bronze stream and the bronze change feed through the silver stream.

Commits are numbered by commit day (days since ``FIRST_DAY``, UTC), so each
day's records are applied as one commit in day order whether a micro-batch
carries one day or many.  Each run uses a fresh folder below the session's
shared checkpoint folder for its tables and checkpoints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstream.catalog import OP_TS, table as lookup
from claimstream.functions.times import parse_timestamp
from claimstream.operators import cdc
from claimstream.plans.bronze import bronze_table
from claimstream.plans.silver import silver_table
from claimstream.session import new_work_dir, use_utc
from claimstream.sources.landing import landing_path
from claimstream.sources.store import BATCH
from claimstream.streaming.ingest import ingest_changes
from claimstream.streaming.propagate import propagate_changes

FIRST_DAY = "2026-08-31"


def commit_day(first_day: str = FIRST_DAY) -> Column:
    """Days from ``first_day`` to the record's commit date (UTC)."""
    return F.datediff(F.to_date(parse_timestamp(OP_TS)), F.lit(first_day).cast("date")).cast("bigint")


def run_bronze_stream(spark: SparkSession, landing_dir: str, name: str, work: str | None = None,
                      max_files_per_trigger: int | None = None) -> str:
    """Drain one landing table through the incremental bronze load; returns the table folder."""
    use_utc(spark)
    work = work or new_work_dir(spark, f"bronze-{name}")
    target = f"{work}/bronze_{name}"
    query = ingest_changes(spark, landing_path(landing_dir, lookup(name)), name, target, f"{work}/_checkpoint_bronze_{name}",
                           commit=commit_day(), max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    return target


def run_silver_stream(spark: SparkSession, landing_dir: str, name: str, work: str | None = None) -> tuple[str, str]:
    """Drain a table through the bronze and then the silver stream; returns both folders."""
    work = work or new_work_dir(spark, f"silver-{name}")
    bronze_path = run_bronze_stream(spark, landing_dir, name, work)
    target = f"{work}/silver_{name}"
    query = propagate_changes(spark, bronze_path, name, target, f"{work}/_checkpoint_silver_{name}")
    query.awaitTermination()
    return bronze_path, target


def bronze_stream(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """The bronze table after the incremental load of every daily commit."""
    return bronze_table(spark, run_bronze_stream(spark, landing_dir, name), lookup(name)).read()


def silver_stream(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """The silver table kept current from the bronze change feed."""
    _, target = run_silver_stream(spark, landing_dir, name)
    return silver_table(spark, target, lookup(name)).read()


def change_feed(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """Every row change the incremental bronze load caused, with its commit day."""
    t = lookup(name)
    return bronze_table(spark, run_bronze_stream(spark, landing_dir, name), t).read_changes().drop(BATCH)


def net_changes(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """The last post-change image or delete of every key that changed."""
    return cdc.net_changes(change_feed(spark, landing_dir, name), [lookup(name).key])


# One incremental job per table, for each layer.

def bronze_stream_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    return bronze_stream(spark, landing_dir, "customers")


def bronze_stream_policies(spark: SparkSession, landing_dir: str) -> DataFrame:
    return bronze_stream(spark, landing_dir, "policies")


def bronze_stream_vehicles(spark: SparkSession, landing_dir: str) -> DataFrame:
    return bronze_stream(spark, landing_dir, "vehicles")


def bronze_stream_claims(spark: SparkSession, landing_dir: str) -> DataFrame:
    return bronze_stream(spark, landing_dir, "claims")


def bronze_stream_claim_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    return bronze_stream(spark, landing_dir, "claim_history")


def bronze_stream_inspections(spark: SparkSession, landing_dir: str) -> DataFrame:
    return bronze_stream(spark, landing_dir, "inspections")


def bronze_stream_payments(spark: SparkSession, landing_dir: str) -> DataFrame:
    return bronze_stream(spark, landing_dir, "payments")


def bronze_stream_fraud_signals(spark: SparkSession, landing_dir: str) -> DataFrame:
    return bronze_stream(spark, landing_dir, "fraud_signals")


def silver_stream_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    return silver_stream(spark, landing_dir, "customers")


def silver_stream_policies(spark: SparkSession, landing_dir: str) -> DataFrame:
    return silver_stream(spark, landing_dir, "policies")


def silver_stream_vehicles(spark: SparkSession, landing_dir: str) -> DataFrame:
    return silver_stream(spark, landing_dir, "vehicles")


def silver_stream_claims(spark: SparkSession, landing_dir: str) -> DataFrame:
    return silver_stream(spark, landing_dir, "claims")


def silver_stream_claim_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    return silver_stream(spark, landing_dir, "claim_history")


def silver_stream_inspections(spark: SparkSession, landing_dir: str) -> DataFrame:
    return silver_stream(spark, landing_dir, "inspections")


def silver_stream_payments(spark: SparkSession, landing_dir: str) -> DataFrame:
    return silver_stream(spark, landing_dir, "payments")


def silver_stream_fraud_signals(spark: SparkSession, landing_dir: str) -> DataFrame:
    return silver_stream(spark, landing_dir, "fraud_signals")


def claims_change_feed(spark: SparkSession, landing_dir: str) -> DataFrame:
    return change_feed(spark, landing_dir, "claims")


def claims_net_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    return net_changes(spark, landing_dir, "claims")
