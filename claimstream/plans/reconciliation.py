"""Proof that a first load continued by streams loses nothing."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstream.catalog import TABLES, table as lookup
from claimstream.operators import cdc
from claimstream.operators.validation import reconcile
from claimstream.plans import bronze, silver
from claimstream.plans.incremental import commit_day
from claimstream.session import new_work_dir, use_utc
from claimstream.streaming.ingest import ingest_changes
from claimstream.streaming.propagate import propagate_changes

#: When the streams take over from the first load, and when they are stopped and started again.
CUTOVER, RESTART = "2026-11-15 00:00:00", "2026-12-08 00:00:00"
#: Tables that are loaded at the same time.
TOGETHER = 4


def continue_by_streams(spark: SparkSession, landing_dir: str, name: str, work: str, cutover: str = CUTOVER,
                        restart: str = RESTART) -> DataFrame:
    """A silver table after a first load of what was committed before ``cutover`` and streams over the rest.

    The later changes land in two parts, before and from ``restart`` on.  The streams drain one part, stop, and go on
    from their checkpoints when the other has landed.
    """
    landed, bronze_path, silver_path = (f"{work}/{kind}_{name}" for kind in ("landing", "bronze", "silver"))
    start, middle = (F.lit(x).cast("timestamp") for x in (cutover, restart))
    log = bronze.landing_log(spark, landing_dir, name)
    loaded = bronze.write_full_load(spark, landing_dir, name, bronze_path, before=cutover).latest()
    silver.write_full_load(spark, bronze_path, name, silver_path)
    for part in (log.where(cdc.committed(start, middle)), log.where(cdc.committed(F.greatest(start, middle)))):
        part.write.mode("append").parquet(landed)
        ingest_changes(spark, landed, name, bronze_path, f"{work}/_checkpoint_bronze_{name}",
                       commit=commit_day()).awaitTermination()
        propagate_changes(spark, bronze_path, name, silver_path, f"{work}/_checkpoint_silver_{name}",
                          after=loaded).awaitTermination()
    return silver.silver_table(spark, silver_path, lookup(name)).read()


def load_reconciliation(spark: SparkSession, landing_dir: str, cutover: str = CUTOVER,
                        restart: str = RESTART) -> DataFrame:
    """For each silver table, how its state after a handover to streams differs from a rebuild of the whole log."""
    use_utc(spark)
    work = new_work_dir(spark, "reconciliation")
    with ThreadPoolExecutor(TOGETHER) as pool:
        continued = list(pool.map(lambda name: continue_by_streams(spark, landing_dir, name, work, cutover, restart),
                                  TABLES))
    return reduce(DataFrame.unionByName, [
        reconcile(state, silver.full_load(spark, landing_dir, name), t.silver_key)
        .select(F.lit(name).alias("table_name"), "*") for (name, t), state in zip(TABLES.items(), continued)])
