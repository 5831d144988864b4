"""The catastrophe stream over a whole change log, one commit day at a time.

What counts as late depends on what earlier batches held, so the detector gets each
commit day's new claims as one batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstream.catalog import CLAIMS, POLICIES
from claimstream.operators import cdc
from claimstream.plans import bronze, incremental, silver
from claimstream.plans.silver import silver_table
from claimstream.session import new_work_dir, use_utc
from claimstream.sources import store
from claimstream.streaming import alerts

#: Parts of the window state; a day's windows are few.
STATE_PARTITIONS = 4


def detect_by_day(spark: SparkSession, inserts: DataFrame, policies: Callable[[], DataFrame], work: str) -> str:
    """Run the detector over newly inserted silver claims, day by day; returns the folder of the alert log.

    ``inserts`` has the claims with their ``day``, a number.  ``policies`` is called on every day for the
    policies as they are then.
    """
    days, covered, log = (f"{work}/{name}" for name in ("inserts", "covered", "alert_log"))
    inserts.write.partitionBy("day").parquet(days)
    numbers = sorted(row.day for row in spark.read.parquet(days).select("day").distinct().collect())
    alerts.append_covered(inserts.limit(0).drop("day"), policies(), covered, 0)
    query = alerts.stream_alerts(spark, covered, log, f"{work}/_checkpoint_alerts", trigger="0 seconds",
                                 state_partitions=STATE_PARTITIONS)
    try:
        for number, day in enumerate(numbers, 1):
            alerts.append_covered(spark.read.schema(inserts.drop("day").schema).parquet(f"{days}/day={day}"),
                                  policies(), covered, number)
            query.processAllAvailable()
    finally:
        query.stop()
    return log


def run(spark: SparkSession, landing_dir: str) -> str:
    """Run the whole chain over what the landing folder holds now; returns the folder of the alert log."""
    use_utc(spark)
    work = new_work_dir(spark, "catastrophe-stream")
    _, silver_path = incremental.run_silver_stream(spark, landing_dir, "claims", work)
    bronze.write_full_load(spark, landing_dir, "policies", f"{work}/bronze_policies")
    silver.write_full_load(spark, f"{work}/bronze_policies", "policies", f"{work}/silver_policies")
    feed = silver_table(spark, silver_path, CLAIMS).read_changes().where(F.col(cdc.CHANGE_TYPE) == cdc.INSERT)
    inserts = feed.withColumn("day", F.col(cdc.COMMIT_VERSION)).drop(cdc.CHANGE_TYPE, cdc.COMMIT_VERSION, store.BATCH)
    return detect_by_day(spark, inserts, lambda: silver_table(spark, f"{work}/silver_policies", POLICIES).read(), work)


def catastrophe_alert_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The current alerts after all days."""
    return alerts.read_current_alerts(spark, run(spark, landing_dir))


def catastrophe_alert_log(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every flagged window version the detector logged."""
    return alerts.read_alert_log(spark, run(spark, landing_dir))
