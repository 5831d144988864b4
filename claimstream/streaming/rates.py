"""Running report of the capture: how many changes arrive, and how late, while change files keep landing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimstream.catalog import CURRENT_TS, OP_TS, TABLES
from claimstream.functions.times import parse_timestamp
from claimstream.session import new_work_dir, use_utc
from claimstream.sources import store
from claimstream.sources.landing import landing_path, stream_landing
from claimstream.streaming.common import with_trigger
from claimstream.streaming.snapshot import publish_snapshot

INTERVAL = "10 minutes"


def captured(log: DataFrame) -> DataFrame:
    """When each record was captured, and how many microseconds after its commit."""
    at = parse_timestamp(CURRENT_TS)
    return log.select(at.alias("at"), (F.unix_micros(at) - F.unix_micros(parse_timestamp(OP_TS))).alias("delay"))


def per_interval(records: DataFrame, interval: str = INTERVAL) -> DataFrame:
    """Records and greatest delay of each interval that holds a record."""
    return (records.groupBy(F.window("at", interval)["start"].alias("interval_start"))
            .agg(F.count(F.lit(1)).alias("operations"), F.max("delay").alias("delay")))


def rate_report(counted: DataFrame, interval: str = INTERVAL) -> DataFrame:
    """Every interval from the first to the last, with running totals.

    ``counted`` has one row for each interval, so the window that adds them up sorts as
    many rows as there were intervals, however many records they hold.
    """
    every = F.expr(f"interval {interval}")
    ends = counted.agg(F.min("interval_start").alias("a"), F.max("interval_start").alias("b")).where("a is not null")
    grid = ends.select(F.explode(F.sequence("a", "b", every)).alias("interval_start"))
    operations = F.coalesce("operations", F.lit(0))
    seconds = F.unix_seconds(F.col("interval_start") + every) - F.unix_seconds("interval_start")
    return (grid.join(counted, "interval_start", "left")
            .select("interval_start", operations.alias("operations"),
                    F.sum(operations).over(Window.orderBy("interval_start")).alias("total_operations"),
                    (operations / seconds).alias("operations_per_second"),
                    (F.col("delay") / F.lit(1e6)).alias("max_delay_seconds")))


def report_rates(spark: SparkSession, landing_dir: str, target: str, checkpoint: str, trigger: str | None = INTERVAL,
                 interval: str = INTERVAL, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the report up to date while change files of all tables arrive.

    The stream's state is one row for each interval; it never closes one, as records may be captured
    or delivered late.  The checkpoint lets a restart go on without counting a file twice or not at all.
    Every batch replaces the report below ``target`` whole (see :func:`claimstream.sources.store.read_table`).
    """
    use_utc(spark)
    logs = [captured(stream_landing(spark, landing_path(landing_dir, t), t, max_files_per_trigger))
            for t in TABLES.values()]
    counted = per_interval(reduce(DataFrame.unionByName, logs).where("at is not null"), interval)

    def publish(batch: DataFrame, batch_id: int) -> None:
        version = store.version_for(spark, target, checkpoint, batch_id, store.versions(spark, target))
        publish_snapshot(rate_report(batch, interval), target, version=version)

    writer = (counted.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger).start()


def capture_rate_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The report after everything that has landed."""
    work = new_work_dir(spark, "capture-rates")
    report_rates(spark, landing_dir, f"{work}/report", f"{work}/_checkpoint", trigger=None).awaitTermination()
    return store.read_table(spark, f"{work}/report")
