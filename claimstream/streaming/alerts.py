"""Streaming catastrophe detector: stateful sliding-window aggregation over
newly inserted claims, an append-only alert log and a table of current alerts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from claimstream.catalog import CLAIMS, POLICIES
from claimstream.operators import catastrophe, cdc
from claimstream.plans.silver import silver_schema
from claimstream.session import settings, use_utc
from claimstream.sources import store
from claimstream.sources.store import BATCH, VersionedTable
from claimstream.streaming.common import with_trigger

WATERMARK_DELAY = "2 hours"
CURRENT_ALERTS_VIEW = "catastrophe_current_alerts"


def silver_feed_schema(spark: SparkSession) -> T.StructType:
    return T.StructType(silver_schema(spark, CLAIMS).fields + [
        T.StructField(cdc.CHANGE_TYPE, T.StringType()), T.StructField(cdc.COMMIT_VERSION, T.LongType()),
        T.StructField(BATCH, T.LongType())])


def stream_inserts(spark: SparkSession, feed_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Newly inserted silver claims, read from the silver change feed.

    Updates and deletes are not read, so a window never loses a claim; a
    claim deleted and inserted again counts again.
    """
    reader = spark.readStream.schema(silver_feed_schema(spark))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(feed_path).where(F.col(cdc.CHANGE_TYPE) == cdc.INSERT)


def append_covered(claims: DataFrame, policies: DataFrame, covered: str, number: int) -> None:
    """Write valid claims with their cell and policy coverage as the next part of the ``covered`` folder.

    A batch has few claims and there are many policies, so only those that its claims name are joined.
    The part appears as a whole: if the detector read it in pieces, the first could make claims of the others late.
    """
    target = f"{covered.rstrip('/')}/{BATCH}={number}"
    if not store.is_complete(claims.sparkSession, target):
        named = policies.join(claims.select("policy_id"), "policy_id", "left_semi")
        store.write_whole(catastrophe.window_inputs(claims, named), target)


def cover_inserts(spark: SparkSession, claims: DataFrame, policies: Callable[[], DataFrame], covered: str,
                  checkpoint: str, trigger: str | None = "availableNow") -> StreamingQuery:
    """Give newly inserted claims the coverage that their policies have when the batch runs.

    A stream joined to a table keeps the table's files from its start.  So ``policies`` is called for every
    batch, such as ``lambda: read_table(spark, path)``, and the result lands in ``covered``, which
    :func:`stream_alerts` reads.
    """
    use_utc(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            number = store.version_for(spark, covered, checkpoint, batch_id,
                                       store.numbered(spark, covered, f"{BATCH}="))
            append_covered(batch, policies(), covered, number)

    return with_trigger(claims.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint), trigger).start()


def covered_schema(spark: SparkSession) -> T.StructType:
    claims = spark.createDataFrame([], silver_schema(spark, CLAIMS))
    policies = spark.createDataFrame([], silver_schema(spark, POLICIES))
    return catastrophe.window_inputs(claims, policies).schema.add(BATCH, "long")


def stream_windows(covered: DataFrame, delay: str = WATERMARK_DELAY, size: str = catastrophe.WINDOW_SIZE,
                   slide: str = catastrophe.WINDOW_SLIDE) -> DataFrame:
    """Stateful sliding-window aggregate of a stream of covered claims.

    A row older than the watermark is dropped only from the windows that end at or before
    it; state of a window is evicted once the watermark passes its end.
    """
    return catastrophe.window_summary(covered.withWatermark("opened_at", delay), size, slide)


def log_schema() -> T.StructType:
    return T.StructType([
        T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
        T.StructField("geo_cell", T.StringType()), T.StructField("claim_count", T.LongType()),
        T.StructField("total_amount", T.DoubleType()), T.StructField("total_coverage", T.DoubleType()),
        T.StructField("mean_latitude", T.DoubleType()), T.StructField("mean_longitude", T.DoubleType()),
        T.StructField("first_opened_at", T.TimestampType()), T.StructField("last_opened_at", T.TimestampType()),
        T.StructField("severity", T.DoubleType()), T.StructField("is_catastrophe", T.IntegerType()),
        T.StructField("as_of", T.TimestampType()), T.StructField(BATCH, T.LongType())])


def create_alert_log(spark: SparkSession, log_path: str) -> None:
    """Create an empty alert log (its batch 0) if it is missing."""
    first = f"{log_path.rstrip('/')}/{BATCH}=0"
    if not store.is_complete(spark, first):
        spark.createDataFrame([], log_schema()).drop(BATCH).write.mode("overwrite").parquet(first)


def read_alert_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Every flagged window version appended so far."""
    return spark.read.schema(log_schema()).parquet(log_path)


def current_alert_view(spark: SparkSession, log_path: str, view: str = CURRENT_ALERTS_VIEW) -> DataFrame:
    """The newest flagged version of each window and cell, registered as a view."""
    df = catastrophe.current_alerts(read_alert_log(spark, log_path))
    df.createOrReplaceTempView(view)
    return df


def current_table(spark: SparkSession, log_path: str) -> VersionedTable:
    """The stored table with the newest flagged version of each window and cell, beside its log."""
    schema = T.StructType([f for f in log_schema() if f.name != BATCH])
    return VersionedTable(spark, f"{log_path.rstrip('/')}_current", schema)


def read_current_alerts(spark: SparkSession, log_path: str) -> DataFrame:
    """The current alerts as the last batch left them, for any session."""
    return current_table(spark, log_path).read_or_empty()


def _keep_current(spark: SparkSession, log_path: str, number: int) -> None:
    """Put the windows of one logged batch in the place of their older versions.

    They are joined by sorting: a broadcast takes up to 64 MB of the driver's memory at every batch, for however few.
    """
    table = current_table(spark, log_path)
    if table.has_version(number):
        return
    flagged = spark.read.schema(table.schema).parquet(f"{log_path.rstrip('/')}/{BATCH}={number}")
    older = table.read_or_empty(table.latest(before=number)).join(flagged.hint("merge"), ["window_start", "geo_cell"],
                                                                  "left_anti")
    table.write(older.select(*table.schema.names).unionByName(flagged), number)


def append_alerts(spark: SparkSession, log_path: str, checkpoint: str) -> Callable[[DataFrame, int], None]:
    """Batch handler: keep flagged windows, stamp them with the processing time, append them
    to the log as its next batch and update the current alerts.  Batches without any are skipped
    and a retried batch is not written again."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        flagged = (catastrophe.finish_windows(batch).where(F.col("is_catastrophe") == 1)
                   .withColumn("as_of", F.current_timestamp())).persist()
        try:
            if flagged.isEmpty():
                return
            number = store.version_for(spark, log_path, checkpoint, batch_id,
                                       store.numbered(spark, log_path, f"{BATCH}="))
            target = f"{log_path.rstrip('/')}/{BATCH}={number}"
            if not store.is_complete(spark, target):
                flagged.write.mode("overwrite").parquet(target)
        finally:
            flagged.unpersist()
        _keep_current(spark, log_path, number)
    return handle


def stream_alerts(spark: SparkSession, covered: str, log_path: str, checkpoint: str,
                  trigger: str | None = "availableNow", delay: str = WATERMARK_DELAY,
                  state_partitions: int | None = None) -> StreamingQuery:
    """Start the catastrophe detector over the claims that :func:`cover_inserts` lands in ``covered``.

    Changed windows are sent to the log at every batch (update mode), without
    waiting for them to close.  The window state is split into ``state_partitions`` (by default the session's
    shuffle partitions) when the checkpoint is created; size it for the state, not for the batch.
    """
    use_utc(spark)
    create_alert_log(spark, log_path)
    claims = spark.readStream.schema(covered_schema(spark)).parquet(covered).drop(BATCH)
    writer = (stream_windows(claims, delay).writeStream.outputMode("update")
              .foreachBatch(append_alerts(spark, log_path, checkpoint)).option("checkpointLocation", checkpoint))
    # One stateful operator: filter late rows with the watermark of all earlier batches, not with
    # the one of the batch before (the two differ when data batches run back to back).  State is
    # evicted with the next claims, without a batch of its own.
    chosen = {"spark.sql.streaming.statefulOperator.allowMultiple": "false",
              "spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    if state_partitions:
        chosen["spark.sql.shuffle.partitions"] = str(state_partitions)
    with settings(spark, chosen):
        return with_trigger(writer, trigger).start()
