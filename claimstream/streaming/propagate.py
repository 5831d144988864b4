"""Incremental silver load: apply the cleaned row changes of a bronze table's
change feed to the silver table, micro-batch by micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from claimstream.catalog import Table, table as lookup
from claimstream.operators import cdc
from claimstream.operators.cleaning import silver_columns, standardize
from claimstream.plans.silver import silver_table
from claimstream.session import use_utc
from claimstream.sources.store import BATCH
from claimstream.streaming.common import open_target, with_trigger

#: Commit versions may be negative, down to this below zero.
NEGATIVE = 1 << 31
FEED_CODES = (cdc.INSERT, cdc.UPDATE_POSTIMAGE, cdc.DELETE)


def feed_schema(table: Table) -> T.StructType:
    """Schema of a bronze change feed as stored, with its batch partition."""
    return T.StructType(table.image_schema().fields + [
        T.StructField(cdc.CHANGE_TYPE, T.StringType()), T.StructField(cdc.COMMIT_VERSION, T.LongType()),
        T.StructField(BATCH, T.LongType())])


def stream_changes(spark: SparkSession, feed_path: str, table: Table, max_files_per_trigger: int | None = None,
                   after: int | None = None) -> DataFrame:
    """A table's change feed as a stream of new feed files, or only of those that follow batch ``after``."""
    reader = spark.readStream.schema(feed_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    feed = reader.parquet(feed_path)
    return feed if after is None else feed.where(F.col(BATCH) > after)


def transform_changes(changes: DataFrame, table: Table,
                      clean: Callable[..., DataFrame] = standardize) -> DataFrame:
    """Clean changed rows and carry the change type, version and batch through."""
    return clean(changes, table, keep=[cdc.CHANGE_TYPE, cdc.COMMIT_VERSION, BATCH])


def apply_feed_batch(target, table: Table, batch: DataFrame, version: int,
                     clean: Callable[..., DataFrame] = standardize, reinsert: str = "ignore") -> None:
    """Apply one micro-batch of a bronze change feed to the silver table.

    Pre-images are ignored; per key, feed batch and commit version the remaining
    change applies (insert if absent, post-image replaces, delete removes).  Retries
    are idempotent as in the bronze merge.
    """
    if target.has_version(version):
        return
    batch = batch.persist()
    try:
        if batch.isEmpty():
            return
        changes = transform_changes(batch.where(F.col(cdc.CHANGE_TYPE) != cdc.UPDATE_PREIMAGE), table, clean)
        state = target.read(target.latest(before=version))
        # one commit can reach the feed in several batches, which apply one after the other
        in_feed_order = F.shiftleft(F.col(BATCH).cast("bigint"), 32) + F.col(cdc.COMMIT_VERSION) + NEGATIVE
        with cdc.persisted_changes(
            state, changes, [table.silver_key], silver_columns(table), F.col(cdc.CHANGE_TYPE),
            in_feed_order, [F.col(BATCH)], codes=FEED_CODES, reinsert=reinsert) as (new_state, feed):
            if not target.has_changes(version):
                commit = F.col(cdc.COMMIT_VERSION).bitwiseAND(F.lit((1 << 32) - 1)) - NEGATIVE
                target.write_changes(feed.withColumn(cdc.COMMIT_VERSION, commit), version)
            target.write(new_state, version)
    finally:
        batch.unpersist()


def propagate_changes(spark: SparkSession, bronze_path: str, name: str, target: str, checkpoint: str,
                      clean: Callable[..., DataFrame] = standardize, trigger: str | None = "availableNow",
                      max_files_per_trigger: int | None = None, reinsert: str = "ignore",
                      after: int | None = None) -> StreamingQuery:
    """Start keeping one silver table current from its bronze change feed.

    A first run over an existing bronze table starts from the feed's first
    batch, which holds the table's initial rows as inserts.  Where the silver
    table was itself loaded from a bronze version, name that version as
    ``after``: its rows are then neither read nor merged again.  ``clean`` must
    work row by row, since it only sees changed rows.  The silver table emits
    its own change feed, which downstream streams read.
    """
    use_utc(spark)
    t = lookup(name)
    out = silver_table(spark, target, t)
    open_target(spark, out, checkpoint)
    source = stream_changes(spark, f"{bronze_path.rstrip('/')}/changes", t, max_files_per_trigger, after)

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_feed_batch(out, t, batch, out.version_for(checkpoint, batch_id), clean, reinsert)

    writer = source.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()
