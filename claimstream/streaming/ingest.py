"""Incremental bronze load: merge each micro-batch of change records into the
current-state table and emit the row changes it causes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimstream.catalog import OP_TYPE, Table, table as lookup
from claimstream.operators import cdc
from claimstream.plans.bronze import bronze_table
from claimstream.session import use_utc
from claimstream.sources.landing import stream_landing
from claimstream.streaming.common import open_target, with_trigger


def merge_batch(target, table: Table, batch: DataFrame, version: int, commit: Column | None = None,
                reinsert: str = "ignore") -> None:
    """Apply one micro-batch to a bronze table as version ``version``.

    Idempotent: a version already complete is left alone, and a change feed
    already complete is not rewritten, so a retried batch neither changes the
    table nor duplicates feed rows.  The feed is written before the state.
    """
    if target.has_version(version):
        return
    batch = batch.persist()
    try:
        if batch.isEmpty():
            return
        state = target.read(target.latest(before=version))
        commit = F.lit(version) if commit is None else commit
        with cdc.persisted_changes(state, batch, [table.key], table.image_columns, F.col(OP_TYPE),
                                    commit, cdc.landing_order(), reinsert=reinsert) as (new_state, feed):
            if not target.has_changes(version):
                target.write_changes(feed, version)
            target.write(new_state, version)
    finally:
        batch.unpersist()


def ingest_changes(spark: SparkSession, landing: str | DataFrame, name: str, target: str, checkpoint: str,
                   commit: Column | None = None, trigger: str | None = "availableNow",
                   max_files_per_trigger: int | None = None, reinsert: str = "ignore") -> StreamingQuery:
    """Start the incremental bronze load of one table.

    ``landing`` is the folder of change files (read as a stream under the
    declared schema) or a streaming DataFrame.  Each non-empty micro-batch is
    merged with :func:`merge_batch`; the checkpoint lets a restart resume
    without rereading files.  ``commit`` numbers the commits inside a batch
    (for instance the commit day) when one micro-batch carries several; by
    default each micro-batch is one commit.  Batches must arrive in commit
    order per key.
    """
    use_utc(spark)
    t = lookup(name)
    out = bronze_table(spark, target, t)
    open_target(spark, out, checkpoint)
    source = landing if isinstance(landing, DataFrame) else stream_landing(spark, landing, t, max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_batch(out, t, batch, out.version_for(checkpoint, batch_id), commit, reinsert)

    writer = source.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()
