"""Periodic refresh of a gold snapshot, also when no new data arrives."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from claimstream.session import use_utc
from claimstream.sources import store

REFRESH_EVERY = "10 minutes"
# Versions of a path snapshot kept by one refresher run; older ones it wrote are removed.
KEEP_VERSIONS = 2


def publish_snapshot(df: DataFrame, target: str, jdbc: dict[str, str] | None = None, table_name: str | None = None,
                     version: int | None = None) -> None:
    """Replace a serving snapshot whole.

    With ``jdbc`` options (``url``, ``dbtable``, credentials) it overwrites a
    table of an external database; with ``table_name`` it overwrites a catalog
    table.  Otherwise ``target`` is a folder: with a ``version`` the snapshot
    is written as that numbered version, so readers (see
    :func:`claimstream.sources.store.read_table`) switch whole snapshots and
    never see a half-written one; without, the folder is overwritten.
    """
    if jdbc is not None:
        df.write.mode("overwrite").format("jdbc").options(**jdbc).save()
    elif table_name is not None:
        df.write.mode("overwrite").saveAsTable(table_name)
    elif version is not None:
        df.write.mode("overwrite").parquet(f"{target.rstrip('/')}/{store.STATE}/version={version}")
    else:
        df.write.mode("overwrite").parquet(target)


def refresh_snapshot(spark: SparkSession, build: Callable[[SparkSession, str], DataFrame], target: str,
                     checkpoint: str, every: str = REFRESH_EVERY, jdbc: dict[str, str] | None = None,
                     table_name: str | None = None) -> StreamingQuery:
    """Rebuild a product from the current silver tables every ``every``.

    A ``rate`` stream ticks once per trigger; its rows are ignored.  At each
    tick ``build(spark, as_of)`` is called with the processing time of the
    tick, so trailing windows expire even when no data arrives, and the
    result replaces the snapshot.  A folder target receives one numbered
    version per tick.
    """
    use_utc(spark)
    ticks = spark.readStream.format("rate").option("rowsPerSecond", "1").load()
    written: list[int] = []

    def refresh(batch: DataFrame, batch_id: int) -> None:
        as_of = batch.sparkSession.sql("SELECT date_format(current_timestamp(), 'yyyy-MM-dd HH:mm:ss')").first()[0]
        versioned = jdbc is None and table_name is None
        version = None
        if versioned:
            taken = store.versions(spark, target)
            version = store.version_for(spark, target, checkpoint, batch_id, taken)
        publish_snapshot(build(spark, as_of), target, jdbc, table_name, version)
        if versioned:
            written.append(version)
            while len(written) > KEEP_VERSIONS:
                store.remove(spark, f"{target.rstrip('/')}/{store.STATE}/version={written.pop(0)}")

    return (ticks.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
            .trigger(processingTime=every).start())
