"""Pieces shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from claimstream.sources import store
from claimstream.sources.store import VersionedTable


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``None`` or ``"availableNow"`` drains what is available and stops;
    any other text is a processing-time interval such as ``"1 minute"``."""
    if trigger is None or trigger == "availableNow":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def checkpoint_started(spark: SparkSession, checkpoint: str) -> bool:
    """True when a stream has already recorded progress in ``checkpoint``."""
    return store.exists(spark, checkpoint.rstrip("/") + "/offsets")


def open_target(spark: SparkSession, target: VersionedTable, checkpoint: str) -> None:
    """Create an empty target table if it is missing; refuse to resume a
    checkpoint whose target is gone, since its progress would skip changes."""
    if target.exists():
        return
    if checkpoint_started(spark, checkpoint):
        raise RuntimeError(f"checkpoint {checkpoint} has progress but target {target.path} is missing; "
                           "rebuild the target or start from a new checkpoint")
    target.write(spark.createDataFrame([], target.schema), 0)


def skip_empty(batch: DataFrame) -> bool:
    return batch.isEmpty()
