"""Reading corpus tables and cutting lineage on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from claimstream.session import new_work_dir, work_root


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and return it from there."""
    work_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """``df`` from a new folder in the session's shared storage.  Unlike after a checkpoint, Spark then knows its size."""
    path = new_work_dir(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or one like it that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a different number in each row, written down as it could change when computed again."""
    return materialize(df.withColumn(name, F.monotonically_increasing_id()))


def short_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Send fewer rows at once to Python workers than by default, as texts can be long.  This holds
    for the session from now on: Spark reads the setting when a query runs."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
