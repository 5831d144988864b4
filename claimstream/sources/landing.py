"""Landing zone: the folders of change files written by the capture tool."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from claimstream.catalog import Table


def landing_path(landing_dir: str, table: Table) -> str:
    """Location of one table's change files below a landing folder."""
    return f"{landing_dir.rstrip('/')}/{table.landing}.parquet"


def read_landing(spark: SparkSession, path: str, table: Table | None = None) -> DataFrame:
    """All change files of one table, as a batch DataFrame.

    With a ``table`` the declared landing schema is used instead of inference,
    so every file is read with the same types.
    """
    reader = spark.read
    if table is not None:
        reader = reader.schema(table.landing_schema())
    return reader.parquet(path)


def watchable(spark: SparkSession, path: str) -> str:
    """A path the file stream source can watch.

    A folder is watched as it is.  A single file is watched through a glob
    that matches only it (the source lists folders and globs, not files).
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        path = path.rstrip("/")
        return f"{path[:-1]}[{path[-1]}]"
    return path


def schema_from_json(text: str) -> T.StructType:
    """A landing schema declared as Spark's JSON schema text."""
    return T.StructType.fromJson(json.loads(text))


def stream_landing(spark: SparkSession, path: str, table: Table, max_files_per_trigger: int | None = None,
                   schema: T.StructType | str | None = None) -> DataFrame:
    """New change files of one table, as a streaming DataFrame under a declared
    schema: the table's own, or ``schema`` (a ``StructType`` or its JSON text)."""
    if isinstance(schema, str):
        schema = schema_from_json(schema)
    reader = spark.readStream.schema(schema or table.landing_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(watchable(spark, path))
