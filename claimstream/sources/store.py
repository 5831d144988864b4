"""Current-state tables kept as numbered Parquet versions.

Plain Parquet has no ``MERGE``: a merge writes the next version of the table
to its own folder and readers take the newest *complete* version (one with
Spark's ``_SUCCESS`` marker).  Version numbers make micro-batch retries
idempotent: a version that is already complete is never written again.
This assumes one writer per table and rewrites the table for each batch;
with a table format such as Delta Lake use its ``MERGE`` instead.

Layout below a table folder::

    state/version=<n>/part-*.parquet     the table after version n
    changes/batch=<n>/part-*.parquet     the row changes version n caused
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STATE = "state"
CHANGES = "changes"
BATCH = "batch"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder; callers only pass folders they wrote in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def write_whole(df: DataFrame, path: str) -> None:
    """Write a new folder that appears with all of its files at once, so a running stream reads them as one batch."""
    parent = path.rstrip("/").rpartition("/")[0]
    fs, unfinished = _fs(df.sparkSession, f"{parent}_unfinished-{uuid.uuid4().hex}")  # where no stream lists files
    df.write.parquet(unfinished.toString())
    fs.mkdirs(_fs(df.sparkSession, parent)[1])
    if not fs.rename(unfinished, _fs(df.sparkSession, path)[1]):
        raise FileExistsError(f"{path} could not take the place of {unfinished.toString()}")


def numbered(spark: SparkSession, path: str, prefix: str) -> list[int]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith(prefix) and status.isDirectory():
            folder = f"{path.rstrip('/')}/{name}"
            if is_complete(spark, folder):
                found.append(int(name[len(prefix):]))
    return sorted(found)


def versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the complete versions of a table folder."""
    return numbered(spark, f"{path.rstrip('/')}/{STATE}", "version=")


def version_for(spark: SparkSession, path: str, checkpoint: str, batch_id: int, taken: list[int]) -> int:
    """The number under which a stream's micro-batch is written below ``path``.

    A retried batch gets the number it had.  Any other, also of a stream with a new
    checkpoint, gets the next free one, so it is never mistaken for an earlier batch.
    Numbers are kept as empty folders, named for the stream's id, the batch and the number.
    """
    stream = json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]
    fs, root = _fs(spark, f"{path.rstrip('/')}/_batches")
    known = [s.getPath().getName().split(".") for s in fs.listStatus(root)] if fs.exists(root) else []
    for owner, batch, number in known:
        if (owner, int(batch)) == (stream, batch_id):
            return int(number)
    number = 1 + max([0, *taken, *(int(n) for _, _, n in known)])
    _, entry = _fs(spark, f"{path.rstrip('/')}/_batches/{stream}.{batch_id}.{number}")
    fs.mkdirs(entry)
    return number


class VersionedTable:
    """A current-state table with numbered versions and a change feed."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def state_path(self, version: int) -> str:
        return f"{self.path}/{STATE}/version={version}"

    def changes_path(self, version: int | None = None) -> str:
        root = f"{self.path}/{CHANGES}"
        return root if version is None else f"{root}/{BATCH}={version}"

    def versions(self) -> list[int]:
        return versions(self.spark, self.path)

    def exists(self) -> bool:
        return bool(self.versions())

    def latest(self, before: int | None = None) -> int | None:
        vs = [v for v in self.versions() if before is None or v < before]
        return vs[-1] if vs else None

    def version_for(self, checkpoint: str, batch_id: int) -> int:
        """The version that a stream's micro-batch writes."""
        return version_for(self.spark, self.path, checkpoint, batch_id, self.versions())

    def has_version(self, version: int) -> bool:
        return is_complete(self.spark, self.state_path(version))

    def has_changes(self, version: int) -> bool:
        return is_complete(self.spark, self.changes_path(version))

    def read(self, version: int | None = None) -> DataFrame | None:
        """The table at ``version`` (default: newest complete); None if it has none."""
        version = self.latest() if version is None else version
        if version is None:
            return None
        return self.spark.read.schema(self.schema).parquet(self.state_path(version))

    def read_or_empty(self, version: int | None = None) -> DataFrame:
        df = self.read(version)
        return df if df is not None else self.spark.createDataFrame([], self.schema)

    def read_changes(self) -> DataFrame:
        """The whole change feed, every complete batch."""
        versions = numbered(self.spark, self.changes_path(), f"{BATCH}=")
        if not versions:
            raise FileNotFoundError(f"no change feed under {self.changes_path()}")
        return self.spark.read.parquet(*[self.changes_path(v) for v in versions])

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(self.state_path(version))

    def write_changes(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(self.changes_path(version))


def read_table(spark: SparkSession, name_or_path: str, schema: T.StructType | None = None) -> DataFrame:
    """A bronze or silver table: a catalog table by name, or the newest
    complete version of a versioned folder."""
    if "/" not in name_or_path and spark.catalog.tableExists(name_or_path):
        return spark.table(name_or_path)
    if schema is None:
        versions = numbered(spark, f"{name_or_path.rstrip('/')}/{STATE}", "version=")
        if not versions:
            raise FileNotFoundError(f"no complete version under {name_or_path}")
        return spark.read.parquet(f"{name_or_path.rstrip('/')}/{STATE}/version={versions[-1]}")
    return VersionedTable(spark, name_or_path, schema).read()


def create_if_absent(df: DataFrame, target: str) -> bool:
    """Write ``df`` as the first version of ``target`` (a versioned folder or,
    without a '/', a catalog table) only if the target is missing; returns
    True when it wrote."""
    spark = df.sparkSession
    if "/" not in target:
        if spark.catalog.tableExists(target):
            return False
        df.write.mode("ignore").saveAsTable(target)
        return True
    table = VersionedTable(spark, target, df.schema)
    if table.exists():
        return False
    table.write(df, 0)
    return True
