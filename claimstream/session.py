"""Session settings the jobs rely on."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Read and write landing time text as UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Change session settings while the block runs.  A stream keeps those it was started with."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def work_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables and stream checkpoints.

    This is the cluster's ``spark.checkpoint.dir``.  Only when the session
    names none (a local session, as in tests) is one chosen under the
    session's warehouse folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_claimstream_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below :func:`work_root` for one run."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex}"


# Settings for large clusters.  Adaptive execution re-plans joins from measured
# sizes (broadcasting only sides under the threshold) and splits skewed join
# partitions, which the claims-to-policies joins need: one fleet policy can hold
# a few percent of all claims.  Stateful streams keep their window state in
# RocksDB, off the JVM heap.
CLUSTER_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def cluster_conf(shuffle_partitions: int) -> dict[str, str]:
    """Session settings for a large cluster, with the shuffle partition count
    sized for the data (for example input bytes / 256 MB)."""
    return {**CLUSTER_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions)}
