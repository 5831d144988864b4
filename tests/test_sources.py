"""Edges of the jobs: table creation, reading, publishing and the snapshot refresher."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from claimstream.operators import cdc
from claimstream.plans import bronze
from claimstream.sources import store
from claimstream.sources.landing import read_landing, watchable
from claimstream.streaming.snapshot import publish_snapshot, refresh_snapshot


def test_create_if_absent_writes_once(spark, scratch):
    target = os.path.join(scratch, "t")
    first = spark.range(3).withColumnRenamed("id", "k")
    assert store.create_if_absent(first, target) is True
    assert store.create_if_absent(spark.range(10).withColumnRenamed("id", "k"), target) is False
    assert sorted(r.k for r in store.read_table(spark, target).collect()) == [0, 1, 2]


def test_landing_merge_and_feed(spark, sf0001):
    log = bronze.landing_log(spark, sf0001, "payments")
    cut = F.col("op_ts") < "2026-11-01"
    early, late = log.where(cut), log.where(~cut)
    state = cdc.cdc_merge(None, early, ["id"])
    merged = cdc.cdc_merge(state, late, ["id"])
    feed = cdc.change_feed(state, late, ["id"], version=7)
    assert merged.columns == state.columns == [c for c in log.columns if c not in ("current_ts", "pos")]
    assert {r[0] for r in feed.select("_commit_version").distinct().collect()} <= {7}
    # Applying the feed's post-images and deletes to the old state gives the new state.
    post = feed.where(F.col("_change_type") != "update_preimage")
    again, _ = cdc.apply_changes(state, post, ["id"], state.columns, F.col("_change_type"), F.col("_commit_version"),
                                 [F.lit(0)], codes=("insert", "update_postimage", "delete"))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_single_file_is_watched_through_a_glob(spark, sf0001):
    path = f"{sf0001}/cdc_claims.parquet"
    glob = watchable(spark, path)
    assert glob != path and spark.read.parquet(glob).count() == read_landing(spark, path).count()


def test_publish_replaces_snapshot(spark, scratch):
    target = os.path.join(scratch, "snap")
    publish_snapshot(spark.range(5), target)
    publish_snapshot(spark.range(2), target)
    assert spark.read.parquet(target).count() == 2


def test_refresh_runs_without_new_data(spark, scratch):
    target, ckpt = os.path.join(scratch, "snap"), os.path.join(scratch, "ckpt")
    calls = []

    def build(session, as_of):
        calls.append(as_of)
        return session.range(1).select(F.lit(as_of).cast("timestamp").alias("as_of"), F.lit(len(calls)).alias("n"))

    query = refresh_snapshot(spark, build, target, ckpt, every="1 second")
    try:
        deadline = time.time() + 60
        while len(calls) < 4 and time.time() < deadline:
            time.sleep(0.5)
    finally:
        query.stop()
    assert len(calls) >= 4
    # The fourth refresh starts only after the third is published.
    rows = store.read_table(spark, target).collect()
    assert len(rows) == 1 and rows[0].n >= 3
    versions = os.listdir(os.path.join(target, "state"))
    assert len([v for v in versions if v.startswith("version=")]) <= 3
