"""Incremental bronze and silver loads: restarts, retries and equivalence
with the batch builds."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from claimstream.catalog import table
from claimstream.functions.times import parse_timestamp
from claimstream.operators.cleaning import standardize
from claimstream.plans import bronze, incremental
from claimstream.plans.bronze import bronze_table
from claimstream.plans.silver import silver_table
from claimstream.streaming.ingest import ingest_changes, merge_batch
from claimstream.streaming.propagate import propagate_changes


def _land_in_parts(spark, folder, name, out, cut_days):
    """Write a landing log as several files, split on commit days."""
    log = bronze.landing_log(spark, folder, name)
    day = F.datediff(F.to_date(parse_timestamp("op_ts")), F.lit("2026-08-31").cast("date"))
    bounds = [-1] + cut_days + [10 ** 6]
    paths = []
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        path = os.path.join(out, f"part{i}")
        log.where((day > lo) & (day <= hi)).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_restart_resumes_and_matches_single_run(spark, sf0001, scratch):
    name = "claims"
    t = table(name)
    parts = _land_in_parts(spark, sf0001, name, os.path.join(scratch, "parts"), [40, 80])
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    target, ckpt = os.path.join(scratch, "bronze"), os.path.join(scratch, "ckpt")

    def add(i):
        for f in os.listdir(parts[i]):
            if f.endswith(".parquet"):
                os.link(os.path.join(parts[i], f), os.path.join(landing, f"p{i}-{f}"))

    add(0)
    ingest_changes(spark, landing, name, target, ckpt, commit=incremental.commit_day()).awaitTermination()
    first = bronze_table(spark, target, t).versions()
    add(1)
    add(2)
    ingest_changes(spark, landing, name, target, ckpt, commit=incremental.commit_day(),
                   max_files_per_trigger=1).awaitTermination()
    out = bronze_table(spark, target, t)
    assert len(out.versions()) == len(first) + 2
    whole = incremental.bronze_stream(spark, sf0001, name)
    assert _rows(out.read()) == _rows(whole)


def test_replayed_batch_leaves_table_unchanged(spark, sf0001, scratch):
    t = table("policies")
    out = bronze_table(spark, os.path.join(scratch, "bronze"), t)
    out.write(spark.createDataFrame([], t.image_schema()), 0)
    batch = bronze.landing_log(spark, sf0001, "policies")
    merge_batch(out, t, batch, 1)
    before = _rows(out.read())
    feed_files = sorted(os.listdir(out.changes_path(1)))
    merge_batch(out, t, batch, 1)
    assert _rows(out.read()) == before
    assert sorted(os.listdir(out.changes_path(1))) == feed_files


def test_refuses_checkpoint_without_target(spark, sf0001, scratch):
    name = "payments"
    target, ckpt = os.path.join(scratch, "bronze"), os.path.join(scratch, "ckpt")
    landing = bronze_table(spark, target, table(name))
    ingest_changes(spark, f"{sf0001}/cdc_{name}.parquet", name, target, ckpt).awaitTermination()
    assert landing.exists()
    with pytest.raises(RuntimeError, match="missing"):
        ingest_changes(spark, f"{sf0001}/cdc_{name}.parquet", name, os.path.join(scratch, "elsewhere"), ckpt)


@pytest.mark.parametrize("name", ["claims", "customers", "vehicles", "claim_history"])
def test_silver_stream_equals_cleaned_bronze(spark, sf0001, scratch, name):
    t = table(name)
    bronze_path, silver_path = incremental.run_silver_stream(spark, sf0001, name, scratch)
    expected = standardize(bronze_table(spark, bronze_path, t).read(), t)
    assert _rows(silver_table(spark, silver_path, t).read()) == _rows(expected)


def test_silver_stream_starts_from_existing_bronze(spark, sf0001, scratch):
    name = "fraud_signals"
    t = table(name)
    bronze_path = os.path.join(scratch, "bronze")
    bronze.write_full_load(spark, sf0001, name, bronze_path)
    silver_path = os.path.join(scratch, "silver")
    propagate_changes(spark, bronze_path, name, silver_path, os.path.join(scratch, "ckpt")).awaitTermination()
    assert _rows(silver_table(spark, silver_path, t).read()) == _rows(standardize(bronze.full_load(spark, sf0001, name), t))


def test_change_feed_describes_every_batch(spark, sf0001):
    feed = incremental.claims_change_feed(spark, sf0001)
    kinds = {r[0] for r in feed.select("_change_type").distinct().collect()}
    assert kinds <= {"insert", "update_preimage", "update_postimage", "delete"}
    pairs = feed.groupBy("id", "_commit_version").agg(
        F.count_if(F.col("_change_type") == "update_preimage").alias("pre"),
        F.count_if(F.col("_change_type") == "update_postimage").alias("post"),
        F.count(F.lit(1)).alias("n"))
    assert pairs.where("pre <> post OR n > 2").count() == 0
    net = incremental.claims_net_changes(spark, sf0001)
    live = {r.id for r in net.where("_change_type <> 'delete'").collect()}
    assert live == {r.id for r in incremental.bronze_stream(spark, sf0001, "claims").collect()}


def _instant(text):
    import re

    import pandas as pd
    m = re.match(r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?$", text)
    return pd.Timestamp(m.group(1)) + pd.Timedelta(microseconds=int((m.group(2) or "0").ljust(9, "0")[:6]))


def _day_by_day(path, t):
    """Brute force: apply each commit day's newest record per key in day order."""
    import pandas as pd
    log = pd.read_parquet(path)
    log["_t"] = log.op_ts.map(_instant)
    log["_day"] = (log._t.dt.normalize() - pd.Timestamp("2026-08-31")).dt.days
    log = log.sort_values(["_t", "pos"])
    state, feed = {}, []
    for day, g in log.groupby("_day", sort=True):
        for _, r in g.groupby(t.key).tail(1).iterrows():
            k = r[t.key]
            image = tuple(None if pd.isna(r[c]) else r[c] for c in t.image_columns)
            if r.op_type == "U":
                feed += [(k, day, "update_preimage"), (k, day, "update_postimage")] if k in state else [(k, day, "insert")]
                state[k] = image
            elif r.op_type == "I" and k not in state:
                state[k] = image
                feed.append((k, day, "insert"))
            elif r.op_type == "D" and k in state:
                del state[k]
                feed.append((k, day, "delete"))
    return state, sorted(feed)


@pytest.mark.parametrize("name", ["claims", "customers", "claim_history"])
def test_bronze_stream_equals_day_by_day_merge(spark, odd_dir, scratch, name):
    t = table(name)
    expected_state, expected_feed = _day_by_day(f"{odd_dir}/{t.landing}.parquet", t)
    out = bronze_table(spark, incremental.run_bronze_stream(spark, odd_dir, name, scratch), t)
    got = {r[t.key]: tuple(r[c] for c in t.image_columns) for r in out.read().collect()}
    assert got == expected_state
    feed = sorted((r[t.key], r._commit_version, r._change_type) for r in out.read_changes().collect())
    assert feed == expected_feed
