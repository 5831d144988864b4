"""Restarts, handovers and time notations must not lose rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from claimstream.catalog import table
from claimstream.plans import bronze, silver
from claimstream.plans.bronze import bronze_table
from claimstream.plans.silver import silver_table
from claimstream.streaming.ingest import ingest_changes
from claimstream.streaming.propagate import propagate_changes


def _land(spark, folder, number, *records):
    """Made-up payment changes as one landing file: operation, key, day, amount."""
    t = table("payments")
    rows = [{"op_type": op, "op_ts": f"2026-11-{day:02d} 00:00:00", "pos": f"{number}{i}".zfill(20), "id": key,
             "captured_at": f"2026-11-{day:02d} 00:00:00", "current_ts": f"2026-11-{day:02d} 00:00:01",
             "paid_amount": amount} for i, (op, key, day, amount) in enumerate(records)]
    schema = bronze.landing_log(spark, os.environ["TEST_DATA_DIR"] + "/sf0.001", t.name).schema
    spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema).coalesce(1).write.mode(
        "append").parquet(folder)


def _amounts(df, key="payment_id"):
    return {r[key]: r["paid_amount"] for r in df.collect()}


def test_new_checkpoint_on_an_existing_table_keeps_both(spark, scratch):
    t, target = table("payments"), f"{scratch}/bronze"
    for number in (1, 2):
        _land(spark, f"{scratch}/in{number}", number, ("I", number, number, 10.0 * number))
        ingest_changes(spark, f"{scratch}/in{number}", "payments", target, f"{scratch}/ck{number}").awaitTermination()
    assert _amounts(bronze_table(spark, target, t).read(), t.key) == {1: 10.0, 2: 20.0}


def test_silver_follows_bronze_after_a_first_load_and_within_a_day(spark, scratch):
    t, landing = table("payments"), f"{scratch}/in"
    run = lambda: ingest_changes(spark, landing, "payments", f"{scratch}/bronze", f"{scratch}/b", commit=F.lit(7)).awaitTermination()
    _land(spark, landing, 1, ("I", 1, 1, 1.0), ("I", 2, 1, 2.0))
    run()
    _land(spark, landing, 2, ("U", 1, 2, 1.5))
    run()
    silver.write_full_load(spark, f"{scratch}/bronze", "payments", f"{scratch}/silver")
    assert silver_table(spark, f"{scratch}/silver", t).read_changes().count() == 2
    _land(spark, landing, 3, ("D", 2, 3, None))
    run()
    _land(spark, landing, 4, ("I", 2, 3, 2.5), ("I", 3, 3, 3.0))
    run()
    propagate_changes(spark, f"{scratch}/bronze", "payments", f"{scratch}/silver", f"{scratch}/s").awaitTermination()
    assert _amounts(silver_table(spark, f"{scratch}/silver", t).read()) == {1: 1.5, 2: 2.5, 3: 3.0}
