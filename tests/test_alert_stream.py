"""Streaming catastrophe detector: watermark, late rows, versions and the
current-alert view, over several runs on one checkpoint."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from claimstream.operators import cdc
from claimstream.plans import alerting
from claimstream.sources.store import VersionedTable
from claimstream.streaming import alerts
from tests.builders import table


def _land(spark, folder, rows, start_id):
    claims = table(spark, "claims", rows)
    claims = claims.withColumn("claim_id", F.col("claim_id") + start_id)
    feed = (claims.withColumn(cdc.CHANGE_TYPE, F.lit(cdc.INSERT)).withColumn(cdc.COMMIT_VERSION, F.lit(1).cast("bigint"))
            .withColumn("batch", F.lit(1).cast("bigint")))
    feed.write.mode("append").parquet(folder)


def _claim(hour, minute, amount=20000.0, lat=-23.1, lon=-46.25):
    return dict(opened_at=dt.datetime(2026, 12, 1, hour, minute), estimated_amount=amount, latitude=lat, longitude=lon)


def _detect(spark, folder, policies, log, ckpt):
    claims = alerts.stream_inserts(spark, folder)
    alerts.cover_inserts(spark, claims, lambda: policies, f"{log}_covered", f"{ckpt}_covered").awaitTermination()
    alerts.stream_alerts(spark, f"{log}_covered", log, ckpt).awaitTermination()


def _run(spark, folder, policies, log, ckpt):
    _detect(spark, folder, policies, log, ckpt)
    current, view = alerts.read_current_alerts(spark, log), alerts.current_alert_view(spark, log)
    assert sorted(current.collect()) == sorted(view.select(current.columns).collect())
    return {r.window_start.strftime("%H:%M"): r for r in alerts.current_alert_view(spark, log).collect()}


def test_watermark_late_rows_and_versions(spark, scratch):
    folder, log, ckpt = (os.path.join(scratch, p) for p in ("feed", "log", "ckpt"))
    policies = table(spark, "policies", [dict(policy_id=1, coverage_amount=1000.0)])

    _land(spark, folder, [_claim(10, 5) for _ in range(5)], 0)
    view = _run(spark, folder, policies, log, ckpt)
    assert sorted(view) == ["09:15", "09:30", "09:45", "10:00"]
    assert all(r.claim_count == 5 and abs(r.severity - 0.19) < 1e-12 for r in view.values())
    assert alerts.read_alert_log(spark, log).count() == 4

    _land(spark, folder, [_claim(10, 5)], 10)
    view = _run(spark, folder, policies, log, ckpt)
    assert len(view) == 4 and all(r.claim_count == 6 for r in view.values())
    assert alerts.read_alert_log(spark, log).count() == 8

    _land(spark, folder, [_claim(12, 35, lat=-10.0)], 20)
    _run(spark, folder, policies, log, ckpt)

    _land(spark, folder, [_claim(10, 6), _claim(8, 0)], 30)
    view = _run(spark, folder, policies, log, ckpt)
    counts = {k: r.claim_count for k, r in view.items()}
    assert counts == {"09:15": 6, "09:30": 6, "09:45": 7, "10:00": 7}
    assert alerts.read_alert_log(spark, log).count() == 10


def _replayed(days, covers):
    """Flagged windows by a plain replay: before each day the watermark is the latest opening of
    earlier days minus two hours, and a claim counts only in its windows that end after it."""
    latest, windows, flagged = None, {}, {}
    for rows, cover in zip(days, covers):
        changed = set()
        for r in rows:
            at = r["opened_at"]
            base = at.replace(minute=at.minute - at.minute % 15)
            for start in (base - dt.timedelta(minutes=15 * k) for k in range(4)):
                if latest is None or start + dt.timedelta(hours=1) > latest - dt.timedelta(hours=2):
                    key = (start, f"{r['latitude']}:{r['longitude']}")
                    windows.setdefault(key, []).append((at, Decimal(r["estimated_amount"]), cover))
                    changed.add(key)
        latest = max([r["opened_at"] for r in rows] + ([latest] if latest else []))
        for key in changed:
            times, amounts, covered = zip(*windows[key])
            if len(times) >= 5 and sum(amounts) >= 100_000:
                flagged[key] = (len(times), float(sum(amounts)), sum(covered), min(times), max(times))
    return flagged


def test_days_equal_a_plain_replay_with_late_claims_and_changing_policies(spark, scratch):
    r = random.Random(6)
    days = [[_claim(r.randrange(4 * day, 4 * day + 8), r.randrange(60), r.choice([15000.0, 30000.0]),
                    r.choice([-23.1, -10.5])) for _ in range(40)] for day in range(4)]
    covers, calls = [1000.0, 1000.0, 7000.0, 500.0], []
    rows = [(day, claim) for day, claims in enumerate(days) for claim in claims]
    claims = table(spark, "claims", [claim for _, claim in rows])
    numbers = spark.createDataFrame([(i, day) for i, (day, _) in enumerate(rows, 1)], "claim_id long, day long")

    def policies():
        calls.append(1)  # called once more before the first day
        return table(spark, "policies", [dict(policy_id=1, coverage_amount=covers[max(0, len(calls) - 2)])])

    inserts = claims.join(numbers, "claim_id").select(*claims.columns, "day")
    log = alerting.detect_by_day(spark, inserts, policies, scratch)
    expected = _replayed(days, covers)
    found = {(a.window_start, a.geo_cell): (a.claim_count, a.total_amount, a.total_coverage, a.first_opened_at,
                                            a.last_opened_at) for a in alerts.read_current_alerts(spark, log).collect()}
    assert found == expected and len(expected) > 20
    every = _replayed([sum(days, [])], [1000.0])
    assert any(every[key][0] > expected[key][0] for key in expected), "no claim was late"


def test_current_alerts_are_updated_without_a_broadcast(spark, scratch, monkeypatch):
    plans, write = [], VersionedTable.write
    monkeypatch.setattr(VersionedTable, "write", lambda table, df, number: plans.append(
        df._jdf.queryExecution().executedPlan().toString()) or write(table, df, number))
    log = os.path.join(scratch, "log")
    for number, counts in enumerate([{9: 5, 10: 5}, {10: 6, 11: 7}], 1):
        rows = [dict(window_start=dt.datetime(2026, 12, 1, hour), geo_cell="-23.1:-46.3", claim_count=count)
                for hour, count in counts.items()]
        spark.createDataFrame(rows, alerts.log_schema()).drop("batch").write.parquet(f"{log}/batch={number}")
        alerts._keep_current(spark, log, number)
    found = {row.window_start.hour: row.claim_count for row in alerts.read_current_alerts(spark, log).collect()}
    assert found == {9: 5, 10: 6, 11: 7}
    assert "Join" in plans[1] and "Broadcast" not in plans[1]


def test_claims_of_a_batch_appear_all_at_once(spark, scratch, monkeypatch):
    claims = table(spark, "claims", [_claim(10, minute) for minute in range(8)]).repartition(4)
    policies = table(spark, "policies", [dict(policy_id=1, coverage_amount=1000.0)])
    visible, write = [], DataFrameWriter.parquet

    def rows():
        return spark.read.schema(alerts.covered_schema(spark)).parquet(scratch).count()

    monkeypatch.setattr(DataFrameWriter, "parquet", lambda *args: write(*args) or visible.append(rows()))
    alerts.append_covered(claims, policies, scratch, 1)
    assert visible == [0] and rows() == 8
