"""Jobs over tables that keep changing: refreshed snapshots, handovers to streams and the capture report."""

from __future__ import annotations

from claimstream.catalog import TABLES
from claimstream.operators.validation import reconcile
from claimstream.plans import analysis_sql, bronze, reconciliation, silver
from claimstream.sources import store
from claimstream.streaming import propagate, rates
from tests.compare import assert_same, duck


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_differences_between_two_states_are_told_apart(spark):
    make = lambda *rows: spark.createDataFrame(rows, "id long, a string, b string")
    rebuilt = make((1, "x", None), (2, "x", "y"), (3, None, "y"), (4, "z", "z"))
    continued = make((1, "x", None), (2, "x", "y"), (3, "y", None), (5, "z", "z"), (6, "z", "z"))
    [row] = reconcile(continued, rebuilt, "id").collect()
    assert row.asDict() == dict(continued_rows=5, rebuilt_rows=4, missing_keys=1, extra_keys=2, changed_rows=1)
    assert tuple(reconcile(rebuilt.limit(0), rebuilt.limit(0), "id").first()) == (0, 0, 0, 0, 0)


def test_handover_loses_nothing_and_a_planted_loss_shows(spark, sf0001, scratch):
    name = "inspections"
    whole = silver.full_load(spark, sf0001, name)
    state = reconciliation.continue_by_streams(spark, sf0001, name, scratch)
    [row] = reconcile(state, whole, TABLES[name].silver_key).collect()
    assert row.continued_rows == row.rebuilt_rows > 0 and row.missing_keys == row.extra_keys == 0
    lost = state.orderBy("inspection_id").limit(1)
    [row] = reconcile(state.exceptAll(lost), whole, TABLES[name].silver_key).collect()
    assert row.missing_keys == 1


def test_streams_after_a_first_load_merge_only_later_changes(spark, scratch, monkeypatch):
    times = ["2026-11-01 10:00:00", "2026-11-14 23:59:59.9", "2026-11-15 00:00:00", "2026-12-07 23:59:59.999999999",
             "2026-12-08 00:00:00.0"]
    schema = TABLES["inspections"].landing_schema()
    rows = [dict(op_type="I", op_ts=at, id=i, captured_at=at, current_ts=at, pos=str(i)) for i, at in enumerate(times)]
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/in/cdc_inspections.parquet")
    merged, apply = [], propagate.apply_feed_batch
    monkeypatch.setattr(propagate, "apply_feed_batch", lambda target, table, batch, *rest:
                        merged.append(sorted(r.id for r in batch.collect())) or apply(target, table, batch, *rest))
    state = reconciliation.continue_by_streams(spark, f"{scratch}/in", "inspections", f"{scratch}/work")
    assert merged == [[2, 3], [4]]
    assert sorted(r.inspection_id for r in state.collect()) == [0, 1, 2, 3, 4]


def test_capture_report_depends_neither_on_file_order_nor_on_a_restart(spark, sf0001, scratch):
    landed = f"{scratch}/landed"
    logs = {t: bronze.landing_log(spark, sf0001, name).repartition(3).persist() for name, t in TABLES.items()}
    for part in (2, 0, 1):  # each run starts from the checkpoint of the one before
        for t, log in logs.items():
            some = log.where(f"spark_partition_id() = {part}")
            some.coalesce(1).write.mode("append").parquet(f"{landed}/{t.landing}.parquet")
        rates.report_rates(spark, landed, f"{scratch}/report", f"{scratch}/checkpoint", trigger=None).awaitTermination()
    assert_same(store.read_table(spark, f"{scratch}/report"), duck(sf0001), analysis_sql.CAPTURE_RATE_REPORT)
