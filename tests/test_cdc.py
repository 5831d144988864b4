"""Folding change records: newest per key, snapshots, ordered merges, feeds."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimstream.operators import cdc

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])
EVENTS = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType()),
                       T.StructField("op", T.StringType()), T.StructField("c", T.LongType()),
                       T.StructField("seq", T.LongType())])


def _apply(spark, state_rows, event_rows, reinsert="ignore", state=True):
    state_df = spark.createDataFrame(state_rows, SCHEMA) if state else None
    events = spark.createDataFrame(event_rows, EVENTS)
    return cdc.apply_changes(state_df, events, ["k"], ["k", "v"], F.col("op"), F.col("c"), [F.col("seq")],
                             reinsert=reinsert)


def _state(df) -> dict:
    rows = df.collect()
    assert len(rows) == len({r.k for r in rows}), "one row per key"
    return {r.k: r.v for r in rows}


def test_merge_truth_table(spark):
    target = [(1, "old"), (2, "old"), (3, "old"), (7, "old")]
    # One commit; seq orders events inside it.
    batch = [(1, "a", "U", 1, 1), (1, "b", "U", 1, 2), (2, None, "D", 1, 3), (3, None, "D", 1, 4),
             (3, "c", "I", 1, 5), (4, "d", "U", 1, 6), (5, "e", "I", 1, 7), (5, None, "D", 1, 8),
             (6, "f", "I", 1, 9)]
    new_state, feed = _apply(spark, target, batch)
    assert _state(new_state) == {1: "b", 3: "old", 4: "d", 6: "f", 7: "old"}
    changes = sorted((r.k, r._change_type, r.v) for r in feed.collect())
    assert changes == [(1, "update_postimage", "b"), (1, "update_preimage", "old"), (2, "delete", "old"),
                       (4, "insert", "d"), (6, "insert", "f")]


def test_snapshot_of_the_same_events(spark):
    batch = [(1, "a", "U", 1, 1), (1, "b", "U", 1, 2), (2, None, "D", 1, 3), (3, None, "D", 1, 4),
             (3, "c", "I", 1, 5), (4, "d", "U", 1, 6), (5, "e", "I", 1, 7), (5, None, "D", 1, 8),
             (6, "f", "I", 1, 9)]
    log = spark.createDataFrame(batch, EVENTS).withColumnRenamed("op", "op_type")
    snap = cdc.cdc_snapshot(log, ["k"], [F.col("seq")], drop=("seq", "c"))
    assert {r.k: r.v for r in snap.collect()} == {1: "b", 3: "c", 4: "d", 6: "f"}


def test_reinsert_replace_takes_the_insert(spark):
    new_state, _ = _apply(spark, [(3, "old")], [(3, None, "D", 1, 1), (3, "c", "I", 1, 2)], reinsert="replace")
    assert _state(new_state) == {3: "c"}


def test_commits_apply_in_order(spark):
    # Delete on day 1 and insert on day 2 re-inserts; the same pair in one
    # commit would leave the stored row.
    new_state, feed = _apply(spark, [(3, "old")], [(3, None, "D", 1, 1), (3, "c", "I", 2, 2)])
    assert _state(new_state) == {3: "c"}
    assert sorted((r._commit_version, r._change_type) for r in feed.collect()) == [(1, "delete"), (2, "insert")]


def test_unknown_codes_change_nothing(spark):
    new_state, feed = _apply(spark, [(1, "old")], [(1, "x", "Z", 1, 1), (2, "y", None, 1, 2)])
    assert _state(new_state) == {1: "old"}
    assert feed.count() == 0


def test_replayed_records_count_once(spark):
    rows = [(1, "a", "I", 1, 1), (1, "a", "I", 1, 1), (1, "b", "U", 1, 2), (1, "b", "U", 1, 2)]
    new_state, feed = _apply(spark, [], rows, state=False)
    assert _state(new_state) == {1: "b"}
    assert sorted(r._change_type for r in feed.collect()) == ["insert"]


def test_latest_per_key_keeps_deletes(spark):
    rows = [(1, "a", "I", 1, 1), (1, None, "D", 1, 2), (2, "b", "I", 1, 3)]
    df = spark.createDataFrame(rows, EVENTS)
    got = {r.k: r.op for r in cdc.latest_per_key(df, ["k"], [F.col("seq")]).collect()}
    assert got == {1: "D", 2: "I"}


def test_net_changes_keep_last_post_image(spark):
    _, feed = _apply(spark, [(1, "old")], [(1, "a", "U", 1, 1), (1, "b", "U", 2, 2), (2, "x", "I", 1, 3),
                                           (2, None, "D", 3, 4)])
    net = {r.k: (r._change_type, r.v, r._commit_version) for r in cdc.net_changes(feed, ["k"]).collect()}
    assert net == {1: ("update_postimage", "b", 2), 2: ("delete", "x", 3)}


# -- properties ---------------------------------------------------------------

event = st.tuples(st.integers(1, 4), st.sampled_from(["a", "b", "c", None]), st.sampled_from(["I", "U", "D"]),
                  st.integers(1, 4))


def _sequential(spark, state_rows, rows, reinsert):
    state = spark.createDataFrame(state_rows, SCHEMA)
    feeds = []
    for commit in sorted({r[3] for r in rows}):
        part = [r for r in rows if r[3] == commit]
        events = spark.createDataFrame(part, EVENTS)
        state, feed = cdc.apply_changes(state, events, ["k"], ["k", "v"], F.col("op"), F.col("c"), [F.col("seq")],
                                        reinsert=reinsert)
        state = spark.createDataFrame(state.collect(), SCHEMA)
        feeds += [(r.k, r._change_type, r.v, r._commit_version) for r in feed.collect()]
    return _state(state), sorted(feeds, key=str)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=12), st.sampled_from(["ignore", "replace"]))
def test_one_pass_equals_commit_by_commit(spark, events, reinsert):
    rows = [(k, v, op, c, i) for i, (k, v, op, c) in enumerate(events)]
    start = [(1, "s"), (3, "s")]
    new_state, feed = _apply(spark, start, rows, reinsert=reinsert)
    expected_state, expected_feed = _sequential(spark, start, rows, reinsert)
    assert _state(new_state) == expected_state
    assert sorted(((r.k, r._change_type, r.v, r._commit_version) for r in feed.collect()), key=str) == expected_feed


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=12))
def test_replace_fold_equals_snapshot(spark, events):
    rows = [(k, v, op, c, i) for i, (k, v, op, c) in enumerate(events)]
    # Commits follow the log order, as a capture tool delivers them.
    rows = [(k, v, op, i // 3, i) for i, (k, v, op, _, _) in enumerate(rows)]
    new_state, _ = _apply(spark, [], rows, reinsert="replace", state=False)
    log = spark.createDataFrame(rows, EVENTS).withColumnRenamed("op", "op_type")
    snap = cdc.cdc_snapshot(log, ["k"], [F.col("seq")], drop=("seq", "c"))
    assert _state(new_state) == {r.k: r.v for r in snap.collect()}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=12))
def test_feed_applied_to_old_state_gives_new_state(spark, events):
    rows = [(k, v, op, c, i) for i, (k, v, op, c) in enumerate(events)]
    start = [(1, "s"), (2, "s")]
    new_state, feed = _apply(spark, start, rows)
    replay = feed.where(F.col("_change_type") != "update_preimage")
    again, _ = cdc.apply_changes(spark.createDataFrame(start, SCHEMA), replay, ["k"], ["k", "v"],
                                 F.col("_change_type"), F.col("_commit_version"), [F.lit(0)],
                                 codes=("insert", "update_postimage", "delete"))
    assert _state(again) == _state(new_state)


def test_state_as_of_includes_the_instant_in_any_layout(spark):
    from claimstream.catalog import CLAIMS
    at = "2026-11-15 00:00:00"
    stamps = [(1, "2026-11-15 00:00:00"), (2, "2026-11-15 00:00:00.000"), (3, "2026-11-15 00:00:00.000000000"),
              (4, "2026-11-15 00:00:00.000001"), (5, "2026-11-14 23:59:59.999999999")]
    schema = CLAIMS.landing_schema()
    rows = []
    for key, ts in stamps:
        row = {f.name: None for f in schema.fields}
        row.update(op_type="I", op_ts=ts, id=key, current_ts=ts, pos=f"{key:020d}")
        rows.append(tuple(row[f.name] for f in schema.fields))
    log = spark.createDataFrame(rows, schema)
    assert sorted(r.id for r in cdc.state_as_of(log, ["id"], at).collect()) == [1, 2, 3, 5]
