"""Analyses equal their SQL over whole tables, and hand-worked cases of their rules."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from claimstream.catalog import CLAIMS, POLICIES
from claimstream.operators import history, portfolio
from claimstream.plans import analysis, analysis_sql
from tests.builders import AS_OF, table
from tests.compare import assert_same, duck

JOBS = {
    "lifecycle": (analysis.claim_lifecycle_durations, analysis_sql.CLAIM_LIFECYCLE_DURATIONS),
    "versions": (analysis.policy_version_history, analysis_sql.POLICY_VERSION_HISTORY),
    "cover": (analysis.claim_cover_at_opening, analysis_sql.CLAIM_COVER_AT_OPENING),
    "exposure": (analysis.policy_exposure_by_state, analysis_sql.POLICY_EXPOSURE_BY_STATE),
    "precision": (analysis.fraud_signal_precision, analysis_sql.FRAUD_SIGNAL_PRECISION),
    "development": (analysis.claim_development_by_month, analysis_sql.CLAIM_DEVELOPMENT_BY_MONTH),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, data_dir, folder, name):
    job, sql = JOBS[name]
    path = f"{data_dir}/{folder}"
    assert_same(job(spark, path), duck(path), sql)


def _log(spark, t, records):
    """A change log from partial records, numbered in order; made up for the tests."""
    schema = t.landing_schema()
    rows = [tuple({"op_type": "U", "id": 1, "pos": f"{i:04}", **r}.get(f.name) for f in schema.fields)
            for i, r in enumerate(records)]
    return spark.createDataFrame(rows, schema)


def _at(hour, minute=0):
    return f"2026-12-01 {hour:02}:{minute:02}:00"


def test_lifecycle_adds_visits_and_stops_at_the_first_decision(spark):
    log = _log(spark, CLAIMS, [
        dict(op_ts=_at(1), status=" aberto "), dict(op_ts=_at(2), status="PERICIA"), dict(op_ts=_at(3), status=None),
        dict(op_ts=_at(4), status="ABERTO"), dict(op_ts=_at(5), status="ABERTO", op_type="D"),
        dict(op_ts=_at(7), status="EM_ANALISE"), dict(op_ts=_at(7, 30), status="NEGADO"),
        dict(op_ts=_at(9), status="APROVADO"), dict(id=2, op_ts=_at(1), status="ABERTO")])
    [row] = history.lifecycle_durations(log.union(log)).collect()
    assert (row.claim_id, row.outcome, row.decided_at) == (1, "NEGADO", dt.datetime(2026, 12, 1, 7, 30))
    assert (row.aberto_seconds, row.em_analise_seconds, row.pericia_seconds) == (7200.0, 1800.0, 7200.0)


def test_busy_claim_is_worked_through_slot_by_slot(spark):
    r = random.Random(6)
    start, codes = dt.datetime(2026, 12, 1), [*history.STAGES, None]
    times = sorted(start + dt.timedelta(seconds=r.randrange(400_000)) for _ in range(500))
    steps = [(at, r.choice(codes)) for at in times[:450]] + [(times[450], "NEGADO")] + [(at, "ABERTO") for at in times[451:]]
    log = _log(spark, CLAIMS, [dict(op_ts=str(at), status=status) for at, status in steps])
    expected, named = dict.fromkeys(history.STAGES, 0.0), [step for step in steps[:451] if step[1]]
    for (at, status), (until, _) in zip(named, named[1:]):
        expected[status] += (until - at).total_seconds()
    [row] = history.lifecycle_durations(log).collect()
    assert tuple(row) == (1, "NEGADO", times[450], *expected.values())


def test_cover_is_carried_over_slots(spark):
    term = dict(start_date="2026-01-01", end_date="2027-12-31")
    log = _log(spark, POLICIES, [dict(op_ts=_at(h), status=f"S{h}", **term) for h in (3, 4, 15)])
    opened = [dt.datetime(2026, 12, 1, 0) + dt.timedelta(minutes=10 * i) for i in range(144)]
    claims = table(spark, "claims", [dict(policy_id=1, opened_at=at) for at in opened])
    rows = history.cover_at_opening(claims, log, table(spark, "policies", [])).collect()
    assert {r.opened_at: r.policy_status for r in rows} == {
        at: "S3" if at.hour < 4 else "S4" if at.hour < 15 else "S15" for at in opened}


def test_versions_end_with_deletes_and_skip_repeats(spark):
    log = _log(spark, POLICIES, [
        dict(op_ts=_at(1), status="ativa"), dict(op_ts=_at(2), status="ATIVA"), dict(op_ts=_at(3), op_type="D"),
        dict(op_ts=_at(4), status="ATIVA"), dict(op_ts=_at(5), status="SUSPENSA"), dict(op_ts=_at(5), status="CANCELADA")])
    rows = history.version_history(log.union(log), POLICIES).orderBy("valid_from").collect()
    assert [(r.status, r.valid_from.hour, r.valid_to and r.valid_to.hour, r.is_current) for r in rows] == [
        ("ATIVA", 1, 3, False), ("ATIVA", 4, 5, False), ("CANCELADA", 5, None, True)]


def test_cover_reads_the_terms_of_the_opening(spark):
    term = dict(start_date="2026-01-01", end_date="2027-12-31")
    log = _log(spark, POLICIES, [
        dict(op_ts=_at(2), status="ATIVA", **term), dict(op_ts=_at(4), status="CANCELADA", **term),
        dict(op_ts=_at(6), op_type="D", **term)])
    hours = {1: 1, 2: 2, 3: 5, 4: 7}
    claims = table(spark, "claims", [dict(claim_id=i, policy_id=1, opened_at=dt.datetime(2026, 12, 1, h))
                                     for i, h in hours.items()] + [dict(claim_id=5, policy_id=9)])
    now = table(spark, "policies", [dict(policy_id=9)])
    got = {r.claim_id: r for r in history.cover_at_opening(claims, log, now).collect()}
    assert {i: (r.policy_status, r.in_force_at_opening, r.in_force_now) for i, r in got.items()} == {
        1: ("ATIVA", True, False), 2: ("ATIVA", True, False), 3: ("CANCELADA", False, False),
        4: (None, False, False), 5: (None, False, True)}


def test_exposure_counts_claims_without_a_policy(spark):
    customers = table(spark, "customers", [dict(customer_id=1, state=" SP ")])
    policies = table(spark, "policies", [dict(policy_id=1), dict(policy_id=2, status="CANCELADA")])
    claims = table(spark, "claims", [dict(policy_id=2), dict(policy_id=7), dict(policy_id=1, status="NEGADO")])
    rows = portfolio.exposure_by_state(customers, policies, claims, AS_OF).collect()
    assert {tuple(r) for r in rows} == {("SP", "AUTO", 1, 100000.0, 1, 1000.0, 0.01),
                                        ("NÃO INFORMADO", "NÃO INFORMADO", 0, 0.0, 1, 1000.0, None)}


def test_precision_takes_a_rules_highest_score_once(spark):
    signals = table(spark, "fraud_signals", [
        dict(claim_id=1, signal_type="ABERTO EM 3 DIAS", fraud_score=5.0),
        dict(claim_id=1, signal_type="ABERTO EM 12 DIAS ", fraud_score=20.0),
        dict(claim_id=2, signal_type="ABERTO EM 7 DIAS", fraud_score=19.5), dict(claim_id=9)])
    claims = table(spark, "claims", [dict(status="NEGADO "), dict(status="APROVADO")])
    rows = portfolio.signal_precision(signals, claims).orderBy("min_score").collect()
    assert [tuple(r) for r in rows] == [("ABERTO EM # DIAS", 0, 2, 1, 1, 0.5), ("ABERTO EM # DIAS", 10, 2, 1, 1, 0.5),
                                        ("ABERTO EM # DIAS", 20, 1, 1, 0, 1.0)]
