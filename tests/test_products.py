"""Hand-worked cases for the gold products."""

from __future__ import annotations

import pytest

from claimstream.operators import fraud, triage
from tests.builders import AS_OF, ago, table


def _by(rows, key):
    return {getattr(r, key): r for r in rows}


def test_triage_cases(spark):
    claims = table(spark, "claims", [
        dict(claim_id=1, estimated_amount=10000.0), dict(claim_id=2, estimated_amount=30000.0),
        dict(claim_id=3, estimated_amount=80000.0), dict(claim_id=4, estimated_amount=90000.0),
        dict(claim_id=5, estimated_amount=90000.0, policy_id=99), dict(claim_id=-1)])
    policies = table(spark, "policies", [dict(policy_id=1)])
    signals = table(spark, "fraud_signals", [dict(claim_id=4, fraud_score=55.0)])
    got = _by(triage.claim_triage(claims, policies, signals, AS_OF).collect(), "claim_id")
    assert set(got) == {1, 2, 3, 4, 5}
    expected = {1: (0.26, "BAIXA", "FAST_TRACK"), 2: (0.38, "MEDIA", "FAST_TRACK"),
                3: (0.68, "ALTA", "ANALISE_HUMANA"), 4: (0.94, "CRITICA", "REVISAO_FRAUDE"),
                5: (0.0, "BAIXA", "REVISAO_COBERTURA")}
    for cid, (score, prio, route) in expected.items():
        r = got[cid]
        assert r.triage_score == pytest.approx(score)
        assert (r.priority, r.route) == (prio, route)
    assert got[5].coverage_amount is None and got[5].policy_status is None and got[5].risk_score is None
    assert got[4].fraud_score == 55.0


def _fraud(spark, signals, payments=(), customers=None, coverage=100000.0):
    claims = table(spark, "claims", [dict(claim_id=1, policy_id=1, estimated_amount=50000.0),
                                     dict(claim_id=2, policy_id=2)])
    policies = table(spark, "policies", [dict(policy_id=1, customer_id=1, coverage_amount=coverage),
                                         dict(policy_id=2, customer_id=2)])
    customers = table(spark, "customers", customers if customers is not None else [dict(customer_id=1),
                                                                                    dict(customer_id=2)])
    return fraud.fraud_alerts(table(spark, "fraud_signals", signals), claims, policies, customers,
                              table(spark, "payments", list(payments)), AS_OF).collect()


def test_fraud_groups_recent_signals(spark):
    rows = _fraud(spark, [dict(claim_id=1, signal_type="A", fraud_score=40.0),
                          dict(claim_id=1, signal_type="B", fraud_score=70.0, captured_at=ago(minutes=3))])
    assert len(rows) == 1
    r = rows[0]
    assert (r.signal_count, r.signals, r.severity, r.payment_issued) == (2, "B | A", "ALTO", "NAO")
    assert r.minutes_since_signal == 3.0 and r.coverage_ratio == 0.5 and r.paid_amount is None


def test_fraud_thresholds_and_lookback(spark):
    assert _fraud(spark, [dict(claim_id=1, fraud_score=69.99)]) == []
    assert _fraud(spark, [dict(claim_id=1, fraud_score=99.0, captured_at=ago(minutes=31))]) == []


def test_signals_without_a_claim_form_no_group(spark):
    signals = table(spark, "fraud_signals", [dict(claim_id=-1, fraud_score=90.0), dict(claim_id=1, fraud_score=90.0)])
    assert [r.claim_id for r in fraud.signal_summary(signals).collect()] == [1]


def test_fraud_row_per_payment(spark):
    rows = _fraud(spark, [dict(claim_id=1, fraud_score=90.0)],
                  payments=[dict(payment_id=1, claim_id=1, paid_amount=1.0), dict(payment_id=2, claim_id=1, paid_amount=2.0)])
    assert sorted((r.severity, r.paid_amount) for r in rows) == [("CRITICO_PAGO", 1.0), ("CRITICO_PAGO", 2.0)]


def test_fraud_needs_customer_and_guards_zero_coverage(spark):
    assert _fraud(spark, [dict(claim_id=1, fraud_score=90.0)], customers=[dict(customer_id=2)]) == []
    rows = _fraud(spark, [dict(claim_id=1, fraud_score=90.0)], coverage=0.0)
    assert rows[0].coverage_ratio is None and rows[0].severity == "CRITICO"


def test_rule_signals(spark):
    import datetime as dt
    claims = table(spark, "claims", [
        dict(claim_id=1, opened_at=dt.datetime(2026, 6, 11, 10), estimated_amount=1.0),
        dict(claim_id=2, opened_at=dt.datetime(2026, 6, 12), estimated_amount=85000.0),
        dict(claim_id=3, opened_at=dt.datetime(1900, 1, 1), estimated_amount=1.0),
        dict(claim_id=4, policy_id=7, opened_at=dt.datetime(2026, 6, 1))])
    policies = table(spark, "policies", [dict(policy_id=1)])
    got = sorted((r.claim_id, r.rule, r.days_after_start, r.amount_ratio)
                 for r in fraud.detect_fraud_signals(claims, policies).collect())
    assert got == [(1, "EARLY_CLAIM", 10, None), (2, "NEAR_LIMIT", None, 0.85), (3, "EARLY_CLAIM", (dt.date(1900, 1, 1) - dt.date(2026, 6, 1)).days, None)]


def _cluster_claims(spark, n, lat=-1.1, lon=-40.1, kind="COLISAO", **kw):
    return [dict(claim_type=kind, latitude=lat, longitude=lon, captured_at=ago(minutes=5), policy_id=i % 3 + 1,
                 opened_at=ago(minutes=10), **kw) for i in range(n)]
