"""Fraud: near-real-time alerts from recent signals, and rule-based signals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimstream.functions.numbers import exact, ratio_half_up
from claimstream.functions.times import epoch_seconds
from claimstream.operators.operations import recent

SIGNAL_LOOKBACK = "30 minutes"
ALERT_MIN_SCORE = 70.0
CRITICAL_SCORE = 85.0
SIGNAL_SEPARATOR = " | "
# Rule-based signals: an early claim opens at most this many days after the
# policy starts; a near-limit claim reaches this share of the coverage.
EARLY_CLAIM_DAYS = 10
NEAR_LIMIT_RATIO = 0.85


def signal_summary(signals: DataFrame, min_score: float = ALERT_MIN_SCORE) -> DataFrame:
    """Per claim: top score, count, newest capture time and the signal texts
    sorted descending and joined (duplicates kept); groups whose top score
    reaches ``min_score`` are kept.  Signals without a claim (no positive id)
    are in no group.  Filter by time before calling, so the list aggregate
    only sees recent signals."""
    grouped = signals.where(F.col("claim_id") > 0).groupBy("claim_id").agg(
        F.max("fraud_score").alias("max_fraud_score"),
        F.count(F.lit(1)).alias("signal_count"),
        F.concat_ws(SIGNAL_SEPARATOR, F.sort_array(F.collect_list("signal_type"), asc=False)).alias("signals"),
        F.max("captured_at").alias("last_signal_at"))
    return grouped.where(F.col("max_fraud_score") >= F.lit(min_score))


def with_claim_context(alerts: DataFrame, claims: DataFrame, policies: DataFrame, customers: DataFrame) -> DataFrame:
    """Signal -> claim -> policy -> customer; a missing parent drops the alert.

    The alert set is small (recent, strong signals) and drives the joins;
    adaptive execution broadcasts it when its measured size allows and falls
    back to a shuffle join otherwise.
    """
    c = claims.select("claim_id", "claim_type", F.col("status").alias("claim_status"), "estimated_amount",
                      "opened_at", "policy_id")
    p = policies.select("policy_id", "coverage_amount", "customer_id")
    u = customers.select("customer_id", F.col("name").alias("customer_name"), "state")
    return alerts.join(c, "claim_id").join(p, "policy_id").join(u, "customer_id")


def with_payments(df: DataFrame, payments: DataFrame, claim_ids: DataFrame | None = None) -> DataFrame:
    """One row per payment of the claim; a claim without payment keeps one row.

    With ``claim_ids`` (a small key set, such as the alerted claims),
    payments are first semi-joined to it, so the payments table is filtered
    where it is read (the keys are broadcast when their measured size allows)
    instead of being shuffled whole to meet the alerts.
    """
    paid = payments.select("claim_id", "paid_amount", F.lit(True).alias("_paid"))
    if claim_ids is not None:
        paid = paid.join(claim_ids.select("claim_id"), "claim_id", "left_semi")
    return df.join(paid, "claim_id", "left")


def fraud_alerts(signals: DataFrame, claims: DataFrame, policies: DataFrame, customers: DataFrame,
                 payments: DataFrame, as_of: str, lookback: str = SIGNAL_LOOKBACK,
                 min_score: float = ALERT_MIN_SCORE) -> DataFrame:
    """Claims with strong recent signals, enriched and ranked by severity.

    The look-back filter runs before grouping and the score threshold after
    it, so weak recent signals are counted and strong old ones are not.
    """
    at = F.lit(as_of).cast("timestamp")
    alerts = signal_summary(recent(signals, "captured_at", as_of, lookback), min_score)
    df = with_payments(with_claim_context(alerts, claims, policies, customers), payments, alerts)
    df = with_fraud_exposure(with_fraud_severity(df, min_score), as_of)
    return (df.select(
        "claim_id", "max_fraud_score", "signal_count", "signals", "last_signal_at", "minutes_since_signal",
        "claim_type", "claim_status", "estimated_amount", "opened_at", "policy_id", "coverage_amount",
        "coverage_ratio", "customer_id", "customer_name", "state", "payment_issued", "paid_amount",
        "severity", at.alias("as_of"), "_paid")
        .orderBy(F.col("_paid").desc(), F.col("max_fraud_score").desc(), F.col("last_signal_at").desc())
        .drop("_paid"))


def with_fraud_severity(df: DataFrame, min_score: float = ALERT_MIN_SCORE) -> DataFrame:
    """Paid flag ``SIM``/``NAO`` and severity: paid first, then by top score."""
    paid = F.col("_paid").isNotNull()
    severity = (F.when(paid, "CRITICO_PAGO").when(F.col("max_fraud_score") >= CRITICAL_SCORE, "CRITICO")
                .when(F.col("max_fraud_score") >= min_score, "ALTO").otherwise("MEDIO"))
    return (df.withColumn("payment_issued", F.when(paid, "SIM").otherwise("NAO"))
            .withColumn("severity", severity))


def with_fraud_exposure(df: DataFrame, as_of: str) -> DataFrame:
    """Minutes since the last signal (whole seconds, one decimal) and the
    estimate over the coverage (three decimals, null at zero coverage)."""
    at = F.lit(as_of).cast("timestamp")
    minutes = (epoch_seconds(at) - epoch_seconds(F.col("last_signal_at"))).cast("decimal(20,0)") / F.lit(60)
    ratio = F.when(F.col("coverage_amount") != 0,
                   ratio_half_up(exact("estimated_amount"), exact("coverage_amount"), 3))
    return (df.withColumn("minutes_since_signal", F.round(minutes, 1).cast("double"))
            .withColumn("coverage_ratio", ratio))


def detect_fraud_signals(claims: DataFrame, policies: DataFrame, max_days: int = EARLY_CLAIM_DAYS,
                         min_ratio: float = NEAR_LIMIT_RATIO) -> DataFrame:
    """One row per claim and rule met, for claims whose policy exists.

    EARLY_CLAIM: the opening date is at most ``max_days`` calendar days after
    the policy start (zero and negative differences included).
    NEAR_LIMIT: coverage > 0 and the estimate reaches ``min_ratio`` of it.
    Both rules are evaluated in one pass over the joined rows.
    """
    terms = policies.select("policy_id", "start_date", "coverage_amount")
    df = claims.select("claim_id", "policy_id", "opened_at", "estimated_amount", "captured_at").join(terms, "policy_id")
    days = F.datediff(F.to_date("opened_at"), F.col("start_date")).cast("bigint")
    ratio = F.col("estimated_amount") / F.col("coverage_amount")
    rule_t = "struct<rule:string,days_after_start:bigint,amount_ratio:double>"
    early = F.when(days <= max_days, F.struct(F.lit("EARLY_CLAIM").alias("rule"), days.alias("days_after_start"),
                                              F.lit(None).cast("double").alias("amount_ratio")))
    near = F.when((F.col("coverage_amount") > 0) & (F.col("estimated_amount") >= F.lit(min_ratio) * F.col("coverage_amount")),
                  F.struct(F.lit("NEAR_LIMIT").alias("rule"), F.lit(None).cast("bigint").alias("days_after_start"),
                           ratio.alias("amount_ratio")))
    met = F.filter(F.array(early.cast(rule_t), near.cast(rule_t)), lambda r: r.isNotNull())
    return (df.select("claim_id", "captured_at", F.explode(met).alias("_r"))
            .select("claim_id", "_r.rule", "_r.days_after_start", "_r.amount_ratio",
                    F.col("captured_at").alias("signalled_at")))
