"""Claim triage: damage, risk and fraud scores, a priority and a route per claim."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Weights of the triage score: damage ratio, policy risk, fraud score.
DAMAGE_WEIGHT = 0.6
RISK_WEIGHT = 0.2
FRAUD_WEIGHT = 0.2
# Priority bands of the triage score.
CRITICAL_AT = 0.80
HIGH_AT = 0.60
MEDIUM_AT = 0.35
# Route thresholds: fraud score sending a claim to fraud review, triage score
# sending it to a human analyst.
FRAUD_REVIEW_AT = 0.80
HUMAN_REVIEW_AT = 0.60


def max_fraud_score(signals: DataFrame) -> DataFrame:
    """Top fraud score per claim (claim id > 0), over all time."""
    return (signals.where(F.col("claim_id") > 0)
            .groupBy("claim_id").agg(F.max("fraud_score").alias("fraud_score")))


def with_policy(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Claims with id > 0 and the terms of their policy; claims without one are kept."""
    terms = policies.select("policy_id", "start_date", "end_date", "coverage_amount",
                            F.col("status").alias("policy_status"), "risk_score")
    return claims.where(F.col("claim_id") > 0).join(terms, "policy_id", "left")


def with_fraud_score(claims: DataFrame, signals: DataFrame) -> DataFrame:
    """Adds the claim's top fraud score, 0 when it has no signal.

    Signals are aggregated to one row per claim before the join, which fixes
    the grain and shrinks the join input.
    """
    return (claims.join(max_fraud_score(signals), "claim_id", "left")
            .withColumn("fraud_score", F.coalesce("fraud_score", F.lit(0.0))))


def policy_in_force(status: Column, opened_at: Column, start: Column, end: Column) -> Column:
    """Active policy whose term (ends included) holds the opening date; unknown is false."""
    opened = F.to_date(opened_at)
    return F.coalesce((status == F.lit("ATIVA")) & opened.between(start, end), F.lit(False))


def damage_ratio(amount: Column, coverage: Column) -> Column:
    """min(amount / coverage, 1) when coverage > 0, else 0; a null amount counts as 0."""
    return F.when(coverage > 0, F.least(F.coalesce(amount, F.lit(0.0)) / coverage, F.lit(1.0))).otherwise(F.lit(0.0))


def clamp01(c: Column, scale: float = 1.0) -> Column:
    """Limit to [0, 1] after dividing by ``scale``; null counts as 0."""
    return F.least(F.greatest(F.coalesce(c / F.lit(scale), F.lit(0.0)), F.lit(0.0)), F.lit(1.0))


def triage_score(damage: Column, risk: Column, fraud: Column, score_scale: float = 1.0) -> Column:
    return F.least(F.lit(1.0), damage * F.lit(DAMAGE_WEIGHT) + clamp01(risk, score_scale) * F.lit(RISK_WEIGHT)
                   + clamp01(fraud, score_scale) * F.lit(FRAUD_WEIGHT))


def priority(score: Column) -> Column:
    return (F.when(score >= CRITICAL_AT, "CRITICA").when(score >= HIGH_AT, "ALTA")
            .when(score >= MEDIUM_AT, "MEDIA").otherwise("BAIXA"))


def route(in_force: Column, fraud: Column, score: Column, score_scale: float = 1.0) -> Column:
    """First match: coverage review, fraud review, human analysis, fast track."""
    return (F.when(~in_force, "REVISAO_COBERTURA")
            .when(fraud / F.lit(score_scale) >= FRAUD_REVIEW_AT, "REVISAO_FRAUDE")
            .when(score >= HUMAN_REVIEW_AT, "ANALISE_HUMANA")
            .otherwise("FAST_TRACK"))


def with_policy_in_force(df: DataFrame) -> DataFrame:
    return df.withColumn("policy_in_force", policy_in_force(F.col("policy_status"), F.col("opened_at"),
                                                            F.col("start_date"), F.col("end_date")))


def with_damage_ratio(df: DataFrame) -> DataFrame:
    return df.withColumn("damage_ratio", damage_ratio(F.col("estimated_amount"), F.col("coverage_amount")))


def with_triage_score(df: DataFrame, score_scale: float = 1.0) -> DataFrame:
    return df.withColumn("triage_score", triage_score(F.col("damage_ratio"), F.col("risk_score"),
                                                      F.col("fraud_score"), score_scale))


def with_priority(df: DataFrame) -> DataFrame:
    return df.withColumn("priority", priority(F.col("triage_score")))


def with_route(df: DataFrame, score_scale: float = 1.0) -> DataFrame:
    return df.withColumn("route", route(F.col("policy_in_force"), F.col("fraud_score"), F.col("triage_score"),
                                        score_scale))


def claim_triage(claims: DataFrame, policies: DataFrame, signals: DataFrame, as_of: str,
                 score_scale: float = 1.0) -> DataFrame:
    """One triaged row per claim with id > 0, of any status.

    ``score_scale`` divides risk and fraud scores before they are clamped and
    compared (1 keeps them as stored; 100 reads them as percentages).
    """
    df = with_fraud_score(with_policy(claims, policies), signals)
    df = with_route(with_priority(with_triage_score(with_damage_ratio(with_policy_in_force(df)), score_scale)),
                    score_scale)
    return df.select(
        "claim_id", "policy_id", "opened_at", "claim_type", "channel", F.col("status").alias("claim_status"),
        "estimated_amount", "coverage_amount", "damage_ratio", "latitude", "longitude", "policy_status",
        "policy_in_force", "risk_score", "fraud_score", "triage_score", "priority", "route",
        F.lit(as_of).cast("timestamp").alias("as_of"))
