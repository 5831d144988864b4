"""Views of the whole portfolio: exposure, claim development and how well fraud signals predict denials."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimstream.catalog import MISSING_TEXT
from claimstream.functions.numbers import exact
from claimstream.operators.operations import OPEN_STATUSES

# Minimum scores at which signals are judged: 0, 10, ... 90.
SCORE_STEP, SCORE_LEVELS = 10, 10


def _total(amount: Column) -> Column:
    """Exact sum as a double, 0 for no rows."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast("double")


def exposure_by_state(customers: DataFrame, policies: DataFrame, claims: DataFrame, as_of: str) -> DataFrame:
    """Active coverage, open claim estimates and their ratio per customer state and insurance type.

    Open claims are summed per policy before they meet the policies.  Policies
    without a customer, and claims without a policy, count under the name for
    missing text.
    """
    day = F.to_date(F.lit(as_of).cast("timestamp"))
    active = (F.col("status") == "ATIVA") & day.between(F.col("start_date"), F.col("end_date"))
    held = (policies.select("policy_id", "customer_id", F.trim("insurance_type").alias("insurance_type"),
                            F.when(active, exact("coverage_amount")).alias("coverage"))
            .join(customers.select("customer_id", F.trim("state").alias("state")), "customer_id", "left"))
    waiting = (claims.where(F.col("status").isin(*OPEN_STATUSES)).groupBy("policy_id")
               .agg(F.count(F.lit(1)).alias("claims"), F.sum(exact("estimated_amount")).alias("amount")))
    grouped = (held.join(waiting, "policy_id", "full").where("coverage is not null or claims is not null")
               .groupBy(*[F.coalesce(c, F.lit(MISSING_TEXT)).alias(c) for c in ("state", "insurance_type")])
               .agg(F.count("coverage").alias("active_policies"), _total(F.col("coverage")).alias("active_coverage"),
                    F.coalesce(F.sum("claims"), F.lit(0)).alias("open_claims"),
                    _total(F.col("amount")).alias("open_amount")))
    ratio = F.when(F.col("active_coverage") != 0, F.col("open_amount") / F.col("active_coverage"))
    return grouped.withColumn("exposure_ratio", ratio)


def signal_precision(signals: DataFrame, claims: DataFrame) -> DataFrame:
    """Per signal rule and minimum score: signalled claims, those denied and approved, and the share denied.

    A claim counts once under each rule, with the rule's highest score.  Runs of
    digits in a signal's text don't tell rules apart.  Claims are first counted by
    score band; only these few counts are then added up for every lower minimum.
    """
    rule = F.regexp_replace(F.trim("signal_type"), "[0-9]+", "#")
    top = signals.groupBy("claim_id", rule.alias("rule")).agg(F.max("fraud_score").alias("score"))
    band = F.least(F.floor(F.floor("score") / F.lit(SCORE_STEP)), F.lit(SCORE_LEVELS - 1)).cast("int")
    status = F.trim("status")
    counted = (top.where("score >= 0").join(claims.select("claim_id", "status"), "claim_id")
               .groupBy("rule", band.alias("band"))
               .agg(F.count(F.lit(1)).alias("signalled"), F.count_if(status == "NEGADO").alias("denied"),
                    F.count_if(status == "APROVADO").alias("approved")))
    reached = counted.select("*", F.explode(F.sequence(F.lit(0), "band")).alias("level"))
    decided = F.col("denied_claims") + F.col("approved_claims")
    return (reached.groupBy("rule", (F.col("level") * SCORE_STEP).alias("min_score"))
            .agg(F.sum("signalled").alias("signalled_claims"), F.sum("denied").alias("denied_claims"),
                 F.sum("approved").alias("approved_claims"))
            .withColumn("precision", F.when(decided > 0, F.col("denied_claims") / decided)))


def development_by_month(claims: DataFrame, payments: DataFrame) -> DataFrame:
    """Per valuation and opening month: claims, denied ones, the estimates of the others, and all payments.

    Both inputs hold the rows as they stood at each ``valued_at``.  Payments are
    summed per claim before the join, so a claim counts once.
    """
    paid = payments.groupBy("valued_at", "claim_id").agg(F.sum(exact("paid_amount")).alias("paid"))
    denied = F.trim("status") == "NEGADO"
    return (claims.join(paid, ["valued_at", "claim_id"], "left")
            .groupBy("valued_at", F.trunc("opened_at", "month").alias("origin_month"))
            .agg(F.count(F.lit(1)).alias("claim_count"), F.count_if(denied).alias("denied_count"),
                 _total(F.when(~denied, exact("estimated_amount"))).alias("estimated_amount"),
                 _total(F.col("paid")).alias("paid_amount")))
