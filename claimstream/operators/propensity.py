"""Denial propensity: learn from decided claims how likely an open claim is to
be denied, to rank the review queue.

Features are built with Spark SQL expressions from the claim, its policy and
its fraud signals; the model is a Spark ML pipeline (indexing, one-hot
encoding, scaling, logistic regression), so both feature building and
training are distributed: the optimiser aggregates gradients across
partitions and never collects the training rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstream.operators.triage import damage_ratio, policy_in_force

DECIDED = ("APROVADO", "NEGADO")
DENIED = "NEGADO"
OPEN = ("ABERTO", "EM_ANALISE", "PERICIA")
CATEGORICAL = ["claim_type", "channel", "insurance_type"]
NUMERIC = ["log_amount", "log_coverage", "damage_ratio", "risk_score", "max_fraud_score", "signal_count",
           "days_after_start", "in_force", "has_signal", "early_claim", "near_limit", "large_amount"]
# Indicator thresholds: an early claim opens within this many days of the
# policy start, a near-limit estimate reaches this share of the coverage, and
# a large estimate exceeds this amount.
EARLY_DAYS = 10
NEAR_LIMIT = 0.85
LARGE_AMOUNT = 150000.0


def claim_features(claims: DataFrame, policies: DataFrame, signals: DataFrame) -> DataFrame:
    """One feature row per claim with id > 0.

    Signals are aggregated per claim before the join; claims without a policy
    or signal get neutral values.
    """
    sig = (signals.where(F.col("claim_id") > 0).groupBy("claim_id")
           .agg(F.max("fraud_score").alias("max_fraud_score"), F.count(F.lit(1)).alias("signal_count")))
    pol = policies.select("policy_id", "insurance_type", "start_date", "end_date", "coverage_amount",
                          F.col("status").alias("policy_status"), "risk_score")
    df = (claims.where(F.col("claim_id") > 0)
          .select("claim_id", "policy_id", "opened_at", "claim_type", "channel", "status", "estimated_amount")
          .join(pol, "policy_id", "left").join(sig, "claim_id", "left"))
    days = F.datediff(F.to_date("opened_at"), F.col("start_date"))
    return df.select(
        "claim_id", "status", "estimated_amount",
        F.coalesce(F.trim(F.col("claim_type")), F.lit("?")).alias("claim_type"),
        F.coalesce(F.trim(F.col("channel")), F.lit("?")).alias("channel"),
        F.coalesce(F.trim(F.col("insurance_type")), F.lit("?")).alias("insurance_type"),
        F.log1p(F.greatest(F.col("estimated_amount"), F.lit(0.0))).alias("log_amount"),
        F.log1p(F.greatest(F.coalesce("coverage_amount", F.lit(0.0)), F.lit(0.0))).alias("log_coverage"),
        damage_ratio(F.col("estimated_amount"), F.col("coverage_amount")).alias("damage_ratio"),
        F.coalesce("risk_score", F.lit(0.0)).alias("risk_score"),
        F.coalesce("max_fraud_score", F.lit(0.0)).alias("max_fraud_score"),
        F.coalesce("signal_count", F.lit(0)).cast("double").alias("signal_count"),
        F.least(F.greatest(F.coalesce(days, F.lit(365)), F.lit(-30)), F.lit(365)).cast("double").alias("days_after_start"),
        policy_in_force(F.col("policy_status"), F.col("opened_at"), F.col("start_date"), F.col("end_date"))
        .cast("double").alias("in_force"),
        F.col("signal_count").isNotNull().cast("double").alias("has_signal"),
        F.coalesce(days <= EARLY_DAYS, F.lit(False)).cast("double").alias("early_claim"),
        F.coalesce(F.col("estimated_amount") >= F.lit(NEAR_LIMIT) * F.col("coverage_amount"), F.lit(False))
        .cast("double").alias("near_limit"),
        (F.col("estimated_amount") > LARGE_AMOUNT).cast("double").alias("large_amount"))


def labelled(features: DataFrame) -> DataFrame:
    """Decided claims with label 1 for a denial."""
    return (features.where(F.trim(F.col("status")).isin(*DECIDED))
            .withColumn("label", (F.trim(F.col("status")) == DENIED).cast("double")))


def pipeline(reg_param: float = 0.01, max_iter: int = 100) -> Pipeline:
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    onehot = [f"{c}_vec" for c in CATEGORICAL]
    return Pipeline(stages=[
        StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=onehot, handleInvalid="keep"),
        VectorAssembler(inputCols=NUMERIC, outputCol="numeric"),
        StandardScaler(inputCol="numeric", outputCol="numeric_scaled"),
        VectorAssembler(inputCols=onehot + ["numeric_scaled"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter),
    ])


def fit(features: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    decided = labelled(features).persist()
    try:
        return pipeline(reg_param).fit(decided)
    finally:
        decided.unpersist()


def denial_probability(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.withColumn("denial_probability", vector_to_array("probability")[1])


def denial_propensity(claims: DataFrame, policies: DataFrame, signals: DataFrame) -> DataFrame:
    """Open claims (open, in review or in inspection) with their learned
    probability of denial, most likely first."""
    features = claim_features(claims, policies, signals)
    model = fit(features)
    open_claims = features.where(F.trim(F.col("status")).isin(*OPEN))
    out = (denial_probability(model, open_claims)
           .select("claim_id", "claim_type", F.col("status").alias("claim_status"), "estimated_amount",
                   "max_fraud_score", "damage_ratio", "denial_probability")
           .orderBy(F.col("denial_probability").desc(), F.col("claim_id")))
    return out


def denial_propensity_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Denial propensity of open claims, learned from the silver tables of a landing folder."""
    from claimstream.plans.silver import full_load
    return denial_propensity(
        full_load(spark, landing_dir, "claims", ["claim_id", "policy_id", "opened_at", "claim_type", "channel", "status",
                                                 "estimated_amount"]),
        full_load(spark, landing_dir, "policies", ["policy_id", "insurance_type", "start_date", "end_date",
                                                   "coverage_amount", "status", "risk_score"]),
        full_load(spark, landing_dir, "fraud_signals", ["claim_id", "fraud_score"]))
