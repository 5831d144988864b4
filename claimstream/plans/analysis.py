"""Analyses over a landing folder: claim life cycles, policy versions, cover, exposure and development."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from claimstream.catalog import POLICIES
from claimstream.operators import history, portfolio
from claimstream.plans import bronze, silver
from claimstream.plans.gold import AS_OF

VALUATIONS = ("2026-10-01 00:00:00", "2026-11-01 00:00:00", "2026-12-01 00:00:00", "2027-01-01 00:00:00")


def claim_lifecycle_durations(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Where decided claims waited before their decision."""
    return history.lifecycle_durations(bronze.landing_log(spark, landing_dir, "claims"))


def policy_version_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every version of every policy and when it held, for audits and point-in-time joins."""
    return history.version_history(bronze.landing_log(spark, landing_dir, "policies"), POLICIES)


def claim_cover_at_opening(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each claim's cover by the terms that held when it opened, beside today's."""
    return history.cover_at_opening(
        silver.full_load(spark, landing_dir, "claims", ["claim_id", "policy_id", "opened_at"]),
        bronze.landing_log(spark, landing_dir, "policies"),
        silver.full_load(spark, landing_dir, "policies", ["policy_id", "status", "start_date", "end_date"]))


def policy_exposure_by_state(spark: SparkSession, landing_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Where active coverage and open claims concentrate."""
    return portfolio.exposure_by_state(
        silver.full_load(spark, landing_dir, "customers", ["customer_id", "state"]),
        silver.full_load(spark, landing_dir, "policies", ["policy_id", "customer_id", "insurance_type", "start_date",
                                                          "end_date", "coverage_amount", "status"]),
        silver.full_load(spark, landing_dir, "claims", ["policy_id", "estimated_amount", "status"]), as_of)


def fraud_signal_precision(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How often signalled claims end denied, to tune signal thresholds."""
    return portfolio.signal_precision(
        silver.full_load(spark, landing_dir, "fraud_signals", ["claim_id", "signal_type", "fraud_score"]),
        silver.full_load(spark, landing_dir, "claims", ["claim_id", "status"]))


def claim_development_by_month(spark: SparkSession, landing_dir: str,
                               valuations: Sequence[str] = VALUATIONS) -> DataFrame:
    """How each opening month's claims develop from one valuation to the next, for setting reserves."""
    return portfolio.development_by_month(
        silver.valued_load(spark, landing_dir, "claims", valuations,
                           ["claim_id", "opened_at", "estimated_amount", "status"]),
        silver.valued_load(spark, landing_dir, "payments", valuations, ["claim_id", "paid_amount"]))
