"""Physical plans of the batch jobs: JVM-only, no pair enumeration, and
filters and column pruning reaching the Parquet scans."""

from __future__ import annotations

import re

import pytest

from claimstream.operators import cdc, propensity
from claimstream.plans import bronze, silver
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF",
             "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_building_stays_in_the_jvm(spark, sf0001):
    feats = propensity.claim_features(silver.full_load(spark, sf0001, "claims"),
                                      silver.full_load(spark, sf0001, "policies"),
                                      silver.full_load(spark, sf0001, "fraud_signals"))
    plan = _plan(feats)
    assert not any(op in plan for op in FORBIDDEN)


def test_time_filter_reaches_the_scan(spark, sf0001):
    df = bronze.landing_log(spark, sf0001, "claims").where("op_type = 'D'")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(op_type), EqualTo(op_type,D)]" in plan


def test_point_in_time_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(bronze.claims_as_of(spark, sf0001, "2026-11-15 00:00:00"))
    assert "LessThanOrEqual(op_ts,2026-11-15 00:00:00.999999999)" in plan


def test_merge_windows_carry_no_images(spark, sf0001):
    log = bronze.landing_log(spark, sf0001, "claims")
    state = bronze.full_load_claims(spark, sf0001)
    for df in (cdc.cdc_merge(state, log, ["id"]), cdc.change_feed(state, log, ["id"])):
        windows = [line for line in _plan(df).splitlines() if re.search(r"\bWindow \[", line)]
        assert windows and not any("_img" in line or "description" in line for line in windows)
