"""Small silver-shaped tables for hand-worked cases.

Names, tax ids, addresses and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from claimstream.catalog import TABLES
from claimstream.plans.silver import silver_schema

AS_OF = "2027-01-01 00:00:00"
AS_OF_TS = dt.datetime(2027, 1, 1)


def ago(**kw) -> dt.datetime:
    return AS_OF_TS - dt.timedelta(**kw)


DEFAULTS = {
    "claims": dict(policy_id=1, opened_at=ago(hours=2), claim_type="COLISAO", estimated_amount=1000.0,
                   latitude=-23.5, longitude=-46.6, address="RUA A", channel="APP", status="ABERTO",
                   description="", captured_at=ago(hours=2)),
    "policies": dict(customer_id=1, insurance_type="AUTO", start_date=dt.date(2026, 6, 1), end_date=dt.date(2027, 6, 1),
                     premium=100.0, coverage_amount=100000.0, status="ATIVA", risk_score=50.0,
                     captured_at=ago(days=100)),
    "customers": dict(name="ANA", tax_id="1", birth_date=dt.date(1990, 1, 1), city="SAO PAULO", state="SP",
                      tenure_months=10, acquisition_channel="APP", captured_at=ago(days=100)),
    "payments": dict(claim_id=1, paid_amount=10.0, paid_date=dt.date(2026, 12, 30), method="PIX",
                     captured_at=ago(days=1)),
    "fraud_signals": dict(claim_id=1, signal_type="X", fraud_score=0.0, captured_at=ago(minutes=5)),
}


def table(spark: SparkSession, name: str, rows: list[dict]):
    """A silver table of ``name`` from partial rows; missing columns take defaults."""
    t = TABLES[name]
    schema = silver_schema(spark, t)
    full = []
    for i, r in enumerate(rows, start=1):
        row = {t.silver_key: i, **DEFAULTS[name], **r}
        full.append(tuple(row[f.name] for f in schema.fields))
    return spark.createDataFrame(full, schema)
