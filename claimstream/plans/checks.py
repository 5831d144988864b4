"""Load and data-quality checks over a landing folder: row counts, replayed
deliveries, unparsable time text, orphan references and capture volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimstream.catalog import TABLES
from claimstream.operators import operations, validation
from claimstream.plans import bronze, silver


def table_row_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    return operations.row_counts({n: silver.full_load(spark, landing_dir, n, [t.silver_key]) for n, t in TABLES.items()})


def _logs(spark: SparkSession, landing_dir: str) -> dict[str, DataFrame]:
    return {t.landing: bronze.landing_log(spark, landing_dir, n) for n, t in TABLES.items()}


def replayed_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    return validation.replayed_changes(_logs(spark, landing_dir))


def unparsable_times(spark: SparkSession, landing_dir: str) -> DataFrame:
    return validation.unparsable_times(_logs(spark, landing_dir))


def capture_throughput(spark: SparkSession, landing_dir: str) -> DataFrame:
    return validation.capture_throughput(_logs(spark, landing_dir))


def orphan_references(spark: SparkSession, landing_dir: str) -> DataFrame:
    needed = {name: [t.silver_key] for name, t in TABLES.items()}
    for child, column, _, _ in validation.relations():
        if column not in needed[child]:
            needed[child].append(column)
    return validation.orphan_references({n: silver.full_load(spark, landing_dir, n, c) for n, c in needed.items()})
