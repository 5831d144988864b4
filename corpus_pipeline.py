"""From crawled documents to token ids: the stages that a training corpus goes through.

Each stage takes the documents that the one before it kept, and the folder with the
other tables.  ``run`` writes every stage's result to the session's shared checkpoint
folder and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimstream.llm import bpe, decontamination, personal_data, quality, simhash, tables
from claimstream.session import new_work_dir


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.keep_good(docs, tables.read(spark, folder, "documents"), tables.read(spark, folder, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_first(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.without_benchmark(docs, tables.read(spark, folder, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    return personal_data.redacted(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turn texts into packed token ids, with little memory as executors are full from earlier stages."""
    return bpe.encoded(docs, bpe.rank_file(), remembered=100_000).drop("text")


STAGES = [
    ("quality", drop_poor),
    ("near copies", drop_near_copies),
    ("decontamination", drop_benchmark),
    ("personal data", redact_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs, work = tables.read(spark, folder, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/stage={number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
