"""Columns whose names the operators might use themselves stay as they are, and short items are found."""

import pytest
from pyspark.sql import functions as F

from claimstream.llm import decontamination, personal_data, quality, simhash, url_rules

NAMES = ["row", "_row", "Row_", "found", "_found", "all_spans", "spans", "base_spans", "score", "best", "hash", "words"]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: a copy, an address and a benchmark question, with a column for each name."""
    texts = ["one two three four five six", "one two three four five six", "write to me@example.org",
             "so what is the capital of France today", "capital gains"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return rows.select("*", *[F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in NAMES])


def _others(df):
    return {row.doc_id: tuple(row[name] for name in NAMES) for row in df.collect()}


def test_stages_leave_other_columns_alone(spark, docs):
    whole = _others(docs)
    items = spark.createDataFrame([(1, "What is the capital of France?"), (2, "capital gains")], "item_id long, text string")
    for out, gone in [(simhash.keep_first(docs), {1}), (decontamination.without_benchmark(docs, items), {3, 4}),
                      (personal_data.redacted(docs), set())]:
        assert out.columns == docs.columns
        assert _others(out) == {i: values for i, values in whole.items() if i not in gone}
    assert "[EMAIL]" in personal_data.redacted(docs).where("doc_id = 2").first().text


def test_quality_leaves_other_columns_alone(spark, docs, monkeypatch):
    monkeypatch.setattr(quality, "learned", lambda docs, labels: None)
    monkeypatch.setattr(quality, "scored", lambda df, _: df.withColumn("score", F.contains("text", F.lit("one")).cast("double")))
    out = quality.keep_good(docs, None, None)
    assert out.columns == docs.columns and _others(out) == {i: v for i, v in _others(docs).items() if i < 2}


def test_url_rules_leave_other_columns_alone(spark, docs):
    pages = docs.select("doc_id", F.lit("http://a.net/x").alias("url"), *NAMES)
    rules = spark.createDataFrame(url_rules.RULES, "action string, host string, path string")
    out = url_rules.judged(pages, rules)
    assert _others(out) == _others(docs) and {r.verdict for r in out.collect()} == {"block"}


def test_short_items_are_found_in_long_documents(spark):
    items = spark.createDataFrame([(1, "Quito"), (2, "blue whale"), (3, "a b c d e f")], "item_id long, text string")
    texts = [(1, "x " * 50 + "the blue whale, in Quito" + " y" * 50), (2, "whale blue"), (3, "a b c d"), (4, "blue-whale")]
    found = decontamination.contained_items(spark.createDataFrame(texts, "doc_id long, text string"), items)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (1, 2), (4, 2)}
