"""Benchmark items inside training documents, by size-partitioned MinHash containment.

An item is short and a document may be long, so their similarity as sets is low
even where the document quotes the whole item.  What counts is containment: the
share of the item's shingles that the document holds.  Items are partitioned by
size, and each size class fixes how many least hashes of an item (its MinHash
sketch) are searched: so many that a document with the required share of the
shingles must hold one of them.  Candidates are then verified on the shingles
themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from claimstream.llm import tables

SHINGLE_WORDS, CONTAINMENT = 5, 0.8
#: Characters of scripts that put no spaces between words.
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def units_of(text: Column) -> Column:
    """Words, and single characters of scripts without spaces."""
    return words_of(F.regexp_replace(text, UNSPACED, " $1 "))


def _each_shingle(words: Column, length: int, make) -> Column:
    """``make`` of the words of each shingle of ``length`` words; a text with fewer words has none."""
    last = F.size(words) - length
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: make(
        *(F.get(words, i + k) for k in range(length))))).otherwise(F.array())


def _shingles(words: Column, lengths: list[int], make) -> Column:
    return F.flatten(F.array(*[_each_shingle(words, length, make) for length in lengths]))


def _joined(*words: Column) -> Column:
    return F.concat_ws(" ", *words)


def _of_item(make) -> Column:
    """The distinct shingles of an item, which are as long as the whole item if that is short."""
    words = F.col("words")
    return F.array_distinct(F.coalesce(*[
        F.when(F.size(words) == length, _each_shingle(words, length, make)) for length in range(1, SHINGLE_WORDS)],
        _each_shingle(words, SHINGLE_WORDS, make)))


def _sketches(items: DataFrame, containment: float) -> DataFrame:
    """The least hashes of each item, as many as its size class (up to a power of two) needs."""
    sized = items.withColumn("hashes", F.array_sort(_of_item(F.xxhash64)))
    largest = F.pow(F.lit(2), F.ceil(F.log2(F.size("hashes"))))
    enough = (largest - F.ceil(largest * containment - 1e-9) + 2).cast("int")
    return sized.select("item_key", F.explode(F.slice("hashes", F.lit(1), enough)).alias("shingle"))


def contained_items(docs: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``doc_id``, ``item_id`` and ``containment`` for each benchmark item of which a document holds
    at least that share of the distinct five-word shingles.

    Case and punctuation don't matter.  Null or empty texts hold nothing and are
    held nowhere; an item of under five words is found where a document holds all of it in a row.  In
    scripts without spaces each character counts as a word.  Repeated rows count once, and of items with one id
    the best counts.
    """
    items = (benchmark.select("item_id", units_of(F.col("text")).alias("words")).where(F.size("words") > 0)
             .withColumn("item_key", F.xxhash64("item_id", "words")).dropDuplicates(["item_id", "words"]))
    lengths = sorted(row.length for row in items.select(F.least(F.size("words"), F.lit(SHINGLE_WORDS)).alias("length"))
                     .distinct().collect()) or [SHINGLE_WORDS]  # five at most
    texts = docs.where("doc_id is not null").select("doc_id", "text")

    def shingles(some: DataFrame, make) -> DataFrame:
        words = some.select("doc_id", units_of(F.col("text")).alias("words"))  # split once, not for each shingle
        return words.select("doc_id", F.explode(_shingles(F.col("words"), lengths, make)).alias("shingle"))

    # written down, so that its size decides how it meets the texts, and they are searched once
    candidates = tables.written(
        shingles(texts, F.xxhash64).join(_sketches(items, containment), "shingle").select("doc_id", "item_key").distinct())
    wanted = items.select("item_key", "item_id", F.explode(_of_item(_joined)).alias("shingle"))
    sizes = wanted.groupBy("item_key").agg(F.count("*").alias("size"))
    suspects = texts.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    held = (shingles(suspects, _joined).join(wanted, "shingle").distinct()
            .groupBy("doc_id", "item_id", "item_key").agg(F.count("*").alias("held")))
    return (held.join(candidates, ["doc_id", "item_key"], "left_semi").join(sizes, "item_key")
            .withColumn("containment", F.col("held") / F.col("size")).where(F.col("containment") >= containment)
            .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment")))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item.

    Each row is judged by its own text, so ids may be null or repeated.
    """
    row = tables.free_name(docs, "row")
    rows = docs.withColumn(row, F.xxhash64("doc_id", "text"))  # equal rows share their verdict
    leaks = tables.written(contained_items(rows.select(F.col(row).alias("doc_id"), "text"), benchmark)
                           .select(F.col("doc_id").alias(row)).distinct())
    return rows.join(leaks, row, "left_anti").select(docs.columns)


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``documents`` that holds an item of ``benchmark``."""
    return contained_items(tables.read(spark, folder, "documents"), tables.read(spark, folder, "benchmark"))
