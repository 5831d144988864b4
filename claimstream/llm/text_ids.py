"""Integer ids that name one text each, in the order of the documents' own ids."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import IntegralType

from claimstream.llm import tables


def single_texts(docs: DataFrame) -> tuple[DataFrame, int, DataFrame | None]:
    """``doc_id`` and ``text`` of ``docs`` with integer ids that never stand for two different texts.

    Rows without an id are left out.  Ids that already are such integers stay.  Otherwise
    texts get new ids: all bits but the lowest few number the documents in the order of their
    own ids, and the lowest tell the texts of one document apart.  Returns the texts, how
    many those lowest bits are, and the ``own_id`` of every new ``doc_id``, if there are new ones.
    """
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    hashed = F.xxhash64(F.coalesce("text", F.lit(""))).alias("hash")
    if isinstance(docs.schema["doc_id"].dataType, IntegralType):
        several = texts.select("doc_id", hashed).groupBy("doc_id").agg(F.min("hash").alias("a"), F.max("hash").alias("b"))
        if several.where("a <> b").isEmpty():
            return texts, 0, None
    # places in the order of ids and hashes, so that even one id with very many texts is spread over tasks
    pairs = tables.materialize(
        texts.select("doc_id", hashed).distinct().repartitionByRange("doc_id", "hash").sortWithinPartitions("doc_id", "hash")
        .select("*", F.spark_partition_id().alias("part"),
                F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("at")))
    parts = pairs.groupBy("part").count().orderBy("part").collect()
    starts = docs.sparkSession.createDataFrame(
        list(zip([p["part"] for p in parts], accumulate([0, *(p["count"] for p in parts)]))), "part int, start long")
    placed = pairs.join(F.broadcast(starts), "part").select("doc_id", "hash", (F.col("start") + F.col("at")).alias("place"))
    first = placed.groupBy("doc_id").agg(F.min("place").alias("first"), F.count("*").alias("many"))
    bits = max(0, (first.agg(F.max("many")).first()[0] or 1) - 1).bit_length()
    number = F.shiftleft("first", bits) + F.col("place") - F.col("first")
    ids = tables.written(placed.join(first, "doc_id").select("doc_id", "hash", number.alias("number")))
    single = texts.select("*", hashed).join(ids, ["doc_id", "hash"]).select(F.col("number").alias("doc_id"), "text")
    return tables.written(single), bits, ids.select(F.col("number").alias("doc_id"), F.col("doc_id").alias("own_id"))


def with_own_ids(found: DataFrame, ids: DataFrame | None) -> DataFrame:
    """``found`` with the documents' own ids in place of those that :func:`single_texts` gave."""
    if ids is None:
        return found
    rest = [c for c in found.columns if c != "doc_id"]
    return found.join(ids, "doc_id").select(F.col("own_id").alias("doc_id"), *rest)
