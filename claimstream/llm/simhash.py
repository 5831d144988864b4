"""Near-duplicate documents by SimHash, found with meet-in-the-middle ball hashing.

Two fingerprints at most ``2 r`` bits apart have a common variant at most ``r``
bits from each.  Every fingerprint therefore stands for all its variants within
half the distance, and fingerprints that share a variant are neighbours.
Variants are shuffled by their leading bits: a fingerprint goes to every leading
part it can reach, and the variants below that part are listed where they meet.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from claimstream.llm import components, tables

WORDS, DISTANCE = 4, 4
#: Variants listed at once in a task; larger groups are halved by their next bit.
VARIANTS_AT_ONCE = 400_000


def fingerprint(text: str | None, words: int = WORDS) -> int:
    """64-bit SimHash of a text's shingles of ``words`` words, repeats included.

    A-Z count as a-z and words are separated by ASCII white space.  A text
    with fewer words is one shingle; without any word the result is 0.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    line = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    count = max(1, len(tokens) - words + 1)
    last = ends[min(words, len(tokens)) - 1:]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(line[i:j], 42) for i, j in zip(starts[:count].tolist(), last.tolist())])
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 16):
        part = np.frombuffer(hashes, np.uint8, min(1 << 16, count - at) * 8, at * 8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > count).tobytes(), "big")


def fingerprint_column(text, words: int = WORDS):
    """:func:`fingerprint` of a string column, as a signed 64-bit number."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(x, words) for x in texts], np.uint64).view(np.int64))

    return simhash(text)


def _flips(bits: range, most: int) -> np.ndarray:
    """Every mask with at most ``most`` of the given bits set."""
    return np.array([sum(1 << b for b in some) for n in range(most + 1) for some in combinations(bits, n)], np.uint64)


def _shared_variants(prints: np.ndarray, left: np.ndarray, low: int):
    """Pairs (of positions in ``prints``) that share a variant.  ``left`` says how many of the
    ``low`` lowest bits each may still flip; the bits above are settled."""
    if len(prints) < 2:
        return
    size = sum(comb(low, n) * int((left >= n).sum()) for n in range(int(left.max()) + 1))
    if size > VARIANTS_AT_ONCE and low > 1:
        bit = (prints >> np.uint64(low - 1)) & np.uint64(1)
        for value in (0, 1):
            rest = left - (bit != value)
            near = np.flatnonzero(rest >= 0)
            for a, b in _shared_variants(prints[near], rest[near], low - 1):
                yield near[a], near[b]
        return
    variants, holders = [], []
    for most in range(int(left.max()) + 1):
        own = np.flatnonzero(left == most)
        masks = _flips(range(low), most)
        variants.append(((prints[own] & np.uint64((1 << low) - 1))[:, None] ^ masks).ravel())
        holders.append(np.repeat(own, len(masks)))
    variants, holders = np.concatenate(variants), np.concatenate(holders)
    order = np.argsort(variants)
    variants, holders = variants[order], holders[order]
    same = variants[1:] == variants[:-1]
    pairs = np.unique(holders[:-1][same] * len(prints) + holders[1:][same])
    yield pairs // len(prints), pairs % len(prints)


def _links_below(distance: int, lead: int):
    """For fingerprints that reach the same leading part: links that join all neighbours."""
    def links(group: pd.DataFrame) -> pd.DataFrame:
        prints = np.sort(group["print"].to_numpy().view(np.uint64))
        used = np.bitwise_count((prints >> np.uint64(64 - lead)) ^ np.uint64(group["lead"].iloc[0]))
        label = np.arange(len(prints))
        for a, b in _shared_variants(prints, distance // 2 - used.astype(np.int64), 64 - lead):
            near = np.bitwise_count(prints[a] ^ prints[b]) <= distance
            label = components.roots(len(prints), np.concatenate((np.arange(len(prints)), a[near])),
                                     np.concatenate((label, b[near])))
        moved = np.flatnonzero(label != np.arange(len(prints)))
        return pd.DataFrame({"a": prints[moved].view(np.int64), "b": prints[label[moved]].view(np.int64)})

    return links


def neighbour_links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints (distinct, column ``print``) at most
    ``distance`` (an even number) bits apart.

    Neighbours are joined in chains rather than listed as all pairs.  The number of
    leading bits follows the number of fingerprints, so groups stay about the same size.
    """
    if distance % 2:
        raise ValueError("distance must be even")
    lead = min(32, max(6, (prints.count() // 1000).bit_length()))
    reach = F.array([F.lit(int(m)) for m in _flips(range(lead), distance // 2)])
    sent = prints.select("print", F.explode(reach).alias("mask")).select(
        "print", F.shiftrightunsigned("print", 64 - lead).bitwiseXOR(F.col("mask")).alias("lead"))
    return sent.groupBy("lead").applyInPandas(_links_below(distance, lead), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words: int = WORDS, distance: int = DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` that can be reached over
    fingerprints at most ``distance`` bits apart.  Null texts count as empty;
    all texts without words share fingerprint 0.  Repeated rows stay repeated,
    a null ``doc_id`` gets its group's smallest id, an empty table gives an
    empty result, and other columns are ignored.
    """
    prints = tables.materialize(docs.select("doc_id", fingerprint_column(F.col("text"), words).alias("print")))
    firsts = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    found = components.connected(neighbour_links(firsts.select("print"), distance)).toDF("print", "component")
    grouped = firsts.join(found, "print", "left").withColumn("component", F.coalesce("component", "print"))
    least = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    by_print = grouped.join(least, "component").select("print", "component_id")
    return prints.join(by_print, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, words: int = WORDS, distance: int = DISTANCE) -> DataFrame:
    """The documents with one row, of the smallest ``doc_id``, left of each group of near duplicates.

    Rows are told apart by a number of their own, so ids may be null or repeated; a row
    with a null ``doc_id`` stays only if its group has no other.
    """
    row = tables.free_name(docs, "row")
    rows = tables.numbered(docs, row)
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("row"))
    groups = near_duplicates(rows.select(rank.alias("doc_id"), "text"), words, distance)
    copies = groups.where("doc_id.row <> component_id.row").select(F.col("doc_id.row").alias(row))
    return rows.join(copies, row, "left_anti").select(docs.columns)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(tables.read(spark, folder, "documents"))
