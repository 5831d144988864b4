"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

The nearest entry is found by slicing and intersecting.  For each dimension the
entries' coordinates are sorted, and every prefix of that order carries a bitmask of the
entries in it.  The distance to any entry is a first radius: nearer entries lie within it
in every dimension, so in each dimension they fill a range of the sorted order.  The masks
of these ranges, combined by AND, leave exactly the entries inside the box around the point, and
only to these is the distance computed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from claimstream.llm import tables
from claimstream.llm.vectors import matrix, of_length, usable

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Entries that one mask holds.
MASK = 64


def _distance(points: np.ndarray, entry: np.ndarray) -> np.ndarray:
    apart = points - entry
    return np.einsum("ij,ij->i", apart, apart)


def boxed_entries(points: np.ndarray, radius: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """For each point, a mask of the entries (at most 64) no farther than ``radius`` in any dimension."""
    found = np.full(len(points), ~np.uint64(0))
    bits = np.uint64(1) << np.arange(len(entries), dtype=np.uint64)
    for place, column in zip(points.T, entries.T):
        order = np.argsort(column, kind="stable")
        prefixes = np.concatenate(([np.uint64(0)], np.bitwise_or.accumulate(bits[order])))
        first = np.searchsorted(column[order], place - radius, "left")
        last = np.searchsorted(column[order], place + radius, "right")
        found &= prefixes[last] ^ prefixes[first]
    return found


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each point's nearest entry (of equally near ones the first) and the squared distance."""
    widest = np.ptp(entries, axis=0).argmax()
    order = np.argsort(entries[:, widest], kind="stable")
    guess = np.searchsorted(entries[order, widest], points[:, widest])
    best = order[np.minimum(guess, len(entries) - 1)]
    least = _distance(points, entries[best])
    for begin in range(0, len(entries), MASK):
        some = entries[begin:begin + MASK]
        inside = boxed_entries(points, np.sqrt(least).astype(np.int64) + 1, some)
        for k, entry in enumerate(some):
            rows = np.flatnonzero(inside & (np.uint64(1) << np.uint64(k)))
            distance = _distance(points[rows], entry)
            closer = (distance < least[rows]) | ((distance == least[rows]) & (begin + k < best[rows]))
            best[rows[closer]], least[rows[closer]] = begin + k, distance[closer]
    return best, least


def learn_codebooks(vectors: DataFrame, start: np.ndarray, rounds: int = ROUNDS, scale: int = SCALE) -> np.ndarray:
    """Codebooks (part, entry, position) after ``rounds`` of assigning all parts and moving the entries to their means.

    A task sends one row for each number in the codebooks, whatever it reads.
    """
    books = start
    for _ in range(rounds):
        books = _moved(vectors, books, scale)
    return books


def _moved(vectors: DataFrame, books: np.ndarray, scale: int) -> np.ndarray:
    parts, entries, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            points = matrix(batch.column(0), scale).reshape(-1, parts, width)
            for part in range(parts):
                chosen, _ = nearest(points[:, part], books[part])
                np.add.at(total[part], chosen, np.pad(points[:, part], ((0, 0), (0, 1)), constant_values=1))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at])], ["place", "total"])

    total = np.zeros(parts * entries * (width + 1), np.int64)
    for row in (vectors.select("embedding").mapInArrow(sums, "place long, total long")
                .groupBy("place").agg(F.sum("total").alias("total")).collect()):
        total[row.place] = row.total
    total = total.reshape(parts, entries, width + 1)
    count = total[:, :, width:]
    return np.where(count > 0, total[:, :, :width] // np.maximum(count, 1), books)


def encoded(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
            scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``label``, ``code`` (a list with an entry's number for each part) and ``error`` (the squared
    distance to these entries), and the codebooks.

    Components count as ``floor(scale * x)``.  The first entries are the parts of the vectors with the smallest
    ``vec_id``; of fewer vectors there are fewer entries.  Vectors that are null or empty, or hold a null,
    infinite or NaN component or one beyond 16,384, are left out, and so are those that can't be cut into equal
    parts or differ in length from the one with the smallest ``vec_id``.  Repeated rows all count; rows without
    ``vec_id`` count as the last.  Other columns are ignored.
    """
    kept = vectors.select("vec_id", "label", "embedding").where(usable(F.col("embedding"))
                                                               & (F.size("embedding") % parts == 0))
    by_id = [F.col("vec_id").asc_nulls_last(), "embedding"]
    first = kept.orderBy(*by_id).first()
    length = len(first.embedding) if first else parts
    kept = of_length(kept, length)
    start = [row.embedding for row in kept.orderBy(*by_id).select("embedding").limit(entries).collect()]
    points = np.floor(np.array(start, np.float64).reshape(len(start), length) * scale).astype(np.int64)
    start = points.reshape(len(start), parts, length // parts).swapaxes(0, 1)
    books = learn_codebooks(kept, start, rounds, scale) if first else start

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = matrix(batch.column("embedding"), scale).reshape(batch.num_rows, parts, -1)
            codes, errors = zip(*(nearest(cut[:, part], books[part]) for part in range(parts)))
            ends = np.arange(0, (batch.num_rows + 1) * parts, parts, dtype=np.int32)
            code = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.stack(codes, 1).ravel().astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), code, pa.array(np.sum(errors, axis=0))],
                ["vec_id", "label", "code", "error"])

    kinds = ", ".join(f"{c} {kept.schema[c].dataType.simpleString()}" for c in ("vec_id", "label"))
    return kept.mapInArrow(encode, f"{kinds}, code array<int>, error long"), books


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all ``embeddings``, their errors, and the errors summed over each label."""
    found, books = encoded(tables.read(spark, folder, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    rows = tables.materialize(found)
    by_label = rows.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("code", lambda x: F.lower(F.lpad(F.hex(x), 2, "0"))), "")
    return (rows.join(by_label, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
