"""Hard negatives for training embeddings: rows of other labels that an anchor takes for almost as near as its own.

Anchors in similar directions share one list of candidates.  By the angles to the centre
of such a cluster, no member's product with a candidate exceeds a bound, and the list is
sorted by this bound once.  Each member walks the list from the top and stops as soon as the bound
shows that nothing further down can enter its result, so results are exact.

Anchors and candidates meet in cells: a slice of the candidates and a group of the anchors.  The number of
cells follows the number of rows, so that a cell fits into a task's memory at any size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from claimstream.llm import tables
from claimstream.llm.vectors import matrix, usable

SCALE, POSITIVES, NEGATIVES = 256, 5, 5
#: A negative's score lies between these percentages of the positive's.
LEAST, MOST = 80, 100
#: Candidates in a cell, at least, and components of a cell's candidates or anchors, at most.
SLICE, COMPONENTS = 4096, 12_000_000
#: Anchors that share a list, about, and steps of a walk.
CLUSTER, FIRST_STEP, STEP, WALKERS = 32, 256, 4096, 512


def _first(owner: np.ndarray, score: np.ndarray, ids: np.ndarray, row: np.ndarray, keep: int) -> np.ndarray:
    """Positions of each owner's ``keep`` highest scores, ties by smaller id."""
    order = np.lexsort((row, ids, -score, owner))
    starts = np.flatnonzero(np.diff(owner[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    return order[rank < keep]


def _cosines(rows: np.ndarray, sizes: np.ndarray, centre: np.ndarray, slack: float) -> np.ndarray:
    """Cosines of the angles to ``centre``, moved by more than rounding can be off."""
    return np.clip(rows @ centre.astype(rows.dtype) / np.maximum(sizes, 1e-9) + slack, -1, 1)


def walk(anchors: np.ndarray, anchor_ids: np.ndarray, anchor_labels: np.ndarray, lowest: np.ndarray,
         highest: np.ndarray, rows: np.ndarray, ids: np.ndarray, labels: np.ndarray, same: bool, keep: int):
    """The best ``keep`` rows of the same (or another) label for each anchor and range of scores.

    ``lowest`` and ``highest`` have a column for each range.  Returns the number of the anchor times the number of
    ranges plus that of the range, the row and the score of each hit.
    """
    sizes, anchor_sizes = (np.linalg.norm(x.astype(np.float64), axis=1) for x in (rows, anchors))
    units = (anchors / np.maximum(anchor_sizes, 1e-9)[:, None]).astype(anchors.dtype)
    leaders = units[::CLUSTER]
    cluster = np.concatenate([(units[i:i + WALKERS] @ leaders.T).argmax(1) for i in range(0, len(units), WALKERS)])
    ranges, found = lowest.shape[1], []
    for members in np.split(np.argsort(cluster, kind="stable"), np.cumsum(np.bincount(cluster))[:-1]):
        if not len(members):
            continue
        centre = units[members].mean(0)
        centre /= max(np.linalg.norm(centre), 1e-9)
        spread = np.arccos(_cosines(anchors[members], anchor_sizes[members], centre, -1e-5)).max()
        angle = np.maximum(np.arccos(_cosines(rows, sizes, centre, 1e-5)) - spread, 0)
        bound = sizes * (np.cos(angle) + 1e-6)
        shared = np.argsort(-bound)
        for some in np.array_split(members, -(-len(members) // WALKERS)):
            def scored(own: np.ndarray, part: np.ndarray):
                mine = some[own]
                fits = (anchor_labels[mine][:, None] == labels[part]) == same
                return ((anchors[mine] @ rows[part].T).astype(np.float64),
                        fits & (anchor_ids[mine][:, None] != ids[part]))

            owner, row, score = _walk_list(scored, shared, bound, anchor_sizes[some], lowest[some], highest[some],
                                           ids, keep)
            found.append((some[owner // ranges] * ranges + owner % ranges, row, score))
    return tuple(map(np.concatenate, zip(*found)))


def _walk_list(scored, shared: np.ndarray, bound: np.ndarray, sizes: np.ndarray, lowest: np.ndarray,
               highest: np.ndarray, ids: np.ndarray, keep: int):
    """Let anchors of one cluster walk the ``shared`` list until no further row can enter their results."""
    ranges = lowest.shape[1]
    owner, row, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    needed, going = lowest.copy(), np.arange(len(sizes))
    at, step = 0, FIRST_STEP
    while at < len(shared):
        going = going[bound[shared[at]] * sizes[going] + 1e-6 >= needed[going].min(1)]
        if not len(going):
            break
        some = shared[at:at + step]
        scores, fits = scored(going, some)
        for k in range(ranges):
            open_ = np.where(fits & (scores <= highest[going, k][:, None]), scores, -np.inf)
            least = needed[going, k]
            if len(some) > keep:
                least = np.maximum(least, np.partition(open_, -keep, axis=1)[:, -keep])
            i, j = np.nonzero((open_ >= least[:, None]) & (open_ > -np.inf))
            owner, row = np.append(owner, going[i] * ranges + k), np.append(row, some[j])
            score = np.append(score, open_[i, j])
        best = _first(owner, score, ids[row], row, keep)
        owner, row, score = owner[best], row[best], score[best]
        full = np.flatnonzero(np.bincount(owner, minlength=1) == keep)
        needed.reshape(-1)[full] = score[np.searchsorted(owner, full, "right") - 1]
        at, step = at + step, min(2 * step, STEP)
    return owner, row, score


def _exact(*parts: np.ndarray) -> list[np.ndarray]:
    """Whole numbers as floats whose products are exact: no sum on the way exceeds the product of two lengths."""
    longest = max((np.einsum("ij,ij->i", x, x).max(initial=0) for x in parts))
    return [x.astype(np.float32 if longest < 2 ** 24 else np.float64) for x in parts]


def _codes(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Values as numbers that are equal where the values are."""
    values = pa.chunked_array([c for column in columns for c in column.chunks], columns[0].type)
    codes = values.combine_chunks().dictionary_encode().indices.to_numpy(zero_copy_only=False)
    return np.split(codes, np.cumsum([len(c) for c in columns])[:-1])


def _cells(anchors: DataFrame, rows: DataFrame, same: bool, keep: int, scale: int) -> DataFrame:
    """``anchor_id``, ``range``, ``vec_id`` and ``score``: each cell's best rows for each of the anchors' ``ranges``."""
    size = rows.agg(F.count("*").alias("rows"), F.max(F.size("embedding")).alias("length")).first()
    many = anchors.count()
    fits = max(1, COMPONENTS // (size.length or 1))
    slices = max(1, -(-size.rows // min(max(SLICE, many), fits)))
    groups = max(1, -(-many // fits))

    def search(own: pa.Table, others: pa.Table) -> pa.Table:
        columns = [pa.array([], pa.int64())] * 4
        if own.num_rows and others.num_rows:
            points, candidates = _exact(matrix(own["embedding"], scale), matrix(others["embedding"], scale))
            own_labels, labels = _codes(own["label"], others["label"])
            ids, own_ids = others["vec_id"].to_numpy(), own["vec_id"].to_numpy()
            ranges = own["ranges"].to_pylist()
            width = max(map(len, ranges))
            limits = np.full((2, len(ranges), width), np.inf)
            limits[1] = -np.inf  # no score lies in a range that an anchor does not have
            for i, some in enumerate(ranges):
                for k, (low, high) in enumerate((r["low"], r["high"]) for r in some):
                    limits[:, i, k] = (-np.inf if low is None else low), (np.inf if high is None else high)
            owner, row, score = walk(points, own_ids, own_labels, limits[0], limits[1], candidates, ids, labels, same,
                                     keep)
            columns = [own_ids[owner // width], owner % width, ids[row], score.astype(np.int64)]
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                    ["anchor_id", "range", "vec_id", "score"])

    cell = ["length", "slice", "group"]
    spread = lambda n, seed: F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    length = F.size("embedding").alias("length")
    left = anchors.select("*", length, spread(groups, 1).alias("group"), every(slices).alias("slice"))
    right = rows.select("vec_id", "label", "embedding", length, spread(slices, 2).alias("slice"),
                        every(groups).alias("group"))
    return left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(
        search, "anchor_id long, range long, vec_id long, score long")


def _ranked(found: DataFrame, keep: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least: int = LEAST, most: int = MOST, scale: int = SCALE) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``anchor`` tells which rows of ``vectors`` (``vec_id``, ``label``, ``embedding``) are anchors.  A score is the
    inner product of vectors whose components count as ``floor(scale * x)``; higher ones come first, ties by smaller
    ``vec_id``.  An anchor's positives are its first rows of the same label.  For each of them come the first rows of
    other labels that score from ``least`` to ``most`` percent of it.

    Rows without ``vec_id`` or label take no part, nor do vectors that are null, empty, or hold a null, infinite or
    NaN component or one beyond 16,384.  Vectors are compared with those of equal length.  A row is never
    compared with its own ``vec_id``; of anchors that repeat one, the least counts, while other repeated rows all
    count.  Other columns are ignored.
    """
    kept = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("embedding"))))
    rows = kept.select(F.col("vec_id").cast("long"), "label", "embedding")
    anchors = (kept.where(anchor).groupBy(F.col("vec_id").cast("long").alias("vec_id"))
               .agg(F.min(F.struct("label", "embedding")).alias("own")).select("vec_id", "own.*"))
    anyone = F.array(F.struct(F.lit(None).cast("long").alias("low"), F.lit(None).cast("long").alias("high")))
    found = tables.materialize(_ranked(_cells(anchors.withColumn("ranges", anyone), rows, True, positives, scale),
                                       positives))
    own = (found.groupBy(F.col("anchor_id").alias("vec_id"))
           .agg(F.array_sort(F.collect_list(F.struct("rank", F.ceil(F.col("score") * least / 100).alias("low"),
                                                     F.floor(F.col("score") * most / 100).alias("high"))))
                .alias("ranges")))
    worse = _ranked(_cells(anchors.join(own, "vec_id"), rows, False, negatives, scale), negatives)
    return (worse.select("anchor_id", (F.col("range") + 1).alias("place"), "rank", F.col("vec_id").alias("negative_id"),
                         F.col("score").alias("negative_score"))
            .join(found.select("anchor_id", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"),
                               F.col("score").alias("positive_score")), ["anchor_id", "place"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
