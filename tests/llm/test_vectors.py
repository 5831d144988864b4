"""Vector codes and hard negatives on small tables with odd rows, against plain restatements."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimstream.llm import hard_negatives, vector_codes

VECTORS = "vec_id long, embedding array<double>, label int, code string, slice int, score long"


def invented(seed: int, rows: int, size: int) -> list[tuple]:
    """Made-up vectors around a few centres, with repeated ones, ties, nulls and odd components."""
    r = np.random.default_rng(seed)
    centres = r.normal(size=(4, size))
    vectors = [(centres[i % 4] + r.normal(scale=0.6, size=size)).round(2).tolist() for i in range(rows)]
    for i in range(0, rows, 9):
        vectors[i] = vectors[rows // 2]
    vectors[3], vectors[5][1], vectors[7][0], vectors[11][2] = None, None, math.nan, math.inf
    vectors[13] = []
    return [(i, v, None if i % 17 == 4 else i % 3, "x", 1, 2) for i, v in enumerate(vectors)]


def whole(vector, scale):
    return [math.floor(scale * x) for x in vector]


def usable(row):
    return row[1] and all(x is not None and math.isfinite(x) for x in row[1])


@pytest.mark.parametrize("entries", [16, 70])
def test_codes_equal_plain_rounds(spark, entries):
    rows = invented(1, 300, 16)
    kept = sorted((i, whole(v, 4096)) for i, v, *_ in filter(usable, rows))
    books = [[v[p:p + 2] for _, v in kept[:entries]] for p in range(0, 16, 2)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))

    def assign(p, v):
        return min((apart(v[2 * p:2 * p + 2], e), k) for k, e in enumerate(books[p]))

    for _ in range(6):
        groups = [[[] for _ in range(entries)] for _ in range(8)]
        for _, v in kept:
            for p in range(8):
                groups[p][assign(p, v)[1]].append(v[2 * p:2 * p + 2])
        books = [[[sum(c) // len(c) for c in zip(*g)] if g else e for g, e in zip(groups[p], books[p])]
                 for p in range(8)]
    found, learned = vector_codes.encoded(spark.createDataFrame(rows, VECTORS), entries=entries)
    assert learned.tolist() == books
    got = {r.vec_id: (list(r.code), r.error) for r in found.collect()}
    best = {i: [assign(p, v) for p in range(8)] for i, v in kept}
    assert got == {i: ([k for _, k in b], sum(d for d, _ in b)) for i, b in best.items()}


def test_box_holds_all_entries_in_reach_and_no_other():
    r = np.random.default_rng(2)
    points, entries, radius = r.integers(-9, 9, (200, 3)), r.integers(-9, 9, (64, 3)), r.integers(0, 6, 200)
    masks = vector_codes.boxed_entries(points, radius, entries)
    inside = (abs(points[:, None] - entries) <= radius[:, None, None]).all(2)
    assert [[bool(int(m) >> k & 1) for k in range(64)] for m in masks] == inside.tolist()


def test_codes_of_no_or_few_vectors(spark):
    for rows in ([], invented(3, 20, 8)[:5], [(None, [1.0] * 8, None, "x", 1, 2)] * 3):
        found, _ = vector_codes.encoded(spark.createDataFrame(rows, VECTORS))
        assert found.count() == len(list(filter(usable, rows)))


def plain_negatives(rows, every):
    kept = [(i, whole(v, 256), l) for i, v, l, *_ in filter(usable, rows) if l is not None]
    for i, v, l in kept:
        if i % every:
            continue
        scores = sorted((-sum(a * b for a, b in zip(v, w)), j, m) for j, w, m in kept if j != i)
        for p, j, _ in [s for s in scores if s[2] == l][:5]:
            fits = [(n, k) for n, k, m in scores if m != l and -80 * p <= -100 * n <= -100 * p]
            yield from ((i, j, rank, k, -p, -n) for rank, (n, k) in enumerate(fits[:5], 1))


def test_hard_negatives_equal_plain_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "FIRST_STEP", 8)
    monkeypatch.setattr(hard_negatives, "CLUSTER", 4)
    for components in (hard_negatives.COMPONENTS, 300):  # one cell, and several slices and groups
        monkeypatch.setattr(hard_negatives, "COMPONENTS", components)
        rows = invented(4, 400, 12)
        found = hard_negatives.hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0)
        assert sorted(map(tuple, found.collect())) == sorted(plain_negatives(rows, 10))


def test_hard_negatives_of_odd_tables(spark):
    some = lambda rows: spark.createDataFrame(rows, VECTORS)
    mine = lambda rows: hard_negatives.hard_negatives(some(rows), F.col("vec_id") == 0).collect()
    assert mine([]) == []
    assert mine([(0, [1.0], 1, "x", 1, 2)]) == []
    assert mine([(None, [1.0], 1, "x", 1, 2), (0, [0.0], 1, "x", 1, 2), (1, [1.0, 2.0], 1, "x", 1, 2)]) == []
    # equal vectors tie by id; scores of 0 fit each other
    rows = [(0, [0.0], 1, "x", 1, 2), (2, [1.0], 1, "x", 1, 2), *[(i, [1.0], 2, "x", 1, 2) for i in (9, 8, 7, 6, 5, 4)]]
    assert {r.rank: r.negative_id for r in mine(rows)} == {1: 4, 2: 5, 3: 6, 4: 7, 5: 8}


def test_walk_stops_before_the_end():
    r = np.random.default_rng(5)
    rows = r.normal(size=(20_000, 4))
    bound, seen = np.linalg.norm(rows, axis=1), []

    def scored(own, part):
        seen.append(len(part))
        return rows[own] @ rows[part].T, own[:, None] != part

    none = np.full((8, 1), np.inf)
    hard_negatives._walk_list(scored, np.argsort(-bound), bound, bound[:8], -none, none, np.arange(20_000), 5)
    assert sum(seen) < 15_000
