"""Scores of the backoff model against a plain restatement that keeps all counts in dictionaries."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from claimstream.llm import backoff

DOCS = "doc_id long, text string, slice string, counts int"


def invented_texts(seed: int, many: int) -> list[str | None]:
    """Made-up texts of common and rare words, one word being very frequent, with empty and null ones."""
    r = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    weights = [1 / (i + 1) for i in range(300)]
    texts = ["the " + " the ".join(r.choices(words, weights, k=r.randint(1, 60))) for _ in range(many)]
    return [*texts, None, "", "\t\n", "É é THE The", "never seen before", texts[0], "w1 " * 5000]


def plain_model(texts, learns):
    """Returns the probability of a word after another, and all words."""
    tokens = [[*(text or "").encode().lower().split(), b" "] for text in texts]
    single, pairs = Counter(), defaultdict(Counter)
    for some in (t for t, l in zip(tokens, learns) if l):
        single.update(some)
        for a, b in zip([None, *some], some):
            pairs[a][b] += 1

    def kept(counts):
        n = Counter(counts)
        def share(r):
            if r > 5 or not n[1] or 6 * n[6] == n[1]:
                return 1
            cut = 6 * n[6] / n[1]
            d = ((r + 1) * n[r + 1] / r / n[r] - cut) / (1 - cut) if n[r] else 1
            return d if 0 < d < 1 else 1
        return share

    of_single, of_pairs = kept(single.values()), kept(c for after in pairs.values() for c in after.values())

    def spread(counts, share):
        total = sum(counts.values())
        lost = sum((1 - share(c)) * c for c in counts.values())
        total, lost = (total, lost) if lost > 1e-12 else (total + 1, 1)
        return {w: share(c) * c / total for w, c in counts.items()}, lost / total

    alone, unknown = spread(single, of_single)
    after = {a: spread(counts, of_pairs) for a, counts in pairs.items()}

    def probability(word, before):
        seen, left = after.get(before, ({}, None))
        if word in seen:
            return seen[word]
        lower = alone.get(word, unknown)
        return lower if left is None else lower * left / (1 - sum(alone[w] for w in seen))

    return tokens, single, probability


@pytest.mark.parametrize("entries", [backoff.ENTRIES, 40])
def test_scores_equal_plain_model(spark, entries):
    texts = invented_texts(1, 300)
    learns = [i % 5 != 1 for i in range(len(texts))]
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS)
    found = {r.doc_id: r for r in backoff.scored(rows, F.col("doc_id") % 5 != 1, entries).collect()}
    tokens, single, probability = plain_model(texts, learns)
    total = sum(single.values())
    assert len(found) == len(texts)
    for i, some in enumerate(tokens):
        row = found[i]
        assert (row.held_out, row.n_tokens, row.train_tokens) == (not learns[i], len(some), total)
        assert row.n_known == sum(t in single for t in some)
        assert row.base_score == pytest.approx(sum(math.log10((single[t] + 1) / (total + len(single) + 1)) for t in some))
        assert row.score == pytest.approx(sum(math.log10(probability(b, a)) for a, b in zip([None, *some], some)))


def test_probabilities_after_each_word_add_up_to_one():
    texts = invented_texts(2, 60)
    tokens, single, probability = plain_model(texts, [True] * len(texts))
    for before in [None, b"the", b"w7", b"w299", b"unheard"]:
        assert sum(probability(w, before) for w in [*single, b"unheard"]) == pytest.approx(1)


def test_nothing_to_learn_from_and_repeated_or_missing_ids(spark):
    rows = spark.createDataFrame([(None, "a b", "x", 1), (1, "a b", "x", 1), (1, "a b", "x", 1)], DOCS)
    assert [(r.score, r.base_score, r.n_known) for r in backoff.scored(rows, F.lit(False)).collect()] == [(0, 0, 0)] * 3
    found = backoff.scored(rows, F.col("doc_id") == 1).collect()
    assert len({r.score for r in found}) == 1 and [r.held_out for r in found].count(True) == 1
    assert backoff.scored(rows.limit(0), F.lit(True)).collect() == []
