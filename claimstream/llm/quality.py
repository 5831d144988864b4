"""Document quality by a factorisation machine.

The score is a bias, a weight for each feature, and for each pair of features
the product of their low-rank factors.  The sum over all pairs is taken in
linear time: half the square of the sum less the sum of the squares.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from claimstream.llm import tables

WORD_BINS, FACTORS = 1 << 13, 4
#: Labelled documents that a model is fitted on, at most.
MAX_LABELLED = 4000
#: Documents with a lower score are rejected.
THRESHOLD = 0.3

_LETTERS_UPPER = slice(65, 91)
_LETTERS_LOWER = slice(97, 123)
_DIGITS = slice(48, 58)
STATISTICS = 12


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values of a text's features: its structure, then its hashed words.

    The structure statistics are shares of the whole text, and its length as
    metadata; a text that is null, empty or without words has zeros there.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words = data.lower().split()
    n = max(1, len(words))
    hashes = np.fromiter(map(crc32, words), np.int64, len(words))
    bins, times = np.unique(hashes & (WORD_BINS - 1), return_counts=True)
    upper, lower, digits = counts[_LETTERS_UPPER].sum(), counts[_LETTERS_LOWER].sum(), counts[_DIGITS].sum()
    spaces = counts[9:14].sum() + counts[32]
    symbols = counts[33:127].sum() - upper - lower - digits
    prose = counts[[33, 34, 39, 44, 45, 46, 58, 59, 63]].sum()  # ! " ' , - . : ; ?
    lines = data.split(b"\n")
    size = max(1, len(data))
    statistics = np.array([
        upper / max(1, upper + lower), 4 * (symbols - prose) / size, 4 * prose / size, 4 * digits / size,
        spaces / size, (hashes[1:] == hashes[:-1]).sum() / n, times.max(initial=0) / n, len(bins) / n,
        1 - len(set(lines)) / len(lines), min(1.0, len(data) / n / 20), np.log1p(len(data)) / 15,
        min(1.0, 10 * counts[33] / n)])
    weights = np.sqrt(times)
    return (np.concatenate((np.arange(STATISTICS), bins + STATISTICS)),
            np.concatenate((statistics, 0.5 * weights / max(1.0, np.sqrt((weights ** 2).sum())))))


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logit(self, index: np.ndarray, value: np.ndarray) -> float:
        factors = self.factors[index] * value[:, None]
        pairs = 0.5 * (factors.sum(axis=0) ** 2 - (factors ** 2).sum(axis=0)).sum()
        return float(self.bias + self.weights[index] @ value + pairs)

    def score(self, text: str | None) -> float:
        """Between 0 and 1; higher means that a good document is likelier."""
        return float(1 / (1 + np.exp(-np.clip(self.logit(*features(text)), -30, 30))))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 25, rate: float = 0.03,
        decay: float = 1e-4, seed: int = 7) -> FactorisationMachine:
    """Fit a machine by Adam on logistic loss.  Without rows, every score is a half."""
    random = np.random.default_rng(seed)
    size = STATISTICS + WORD_BINS
    # one column for the weights, the others for the factors
    table = np.concatenate((np.zeros((size, 1)), random.normal(0, 0.05 if rows else 0, (size, FACTORS))), axis=1)
    bias, step = np.zeros(1), 0
    moments = [np.zeros_like(table), np.zeros_like(table), np.zeros(1), np.zeros(1)]
    for _ in range(epochs if rows else 0):
        order = random.permutation(len(rows))
        for batch in np.array_split(order, -(-len(order) // 128)):
            index = np.concatenate([rows[i][0] for i in batch])
            value = np.concatenate([rows[i][1] for i in batch])
            owner = np.repeat(np.arange(len(batch)), [len(rows[i][0]) for i in batch])
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            scaled = table[index] * value[:, None]
            sums = np.add.reduceat(scaled, starts)
            pairs = 0.5 * (sums[:, 1:] ** 2 - np.add.reduceat(scaled[:, 1:] ** 2, starts)).sum(axis=1)
            error = 1 / (1 + np.exp(-np.clip(bias + sums[:, 0] + pairs, -30, 30))) - labels[batch]
            slope = np.concatenate((np.ones((len(index), 1)), sums[owner, 1:] - scaled[:, 1:]), axis=1)
            slope *= (value * error[owner] / len(batch))[:, None]
            gradient = np.stack([np.bincount(index, slope[:, k], size) for k in range(FACTORS + 1)], axis=1)
            gradient += decay * table
            step += 1
            for target, slope, at in ((table, gradient, 0), (bias, error.mean(keepdims=True), 2)):
                moments[at] += 0.1 * (slope - moments[at])
                moments[at + 1] += 0.01 * (slope ** 2 - moments[at + 1])
                target -= rate * (moments[at] / (1 - 0.9 ** step)) / (
                    np.sqrt(moments[at + 1] / (1 - 0.99 ** step)) + 1e-6)
    return FactorisationMachine(float(bias[0]), table[:, 0].copy(), table[:, 1:].copy())


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def learned(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> FactorisationMachine:
    """A machine fitted on at most ``most`` labelled documents that aren't held out, drawn by a
    hash of their id."""
    chosen = (labels.where("quality is not null and doc_id is not null").where(~held_out(F.col("doc_id")))
              .select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))

    def extract(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            pairs = [features(x) for x in part["text"]]
            yield pd.DataFrame({"doc_id": part["doc_id"], "quality": part["quality"],
                                "index": [i for i, _ in pairs], "value": [v for _, v in pairs]})

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most `most` rows
            .mapInPandas(extract, "doc_id long, quality double, index array<long>, value array<double>")
            .toPandas().sort_values("doc_id", kind="stable"))
    return fit(list(zip(rows["index"], rows["value"])), rows["quality"].to_numpy(np.float64))


def scored(docs: DataFrame, machine: FactorisationMachine) -> DataFrame:
    """``docs`` with the column ``score``, replaced if there.  Null texts score as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(machine)  # a table of fixed size

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(x) for x in texts], dtype="float64")

    return docs.withColumn("score", score(F.col("text")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and decision for every row of ``documents``, learnt from ``labels``."""
    docs = tables.read(spark, folder, "documents").select("doc_id", "text")
    return scored(docs, learned(docs, tables.read(spark, folder, "labels"))).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that a machine learnt from ``labelled`` and ``labels`` doesn't reject."""
    judged = scored(docs.select("text", F.struct(*docs.columns).alias("row")), learned(labelled, labels))
    return judged.where(F.col("score") >= THRESHOLD).select("row.*")
