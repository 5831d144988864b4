"""How likely texts are by a Katz backoff model of word pairs, learnt from the corpus itself.

Counts of words and of pairs are discounted after Good and Turing.  What the pairs seen after a word
lose goes to the words never seen after it, in proportion to their own probability, with a weight that makes all
probabilities after each word add up to one.

The texts are cut into slices.  A slice sends each distinct word, and then each distinct pair, once, with its
count, to the partition of the count table that holds it, and gets the total back.  So a word or
pair that every text has costs one entry for each slice.  Pairs are kept with their first word, whose backoff weight
needs them all; only pairs of very frequent first words are spread over all partitions, and their sums combined.
Nothing is pruned: tables and slices grow in number with the corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from claimstream.llm import tables
from claimstream.llm.anchors import mix, slices

#: Counts up to this one are discounted.
DISCOUNTED = 5
#: Entries in a partition of a count table, about, and partitions at least.
ENTRIES, PARTITIONS = 3_000_000, 16
#: Characters of the texts in a slice.
SLICE = 12_000_000
#: No word can contain white space.
END = xxhash.xxh64_intdigest(b" ")
#: Numbers of the start of a text, and of words that were not learnt.
START, UNKNOWN = 0, -1
_REPLY = "slice long, kind int, part int, first binary, second binary, sums array<double>"


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers that are not negative, with the bytes of like weight together and compressed."""
    kind = np.min_scalar_type(numbers.max(initial=0))
    planes = numbers.astype(kind).view(np.uint8).reshape(-1, kind.itemsize).T
    return bytes([kind.itemsize]) + zlib.compress(planes.tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data[1:]), np.uint8).reshape(data[0], -1)
    return np.ascontiguousarray(planes.T).view(f"u{data[0]}").ravel().astype(np.int64)


def pack_sorted(numbers: np.ndarray) -> bytes:
    return pack(np.diff(numbers, prepend=numbers.dtype.type(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data))


def discounts(of_counts: np.ndarray) -> np.ndarray:
    """What is left of counts 0 to ``DISCOUNTED``, as a share, if ``of_counts[r]`` entries have the count r."""
    r = np.arange(1, DISCOUNTED + 1)
    n = np.maximum(of_counts.astype(float), 1e-9)
    cut = (DISCOUNTED + 1) * of_counts[DISCOUNTED + 1] / n[1]
    with np.errstate(all="ignore"):
        kept = ((r + 1) * of_counts[r + 1] / (r * n[r]) - cut) / (1 - cut)
    return np.append(1.0, np.where((kept > 0) & (kept < 1), kept, 1.0))


class Level:
    """Discounted shares of counts, for words or pairs."""

    def __init__(self, of_counts: np.ndarray):
        self.kept = discounts(of_counts)
        self.lost = np.arange(DISCOUNTED + 1) * (1 - self.kept)

    def counted(self, counts: np.ndarray) -> np.ndarray:
        return counts * self.kept[np.where(counts > DISCOUNTED, 0, counts)]

    def totals(self, counts: np.ndarray, lost: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What to divide by, and the share that is left for the unseen.  Where nothing was
        discounted, one more is counted, so that something is left."""
        spare = np.where(lost > 0, lost, 1.0)
        total = counts + (lost <= 0)
        return total, spare / total


class Words:
    """Probabilities of single words; all that were not learnt share what is left."""

    def __init__(self, of_counts: np.ndarray, total: int):
        self.level, self.tokens, self.distinct = Level(of_counts), total, int(of_counts[1:].sum())
        self.total, self.unknown = map(float, self.level.totals(total, self.level.lost @ of_counts[:DISCOUNTED + 1]))

    def probability(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, self.level.counted(counts) / self.total, self.unknown)


    def together(self, counts: np.ndarray) -> np.ndarray:
        """Probability of any of several words, given how many have each low count and the sum of the other counts."""
        return (counts[:, 0] + counts[:, 1:] @ (self.level.kept[1:] * np.arange(1, DISCOUNTED + 1))) / self.total


def _hashes(text: str | None) -> np.ndarray:
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.fromiter((*map(xxhash.xxh64_intdigest, words), END), np.uint64, len(words) + 1)


def _sliced(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row for each slice of the texts: its distinct words with their counts, and the texts as lists of these."""
    for number, some in enumerate(slices(parts, SLICE)):
        texts = [_hashes(text) for text in some["text"]]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        words, place = np.unique(np.concatenate(texts), return_inverse=True)
        learns = some["learns"].to_numpy(bool)
        counts = np.bincount(place, np.repeat(learns, sizes), len(words)).astype(np.int64)
        rank = np.empty(len(words), np.int64)  # frequent words get small numbers
        rank[np.argsort(-counts, kind="stable")] = np.arange(len(words))
        yield pd.DataFrame({"slice": [(TaskContext.get().partitionId() << 32) + number], "docs": [some["doc_id"].tolist()],
                            "learns": [learns.tobytes()], "sizes": [pack(sizes)], "words": [pack_sorted(words)],
                            "counts": [pack(counts)], "texts": [pack(rank[place])], "n_words": [len(words)]})


def _parts_of(numbers: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """The partitions that ``numbers`` fall into, with the positions of each one's."""
    part = (numbers % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(parts + 1))
    return ((p, order[edges[p]:edges[p + 1]]) for p in range(parts) if edges[p] < edges[p + 1])


def _ranges_of(words: np.ndarray, parts: int) -> Iterator[tuple[int, slice]]:
    """The partitions that sorted hashes fall into, each one's range by range."""
    edges = np.searchsorted((words >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), np.arange(parts + 1))
    return ((p, slice(edges[p], edges[p + 1])) for p in range(parts) if edges[p] < edges[p + 1])


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where equal entries of sorted keys begin."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def _each(starts: np.ndarray, size: int) -> np.ndarray:
    return np.repeat(np.arange(len(starts)), np.diff(starts, append=size))


def _word_table(texts: DataFrame, parts: int) -> DataFrame:
    """Number and count of each slice's words, from tables partitioned by word."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            words, counts = unpack_sorted(row["words"]).view(np.uint64), unpack(row["counts"])
            yield from pa.Table.from_pylist(
                [{"part": p, "slice": row["slice"], "words": pack_sorted(words[at]), "counts": pack(counts[at])}
                 for p, at in _ranges_of(words, parts)], schema).to_batches()

    def meet(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows, part = rows.to_pylist(), key[0].as_py()
        words = [unpack_sorted(r["words"]) for r in rows]
        edges = np.cumsum([len(x) for x in words])[:-1]
        words = np.concatenate(words)
        counts = np.concatenate([unpack(r["counts"]) for r in rows])
        order = np.argsort(words, kind="stable")
        starts = _runs(words[order])
        totals = np.add.reduceat(counts[order], starts)
        numbers = np.empty(len(totals), np.int64)
        numbers[np.argsort(-totals, kind="stable")] = np.arange(len(totals)) * parts + part + START + 1
        run = np.empty(len(words), np.int64)
        run[order] = _each(starts, len(words))
        of_counts = np.bincount(np.minimum(totals, DISCOUNTED + 2), minlength=DISCOUNTED + 3)
        return _replies([(r["slice"], 0, part, pack(np.where(totals[at] > 0, numbers[at], 0)), pack(totals[at]),
                          None if i else [*map(float, of_counts), float(totals.sum())])
                         for i, (r, at) in enumerate(zip(rows, np.split(run, edges)))])

    schema = pa.schema([("part", pa.int32()), ("slice", pa.int64()), ("words", pa.binary()), ("counts", pa.binary())])
    return (texts.select("slice", "words", "counts").mapInArrow(send, "part int, slice long, words binary, counts binary")
            .groupBy("part").applyInArrow(meet, _REPLY))


def _replies(rows: list[tuple]) -> pa.Table:
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.float64())]
    names = [c.split()[0] for c in _REPLY.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.Table.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], names)


class Slice:
    """A slice's texts once its words are numbered: its distinct pairs, and where they occur."""

    def __init__(self, row: dict, replies: list[dict]):
        self.sizes = unpack(row["sizes"])
        replies = sorted((r for r in replies if r["kind"] == 0), key=lambda r: r["part"])
        numbers, counts = (np.concatenate([unpack(r[c]) for r in replies]) for c in ("first", "second"))
        by_count = np.argsort(-unpack(row["counts"]), kind="stable")
        by_number = np.argsort(numbers)
        place = np.empty(len(numbers), np.int64)
        place[by_number] = np.arange(len(numbers)) + 1
        #: Number and count of each word, in the order of numbers, after one that stands for the start.
        self.numbers = np.append(START, np.where(counts > 0, numbers, UNKNOWN)[by_number])
        self.counts = np.append(0, counts[by_number])
        self.ends = np.cumsum(self.sizes)
        self.second = place[by_count][unpack(row["texts"])]
        self.counts[0] = self.counts[self.second[-1]]  # as many texts start as end
        self.first = np.append(0, self.second[:-1])
        self.first[self.ends[:-1]] = 0
        width = len(numbers) + 1
        pairs, self.pair = np.unique(self.first * width + self.second, return_inverse=True)
        self.pair_first, self.pair_second = pairs // width, pairs % width
        known = (self.numbers[self.pair_first] != UNKNOWN) & (self.numbers[self.pair_second] != UNKNOWN)
        self.known = np.flatnonzero(known)
        self.learns = np.frombuffer(row["learns"], bool)

    def sent(self, parts: int, frequent: int) -> Iterator[tuple[int, np.ndarray]]:
        """The known pairs by partition; those of a frequent first word are spread."""
        first, second = (self.numbers[x[self.known]].astype(np.uint64) for x in (self.pair_first, self.pair_second))
        spread = np.where(self.counts[self.pair_first[self.known]] > frequent, second + np.uint64(1), np.uint64(0))
        return ((p, self.known[at]) for p, at in _parts_of(mix(mix(first) + spread), parts))

    def scores(self, replies: list[dict], words: Words, level: Level, frequent: dict[int, np.ndarray], parts: int,
               many: int) -> tuple[np.ndarray, ...]:
        """Whether each text is held out, its tokens, known tokens, score by single words and score by the model."""
        seen = np.zeros(len(self.pair_first), np.int64)
        after = np.zeros((len(self.numbers), 2 * DISCOUNTED + 2))
        sent = {r["part"]: r for r in replies if r["kind"] == 1}
        for part, at in self.sent(parts, many):
            first = self.pair_first[at]
            seen[at] = unpack(sent[part]["first"])
            after[first[_runs(first)]] = unpack(sent[part]["second"]).reshape(after.shape[1], -1).T
        for i in np.flatnonzero(self.counts > many):
            after[i] = frequent.get(int(self.numbers[i]), after[i])
        low, lower = after[:, :DISCOUNTED + 1], words.together(after[:, DISCOUNTED + 1:])
        total, left = level.totals(self.counts, low @ level.lost)
        weight = np.where(self.counts > 0, left / np.maximum(1 - lower, words.unknown), 1.0)
        first, single = self.pair_first, words.probability(self.counts)
        value = np.log10(np.where(seen > 0, level.counted(seen) / total[first], weight[first] * single[self.pair_second]))
        base = np.log10((self.counts + 1) / (words.tokens + words.distinct + 1))
        starts = self.ends - self.sizes
        return (~self.learns, self.sizes, np.add.reduceat((self.counts[self.second] > 0).astype(np.int64), starts),
                np.add.reduceat(base[self.second], starts), np.add.reduceat(value[self.pair], starts))


def _pair_table(texts: DataFrame, words: DataFrame, parts: int, frequent: int) -> DataFrame:
    """Counts of each slice's pairs and what the backoff weights need, from tables partitioned by first word."""
    columns = "part int, slice long, first binary, second binary, learned binary, counts binary, spread binary"
    schema = pa.schema([(c.split()[0], {"int": pa.int32(), "long": pa.int64()}.get(c.split()[1], pa.binary()))
                        for c in columns.split(", ")])

    def send(rows: pa.Table, replies: pa.Table) -> pa.Table:
        sent = []
        for row in rows.to_pylist():
            own = Slice(row, replies.to_pylist())
            learned = np.bincount(own.pair, np.repeat(own.learns, own.sizes), len(own.pair_first)).astype(np.int64)
            for part, at in own.sent(parts, frequent):
                first, second = own.pair_first[at], own.pair_second[at]
                sent.append({"part": part, "slice": row["slice"], "first": pack_sorted(own.numbers[first]),
                             "second": pack(own.numbers[second]), "learned": pack(learned[at]),
                             "counts": pack(own.counts[np.unique(second)]),
                             "spread": pack((own.counts[first] > frequent).astype(np.int64))})
        return pa.Table.from_pylist(sent, schema)

    def meet(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        part, rows = key[0].as_py(), rows.to_pylist()
        first = [unpack_sorted(r["first"]) for r in rows]
        edges = np.cumsum([len(x) for x in first])[:-1]
        first = np.concatenate(first)
        second, learned, spread = (np.concatenate([unpack(r[c]) for r in rows]) for c in ("second", "learned", "spread"))
        counts = np.concatenate([unpack(r["counts"])[np.unique(x, return_inverse=True)[1]]
                                 for r, x in zip(rows, np.split(second, edges))])
        order = np.lexsort((second, first))
        starts = _runs(first[order], second[order])
        total = np.add.reduceat(learned[order], starts)
        run = np.empty(len(order), np.int64)
        run[order] = _each(starts, len(order))
        # for each first word: how many of its pairs, and of their second words, have each low count; the sum of the rest
        head = order[starts]
        firsts = _runs(first[head])
        of, counts = _each(firsts, len(head)), np.where(total > 0, counts[head], 0)

        def low(some: np.ndarray) -> np.ndarray:
            place = of * (DISCOUNTED + 1) + np.where(some > DISCOUNTED, 0, some)
            return np.bincount(place, some > 0, len(firsts) * (DISCOUNTED + 1)).reshape(-1, DISCOUNTED + 1)

        after = np.hstack((low(total), low(counts))).astype(np.int64)
        after[:, 0] = 0
        after[:, DISCOUNTED + 1] = np.bincount(of, np.where(counts > DISCOUNTED, counts, 0), len(firsts))
        of_counts = np.bincount(np.minimum(total, DISCOUNTED + 2), minlength=DISCOUNTED + 3)
        replies = []
        for i, (r, at) in enumerate(zip(rows, np.split(run, edges))):
            mine = of[at][_runs(of[at])]
            replies.append((r["slice"], 1, part, pack(total[at]), pack(after[mine].T.ravel()),
                            None if i else list(map(float, of_counts))))
        for i in np.flatnonzero(spread[head][firsts]):
            replies.append((int(first[head][firsts[i]]), 2, part, None, None, list(map(float, after[i]))))
        return _replies(replies)

    return (texts.drop("words").groupBy("slice").cogroup(words.groupBy("slice")).applyInArrow(send, columns)
            .groupBy("part").applyInArrow(meet, _REPLY))


def _summed(replies: DataFrame, *keys: str) -> dict:
    """The elements of ``sums`` added up over all rows, or for each key."""
    found: dict = {}
    for row in (replies.select(*keys, F.posexplode("sums").alias("place", "value")).groupBy(*keys, "place")
                .agg(F.sum("value").alias("value")).orderBy("place").collect()):
        found.setdefault(tuple(row[k] for k in keys), []).append(row.value)
    return {key: np.array(values) for key, values in found.items()}


def scored(docs: DataFrame, learns: Column, entries: int = ENTRIES) -> DataFrame:
    """``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of every text.

    The model learns from the rows where ``learns`` is true; null counts as false.  Words are separated by ASCII white
    space, letters A-Z count as small ones, and each text ends in one more token.  ``n_known`` counts the tokens
    that were learnt, and ``train_tokens`` all that were learnt from.  ``score`` is the base-10 logarithm of the text's
    probability, and ``base_score`` the same by counts of single words plus one.  A null text counts as empty, repeated
    rows all count, and other columns are ignored.  If nothing is learnt, all scores are 0.  ``entries`` is about how
    many words or pairs a task holds at once.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text", F.coalesce(learns, F.lit(False)).alias("learns"))
    cut = rows.mapInPandas(_sliced, f"slice long, docs array<{kind}>, learns binary, sizes binary, words binary, "
                                    "counts binary, texts binary, n_words long")
    texts = tables.materialize(cut)
    size = texts.agg(F.coalesce(F.sum("n_words"), F.lit(0)).alias("words"),
                     F.coalesce(F.sum(F.length("texts")), F.lit(0)).alias("bytes")).first()
    word_parts, pair_parts = (max(PARTITIONS, n // entries) for n in size)
    words = tables.materialize(_word_table(texts, word_parts))
    *of_counts, total = _summed(words).get((), np.zeros(DISCOUNTED + 4))
    model = Words(np.array(of_counts), int(total))
    pairs = tables.materialize(_pair_table(texts, words, pair_parts, entries))
    level = Level(_summed(pairs.where("kind = 1")).get((), np.zeros(DISCOUNTED + 3)))
    # at most one for every so many tokens of the corpus
    frequent = {number: sums for (number,), sums in _summed(pairs.where("kind = 2"), "slice").items()}

    def score(rows: pa.Table, replies: pa.Table) -> pa.Table:
        found = []
        for row in rows.to_pylist():
            scores = Slice(row, replies.to_pylist()).scores(replies.to_pylist(), model, level, frequent, pair_parts, entries)
            found.append(pa.Table.from_arrays([pa.array(row["docs"], id_type), *map(pa.array, scores)], names))
        return pa.concat_tables(found) if found else empty

    names = ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"]
    id_type = to_arrow_type(docs.schema["doc_id"].dataType)
    empty = pa.table([pa.array([], t) for t in (id_type, pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64())],
                     names)
    replies = words.unionByName(pairs.where("kind = 1"))
    scores = texts.drop("words").groupBy("slice").cogroup(replies.groupBy("slice")).applyInArrow(
        score, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scores.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all ``documents`` by what six in seven of them teach."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return scored(tables.read(spark, folder, "documents"), ~held_out)
