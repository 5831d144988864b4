"""Byte-level BPE encoding and decoding with a public vocabulary of ranks.

Distinct pieces of text are laid out as padded matrices, one row a piece and
pieces of like length together.  In every round each row merges its leftmost
pair of least rank, and the freed cell is squeezed out.  Pair ranks come from a
hash table held in arrays, so a whole matrix is looked up at once.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from claimstream.llm import tables

#: How a text is split before merging; the pattern belongs to the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"

NEVER = np.iinfo(np.int64).max
#: Cells of one matrix, the longest piece that is laid out in one, and words that a worker remembers.
CELLS, LONGEST, REMEMBERED = 1 << 18, 256, 500_000


def _words(text: str) -> list[str]:
    """A text cut at every space that something other than white space follows; a piece always
    starts there.  The space is left out, and the first word gets one to tell it apart."""
    if re.search(r" (?!\S)", text):
        first, *rest = re.split(r"(?= \S)", text)
        return [" " + first, *(word[1:] for word in rest)]
    first, *rest = text.split(" ")
    return [" " + first, *rest]


class Vocabulary:
    """The tokens of a rank file, with their mergeable pairs in an open-addressing hash table."""

    def __init__(self, rank_file: bytes, remembered: int = REMEMBERED):
        self.remembered = remembered
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ids = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in self.ids.items()}
        self.whole = {token: rank.to_bytes(4, "little") for token, rank in self.ids.items()}
        self.of_byte = np.array([self.ids[bytes([b])] for b in range(256)], np.int64)
        self.known: dict[str, bytes] = {}  # packed ids by piece
        self.words: dict[str, bytes] = {}  # and by word
        pairs = {(left << 32) | right: rank
                 for token, rank in self.ids.items() for cut in range(1, len(token))
                 if (left := self.ids.get(token[:cut])) is not None
                 and (right := self.ids.get(token[cut:])) is not None}
        bits = max(4, (4 * len(pairs)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.ranks = np.full(1 << bits, -1), np.full(1 << bits, NEVER)
        keys, ranks = np.array(list(pairs), np.int64), np.array(list(pairs.values()), np.int64)
        slots = self._slot(keys)
        while len(keys):
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]  # of several keys for one slot the last stays
            placed = self.keys[slots] == keys
            self.ranks[slots[placed]] = ranks[placed]
            keys, ranks, slots = keys[~placed], ranks[~placed], (slots[~placed] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of neighbours, ``NEVER`` where they don't merge (-1 is padding)."""
        keys = ((left << 32) | right).ravel()
        found, slots = np.full(len(keys), NEVER), self._slot(keys)
        open_ = np.flatnonzero((left.ravel() >= 0) & (right.ravel() >= 0))
        while len(open_):
            at = slots[open_]
            hit = self.keys[at] == keys[open_]
            found[open_[hit]] = self.ranks[at[hit]]
            open_ = open_[~hit & (self.keys[at] != -1)]
            slots[open_] = (slots[open_] + 1) & self.mask
        return found.reshape(left.shape)

    def _merge_matrix(self, pieces: list[bytes]) -> list[bytes]:
        """Packed token ids of pieces, by rounds over one padded matrix."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        cells = np.full((len(pieces), int(lengths.max())), -1)
        cells[np.arange(cells.shape[1]) < lengths[:, None]] = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        done = [b""] * len(pieces)
        ranks = np.full(cells.shape, NEVER)
        ranks[:, :-1] = self.pair_ranks(cells[:, :-1], cells[:, 1:])
        rows = np.arange(len(pieces))
        while len(rows):
            at = ranks.argmin(axis=1)
            least = ranks[np.arange(len(rows)), at]
            on = least != NEVER
            if not on.all():
                packed, row_size = cells[~on].astype("<u4").tobytes(), 4 * cells.shape[1]
                for i, row in enumerate(rows[~on].tolist()):
                    done[row] = packed[i * row_size:i * row_size + 4 * int(lengths[row])]
                rows, cells, ranks, at, least = rows[on], cells[on], ranks[on], at[on], least[on]
            lengths[rows] -= 1
            every, width = np.arange(len(rows)), cells.shape[1] - 1
            cells[every, at] = least  # a token's id is its rank
            stay = np.arange(width + 1) != (at + 1)[:, None]
            cells, ranks = cells[stay].reshape(len(rows), width), ranks[stay].reshape(len(rows), width)
            right = np.where(at + 1 < width, cells[every, np.minimum(at + 1, width - 1)], -1)
            left = np.where(at > 0, cells[every, at - 1], -1)
            ranks[every, at] = self.pair_ranks(least, right)
            inner = at > 0
            ranks[every[inner], at[inner] - 1] = self.pair_ranks(left[inner], least[inner])
        return done

    def _merge_long(self, piece: bytes) -> bytes:
        """Packed token ids of one long piece.  Equal pairs of least rank merge in one round, from the
        left: a merge can't create a pair that would have gone before the others."""
        cells = self.of_byte[np.frombuffer(piece, np.uint8)]
        ranks = self.pair_ranks(cells[:-1], cells[1:])
        while len(ranks) and (least := ranks.min()) != NEVER:
            at = np.flatnonzero(ranks == least)
            new_run = np.concatenate(([True], np.diff(at) > 1))
            first = np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - first) % 2 == 0]  # overlapping pairs: every other one
            cells[at] = least
            cells, ranks = np.delete(cells, at + 1), np.append(ranks, NEVER)
            ranks = np.delete(ranks, at + 1)[:len(cells) - 1]
            at -= np.arange(len(at))
            near = np.unique(np.concatenate((at - 1, at)))
            near = near[(near >= 0) & (near < len(ranks))]
            ranks[near] = self.pair_ranks(cells[near], cells[near + 1])
        return cells.astype("<u4").tobytes()

    def merged(self, pieces: list[bytes]) -> list[bytes]:
        """Packed token ids of each piece.  One that is a token itself needs no merging."""
        out = [self.whole.get(piece, b"") for piece in pieces]
        lengths = np.fromiter((0 if ids else len(piece) for piece, ids in zip(pieces, out)), np.int64, len(pieces))
        order = np.argsort(lengths, kind="stable")
        edges = np.searchsorted(lengths[order], 1 << np.arange(int(lengths.max(initial=0)).bit_length() + 1))
        for width, (begin, end) in enumerate(pairwise(edges.tolist()), 1):
            step = max(1, CELLS >> width)
            for i in range(begin, end, step):
                places = order[i:min(i + step, end)].tolist()
                some = [pieces[place] for place in places]
                many = self._merge_matrix(some) if len(some[-1]) <= LONGEST else map(self._merge_long, some)
                for place, ids in zip(places, many):
                    out[place] = ids
        return out

    def _learn_words(self, words: set[str]) -> None:
        """Add the packed ids of new words (as :func:`_words` gives them) to ``words``."""
        plain = [word for word in words if word.isascii() and word.isalpha()]  # one piece with its space
        self.words.update(zip(plain, self.merged([b" " + word.encode() for word in plain])))
        split = regex.compile(SPLIT).findall
        pieces = {word: split(word[1:] if word.startswith(" ") else " " + word) for word in words.difference(plain)}
        fresh = list({p for some in pieces.values() for p in some}.difference(self.known))
        self.known.update(zip(fresh, self.merged([piece.encode("utf-8", "replace") for piece in fresh])))
        self.words.update((word, b"".join(map(self.known.__getitem__, some))) for word, some in pieces.items())

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, packed as little-endian unsigned 32-bit numbers.  Each
        distinct word is split and merged once."""
        out, at = [], 0
        while at < len(texts):
            cut, size = [], 0
            while at < len(texts) and size <= 4 * self.remembered:
                cut.append(_words(texts[at]))
                size, at = size + len(texts[at]), at + 1
            words = set().union(*cut)
            if len(self.words) > self.remembered:  # only words that are in use now stay
                self.words = {word: self.words[word] for word in words.intersection(self.words)}
                self.known.clear()
            self._learn_words(words.difference(self.words))
            out += [b"".join(map(self.words.__getitem__, words)) for words in cut]
        return out

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


@lru_cache(maxsize=2)
def vocabulary(rank_file: bytes, remembered: int = REMEMBERED) -> Vocabulary:
    """Built once in each worker."""
    return Vocabulary(rank_file, remembered)


def rank_file(folder: str | None = None) -> bytes:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


def encoded(docs: DataFrame, ranks: bytes, text: str = "text", ids: str = "token_ids",
            remembered: int = REMEMBERED) -> DataFrame:
    """``docs`` with the column ``ids``: the text's token ids as packed little-endian unsigned
    32-bit numbers, without special tokens.

    A null text counts as empty and gives no ids.  Other columns stay; one that
    is already named ``ids`` is replaced.  Workers that remember fewer words take less
    memory and more time; the ids are the same.
    """
    tables.short_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # one vocabulary file, under 2 MB

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series(vocabulary(shared.value, remembered).encode([x or "" for x in texts]), dtype=object)

    return docs.withColumn(ids, encode(F.col(text)))


def decoded(docs: DataFrame, ranks: bytes, ids: str = "token_ids", data: str = "decoded") -> DataFrame:
    """``docs`` with the column ``data``: the UTF-8 bytes that the packed ids stand for."""
    tables.short_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def decode(packed: pd.Series) -> pd.Series:
        return pd.Series([vocabulary(shared.value).decode(x or b"") for x in packed], dtype=object)

    return docs.withColumn(data, decode(F.col(ids)))


def token_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Number of tokens and digests of ids and decoded bytes for every document."""
    both = decoded(encoded(docs.select("doc_id", "text"), ranks), ranks)
    return both.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the whole ``documents`` table."""
    return token_digests(tables.read(spark, folder, "documents"), rank_file())
