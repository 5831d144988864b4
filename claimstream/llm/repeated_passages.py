"""Removal of passages that an earlier document has too, word by word, with fixed-block anchors.

Any run of 13 equal words covers one of the blocks of 7 words that divide the earlier
document.  Those blocks are indexed, and every rolling window of 7 words is looked up.
Each hit is then extended to both sides as far as whole 13-word windows agree, and
neighbouring windows merge into maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from claimstream.llm import tables
from claimstream.llm.anchors import divisions, rolling, shared_places
from claimstream.llm.text_ids import single_texts, with_own_ids

LENGTH = 13


def _hashes(text: str | None) -> np.ndarray:
    words = (text or "").encode("utf-8", "surrogatepass").split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def covered(places: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` items lie in a run of ``length`` from one of the places."""
    places = places[places < size]
    steps = np.bincount(places, minlength=size + 1) - np.bincount(np.minimum(places + length, size), minlength=size + 1)
    return np.cumsum(steps[:size]) > 0


def joined(docs: DataFrame, places: DataFrame, how: str) -> DataFrame:
    """``doc_id``, ``text`` and all places of a document in one value."""
    return docs.join(places.groupBy("doc_id").agg(F.collect_list("places").alias("places")), "doc_id", how)


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the text without repeated passages.

    A word goes if it lies in a run of ``length`` words that also starts in a
    document with a smaller ``doc_id``, judged on the texts as given.  Words are
    separated by ASCII white space, and kept ones joined by one blank.  Null or
    empty texts have no words.  Rows without ``doc_id`` are left out; of rows that
    repeat one, none counts as earlier than another.
    """
    texts, bits, ids = single_texts(docs)
    block = (length + 1) // 2

    def blocks(text):
        keys = rolling(_hashes(text), block)
        return keys, np.arange(len(keys))

    def windows(text, hits):
        keys = rolling(_hashes(text), length)
        hits = np.frombuffer(b"".join(hits), np.int32).astype(np.int64)
        near = np.unique((hits[:, None] - np.arange(length - block + 1)).ravel())
        near = near[(near >= 0) & (near < len(keys))]
        return keys[near], near

    sizes = divisions(texts)
    anchors = shared_places(texts, blocks, every=block, sizes=sizes, bits=bits)
    repeats = shared_places(joined(texts, anchors, "inner"), windows, earlier_only=True, exact=True, sizes=sizes,
                            bits=bits)

    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for doc, text, places in zip(part["doc_id"], part["text"], part["places"]):
                words = (text or "").encode("utf-8", "surrogatepass").split()
                gone = covered(np.frombuffer(b"".join(places if places is not None else ()), np.int32), length,
                               len(words))
                kept = b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if gone.any() else words)
                rows.append((doc, len(words), int(gone.sum()), kept.decode("utf-8", "surrogatepass")))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    found = joined(texts, repeats, "left").mapInPandas(cut, f"doc_id {kind}, n_words long, n_removed long, kept string")
    return with_own_ids(found, ids)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages leaves of every text of ``documents``."""
    kept = without_repeats(tables.read(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
