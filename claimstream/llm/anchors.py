"""Places of texts whose key also appears in another document.

Keys (hashes of short passages) are numerous, so they travel as packed arrays: a row
for each slice of documents and bucket of keys, rather than one for each key.  Places found travel back the same way.  Before
that, each slice settles what it can by itself.  A key that very many documents share
then costs a few entries for each slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

#: Characters of the texts whose keys a task holds at once.
SLICE = 6_000_000
#: Characters of the texts whose keys meet in a bucket, about, and whose places are gathered in a part; least numbers of both.
BUCKET, PART, BUCKETS, PARTS = 12_000_000, 48_000_000, 64, 16
_NEVER = np.iinfo(np.int64).max
_PACKED = "bucket int, keys binary, docs binary, places binary"
IN_PARTS = "part int, docs binary, places binary"

Keys = Callable[..., tuple[np.ndarray, np.ndarray]]


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, in place of a second hash."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` neighbours."""
    total = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for k in range(width):
        total *= np.uint64(0x9E3779B97F4A7C15)
        total += hashes[k:k + len(total)]
    return mix(total)


def pack(numbers: np.ndarray) -> bytes:
    """Differences, with the bytes of like weight together; these compress well."""
    steps = np.diff(numbers, prepend=numbers.dtype.type(0))
    return steps.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(data, np.uint8).reshape(size, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(kind).ravel(), dtype=kind)


def _judge(keys: np.ndarray, docs: np.ndarray, indexed: np.ndarray, earlier_only: bool):
    """For each entry: whether another document has its key, and whether others need it to tell."""
    order = np.argsort(keys)
    keys, own, among = keys[order], docs[order], indexed[order]
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, int)
    run = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(keys)))
    least = np.minimum.reduceat(np.where(among, own, _NEVER), starts)[run] if len(keys) else own
    most = np.maximum.reduceat(own, starts)[run] if len(keys) else own
    shared, needed = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    shared[order] = (least < own) | (among & (most > own) & (not earlier_only))
    needed[order] = (among & (own == least)) | ((own == most) & (not earlier_only))
    return shared, needed


def slices(parts: Iterator[pd.DataFrame], length: int = SLICE) -> Iterator[pd.DataFrame]:
    """The same rows in frames of about ``length`` characters."""
    for part in parts:
        size = part["text"].str.len().fillna(0).to_numpy().cumsum()
        for _, some in part.groupby(size // length, sort=False):
            yield some


def by_document(docs: np.ndarray, places: np.ndarray) -> pd.DataFrame:
    """A row for each document with its packed places."""
    order = np.lexsort((places, docs))
    docs, places = docs[order], places[order]
    starts = np.flatnonzero(np.concatenate(([True], docs[1:] != docs[:-1]))) if len(docs) else []
    ends = np.append(starts[1:], len(docs)) if len(docs) else []
    return pd.DataFrame({"doc_id": docs[starts] if len(docs) else docs,
                         "places": [places[a:b].tobytes() for a, b in zip(starts, ends)]})


def divisions(docs: DataFrame) -> tuple[int, int]:
    """How many buckets and parts the texts of ``docs`` need, so that each stays about the same size."""
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    return max(BUCKETS, -(-size // BUCKET)), max(PARTS, -(-size // PART))


def in_parts(docs: np.ndarray, places: np.ndarray, parts: int) -> pd.DataFrame:
    """A row for each part of the documents with their packed places."""
    part = mix(docs.view(np.uint64)) % np.uint64(parts)
    order = np.lexsort((places, docs, part))
    edges = np.searchsorted(part[order], np.arange(parts + 1))
    full = [p for p in range(parts) if edges[p] < edges[p + 1]]
    cut = [order[edges[p]:edges[p + 1]] for p in full]
    return pd.DataFrame({"part": full, "docs": [pack(docs[i]) for i in cut], "places": [pack(places[i]) for i in cut]})


def gathered(found: DataFrame, id_type: str, kind: type) -> DataFrame:
    """One row for each document with all its places, from rows of :func:`in_parts`."""
    def gather(group: pd.DataFrame) -> pd.DataFrame:
        return by_document(*(np.concatenate([unpack(x, k) for x in group[c]])
                             for c, k in (("docs", np.int64), ("places", kind))))

    return found.groupBy("part").applyInPandas(gather, f"doc_id {id_type}, places binary")


def shorter(keys: np.ndarray) -> bytes:
    """The highest 24 bits of each key."""
    return (keys >> np.uint64(48)).astype(np.uint16).tobytes() + (keys >> np.uint64(40)).astype(np.uint8).tobytes()


def _longer(data: bytes) -> np.ndarray:
    size = len(data) // 3
    return (np.frombuffer(data, np.uint16, size).astype(np.uint32) << 8) | np.frombuffer(data, np.uint8, size, 2 * size)


def shared_places(docs: DataFrame, keys_of: Keys, every: int = 1, earlier_only: bool = False,
                  exact: bool = False, sizes: tuple[int, int] | None = None, bits: int = 0) -> DataFrame:
    """``doc_id`` and ``places`` (32-bit numbers) where another document has the same key.

    ``keys_of`` takes the values of a row of ``docs`` after ``doc_id`` and returns keys and their places.  Only keys
    at multiples of ``every`` are indexed: two documents meet where one has the key indexed.  With
    ``earlier_only``, a place counts if the key is indexed in a document with a smaller ``doc_id``.  Unless
    ``exact``, 24 bits of each key are compared within its bucket, so a few places may come in addition.
    ``sizes`` are the :func:`divisions` of the texts, if known.  Ids that differ only in their lowest ``bits``
    are texts of one document.
    """
    buckets, parts = sizes or divisions(docs)

    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for number, some in enumerate(slices(frames)):
            ids = some["doc_id"].to_numpy(np.int64)
            found = [keys_of(*row) for row in zip(*(some[c] for c in some.columns if c != "doc_id"))]
            keys = np.concatenate([k for k, _ in found])
            places = np.concatenate([p for _, p in found]).astype(np.int32)
            owners = np.repeat(ids, [len(k) for k, _ in found])
            shared, needed = _judge(keys, owners >> bits, places % every == 0, earlier_only)
            settled = shared & ~needed
            if settled.any():
                at = int(ids[0] + number) % buckets
                yield pd.DataFrame({"bucket": [at], "keys": [b""], "docs": [pack(owners[settled])],
                                    "places": [pack(places[settled])]})
            keys, owners, places = keys[~settled], owners[~settled], places[~settled]
            bucket = (keys % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
            sent = np.ndarray.tobytes if exact else shorter
            full = [b for b in range(buckets) if edges[b] < edges[b + 1]]
            cut = [order[edges[b]:edges[b + 1]] for b in full]
            yield pd.DataFrame({"bucket": full, "keys": [sent(keys[i]) for i in cut],
                                "docs": [pack(owners[i]) for i in cut], "places": [pack(places[i]) for i in cut]})

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        settled = group["keys"].str.len() == 0
        known, rest = group[settled], group[~settled]
        join = lambda arrays, kind: np.concatenate([np.zeros(0, kind), *arrays])
        owners = join((unpack(x, np.int64) for x in rest["docs"]), np.int64)
        places = join((unpack(x, np.int32) for x in rest["places"]), np.int32)
        read = (lambda data: np.frombuffer(data, np.uint64)) if exact else _longer
        keys = join(map(read, rest["keys"]), np.uint64 if exact else np.uint32)
        shared, _ = _judge(keys, owners >> bits, places % every == 0, earlier_only)
        return in_parts(join((owners[shared], *(unpack(x, np.int64) for x in known["docs"])), np.int64),
                           join((places[shared], *(unpack(x, np.int32) for x in known["places"])), np.int32), parts)

    found = docs.mapInPandas(send, _PACKED).groupBy("bucket").applyInPandas(meet, IN_PARTS)
    return gathered(found, docs.schema["doc_id"].dataType.simpleString(), np.int32)
