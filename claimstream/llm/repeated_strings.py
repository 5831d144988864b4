"""Removal of byte strings that an earlier document has too, with suffix arrays.

Two documents share a 50-byte string only if they share its anchor: the part of 24
bytes with the least hash.  So first the anchors that several documents have are found.
Hashes tell which text around an anchor is the same in an earlier document; it goes as a whole.
Of the different texts around one anchor, each is then sent once, and a suffix array
puts their equal strings side by side.  No suffix array is larger than the distinct text
around one anchor.

A frequent anchor can have very many different strings around it.  They are told apart
first by what a 50-byte string must hold beside its anchor: 13 more bytes to the left, or
14 to the right.  Only strings that agree in these as well are sorted together.

Anchors that a noticeable share of all documents have would bring too much text together.
Around these, every 50-byte string travels by itself to where equal ones go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, functions as F

from claimstream.llm import tables
from claimstream.llm.anchors import IN_PARTS, divisions, gathered, in_parts, mix, pack, slices, unpack
from claimstream.llm.repeated_passages import joined
from claimstream.llm.suffix_array import suffix_arrays
from claimstream.llm.text_ids import single_texts, with_own_ids

LENGTH, ANCHOR = 50, 24
#: Symbols of the texts whose suffixes are sorted at once.
SYMBOLS = 1_500_000
#: An anchor is frequent if about so many documents have it, and so many of the sampled ones.
MANY, MANY_SAMPLED, SAMPLE = 1000, 10, 10_000
#: Stands for the anchor's offset in a 50-byte string that is only compared as a whole.
WHOLE = 255
#: 50-byte strings that are listed at once.
SINGLE = 500_000
_ANCHORS = "bucket int, pairs binary, docs binary, places binary"
_STRINGS = "bucket int, keys binary, docs binary, begins binary, sizes binary, anchors binary, strings binary"


def _doubled(values: np.ndarray, width: int, join) -> np.ndarray:
    """``join`` over every run of ``width`` neighbours, from runs of doubling width."""
    total, have, parts, size = None, 0, values, 1
    while True:
        if width & size:
            total = parts if total is None else join(parts[:len(values) - have - size + 1], total[size:])
            have += size
        if 2 * size > width:
            return total
        parts, size = join(parts[:-size], parts[size:]), 2 * size


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    size = min(len(left), len(right))
    return (left[:size] * np.uint64(0x9E3779B97F4A7C15)) ^ (right[:size] + (left[:size] >> np.uint64(29)))


def _least_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every possible anchor, and the least hash in every string."""
    if len(data) < LENGTH:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    hashes = mix(_doubled(np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1), ANCHOR, _hash_pair))
    return hashes, _least(hashes, np.minimum)


def _least(values: np.ndarray, pick) -> np.ndarray:
    """Least (or most) of every run of as many anchors as a string has."""
    width, size = LENGTH - ANCHOR + 1, 1
    while 2 * size <= width:
        values, size = pick(values[:-size], values[size:]), 2 * size
    return pick(values[:len(values) - width + size], values[width - size:])


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def anchors(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the anchors of all strings of a text."""
    hashes, least = _least_hashes(_bytes(text))
    if not len(least):
        return hashes, np.zeros(0, np.int64)
    edge = np.zeros(LENGTH - ANCHOR, np.uint64)
    found = np.flatnonzero(_least(np.concatenate((edge, least, edge)), np.maximum) == hashes)
    return hashes[found], found


def strings_around(text: str | None, hits: np.ndarray):
    """For anchors at the places ``hits``: key, begin and end of the text that holds all strings with that anchor."""
    hashes, least = _least_hashes(_bytes(text))
    return hashes[hits], *_reach(hashes, least, hits)


def _reach(hashes: np.ndarray, least: np.ndarray, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    reach = LENGTH - ANCHOR
    padded = np.concatenate((np.zeros(reach, np.uint64), least, np.zeros(reach, np.uint64)))
    own = sliding_window_view(padded, reach + 1)[hits] == hashes[hits][:, None]
    return hits - reach + own.argmax(axis=1), hits - own[:, ::-1].argmax(axis=1) + LENGTH


def anchors_with_strings(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and places of all anchors of a text, and a hash of the text that holds all strings with each."""
    hashes, least = _least_hashes(_bytes(text))
    if not len(least):
        return hashes, np.zeros(0, np.int64), hashes
    edge = np.zeros(LENGTH - ANCHOR, np.uint64)
    places = np.flatnonzero(_least(np.concatenate((edge, least, edge)), np.maximum) == hashes)
    begins = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    if len(begins) == len(places):  # no anchor comes twice in a string, so each has its own run of strings
        ends = np.append(begins[1:], len(least)) - 1 + LENGTH
    else:
        begins, ends = _reach(hashes, least, places)
    around = (ends - begins).astype(np.uint64)
    for at in (begins, begins + ANCHOR, ends - 2 * ANCHOR, ends - ANCHOR):  # these parts cover it
        around = mix(around * np.uint64(0x9E3779B97F4A7C15) + hashes[at])
    return hashes[places], places, around


def halves(sizes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Strings cut in two by how much of each 50-byte string lies left of the anchor.

    Takes the sizes of the strings and the anchors' offsets in them.  Returns, for each
    part: its string, begin and end in it, and begin and width of what all its
    50-byte strings hold.  A string with the offset ``WHOLE`` is one part that holds itself.
    """
    half, last = (LENGTH - ANCHOR) // 2, sizes - LENGTH
    left = np.flatnonzero(offsets >= half)
    start = np.maximum(offsets - half + 1, 0)
    right = np.flatnonzero(start <= last)
    zeros = np.zeros(len(left), np.int64)
    part = np.concatenate((left, right))
    whole = offsets[part] == WHOLE
    return (part, np.concatenate((zeros, start[right])),
            np.concatenate((np.minimum(offsets - half, last)[left] + LENGTH, sizes[right])),
            np.where(whole, 0, np.concatenate((offsets[left] - half, offsets[right]))),
            np.where(whole, LENGTH, np.repeat([half + ANCHOR, LENGTH - half + 1], [len(left), len(right)])))


def first_owners(keys: np.ndarray, strings: list[bytes], owners: np.ndarray) -> list[np.ndarray]:
    """For each 50-byte string in ``strings``, the least owner of an equal one with the same key."""
    order = np.lexsort((np.fromiter(map(len, strings), np.int64, len(strings)), keys))
    text_starts = np.flatnonzero(np.concatenate(([True], np.diff(keys[order]) != 0))) if len(order) else order
    sizes = np.diff(np.append(0, np.cumsum([len(strings[i]) + 1 for i in order]))[np.append(text_starts, len(order))]) + 1
    result: list[np.ndarray] = [np.zeros(0, np.int64)] * len(strings)
    groups = np.split(order, text_starts[1:])
    several = np.diff(text_starts, append=len(order)) > 1
    for i in order[text_starts[~several]].tolist():  # a string without company has nothing to be compared with
        result[i] = np.full(len(strings[i]) - LENGTH + 1, owners[i])
    by_size = np.flatnonzero(several)[np.argsort(sizes[several], kind="stable")]
    edges = np.flatnonzero(np.diff(np.cumsum(sizes[by_size]) // SYMBOLS, prepend=-1))
    for batch in np.split(by_size, edges[1:]) if len(by_size) else ():
        _rank_batch([groups[i] for i in batch], strings, owners, result)
    return result


def _rank_batch(groups: list[np.ndarray], strings: list[bytes], owners: np.ndarray, result: list[np.ndarray]) -> None:
    # bytes of UTF-8 are under 0xF8, so 1 can part the strings and 0 end each text
    shift = bytes(min(b + 2, 255) for b in range(256))
    raw = b"".join([b"\1".join([strings[i].translate(shift) for i in group]) + b"\1\0" for group in groups])
    data = np.frombuffer(raw, np.uint8)
    texts = np.array([sum(len(strings[i]) + 1 for i in group) + 1 for group in groups])
    ranked = suffix_arrays(data.astype(np.int64), texts)
    members = np.concatenate(groups)
    last_of_text = np.zeros(len(members), np.int64)
    last_of_text[np.cumsum([len(group) for group in groups])[:-1]] = 1
    lengths = np.array([len(strings[i]) for i in members])
    begins = np.cumsum(np.append(0, lengths[:-1] + 1)) + np.cumsum(last_of_text)
    owner = np.full(len(data), -1)
    counts = lengths - LENGTH + 1
    whole = np.arange(int(counts.sum())) + np.repeat(begins - np.cumsum(counts) + counts, counts)
    owner[whole] = np.repeat(owners[members], counts)
    ranked = ranked[owner[ranked] >= 0]
    windows = np.ndarray(len(data) - LENGTH + 1, f"S{LENGTH}", raw, strides=(1,))[ranked]
    text = np.repeat(np.arange(len(texts)), texts)[ranked]
    runs = np.flatnonzero(np.concatenate(([True], (windows[1:] != windows[:-1]) | (text[1:] != text[:-1]))))
    least = np.minimum.reduceat(owner[ranked], runs)
    owner[ranked] = np.repeat(least, np.diff(runs, append=len(ranked)))
    for i, begin, many in zip(members.tolist(), begins.tolist(), counts.tolist()):
        result[i] = owner[begin:begin + many]


def _ranges(begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return (begins.astype(np.int64) << 32) | ends


def frequent_anchors(texts: DataFrame) -> np.ndarray:
    """Sorted hashes of the anchors that very many documents have, judged by a sample of the documents.

    This decides only where strings are compared, not which are found.
    """
    share = min(1.0, SAMPLE / max(1, texts.count()))

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in slices(parts):
            keys, n = np.unique(np.concatenate([np.unique(anchors(text)[0]) for text in some["text"]]),
                                return_counts=True)
            yield pd.DataFrame({"key": keys.view(np.int64), "n": n})

    counts = texts.select("text").sample(share, seed=1).mapInPandas(count, "key long, n long")
    found = counts.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= max(MANY_SAMPLED, MANY * share))
    return np.sort(np.array([row.key for row in found.select("key").collect()], np.int64).view(np.uint64))


def _compared(pairs: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor with the text around it: whether an earlier document has the same, and
    whether otherwise another document has the anchor in different text.

    The upper half of a pair is the anchor's hash, the lower half that of the text.
    """
    order = np.argsort(pairs)
    pairs, own = pairs[order], owners[order]
    new = np.concatenate(([True], pairs[1:] != pairs[:-1]))[:len(pairs)]
    keys = pairs >> np.uint64(32)
    new_key = np.concatenate(([True], keys[1:] != keys[:-1]))[:len(pairs)]
    starts, key_starts = np.flatnonzero(new), np.flatnonzero(new_key)
    same, among = np.zeros(len(pairs), bool), np.zeros(len(pairs), bool)
    if len(pairs):
        earlier = own > np.minimum.reduceat(own, starts)[np.cumsum(new) - 1]
        several = ((np.add.reduceat(new.astype(np.int64), key_starts) > 1)
                   & (np.minimum.reduceat(own, key_starts) < np.maximum.reduceat(own, key_starts)))
        same[order] = earlier
        among[order] = several[np.cumsum(new_key) - 1] & ~earlier
    return same, among


def compared_anchors(texts: DataFrame, sizes: tuple[int, int], bits: int) -> DataFrame:
    """``doc_id`` and ``places`` of the anchors that other documents have too.

    A place is negative (``~place``) if an earlier document has the same text around the anchor.  It is left out if
    no document has the anchor in different text.  ``sizes`` are the :func:`divisions` of the texts.
    """
    buckets, parts = sizes

    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for number, some in enumerate(slices(frames)):
            ids = some["doc_id"].to_numpy(np.int64)
            found = [anchors_with_strings(text) for text in some["text"]]
            owners = np.repeat(ids, [len(keys) for keys, _, _ in found])
            keys, places, around = (np.concatenate(x) for x in zip(*found))
            places = places.astype(np.int32)
            pairs = (keys >> np.uint64(32) << np.uint64(32)) | (around >> np.uint64(32))
            bucket = (keys % np.uint64(buckets)).astype(np.int32)
            same, _ = _compared(pairs, owners >> bits)
            if same.any():
                yield pd.DataFrame({"bucket": [int(ids[0] + number) % buckets], "pairs": [b""],
                                    "docs": [pack(owners[same])], "places": [pack(~places[same])]})
            bucket[same] = -1
            order = np.argsort(bucket, kind="stable")
            edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
            full = np.flatnonzero(np.diff(edges))
            cut = [order[edges[b]:edges[b + 1]] for b in full]
            yield pd.DataFrame({"bucket": full, "pairs": [pairs[i].tobytes() for i in cut],
                                "docs": [pack(owners[i]) for i in cut], "places": [pack(places[i]) for i in cut]})

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        settled = group["pairs"].str.len() == 0
        known, rest = group[settled], group[~settled]
        join = lambda arrays, kind: np.concatenate([np.zeros(0, kind), *arrays])
        owners = join((unpack(x, np.int64) for x in rest["docs"]), np.int64)
        places = join((unpack(x, np.int32) for x in rest["places"]), np.int32)
        same, among = _compared(np.frombuffer(b"".join(rest["pairs"]), np.uint64), owners >> bits)
        return in_parts(join((owners[same], owners[among], *(unpack(x, np.int64) for x in known["docs"])), np.int64),
                        join((~places[same], places[among], *(unpack(x, np.int32) for x in known["places"])), np.int32),
                        parts)

    found = texts.mapInPandas(send, _ANCHORS).groupBy("bucket").applyInPandas(meet, IN_PARTS)
    return gathered(found, texts.schema["doc_id"].dataType.simpleString(), np.int32)


def _has_earlier(strings: list[bytes], owners: np.ndarray) -> np.ndarray:
    """For each string, whether an earlier document has an equal one in the list."""
    first: dict[bytes, int] = {}
    for string, doc in zip(strings, owners.tolist()):
        if first.setdefault(string, doc) > doc:
            first[string] = doc
    return np.fromiter((first[s] < d for s, d in zip(strings, owners.tolist())), bool, len(strings))


def _settled(bucket: int, ids: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> pd.DataFrame:
    """A row with the places of strings that an earlier document is known to have."""
    return pd.DataFrame({"bucket": [bucket], "keys": [b""], "docs": [pack(ids)], "begins": [pack(begins)],
                         "sizes": [pack(ends)], "anchors": [b""], "strings": [b""]})


def _packed(bucket: np.ndarray, buckets: int, keys: np.ndarray, ids: np.ndarray, begins: np.ndarray,
            offsets: np.ndarray, strings: list[bytes], bits: int) -> Iterator[pd.DataFrame]:
    """A row for each bucket with its strings; of equal strings only the first document's travels."""
    sizes = np.fromiter(map(len, strings), np.int64, len(strings))
    later = _has_earlier(strings, ids >> bits)
    if later.any():
        yield _settled(int(ids[0]) % buckets, ids[later], begins[later], (begins + sizes)[later])
    bucket = np.where(later, -1, bucket.astype(np.int32))
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(edges)):
        at = order[edges[b]:edges[b + 1]]
        yield pd.DataFrame({"bucket": [b], "keys": [keys[at].tobytes()], "docs": [pack(ids[at])],
                            "begins": [pack(begins[at])], "sizes": [sizes[at].astype(np.uint8).tobytes()],
                            "anchors": [offsets[at].astype(np.uint8).tobytes()],
                            "strings": [b"".join([strings[i] for i in at])]})


def to_buckets(some: pd.DataFrame, buckets: int, frequent: np.ndarray, bits: int = 0) -> Iterator[pd.DataFrame]:
    """The strings around the anchors at ``places``, packed by the bucket where equal ones meet.

    Strings around an anchor at a negative place (``~place``) are known from an earlier document.

    That is the anchor's bucket, or around a ``frequent`` anchor the one of each 50-byte string.
    Ids that differ only in their lowest ``bits`` are texts of one document.
    """
    keys, ids, rows, begins, offsets, strings, known = [], [], [], [], [], [], []
    for row, (doc, text, places) in enumerate(zip(some["doc_id"], some["text"], some["places"])):
        hits = np.frombuffer(b"".join(places), np.int32)
        same = hits < 0
        hits = np.where(same, ~hits, hits)
        order = np.argsort(hits)
        hits, same = hits[order], same[order]
        data = _bytes(text)
        key, begin, end = strings_around(text, hits)
        if same.any():
            first, last = begin[same], end[same]
            opens = np.concatenate(([True], first[1:] > last[:-1]))
            known.append((np.full(int(opens.sum()), doc), first[opens], last[np.append(opens[1:], True)]))
            key, begin, end, hits = (x[~same] for x in (key, begin, end, hits))
        keys.append(key)
        ids.append(np.full(len(key), doc))
        rows.append(np.full(len(key), row))
        begins.append(begin)
        offsets.append(hits - begin)
        strings += [data[a:b] for a, b in zip(begin.tolist(), end.tolist())]
    if known:
        docs, firsts, lasts = map(np.concatenate, zip(*known))
        yield _settled(int(docs[0]) % buckets, docs, firsts, lasts)
    keys, ids, rows, begins, offsets = map(np.concatenate, (keys, ids, rows, begins, offsets))
    busy = np.isin(keys, frequent)
    rare = np.flatnonzero(~busy)
    if len(rare):
        yield from _packed(keys[rare] % np.uint64(buckets), buckets, keys[rare], ids[rare], begins[rare],
                           offsets[rare], [strings[i] for i in rare.tolist()], bits)
    busy = np.flatnonzero(busy)
    if not len(busy):
        return
    # what an earlier document has as a whole needs no cutting
    around = [strings[i] for i in busy.tolist()]
    later = _has_earlier(around, ids[busy] >> bits)
    if later.any():
        at = busy[later]
        ends = begins[at] + np.fromiter((len(strings[i]) for i in at.tolist()), np.int64, len(at))
        yield _settled(int(ids[0]) % buckets, ids[at], begins[at], ends)
    busy = busy[~later]
    counts = np.fromiter((len(strings[i]) - LENGTH + 1 for i in busy.tolist()), np.int64, len(busy))
    edges = np.flatnonzero(np.diff(np.cumsum(counts) // SINGLE, prepend=-1))
    for at, many in zip(np.split(busy, edges[1:]), np.split(counts, edges[1:])):
        if not len(at):
            continue
        which = np.repeat(at, many)
        step = np.arange(len(which)) - np.repeat(np.cumsum(many) - many, many)
        # equal anchors side by side have strings in common
        _, once = np.unique((rows[which] << 32) | (begins[which] + step), return_index=True)
        which, step = which[once], step[once]
        single = [strings[i][k:k + LENGTH] for i, k in zip(which.tolist(), step.tolist())]
        goes_to = np.fromiter(map(xxhash.xxh64_intdigest, single), np.uint64, len(single)) % np.uint64(buckets)
        yield from _packed(goes_to, buckets, keys[which], ids[which], begins[which] + step,
                           np.full(len(which), WHOLE), single, bits)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary), the text without repeated strings.

    A byte of the UTF-8 text goes if it lies in a string of 50 bytes that also starts
    in a document with a smaller ``doc_id``, judged on the texts as given.
    ``n_spans`` counts the maximal runs removed.  A null text counts as empty.
    Rows without ``doc_id`` are left out; of rows that repeat one, none counts as earlier than another.
    """
    texts, bits, ids = single_texts(docs)
    buckets, parts = sizes = divisions(texts)
    frequent = frequent_anchors(texts)

    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in slices(frames):
            yield from to_buckets(some, buckets, frequent, bits)

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        known = group[group["keys"].str.len() == 0]
        rest = group[group["keys"].str.len() > 0]
        join = lambda arrays: np.concatenate([np.zeros(0, np.int64), *arrays])
        docs_, begins = (join(unpack(x, np.int64) for x in rest[c]) for c in ("docs", "begins"))
        sizes, offsets = (np.frombuffer(b"".join(rest[c]), np.uint8).astype(np.int64) for c in ("sizes", "anchors"))
        data = b"".join(rest["strings"])
        part, begin, end, core, width = halves(sizes, offsets)
        text = (np.cumsum(sizes) - sizes)[part]
        docs_, begins = docs_[part], begins[part] + begin
        cores: dict[bytes, int] = {}
        number: dict[tuple[int, bytes], int] = {}
        which = np.array([number.setdefault((cores.setdefault(data[c:d], len(cores)), data[a:b]), len(number))
                          for a, b, c, d in zip(*((text + x).tolist() for x in (begin, end, core, core + width)))], np.int64)
        owners = np.full(len(number), np.iinfo(np.int64).max)
        np.minimum.at(owners, which, docs_ >> bits)
        first = first_owners(np.fromiter((core for core, _ in number), np.int64, len(number)),
                             [string for _, string in number], owners)
        sizes = np.fromiter(map(len, first), np.int64, len(first))
        offsets = np.cumsum(sizes) - sizes
        many = sizes[which]
        step = np.arange(int(many.sum())) - np.repeat(np.cumsum(many) - many, many)
        found = np.concatenate([np.zeros(0, np.int64), *first])[np.repeat(offsets[which], many) + step] < np.repeat(docs_ >> bits, many)
        # neighbouring repeats of one string become one range
        opens = found & ~(np.concatenate(([False], found[:-1])) & (step > 0))
        closes = found & ~np.concatenate((found[1:] & (step[1:] > 0), [False]))[:len(found)]
        places = np.repeat(begins, many) + step
        owner = np.repeat(docs_, many)[opens]
        return in_parts(
            join((owner, *(unpack(x, np.int64) for x in known["docs"]))),
            join((_ranges(places[opens], places[closes] + LENGTH),
                  *(_ranges(unpack(a, np.int64), unpack(b, np.int64)) for a, b in zip(known["begins"], known["sizes"])))),
            parts)

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in frames:
            rows = []
            for doc, text, places in zip(part["doc_id"], part["text"], part["places"]):
                data, kept, at, spans = _bytes(text), [], 0, 0
                for place in np.unique(np.frombuffer(b"".join(places if places is not None else ()), np.int64)).tolist():
                    begin, end = place >> 32, place & 0xFFFFFFFF
                    if begin > at or not spans:
                        kept.append(data[at:begin])
                        spans += 1
                    at = max(at, end)
                kept = b"".join(kept) + data[at:]
                rows.append((doc, len(data), len(data) - len(kept), spans, kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    near = joined(texts, compared_anchors(texts, sizes, bits), "inner")
    found = near.mapInPandas(send, _STRINGS).groupBy("bucket").applyInPandas(meet, IN_PARTS)
    repeats = gathered(found, kind, np.int64)
    return with_own_ids(joined(texts, repeats, "left").mapInPandas(
        cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"), ids)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated strings leaves of every text of ``documents``."""
    kept = without_repeats(tables.read(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
