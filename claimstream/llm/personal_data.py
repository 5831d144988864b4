"""Personal data in texts: e-mail and IP addresses, payment card and phone numbers.

Exact patterns find the usual notations.  A character tagger adds others, such as
phone numbers without a country code.  It reads overlapping windows around every
digit and ``@`` - no kind does without - and its spans are reconciled over the text.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from claimstream.llm import tables
from claimstream.llm.tagger import KINDS, WINDOW, Tagger, classes, trained

Span = tuple[str, int, int]

_TRIGGER = re.compile(r"[0-9@]")
_BEFORE_AT = re.compile(r"[A-Za-z0-9._%+-]")
_FROM_AT = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# a run of digits can only match from its start, so a long one is tried once
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Windows that go through the tagger at once.
WINDOWS_AT_ONCE = 2048


def _emails(text: str) -> list[Span]:
    """Leftmost matches, each found from its ``@``."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and _BEFORE_AT.match(text, start - 1):
            start -= 1
        rest = _FROM_AT.match(text, at) if start < at else None
        free = rest.end() if rest else at + 1
        if rest:
            found.append(("email", start, free))
        at = text.find("@", free)
    return found


def passes_luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def is_valid(kind: str, value: str) -> bool:
    """The checks on a number's digits: parts of an address, length, check digit."""
    if kind == "ip":
        parts = value.split(".")
        return len(parts) == 4 and all(p.isdigit() and int(p.lstrip("0")[:4] or 0) <= 255 for p in parts)
    digits = "".join(re.findall("[0-9]", value))
    if kind == "card":
        return 16 <= len(digits) <= 19 and passes_luhn(digits)
    if kind == "phone":
        return 8 <= len(digits) <= 15
    return re.fullmatch(r"[^@\s]+@[^@\s]+\.[^@\s]+", value) is not None


def pattern_spans(text: str) -> list[Span]:
    """Spans of the usual notations, by kind and position."""
    if not _TRIGGER.search(text):
        return []
    return _emails(text) + [(kind, *m.span()) for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE))
                            for m in pattern.finditer(text) if is_valid(kind, m[0])]


def _window_starts(text: str) -> list[int]:
    """Every half window that covers a digit or an ``@``; each position lies in two windows."""
    half, last = WINDOW // 2, max(0, len(text) - WINDOW)
    hits = {m.start() // half for m in _TRIGGER.finditer(text)}
    return sorted({min(max(0, k) * half, last) for hit in hits for k in (hit - 1, hit)})


def _read(tags: np.ndarray) -> list[Span]:
    """Spans of one window: a first tag and all that continue it."""
    spans, at = [], 0
    for at in np.flatnonzero(tags % 2 == 1):
        end = at + 1
        while end < len(tags) and tags[end] == tags[at] + 1:
            end += 1
        spans.append((KINDS[(tags[at] - 1) // 2], int(at), end))
    return spans


def tagged_spans(texts: list[str], known: list[list[Span]], tagger: Tagger) -> list[list[Span]]:
    """What the tagger finds in each text beside the ``known`` spans.

    Windows overlap by half, so most spans are read twice.  The reading that lies
    farthest from its window's edges wins, spans cut by an edge inside the text
    don't count, and none may overlap another or a known one.
    """
    where = [(i, start) for i, text in enumerate(texts) for start in _window_starts(text)]
    candidates: list[list[tuple[int, Span]]] = [[] for _ in texts]
    for at in range(0, len(where), WINDOWS_AT_ONCE):
        some = where[at:at + WINDOWS_AT_ONCE]
        tags = tagger.decode(np.stack([classes(texts[i][start:start + WINDOW]) for i, start in some]))
        for (i, start), row in zip(some, tags):
            for kind, a, b in _read(row) if row.any() else ():
                text, left, right = texts[i], start + a, start + b
                cut = a == 0 and start > 0 or b == WINDOW and right < len(text)
                if not cut and right <= len(text) and is_valid(kind, text[left:right]):
                    candidates[i].append((-min(a, WINDOW - b), (kind, left, int(right))))
    added = []
    for own, taken in zip(candidates, known):
        new: list[Span] = []
        for _, span in sorted(own):
            if all(span[2] <= s[1] or s[2] <= span[1] for s in [*taken, *new]):
                new.append(span)
        added.append(new)
    return added


def as_text(spans: list[Span]) -> str:
    """``kind:start:end`` of each span, comma-joined, by kind and then start."""
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), *s[1:])))


def with_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with ``base_spans``, found by patterns, and ``spans``, with the tagger's added.

    Both are text, ``kind:start:end`` in code points with the end exclusive.  A null
    or empty text has none.  Columns of these names are replaced, others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trained())  # weights of fixed size

    @F.pandas_udf("base_spans string, spans string")
    def find(texts: pd.Series) -> pd.DataFrame:
        texts = [x or "" for x in texts]
        base = [pattern_spans(x) for x in texts]
        added = tagged_spans(texts, base, shared.value)
        return pd.DataFrame({"base_spans": [as_text(x) for x in base],
                             "spans": [as_text(x + y) for x, y in zip(base, added)]})

    kept, found = [c for c in docs.columns if c not in ("base_spans", "spans")], tables.free_name(docs, "found")
    return docs.withColumn(found, find(F.col("text"))).select(*kept, f"{found}.base_spans", f"{found}.spans")


def redact(text: str, spans: str) -> str:
    """The text with each span, or run of overlapping spans, replaced by its kind in brackets."""
    places = sorted((int(a), -int(b), kind) for kind, a, b in (s.split(":") for s in spans.split(",") if s))
    out, at = [], 0
    for start, end, kind in places:
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, -end)
    return "".join(out) + text[at:]


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, such as ``[EMAIL]``; ``n_chars``
    follows where there is such a column.  Null texts stay null."""
    @F.pandas_udf("string")
    def replace(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([x and redact(x, s) for x, s in zip(texts, spans)], dtype=object)

    spans = tables.free_name(docs, "all_spans")
    found = with_spans(docs.select("text", F.struct(*docs.columns).alias("row"))).withColumnRenamed("spans", spans)
    out = found.select("row.*", spans).withColumn("text", replace("text", spans))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)


def document_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every whole text of ``documents``: counts and digest of the pattern
    spans, and all spans."""
    found = with_spans(tables.read(spark, folder, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter(F.split("base_spans", ","), lambda s: s.startswith(f"{kind}:"))).cast("long")

    counts = [count(kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2("base_spans", 256).alias("base_sha256"), "spans")
