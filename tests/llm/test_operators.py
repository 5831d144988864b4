"""Each operator on small tables with odd rows, against a plain restatement of what it does."""

import base64
import hashlib
import random
import re

import numpy as np
import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F

from claimstream.llm import (bpe, components, decontamination, imatch, personal_data, quality, repeated_passages,
                             repeated_strings, revisits, simhash, url_rules)
from claimstream.llm.suffix_array import suffix_arrays

DOCS = "doc_id long, text string, places string, keys string"  # the last two clash with names used inside


def invented_texts(seed: int = 3) -> list[str | None]:
    """Made-up prose with copies, edited copies, shared passages, long runs and empty texts."""
    r = random.Random(seed)
    words = ["".join(r.choices("aeinrstdlo", k=r.randint(2, 9))) for _ in range(400)]
    prose = lambda n: " ".join(r.choices(words, k=n))
    shared, base = prose(30), prose(120)
    edited = base.split(" ")
    edited[60] = "changed"
    return [None, "", "  \n", "one", base, base, " ".join(edited), prose(50) + " " + shared, shared + "\t" + prose(40),
            prose(9) + " " + shared + " " + prose(9), "a" * 5000, "a" * 70, "é" * 100, prose(3000), base.upper(), ""]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(invented_texts())], DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def covered_by_earlier(items: list, length: int, ids: list | None = None) -> list[list[bool]]:
    first, ids = {}, ids or list(range(len(items)))
    for i, seq in zip(ids, items):
        for k in range(len(seq) - length + 1):
            window = tuple(seq[k:k + length])
            first[window] = min(i, first.get(window, i))
    gone = [[False] * len(seq) for seq in items]
    for i, (own, seq) in enumerate(zip(ids, items)):
        for k in range(len(seq) - length + 1):
            if first[tuple(seq[k:k + length])] < own:
                gone[i][k:k + length] = [True] * length
    return gone


def test_suffix_arrays_sort_every_text():
    r = np.random.default_rng(1)
    for _ in range(40):
        texts = [np.append(r.integers(1, 4, r.integers(0, 50)), 0) for _ in range(5)]
        found = suffix_arrays(np.concatenate(texts), np.array([len(t) for t in texts]))
        at = 0
        for text in texts:
            assert (found[at:at + len(text)] - at).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())
            at += len(text)


def test_repeated_strings_go(docs, nothing):
    data = [(t or "").encode() for t in invented_texts()]
    rows = {r.doc_id: r for r in repeated_strings.without_repeats(docs).collect()}
    for i, (text, gone) in enumerate(zip(data, covered_by_earlier(data, 50))):
        assert bytes(rows[i].kept) == bytes(b for b, g in zip(text, gone) if not g)
        assert rows[i].n_spans == len(re.findall("1+", "".join("01"[g] for g in gone)))
        assert (rows[i].n_bytes, rows[i].n_removed) == (len(text), sum(gone))
    assert repeated_strings.without_repeats(nothing).count() == 0


def test_frequent_anchor_fills_no_bucket(spark, monkeypatch):
    r = random.Random(8)
    noise = lambda: "".join(r.choices("aeinrstdlo ", k=60))
    passage = noise() + noise()
    texts = [noise() + passage + noise() for _ in range(300)]  # made up, each with other text at the passage's edges
    data = [t.encode() for t in texts]
    monkeypatch.setattr(repeated_strings, "MANY", 100)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    frequent = repeated_strings.frequent_anchors(docs)
    assert set(frequent.tolist()) <= set(repeated_strings.anchors(passage)[0].tolist()) and len(frequent)
    places = [[repeated_strings.anchors(t)[1].astype(np.int32).tobytes()] for t in texts]
    some = pd.DataFrame({"doc_id": range(300), "text": texts, "places": places})
    sent = pd.concat(repeated_strings.to_buckets(some, 32, frequent))
    sizes = sent["strings"].str.len().groupby(sent["bucket"]).sum()
    assert sizes.max() < 2 * sizes.mean()
    rows = {row.doc_id: bytes(row.kept) for row in repeated_strings.without_repeats(docs).collect()}
    for i, (text, gone) in enumerate(zip(data, covered_by_earlier(data, 50))):
        assert rows[i] == bytes(b for b, g in zip(text, gone) if not g)


def test_text_that_copies_share_is_sent_once(spark):
    r = random.Random(9)
    copy, other = ("".join(r.choices("aeinrstdlo ", k=2000)) for _ in range(2))
    texts = [copy] * 6 + [other + copy[:1000]]  # made up
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    found = repeated_strings.compared_anchors(docs, (8, 2), 0).toPandas()
    some = pd.DataFrame({"doc_id": found["doc_id"], "text": [texts[i] for i in found["doc_id"]],
                         "places": [[places] for places in found["places"]]})
    sent = pd.concat(repeated_strings.to_buckets(some, 8, np.zeros(0, np.uint64)))
    assert sent["strings"].str.len().sum() < 400
    rows = repeated_strings.without_repeats(docs).orderBy("doc_id").collect()
    assert [row.n_removed for row in rows] == [0, *[2000] * 5, 1000]


def test_repeated_passages_go(docs, nothing):
    words = [(t or "").split() for t in invented_texts()]
    rows = {r.doc_id: r for r in repeated_passages.without_repeats(docs).collect()}
    for i, (text, gone) in enumerate(zip(words, covered_by_earlier(words, 13))):
        assert rows[i].kept == " ".join(w for w, g in zip(text, gone) if not g)
        assert (rows[i].n_words, rows[i].n_removed) == (len(text), sum(gone))
    assert repeated_passages.without_repeats(nothing).count() == 0


@pytest.mark.parametrize("id_type", ["long", "string"])
def test_texts_that_share_an_id_keep_their_own_repeats(spark, id_type):
    texts = [t or "" for t in invented_texts()]
    ids = [i // 3 for i in range(len(texts))]  # three texts to an id, and one row twice
    own = str if id_type == "string" else int
    docs = spark.createDataFrame([(own(i), t) for i, t in zip([*ids, ids[8]], [*texts, texts[8]])],
                                 f"doc_id {id_type}, text string")
    for module, items, name in [(repeated_strings, [t.encode() for t in texts], "n_bytes"),
                                (repeated_passages, [t.split() for t in texts], "n_words")]:
        gone = covered_by_earlier(items, 50 if name == "n_bytes" else 13, [own(i) for i in ids])
        expected = [(own(i), len(x), sum(g)) for i, x, g in zip(ids, items, gone)]
        rows = module.without_repeats(docs).select("doc_id", name, "n_removed").collect()
        assert sorted(map(tuple, rows)) == sorted([*expected, expected[8]])


def test_near_duplicates_are_all_linked(spark, nothing):
    r = random.Random(5)
    centres = [r.getrandbits(64) for _ in range(6)]
    prints = {c ^ sum(1 << b for b in r.sample(range(64), r.randint(0, 5))) for c in centres for _ in range(40)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.neighbour_links(spark.createDataFrame([(p,) for p in signed], "print long"))
    found = {row.node: row.component for row in components.connected(links).collect()}
    pairs = [(a, b) for a in range(len(signed)) for b in range(a)
             if ((signed[a] ^ signed[b]) & (1 << 64) - 1).bit_count() <= 4]
    label = components.roots(len(signed), *np.array(pairs).T)
    mine = [found.get(p, p) for p in signed]
    assert len(set(mine)) == len(set(label)) == len(set(zip(mine, label.tolist())))
    assert simhash.near_duplicates(nothing).count() == 0


def test_fingerprint_is_spark_hash_and_copies_group(spark, docs):
    expected = spark.range(1).select(F.xxhash64(F.lit("the quick brown fox"))).first()[0]
    assert simhash.fingerprint("The  quick\tbrown fox") == expected % (1 << 64)
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert {rows[i].component_id for i in (0, 1, 2, 15)} == {0} and rows[0].fingerprint == "0" * 16
    assert {rows[i].component_id for i in (4, 5, 14)} == {4}
    assert {r.doc_id for r in simhash.keep_first(docs).collect()}.isdisjoint({1, 2, 5, 14, 15})


def test_rows_are_judged_one_by_one_whatever_their_ids(spark):
    one, two, three, item = (" ".join(random.Random(i).choices(["sun", "sea", "hill", "road", "tree", "wind"], k=60))
                             for i in range(4))
    rows = spark.createDataFrame([(1, one), (1, one), (None, one), (2, one), (2, two), (None, three), (None, three)],
                                 "doc_id long, text string")
    kept = [tuple(row) for row in simhash.keep_first(rows).collect()]
    assert sorted(kept, key=str) == sorted([(1, one), (2, two), (None, three)], key=str)
    more = rows.union(spark.createDataFrame([(None, "so " + item), (2, item + " so")], rows.schema))
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    clean = [tuple(row) for row in decontamination.without_benchmark(more, items).collect()]
    assert sorted(clean, key=str) == sorted(map(tuple, rows.collect()), key=str)


def test_tokens_are_those_of_tiktoken_and_decode(docs):
    ranks = bpe.rank_file()
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    theirs = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=table, special_tokens={})
    r = random.Random(2)
    texts = [t or "" for t in invented_texts()] + ["".join(r.choices("  \n\x1c　aB1'ts.é😀", k=300)) for _ in range(20)]
    mine = bpe.Vocabulary(ranks)
    for text, packed in zip(texts, mine.encode(texts)):
        assert np.frombuffer(packed, "<u4").tolist() == theirs.encode_ordinary(text)
        assert mine.decode(packed) == text.encode()
    assert bpe.Vocabulary(ranks, remembered=5).encode(texts * 2) == mine.encode(texts) * 2
    for row in bpe.decoded(bpe.encoded(docs, ranks), ranks).collect():
        assert bytes(row.decoded) == (row.text or "").encode()


def test_longest_url_rule_decides(spark):
    rules = spark.createDataFrame(url_rules.RULES, "action string, host string, path string")
    cases = {"https://a.Example.NET/en/1": ("example.net/en/", "allow"), "http://x.net/a?b": ("net/", "block"),
             "http://x.net": (None, "allow"), "http://notexample.com/de/": (None, "allow"),
             "http://example.com/de/": ("example.com/de/", "block"), "net/": (None, "allow"), None: (None, "allow")}
    pages = spark.createDataFrame([(u, "clash") for u in cases] * 2, "url string, verdict string")
    rows = url_rules.judged(pages, rules).collect()
    assert len(rows) == 2 * len(cases) and all((r.rule, r.verdict) == cases[r.url] for r in rows)
    assert url_rules.judged(pages, rules.limit(0)).where("verdict = 'allow'").count() == len(rows)


def test_personal_data_patterns_and_tagger(spark):
    # made-up addresses and numbers
    text = "mail a.b@ex.com, 10.0.0.255 or 1.2.3.999, card 4111 1111 1111 1111, +1 (555) 010-9999"
    assert [(k, text[a:b]) for k, a, b in personal_data.pattern_spans(text)] == [
        ("email", "a.b@ex.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    rows = spark.createDataFrame([(0, text), (1, None), (2, ""), (3, "call (415) 555-0199 now"), (4, "version 2.0")],
                                 "doc_id long, text string")
    clean = {r.doc_id: r.text for r in personal_data.redacted(rows).collect()}
    assert clean[0] == "mail [EMAIL], [IP] or 1.2.3.999, card [CARD], [PHONE]"
    assert (clean[1], clean[2], clean[3], clean[4]) == (None, "", "call [PHONE] now", "version 2.0")


def test_quality_learns_pairs_in_linear_time():
    r = np.random.default_rng(4)
    machine = quality.FactorisationMachine(0.1, r.normal(size=9), r.normal(size=(9, 3)))
    index, value = np.array([1, 4, 7]), np.array([0.5, 2.0, -1.0])
    pairs = sum(machine.factors[a] @ machine.factors[b] * x * y for i, (a, x) in enumerate(zip(index, value))
                for b, y in list(zip(index, value))[:i])
    assert machine.logit(index, value) == pytest.approx(0.1 + machine.weights[index] @ value + pairs)
    good = ["the day was long and we went home " * 3 + str(i) for i in range(60)]
    bad = ["BUY!! NOW!! $$$ ### " * 5 + str(i) for i in range(60)]
    rows = [quality.features(t) for t in good[:40] + bad[:40]]
    learned = quality.fit(rows, np.repeat([1.0, 0.0], 40))
    assert min(map(learned.score, good[40:])) > 0.5 > max(map(learned.score, bad[40:]))
    assert 0 <= learned.score(None) == learned.score("") <= 1 and quality.fit([], np.zeros(0)).score("x") == 0.5


def test_benchmark_items_are_found_by_containment(spark, docs, nothing):
    item = "Who was the first of them to see that long grey line of hills?"
    near = item.replace("hills", "trees")
    items = spark.createDataFrame([(1, item), (1, item), (2, None), (3, "one"), (4, "")], "item_id long, text string")
    more = docs.union(spark.createDataFrame([(90, "x " * 900 + item.upper() + " y" * 900, "", ""), (91, near, "", ""),
                                             (92, item[:30], "", ""), (None, item, "", "")], DOCS))
    found = {(r.doc_id, r.item_id): r.containment for r in decontamination.contained_items(more, items).collect()}
    assert found == {(90, 1): 1.0, (91, 1): 0.9, (3, 3): 1.0}
    assert decontamination.contained_items(nothing, items).count() == 0
    assert decontamination.without_benchmark(docs, items.limit(0)).count() == docs.count()


def test_benchmark_items_without_spaces_are_found(spark):
    items = spark.createDataFrame([(1, "世界上最高的山峰是哪一座？"), (2, "日本で一番長い川は何ですか")], "item_id long, text string")
    long = "今天天气很好，我们去公园散步。" * 5
    texts = [(1, long + "世界上最高的山峰是哪一座？" + long), (2, long + "日本で一番長い川は何ですか。" + long), (3, long)]
    found = decontamination.contained_items(spark.createDataFrame(texts, "doc_id long, text string"), items)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (2, 2)}


def test_uneven_ids_make_even_runs(spark):
    ids = [*range(1500), *range(10**12, 10**12 + 1499), 4 * 10**18]
    docs = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string")
    assert max(r["count"] for r in imatch.in_runs(docs).groupBy("run").count().collect()) < 1000
    following = {r.doc_id: r.next_text for r in imatch.with_next(docs, ["text"]).collect()}
    assert following == {i: str(ids[k - 1]) for k, i in enumerate(ids)}


def test_fingerprints_of_edits(docs, nothing):
    rows = {r.doc_id: r for r in imatch.compared(docs).collect()}
    texts = [t or "" for t in invented_texts()]
    for i, text in enumerate(texts):
        half, following = len(text) // 2, texts[i - 1]
        edited = text[:len(text) - half] + following[:half]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and rows[i].n_chars == len(text)
        assert 0 <= rows[i].near_next <= 1 and 0 <= rows[i].near_edited <= 1
    assert rows[4].fingerprint == rows[5].fingerprint and rows[5].near_next == 1
    assert imatch.compared(nothing).count() == 0


def test_every_term_counts_in_a_fingerprint(spark):
    words = spark.createDataFrame([(i, f"word{i}") for i in range(200)] + [(200, " ")], "doc_id long, text string")
    rows = {r.doc_id: r for r in imatch.compared(words).collect()}
    assert [i for i, r in rows.items() if not r.fingerprint.strip("0")] == [200]
    assert max(r.near_next for r in rows.values()) < 1


def test_revisits_take_the_latest_earlier_response(spark):
    full = lambda i, url, at, tag, body: (i, "response", url, at, 200, {"ETag": tag, "Content-Type": "t", "Date": at}, body)
    again = lambda i, url, at, headers: (i, "revisit", url, at, 304, headers, None)
    days = [f"2026-01-0{d} 00:00:00" for d in range(1, 8)]
    rows = [full(1, "http://www.ex.com/a", days[1], '"1"', "old"), full(2, "https://ex.com/a/", days[2], '"2"', "new"),
            full(3, "ex.com/a", days[5], '"3"', "later"), again(4, "http://ex.com/a#x", days[3], {"etag": 'W/"2"', "date": "d", "content-type": "no"}),
            again(5, "http://ex.com/a", days[0], {}), again(6, "http://ex.com/a", days[3], {"ETag": '"1"'}),
            again(7, None, days[3], None), again(8, "http://ex.com/a", days[5], None)]
    made = spark.createDataFrame(rows, "record_id long, record_type string, url string, captured_at string, status int, "
                                       "headers map<string,string>, body string").withColumn(
        "captured_at", F.to_timestamp("captured_at"))
    found = {r.record_id: r for r in revisits.resolve_revisits(made).collect()}
    assert {i: (r.refers_to, r.outcome, r.body) for i, r in found.items()} == {
        4: (2, "resolved", "new"), 5: (None, "missing", None), 6: (2, "changed", None), 7: (None, "missing", None),
        8: (2, "resolved", "new")}
    assert found[4].headers == {"etag": 'W/"2"', "date": "d", "content-type": "t"}
