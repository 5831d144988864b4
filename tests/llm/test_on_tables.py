"""Corpus jobs over whole small tables, against plain restatements of their rules."""

import random
from hashlib import sha256
from urllib.parse import urlsplit
from zlib import crc32

import pytest

import corpus_pipeline
from claimstream.llm import bpe, decontamination, personal_data, quality, url_rules

DOCS, LABELS = "doc_id long, text string, source string", "doc_id long, quality int"
ITEMS = "item_id long, text string"
ITEM = "Which of the seven rivers that cross the old province is the longest one of all?"


def prose(r: random.Random, size: int = 60) -> str:
    words = "the of and river stone walked morning letter quiet house found their garden under light story".split()
    return " ".join(r.choice(words) + str(r.randrange(99)) * (r.random() < 0.3) for _ in range(size)).capitalize() + "."


def junk(r: random.Random) -> str:
    return " ".join(r.choice(["BUY!!!", "$$$", "###", "CLICK>>>", "%%%", "WIN!!"]) for _ in range(60))


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Made-up documents, every third of them junk."""
    r = random.Random(12)
    return [(i, junk(r) if i % 3 == 0 else prose(r), "made up") for i in range(300)]


def _save(spark, folder, docs, labels, items):
    for name, rows, schema in [("documents", docs, DOCS), ("labels", labels, LABELS), ("benchmark", items, ITEMS)]:
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_quality_is_learnt_from_labels_that_are_not_held_out(spark, scratch, corpus):
    held = {i for i, _, _ in corpus if crc32(str(i).encode()) % 5 == 0}
    # labels of held-out documents are wrong, so learning from them would show
    labels = [(i, int((i % 3 > 0) != (i in held))) for i, _, _ in corpus] + [(None, 1), (4, None), (9999, 0)]
    _save(spark, scratch, [*corpus, (1000, None, None), (1001, "", None)], labels, [])
    rows = {row.doc_id: row for row in quality.document_quality(spark, scratch).collect()}
    assert {i for i, row in rows.items() if row.held_out and i < 1000} == held and len(rows) == 302
    assert all(row.predicted == int(i % 3 > 0) == int(row.score >= 0.3) for i, row in rows.items() if i < 1000)
    assert rows[1000].score == rows[1001].score and 0 <= rows[1000].score <= 1


def test_pipeline_keeps_clean_documents_and_applies_every_stage(spark, scratch, corpus):
    r = random.Random(13)
    copied, private = prose(r, 400), prose(r) + " Write to someone@example.org today."
    more = [(1000, copied, "a"), (1001, copied, "b"), (1002, copied.replace(" the ", " a ", 1), "c"),
            (1003, prose(r) + " " + ITEM + " " + prose(r), "d"), (1004, private, "e")]
    _save(spark, scratch, corpus + more, [(i, int(i % 3 > 0)) for i, _, _ in corpus], [(1, ITEM)])
    out = corpus_pipeline.run(spark, scratch)
    assert "text" not in out.columns
    texts = {row.doc_id: bytes(row.decoded).decode() for row in bpe.decoded(out, bpe.rank_file()).collect()}
    expected = {i: text for i, text, _ in corpus if i % 3} | {
        1000: copied, 1004: private.replace("someone@example.org", "[EMAIL]")}
    texts.pop(1002, None)  # a near copy goes if its fingerprint is close enough
    assert texts == expected


def test_pipeline_of_empty_tables_is_empty(spark, scratch):
    _save(spark, scratch, [], [], [])
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_url_rules_agree_with_a_plain_search(spark):
    r = random.Random(14)
    hosts = ["example.net", "a.example.net", "notexample.net", "example.com", "b.c.example.com", "x.org", "org", "Y.ORG", "net.io"]
    paths = ["", "/", "/en", "/en/", "/en/a", "/de/", "/de/x/y", "/fr/", "/fr", "/FR/"]
    urls = sorted({f"http://{r.choice(hosts)}{r.choice(paths)}{r.choice(['', '?q=/en/', '#/de/'])}" for _ in range(400)})

    def plain(url):
        host, path = urlsplit(url).netloc.lower(), urlsplit(url).path
        fits = [(len(h + p), h + p, action) for action, h, p in url_rules.RULES
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return max(fits)[1:] if fits else (None, "allow")

    rules = spark.createDataFrame(url_rules.RULES, "action string, host string, path string")
    pages = spark.createDataFrame([(url,) for url in urls], "url string")
    assert {row.url: (row.rule, row.verdict) for row in url_rules.judged(pages, rules).collect()} == {
        url: plain(url) for url in urls}
    assert url_rules.judged(pages.limit(0), rules).count() == 0


def test_benchmark_items_agree_with_a_plain_search(spark):
    r = random.Random(15)
    words = "sun sea hill road tree wind".split()
    items = [" ".join(r.choices(words, k=r.randint(5, 12))) for _ in range(30)]
    texts = [" ".join(r.choices(words, k=20) + r.choice(items).split()[r.randrange(3):] + r.choices(words, k=20))
             for _ in range(150)]

    def shingles(text):
        found = text.split()
        return {tuple(found[k:k + 5]) for k in range(len(found) - 4)}

    expected = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            share = len(shingles(item) & shingles(text)) / len(shingles(item))
            if share >= 0.8:
                expected[d, i] = pytest.approx(share)
    found = decontamination.contained_items(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                            spark.createDataFrame(list(enumerate(items)), ITEMS))
    assert {(row.doc_id, row.item_id): row.containment for row in found.collect()} == expected


def test_personal_data_of_an_empty_table(spark):
    nothing = spark.createDataFrame([], DOCS)
    assert personal_data.redacted(nothing).collect() == []


def test_personal_data_is_counted_by_kind(spark, scratch):
    # made-up addresses and numbers
    text = "Write a@example.org or b@example.org from 10.0.0.1, pay by 4111 1111 1111 1111, call +1 (555) 010-9999."
    _save(spark, scratch, [(1, text, "a"), (2, "é 10.0.0.2 or 10.0.0.300", "b"), (3, None, None)], [], [])
    rows = {row.doc_id: row for row in personal_data.document_spans(spark, scratch).collect()}
    assert {i: (r.n_email, r.n_ip, r.n_card, r.n_phone) for i, r in rows.items()} == {
        1: (2, 1, 1, 1), 2: (0, 1, 0, 0), 3: (0, 0, 0, 0)}
    assert rows[2].base_sha256 == sha256(b"ip:2:10").hexdigest()
