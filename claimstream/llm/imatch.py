"""Document fingerprints by I-Match.

Terms that appear in too few or too many documents say little about what a
document is, so only those within a band of inverse document frequency count.
The band's lexicon is divided at random into subsets; each subset's sorted terms
in a document give one hash.  An edit changes only the hashes of the subsets it
touches, so the share of equal hashes tells how alike two documents are.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from claimstream.llm import tables
from claimstream.llm.decontamination import words_of

#: Share of all documents that hold a term of the lexicon.  With d distinct terms in a
#: document on average, no more than d / LEAST_SHARE terms can be that frequent.
LEAST_SHARE, MOST_SHARE = 0.01, 0.2
#: Subsets: so many, each with one in 2^b terms.  Dense ones tell short documents apart, sparse ones long ones.
#: The first level has all 2^b subsets, so that every term counts.
SUBSETS = ((16, 4), (16, 6), (16, 8))
EMPTY = "0000"
#: Runs of neighbouring documents that are shuffled together, at most.
RUNS = 20_000


def terms(text: Column) -> Column:
    """Hashes of a text's distinct terms."""
    return F.array_distinct(F.transform(words_of(text), lambda w: F.xxhash64(w)))


def lexicon(docs: DataFrame, least: float = LEAST_SHARE, most: float = MOST_SHARE) -> Column:
    """The terms within the band, counted over all documents, as one array value."""
    total = docs.agg(F.count("*").alias("documents"))
    counts = docs.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    return (counts.where((F.col("n") >= least * total.scalar()) & (F.col("n") <= most * total.scalar()))
            .agg(F.collect_list("term"))).scalar()


def with_fingerprint(docs: DataFrame, text: str, band: Column, name: str) -> DataFrame:
    """``docs`` with the column ``name``: four hex digits for each subset, as an array; ``0000``
    where ``text`` has no term of it.

    A text without any term of the band is judged by all its terms.
    """
    found = docs.withColumn("_own", terms(F.col(text))).withColumn("_band", F.array_intersect("_own", band))
    found = found.withColumn("_kept", F.array_sort(F.when(F.size("_band") > 0, F.col("_band")).otherwise(F.col("_own"))))
    used, hashes = 0, []
    for count, bits in SUBSETS:
        # terms are hashes, so other bits of theirs divide the lexicon at every level
        part = lambda term, used=used, bits=bits: F.shiftrightunsigned(term, used).bitwiseAND(F.lit((1 << bits) - 1))
        found = found.withColumn(f"_level{bits}", F.filter("_kept", lambda term: part(term) < count))
        for k in range(count):
            some = F.filter(f"_level{bits}", lambda term: part(term) == k)
            # a hash that happens to equal EMPTY takes the next value
            hashes.append(F.when(F.size(some) == 0, EMPTY).otherwise(
                F.greatest(F.substring(F.md5(F.array_join(some, " ")), 1, 4), F.lit("0001"))))
        used += bits
    return found.withColumn(name, F.array(*hashes)).select(*docs.columns, name)


def likeness(one: Column, other: Column) -> Column:
    """Share of equal hashes among the subsets that either document has terms of; 1 if neither has any."""
    used = F.size(F.filter(F.zip_with(one, other, lambda a, b: (a != EMPTY) | (b != EMPTY)), lambda x: x))
    same = F.size(F.filter(F.zip_with(one, other, lambda a, b: (a != EMPTY) & (a == b)), lambda x: x))
    return F.when(used == 0, 1.0).otherwise(same / used)


def in_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``run``: runs of neighbouring ids with about as many documents each, however ids are spread."""
    runs = min(RUNS, docs.count() // 500 + 1)
    borders = docs.approxQuantile("doc_id", [k / runs for k in range(1, runs)], 0.25 / runs) if runs > 1 else []
    splits = [float("-inf"), *(sorted(set(borders)) or [0.0]), float("inf")]
    return Bucketizer(splits=splits, inputCol="doc_id", outputCol="run").transform(docs)


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with ``next_<column>`` of the document with the next lower ``doc_id``; the last is followed by the first.

    Documents are dealt into runs of neighbouring ids.  The first document of each run
    also takes a seat at the end of the run before it, so texts are shuffled once.
    """
    placed, run = in_runs(docs), F.col("run")
    tops = placed.groupBy("run").agg(F.max("doc_id").alias("doc_id"))
    order = Window.orderBy("run")  # a row for each run
    guests = tops.select("doc_id", F.coalesce(F.lead("run").over(order), F.min("run").over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("guest_of"))
    seat = lambda at, guest: F.struct(at.alias("run"), F.lit(guest).alias("guest"))
    seats = F.array_compact(F.array(seat(run, False), F.when(F.col("guest_of").isNotNull(),
                                                             seat(F.col("guest_of"), True))))
    seated = placed.join(F.broadcast(guests), "doc_id", "left").select(*docs.columns, F.explode(seats).alias("seat"))
    line = Window.partitionBy("seat.run").orderBy(F.col("seat.guest"), F.col("doc_id").desc())
    return seated.withColumns({f"next_{c}": F.lead(c).over(line) for c in columns}) \
        .where("not seat.guest").drop("seat")


def compared(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document, and of an edited form whose second half is replaced by the
    next document's beginning, with the likeness to that form and to the next document.

    Null texts count as empty.  ``doc_id`` must be unique and not null; other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    band = lexicon(texts)
    pairs = with_next(with_fingerprint(texts, "text", band, "print"), ["text", "print"])
    n_chars = F.length("text").cast("long")
    half = F.floor(n_chars / 2).cast("int")
    pairs = pairs.withColumn("n_chars", n_chars).withColumn("edited", F.concat(
        F.substring("text", F.lit(1), n_chars.cast("int") - half), F.substring("next_text", F.lit(1), half)))
    pairs = with_fingerprint(pairs.drop("text", "next_text"), "edited", band, "edited_print").withColumn(
        "edited_sha256", F.sha2("edited", 256))
    return pairs.select("doc_id", "n_chars", "edited_sha256", F.array_join("print", "").alias("fingerprint"),
                        F.array_join("edited_print", "").alias("edited_fingerprint"),
                        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
                        likeness(F.col("print"), F.col("next_print")).alias("near_next"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of the whole ``documents`` table, with the effect of a large edit."""
    return compared(tables.read(spark, folder, "documents"))
