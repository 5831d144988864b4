"""Allow and block rules for URLs, matched by hashed host and path expressions.

Each URL is expanded into its host's suffixes times its path's prefixes.  The
expressions meet the rules in an equi-join on a short hash; the full digest then
confirms a match, and the longest matching rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from claimstream.llm import tables

#: The site policy applied to crawled pages: action, host, path.
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]

_ASCII_LOWER = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), *_ASCII_LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _short(digest: Column) -> Column:
    return F.substring(digest, 1, 8)


def expressions(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Every host suffix that starts at a label, followed by every path prefix of a length that rules have."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = F.filter(F.array(*map(F.lit, path_lengths)), lambda n: n <= F.length(path))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(
        lengths, lambda n: F.concat(s, F.substring(path, F.lit(1), n)))))


def judged(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (columns of these names are replaced).

    ``rules`` has ``action``, ``host`` and ``path``; a rule path starts with
    ``/``.  A rule fits its host and all subdomains where the URL's path starts
    with the rule's.  The longest fitting rule decides, ``block`` before
    ``allow`` between copies of one rule; without any, ``rule`` is null and
    ``default`` the verdict.  A null URL, or one without ``://``, has an empty
    host and path.  Equal URLs are matched once, so a frequent one costs no more.
    """
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    parts = pages.select(*own, host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    known = rules.where("action is not null and host is not null and path is not null").select(
        "action", F.concat("host", "path").alias("rule")).groupBy("rule").agg(F.max("action").alias("action"))
    lengths = [r[0] for r in rules.where("path is not null").select(F.length("path")).distinct().collect()]
    if not lengths:
        return parts.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    known = known.withColumn("rule_digest", F.sha2("rule", 256)).withColumn("short", _short(F.col("rule_digest")))
    seen = parts.select("host", "path").distinct().select(
        "host", "path", F.explode(expressions(F.col("host"), F.col("path"), sorted(lengths))).alias("expression"))
    seen = seen.withColumn("digest", F.sha2("expression", 256)).withColumn("short", _short(F.col("digest")))
    found = tables.free_name(pages, "best")
    best = seen.join(known, "short").where("digest = rule_digest").groupBy("host", "path").agg(
        F.max(F.struct(F.length("rule").alias("length"), "rule", "action")).alias(found))
    return parts.join(best, ["host", "path"], "left").select(
        *own, "host", "path", F.col(f"{found}.rule").alias("rule"),
        F.coalesce(f"{found}.action", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The site policy's verdict on every row of ``pages``."""
    rules = spark.createDataFrame(RULES, "action string, host string, path string")
    return judged(tables.read(spark, folder, "pages").select("page_id", "url"), rules)
