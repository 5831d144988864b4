"""Not-modified captures in web archives, resolved to the full response they stand for.

When a crawler revisits a page that hasn't changed, the server answers 304 and
the archive keeps a revisit record without content.  An as-of join by canonical
URL finds the latest earlier full response; if the validators agree, the revisit
takes its body and the headers that the 304 was allowed to update.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Headers that describe one message or its body; a 304 doesn't change them.
FIXED_HEADERS = ["connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
                 "proxy-authenticate", "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade"]
#: Query parameters that only say where a visitor came from.
TRACKING = "utm_[^=&]*|gclid|fbclid"


def canonical_url(url: Column) -> Column:
    """A URL without scheme, ``www.``, default port, fragment, tracking parameters and a final slash, with
    the host in lower case and sorted parameters.  A null stays null."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"(?s)#.*$", ""), r"(?i)^[a-z][a-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^([^/?]*)", 1)), r"^www\d*\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.array_sort(F.filter(F.split(F.regexp_extract(bare, r"(?s)\?(.*)$", 1), "&"),
                                  lambda p: (p != "") & ~p.rlike(f"^(?i:{TRACKING})(=|$)")))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&")))
                    .otherwise(""))


def _lower_keys(headers: Column) -> Column:
    """Headers by lower-case name; of repeated names the last stays."""
    entries = F.coalesce(F.map_entries(headers), F.array().cast("array<struct<key:string,value:string>>"))
    names = F.transform(entries, lambda e: F.lower(e["key"]))
    later = lambda i: F.slice(names, i + 2, F.greatest(F.size(names), F.lit(1)))
    return F.map_from_entries(F.transform(
        F.filter(entries, lambda e, i: ~F.array_contains(later(i), F.lower(e["key"]))),
        lambda e: F.struct(F.lower(e["key"]), e["value"])))


def _agree(revisit: Column, response: Column) -> Column:
    """Whether a 304's validators fit a response: its entity tag, compared weakly, or else its date.  One without validators fits."""
    tag = lambda headers: F.regexp_replace(headers["etag"], "^W/", "")
    return F.when(revisit["etag"].isNotNull(), F.coalesce(tag(revisit) == tag(response), F.lit(False))).when(
        revisit["last-modified"].isNotNull(),
        F.coalesce(revisit["last-modified"] == response["last-modified"], F.lit(False))).otherwise(True)


def resolve_revisits(records: DataFrame, slot: str = "day") -> DataFrame:
    """Each revisit among ``records`` with the response it stands for.

    ``records`` has ``record_id`` (unique), ``record_type`` (``response`` or ``revisit``), ``url``,
    ``captured_at``, ``status``, ``headers`` (a map) and ``body``; others are ignored.  The result has a row for
    each revisit: ``record_id``, ``url``, ``captured_at``, ``refers_to``, ``outcome``, ``headers``, ``body``.
    ``outcome`` is ``resolved``; ``changed`` if the validators disagree; or ``missing`` if no full response (status
    200) came strictly before, or the URL or time is null.  Only a resolved revisit has headers and a body.  Of responses captured at one
    instant, the one with the highest ``record_id`` counts.

    A URL captured very often is divided by time ``slot``: each slot is searched by itself, and
    starts from the last response of earlier slots.  Bodies join by id only once they are needed.
    """
    is_full = (F.col("record_type") == "response") & F.coalesce(F.col("status") == 200, F.lit(False))
    known = records.where("url is not null and captured_at is not null").where(
        is_full | (F.col("record_type") == "revisit")).select(
        "record_id", "captured_at", canonical_url(F.col("url")).alias("page"), is_full.alias("is_full"),
        F.date_trunc(slot, "captured_at").alias("slot"),
        F.when(is_full, F.struct("captured_at", "record_id")).alias("response"))
    earlier_slots = Window.partitionBy("page").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = known.groupBy("page", "slot").agg(F.max("response").alias("last")).select(
        "page", "slot", F.max("last").over(earlier_slots).alias("carried"))
    # at one instant revisits come first, so they see only responses before it
    before = Window.partitionBy("page", "slot").orderBy("captured_at", "is_full").rowsBetween(
        Window.unboundedPreceding, -1)
    found = (known.withColumn("near", F.max("response").over(before)).where("not is_full")
             .join(carried, ["page", "slot"])
             .select("record_id", F.coalesce("near.record_id", "carried.record_id").alias("refers_to")))
    revisits = records.where("record_type = 'revisit'").select(
        "record_id", "url", "captured_at", _lower_keys(F.col("headers")).alias("update"))
    responses = records.where(is_full).select(
        F.col("record_id").alias("refers_to"), _lower_keys(F.col("headers")).alias("stored"), F.col("body").alias("full"))
    referring = revisits.join(found, "record_id", "left")
    # the many without a response would all meet in one task
    joined = referring.where("refers_to is not null").join(responses, "refers_to", "left").unionByName(
        referring.where("refers_to is null"), allowMissingColumns=True)
    outcome = F.when(F.col("refers_to").isNull(), "missing").when(
        _agree(F.col("update"), F.col("stored")), "resolved").otherwise("changed")
    allowed = F.map_filter("update", lambda k, v: ~k.isin(FIXED_HEADERS))
    merged = F.map_concat(F.map_filter("stored", lambda k, v: ~F.array_contains(F.map_keys(allowed), k)), allowed)
    resolved = F.col("outcome") == "resolved"
    return joined.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "refers_to", "outcome",
        F.when(resolved, merged).alias("headers"), F.when(resolved, F.col("full")).alias("body"))
