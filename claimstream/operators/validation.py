"""Data-quality checks over the landing and silver tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimstream.catalog import CAPTURED_AT, CURRENT_TS, DATE, OP_TS, OP_TYPE, POS, TS, TABLES, Table
from claimstream.functions.times import parse_timestamp, unparsable_date, unparsable_timestamp

CAPTURE_INTERVAL = "10 minutes"


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def replayed_changes(logs: dict[str, DataFrame]) -> DataFrame:
    """Per landing table: rows, distinct log positions and rows delivered again.

    Records with an equal log position are identical, so the difference also
    counts exact repeats.  ``logs`` maps landing names to change logs.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(POS).alias("distinct_changes"))
             .select(F.lit(name).alias("table_name"), "row_count", "distinct_changes",
                     (F.col("row_count") - F.col("distinct_changes")).alias("replayed_rows"))
             for name, df in logs.items()]
    return _union(parts)


def time_columns(table: Table) -> list[tuple[str, str]]:
    """``(column, kind)`` of every date or timestamp text column of a landing table."""
    cols = [(OP_TS, TS), (CURRENT_TS, TS), (CAPTURED_AT, TS)]
    cols += [(c.name, c.kind) for c in table.columns if c.kind in (TS, DATE)]
    return cols


def unparsable_times(logs: dict[str, DataFrame]) -> DataFrame:
    """Per landing table and time column: non-null values and those that do not parse.

    Each table is scanned once; its per-column counts are computed in one
    aggregate and unpivoted into rows.
    """
    parts = []
    for name, df in logs.items():
        cols = time_columns(TABLES[name[4:]] if name.startswith("cdc_") else TABLES[name])
        aggs = []
        for col, kind in cols:
            bad = unparsable_timestamp(col) if kind == TS else unparsable_date(col)
            aggs += [F.count(col).alias(f"{col}__n"), F.count_if(bad).alias(f"{col}__bad")]
        wide = df.agg(*aggs)
        rows = F.explode(F.array(*[F.struct(F.lit(col).alias("column_name"),
                                            F.col(f"{col}__n").alias("non_null"),
                                            F.col(f"{col}__bad").alias("unparsable")) for col, _ in cols]))
        parts.append(wide.select(F.lit(name).alias("table_name"), rows.alias("_r"))
                     .select("table_name", "_r.column_name", "_r.non_null", "_r.unparsable"))
    return _union(parts)


def relations() -> list[tuple[str, str, str, str]]:
    """Every ``(child table, child column, parent table, parent key)``."""
    return [(t.name, col, parent, key) for t in TABLES.values() for col, parent, key in t.parents]


def orphan_references(silver: dict[str, DataFrame]) -> DataFrame:
    """Per parent-child relation: child rows, child rows whose reference matches
    no parent key (defaulted -1 included; a null matches nothing), and the
    distinct non-null such values.  Always one row per relation.

    Each table is read once: it emits one tagged row per relation it takes
    part in, as a child (its reference) or as a parent (its key).  A single
    aggregate by relation and value then counts child rows and sees whether a
    parent exists; it combines map-side, so a value shared by many children
    (a fleet policy) is one row per task before the shuffle, and no table is
    joined to another.
    """
    rels = relations()
    parts = []
    for name, df in silver.items():
        tagged = []
        for i, (child, col, parent, key) in enumerate(rels):
            if child == name:
                tagged.append(F.struct(F.lit(i).alias("rel"), F.lit(True).alias("is_child"),
                                       F.col(col).cast("bigint").alias("value")))
            if parent == name:
                tagged.append(F.struct(F.lit(i).alias("rel"), F.lit(False).alias("is_child"),
                                       F.col(key).cast("bigint").alias("value")))
        if tagged:
            parts.append(df.select(F.explode(F.array(*tagged)).alias("_t")).select("_t.*"))
    per_value = (_union(parts).groupBy("rel", "value")
                 .agg(F.count_if("is_child").alias("n"), F.max(~F.col("is_child")).alias("found")))
    orphan = ~F.col("found")
    per_relation = per_value.groupBy("rel").agg(
        F.sum("n").alias("child_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).alias("orphan_rows"),
        F.count_if(orphan & (F.col("n") > 0) & F.col("value").isNotNull()).alias("orphan_keys"))
    spark = parts[0].sparkSession
    names = spark.createDataFrame([(i, child, col) for i, (child, col, _, _) in enumerate(rels)],
                                  "rel int, child_table string, child_column string")
    return (names.join(per_relation, "rel", "left")
            .select("child_table", "child_column",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("child_rows", "orphan_rows", "orphan_keys")]))


def reconcile(continued: DataFrame, rebuilt: DataFrame, key: str) -> DataFrame:
    """Compares two states of a table in one row: rows of each, keys that only one has, and keys whose rows differ.

    Rows meet by key as digests of all columns, in which a null differs from every value; no
    row travels whole, and neither state is joined to the other.
    """
    columns = rebuilt.columns
    digest = F.xxhash64(*[x for c in columns for x in (F.col(c).isNull(), F.col(c))])
    sides = [df.select(key, F.lit(side).alias("side"), digest.alias("digest"))
             for side, df in enumerate((continued, rebuilt))]
    of = lambda side: F.count_if(F.col("side") == side)
    per_key = _union(sides).groupBy(key).agg(of(0).alias("a"), of(1).alias("b"), F.min("digest").alias("low"),
                                             F.max("digest").alias("high"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return per_key.agg(total("a").alias("continued_rows"), total("b").alias("rebuilt_rows"),
                       F.count_if(F.expr("a = 0")).alias("missing_keys"), F.count_if(F.expr("b = 0")).alias("extra_keys"),
                       F.count_if(F.expr("a > 0 and b > 0 and low <> high")).alias("changed_rows"))


def capture_throughput(logs: dict[str, DataFrame], interval: str = CAPTURE_INTERVAL) -> DataFrame:
    """Records per landing table and aligned interval of commit time, split by
    operation.  Replayed records count each time they were delivered."""
    parts = []
    for name, df in logs.items():
        ts = parse_timestamp(OP_TS)
        parts.append(df.groupBy(F.lit(name).alias("table_name"), F.window(ts, interval)["start"].alias("interval_start"))
                     .agg(F.count_if(F.col(OP_TYPE) == "I").alias("inserts"),
                          F.count_if(F.col(OP_TYPE) == "U").alias("updates"),
                          F.count_if(F.col(OP_TYPE) == "D").alias("deletes"),
                          F.count(F.lit(1)).alias("records")))
    return _union(parts)
