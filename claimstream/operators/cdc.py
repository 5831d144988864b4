"""Change data capture: folding change records into current-state tables.

A change record is a full row image plus an operation code (insert, update or
delete) and an ordering (commit time, then log position).  The operators here
turn a log of such records into the current state of every key, apply a batch
of records to an existing state, and describe what each batch changed as a
row-level change feed.

Scale notes
-----------
* "Newest record per key" is an aggregate, ``max(struct(order..., row))``,
  not a ranking window.  Spark combines it map-side before the shuffle, so a
  key that holds a large share of the log (a claim updated all day) reaches
  its reducer as one row per map task instead of all of its records.
* Applying a batch touches only the keys the batch names: the stored state is
  semi-joined to the batch keys, and all other rows are carried over with an
  anti-join.  Spark broadcasts the batch keys when their measured size is
  under the broadcast threshold and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimstream.catalog import CURRENT_TS, OP_TS, OP_TYPE, POS, Table
from claimstream.functions.times import parse_timestamp

INSERT = "insert"
UPDATE_PREIMAGE = "update_preimage"
UPDATE_POSTIMAGE = "update_postimage"
DELETE = "delete"

CHANGE_TYPE = "_change_type"
COMMIT_VERSION = "_commit_version"

# Sentinel commit position of the stored row ahead of every change.
_STORED = -(2 ** 62)


def landing_order(df: DataFrame | None = None) -> list[Column]:
    """Order of landing records: commit time read as an instant, then log position."""
    return [parse_timestamp(OP_TS), F.col(POS)]


def landing_second(at: Column) -> Column:
    """An instant's whole second as landing text, in the session's time zone."""
    return F.date_format(at, "yyyy-MM-dd HH:mm:ss")


def committed(since: Column | None = None, before: Column | None = None) -> Column:
    """Whether a record was committed at or after ``since`` and before ``before``.

    Landing timestamps sort as text in time order, so their text is compared first: records of other
    times aren't parsed, and the Parquet scan skips row groups that hold no others.
    """
    found = F.lit(True)
    if since is not None:
        found = found & (F.col(OP_TS) >= landing_second(since))
    if before is not None:
        found = found & (F.col(OP_TS) <= F.concat(landing_second(before), F.lit(".999999999")))
    at = parse_timestamp(OP_TS)
    if since is not None:
        found = found & (at >= since)
    return found if before is None else found & (at < before)


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """The newest record of every key, whatever its operation (deletes included).

    ``order_by`` ranks records; the greatest wins.  Exact repeats of a record
    fold into one, so replayed deliveries count once.  The result has
    ``columns`` (default: all input columns); only those and the ordering
    columns are read.
    """
    columns = list(df.columns if columns is None else columns)
    ranked = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_by)],
                      F.struct(*[F.col(c) for c in columns]).alias("_row"))
    newest = df.groupBy(*keys).agg(F.max(ranked).alias("_newest"))
    return newest.select(*[F.col(f"_newest._row.{c}").alias(c) for c in columns])


def cdc_snapshot(log: DataFrame, keys: Sequence[str], order_by: Sequence[Column] | None = None,
                 drop: Sequence[str] = (CURRENT_TS, POS)) -> DataFrame:
    """Current state folded from a whole change log: the newest record per key
    unless it is a delete, without the capture-only columns."""
    order_by = landing_order() if order_by is None else order_by
    newest = latest_per_key(log, keys, order_by, [c for c in log.columns if c not in drop])
    return newest.where(F.col(OP_TYPE).isNull() | (F.col(OP_TYPE) != F.lit("D")))


def state_as_of(log: DataFrame, keys: Sequence[str], at: str | Column) -> DataFrame:
    """What the current-state table held at instant ``at``: the snapshot of the
    records committed at or before it.

    For a text instant, with or without fraction and offset, a text comparison
    on the commit time is added first: landing timestamps sort as text in time
    order, and any record at or before ``at`` compares at most the instant's
    whole second followed by '.999999999'.  That predicate reaches the Parquet
    scan, so row groups committed later are skipped; the exact instant
    comparison still decides.
    """
    if isinstance(at, str):
        at = F.lit(at).cast("timestamp")
        log = log.where(F.col(OP_TS) <= F.concat(landing_second(at), F.lit(".999999999")))
    return cdc_snapshot(log.where(parse_timestamp(OP_TS) <= at), keys)


def states_before(log: DataFrame, keys: Sequence[str], instants: Sequence[str]) -> DataFrame:
    """The current-state table just before each of several instants, told apart by ``valued_at``.

    One pass over the log keeps the newest record of every key for each instant,
    so only as many rows as there are instants leave a task for a key.
    """
    moments = [F.lit(at).cast("timestamp") for at in instants]
    ranked = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(landing_order())],
                      F.struct(*log.columns).alias("_row"))
    newest = log.groupBy(*keys).agg(*[F.max(F.when(parse_timestamp(OP_TS) < at, ranked)).alias(f"_{i}")
                                      for i, at in enumerate(moments)])
    states = F.explode(F.array(*[F.struct(at.alias("valued_at"), F.col(f"_{i}._row").alias("row"))
                                 for i, at in enumerate(moments)]))
    return (newest.select(states.alias("_state")).where("_state.row is not null")
            .select("_state.valued_at", "_state.row.*")
            .where(F.col(OP_TYPE).isNull() | (F.col(OP_TYPE) != F.lit("D"))))


def landing_snapshot(log: DataFrame, table: Table) -> DataFrame:
    """Bronze first load of one landing table."""
    return cdc_snapshot(log, [table.key]).select(*table.image_columns)


def apply_changes(
    state: DataFrame | None,
    changes: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    op: Column,
    commit: Column,
    order_by: Sequence[Column],
    codes: tuple[str, str, str] = ("I", "U", "D"),
    reinsert: str = "ignore",
) -> tuple[DataFrame, DataFrame]:
    """Apply ordered commits of change records to a stored state.

    ``changes`` may hold several commits (``commit`` numbers them in the order
    they apply); within a commit only the newest record per key counts
    (``order_by``).  For each key and commit, with ``codes`` naming insert,
    update and delete:

    ======  ==================  ==================
    code    key stored          key absent
    ======  ==================  ==================
    insert  no change           insert the image
    update  replace whole row   insert the image
    delete  remove the row      no change
    other   no change           no change
    ======  ==================  ==================

    With ``reinsert="replace"`` an insert on a stored key replaces it like an
    update.

    Returns ``(new_state, feed)``.  ``new_state`` has ``columns``; ``feed`` has
    ``columns`` plus ``_change_type`` (``insert``, ``update_preimage``,
    ``update_postimage``, ``delete``) and ``_commit_version``: one insert row
    per key that appears, a pre- and post-image pair per update of a stored
    key, and a delete row carrying the stored image per removal.

    All commits of a batch are applied in one pass: a window over each
    changed key's commits tracks which commit's image is stored after each of
    them.  Only keys, commit numbers and operations pass through the windows;
    the images are joined to the result by key and commit.
    """
    new_state, feed, _ = _merge(state, changes, keys, columns, op, commit, order_by, codes, reinsert, False)
    return new_state, feed


@contextmanager
def persisted_changes(state: DataFrame | None, changes: DataFrame, keys: Sequence[str], columns: Sequence[str],
                      op: Column, commit: Column, order_by: Sequence[Column],
                      codes: tuple[str, str, str] = ("I", "U", "D"),
                      reinsert: str = "ignore") -> Iterator[tuple[DataFrame, DataFrame]]:
    """:func:`apply_changes` with images and windowed events cached while the block
    runs, so writing both the new state and the feed computes them once."""
    new_state, feed, cached = _merge(state, changes, keys, columns, op, commit, order_by, codes, reinsert, True)
    try:
        yield new_state, feed
    finally:
        for df in cached:
            df.unpersist()


def _merge(state, changes, keys, columns, op, commit, order_by, codes, reinsert, persist):
    if reinsert not in ("ignore", "replace"):
        raise ValueError("reinsert must be 'ignore' or 'replace'")
    ins, upd, dele = codes
    keys = list(keys)
    columns = list(columns)

    kind = (F.when(op == F.lit(upd), F.lit("U"))
            .when(op == F.lit(dele), F.lit("D"))
            .when(op == F.lit(ins), F.lit("U" if reinsert == "replace" else "I"))
            .otherwise(F.lit("X")))
    key = F.struct(*keys).alias("_key")  # structs are equal where both hold nulls
    image = F.struct(*columns).alias("_img")
    order = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_by)]).alias("_ord")
    records = changes.select(key, commit.cast("bigint").alias("_v"),
                             F.struct(order, kind.alias("_k"), image).alias("_r"))
    touched = changes.select(*keys).distinct()
    if state is not None:
        unordered = F.lit(None).cast(records.schema["_r"].dataType["_ord"].dataType).alias("_ord")
        records = records.unionByName(
            state.join(touched, keys, "left_semi")
            .select(key, F.lit(_STORED).cast("bigint").alias("_v"), F.struct(unordered, F.lit("S").alias("_k"), image).alias("_r")))
    images = (records.groupBy("_key", "_v").agg(F.max("_r").alias("_r"))
              .select("_key", "_v", F.col("_r._k").alias("_k"), F.col("_r._img").alias("_img")))
    if persist:
        images = images.persist()

    by_key = Window.partitionBy("_key").orderBy("_v")
    running = by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    events = images.select("_key", "_v", "_k").withColumn(
        "_seg", F.count(F.when(F.col("_k").isin("S", "U", "D"), F.lit(1))).over(running))
    in_segment = (Window.partitionBy("_key", "_seg").orderBy("_v")
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    first_insert = F.first(F.when(F.col("_k") == F.lit("I"), F.col("_v")), ignorenulls=True).over(in_segment)
    # Commit whose image is stored after this event: a stored row or update holds
    # until the next update/delete; after a delete (or at the start) the first insert wins.
    events = events.withColumn("_cur", F.when(F.first("_k").over(in_segment).isin("S", "U"),
                                              F.first("_v").over(in_segment)).otherwise(first_insert))
    events = (events.withColumn("_prev", F.lag("_cur").over(by_key))
              .withColumn("_last", F.lead("_v").over(by_key).isNull()))
    if persist:
        events = events.persist()

    def change(name: str, at: str) -> Column:
        return F.struct(F.lit(name).alias("type"), F.col(at).alias("at"))

    def with_images(found: DataFrame) -> DataFrame:
        return found.join(images.select("_key", F.col("_v").alias("_at"), "_img"), ["_key", "_at"])

    before, after = F.col("_prev").isNotNull(), F.col("_cur").isNotNull()
    emitted = (F.when(~before & after, F.array(change(INSERT, "_cur")))
               .when(before & ~after, F.array(change(DELETE, "_prev")))
               .when(before & (F.col("_k") == F.lit("U")),
                     F.array(change(UPDATE_PREIMAGE, "_prev"), change(UPDATE_POSTIMAGE, "_cur"))))
    emitted = events.where(F.col("_k") != F.lit("S")).select("_key", "_v", F.explode(emitted).alias("_c"))
    feed = (with_images(emitted.select("_key", "_v", F.col("_c.type").alias(CHANGE_TYPE), F.col("_c.at").alias("_at")))
            .select(*[F.col(f"_img.{c}").alias(c) for c in columns], CHANGE_TYPE, F.col("_v").alias(COMMIT_VERSION)))

    new_state = (with_images(events.where("_last and _cur is not null").select("_key", F.col("_cur").alias("_at")))
                 .select(*[F.col(f"_img.{c}").alias(c) for c in columns]))
    if state is not None:
        new_state = state.select(*columns).join(touched, keys, "left_anti").select(*columns).unionByName(new_state)
    return new_state, feed, [images, events]


def net_changes(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Net effect per key of a change feed: pre-images are dropped, then the
    row of the greatest commit version is kept (a post-image, insert or delete)."""
    post = feed.where(F.col(CHANGE_TYPE) != F.lit(UPDATE_PREIMAGE))
    return latest_per_key(post, keys, [F.col(COMMIT_VERSION)])


def as_insert_feed(rows: DataFrame, version: int = 0) -> DataFrame:
    """A table's rows as ``insert`` changes, so feed readers see a first load."""
    return rows.withColumn(CHANGE_TYPE, F.lit(INSERT)).withColumn(COMMIT_VERSION, F.lit(version).cast("bigint"))


def cdc_merge(target: DataFrame | None, batch: DataFrame, keys: Sequence[str], order_by: Sequence[Column] | None = None,
              reinsert: str = "ignore") -> DataFrame:
    """The state after applying one batch of landing records as one commit."""
    return _landing_merge(target, batch, keys, order_by, reinsert)[0]


def change_feed(target: DataFrame | None, batch: DataFrame, keys: Sequence[str], order_by: Sequence[Column] | None = None,
                version: int = 0, reinsert: str = "ignore") -> DataFrame:
    """The row changes that :func:`cdc_merge` of the same batch causes, tagged ``version``."""
    return _landing_merge(target, batch, keys, order_by, reinsert, version)[1]


def _landing_merge(target, batch, keys, order_by, reinsert, version=0):
    columns = target.columns if target is not None else [c for c in batch.columns if c not in (CURRENT_TS, POS)]
    order_by = landing_order() if order_by is None else order_by
    return apply_changes(target, batch, keys, columns, F.col(OP_TYPE), F.lit(version), order_by, reinsert=reinsert)
