"""Questions that the current-state tables can't answer, read from the whole change log.

One claim can hold a tenth of all changes, and one policy many thousands of claims.  So
durations and cover don't sort all records of a key together: each key's time is cut into
slots, every slot is worked through by itself, and what the slots leave behind, one narrow
row each, is carried from one to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from claimstream.catalog import CAPTURED_AT, OP_TS, OP_TYPE, POLICIES, POS, Table
from claimstream.functions.times import parse_timestamp
from claimstream.operators import cdc
from claimstream.operators.cleaning import standardize
from claimstream.operators.triage import policy_in_force

# Where a claim can wait, and how it can end.
STAGES = ("ABERTO", "EM_ANALISE", "PERICIA")
OUTCOMES = ("APROVADO", "NEGADO")
_DELETED = "D"
# Seconds of the slots that a busy key is cut into.
SLOT = 3600


def _is_delete():
    return F.coalesce(F.col(OP_TYPE) == _DELETED, F.lit(False))


def _slot(at: str) -> Column:
    """Number of the slot that holds an instant; no instant comes before all others."""
    return F.coalesce(F.floor(F.unix_seconds(at) / F.lit(SLOT)), F.lit(-2 ** 62)).alias("slot")


def lifecycle_durations(log: DataFrame) -> DataFrame:
    """Per decided claim: the first decision, its time, and the seconds spent in each stage before it.

    Records whose status is null or unknown leave the claim where it is; a delete
    ends its stage until a later record names one.  Replayed records last no time.
    """
    code = F.upper(F.trim("status"))
    status = F.when(_is_delete(), _DELETED).when(code.isin(*STAGES, *OUTCOMES), code)
    steps = log.select(F.col("id").alias("claim_id"), parse_timestamp(OP_TS).alias("at"), POS, status.alias("status"))
    decides = F.col("status").isin(*OUTCOMES)
    in_slot = Window.partitionBy("claim_id", "slot").orderBy("at", POS)
    over_slots = Window.partitionBy("claim_id").orderBy("slot")

    def earlier(found: Column, order: WindowSpec) -> Column:
        return F.coalesce(F.max(found).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False))

    def spent(stage: str, status: str, since: str, until: str) -> Column:
        return F.when(F.col(status) == stage, F.unix_micros(until) - F.unix_micros(since))

    steps = (steps.where("status is not null").select("*", _slot("at"))
             .select("*", F.lead("at").over(in_slot).alias("until"), earlier(decides, in_slot).alias("decided"))
             .where("not decided"))
    # the last step of a slot goes on until the first one of the next
    slots = (steps.groupBy("claim_id", "slot")
             .agg(F.min("at").alias("first"), F.max(F.when(F.col("until").isNull(), F.struct("at", "status"))).alias("open"),
                  F.max(F.when(decides, F.col("status"))).alias("outcome"),
                  F.max(F.when(decides, F.col("at"))).alias("decided_at"),
                  *[F.sum(spent(stage, "status", "at", "until")).alias(stage) for stage in STAGES])
             .select("*", F.lead("first").over(over_slots).alias("next"),
                     earlier(F.col("outcome").isNotNull(), over_slots).alias("decided"))
             .where("not decided"))
    totals = [(F.sum(F.coalesce(stage, F.lit(0)) + F.coalesce(spent(stage, "open.status", "open.at", "next"), F.lit(0)))
               / F.lit(1e6)).alias(f"{stage.lower()}_seconds") for stage in STAGES]
    return (slots.groupBy("claim_id").agg(F.max("outcome").alias("outcome"), F.max("decided_at").alias("decided_at"), *totals)
            .where("outcome is not null"))


def version_history(log: DataFrame, table: Table) -> DataFrame:
    """Every version of every row of a table, cleaned, with the half-open interval in which it held.

    Of several records at one instant the last counts.  Neighbouring records that are
    equal after cleaning form one version; a delete ends a version and starts none.
    """
    dated = log.withColumn("valid_from", parse_timestamp(OP_TS))
    newest = cdc.latest_per_key(dated, [table.key, "valid_from"], [F.col(POS)], [*table.image_columns, "valid_from"])
    rows = standardize(newest, table, [OP_TYPE, "valid_from"]).drop(CAPTURED_AT)
    values = [c for c in rows.columns if c not in (OP_TYPE, "valid_from")]
    order = Window.partitionBy(table.silver_key).orderBy("valid_from")
    rows = rows.withColumn("_image", F.when(~_is_delete(), F.struct(*values)))
    changes = (rows.withColumn("_same", F.col("_image").eqNullSafe(F.lag("_image").over(order)))
               .where("not _same").withColumn("valid_to", F.lead("valid_from").over(order)))
    return (changes.where("_image is not null")
            .select(*values, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current")))


def cover_at_opening(claims: DataFrame, policy_log: DataFrame, policies: DataFrame) -> DataFrame:
    """Each claim with its policy's terms when it opened, and whether the policy was in force then and is now.

    The terms come from the policy's newest record at or before the opening or, if
    none is that old, from its earliest one that isn't a delete.  A claim whose
    record is a delete, or that has none, has no policy.

    Claims and policy records of a slot are sorted together by time and the last record
    is carried forward, so claims never meet all records of their policy.
    """
    terms = F.struct(_is_delete().alias("gone"), F.col("status").alias("policy_status"), "start_date", "end_date",
                     "coverage_amount")
    records = (standardize(policy_log, POLICIES, [OP_TYPE, OP_TS, POS])
               .select("policy_id", parse_timestamp(OP_TS).alias("at"), POS, terms.alias("terms")))
    # the earliest terms stand once more before all times, for claims older than the log
    earliest = (records.where("not terms.gone").groupBy("policy_id")
                .agg(F.min_by("terms", F.struct("at", POS)).alias("terms")))
    now = policies.select("policy_id", "status", "start_date", "end_date")
    in_force_now = policy_in_force(F.col("status"), F.col("opened_at"), F.col("start_date"), F.col("end_date"))
    opened = (claims.select("claim_id", "policy_id", "opened_at").join(now, "policy_id", "left")
              .select("policy_id", F.col("opened_at").alias("at"),
                      F.struct("claim_id", in_force_now.alias("in_force_now")).alias("claim")))
    rows = (records.unionByName(earliest, allowMissingColumns=True).unionByName(opened, allowMissingColumns=True)
            .select("*", _slot("at")))
    in_slot = (Window.partitionBy("policy_id", "slot").orderBy("at", F.col("claim").isNotNull(), POS)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before_slot = Window.partitionBy("policy_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy("policy_id", "slot")
               .agg(F.max_by("terms", F.when(F.col("terms").isNotNull(), F.struct("at", POS))).alias("terms"))
               .select("policy_id", "slot", F.last("terms", ignorenulls=True).over(before_slot).alias("carried")))
    found = (rows.withColumn("terms", F.last("terms", ignorenulls=True).over(in_slot))
             .where("claim is not null")
             .join(carried, ["policy_id", "slot"], "left")
             .withColumn("terms", F.coalesce("terms", "carried"))
             .withColumn("terms", F.when(~F.col("terms.gone"), F.col("terms"))))
    return found.select(
        "claim.claim_id", "policy_id", F.col("at").alias("opened_at"), "terms.policy_status", "terms.start_date",
        "terms.end_date", "terms.coverage_amount",
        policy_in_force(F.col("terms.policy_status"), F.col("at"), F.col("terms.start_date"),
                        F.col("terms.end_date")).alias("in_force_at_opening"),
        "claim.in_force_now")
