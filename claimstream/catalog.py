"""Declared layout of the eight change-log tables and their cleaned form.

Each table is described once: its landing name, its key, and for every
business column the landing type and the *kind* that fixes its clean type and
null default.  The streaming readers take their schema from here, and the
cleaning operator derives its projection from the same description.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Change-record metadata carried by every landing row.
OP_TYPE = "op_type"
OP_TS = "op_ts"
CAPTURED_AT = "captured_at"
CURRENT_TS = "current_ts"
POS = "pos"

# Column kinds: landing type -> clean type and null default.
INT = "int"      # double or bigint in landing, bigint clean, null -> -1
NUM = "num"      # double, null -> 0.0
TEXT = "text"    # string, upper-cased, null -> 'NÃO INFORMADO'
DATE = "date"    # 'YYYY-MM-DD' text, date clean, null/unparsable -> 1900-01-01
TS = "ts"        # 'YYYY-MM-DD HH:MM:SS[.f]' text, timestamp clean, -> 1900-01-01 00:00:00

# Null replacements used by cleaning.
MISSING_TEXT = "NÃO INFORMADO"
MISSING_INT = -1
MISSING_NUM = 0.0
MISSING_DATE = "1900-01-01"
MISSING_TS = "1900-01-01 00:00:00"

_LANDING_TYPE = {INT: T.DoubleType(), NUM: T.DoubleType(), TEXT: T.StringType(),
                 DATE: T.StringType(), TS: T.StringType()}


@dataclass(frozen=True)
class Column:
    name: str                 # landing name
    kind: str
    clean_name: str | None = None   # silver name when it differs
    landing_type: T.DataType | None = None  # when it differs from the kind's default

    @property
    def silver_name(self) -> str:
        return self.clean_name or self.name

    @property
    def spark_type(self) -> T.DataType:
        return self.landing_type or _LANDING_TYPE[self.kind]


@dataclass(frozen=True)
class Table:
    name: str                  # short name, e.g. "claims"
    key: str                   # landing key column
    silver_key: str            # key name after cleaning
    columns: tuple[Column, ...]  # business columns after the key, before captured_at
    # Cleaning style: "standard" applies defaults and upper-casing, "typed"
    # only renames and types (vehicles are kept as landed).
    cleaning: str = "standard"
    parents: tuple[tuple[str, str, str], ...] = field(default=())  # (column, parent table, parent key)

    @property
    def landing(self) -> str:
        return f"cdc_{self.name}"

    @property
    def image_columns(self) -> list[str]:
        """Columns of a stored bronze row: the change image minus current_ts and pos."""
        return [OP_TYPE, OP_TS, self.key] + [c.name for c in self.columns] + [CAPTURED_AT]

    @property
    def landing_columns(self) -> list[str]:
        return self.image_columns + [CURRENT_TS, POS]

    def landing_schema(self) -> T.StructType:
        fields = [T.StructField(OP_TYPE, T.StringType()), T.StructField(OP_TS, T.StringType()),
                  T.StructField(self.key, T.LongType())]
        fields += [T.StructField(c.name, c.spark_type) for c in self.columns]
        fields += [T.StructField(CAPTURED_AT, T.StringType()), T.StructField(CURRENT_TS, T.StringType()),
                   T.StructField(POS, T.StringType())]
        return T.StructType(fields)

    def image_schema(self) -> T.StructType:
        return T.StructType([f for f in self.landing_schema().fields if f.name not in (CURRENT_TS, POS)])


_ID_LANDS_AS_LONG = T.LongType()

CUSTOMERS = Table(
    "customers", "id", "customer_id",
    (Column("name", TEXT), Column("tax_id", TEXT), Column("birth_date", DATE), Column("city", TEXT),
     Column("state", TEXT), Column("tenure_months", INT), Column("acquisition_channel", TEXT)),
)
POLICIES = Table(
    "policies", "id", "policy_id",
    (Column("customer_id", INT, landing_type=_ID_LANDS_AS_LONG), Column("insurance_type", TEXT),
     Column("start_date", DATE), Column("end_date", DATE), Column("premium", NUM),
     Column("coverage_amount", NUM), Column("status", TEXT), Column("risk_score", NUM)),
    parents=(("customer_id", "customers", "customer_id"),),
)
VEHICLES = Table(
    "vehicles", "id", "vehicle_id",
    (Column("policy_id", INT, landing_type=_ID_LANDS_AS_LONG), Column("make", TEXT), Column("model", TEXT),
     Column("model_year", INT, landing_type=_ID_LANDS_AS_LONG), Column("market_value", NUM),
     Column("usage", TEXT), Column("estimated_km", INT)),
    cleaning="typed",
    parents=(("policy_id", "policies", "policy_id"),),
)
CLAIMS = Table(
    "claims", "id", "claim_id",
    (Column("policy_id", INT, landing_type=_ID_LANDS_AS_LONG), Column("opened_at", TS),
     Column("claim_type", TEXT), Column("estimated_amount", NUM), Column("latitude", NUM),
     Column("longitude", NUM), Column("address", TEXT), Column("channel", TEXT), Column("status", TEXT),
     Column("description", TEXT)),
    parents=(("policy_id", "policies", "policy_id"),),
)
CLAIM_HISTORY = Table(
    "claim_history", "policy_id", "policy_id",
    (Column("claim_count", INT), Column("denied_count", INT), Column("approved_amount", NUM),
     Column("refreshed_at", TS)),
    parents=(("policy_id", "policies", "policy_id"),),
)
INSPECTIONS = Table(
    "inspections", "id", "inspection_id",
    (Column("claim_id", INT, landing_type=_ID_LANDS_AS_LONG),
     Column("inspector_id", INT, landing_type=_ID_LANDS_AS_LONG), Column("scheduled_date", DATE),
     Column("report", TEXT), Column("outcome", TEXT)),
    parents=(("claim_id", "claims", "claim_id"),),
)
PAYMENTS = Table(
    "payments", "id", "payment_id",
    (Column("claim_id", INT, landing_type=_ID_LANDS_AS_LONG), Column("paid_amount", NUM),
     Column("paid_date", DATE), Column("method", TEXT)),
    parents=(("claim_id", "claims", "claim_id"),),
)
FRAUD_SIGNALS = Table(
    "fraud_signals", "id", "signal_id",
    (Column("claim_id", INT, landing_type=_ID_LANDS_AS_LONG), Column("signal_type", TEXT),
     Column("fraud_score", NUM)),
    parents=(("claim_id", "claims", "claim_id"),),
)

TABLES: dict[str, Table] = {t.name: t for t in (
    CUSTOMERS, POLICIES, VEHICLES, CLAIMS, CLAIM_HISTORY, INSPECTIONS, PAYMENTS, FRAUD_SIGNALS)}


def table(name: str) -> Table:
    """Look a table up by short name ("claims") or landing name ("cdc_claims")."""
    short = name[4:] if name.startswith("cdc_") else name
    return TABLES[short]
