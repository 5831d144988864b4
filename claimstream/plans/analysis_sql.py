"""DuckDB SQL stating what each analysis returns, for checking."""

from __future__ import annotations

from claimstream.catalog import DATE, NUM, TABLES, TEXT
from claimstream.plans.analysis import VALUATIONS
from claimstream.plans.duckdb_sql import clean, silver_sql, ts, with_silver

_EXACT = "DECIMAL(38,10)"

CLAIM_LIFECYCLE_DURATIONS = f"""
WITH e AS (SELECT DISTINCT id, pos, {ts('op_ts')} AS since,
                  CASE WHEN op_type = 'D' THEN 'D' ELSE upper(trim(status)) END AS s FROM cdc_claims),
k AS (SELECT *, lead(since) OVER (PARTITION BY id ORDER BY since, pos) AS until FROM e
      WHERE s IN ('ABERTO', 'EM_ANALISE', 'PERICIA', 'APROVADO', 'NEGADO', 'D')),
d AS (SELECT id, s AS outcome, since AS decided_at, pos AS decided_pos FROM k WHERE s IN ('APROVADO', 'NEGADO')
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY since, pos) = 1)
SELECT d.id AS claim_id, outcome, decided_at,
       COALESCE(sum(epoch_us(until) - epoch_us(since)) FILTER (WHERE s = 'ABERTO'), 0) / 1e6 AS aberto_seconds,
       COALESCE(sum(epoch_us(until) - epoch_us(since)) FILTER (WHERE s = 'EM_ANALISE'), 0) / 1e6 AS em_analise_seconds,
       COALESCE(sum(epoch_us(until) - epoch_us(since)) FILTER (WHERE s = 'PERICIA'), 0) / 1e6 AS pericia_seconds
FROM d LEFT JOIN k ON k.id = d.id AND (k.since < decided_at OR (k.since = decided_at AND k.pos < decided_pos))
GROUP BY ALL"""

_POLICY = ", ".join(["id AS policy_id"] + [f"{clean(c.name, c.kind, True)} AS {c.name}"
                                          for c in TABLES["policies"].columns])
_NAMES = ", ".join(["policy_id"] + [c.name for c in TABLES["policies"].columns])

POLICY_VERSION_HISTORY = f"""
WITH r AS (SELECT {_POLICY}, {ts('op_ts')} AS valid_from, COALESCE(op_type = 'D', false) AS gone FROM cdc_policies
           QUALIFY row_number() OVER (PARTITION BY id, {ts('op_ts')} ORDER BY pos DESC) = 1),
n AS (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY valid_from) AS i FROM r),
s AS (SELECT n.* FROM n LEFT JOIN n AS b ON b.policy_id = n.policy_id AND b.i = n.i - 1
      WHERE n.gone OR b.i IS NULL OR b.gone
         OR ({', '.join('n.' + c for c in _NAMES.split(', '))})
            IS DISTINCT FROM ({', '.join('b.' + c for c in _NAMES.split(', '))})),
v AS (SELECT *, lead(valid_from) OVER (PARTITION BY policy_id ORDER BY valid_from) AS valid_to FROM s)
SELECT {_NAMES}, valid_from, valid_to, valid_to IS NULL AS is_current FROM v WHERE NOT gone"""

CLAIM_COVER_AT_OPENING = with_silver(["claims", "policies"], f""",
r AS (SELECT id, {ts('op_ts')} AS at, pos, COALESCE(op_type = 'D', false) AS gone,
             {clean('status', TEXT, True)} AS policy_status, {clean('start_date', DATE, True)} AS start_date,
             {clean('end_date', DATE, True)} AS end_date, {clean('coverage_amount', NUM, True)} AS coverage_amount
      FROM cdc_policies),
m AS (SELECT c.claim_id, r.* FROM claims c JOIN r ON r.id = c.policy_id AND (r.at <= c.opened_at OR NOT r.gone)
      QUALIFY row_number() OVER (PARTITION BY c.claim_id ORDER BY r.at <= c.opened_at DESC,
              CASE WHEN r.at <= c.opened_at THEN r.at END DESC, CASE WHEN r.at <= c.opened_at THEN r.pos END DESC,
              r.at, r.pos) = 1)
SELECT c.claim_id, c.policy_id, c.opened_at, m.policy_status, m.start_date, m.end_date, m.coverage_amount,
       COALESCE(m.policy_status = 'ATIVA' AND CAST(c.opened_at AS DATE) BETWEEN m.start_date AND m.end_date, false)
         AS in_force_at_opening,
       COALESCE(p.status = 'ATIVA' AND CAST(c.opened_at AS DATE) BETWEEN p.start_date AND p.end_date, false)
         AS in_force_now
FROM claims c LEFT JOIN m ON m.claim_id = c.claim_id AND NOT m.gone LEFT JOIN policies p ON p.policy_id = c.policy_id""")

POLICY_EXPOSURE_BY_STATE = with_silver(["customers", "policies", "claims"], f""",
u AS (SELECT u.state, p.insurance_type, 1 AS policies, p.coverage_amount AS coverage, 0 AS claims, 0.0 AS amount
      FROM policies p LEFT JOIN customers u USING (customer_id)
      WHERE p.status = 'ATIVA' AND DATE '2027-01-01' BETWEEN p.start_date AND p.end_date
      UNION ALL
      SELECT u.state, p.insurance_type, 0, 0.0, 1, c.estimated_amount
      FROM claims c LEFT JOIN policies p USING (policy_id) LEFT JOIN customers u ON u.customer_id = p.customer_id
      WHERE c.status IN ('ABERTO', 'EM_ANALISE')),
g AS (SELECT COALESCE(trim(state), 'NÃO INFORMADO') AS state, COALESCE(trim(insurance_type), 'NÃO INFORMADO')
               AS insurance_type, sum(policies)::BIGINT AS active_policies,
             sum(coverage::{_EXACT})::DOUBLE AS active_coverage, sum(claims)::BIGINT AS open_claims,
             sum(amount::{_EXACT})::DOUBLE AS open_amount FROM u GROUP BY 1, 2)
SELECT *, CASE WHEN active_coverage <> 0 THEN open_amount / active_coverage END AS exposure_ratio FROM g""")

FRAUD_SIGNAL_PRECISION = with_silver(["fraud_signals", "claims"], """,
t AS (SELECT regexp_replace(trim(signal_type), '[0-9]+', '#', 'g') AS rule, claim_id, max(fraud_score) AS score
      FROM fraud_signals GROUP BY 1, 2),
g AS (SELECT rule, min_score, count(*) AS signalled_claims,
             count(*) FILTER (WHERE trim(status) = 'NEGADO') AS denied_claims,
             count(*) FILTER (WHERE trim(status) = 'APROVADO') AS approved_claims
      FROM t JOIN claims USING (claim_id) JOIN (SELECT unnest(range(0, 100, 10))::INTEGER AS min_score)
        ON score >= min_score GROUP BY 1, 2)
SELECT *, CASE WHEN denied_claims + approved_claims > 0 THEN denied_claims / (denied_claims + approved_claims) END
  AS precision FROM g""")


def _valued(name: str) -> str:
    return " UNION ALL ".join(f"SELECT TIMESTAMP '{at}' AS valued_at, * FROM "
                              f"({silver_sql(TABLES[name], f'''{ts('op_ts')} < TIMESTAMP '{at}' ''')})"
                              for at in VALUATIONS)


CAPTURE_RATE_REPORT = f"""
WITH r AS ({" UNION ALL ".join(f"SELECT {ts('current_ts')} AS seen, {ts('op_ts')} AS committed FROM cdc_{name}" for name in TABLES)}),
c AS (SELECT time_bucket(INTERVAL 10 MINUTE, seen) AS interval_start, count(*) AS operations,
             max(epoch_us(seen) - epoch_us(committed)) / 1e6 AS max_delay_seconds FROM r GROUP BY 1),
g AS (SELECT unnest(generate_series(min(interval_start), max(interval_start), INTERVAL 10 MINUTE)) AS interval_start FROM c)
SELECT interval_start, COALESCE(operations, 0) AS operations,
       sum(COALESCE(operations, 0)) OVER (ORDER BY interval_start)::BIGINT AS total_operations,
       COALESCE(operations, 0) / 600 AS operations_per_second, max_delay_seconds
FROM g LEFT JOIN c USING (interval_start)"""

CLAIM_DEVELOPMENT_BY_MONTH = f"""
WITH c AS ({_valued('claims')}), p AS ({_valued('payments')}),
s AS (SELECT valued_at, claim_id, sum(paid_amount::{_EXACT}) AS paid FROM p GROUP BY 1, 2)
SELECT c.valued_at, date_trunc('month', opened_at)::DATE AS origin_month, count(*) AS claim_count,
       count(*) FILTER (WHERE trim(status) = 'NEGADO') AS denied_count,
       COALESCE(sum(estimated_amount::{_EXACT}) FILTER (WHERE trim(status) <> 'NEGADO'), 0)::DOUBLE AS estimated_amount,
       COALESCE(sum(paid), 0)::DOUBLE AS paid_amount
FROM c LEFT JOIN s ON s.valued_at = c.valued_at AND s.claim_id = c.claim_id GROUP BY 1, 2"""
