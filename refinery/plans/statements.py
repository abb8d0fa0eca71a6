"""The results of the standard queries stated as plain SQL over the raw tables (DuckDB dialect).

These statements say *what* each query returns in a second, independent form: the raw tables are
registered as views under their own names and each constant is one SELECT. They are used to check
the Spark jobs, which compute the same results with a different plan (grouped survivors instead of
row numbers, materialised tags, stored snapshots). Ties left open by the rules ("any one among
rows still tied") are broken by the row's position in its table on both sides.
"""

from __future__ import annotations

# The fixed run time the standard queries use, as a UTC literal.
AS_OF = "TIMESTAMPTZ '2025-07-01 00:00:00+00'"
TIME_TEXT = r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?"
DECIMAL_TEXT = r"[+-]?(\d+(\.\d*)?|\.\d+)"


def _ts(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '{TIME_TEXT}') "
            f"THEN TRY_CAST(replace({c}, 'T', ' ') || '+00' AS TIMESTAMPTZ) END")


def _dbl(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{DECIMAL_TEXT}') THEN TRY_CAST({c} AS DOUBLE) END"


def _utc_date(c: str) -> str:
    return f"CAST(({c}) AT TIME ZONE 'UTC' AS DATE)"


EVENT_COLUMNS = ("batch_id, event_type, event_time, event_value, qty, amount, operator_note, "
                 "source_system, ingest_file_date, source_file, ingest_ts")
QC_COLUMNS = ("batch_id, test_name, test_time, result_value, test_value, lower_limit, upper_limit, unit, "
              "analyst_id, comment, source_system, ingest_file_date, source_file, ingest_ts")
HEADER_COLUMNS = ("batch_id, site_id, product_id, equipment_id, batch_status, mfg_start, batch_size_kg, "
                  "source_system, ingest_file_date, source_file, ingest_ts")

STD_EVENTS = f"""std_events AS (
  SELECT batch_id, event_type, {_ts('event_time')} AS event_time, {_dbl('event_value')} AS event_value,
         {_dbl('qty')} AS qty, {_dbl('amount')} AS amount, operator_note, source_system,
         ingest_file_date, source_file, ingest_ts, row_number() OVER () AS rid
  FROM fact_events_src_raw)"""

STD_QC = f"""std_qc AS (
  SELECT batch_id, test_name, {_ts('test_time')} AS test_time, {_dbl('result_value')} AS result_value,
         {_dbl('test_value')} AS test_value, {_dbl('lower_limit')} AS lower_limit,
         {_dbl('upper_limit')} AS upper_limit, unit, analyst_id, comment, source_system,
         ingest_file_date, source_file, ingest_ts, row_number() OVER () AS rid
  FROM fact_qc_tests_src_raw)"""

HEADER_KEYS = """header_keys AS (SELECT DISTINCT batch_id AS pk FROM batch_header_raw WHERE batch_id IS NOT NULL)"""


def _chain(name: str, source: str, keys: str, time_col: str | None, ref: tuple[str, str] | None) -> str:
    """CTEs ``<name>`` = rows of ``source`` plus dq_rule (not_null, duplicate, future, orphan)."""
    nn = " OR ".join(f"{k.strip()} IS NULL" for k in keys.split(","))
    ref_join = f"LEFT JOIN {ref[1]} p ON r.{ref[0]} = p.pk" if ref else ""
    future = f"WHEN {time_col} > {AS_OF} THEN 'future'" if time_col else ""
    orphan = f"WHEN r.{ref[0]} IS NOT NULL AND p.pk IS NULL THEN 'orphan'" if ref else ""
    return f"""{name}_flag AS (SELECT *, ({nn}) AS f_nn FROM {source}),
{name}_ranked AS (
  SELECT *, CASE WHEN NOT f_nn THEN row_number() OVER (PARTITION BY {keys} ORDER BY ingest_ts, source_file, rid) END AS rn
  FROM {name}_flag),
{name} AS (
  SELECT r.*, CASE WHEN f_nn THEN 'not_null' WHEN rn > 1 THEN 'duplicate' {future} {orphan} END AS dq_rule
  FROM {name}_ranked r {ref_join})"""


TAGGED_EVENTS = _chain("tagged_events", "std_events", "batch_id, event_type, event_time", "event_time",
                       ("batch_id", "header_keys"))
TAGGED_QC = _chain("tagged_qc", "std_qc", "batch_id, test_name, test_time", "test_time",
                   ("batch_id", "header_keys"))
RAW_HEADERS = "raw_headers AS (SELECT *, row_number() OVER () AS rid FROM batch_header_raw)"
TAGGED_HEADERS = _chain("tagged_headers", "raw_headers", "batch_id", None, None)
CLEAN_HEADERS = f"""clean_headers AS (SELECT {HEADER_COLUMNS} FROM tagged_headers WHERE dq_rule IS NULL)"""

EVENTS_WITH = f"WITH {STD_EVENTS},\n{HEADER_KEYS},\n{TAGGED_EVENTS}"
QC_WITH = f"WITH {STD_QC},\n{HEADER_KEYS},\n{TAGGED_QC}"
FACTS_WITH = (f"WITH {STD_EVENTS},\n{STD_QC},\n{HEADER_KEYS},\n{TAGGED_EVENTS},\n{TAGGED_QC},\n"
              f"{RAW_HEADERS},\n{TAGGED_HEADERS},\n{CLEAN_HEADERS}")

# -- row-level checks --------------------------------------------------------------------------
STANDARDIZED_EVENTS_SQL = f"WITH {STD_EVENTS} SELECT {EVENT_COLUMNS} FROM std_events"
STANDARDIZED_QC_TESTS_SQL = f"WITH {STD_QC} SELECT {QC_COLUMNS} FROM std_qc"
EVENTS_NOT_NULL_SQL = f"""WITH {STD_EVENTS}
SELECT batch_id, event_type, event_time, source_file, ingest_ts,
       NOT (batch_id IS NULL OR event_type IS NULL OR event_time IS NULL) AS passed
FROM std_events"""
EVENTS_NOT_FUTURE_SQL = f"""WITH {STD_EVENTS}
SELECT batch_id, event_type, event_time, source_file, ingest_ts,
       NOT coalesce(event_time > {AS_OF}, false) AS passed
FROM std_events"""
EVENTS_REFERENCE_SQL = f"""WITH {STD_EVENTS}, {HEADER_KEYS}
SELECT batch_id, event_type, event_time, source_file, ingest_ts,
       NOT (batch_id IS NOT NULL AND pk IS NULL) AS passed
FROM std_events LEFT JOIN header_keys ON batch_id = pk"""
EQUIPMENT_SITE_REFERENCE_SQL = """WITH site_keys AS (SELECT DISTINCT site_id AS pk FROM dim_site_raw WHERE site_id IS NOT NULL)
SELECT equipment_id, site_id, source_file, ingest_ts, NOT (site_id IS NOT NULL AND pk IS NULL) AS passed
FROM dim_equipment_raw LEFT JOIN site_keys ON site_id = pk"""
EVENT_KEY_SURVIVORS_SQL = f"""WITH {STD_EVENTS},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY batch_id, event_type, event_time ORDER BY ingest_ts, source_file) AS rn,
         count(*) OVER (PARTITION BY batch_id, event_type, event_time) AS n_rows
  FROM std_events WHERE batch_id IS NOT NULL AND event_type IS NOT NULL AND event_time IS NOT NULL)
SELECT batch_id, event_type, event_time, n_rows, source_file AS kept_source_file, ingest_ts AS kept_ingest_ts
FROM ranked WHERE rn = 1"""
EVENT_RULE_CHAIN_SQL = f"""{EVENTS_WITH}
SELECT batch_id, event_type, event_time, source_file, ingest_ts, dq_rule FROM tagged_events"""
COMBINED_FACT_REJECTS_SQL = f"""{FACTS_WITH}
SELECT batch_id, event_type, event_time, NULL::VARCHAR AS test_name, NULL::TIMESTAMPTZ AS test_time, dq_rule, source_file
FROM tagged_events WHERE dq_rule IS NOT NULL
UNION ALL
SELECT batch_id, NULL, NULL, test_name, test_time, dq_rule, source_file FROM tagged_qc WHERE dq_rule IS NOT NULL"""

# -- silver ------------------------------------------------------------------------------------
SITE_COLUMNS = "site_id, site_name, country_code, site_type, source_file, ingest_ts"
EQUIPMENT_COLUMNS = "equipment_id, site_id, equipment_type, equipment_name, commissioned_on, source_file, ingest_ts"
MASTER_COLUMNS = "product_id, product_name, dosage_form, source_file, ingest_ts"
ATTRIBUTE_COLUMNS = "product_id, strength, container, shelf_life_months, source_file, ingest_ts"

SILVER_SITES_SQL = f"SELECT {SITE_COLUMNS} FROM dim_site_raw WHERE site_id IS NOT NULL"

EQUIPMENT_WITH = ("WITH raw_equipment AS (SELECT *, row_number() OVER () AS rid FROM dim_equipment_raw),\n"
                  "site_keys AS (SELECT DISTINCT site_id AS pk FROM dim_site_raw WHERE site_id IS NOT NULL),\n"
                  + _chain("tagged_equipment", "raw_equipment", "equipment_id", None, ("site_id", "site_keys")))
SILVER_EQUIPMENT_SQL = f"{EQUIPMENT_WITH}\nSELECT {EQUIPMENT_COLUMNS} FROM tagged_equipment WHERE dq_rule IS NULL"
EQUIPMENT_REJECTS_SQL = f"{EQUIPMENT_WITH}\nSELECT {EQUIPMENT_COLUMNS}, dq_rule FROM tagged_equipment WHERE dq_rule IS NOT NULL"

MASTER_WITH = ("WITH raw_master AS (SELECT *, row_number() OVER () AS rid FROM dim_product_master_raw),\n"
               + _chain("tagged_master", "raw_master", "product_id", None, None))
ATTRIBUTES_WITH = ("raw_attributes AS (SELECT *, row_number() OVER () AS rid FROM dim_product_attributes_raw),\n"
                   + _chain("tagged_attributes", "raw_attributes", "product_id", None, None))
SILVER_PRODUCT_MASTER_SQL = f"{MASTER_WITH}\nSELECT {MASTER_COLUMNS} FROM tagged_master WHERE dq_rule IS NULL"
PRODUCT_MASTER_REJECTS_SQL = f"{MASTER_WITH}\nSELECT {MASTER_COLUMNS}, dq_rule FROM tagged_master WHERE dq_rule IS NOT NULL"
SILVER_PRODUCT_ATTRIBUTES_SQL = (f"WITH {ATTRIBUTES_WITH}\n"
                                 f"SELECT {ATTRIBUTE_COLUMNS} FROM tagged_attributes WHERE dq_rule IS NULL")
PRODUCT_DIMENSION_SQL = f"""{MASTER_WITH},
{ATTRIBUTES_WITH}
SELECT m.product_id, m.product_name, m.dosage_form, a.strength, a.container, {AS_OF} AS dim_load_ts
FROM (SELECT * FROM tagged_master WHERE dq_rule IS NULL) m
LEFT JOIN (SELECT * FROM tagged_attributes WHERE dq_rule IS NULL) a ON m.product_id = a.product_id"""
RAW_PRODUCT_DIMENSION_SQL = f"""SELECT m.product_id, m.product_name, m.dosage_form, a.strength, a.container,
       {AS_OF} AS dim_load_ts
FROM dim_product_master_raw m LEFT JOIN dim_product_attributes_raw a ON m.product_id = a.product_id"""

HEADERS_WITH = f"WITH {RAW_HEADERS},\n{TAGGED_HEADERS}"
SILVER_BATCH_HEADERS_SQL = f"{HEADERS_WITH}\nSELECT {HEADER_COLUMNS} FROM tagged_headers WHERE dq_rule IS NULL"
BATCH_HEADER_REJECTS_SQL = f"{HEADERS_WITH}\nSELECT {HEADER_COLUMNS}, dq_rule FROM tagged_headers WHERE dq_rule IS NOT NULL"
SILVER_EVENTS_SQL = f"{EVENTS_WITH}\nSELECT {EVENT_COLUMNS} FROM tagged_events WHERE dq_rule IS NULL"
EVENT_REJECTS_SQL = f"{EVENTS_WITH}\nSELECT {EVENT_COLUMNS}, dq_rule FROM tagged_events WHERE dq_rule IS NOT NULL"
SILVER_QC_TESTS_SQL = f"{QC_WITH}\nSELECT {QC_COLUMNS} FROM tagged_qc WHERE dq_rule IS NULL"
QC_TEST_REJECTS_SQL = f"{QC_WITH}\nSELECT {QC_COLUMNS}, dq_rule FROM tagged_qc WHERE dq_rule IS NOT NULL"
EVENT_QUARANTINE_AFTER_RETRY_SQL = f"""{EVENTS_WITH}
SELECT run_id, batch_id, event_type, event_time, dq_rule
FROM tagged_events CROSS JOIN (VALUES ('r1'), ('r2')) AS runs(run_id) WHERE dq_rule IS NOT NULL"""
QUARANTINE_ADD_COLUMN_SQL = f"""{EVENTS_WITH}
SELECT batch_id, event_type, event_time, dq_rule, has_ts
FROM tagged_events CROSS JOIN (VALUES (false), (true)) AS stamps(has_ts) WHERE dq_rule IS NOT NULL"""

# -- gold --------------------------------------------------------------------------------------
EVENT_FACT_CTE = """event_fact AS (
  SELECT h.*, e.event_type, e.event_time, e.event_value, e.qty, e.amount, e.operator_note
  FROM clean_headers h JOIN (SELECT * FROM tagged_events WHERE dq_rule IS NULL) e ON h.batch_id = e.batch_id)"""
QC_FACT_CTE = """qc_fact AS (
  SELECT h.*, t.test_name, t.test_time, t.result_value, t.test_value, t.lower_limit, t.upper_limit, t.unit,
         t.analyst_id, t.comment
  FROM clean_headers h JOIN (SELECT * FROM tagged_qc WHERE dq_rule IS NULL) t ON h.batch_id = t.batch_id)"""
KPI_CTE = f"""kpi AS (
  SELECT {_utc_date('event_time')} AS event_date, site_id, product_id, count(*)::BIGINT AS oos_count
  FROM event_fact WHERE event_type = 'OOS' GROUP BY ALL)"""
GOLD_WITH = f"{FACTS_WITH},\n{EVENT_FACT_CTE},\n{QC_FACT_CTE},\n{KPI_CTE}"

GOLD_EVENT_FACT_SQL = f"{GOLD_WITH}\nSELECT * FROM event_fact"
GOLD_QC_FACT_SQL = f"{GOLD_WITH}\nSELECT * FROM qc_fact"
GOLD_DAILY_OOS_KPI_SQL = f"{GOLD_WITH}\nSELECT * FROM kpi"
GOLD_DIMENSION_COUNTS_SQL = f"""{EQUIPMENT_WITH},
{ATTRIBUTES_WITH.replace('raw_attributes AS', 'raw_attributes AS', 1)},
raw_master AS (SELECT *, row_number() OVER () AS rid FROM dim_product_master_raw),
{_chain("tagged_master", "raw_master", "product_id", None, None)}
SELECT 'dim_product' AS table_name, count(*)::BIGINT AS row_count FROM tagged_master WHERE dq_rule IS NULL
UNION ALL SELECT 'dim_equipment', count(*)::BIGINT FROM tagged_equipment WHERE dq_rule IS NULL
UNION ALL SELECT 'dim_site', count(*)::BIGINT FROM dim_site_raw WHERE site_id IS NOT NULL"""

# -- reports -----------------------------------------------------------------------------------
RAW_SITES = "raw_sites AS (SELECT *, row_number() OVER () AS rid FROM dim_site_raw)"
TAGGED_SITES = _chain("tagged_sites", "raw_sites", "site_id", None, None).replace(
    "WHEN rn > 1 THEN 'duplicate'", "")
ALL_WITH = (f"{FACTS_WITH},\n{RAW_SITES},\n{TAGGED_SITES},\n"
            + EQUIPMENT_WITH.removeprefix("WITH ") + ",\n"
            + MASTER_WITH.removeprefix("WITH ") + ",\n" + ATTRIBUTES_WITH)

REJECT_SUMMARY_SQL = f"""{ALL_WITH},
tags AS (
  SELECT 'dim_site_raw' AS feed, dq_rule FROM tagged_sites
  UNION ALL SELECT 'dim_equipment_raw', dq_rule FROM tagged_equipment
  UNION ALL SELECT 'dim_product_master_raw', dq_rule FROM tagged_master
  UNION ALL SELECT 'dim_product_attributes_raw', dq_rule FROM tagged_attributes
  UNION ALL SELECT 'batch_header_raw', dq_rule FROM tagged_headers
  UNION ALL SELECT 'fact_events_src_raw', dq_rule FROM tagged_events
  UNION ALL SELECT 'fact_qc_tests_src_raw', dq_rule FROM tagged_qc),
totals AS (SELECT feed, count(*)::BIGINT AS input_rows, count(*) FILTER (WHERE dq_rule IS NULL)::BIGINT AS clean_rows
           FROM tags GROUP BY feed)
SELECT t.feed, t.dq_rule, count(*)::BIGINT AS rejected, any_value(o.input_rows) AS input_rows,
       any_value(o.clean_rows) AS clean_rows
FROM tags t JOIN totals o ON t.feed = o.feed WHERE t.dq_rule IS NOT NULL GROUP BY t.feed, t.dq_rule"""

REJECTS_BY_SOURCE_FILE_SQL = f"""{EVENTS_WITH}
SELECT source_file, min(ingest_ts) AS ingest_ts, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE dq_rule = 'not_null')::BIGINT AS not_null,
       count(*) FILTER (WHERE dq_rule = 'duplicate')::BIGINT AS duplicate,
       count(*) FILTER (WHERE dq_rule = 'future')::BIGINT AS future,
       count(*) FILTER (WHERE dq_rule = 'orphan')::BIGINT AS orphan,
       count(*) FILTER (WHERE dq_rule IS NULL)::BIGINT AS clean
FROM tagged_events GROUP BY source_file"""

DUPLICATE_EVENT_KEYS_SQL = f"""WITH {STD_EVENTS}
SELECT batch_id, event_type, event_time, count(*)::BIGINT AS n_rows, count(DISTINCT source_file)::BIGINT AS n_files,
       count(DISTINCT event_value)::BIGINT AS n_values, count(DISTINCT event_value) > 1 AS conflicting
FROM std_events WHERE batch_id IS NOT NULL AND event_type IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL HAVING count(*) > 1"""

ORPHAN_BATCH_REFS_SQL = """WITH known AS (SELECT DISTINCT batch_id FROM batch_header_raw WHERE batch_id IS NOT NULL),
e AS (SELECT batch_id, count(*) AS n, min(ingest_ts) AS f FROM fact_events_src_raw WHERE batch_id IS NOT NULL GROUP BY ALL),
t AS (SELECT batch_id, count(*) AS n, min(ingest_ts) AS f FROM fact_qc_tests_src_raw WHERE batch_id IS NOT NULL GROUP BY ALL)
SELECT coalesce(e.batch_id, t.batch_id) AS batch_id, coalesce(e.n, 0)::BIGINT AS event_rows,
       coalesce(t.n, 0)::BIGINT AS test_rows, least(e.f, t.f) AS first_seen
FROM e FULL JOIN t ON e.batch_id = t.batch_id
WHERE coalesce(e.batch_id, t.batch_id) NOT IN (SELECT batch_id FROM known)"""

LATE_ARRIVALS_BY_DAY_SQL = f"""WITH {STD_EVENTS},
timed AS (SELECT event_time, epoch_us(ingest_ts) - epoch_us(event_time) AS lag FROM std_events
          WHERE event_time IS NOT NULL AND event_time <= {AS_OF})
SELECT {_utc_date('event_time')} AS event_date, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE lag <= 86400000000)::BIGINT AS within_1d,
       count(*) FILTER (WHERE lag > 86400000000 AND lag <= 604800000000)::BIGINT AS within_7d,
       count(*) FILTER (WHERE lag > 604800000000)::BIGINT AS later
FROM timed GROUP BY 1"""

EVENTS_DAILY_BY_TYPE_SQL = f"""{GOLD_WITH}
SELECT {_utc_date('event_time')} AS event_date, site_id, event_type, count(*)::BIGINT AS events
FROM event_fact GROUP BY ALL"""

OUT_OF_LIMITS_CTE = """out_of_limits AS (
  SELECT batch_id, test_name, test_time, result_value, lower_limit, upper_limit,
         CASE WHEN lower_limit IS NOT NULL AND result_value < lower_limit THEN 'low' ELSE 'high' END AS side
  FROM tagged_qc
  WHERE dq_rule IS NULL AND result_value IS NOT NULL
    AND ((lower_limit IS NOT NULL AND result_value < lower_limit)
         OR (upper_limit IS NOT NULL AND result_value > upper_limit)))"""
QC_OUT_OF_LIMITS_SQL = f"{QC_WITH},\n{OUT_OF_LIMITS_CTE}\nSELECT * FROM out_of_limits"

BATCH_ACTIVITY_COUNTS_SQL = f"""{FACTS_WITH}
SELECT h.batch_id, h.site_id, h.product_id,
       (SELECT count(*) FROM tagged_events e WHERE e.dq_rule IS NULL AND e.batch_id = h.batch_id)::BIGINT AS events,
       (SELECT count(*) FROM tagged_events e WHERE e.dq_rule IS NULL AND e.batch_id = h.batch_id
                                              AND e.event_type = 'OOS')::BIGINT AS oos_events,
       (SELECT count(*) FROM tagged_qc t WHERE t.dq_rule IS NULL AND t.batch_id = h.batch_id)::BIGINT AS tests
FROM clean_headers h"""

EQUIPMENT_BATCH_COUNTS_SQL = f"""{EQUIPMENT_WITH},
{RAW_HEADERS},
{TAGGED_HEADERS}
SELECT q.equipment_id, q.site_id,
       (SELECT count(*) FROM tagged_headers h WHERE h.dq_rule IS NULL AND h.equipment_id = q.equipment_id)::BIGINT AS batches
FROM tagged_equipment q WHERE q.dq_rule IS NULL"""

PRODUCT_COVERAGE_GAPS_SQL = """WITH m AS (SELECT DISTINCT product_id FROM dim_product_master_raw WHERE product_id IS NOT NULL),
a AS (SELECT DISTINCT product_id FROM dim_product_attributes_raw WHERE product_id IS NOT NULL)
SELECT product_id, 'no_attributes' AS gap FROM m WHERE product_id NOT IN (SELECT product_id FROM a)
UNION ALL SELECT product_id, 'no_master' FROM a WHERE product_id NOT IN (SELECT product_id FROM m)"""

_SITE_NAMES = """site_names AS (
  SELECT site_id, site_name FROM (
    SELECT site_id, site_name, row_number() OVER (PARTITION BY site_id ORDER BY ingest_ts, source_file, rid) AS rn
    FROM raw_sites WHERE site_id IS NOT NULL) WHERE rn = 1)"""
KPI_DAILY_OOS_NAMED_SQL = f"""{ALL_WITH},
{EVENT_FACT_CTE},
{KPI_CTE},
{_SITE_NAMES}
SELECT k.event_date, k.site_id, s.site_name, k.product_id, m.product_name, m.dosage_form, k.oos_count
FROM kpi k LEFT JOIN site_names s ON k.site_id = s.site_id
LEFT JOIN (SELECT * FROM tagged_master WHERE dq_rule IS NULL) m ON k.product_id = m.product_id"""

KPI_OOS_BY_SITE_MONTH_SQL = f"""{GOLD_WITH}
SELECT date_trunc('month', event_date)::DATE AS month, site_id, sum(oos_count)::BIGINT AS oos_count,
       count(DISTINCT product_id)::BIGINT AS products, count(DISTINCT event_date)::BIGINT AS days
FROM kpi GROUP BY ALL"""

HEADER_REFERENCE_GAPS_SQL = f"""{FACTS_WITH},
{EQUIPMENT_WITH.removeprefix('WITH ')},
checked AS (
  SELECT h.batch_id,
    CASE WHEN h.site_id IS NULL THEN 'missing'
         WHEN h.site_id NOT IN (SELECT site_id FROM dim_site_raw WHERE site_id IS NOT NULL) THEN 'unknown' END AS site_problem,
    CASE WHEN h.product_id IS NULL THEN 'missing'
         WHEN h.product_id NOT IN (SELECT product_id FROM dim_product_master_raw WHERE product_id IS NOT NULL)
         THEN 'unknown' END AS product_problem,
    CASE WHEN h.equipment_id IS NULL THEN 'missing'
         WHEN h.equipment_id NOT IN (SELECT equipment_id FROM tagged_equipment WHERE dq_rule IS NULL)
         THEN 'unknown' END AS equipment_problem
  FROM clean_headers h)
SELECT * FROM checked WHERE site_problem IS NOT NULL OR product_problem IS NOT NULL OR equipment_problem IS NOT NULL"""

OOS_VS_QC_FAILURES_SQL = f"""{FACTS_WITH},
{OUT_OF_LIMITS_CTE},
o AS (SELECT batch_id, count(*) AS n FROM tagged_events WHERE dq_rule IS NULL AND event_type = 'OOS' GROUP BY 1),
f AS (SELECT batch_id, count(*) AS n FROM out_of_limits GROUP BY 1),
per_batch AS (
  SELECT h.batch_id, coalesce(o.n, 0)::BIGINT AS oos_events, coalesce(f.n, 0)::BIGINT AS failed_tests
  FROM clean_headers h LEFT JOIN o ON h.batch_id = o.batch_id LEFT JOIN f ON h.batch_id = f.batch_id)
SELECT batch_id, oos_events, failed_tests,
       CASE WHEN oos_events > 0 AND failed_tests > 0 THEN 'both' WHEN oos_events > 0 THEN 'events_only'
            ELSE 'tests_only' END AS agreement
FROM per_batch WHERE oos_events > 0 OR failed_tests > 0"""

_EARLY_EVENTS = STD_EVENTS.replace("std_events AS (", "std_early AS (").replace(
    "FROM fact_events_src_raw)", "FROM fact_events_src_raw WHERE ingest_ts < TIMESTAMPTZ '2024-10-01 00:00:00+00')")
KPI_LATE_DATA_RESTATEMENT_SQL = f"""{GOLD_WITH},
{_EARLY_EVENTS},
{_chain("tagged_early", "std_early", "batch_id, event_type, event_time", "event_time", ("batch_id", "header_keys"))},
kpi_before AS (
  SELECT {_utc_date('e.event_time')} AS event_date, h.site_id, h.product_id, count(*)::BIGINT AS n
  FROM clean_headers h JOIN tagged_early e ON h.batch_id = e.batch_id
  WHERE e.dq_rule IS NULL AND e.event_type = 'OOS' GROUP BY ALL)
SELECT coalesce(b.event_date, a.event_date) AS event_date, coalesce(b.site_id, a.site_id) AS site_id,
       coalesce(b.product_id, a.product_id) AS product_id, coalesce(b.n, 0)::BIGINT AS before,
       coalesce(a.oos_count, 0)::BIGINT AS after, coalesce(a.oos_count, 0)::BIGINT - coalesce(b.n, 0)::BIGINT AS change
FROM kpi_before b FULL JOIN kpi a
  ON b.event_date = a.event_date AND b.site_id IS NOT DISTINCT FROM a.site_id
 AND b.product_id IS NOT DISTINCT FROM a.product_id
WHERE coalesce(b.n, 0) <> coalesce(a.oos_count, 0)"""

# -- streaming results (equal to the batch results above) -------------------------------------------
HOURLY_EVENT_COUNTS_SQL = f"""{EVENTS_WITH},
clean AS (SELECT to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS window_start, event_type
          FROM tagged_events WHERE dq_rule IS NULL)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, event_type, count(*)::BIGINT AS events
FROM clean GROUP BY ALL"""

OOS_RATE_BY_EQUIPMENT_SQL = f"""{FACTS_WITH},
{EQUIPMENT_WITH.removeprefix('WITH ')},
oos_batches AS (SELECT DISTINCT batch_id FROM tagged_events WHERE dq_rule IS NULL AND event_type = 'OOS'),
per_equipment AS (
  SELECT h.equipment_id, count(*) AS batches, count(o.batch_id) AS oos_batches
  FROM clean_headers h LEFT JOIN oos_batches o ON h.batch_id = o.batch_id
  WHERE h.equipment_id IS NOT NULL GROUP BY 1)
SELECT q.equipment_id, q.site_id, coalesce(p.batches, 0)::BIGINT AS batches,
       coalesce(p.oos_batches, 0)::BIGINT AS oos_batches,
       CASE WHEN coalesce(p.batches, 0) > 0 THEN p.oos_batches / p.batches END AS oos_rate
FROM tagged_equipment q LEFT JOIN per_equipment p ON q.equipment_id = p.equipment_id
WHERE q.dq_rule IS NULL"""

REJECTS_BY_LOAD_DAY_SQL = f"""{ALL_WITH},
tags AS (
  SELECT 'dim_site_raw' AS feed, ingest_ts, dq_rule FROM tagged_sites
  UNION ALL SELECT 'dim_equipment_raw', ingest_ts, dq_rule FROM tagged_equipment
  UNION ALL SELECT 'dim_product_master_raw', ingest_ts, dq_rule FROM tagged_master
  UNION ALL SELECT 'dim_product_attributes_raw', ingest_ts, dq_rule FROM tagged_attributes
  UNION ALL SELECT 'batch_header_raw', ingest_ts, dq_rule FROM tagged_headers
  UNION ALL SELECT 'fact_events_src_raw', ingest_ts, dq_rule FROM tagged_events
  UNION ALL SELECT 'fact_qc_tests_src_raw', ingest_ts, dq_rule FROM tagged_qc)
SELECT feed, {_utc_date('ingest_ts')} AS load_date, count(*)::BIGINT AS rows, count(dq_rule)::BIGINT AS rejected,
       count(dq_rule) / count(*) AS reject_share
FROM tags GROUP BY ALL"""

# -- ingestion and full-run audits ----------------------------------------------------------------
_RAW_TABLES = ("dim_site_raw", "dim_equipment_raw", "dim_product_master_raw", "dim_product_attributes_raw",
               "batch_header_raw", "fact_events_src_raw", "fact_qc_tests_src_raw")

BRONZE_FEED_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS feed, count(DISTINCT source_file)::BIGINT AS files, count(*)::BIGINT AS rows FROM {t}"
    for t in _RAW_TABLES)

_CLEAN_COUNTS = {
    "dim_site_raw": "SELECT count(*) FROM dim_site_raw WHERE site_id IS NOT NULL",
    "dim_equipment_raw": "SELECT count(*) FROM tagged_equipment WHERE dq_rule IS NULL",
    "dim_product_master_raw": "SELECT count(*) FROM tagged_master WHERE dq_rule IS NULL",
    "dim_product_attributes_raw": "SELECT count(*) FROM tagged_attributes WHERE dq_rule IS NULL",
    "batch_header_raw": "SELECT count(*) FROM tagged_headers WHERE dq_rule IS NULL",
    "fact_events_src_raw": "SELECT count(*) FROM tagged_events WHERE dq_rule IS NULL",
    "fact_qc_tests_src_raw": "SELECT count(*) FROM tagged_qc WHERE dq_rule IS NULL",
}
_SILVER_TABLES = (("dim_site_sl", "dim_site_raw"), ("dim_equipment_sl", "dim_equipment_raw"),
                  ("dim_product_sl", "dim_product_master_raw"), ("batch_header_sl", "batch_header_raw"),
                  ("fact_events_src_sl", "fact_events_src_raw"), ("fact_qc_tests_src_sl", "fact_qc_tests_src_raw"))
_QUARANTINES = tuple((f"dq_quarantine_{t.removesuffix('_raw')}", t) for t in _RAW_TABLES)
_GOLD_COUNTS = (("dim_product", _CLEAN_COUNTS["dim_product_master_raw"]),
                ("dim_equipment", _CLEAN_COUNTS["dim_equipment_raw"]),
                ("dim_site", _CLEAN_COUNTS["dim_site_raw"]),
                ("fact_batch_quality_events", "SELECT count(*) FROM event_fact"),
                ("fact_batch_qc_tests", "SELECT count(*) FROM qc_fact"),
                ("kpi_daily_oos", "SELECT count(*) FROM kpi"))
_AUDIT_ROWS = (
    [("bronze", t, f"SELECT count(*) FROM {t}") for t in _RAW_TABLES]
    + [("silver", s, _CLEAN_COUNTS[t]) for s, t in _SILVER_TABLES]
    + [("quarantine", q, f"SELECT (SELECT count(*) FROM {t}) - ({_CLEAN_COUNTS[t]})") for q, t in _QUARANTINES]
    + [("gold", g, c) for g, c in _GOLD_COUNTS])
LAYER_ROW_COUNTS_SQL = (f"{ALL_WITH},\n{EVENT_FACT_CTE},\n{QC_FACT_CTE},\n{KPI_CTE}\n"
                        + "\nUNION ALL ".join(f"SELECT '{layer}' AS layer, '{name}' AS table_name, ({q})::BIGINT AS row_count"
                                              for layer, name, q in _AUDIT_ROWS))

WATERMARKED_DAILY_EVENTS_SQL = f"""WITH {STD_EVENTS},
valid AS (SELECT source_file, ingest_ts, event_time FROM std_events
          WHERE event_time IS NOT NULL AND event_time <= {AS_OF}),
files AS (SELECT source_file, min(ingest_ts) AS loaded FROM fact_events_src_raw GROUP BY 1),
file_max AS (SELECT f.source_file, f.loaded, max(v.event_time) AS latest
             FROM files f LEFT JOIN valid v ON f.source_file = v.source_file GROUP BY ALL),
marks AS (SELECT source_file,
                 max(latest) OVER (ORDER BY loaded, source_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                   - INTERVAL 7 DAY AS watermark
          FROM file_max)
SELECT {_utc_date('v.event_time')} AS event_date, count(*)::BIGINT AS events
FROM valid v JOIN marks m ON v.source_file = m.source_file
WHERE m.watermark IS NULL
   OR ({_utc_date('v.event_time')} + INTERVAL 1 DAY)::TIMESTAMP AT TIME ZONE 'UTC' > m.watermark
GROUP BY 1"""


def _rescue(c: str, parsed: str) -> str:
    return f"""CASE WHEN {c} IS NOT NULL AND {parsed} IS NULL THEN '"{c}":' || to_json({c}) END"""


_TYPED_QC = (("test_time", _ts("test_time")), ("result_value", _dbl("result_value")),
             ("test_value", _dbl("test_value")), ("lower_limit", _dbl("lower_limit")),
             ("upper_limit", _dbl("upper_limit")))
TYPED_QC_WITH_RESCUE_SQL = f"""WITH typed AS (
  SELECT batch_id, test_name, {', '.join(f'{p} AS {c}' for c, p in _TYPED_QC)}, unit, analyst_id, comment,
         source_system, ingest_file_date,
         concat_ws(',', {', '.join(_rescue(c, p) for c, p in _TYPED_QC)}) AS rescued
  FROM fact_qc_tests_src_raw)
SELECT * EXCLUDE (rescued), CASE WHEN rescued <> '' THEN '{{' || rescued || '}}' END AS _rescued_data FROM typed"""

# Business columns of each raw feed, in delivery order.
FEED_COLUMNS = {
    "dim_site_raw": ("site_id", "site_name", "country_code", "site_type"),
    "dim_equipment_raw": ("equipment_id", "site_id", "equipment_type", "equipment_name", "commissioned_on"),
    "dim_product_master_raw": ("product_id", "product_name", "dosage_form"),
    "dim_product_attributes_raw": ("product_id", "strength", "container", "shelf_life_months"),
    "batch_header_raw": ("batch_id", "site_id", "product_id", "equipment_id", "batch_status", "mfg_start",
                         "batch_size_kg", "source_system", "ingest_file_date"),
    "fact_events_src_raw": ("batch_id", "event_type", "event_time", "event_value", "qty", "amount",
                            "operator_note", "source_system", "ingest_file_date"),
    "fact_qc_tests_src_raw": ("batch_id", "test_name", "test_time", "result_value", "test_value", "lower_limit",
                              "upper_limit", "unit", "analyst_id", "comment", "source_system", "ingest_file_date"),
}
_KEYS = ("site_id", "equipment_id", "product_id", "batch_id")


def _inferred(table: str, c: str) -> str:
    if c in _KEYS:
        return f"SELECT '{table}' AS feed, '{c}' AS column_name, 'string' AS data_type"
    filled = f"{c} IS NOT NULL AND {c} <> ''"
    fits = {
        "int": rf"regexp_full_match({c}, '[+-]?\d+') AND TRY_CAST({c} AS INTEGER) IS NOT NULL",
        "bigint": rf"regexp_full_match({c}, '[+-]?\d+') AND TRY_CAST({c} AS BIGINT) IS NOT NULL",
        "double": f"{_dbl(c)} IS NOT NULL",
        "date": rf"regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}}') AND TRY_CAST({c} AS DATE) IS NOT NULL",
        "timestamp": f"{_ts(c)} IS NOT NULL",
    }
    cases = " ".join(f"WHEN count(*) FILTER (WHERE {filled} AND NOT ({f})) = 0 THEN '{t}'" for t, f in fits.items())
    return (f"SELECT '{table}' AS feed, '{c}' AS column_name, "
            f"CASE WHEN count(*) FILTER (WHERE {filled}) = 0 THEN 'string' {cases} ELSE 'string' END AS data_type "
            f"FROM {table}")


INFERRED_FEED_TYPES_SQL = "\nUNION ALL ".join(
    [_inferred(t, c) for t, cols in FEED_COLUMNS.items() for c in cols]
    + [f"SELECT '{t}', 'source_file', 'string' UNION ALL SELECT '{t}', 'ingest_ts', 'timestamp'" for t in FEED_COLUMNS])

QC_FAILURE_RATE_BY_TEST_SQL = f"""{QC_WITH},
numeric AS (SELECT * FROM tagged_qc WHERE dq_rule IS NULL AND result_value IS NOT NULL)
SELECT test_name, count(*)::BIGINT AS tests,
       count(*) FILTER (WHERE lower_limit IS NOT NULL AND result_value < lower_limit)::BIGINT AS low,
       count(*) FILTER (WHERE upper_limit IS NOT NULL AND result_value > upper_limit
                        AND NOT coalesce(result_value < lower_limit, false))::BIGINT AS high,
       (count(*) FILTER (WHERE (lower_limit IS NOT NULL AND result_value < lower_limit)
                            OR (upper_limit IS NOT NULL AND result_value > upper_limit))) / count(*) AS failure_rate
FROM numeric GROUP BY test_name"""
