"""What later loads change: versions of batch headers, rejects that become acceptable, and months to refresh."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.parsing import month_start, utc_date, utc_literal
from refinery.operators.history import versions
from refinery.operators.quality import DQ_RULE
from refinery.plans import gold
from refinery.plans.context import DEFAULT_AS_OF, RunContext
from refinery.plans.feeds import BATCH_HEADER, EVENTS, Feed
from refinery.plans.silver import publish_feed
from refinery.plans.statements import AS_OF, CLEAN_HEADERS, RAW_HEADERS, STD_EVENTS, TAGGED_HEADERS
from refinery.sources.parts import PartedTable
from refinery.sources.raw import RawTables
from refinery.sources.tables import TableStore, fresh_root

HEADER_CONTENT = ("site_id", "product_id", "equipment_id", "batch_status", "mfg_start", "batch_size_kg")
#: An earlier run whose rejects are looked at again at the standard run time.
EARLIER_RUN = datetime(2024, 10, 1, tzinfo=timezone.utc)


# -- versions -----------------------------------------------------------------------------------
def batch_header_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered version of each batch header with its validity period; the silver table keeps only the first."""
    return versions(RawTables(spark, tables_dir).batch_headers, "batch_id", HEADER_CONTENT)


BATCH_HEADER_HISTORY_SQL = f"""
WITH ordered AS (
  SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY ingest_ts, source_file, {', '.join(f'{c} NULLS FIRST' for c in HEADER_CONTENT)}) AS rn
  FROM batch_header_raw WHERE batch_id IS NOT NULL),
starts AS (
  SELECT b.* FROM ordered b LEFT JOIN ordered a ON a.batch_id = b.batch_id AND a.rn = b.rn - 1
  WHERE a.batch_id IS NULL OR {' OR '.join(f'a.{c} IS DISTINCT FROM b.{c}' for c in HEADER_CONTENT)})
SELECT batch_id, (row_number() OVER w)::INTEGER AS version, {', '.join(HEADER_CONTENT)}, ingest_ts AS valid_from,
       lead(ingest_ts) OVER w AS valid_to, lead(ingest_ts) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY batch_id ORDER BY rn)"""


# -- rejects looked at again ---------------------------------------------------------------------
def resolved_rejects(feed: Feed, rejects: DataFrame, parent: DataFrame, as_of: datetime) -> DataFrame:
    """Stored rejects of one run that a run at ``as_of`` accepts, since their time has come and their parent is known.

    Only rows rejected as future or orphan can change. Each was the first loaded of its key, and stays so however much is
    loaded later, so the stored rejects and the parent's keys decide without a new run over the whole feed. Columns of the
    rejects, then ``parent_loaded``.
    """
    column, _ = feed.reference
    known = parent.select(F.col(column), F.col("ingest_ts").alias("parent_loaded"))
    due = rejects.where(F.col(DQ_RULE).isin("future", "orphan") & (F.col(feed.time_column) <= utc_literal(as_of)))
    return due.join(known, column)


def quarantine_resolved_events(spark: SparkSession, tables_dir: str, earlier: datetime = EARLIER_RUN, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Events that a run at ``earlier`` kept in quarantine and one at ``as_of`` accepts, with the loads of event and header."""
    raw = RawTables(spark, tables_dir)
    store = TableStore(spark, fresh_root(spark, "resolved"), register_views=False)
    first, now = RunContext(earlier), RunContext(as_of)
    loaded = F.col("ingest_ts") < utc_literal(earlier)
    publish_feed(store, first, EVENTS, raw.events.where(loaded), publish_feed(store, first, BATCH_HEADER, raw.batch_headers.where(loaded)))
    rejects = store.read(store.layers.silver, EVENTS.quarantine_table).where(F.col("dq_run_id") == first.run_id)
    headers = publish_feed(store, now, BATCH_HEADER, raw.batch_headers)
    return resolved_rejects(EVENTS, rejects, headers, as_of).select(
        *EVENTS.unique_key, DQ_RULE, F.col("ingest_ts").alias("event_loaded"), F.col("parent_loaded").alias("header_loaded"))


_EARLIER = "TIMESTAMPTZ '2024-10-01 00:00:00+00'"
QUARANTINE_RESOLVED_EVENTS_SQL = f"""WITH {STD_EVENTS},
{RAW_HEADERS},
{TAGGED_HEADERS},
{CLEAN_HEADERS},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY batch_id, event_type, event_time ORDER BY ingest_ts, source_file, rid) AS rn_all,
         row_number() OVER (PARTITION BY batch_id, event_type, event_time, ingest_ts < {_EARLIER} ORDER BY ingest_ts, source_file, rid) AS rn_then
  FROM std_events WHERE batch_id IS NOT NULL AND event_type IS NOT NULL AND event_time IS NOT NULL),
held AS (
  SELECT *, CASE WHEN event_time > {_EARLIER} THEN 'future'
                 WHEN batch_id NOT IN (SELECT batch_id FROM batch_header_raw WHERE batch_id IS NOT NULL AND ingest_ts < {_EARLIER}) THEN 'orphan' END AS dq_rule
  FROM ranked WHERE rn_then = 1 AND ingest_ts < {_EARLIER})
SELECT e.batch_id, e.event_type, e.event_time, held.dq_rule, e.ingest_ts AS event_loaded, h.ingest_ts AS header_loaded
FROM ranked e JOIN held USING (batch_id, event_type, event_time) JOIN clean_headers h ON h.batch_id = e.batch_id
WHERE e.rn_all = 1 AND held.dq_rule IS NOT NULL AND e.event_time <= {AS_OF}"""


# -- refreshing only what changed ---------------------------------------------------------------------
def _month(time_column: str) -> Column:
    return month_start(utc_date(time_column))


def _changed_months(table: PartedTable, headers: DataFrame, events: DataFrame) -> list[str]:
    """Months in which the fact gains events since the table's last refresh; their number is that of calendar months.

    An event is new to the fact if it, or its batch header, was loaded since, or if its time has come since.
    """
    last = table.last_refresh()
    gained = events.select("batch_id", "event_time", "ingest_ts")
    if last is not None:
        since, before = F.timestamp_micros(F.lit(last.loaded_until)), F.timestamp_micros(F.lit(last.as_of))
        late = headers.where(F.col("ingest_ts") > since).select("batch_id", F.lit(True).alias("header_is_new"))
        gained = gained.join(late, "batch_id", "left").where(
            (F.col("ingest_ts") > since) | (F.col("event_time") > before) | F.coalesce("header_is_new", F.lit(False)))
    return sorted(str(r.month) for r in gained.select(_month("event_time").alias("month")).distinct().collect())


def monthly_event_fact(store: TableStore) -> PartedTable:
    """The quality-event fact by calendar month (UTC) of the event."""
    return PartedTable(store, store.layers.gold, f"{gold.EVENT_FACT}_monthly")


def monthly_oos_kpi(store: TableStore) -> PartedTable:
    """The daily OOS KPI by calendar month."""
    return PartedTable(store, store.layers.gold, f"{gold.KPI_DAILY_OOS}_monthly")


def refresh_changed_months(store: TableStore, ctx: RunContext, headers: DataFrame, events: DataFrame) -> None:
    """Bring the monthly fact and KPI up to date with the clean headers and events, rewriting only months that gained events.

    Each table goes by its own last refresh, so one that failed is made up for by the next run.
    """
    latest = headers.select("ingest_ts").union(events.select("ingest_ts")).agg(F.max(F.unix_micros("ingest_ts"))).first()[0]
    fact, kpi = monthly_event_fact(store), monthly_oos_kpi(store)
    for table in (fact, kpi):
        if not (months := _changed_months(table, headers, events)):
            continue
        if table is fact:
            gaining = events.where(_month("event_time").cast("string").isin(months))
            rows, by = gold.quality_event_fact(headers, gaining), _month("event_time")
        else:
            rows, by = gold.daily_oos_kpi(fact.read(months)), month_start("event_date")
        table.refresh(rows, by, months, ctx.run_id, ctx.as_of, latest)
