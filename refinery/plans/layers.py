"""Silver and gold jobs run over a folder of raw tables, returning the table they published.

Each function takes ``(spark, tables_dir)``, runs the needed jobs into a fresh table store under
the session's shared checkpoint folder (one ``as_of`` and one run id for the whole call), and
reads the result back from the store, so what is returned is what a downstream reader would see.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refinery.operators.quality import DQ_RULE
from refinery.plans import gold, silver
from refinery.plans.checks import fact_rejects
from refinery.plans.context import DEFAULT_AS_OF, RunContext
from refinery.plans.feeds import FEEDS, Feed
from refinery.sources.raw import RawTables, read_table
from refinery.sources.tables import TableStore, fresh_root, preview

_STORED_ONLY = ("dq_run_id", "dq_ts", "run_part")


def new_store(spark: SparkSession, label: str) -> TableStore:
    """An empty table store in a new folder under the session's checkpoint directory."""
    return TableStore(spark, fresh_root(spark, label), register_views=False)


def _quarantine(store: TableStore, feed: Feed) -> DataFrame:
    return store.read(store.layers.silver, feed.quarantine_table).drop(*_STORED_ONLY)


def _run_feed(spark, tables_dir, feed_name, label, as_of=DEFAULT_AS_OF):
    """Publish one feed (and the parent it references) into a new store."""
    raw = RawTables(spark, tables_dir)
    store, ctx = new_store(spark, label), RunContext(as_of)
    feed = FEEDS[feed_name]
    parent = None
    if feed.reference:
        parent_feed = FEEDS[feed.reference[1]]
        parent = silver.publish_feed(store, ctx, parent_feed, raw[parent_feed.raw_table])
    published = silver.publish_feed(store, ctx, feed, raw[feed.raw_table], parent)
    return store, published


# -- silver -----------------------------------------------------------------------------------
def silver_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published silver sites: every raw site row with a site_id, repeats kept."""
    return _run_feed(spark, tables_dir, "site", "silver-site")[1]


def silver_equipment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published silver equipment: one row per equipment_id whose survivor names a known site."""
    return _run_feed(spark, tables_dir, "equipment", "silver-equipment")[1]


def equipment_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equipment quarantine after one run: rejected rows with the first rule they failed."""
    store, _ = _run_feed(spark, tables_dir, "equipment", "silver-equipment")
    return _quarantine(store, FEEDS["equipment"])


def silver_product_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean product master rows (one per product_id); rejects are quarantined by the same call."""
    return _run_feed(spark, tables_dir, "product_master", "silver-product-master")[1]


def product_master_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product-master quarantine after one run: rows with a missing or repeated product_id."""
    store, _ = _run_feed(spark, tables_dir, "product_master", "silver-product-master")
    return _quarantine(store, FEEDS["product_master"])


def silver_product_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean product attribute rows (one per product_id); rejects are quarantined."""
    return _run_feed(spark, tables_dir, "product_attributes", "silver-product-attributes")[1]


def product_dimension_table(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Published product dimension: clean master products with their clean attributes."""
    raw = RawTables(spark, tables_dir)
    store, ctx = new_store(spark, "silver-product"), RunContext(as_of)
    return silver.publish_product_dimension(store, ctx, raw.product_master, raw.product_attributes)


def raw_product_dimension(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The product dimension joined from raw, uncleaned master and attribute rows."""
    raw = RawTables(spark, tables_dir)
    return silver.product_dimension(raw.product_master, raw.product_attributes, as_of)


def silver_batch_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published clean batch headers, one per batch_id, first loaded wins."""
    return _run_feed(spark, tables_dir, "batch_header", "silver-batch-header")[1]


def batch_header_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch-header quarantine after one run: rows with a missing or repeated batch_id."""
    store, _ = _run_feed(spark, tables_dir, "batch_header", "silver-batch-header")
    return _quarantine(store, FEEDS["batch_header"])


def silver_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published clean quality events after the not_null, duplicate, future, orphan chain."""
    return _run_feed(spark, tables_dir, "events", "silver-events")[1]


def event_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event quarantine after one run: standardised rows with the first rule they failed."""
    store, _ = _run_feed(spark, tables_dir, "events", "silver-events")
    return _quarantine(store, FEEDS["events"])


def silver_qc_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published clean QC tests after the same chain as events."""
    return _run_feed(spark, tables_dir, "qc_tests", "silver-qc-tests")[1]


def qc_test_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """QC-test quarantine after one run: standardised rows with the first rule they failed."""
    store, _ = _run_feed(spark, tables_dir, "qc_tests", "silver-qc-tests")
    return _quarantine(store, FEEDS["qc_tests"])


def event_quarantine_after_retry(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Event quarantine after running the event job as r1, retrying r1, then running r2.

    The retry replaces r1's rejects instead of doubling them; r2 appends its own.
    """
    raw = RawTables(spark, tables_dir)
    store = new_store(spark, "silver-rerun")
    headers = silver.publish_feed(store, RunContext(as_of, "r1"), FEEDS["batch_header"], raw.batch_headers)
    for run_id in ("r1", "r1", "r2"):
        silver.publish_feed(store, RunContext(as_of, run_id), FEEDS["events"], raw.events, headers)
    return (_quarantine_with_run(store, FEEDS["events"])
            .select(F.col("dq_run_id").alias("run_id"), "batch_id", "event_type", "event_time", DQ_RULE))


def _quarantine_with_run(store: TableStore, feed: Feed) -> DataFrame:
    """A quarantine with the run id and run time each reject was stored under."""
    return store.read(store.layers.silver, feed.quarantine_table)


def quarantine_add_column(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Write event rejects without ``dq_ts``, add the column, append again with it set."""
    store = new_store(spark, "quarantine-add-column")
    layer, table = store.layers.silver, FEEDS["events"].quarantine_table
    events, _ = fact_rejects(spark, tables_dir, as_of)
    store.add_columns(layer, table, [T.StructField("dq_ts", T.TimestampType())])  # no table yet: no-op
    store.append_run(events, layer, table, "before")
    store.add_columns(layer, table, [T.StructField("dq_ts", T.TimestampType())])
    store.add_columns(layer, table, [T.StructField("dq_ts", T.TimestampType())])  # already there: no-op
    store.append_run(silver.quarantine_rows(events, RunContext(as_of, "after")).drop("dq_run_id"),
                     layer, table, "after")
    return (store.read(layer, table)
            .select("batch_id", "event_type", "event_time", DQ_RULE, F.col("dq_ts").isNotNull().alias("has_ts")))


# -- gold -------------------------------------------------------------------------------------
def _silver_for_facts(spark, tables_dir, label, as_of):
    raw = RawTables(spark, tables_dir)
    store, ctx = new_store(spark, label), RunContext(as_of)
    headers = silver.publish_feed(store, ctx, FEEDS["batch_header"], raw.batch_headers)
    return raw, store, ctx, headers


def gold_quality_event_fact(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Published gold fact: clean events joined to clean headers, header lineage kept."""
    raw, store, ctx, headers = _silver_for_facts(spark, tables_dir, "gold-event-fact", as_of)
    events = silver.publish_feed(store, ctx, FEEDS["events"], raw.events, headers)
    return store.publish(gold.quality_event_fact(headers, events), store.layers.gold, gold.EVENT_FACT, ctx.run_id)


def gold_qc_test_fact(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Published gold fact: clean QC tests joined to clean headers."""
    raw, store, ctx, headers = _silver_for_facts(spark, tables_dir, "gold-qc-fact", as_of)
    tests = silver.publish_feed(store, ctx, FEEDS["qc_tests"], raw.qc_tests, headers)
    return store.publish(gold.qc_test_fact(headers, tests), store.layers.gold, gold.QC_FACT, ctx.run_id)


def gold_daily_oos_kpi(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Published daily OOS KPI: clean events typed exactly OOS per UTC day, site and product."""
    raw, store, ctx, headers = _silver_for_facts(spark, tables_dir, "gold-kpi", as_of)
    events = silver.publish_feed(store, ctx, FEEDS["events"], raw.events, headers)
    fact = store.publish(gold.quality_event_fact(headers, events), store.layers.gold, gold.EVENT_FACT, ctx.run_id)
    return store.publish(gold.daily_oos_kpi(fact), store.layers.gold, gold.KPI_DAILY_OOS, ctx.run_id)


def gold_dimension_counts(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Publish the three gold dimensions from their silver tables; row count per gold table."""
    raw = RawTables(spark, tables_dir)
    store, ctx = new_store(spark, "gold-dimensions"), RunContext(as_of)
    sites = silver.publish_feed(store, ctx, FEEDS["site"], raw.sites)
    silver.publish_feed(store, ctx, FEEDS["equipment"], raw.equipment, sites)
    silver.publish_product_dimension(store, ctx, raw.product_master, raw.product_attributes)
    return store.row_counts(gold.publish_dimensions(store, ctx)).drop("layer")


def batch_header_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Any ``n`` rows of the raw batch headers, for a quick look at a delivery."""
    return preview(read_table(spark, tables_dir, "batch_header_raw"), n)
