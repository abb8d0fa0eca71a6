"""Silver to gold: dimensions, the two facts sharing the batch header, and the daily OOS KPI."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.operators.star import build_fact, daily_count
from refinery.plans.context import RunContext
from refinery.plans.feeds import FEEDS
from refinery.plans.silver import PRODUCT_DIMENSION
from refinery.sources.tables import TableStore

# Gold table <- silver table, for the dimensions copied unchanged.
GOLD_DIMENSIONS = (("dim_product", PRODUCT_DIMENSION), ("dim_equipment", "dim_equipment_sl"),
                   ("dim_site", "dim_site_sl"))
EVENT_FACT = "fact_batch_quality_events"
QC_FACT = "fact_batch_qc_tests"
KPI_DAILY_OOS = "kpi_daily_oos"
OOS = "OOS"


def quality_event_fact(headers: DataFrame, events: DataFrame) -> DataFrame:
    """One row per clean event with its clean header; the header's lineage columns survive."""
    return build_fact(headers, events, "batch_id")


def qc_test_fact(headers: DataFrame, tests: DataFrame) -> DataFrame:
    """One row per clean QC test with its clean header."""
    return build_fact(headers, tests, "batch_id")


def daily_oos_kpi(event_fact: DataFrame) -> DataFrame:
    """Events typed exactly ``OOS`` per UTC day, site and product; days without any have no row."""
    return daily_count(event_fact.select("event_type", "event_time", "site_id", "product_id"),
                       "event_time", ["site_id", "product_id"], where=F.col("event_type") == F.lit(OOS),
                       date_col="event_date", count_col="oos_count")


def publish_dimensions(store: TableStore, ctx: RunContext) -> list[tuple[str, str]]:
    """Copy the silver dimensions to gold unchanged; returns the gold ``(layer, table)`` names."""
    for gold_name, silver_name in GOLD_DIMENSIONS:
        store.publish(store.read(store.layers.silver, silver_name), store.layers.gold, gold_name, ctx.run_id)
    return [(store.layers.gold, g) for g, _ in GOLD_DIMENSIONS]


def publish_facts(store: TableStore, ctx: RunContext) -> DataFrame:
    """Build and publish both facts and the KPI from the published silver tables; returns the KPI."""
    silver = store.layers.silver
    headers = store.read(silver, FEEDS["batch_header"].silver_table)
    events = store.read(silver, FEEDS["events"].silver_table)
    tests = store.read(silver, FEEDS["qc_tests"].silver_table)
    fact = store.publish(quality_event_fact(headers, events), store.layers.gold, EVENT_FACT, ctx.run_id)
    store.publish(qc_test_fact(headers, tests), store.layers.gold, QC_FACT, ctx.run_id)
    return store.publish(daily_oos_kpi(fact), store.layers.gold, KPI_DAILY_OOS, ctx.run_id)


def run_gold(store: TableStore, ctx: RunContext) -> DataFrame:
    """Publish the gold dimensions and, side by side, the facts and the KPI; returns the KPI."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=2) as pool:
        dimensions = pool.submit(publish_dimensions, store, ctx)
        kpi = pool.submit(publish_facts, store, ctx)
        dimensions.result()
        return kpi.result()
