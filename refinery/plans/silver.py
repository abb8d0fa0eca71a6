"""Bronze to silver: standardise each feed, tag it with its rule chain, split, publish.

Pure transforms (``tag_feed``, ``clean_feed``, ``product_dimension``) do no I/O. The job
``publish_feed`` materialises the tagged frame once, appends the rejects to the feed's quarantine
(replacing an earlier attempt of the same run id) and only then replaces the silver table, so a
failed run never publishes clean rows without their rejects.
"""

from __future__ import annotations

from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.functions.parsing import utc_literal
from refinery.operators.quality import DQ_RULE, split, tag
from refinery.operators.star import enrich
from refinery.plans.context import RunContext
from refinery.plans.feeds import FEEDS, PRODUCT_ATTRIBUTES, PRODUCT_MASTER, Feed
from refinery.sources.tables import TableStore

PRODUCT_DIMENSION = "dim_product_sl"


def tag_feed(feed: Feed, raw: DataFrame, as_of: datetime, parent: DataFrame | None = None) -> DataFrame:
    """Standardised feed rows plus ``dq_rule``, the first rule failed (NULL when clean)."""
    return tag(feed.conform.apply(raw), feed.rules(as_of, parent))


def clean_feed(feed: Feed, raw: DataFrame, as_of: datetime,
               parent: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """``(clean, rejects)`` of one feed; rejects carry ``dq_rule``."""
    return split(tag_feed(feed, raw, as_of, parent))


def product_dimension(master: DataFrame, attributes: DataFrame, as_of: datetime) -> DataFrame:
    """Every master product with its attributes (NULL when none), stamped ``dim_load_ts = as_of``.

    Pass cleaned inputs (one row per ``product_id``) for the published dimension; raw inputs give
    the uncleaned variant, where repeated ids multiply rows.
    """
    return (
        enrich(master.select("product_id", "product_name", "dosage_form"),
               attributes.select("product_id", "strength", "container"), "product_id")
        .select("product_id", "product_name", "dosage_form", "strength", "container",
                utc_literal(as_of).alias("dim_load_ts"))
    )


def quarantine_rows(rejects: DataFrame, ctx: RunContext) -> DataFrame:
    """Rejects as stored in a quarantine: the row, ``dq_rule``, run id and run time."""
    return rejects.withColumn("dq_run_id", F.lit(ctx.run_id)).withColumn("dq_ts", utc_literal(ctx.as_of))


def publish_feed(store: TableStore, ctx: RunContext, feed: Feed, raw: DataFrame,
                 parent: DataFrame | None = None) -> DataFrame:
    """Run one feed's silver step: append rejects to its quarantine, then publish clean rows.

    Returns the published silver table, or the clean rows when the feed has no silver table.
    """
    tagged = tag_feed(feed, raw, ctx.as_of, parent).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        clean, rejects = split(tagged)
        store.append_run(quarantine_rows(rejects, ctx), store.layers.silver, feed.quarantine_table, ctx.run_id)
        if feed.silver_table is None:
            return clean
        return store.publish(clean, store.layers.silver, feed.silver_table, ctx.run_id)
    finally:
        tagged.unpersist()


def publish_product_dimension(store: TableStore, ctx: RunContext, master_raw: DataFrame,
                              attributes_raw: DataFrame) -> DataFrame:
    """Quarantine master and attribute rejects, then publish the product dimension."""
    master = publish_feed(store, ctx, PRODUCT_MASTER, master_raw)
    attributes = publish_feed(store, ctx, PRODUCT_ATTRIBUTES, attributes_raw)
    return store.publish(product_dimension(master, attributes, ctx.as_of),
                         store.layers.silver, PRODUCT_DIMENSION, ctx.run_id)


def run_silver(store: TableStore, ctx: RunContext, bronze: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All silver steps in dependency order; ``bronze`` maps raw table names to DataFrames.

    Sites come before equipment and the batch header before events and QC tests, because each
    reference check reads its parent's published silver table. The three independent chains
    (sites and equipment, the product dimension, headers and their facts) run concurrently, so the
    small dimension jobs do not leave the cluster idle while the facts wait; events and QC tests
    also run side by side once the headers are published.
    """
    from concurrent.futures import ThreadPoolExecutor

    def sites_and_equipment():
        sites = publish_feed(store, ctx, FEEDS["site"], bronze["dim_site_raw"])
        return {"site": sites,
                "equipment": publish_feed(store, ctx, FEEDS["equipment"], bronze["dim_equipment_raw"], sites)}

    def products():
        return {"product": publish_product_dimension(store, ctx, bronze["dim_product_master_raw"],
                                                     bronze["dim_product_attributes_raw"])}

    def headers_and_facts(pool):
        headers = publish_feed(store, ctx, FEEDS["batch_header"], bronze["batch_header_raw"])
        events = pool.submit(publish_feed, store, ctx, FEEDS["events"], bronze["fact_events_src_raw"], headers)
        tests = pool.submit(publish_feed, store, ctx, FEEDS["qc_tests"], bronze["fact_qc_tests_src_raw"], headers)
        return {"batch_header": headers, "events": events.result(), "qc_tests": tests.result()}

    out: dict[str, DataFrame] = {}
    with ThreadPoolExecutor(max_workers=2) as facts_pool, ThreadPoolExecutor(max_workers=3) as pool:
        chains = [pool.submit(sites_and_equipment), pool.submit(products), pool.submit(headers_and_facts, facts_pool)]
        for chain in chains:
            out.update(chain.result())
    return out


__all__ = [
    "DQ_RULE",
    "PRODUCT_DIMENSION",
    "clean_feed",
    "product_dimension",
    "publish_feed",
    "publish_product_dimension",
    "quarantine_rows",
    "run_silver",
    "tag_feed",
]
