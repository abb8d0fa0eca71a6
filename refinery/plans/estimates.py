"""Cheap estimates over the feeds: sketch-based distinct counts, quantiles and heavy hitters.

These use Spark's mergeable aggregate sketches (DataSketches HLL via ``hll_sketch_agg`` for distinct
counts and Greenwald-Khanna summaries via ``percentile_approx`` for quantiles). Sketches are
combined map-side, so their memory is bounded per group whatever the data size, and a hot group
costs no more than any other. HLL sketches count small sets exactly and keep a compact binary
buffer, so even a fine-grained sketch stays cheap per group.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.parsing import parse_utc_timestamp, utc_date, utc_literal
from refinery.plans.context import DEFAULT_AS_OF
from refinery.plans.reports import clean_events, clean_tests
from refinery.sources.raw import RawTables

# log2 of the HLL sketch size: relative error about 1.04 / sqrt(2 ** lg_k).
DAILY_BATCHES_LG_K = 12
FEED_KEYS_LG_K = 16
# Rank accuracy of the quantile summaries: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Key columns, as delivered text, whose repeats make a duplicate in each raw feed.
RAW_KEYS = {
    "dim_site_raw": ("site_id",),
    "dim_equipment_raw": ("equipment_id",),
    "dim_product_master_raw": ("product_id",),
    "dim_product_attributes_raw": ("product_id",),
    "batch_header_raw": ("batch_id",),
    "fact_events_src_raw": ("batch_id", "event_type", "event_time"),
    "fact_qc_tests_src_raw": ("batch_id", "test_name", "test_time"),
}


def _distinct_estimate(value: F.Column, lg_k: int) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).cast("bigint")


def _quantiles(value: str, probabilities: list[float]) -> F.Column:
    return F.percentile_approx(value, probabilities, QUANTILE_ACCURACY)


def distinct_batches_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC event day: exact row count and estimated distinct batches (about 1% error)."""
    events = RawTables(spark, tables_dir).events
    timed = events.select("batch_id", parse_utc_timestamp("event_time").alias("t")).where(
        F.col("batch_id").isNotNull() & F.col("t").isNotNull())
    return (timed.groupBy(utc_date("t").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("events"),
                 _distinct_estimate(F.col("batch_id"), DAILY_BATCHES_LG_K).alias("batches_est")))


def event_value_quantiles(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Median and 95th percentile of clean event values per exact event type."""
    events = clean_events(RawTables(spark, tables_dir), as_of).where(F.col("event_value").isNotNull())
    q = _quantiles("event_value", [0.5, 0.95])
    return (events.groupBy("event_type").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("event_type", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")))


def qc_result_quantiles(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """5th, 50th and 95th percentiles of numeric clean QC results per exact test name."""
    tests = clean_tests(RawTables(spark, tables_dir), as_of).where(F.col("result_value").isNotNull())
    q = _quantiles("result_value", [0.05, 0.5, 0.95])
    return (tests.groupBy("test_name").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("test_name", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p95")))


def duplicate_rate_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw feed: rows with a complete key, estimated distinct keys, and the implied duplicate rate."""
    raw = RawTables(spark, tables_dir)
    parts = []
    for table, keys in RAW_KEYS.items():
        complete = raw[table].dropna(subset=list(keys))
        key = F.to_json(F.array(*keys)) if len(keys) > 1 else F.col(keys[0])
        parts.append(complete.agg(F.count(F.lit(1)).alias("rows"),
                                  _distinct_estimate(key, FEED_KEYS_LG_K).alias("keys_est"))
                     .select(F.lit(table).alias("feed"), "rows", "keys_est"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("dup_rate_est", F.lit(1.0) - F.col("keys_est") / F.col("rows"))


# Top list size and the share of clean events a batch must hold to be listed.
TOP_BATCHES = 20
TOP_BATCH_MIN_SHARE = 0.005


def top_event_batches(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The batches holding the most clean events (at most 20, each with at least 0.5% of them).

    Counts per batch are exact partial aggregates, so a batch holding a third of all events is
    combined map-side; the threshold is a scalar subquery and the top list a distributed top-k.
    """
    events = clean_events(RawTables(spark, tables_dir), as_of).select("batch_id")
    total = events.select(F.count(F.lit(1)).alias("n")).scalar()
    counts = events.groupBy("batch_id").agg(F.count(F.lit(1)).alias("events_est"))
    return (counts.where(F.col("events_est") >= total * F.lit(TOP_BATCH_MIN_SHARE))
            .orderBy(F.col("events_est").desc(), F.col("batch_id")).limit(TOP_BATCHES))


def arrival_lag_quantiles(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per UTC load day: events timed no later than ``as_of``, median and 99th percentile lag in hours."""
    events = RawTables(spark, tables_dir).events
    timed = events.select(parse_utc_timestamp("event_time").alias("t"), "ingest_ts").where(
        F.col("t").isNotNull() & (F.col("t") <= utc_literal(as_of)))
    lag = ((F.unix_micros("ingest_ts") - F.unix_micros("t")) / F.lit(3_600_000_000.0)).alias("lag_hours")
    q = _quantiles("lag_hours", [0.5, 0.99])
    return (timed.select(utc_date("ingest_ts").alias("load_date"), lag)
            .groupBy("load_date").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("load_date", "n", F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p99_hours")))

