"""Operational reports over the raw feeds: data-quality scorecards, lateness, coverage and KPIs.

Every report takes ``(spark, tables_dir)`` and returns a lazy DataFrame; nothing is written.
Reports that join facts to headers aggregate the facts per batch first, so a batch holding a large
share of all events is reduced map-side before any shuffle or join.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.parsing import month_start, parse_plain_double, parse_utc_timestamp, utc_date, utc_literal
from refinery.operators.quality import DQ_RULE, NotNull, Unique, split, tag
from refinery.plans.context import DEFAULT_AS_OF
from refinery.plans.feeds import BATCH_HEADER, EQUIPMENT, EVENTS, FEEDS, QC_TESTS, SITE
from refinery.plans.gold import OOS
from refinery.plans.silver import clean_feed, product_dimension, tag_feed
from refinery.sources.raw import RawTables

RULES = ("not_null", "duplicate", "future", "orphan")
_DAY_MICROS = 86_400_000_000


def _count() -> Column:
    return F.count(F.lit(1))


# -- clean inputs (pure) -----------------------------------------------------------------------
def clean_headers(raw: RawTables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return clean_feed(BATCH_HEADER, raw.batch_headers, as_of)[0]


def clean_events(raw: RawTables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return clean_feed(EVENTS, raw.events, as_of, raw.batch_headers)[0]


def clean_tests(raw: RawTables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return clean_feed(QC_TESTS, raw.qc_tests, as_of, raw.batch_headers)[0]


def clean_equipment(raw: RawTables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return clean_feed(EQUIPMENT, raw.equipment, as_of, raw.sites)[0]


def _tag_all(raw: RawTables, as_of: datetime) -> dict[str, DataFrame]:
    parents = {"site": raw.sites, "batch_header": raw.batch_headers}
    return {name: tag_feed(feed, raw[feed.raw_table], as_of,
                           parents[feed.reference[1]] if feed.reference else None)
            for name, feed in FEEDS.items()}


def daily_oos_from_events(events: DataFrame, headers: DataFrame) -> DataFrame:
    """Daily OOS KPI from clean events and clean headers, aggregating per batch before the join."""
    per_batch = (events.where(F.col("event_type") == F.lit(OOS))
                 .groupBy("batch_id", utc_date("event_time").alias("event_date"))
                 .agg(_count().alias("n")))
    return (per_batch.join(headers.select("batch_id", "site_id", "product_id"), "batch_id")
            .groupBy("event_date", "site_id", "product_id")
            .agg(F.sum("n").cast("bigint").alias("oos_count")))


def out_of_limit_tests(tests: DataFrame) -> DataFrame:
    """Clean tests whose numeric result lies strictly outside a non-NULL limit, with ``side``."""
    low = F.col("lower_limit").isNotNull() & (F.col("result_value") < F.col("lower_limit"))
    high = F.col("upper_limit").isNotNull() & (F.col("result_value") > F.col("upper_limit"))
    return (tests.where(F.col("result_value").isNotNull() & (low | high))
            .select("batch_id", "test_name", "test_time", "result_value", "lower_limit", "upper_limit",
                    F.when(low, F.lit("low")).otherwise(F.lit("high")).alias("side")))


# -- reports -----------------------------------------------------------------------------------
def reject_summary(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per feed and rule: rows rejected, with the feed's input and clean row counts."""
    raw = RawTables(spark, tables_dir)
    parts = [tagged.groupBy(F.lit(FEEDS[name].raw_table).alias("feed"), DQ_RULE).agg(_count().alias("n"))
             for name, tagged in _tag_all(raw, as_of).items()]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    totals = counts.groupBy("feed").agg(
        F.sum("n").cast("bigint").alias("input_rows"),
        F.sum(F.when(F.col(DQ_RULE).isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("clean_rows"))
    return (counts.where(F.col(DQ_RULE).isNotNull()).join(totals, "feed")
            .select("feed", DQ_RULE, F.col("n").cast("bigint").alias("rejected"), "input_rows", "clean_rows"))


def rejects_by_source_file(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per event landing file: rows delivered, rows rejected by each rule, clean rows."""
    raw = RawTables(spark, tables_dir)
    tagged = tag_feed(EVENTS, raw.events, as_of, raw.batch_headers)
    rule_counts = [F.count(F.when(F.col(DQ_RULE) == F.lit(r), 1)).alias(r) for r in RULES]
    return (tagged.groupBy("source_file")
            .agg(F.min("ingest_ts").alias("ingest_ts"), _count().alias("rows"), *rule_counts,
                 F.count(F.when(F.col(DQ_RULE).isNull(), 1)).alias("clean")))


def duplicate_event_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event business keys held by more than one row: how often, in how many files, conflicting values."""
    raw = RawTables(spark, tables_dir).events
    events = raw.select("batch_id", "event_type", parse_utc_timestamp("event_time").alias("event_time"),
                        parse_plain_double("event_value").alias("event_value"), "source_file")
    keys = EVENTS.unique_key
    complete = events.where(F.col("batch_id").isNotNull() & F.col("event_type").isNotNull()
                            & F.col("event_time").isNotNull()).withColumn("key_hash", F.xxhash64(*keys))
    # Nearly all keys are single. Counting them by a short hash first keeps them out of the distinct counts, whose
    # tables would hold every row three times. Keys that only share a hash are dropped by their own row count.
    repeated = complete.groupBy("key_hash").agg(_count().alias("n")).where(F.col("n") > 1).select("key_hash")
    return (complete.join(repeated, "key_hash", "left_semi").groupBy(*keys)
            .agg(_count().alias("n_rows"), F.countDistinct("source_file").alias("n_files"),
                 F.countDistinct("event_value").alias("n_values"))
            .where(F.col("n_rows") > 1)
            .withColumn("conflicting", F.col("n_values") > 1))


def orphan_batch_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch keys referenced by raw events or QC tests that no raw batch header carries."""
    raw = RawTables(spark, tables_dir)

    def per_batch(df: DataFrame, n: str, first: str) -> DataFrame:
        return (df.where(F.col("batch_id").isNotNull()).groupBy("batch_id")
                .agg(_count().alias(n), F.min("ingest_ts").alias(first)))

    known = raw.batch_headers.select("batch_id").where(F.col("batch_id").isNotNull()).distinct()
    refs = per_batch(raw.events, "event_rows", "e_first").join(
        per_batch(raw.qc_tests, "test_rows", "t_first"), "batch_id", "full")
    return (refs.join(known, "batch_id", "left_anti")
            .select("batch_id", F.coalesce("event_rows", F.lit(0)).cast("bigint").alias("event_rows"),
                    F.coalesce("test_rows", F.lit(0)).cast("bigint").alias("test_rows"),
                    F.least("e_first", "t_first").alias("first_seen")))


def late_arrivals_by_day(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per UTC event day: events loaded within a day, within a week, and later."""
    events = RawTables(spark, tables_dir).events
    t = parse_utc_timestamp("event_time")
    timed = events.select(t.alias("event_time"), "ingest_ts").where(
        F.col("event_time").isNotNull() & (F.col("event_time") <= utc_literal(as_of)))
    lag = F.unix_micros("ingest_ts") - F.unix_micros("event_time")
    day, week = F.lit(_DAY_MICROS), F.lit(7 * _DAY_MICROS)
    return (timed.groupBy(utc_date("event_time").alias("event_date"))
            .agg(_count().alias("events"),
                 F.count(F.when(lag <= day, 1)).alias("within_1d"),
                 F.count(F.when((lag > day) & (lag <= week), 1)).alias("within_7d"),
                 F.count(F.when(lag > week, 1)).alias("later")))


def events_daily_by_type(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Clean events per UTC day, header site and exact event type."""
    raw = RawTables(spark, tables_dir)
    per_batch = (clean_events(raw, as_of)
                 .groupBy("batch_id", utc_date("event_time").alias("event_date"), "event_type")
                 .agg(_count().alias("n")))
    return (per_batch.join(clean_headers(raw, as_of).select("batch_id", "site_id"), "batch_id")
            .groupBy("event_date", "site_id", "event_type").agg(F.sum("n").cast("bigint").alias("events")))


def qc_out_of_limits(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Clean QC tests with a numeric result below the lower or above the upper limit."""
    return out_of_limit_tests(clean_tests(RawTables(spark, tables_dir), as_of))


def batch_activity_counts(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per clean batch: clean events, OOS events and clean QC tests (0 when none)."""
    raw = RawTables(spark, tables_dir)
    events = clean_events(raw, as_of).groupBy("batch_id").agg(
        _count().alias("events"), F.count(F.when(F.col("event_type") == F.lit(OOS), 1)).alias("oos_events"))
    tests = clean_tests(raw, as_of).groupBy("batch_id").agg(_count().alias("tests"))
    return (clean_headers(raw, as_of).select("batch_id", "site_id", "product_id")
            .join(events, "batch_id", "left").join(tests, "batch_id", "left")
            .select("batch_id", "site_id", "product_id",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("events", "oos_events", "tests")]))


def equipment_batch_counts(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per clean equipment item: its site and the number of clean batches that ran on it."""
    raw = RawTables(spark, tables_dir)
    batches = (clean_headers(raw, as_of).where(F.col("equipment_id").isNotNull())
               .groupBy("equipment_id").agg(_count().alias("batches")))
    return (clean_equipment(raw, as_of).select("equipment_id", "site_id").join(batches, "equipment_id", "left")
            .select("equipment_id", "site_id", F.coalesce("batches", F.lit(0)).cast("bigint").alias("batches")))


def product_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with a master row but no attributes ('no_attributes'), or the reverse ('no_master')."""
    raw = RawTables(spark, tables_dir)

    def ids(df: DataFrame, flag: str) -> DataFrame:
        return df.select("product_id").where(F.col("product_id").isNotNull()).distinct().withColumn(flag, F.lit(True))

    both = ids(raw.product_master, "in_master").join(ids(raw.product_attributes, "in_attributes"), "product_id", "full")
    return (both.where(F.col("in_master").isNull() | F.col("in_attributes").isNull())
            .select("product_id", F.when(F.col("in_master").isNull(), F.lit("no_master"))
                    .otherwise(F.lit("no_attributes")).alias("gap")))


def kpi_daily_oos(raw: RawTables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return daily_oos_from_events(clean_events(raw, as_of), clean_headers(raw, as_of))


def kpi_daily_oos_named(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The daily OOS KPI with site name, product name and dosage form for reporting."""
    raw = RawTables(spark, tables_dir)
    sites, _ = split(tag(SITE.conform.apply(raw.sites), [NotNull(("site_id",)), Unique(("site_id",))]))
    master, _ = clean_feed(FEEDS["product_master"], raw.product_master, as_of)
    attributes, _ = clean_feed(FEEDS["product_attributes"], raw.product_attributes, as_of)
    products = product_dimension(master, attributes, as_of).select("product_id", "product_name", "dosage_form")
    return (kpi_daily_oos(raw, as_of)
            .join(sites.select("site_id", "site_name"), "site_id", "left")
            .join(products, "product_id", "left")
            .select("event_date", "site_id", "site_name", "product_id", "product_name", "dosage_form", "oos_count"))


def kpi_oos_by_site_month(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Monthly OOS counts per site rolled up from the daily KPI, with distinct products and days."""
    kpi = kpi_daily_oos(RawTables(spark, tables_dir), as_of)
    return (kpi.groupBy(month_start("event_date").alias("month"), "site_id")
            .agg(F.sum("oos_count").cast("bigint").alias("oos_count"),
                 F.countDistinct("product_id").alias("products"), F.countDistinct("event_date").alias("days")))


def header_reference_gaps(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Clean headers whose site, product or equipment is missing (NULL) or unknown."""
    raw = RawTables(spark, tables_dir)

    def known(df: DataFrame, col: str, flag: str) -> DataFrame:
        return df.select(F.col(col).alias(col)).where(F.col(col).isNotNull()).distinct().withColumn(flag, F.lit(True))

    def problem(col: str, flag: str) -> Column:
        return (F.when(F.col(col).isNull(), F.lit("missing"))
                .when(F.col(flag).isNull(), F.lit("unknown")))

    checked = (clean_headers(raw, as_of).select("batch_id", "site_id", "product_id", "equipment_id")
               .join(known(raw.sites, "site_id", "site_ok"), "site_id", "left")
               .join(known(raw.product_master, "product_id", "product_ok"), "product_id", "left")
               .join(known(clean_equipment(raw, as_of), "equipment_id", "equipment_ok"), "equipment_id", "left")
               .select("batch_id", problem("site_id", "site_ok").alias("site_problem"),
                       problem("product_id", "product_ok").alias("product_problem"),
                       problem("equipment_id", "equipment_ok").alias("equipment_problem")))
    return checked.where(F.col("site_problem").isNotNull() | F.col("product_problem").isNotNull()
                         | F.col("equipment_problem").isNotNull())


def oos_vs_qc_failures(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per clean batch: OOS events reported against out-of-limit QC tests, and whether they agree."""
    raw = RawTables(spark, tables_dir)
    oos = (clean_events(raw, as_of).where(F.col("event_type") == F.lit(OOS))
           .groupBy("batch_id").agg(_count().alias("oos_events")))
    failed = out_of_limit_tests(clean_tests(raw, as_of)).groupBy("batch_id").agg(_count().alias("failed_tests"))
    per_batch = oos.join(failed, "batch_id", "full").join(
        clean_headers(raw, as_of).select("batch_id"), "batch_id", "left_semi")
    o = F.coalesce("oos_events", F.lit(0)).cast("bigint")
    f = F.coalesce("failed_tests", F.lit(0)).cast("bigint")
    return per_batch.select(
        "batch_id", o.alias("oos_events"), f.alias("failed_tests"),
        F.when((o > 0) & (f > 0), F.lit("both")).when(o > 0, F.lit("events_only"))
        .otherwise(F.lit("tests_only")).alias("agreement"))


# Load time before which event rows count in the earlier run of the restatement report.
RESTATEMENT_CUTOFF = datetime.fromisoformat("2024-10-01T00:00:00+00:00")


def kpi_late_data_restatement(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                              loaded_before: datetime = RESTATEMENT_CUTOFF) -> DataFrame:
    """KPI groups whose count changes between a run on rows loaded before a cutoff and a run on all rows."""
    raw = RawTables(spark, tables_dir)
    headers = clean_headers(raw, as_of)
    early_events = raw.events.where(F.col("ingest_ts") < utc_literal(loaded_before))
    early = clean_feed(EVENTS, early_events, as_of, raw.batch_headers)[0]
    keys = ["event_date", "site_id", "product_id"]
    before = daily_oos_from_events(early, headers).select(
        *[F.col(k).alias(f"b_{k}") for k in keys], F.col("oos_count").alias("before"))
    after = daily_oos_from_events(clean_events(raw, as_of), headers).withColumnRenamed("oos_count", "after")
    cond = (F.col("b_event_date") == F.col("event_date")) & F.col("b_site_id").eqNullSafe(F.col("site_id")) \
        & F.col("b_product_id").eqNullSafe(F.col("product_id"))
    b = F.coalesce("before", F.lit(0)).cast("bigint")
    a = F.coalesce("after", F.lit(0)).cast("bigint")
    return (before.join(after, cond, "full")
            .select(*[F.coalesce(f"b_{k}", k).alias(k) for k in keys],
                    b.alias("before"), a.alias("after"), (a - b).alias("change"))
            .where(F.col("before") != F.col("after")))


def oos_rate_by_equipment(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per clean equipment item: clean batches run on it, how many reported an OOS event, the rate."""
    raw = RawTables(spark, tables_dir)
    oos_batches = (clean_events(raw, as_of).where(F.col("event_type") == F.lit(OOS))
                   .select("batch_id").distinct().withColumn("oos", F.lit(1)))
    per_equipment = (clean_headers(raw, as_of).where(F.col("equipment_id").isNotNull())
                     .select("batch_id", "equipment_id").join(oos_batches, "batch_id", "left")
                     .groupBy("equipment_id")
                     .agg(_count().alias("batches"), F.count("oos").alias("oos_batches")))
    b = F.coalesce("batches", F.lit(0)).cast("bigint")
    o = F.coalesce("oos_batches", F.lit(0)).cast("bigint")
    return (clean_equipment(raw, as_of).select("equipment_id", "site_id")
            .join(per_equipment, "equipment_id", "left")
            .select("equipment_id", "site_id", b.alias("batches"), o.alias("oos_batches"),
                    F.when(b > 0, o / b).alias("oos_rate")))


def rejects_by_load_day(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per raw feed and UTC load day: rows delivered, rows rejected, and the rejected share."""
    raw = RawTables(spark, tables_dir)
    parts = [tagged.groupBy(F.lit(FEEDS[name].raw_table).alias("feed"), utc_date("ingest_ts").alias("load_date"))
             .agg(_count().alias("rows"), F.count(F.col(DQ_RULE)).alias("rejected"))
             for name, tagged in _tag_all(raw, as_of).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("reject_share", F.col("rejected") / F.col("rows"))


def qc_failure_rate_by_test(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per exact test name: clean tests with a numeric result, how many fell below or above their
    limits, and the failure rate, to review limits next to the result quantiles."""
    tests = clean_tests(RawTables(spark, tables_dir), as_of).where(F.col("result_value").isNotNull())
    r = F.col("result_value")
    low = F.col("lower_limit").isNotNull() & (r < F.col("lower_limit"))
    high = F.col("upper_limit").isNotNull() & (r > F.col("upper_limit"))
    return (tests.groupBy("test_name")
            .agg(_count().alias("tests"), F.count(F.when(low, 1)).alias("low"),
                 F.count(F.when(high & ~low, 1)).alias("high"))
            .withColumn("failure_rate", (F.col("low") + F.col("high")) / F.col("tests")))
