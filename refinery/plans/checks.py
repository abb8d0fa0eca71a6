"""Row-level views of the data-quality steps, read straight from a folder of raw tables.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame without writing anything:
the standardised feeds, single-rule pass/fail splits, the tagged rule chain and the combined
rejects of both fact feeds. They show what the silver jobs decide, row by row.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.operators.quality import DQ_RULE, NotFuture, NotNull, References, Unique, check, first_loaded, split, union_rejects
from refinery.plans.context import DEFAULT_AS_OF
from refinery.plans.feeds import EQUIPMENT, EVENTS, QC_TESTS
from refinery.plans.silver import tag_feed
from refinery.sources.raw import RawTables

_EVENT_VIEW = ("batch_id", "event_type", "event_time", "source_file", "ingest_ts")


def standardized_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw events with working types: exact text keys, UTC times, plain-decimal measures."""
    return EVENTS.conform.apply(RawTables(spark, tables_dir).events)


def standardized_qc_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw QC tests with working types; word and below-limit results become NULL."""
    return QC_TESTS.conform.apply(RawTables(spark, tables_dir).qc_tests)


def events_not_null_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event with ``passed``: false when batch, type or parsed time is missing."""
    return check(standardized_events(spark, tables_dir), NotNull(EVENTS.required)).select(*_EVENT_VIEW, "passed")


def events_not_future_check(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every event with ``passed``: false when its time lies after ``as_of`` (NULL passes)."""
    rule = NotFuture("event_time", as_of)
    return check(standardized_events(spark, tables_dir), rule).select(*_EVENT_VIEW, "passed")


def events_batch_reference_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event with ``passed``: false when its batch is not among the batch headers."""
    raw = RawTables(spark, tables_dir)
    rule = References("batch_id", raw.batch_headers, "batch_id")
    return check(standardized_events(spark, tables_dir), rule).select(*_EVENT_VIEW, "passed")


def equipment_site_reference_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw equipment row with ``passed``: false when it names a site no site row has."""
    raw = RawTables(spark, tables_dir)
    rule = References("site_id", raw.sites, "site_id")
    return (check(EQUIPMENT.conform.apply(raw.equipment), rule)
            .select("equipment_id", "site_id", "source_file", "ingest_ts", "passed"))


def event_key_survivors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event business key: how many complete rows carry it and which one is kept."""
    events = standardized_events(spark, tables_dir)
    complete = events.where(F.col("batch_id").isNotNull() & F.col("event_type").isNotNull()
                            & F.col("event_time").isNotNull())
    survivors = first_loaded(complete, Unique(EVENTS.unique_key).keys)
    return survivors.select(*EVENTS.unique_key, "n_rows", "kept_source_file", "kept_ingest_ts")


def tagged_events(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every event with ``dq_rule``: the first of not_null, duplicate, future, orphan it fails."""
    raw = RawTables(spark, tables_dir)
    return tag_feed(EVENTS, raw.events, as_of, raw.batch_headers).select(*_EVENT_VIEW, DQ_RULE)


def fact_rejects(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """Rejected event rows and rejected QC-test rows, each with its own columns and ``dq_rule``."""
    raw = RawTables(spark, tables_dir)
    _, events = split(tag_feed(EVENTS, raw.events, as_of, raw.batch_headers))
    _, tests = split(tag_feed(QC_TESTS, raw.qc_tests, as_of, raw.batch_headers))
    return events, tests


def combined_fact_rejects(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Event and QC-test rejects in one frame by column name, NULL where a side lacks a column."""
    events, tests = fact_rejects(spark, tables_dir, as_of)
    combined = union_rejects(events.select("batch_id", "event_type", "event_time", DQ_RULE, "source_file"),
                             tests.select("batch_id", "test_name", "test_time", DQ_RULE, "source_file"))
    return combined.select("batch_id", "event_type", "event_time", "test_name", "test_time", DQ_RULE, "source_file")
