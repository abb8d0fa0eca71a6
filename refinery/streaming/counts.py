"""Streaming counts: the daily OOS KPI and hourly event counts kept current from clean events,
and raw daily event counts with a watermark that closes days and releases their state.

The KPI and hourly counts are kept as per-batch deltas appended by the silver stream (one
partition per micro-batch, replaced on replay); the current value is their sum, so an event that
arrives months late simply adds to its own day or hour.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from refinery.functions.parsing import parse_utc_timestamp, utc_date, utc_hour_start, utc_literal
from refinery.plans.reports import daily_oos_from_events
from refinery.sources.tables import TableStore

KPI_DELTAS = "kpi_daily_oos_deltas"
HOURLY_DELTAS = "hourly_event_count_deltas"
DAILY_UPDATES = "daily_event_count_updates"


def oos_kpi_delta(headers: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Per batch of clean events: its contribution to the daily OOS KPI (late days included)."""
    return lambda clean: daily_oos_from_events(clean, headers)


def hourly_delta(clean: DataFrame) -> DataFrame:
    """Per batch of clean events: counts per UTC hour and exact event type."""
    return (clean.groupBy(utc_hour_start("event_time").alias("window_start"), "event_type")
            .agg(F.count(F.lit(1)).alias("events")))


def kpi_from_deltas(store: TableStore) -> DataFrame:
    """The current daily OOS KPI: the sum of every processed batch's contribution."""
    return (store.read(store.layers.gold, KPI_DELTAS).drop("run_part")
            .groupBy("event_date", "site_id", "product_id")
            .agg(F.sum("oos_count").cast("bigint").alias("oos_count")))


def hourly_from_deltas(store: TableStore) -> DataFrame:
    """Current clean events per hour window and event type."""
    return (store.read(store.layers.gold, HOURLY_DELTAS).drop("run_part")
            .groupBy("window_start", "event_type").agg(F.sum("events").cast("bigint").alias("events"))
            .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                    "event_type", "events"))


#: With one stateful step in a query, rows are late by the watermark in force and not by the one before it.
_ONE_STATEFUL_STEP = "spark.sql.streaming.statefulOperator.allowMultiple"


def _in_time(days: DataFrame, latest_before: datetime | None, delay: str) -> DataFrame:
    """Days of each step that were still open by the latest time of all steps before it.

    ``days`` has a row per step and day. One row per step, so per file of a micro-batch at most, goes through the ordering.
    """
    earlier = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    steps = days.groupBy("step").agg(F.max("latest").alias("latest"))
    closing = steps.select("step", F.greatest(F.max("latest").over(earlier), F.lit(latest_before).cast("timestamp")).alias("seen"))
    open_day = F.col("seen").isNull() | (F.col("day.end") > F.col("seen") - F.expr(f"INTERVAL {delay}"))
    return days.join(F.broadcast(closing), "step").where(open_day).drop("seen")


def start_daily_counts(store: TableStore, stream: DataFrame, checkpoint: str, as_of: datetime, delay: str = "7 days",
                       step: str | None = None) -> StreamingQuery:
    """Count raw events per UTC day as they stream in, with an event-time watermark that closes days.

    The watermark is the latest event time of all earlier steps minus ``delay``. Rows whose day ended by then are
    dropped, and closed days leave the state. Rows with an unreadable time or one after ``as_of`` are ignored. Each
    micro-batch stores the days it changed, keyed by its id, so that a replayed one changes nothing.

    A step is a micro-batch, or with ``step`` all rows with one value of that column, such as a file's name. Steps must
    arrive whole and in the order of their values. One micro-batch can then hold many of them without counting other rows.
    """
    def keep(changed: DataFrame, batch_id: int) -> None:
        part = f"b{batch_id:012d}"
        if step:
            before = None
            if store.exists(store.layers.gold, DAILY_UPDATES):
                before = store.read(store.layers.gold, DAILY_UPDATES).where(F.col("run_part") < part).agg(F.max("latest")).first()[0]
            changed = _in_time(changed, before, delay)
        days = changed.select(utc_date("day.start").alias("event_date"), "step", "events", "latest", F.lit(batch_id).cast("long").alias("batch_id"))
        store.append_run(days, store.layers.gold, DAILY_UPDATES, part)

    timed = (stream.select(parse_utc_timestamp("event_time").alias("t"), (F.col(step) if step else F.lit("")).alias("step"))
             .where(F.col("t") <= utc_literal(as_of)))
    daily = (timed.withWatermark("t", delay).groupBy(F.window("t", "1 day").alias("day"), "step")
             .agg(F.count(F.lit(1)).alias("events"), F.max("t").alias("latest")))
    writer = (daily.writeStream
              .queryName("daily_event_counts").outputMode("update")
              .option("checkpointLocation", checkpoint).trigger(availableNow=True).foreachBatch(keep))
    conf = stream.sparkSession.conf
    before = conf.get(_ONE_STATEFUL_STEP)
    conf.set(_ONE_STATEFUL_STEP, "false")
    try:
        return writer.start()  # the query keeps the settings it was started with
    finally:
        conf.set(_ONE_STATEFUL_STEP, before)


def daily_counts_from_updates(store: TableStore) -> DataFrame:
    """Latest count of every day that kept at least one row."""
    return (store.read(store.layers.gold, DAILY_UPDATES)
            .groupBy("event_date", "step").agg(F.max_by("events", "batch_id").alias("events"))
            .groupBy("event_date").agg(F.sum("events").cast("bigint").alias("events")))
