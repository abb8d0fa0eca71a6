"""What later loads change: header versions, resolved rejects and monthly refreshes."""

from __future__ import annotations

import os
import random
import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from refinery.operators.conform import standardize
from refinery.operators.history import versions
from refinery.plans import changes, gold
from refinery.plans.context import RunContext
from refinery.plans.feeds import BATCH_HEADER, EVENTS
from refinery.plans.silver import clean_feed, publish_feed
from refinery.sources.parts import PartedTable
from refinery.sources.raw import RawTables
from refinery.sources.tables import TableStore
from tests.conftest import assert_same_rows, data_dir, duck, rows_of_spark

START = datetime(2024, 1, 1, tzinfo=timezone.utc)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", [(changes.batch_header_history, changes.BATCH_HEADER_HISTORY_SQL),
                                       (changes.quarantine_resolved_events, changes.QUARANTINE_RESOLVED_EVENTS_SQL)])
def test_query_matches_statement(spark, scale, query, sql):
    assert_same_rows(query(spark, data_dir(scale)), duck(scale), sql)


def test_versions_equal_a_row_by_row_comparison(spark):
    rng = random.Random(1)
    rows = [(rng.choice("aab"), rng.choice(["x", "y", None]), START + timedelta(hours=rng.randrange(200)), rng.choice("fg")) for _ in range(300)]
    rows += rows[:40] + [(None, "x", START, "f")]
    found = versions(spark.createDataFrame(rows, "k string, v string, ingest_ts timestamp, source_file string"), "k", ["v"])
    wanted = set()
    for key in "ab":
        starts = []
        for _, v, at, _ in sorted((r for r in rows if r[0] == key), key=lambda r: (r[2], r[3], r[1] is not None, r[1] or "")):
            if not starts or starts[-1][0] != v:
                starts.append((v, at))
        for n, (v, at) in enumerate(starts):
            until = starts[n + 1][1] if n + 1 < len(starts) else None
            wanted.add((key, n + 1, v, at.replace(tzinfo=None), until and until.replace(tzinfo=None), until is None))
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(wanted) and set(got) == wanted


def test_a_refresh_rewrites_only_months_that_gain_events(spark):
    raw, store = RawTables(spark, data_dir("sf0.001")), TableStore(spark, tempfile.mkdtemp(prefix="refinery-months-"), register_views=False)
    cutoff = F.lit("2025-01-01T00:00:00Z").cast("timestamp")
    folders = []
    for load, seen in enumerate((F.col("ingest_ts") < cutoff, F.lit(True), F.lit(True))):
        run = RunContext(run_id=f"r{load}")
        headers = publish_feed(store, run, BATCH_HEADER, raw.batch_headers.where(seen))
        changes.refresh_changed_months(store, run, headers, publish_feed(store, run, EVENTS, raw.events.where(seen), headers))
        folders.append({r.part: r.folder for r in changes.monthly_event_fact(store).parts().collect()})
    changed = {month for month in folders[1] if folders[1][month] != folders[0].get(month)}
    assert changed and changed != set(folders[1]) and folders[2] == folders[1]
    headers = clean_feed(BATCH_HEADER, raw.batch_headers, run.as_of)[0]
    fact = gold.quality_event_fact(headers, clean_feed(EVENTS, raw.events, run.as_of, headers)[0])
    assert rows_of_spark(changes.monthly_event_fact(store).read()) == rows_of_spark(fact)
    assert rows_of_spark(changes.monthly_oos_kpi(store).read()) == rows_of_spark(gold.daily_oos_kpi(fact))


def test_a_failed_refresh_leaves_all_parts_readable(spark):
    table = PartedTable(TableStore(spark, tempfile.mkdtemp(prefix="refinery-parts-"), register_views=False), "gold", "t")
    rows = spark.range(6).withColumn("part", (F.col("id") % 3).cast("string"))
    table.refresh(rows, F.col("part"), ["0", "1", "2"], "r1", START, 1)
    broken = rows.withColumn("id", F.when(F.col("id") == 4, F.raise_error(F.lit("injected failure"))).otherwise(F.col("id") * 10))
    with pytest.raises(Exception, match="injected"):
        table.refresh(broken, F.col("part"), ["0", "1"], "r2", START, 2)
    assert sorted(r.id for r in table.read().collect()) == list(range(6))
    table.refresh(rows.where("id = 3").withColumn("id", F.lit(30).cast("long")), F.col("part"), ["0", "1"], "r3", START, 3)
    assert sorted(r.id for r in table.read().collect()) == [2, 5, 30]
    assert table.last_refresh().loaded_until == 3 and os.path.isdir(table.root)


def test_wall_clock_times_are_utc_in_any_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        typed = spark.sql("SELECT TIMESTAMP_NTZ '2024-03-10 02:30:00.5' AS t, DATE '2024-03-10' AS d, '2024-03-10 02:30:00.5' AS text")
        times = standardize(typed, timestamps=("t", "d", "text"))
        assert tuple(times.select(*[F.unix_micros(c) for c in times.columns]).first()) == (1710037800500000, 1710028800000000, 1710037800500000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
