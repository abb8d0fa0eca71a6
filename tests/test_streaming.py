"""The streaming rule chain ends where a batch run over the same rows ends."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from refinery.operators.quality import DQ_RULE, ROW_ID
from refinery.plans.context import RunContext
from refinery.plans.feeds import EVENTS
from refinery.plans.silver import tag_feed
from refinery.sources.tables import TableStore
from refinery.streaming.counts import daily_counts_from_updates, start_daily_counts
from refinery.streaming.silver_stream import StreamingSilver, read_appended

AS_OF = datetime(2024, 6, 1, tzinfo=timezone.utc)
T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
SCHEMA = "batch_id string, event_type string, event_time string, event_value string, source_file string, ingest_ts timestamp"

# Made-up deliveries: each inner list is one landing file, in load order.
FILES = [
    [("B1", "OOS", "2024-03-01 08:00:00", "1"), ("B1", "OOS", "2024-03-01 08:00:00", "2"),
     ("B2", "HOLD", "2024-03-02 08:00:00", "3"), (None, "OOS", "2024-03-01 08:00:00", "4")],
    [("B1", "OOS", "2024-03-01T08:00:00", "5"), ("B9", "OOS", "2024-03-01 09:00:00", "6"),
     ("B2", "HOLD", "2999-01-01 00:00:00", "7"), ("B2", "ALARM", "bad", "8")] + [("B3", "SAMPLE", "2024-04-01 00:00:00", "9")] * 40,
    [("B3", "SAMPLE", "2024-04-01 00:00:00", "10"), ("B2", "HOLD", "2024-03-03 08:00:00", "11")],
]


def _deliver(spark, folder):
    rows = []
    for i, f in enumerate(FILES):
        data = [(*r, f"/landing/ev_{i}.csv", T0 + timedelta(days=i)) for r in f]
        rows += data
        spark.createDataFrame(data, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
        for name in os.listdir(os.path.join(folder, f"part{i}")):
            if name.endswith(".parquet"):
                os.rename(os.path.join(folder, f"part{i}", name), os.path.join(folder, f"{i:03d}.parquet"))
                t = 1_700_000_000 + i
                os.utime(os.path.join(folder, f"{i:03d}.parquet"), (t, t))
    return spark.createDataFrame(rows, SCHEMA)


def test_stream_equals_batch_and_restart_adds_nothing(spark):
    root = tempfile.mkdtemp(prefix="refinery-stream-")
    replay = os.path.join(root, "replay")
    os.makedirs(replay)
    everything = _deliver(spark, replay)
    headers = spark.createDataFrame([("B1",), ("B2",), ("B3",), ("B3",)], "batch_id string")
    store = TableStore(spark, os.path.join(root, "tables"))
    job = StreamingSilver(store, EVENTS, headers, RunContext(AS_OF, "s1"))
    stream = (spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 2).parquet(replay)
              .withColumn(ROW_ID, F.col("_metadata.row_index")))
    checkpoint = os.path.join(root, "state")
    job.start(stream, checkpoint).awaitTermination()
    job.start(stream, checkpoint).awaitTermination()

    batch = tag_feed(EVENTS, everything, AS_OF, headers)
    cols = ["batch_id", "event_type", "event_time", "event_value", "source_file"]

    def bag(df):
        return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())

    assert bag(read_appended(store, "silver", EVENTS.silver_table)) == bag(batch.where(f"{DQ_RULE} IS NULL"))
    streamed_rejects = read_appended(store, "silver", EVENTS.quarantine_table)
    want = Counter((tuple(r[c] for c in cols), r[DQ_RULE]) for r in batch.where(f"{DQ_RULE} IS NOT NULL").collect())
    got = Counter((tuple(r[c] for c in cols), r[DQ_RULE]) for r in streamed_rejects.collect())
    assert got == want


def test_a_batch_reads_seen_keys_of_its_months_only(spark):
    root = tempfile.mkdtemp(prefix="refinery-stream-")
    store = TableStore(spark, os.path.join(root, "tables"))
    headers = spark.createDataFrame([("B1",)], "batch_id string")
    job = StreamingSilver(store, EVENTS, headers, RunContext(AS_OF, "s1"))

    def batch(*days):
        return spark.createDataFrame([("B1", "OOS", f"{day} 08:00:00", "1", "f", T0) for day in days], SCHEMA)

    job.write_batch(batch("2024-01-05", "2024-02-05", "2024-03-05"), 0)
    tagged = job.tag_batch(batch("2024-02-05", "2024-02-06"), 1)
    assert sorted(r[DQ_RULE] or "clean" for r in tagged.collect()) == ["clean", "duplicate"]
    plan = tagged._jdf.queryExecution().executedPlan().toString()
    assert "(key_month" in plan.split("PartitionFilters:")[1].split("PushedFilters")[0]
    # Another process with another run id replays the batch: its rejects stay single.
    job.write_batch(batch("2024-02-05"), 1)
    StreamingSilver(TableStore(spark, store.root), EVENTS, headers, RunContext(AS_OF, "s2")).write_batch(batch("2024-02-05"), 1)
    assert store.read("silver", EVENTS.quarantine_table).count() == 1


def test_state_of_a_stream_is_not_listed_for_the_catalog(spark):
    store = TableStore(spark, os.path.join(tempfile.mkdtemp(prefix="refinery-stream-"), "tables"))
    job = StreamingSilver(store, EVENTS, spark.createDataFrame([("B1",)], "batch_id string"), RunContext(AS_OF, "s1"))
    for batch_id in range(2):
        job.write_batch(spark.createDataFrame([("B1", "OOS", f"2024-01-0{batch_id + 1} 08:00:00", "1", "f", T0)], SCHEMA), batch_id)
        assert spark.table(f"silver.{EVENTS.silver_table}").count() == batch_id + 1  # registered anew with each batch
    assert not spark.catalog.tableExists(f"silver.{job.seen_table}")


def test_a_batch_is_written_in_few_files(spark):
    store = TableStore(spark, os.path.join(tempfile.mkdtemp(prefix="refinery-stream-"), "tables"))
    batch = spark.range(2000, numPartitions=2).select(
        F.format_string("B%d", "id").alias("batch_id"), F.lit("OOS").alias("event_type"), F.lit("2024-01-05 08:00:00").alias("event_time"),
        F.lit("1").alias("event_value"), F.lit("f").alias("source_file"), F.lit(T0).alias("ingest_ts"))
    settings = {"spark.sql.shuffle.partitions": "150", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        StreamingSilver(store, EVENTS, batch.select("batch_id"), RunContext(AS_OF, "s1")).write_batch(batch, 0)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    clean = store.read("silver", EVENTS.silver_table)
    assert clean.count() == 2000
    assert len(clean.inputFiles()) <= 4 * spark.sparkContext.defaultParallelism


def test_a_batch_is_read_once(spark):
    store = TableStore(spark, os.path.join(tempfile.mkdtemp(prefix="refinery-stream-"), "tables"))
    job = StreamingSilver(store, EVENTS, spark.createDataFrame([("B1",)], "batch_id string"), RunContext(AS_OF, "s1"))
    reads = spark.sparkContext.accumulator(0)

    def read(value):
        reads.add(1)
        return value

    for batch_id in range(2):  # the second also looks up earlier keys
        rows = spark.createDataFrame([("B1", "OOS", f"2024-01-05 08:00:0{k}", "1", "f", T0) for k in range(5)], SCHEMA)
        job.write_batch(rows.withColumn("event_time", F.udf(read)("event_time")), batch_id)
    assert reads.value == 10
    assert store.read("silver", EVENTS.silver_table).count() == 5


def test_closed_days_drop_late_rows_and_leave_the_state(spark):
    root = tempfile.mkdtemp(prefix="refinery-daily-")
    # Made-up deliveries, one file each: 3 January closes when 20 January has been seen.
    for k, days in enumerate([["03", "03"], ["20"], ["03", "13", "19"], ["20", "xx"]]):
        rows = spark.createDataFrame([(f"2024-01-{day} 10:00:00",) for day in days], "event_time string").coalesce(1)
        rows.write.mode("append").parquet(os.path.join(root, "in"))
        stream = spark.readStream.schema("event_time string").parquet(os.path.join(root, "in"))
        query = start_daily_counts(TableStore(spark, os.path.join(root, "t")), stream, os.path.join(root, "state"), AS_OF)
        query.awaitTermination()
    found = daily_counts_from_updates(TableStore(spark, os.path.join(root, "t"))).collect()
    assert {r.event_date.day: r.events for r in found} == {3: 2, 13: 1, 19: 1, 20: 2}
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 3


def test_each_step_of_one_micro_batch_has_its_own_watermark(spark):
    root = tempfile.mkdtemp(prefix="refinery-daily-")
    # Made-up deliveries, three files to a micro-batch: the second file closes 3 January, the fourth closes 13 January.
    for batch in ([("a", "03"), ("a", "03"), ("b", "20"), ("c", "03"), ("c", "13"), ("c", "xx")], [("d", "13"), ("d", "28"), ("e", "13"), ("f", "22")]):
        rows = spark.createDataFrame([(name, f"2024-01-{day} 10:00:00") for name, day in batch], "file string, event_time string").coalesce(1)
        rows.write.mode("append").parquet(os.path.join(root, "in"))
        stream = spark.readStream.schema("file string, event_time string").parquet(os.path.join(root, "in"))
        start_daily_counts(TableStore(spark, os.path.join(root, "t")), stream, os.path.join(root, "state"), AS_OF, step="file").awaitTermination()
    found = daily_counts_from_updates(TableStore(spark, os.path.join(root, "t"))).collect()
    assert {r.event_date.day: r.events for r in found} == {3: 2, 13: 2, 20: 1, 22: 1, 28: 1}
