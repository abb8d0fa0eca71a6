"""The table store: safe snapshot replacement, idempotent run partitions, added columns."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refinery.sources.tables import TableStore, preview


@pytest.fixture()
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="refinery-store-"))


def test_failed_publish_keeps_previous_snapshot(spark, store):
    first = spark.range(100).withColumn("v", F.col("id") * 2)
    store.publish(first, "gold", "t", "r1")
    broken = spark.range(100).repartition(4).withColumn(
        "v", F.when(F.spark_partition_id() == 3, F.raise_error(F.lit("injected failure"))).otherwise(F.col("id")))
    with pytest.raises(Exception):
        store.publish(broken, "gold", "t", "r2")
    assert sorted(r.v for r in store.read("gold", "t").collect()) == [2 * i for i in range(100)]
    reopened = TableStore(spark, store.root)
    assert reopened.read("gold", "t").count() == 100
    assert spark.table("gold.t").count() == 100


def test_publish_replaces_whole_table(spark, store):
    store.publish(spark.range(5), "silver", "t")
    store.publish(spark.range(3), "silver", "t")
    assert store.read("silver", "t").count() == 3


def test_retry_replaces_its_own_run_and_new_run_appends(spark, store):
    rows = spark.createDataFrame([("a", "not_null"), ("b", "duplicate")], "k string, dq_rule string")
    store.append_run(rows, "silver", "q", "r1")
    store.append_run(rows, "silver", "q", "r1")
    store.append_run(rows, "silver", "q", "r2")
    counts = {r.run_part: r["count"] for r in store.read("silver", "q").groupBy("run_part").count().collect()}
    assert counts == {"r1": 2, "r2": 2}


def test_add_column_then_append(spark, store):
    assert store.add_columns("silver", "missing", [T.StructField("x", T.LongType())]) is False
    rows = spark.createDataFrame([("a",)], "k string")
    store.append_run(rows, "silver", "q", "r1")
    assert store.add_columns("silver", "q", [T.StructField("dq_ts", T.TimestampType())]) is True
    assert store.add_columns("silver", "q", [T.StructField("dq_ts", T.TimestampType())]) is False
    assert store.read("silver", "q").where("dq_ts IS NULL").count() == 1
    store.append_run(rows.withColumn("dq_ts", F.current_timestamp()), "silver", "q", "r2")
    got = {(r.run_part, r.dq_ts is not None) for r in store.read("silver", "q").collect()}
    assert got == {("r1", False), ("r2", True)}


def test_preview(spark):
    df = spark.createDataFrame([(1,), (1,), (2,)], "x int")
    assert preview(df, 0).count() == 0
    assert preview(df, 10).count() == 3
    assert sorted(r.x for r in preview(df, 2).collect()) in ([1, 1], [1, 2])
    with pytest.raises(ValueError):
        preview(df, -1)


def test_an_empty_retry_leaves_no_rows(spark, store):
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, month int")
    for run in ("2025-07-01 nightly/1", "r2"):
        store.append_run(rows, "silver", "q", run)
    store.append_run(rows.limit(0), "silver", "q", "2025-07-01 nightly/1")
    assert {r.run_part for r in store.read("silver", "q").collect()} == {"r2"}
    store.append_run(rows, "silver", "seen", "r1", partition_by=["month"])
    store.append_run(rows.where("month = 2"), "silver", "seen", "r1", partition_by=["month"])
    assert [r.k for r in store.read("silver", "seen").collect()] == ["b"]


def test_sql_shows_added_columns_at_once(spark, store):
    store.append_run(spark.createDataFrame([("a",)], "k string"), "silver", "shown", "r1")
    store.add_columns("silver", "shown", [T.StructField("x", T.LongType())])
    assert [tuple(r) for r in spark.sql("SELECT k, x, run_part FROM silver.shown").collect()] == [("a", None, "r1")]
    store.append_run(spark.createDataFrame([(1, 2.5, "b")], "x long, y double, k string"), "silver", "shown", "r2")
    assert sorted(tuple(r) for r in spark.sql("SELECT k, x, y FROM silver.shown").collect() if r.k == "b") == [("b", 1, 2.5)]
    assert spark.sql("SELECT count(*) FROM silver.shown").first()[0] == 2


def test_a_clashing_type_is_refused_before_writing(spark, store):
    store.append_run(spark.createDataFrame([("a", 1.5)], "k string, v double"), "silver", "typed", "r1")
    with pytest.raises(TypeError, match="column v is double, not string"):
        store.append_run(spark.createDataFrame([("b", "1,5")], "k string, v string"), "silver", "typed", "r1")
    assert [tuple(r) for r in store.read("silver", "typed").collect()] == [("a", 1.5, "r1")]


def test_old_snapshots_expire_and_the_current_one_stays(spark, store):
    for n in (1, 2, 3):
        store.publish(spark.range(n), "gold", "kept", f"r{n}")
    first = store.snapshots("gold", "kept").collect()[-1].snapshot
    assert store.expire_snapshots("gold", "kept", keep=2) == []
    assert store.expire_snapshots("gold", "kept", keep=2) == []
    left = store.snapshots("gold", "kept").collect()
    assert [(r.run_id, r.is_current, store.read_snapshot("gold", "kept", r.snapshot).count()) for r in left] == [("r3", True, 3), ("r2", False, 2)]
    with pytest.raises(LookupError):
        store.read_snapshot("gold", "kept", first)
    assert not os.path.exists(first.removeprefix("file:")) and os.path.exists(left[1].snapshot.removeprefix("file:"))
    # Another store lists what it did not publish instead of removing it.
    other = TableStore(spark, store.root)
    assert other.expire_snapshots("gold", "kept", keep=0) == [left[1].snapshot]
    assert os.path.exists(left[1].snapshot.removeprefix("file:"))
    assert other.read("gold", "kept").count() == spark.table("gold.kept").count() == 3
