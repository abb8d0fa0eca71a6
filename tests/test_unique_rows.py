"""Of the keys that a uniqueness check groups, only repeated ones are compared with the rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from refinery.operators.quality import DQ_RULE, Unique, tag


def test_only_repeated_keys_are_joined_back(spark):
    rows = spark.range(1000, numPartitions=2).select((F.col("id") % 990).alias("k"), F.col("id").alias("n"))
    rows = rows.withColumn("k", F.when(F.col("k") > 1, F.col("k")))  # keys 0 and 1 become NULL, which counts as one key
    tagged = tag(rows, [Unique(["k"], order_by=["n"])])
    assert sorted(r.n for r in tagged.where(F.col(DQ_RULE) == "duplicate").collect()) == [1, *range(990, 1000)]
    plan = tagged._jdf.queryExecution().optimizedPlan().toString()
    assert "Filter (__dq_rows" in plan


def test_keys_taken_before_fail_with_all_their_rows(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4), ("c", 5), ("c", 6)], "k string, n long")
    taken = spark.createDataFrame([("a",), ("b",), ("b",), (None,), ("z",)], "k string")
    tagged = tag(rows, [Unique(["k"], order_by=["n"], taken=taken)])
    assert sorted((r.n, r[DQ_RULE]) for r in tagged.collect() if r[DQ_RULE]) == [(n, "duplicate") for n in (1, 2, 3, 4, 6)]
    assert tagged.count() == 6
