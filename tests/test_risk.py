"""The OOS risk model learns a real signal: held-out batches are ranked well above chance."""

from __future__ import annotations

import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from refinery.plans.risk import score_batches


def test_held_out_batches_rank_by_risk(spark):
    # Made-up batches: those whose QC results break their limits usually report OOS later.
    rnd = random.Random(7)
    headers, events, tests = [], [], []
    for i in range(600):
        b = f"B{i:05d}"
        bad = i % 2 == 0
        headers.append((b,))
        for j in range(rnd.randint(3, 8)):
            lo, hi = 95.0, 105.0
            value = rnd.uniform(105.5, 120.0) if bad and j < 2 else rnd.uniform(96.0, 104.0)
            tests.append((b, "assay", value, lo, hi))
        tests.append((b, "appearance", None, None, None))  # word result: no numeric value
        if bad == (rnd.random() > 0.1):
            events.append((b, "OOS"))
        events.append((b, "SAMPLE"))
    h = spark.createDataFrame(headers, "batch_id string")
    e = spark.createDataFrame(events, "batch_id string, event_type string")
    t = spark.createDataFrame(tests, "batch_id string, test_name string, result_value double, "
                                     "lower_limit double, upper_limit double")
    scored = score_batches(h, e, t)
    assert scored.count() == 600
    held = scored.where(~F.col("in_training")).withColumn("label", F.col("reported_oos").cast("double"))
    assert 60 <= held.count() <= 180
    auc = BinaryClassificationEvaluator(rawPredictionCol="oos_risk", labelCol="label").evaluate(held)
    assert auc > 0.8
