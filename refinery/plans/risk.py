"""OOS risk scoring: learn from clean QC results which batches go on to report OOS events.

Per clean batch, QC results are summarised into a few features (how many tests, how many fell
outside their limits, how far results sat towards or beyond their limits). The label is whether
the batch reported at least one clean event typed exactly ``OOS``. A logistic regression from
Spark ML is trained on a deterministic 80% of batches (chosen by a hash of ``batch_id``) and
scores every batch; the other 20% measure how well the score ranks unseen batches.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.plans.context import DEFAULT_AS_OF
from refinery.plans.gold import OOS
from refinery.plans.reports import clean_events, clean_headers, clean_tests
from refinery.sources.raw import RawTables

FEATURES = ("tests", "failed_tests", "failed_share", "numeric_share", "max_position", "mean_position",
            "max_excess")
# Share of batches, chosen by hash of batch_id, that train the model; the rest are held out.
TRAIN_SHARE = 0.8


def batch_features(tests: DataFrame) -> DataFrame:
    """Per batch: test count, out-of-limit count and share, and where results sat within limits.

    ``position`` is 0 at the lower and 1 at the upper limit for two-sided tests, ``excess`` the
    relative distance beyond the nearer violated limit (0 inside).
    """
    r, lo, hi = F.col("result_value"), F.col("lower_limit"), F.col("upper_limit")
    position = F.when(lo.isNotNull() & hi.isNotNull() & (hi > lo), (r - lo) / (hi - lo))
    below = F.when(lo.isNotNull() & (r < lo), (lo - r) / F.greatest(F.abs(lo), F.lit(1e-9)))
    above = F.when(hi.isNotNull() & (r > hi), (r - hi) / F.greatest(F.abs(hi), F.lit(1e-9)))
    excess = F.coalesce(below, above, F.lit(0.0))
    failed = F.when(below.isNotNull() | above.isNotNull(), 1).otherwise(0)
    per_test = tests.select("batch_id", r.isNotNull().cast("int").alias("numeric"),
                            position.alias("position"), excess.alias("excess"), failed.alias("failed"))
    return (per_test.groupBy("batch_id")
            .agg(F.count(F.lit(1)).cast("double").alias("tests"),
                 F.sum("failed").cast("double").alias("failed_tests"),
                 F.avg("numeric").alias("numeric_share"),
                 F.max("position").alias("max_position"), F.avg("position").alias("mean_position"),
                 F.max("excess").alias("max_excess"))
            .withColumn("failed_share", F.col("failed_tests") / F.col("tests"))
            .fillna(0.0, subset=["max_position", "mean_position"]))


def labelled_batches(headers: DataFrame, events: DataFrame, tests: DataFrame) -> DataFrame:
    """Clean batches with QC features and ``label`` = 1.0 when the batch reported an OOS event."""
    oos = (events.where(F.col("event_type") == F.lit(OOS))
           .select("batch_id").distinct().withColumn("label", F.lit(1.0)))
    return (batch_features(tests)
            .join(headers.select("batch_id"), "batch_id", "left_semi")
            .join(oos, "batch_id", "left").fillna(0.0, subset=["label"])
            .withColumn("in_training", (F.abs(F.xxhash64("batch_id")) % 100) < int(TRAIN_SHARE * 100)))


def risk_model() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def score_batches(headers: DataFrame, events: DataFrame, tests: DataFrame) -> DataFrame:
    """Train on the training share of clean batches and score every batch with QC tests.

    The per-batch feature table (one row per batch) is checkpointed to the shared checkpoint
    folder first, so the optimiser's passes over it do not recompute the rule chains.
    """
    data = labelled_batches(headers, events, tests).checkpoint(eager=True)
    model = risk_model().fit(data.where("in_training"))
    return model.transform(data).select(
        "batch_id", "tests", "failed_tests", F.col("label").cast("int").alias("reported_oos"),
        vector_to_array("probability")[1].alias("oos_risk"), "in_training")


def oos_risk_scores(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per clean batch with QC tests: features, observed label, OOS risk score, training flag."""
    from refinery.sources.tables import work_root

    work_root(spark)
    raw = RawTables(spark, tables_dir)
    return score_batches(clean_headers(raw, as_of), clean_events(raw, as_of), clean_tests(raw, as_of))
