"""From raw documents to a training mix: toxic and repeated texts and benchmark leaks go, personal data is masked.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame, which is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm import decontamination, mixing, near_duplicates, pseudonyms, queries, toxicity
from refinery.llm.words import stored, word_count


def _key() -> Column:
    """Names a row by its id and text, so that rows without id and different texts under one id are told apart."""
    return F.xxhash64("doc_id", "text")


def _keyed(docs: DataFrame) -> DataFrame:
    """The texts with their row keys as doc_id, as the operators read them."""
    return docs.select(_key().alias("doc_id"), "text")


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows whose key is not listed as doc_id."""
    listed = keys.select(F.col("doc_id").alias("row_key")).distinct()
    return docs.join(listed, _key() == F.col("row_key"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the model trained on the labelled ones does not call toxic."""
    source = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = toxicity.train(source, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return _without(docs, toxicity.score(_keyed(docs), model).where(F.col("score") >= toxicity.THRESHOLD))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; of rows with the same id and text, one stays.

    Rows with neither id nor words have nothing to be compared by and stay.
    """
    groups = near_duplicates.near_duplicates(_keyed(docs))
    members = groups.select(F.col("doc_id").alias("row_key"), "component_id").distinct()
    named = members.join(docs.select(_key().alias("row_key"), "doc_id").distinct(), "row_key")
    smallest = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))
    first = named.groupBy("component_id").agg(smallest.alias("first")).select("first.row_key")
    single = docs.join(first, _key() == F.col("row_key"), "left_semi")
    blank = F.col("doc_id").isNull() & (word_count(F.col("text")) == 0)
    return single.where(~blank).withColumn("row_key", _key()).dropDuplicates(["row_key"]).drop("row_key").unionByName(single.where(blank))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, decontamination.benchmark_hits(_keyed(docs), spark.read.parquet(f"{tables_dir}/benchmark.parquet")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced and n_chars counted anew."""
    masked = pseudonyms.pseudonymised(docs, queries.PSEUDONYM_KEY)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix: its passages in order of `slot`, with the document and source of each."""
    return mixing.passages(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of Parquet tables."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
