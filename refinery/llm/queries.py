"""The corpus operators over a folder of Parquet tables, each over its whole table."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm import (
    credentials,
    decontamination,
    licenses,
    mixing,
    near_duplicates,
    neighbours,
    page_text,
    pseudonyms,
    repeated_strings,
    token_alignment,
    toxicity,
    url_filter,
)

#: Demonstration key of the pseudonyms; a production run passes its own secret.
PSEUDONYM_KEY = "refinery"

#: Verdicts by host and start of path.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of texts that share 80% of their two-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"), words=2)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words a mix at weights 1, 2, 3 takes from it."""
    return mixing.words_taken(*mixing.mix(_table(spark, tables_dir, "documents")))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the place of each passage."""
    return decontamination.benchmark_hits(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones that are not held out."""
    docs = _table(spark, tables_dir, "documents")
    scored = toxicity.score(docs, toxicity.train(docs, _table(spark, tables_dir, "labels")))
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", predicted, "offending")


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data replaced by linked pseudonyms."""
    return pseudonyms.pseudonymised(_table(spark, tables_dir, "documents"), PSEUDONYM_KEY)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every vector whose id is divisible by 100."""
    rows = _table(spark, tables_dir, "embeddings")
    return neighbours.nearest(rows, rows.where("vec_id % 100 = 0"), "vec_id", "embedding")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page."""
    pages = _table(spark, tables_dir, "pages")
    return page_text.main_text(pages, page_text.train(pages))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document."""
    docs = _table(spark, tables_dir, "documents")
    return credentials.find_secrets(docs, credentials.train(docs))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to keep every page, by its URL."""
    return url_filter.judge(_table(spark, tables_dir, "pages"), URL_RULES)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.license_notices(_table(spark, tables_dir, "documents"))


def token_alignment_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer line up in every document.

    The files are read from `tokenizer_dir`, or else from the folder that TOKENIZER_DIR names.
    """
    folder = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    tokenizers = (folder / "byte_bpe_50k.json").read_text(), (folder / "piece_bpe_32k.model").read_bytes()
    aligned = token_alignment.aligned_tokens(_table(spark, tables_dir, "documents"), *tokenizers, digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the bytes in strings of 400 that occur again anywhere, and what is left without them."""
    found = repeated_strings.repeated_strings(_table(spark, tables_dir, "documents"), length=400)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["stop"] - span["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256", "spans")
