"""Toxicity by multiple-instance learning: sentences are scored, documents are labelled.

A document is toxic if at least one sentence is: its score is the noisy-or of its sentences' scores. Only document
labels are needed for training, and the sentence scores show where the offence lies.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Score from which a document or sentence counts as toxic.
THRESHOLD = 0.3
_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of a sentence: the bias plus the weights of its distinct words."""

    bias: float = -12.0
    weights: dict[str, float] = field(default_factory=dict)

    def sentences(self, text: str | None) -> list[tuple[int, int, float]]:
        """Start, end and score of every sentence."""
        weigh, scored = self.weights.get, []
        for match in _SENTENCE.finditer(text or ""):
            odds = self.bias + sum(weigh(word, 0.0) for word in set(_WORD.findall(match.group().lower())))
            scored.append((match.start(), match.end(), float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))))
        return scored


def fit(texts: list[str], labels: list[int], steps: int = 200, rate: float = 0.1, shrink: float = 2e-4) -> ToxicityModel:
    """Train on whole documents by gradient descent (Adam) on the noisy-or likelihood."""
    if not any(labels):
        return ToxicityModel()
    # Words are kept as numbers from the start; word 0 is the bias, present in every sentence.
    known: dict[str, int] = {"": 0}
    words, lengths, sentences = array("i"), array("i"), array("i")
    for text in texts:
        found = [set(_WORD.findall(sentence.lower())) for sentence in _SENTENCE.findall(text)] or [set()]
        sentences.append(len(found))
        for bag in found:
            words.append(0)
            words.extend(known.setdefault(word, len(known)) for word in sorted(bag))
            lengths.append(len(bag) + 1)
    words, lengths, sentences = (np.frombuffer(part, dtype=np.int32) for part in (words, lengths, sentences))
    doc_of = np.repeat(np.arange(len(texts), dtype=np.int32), sentences)
    bag_of = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    # Words of fewer than three documents say nothing about others.
    pairs = np.unique(words.astype(np.int64) * len(texts) + doc_of[bag_of]) // len(texts)
    common = np.bincount(pairs, minlength=len(known)) >= 3
    common[0] = True
    place = np.cumsum(common) - 1
    bag_of, words = bag_of[common[words]], place[words[common[words]]].astype(np.int32)
    vocabulary = {word: int(place[k]) for word, k in known.items() if k and common[k]}
    bags = len(lengths)
    toxic = np.array(labels, dtype=bool)
    weights = np.zeros(int(common.sum()))
    weights[0] = -5.0
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        chance = 1 / (1 + np.exp(-np.clip(np.bincount(bag_of, weights[words], bags), -30, 30)))
        clean = np.exp(np.bincount(doc_of, np.log1p(-np.minimum(chance, 1 - 1e-9)), len(texts)))
        pull = np.where(toxic, -clean / np.maximum(1 - clean, 1e-6), 1.0)
        slope = np.bincount(words, (pull[doc_of] * chance)[bag_of], len(weights)) / len(texts)
        slope[1:] += shrink * np.sign(weights[1:])
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(float(weights[0]), {word: float(weights[k]) for word, k in vocabulary.items() if abs(weights[k]) > 0.05})


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 5000) -> ToxicityModel:
    """Fit on at most `max_rows` labelled documents, chosen by a hash of their id.

    Rows whose crc32 of the id leaves 2 when divided by 4 are held out. Null ids, labels and texts are not used;
    of several labels of one id the highest counts. Without toxic labels every score is near 0.
    """
    usable = labels.where("doc_id is not null and toxic is not null").where(~held_out(F.col("doc_id")))
    chosen = usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    rows = rows.orderBy(F.xxhash64("doc_id"), "doc_id", F.xxhash64("text")).limit(max_rows).collect()
    return fit([row["text"] for row in rows], [int(row["toxic"] > 0) for row in rows])


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the quarter that training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per row: doc_id, score, and the offending sentences (start, end, score; code points, end exclusive).

    Null and empty texts have no sentences and score 0. Repeated rows each get a row; other columns are ignored.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scored = [model.sentences(text) for text in batch["text"]]
            scores = [1 - float(np.prod([1 - s for _, _, s in found])) for found in scored]
            worst = [[{"start": a, "end": b, "score": s} for a, b, s in found if s >= THRESHOLD] for found in scored]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": scores, "offending": worst})

    schema = "doc_id long, score double, offending array<struct<start: long, end: long, score: double>>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(read, schema)
