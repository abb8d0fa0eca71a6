"""Benchmark passages in documents: SimHash of item-sized windows, multi-index Hamming search, exact check."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.llm.words import shingle_hashes, word_hashes

#: Fingerprints of 64 bits are compared in eight bytes. Two that differ in at most 23 bits have a byte that differs
#: in at most two, so looking up all bytes within two bits finds every fingerprint within the radius.
RADIUS = 23
_WORDS = 5
_BYTE_RADIUS = RADIUS // 8
_BITS = np.array([bin(value).count("1") for value in range(256)], dtype=np.uint8)
#: Shingles of the windows that are compared with all items at once.
_BLOCK = 1 << 13
_HITS = "doc_id long, item_id long, start_word long, end_word long, similarity double"


def simhash(shingles: np.ndarray) -> np.ndarray:
    """The 64-bit fingerprints of weighted shingle lists along the last axis (a repeat counts again), as eight bytes."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(*shingles.shape, 8), axis=-1)
    return np.packbits(2 * bits.sum(axis=-2, dtype=np.int32) > shingles.shape[-1], axis=-1)


class ItemIndex:
    """Fingerprints of one block of benchmark items, found by byte."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        known = [(item_id, shingle_hashes(words, _WORDS)) for item_id, text in items if len(words := word_hashes(text)) >= _WORDS]
        self.ids = [item_id for item_id, _ in known]
        self.lists = [shingles for _, shingles in known]
        self.weights = [Counter(shingles.tolist()) for shingles in self.lists]
        self.sizes = np.array([len(shingles) for shingles in self.lists], dtype=np.int64)
        self.lengths = np.unique(self.sizes).tolist()
        self.shingles = np.unique(np.concatenate([np.empty(0, np.uint64), *self.lists]))
        self.prints = np.array([simhash(shingles) for shingles in self.lists], dtype=np.uint8).reshape(-1, 8)
        values = np.arange(256, dtype=np.uint8)
        near = _BITS[values[:, None] ^ values] <= _BYTE_RADIUS
        self.by_byte = [near[:, self.prints[:, place]] for place in range(8)]

    def close(self, fingerprints: np.ndarray) -> np.ndarray:
        """Pairs (position of a fingerprint, position of an item) within the radius."""
        near = reduce(np.logical_or, (self.by_byte[place][fingerprints[:, place]] for place in range(8)))
        windows, items = np.nonzero(near)
        within = _BITS[self.prints[items] ^ fingerprints[windows]].sum(axis=1) <= RADIUS
        return np.column_stack([windows[within], items[within]])

    def hits(self, text: str | None, similarity: float) -> dict[int, tuple[float, int, int]]:
        """Per item the best window that reaches the similarity: (similarity, first word, end word).

        A window that reaches it holds at least that share of shingles that occur in the benchmark; others are not
        fingerprinted.
        """
        shingles, best = shingle_hashes(word_hashes(text), _WORDS), {}
        if not len(shingles) or not len(self.shingles):
            return best
        places = np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)
        shared = np.concatenate([[0], np.cumsum(self.shingles[places] == shingles)])
        for length in self.lengths:
            if shared[-1] < similarity * length:
                break
            size = min(length, len(shingles))
            starts = np.flatnonzero(shared[size:] - shared[:-size] >= similarity * length)
            rows = max(1, _BLOCK // size)
            for block in range(0, len(starts), rows):
                part = starts[block : block + rows]
                prints = simhash(shingles[part[:, None] + np.arange(size)])
                weights, last = Counter(), -1
                pairs = self.close(prints)
                # Lists whose lengths differ more than this can't be similar enough.
                sizes = self.sizes[pairs[:, 1]]
                pairs = pairs[np.minimum(sizes, size) >= similarity * np.maximum(sizes, size)]
                for window, item in pairs.tolist():
                    start, item_size = int(part[window]), len(self.lists[item])
                    if min(size, item_size) <= best.get(item, (0.0,))[0] * max(size, item_size):
                        continue
                    if window != last:
                        weights, last = Counter(shingles[start : start + size].tolist()), window
                    both = (weights & self.weights[item]).total()
                    score = both / (size + item_size - both)
                    if score >= similarity and score > best.get(item, (0.0,))[0]:
                        best[item] = (score, start, start + size + _WORDS - 1)
        return best


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, block_items: int = 5000) -> DataFrame:
    """One row per document row and benchmark item found in it, with the best window and its similarity.

    Similarity is the weighted Jaccard of five-word shingles. Items are searched in blocks of about `block_items`, so
    what each task holds does not grow with the benchmark. Null texts, null item ids and items under five words match
    nothing; repeated items count once, repeated documents each get their rows; other columns are ignored.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").dropna().distinct()
    blocks = max(1, -(-items.count() // block_items))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def search(block: int) -> DataFrame:
        index = ItemIndex([tuple(row) for row in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()])

        def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [
                    (doc_id, index.ids[item], start, end, score)
                    for doc_id, text in batch.itertuples(index=False)
                    for item, (score, start, end) in index.hits(text, similarity).items()
                ]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "start_word", "end_word", "similarity"]).astype({"doc_id": "Int64"})

        return texts.mapInPandas(read, _HITS)

    return reduce(DataFrame.unionAll, (search(block) for block in range(blocks)))
