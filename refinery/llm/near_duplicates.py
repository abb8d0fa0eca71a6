"""Near-duplicate groups: banded MinHash candidates, Bayesian pruning, exact confirmation.

Texts with equal shingle sets are one node, so copies cost one row however many there are. Within a
bucket, nodes are first compared with one pivot each. Nodes that are still in different groups are then compared with each
other in blocks inside tasks, which put out links only, so a large group of near copies never becomes all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.llm.words import shingle_hashes, stored, word_hashes

#: A pair at a similarity of 0.8 shares no band with a chance under one in a million.
_BAND_ROWS = 5
_BANDS = 36
_BATCH = 36
#: Nodes of a bucket that are compared with each other at a time.
_BLOCK_NODES = 2048
#: Shingles counted at a time, which bounds the table of who holds which.
_COUNTED = 4096


@cache
def _hash_family() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(11)
    factors = rng.integers(0, 2**31, _BANDS * _BAND_ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    return factors, rng.integers(0, 2**32, len(factors), dtype=np.uint32)


def _signature(shingles: np.ndarray) -> np.ndarray:
    factors, offsets = _hash_family()
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(len(factors), 2**32 - 1, dtype=np.uint32)
    for start in range(0, len(short), 256):
        products = short[start : start + 256, None] * factors
        products += offsets
        products ^= products >> np.uint32(15)
        products *= np.uint32(0x85EBCA6B)
        np.minimum(lowest, products.min(axis=0), out=lowest)
    return lowest


def _shingle_set(text: str | None, words: int) -> tuple[str | None, np.ndarray]:
    """The shingle set of a text with its content hash; an empty set has none."""
    found = np.unique(shingle_hashes(word_hashes(text), words))
    return (xxhash.xxh3_128_hexdigest(found.tobytes()) if len(found) else None), found


def signatures(texts: DataFrame, words: int) -> DataFrame:
    """Per row of (id, text): its id, the size and content hash of its shingle set, and its signature."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row_id, text in batch.itertuples(index=False):
                node, found = _shingle_set(text, words)
                rows.append((row_id, len(found), node, _signature(found).tobytes() if node else b""))
            yield pd.DataFrame(rows, columns=["id", "n_shingles", "node", "signature"]).astype({"id": "Int64"})

    return texts.select("id", "text").mapInPandas(read, "id long, n_shingles long, node string, signature binary")


def _whole_sets(texts: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """The shingle sets of some nodes, each read anew from the text of its first id.

    Few texts have candidates, so this takes less room than keeping the sets of all.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                found = [_shingle_set(text, words) for text in batch["text"].iloc[start : start + 500]]
                yield pd.DataFrame([(node, shingles.tobytes()) for node, shingles in found], columns=["node", "shingles"])

    wanted = texts.join(nodes.select(F.col("first_id").alias("id")), "id", "left_semi")
    return wanted.select("text").mapInPandas(read, "node string, shingles binary").dropDuplicates(["node"])


def least_matches(similarity: float, miss: float) -> dict[int, int]:
    """Per number of compared hashes, the matches below which a pair is this similar with a chance under `miss`.

    With a uniform prior, P(J >= t | m of n match) is the chance of at most m successes in n + 1 draws at t.
    """
    bounds = {}
    for compared in range(_BATCH, _BANDS * _BAND_ROWS + 1, _BATCH):
        total, matches = 0.0, -1
        while total < miss:
            matches += 1
            ways = math.comb(compared + 1, matches)
            total += ways * similarity**matches * (1 - similarity) ** (compared + 1 - matches)
        bounds[compared] = matches
    return bounds


def _similar(pairs: DataFrame, nodes: DataFrame, sets: DataFrame, similarity: float, miss: float) -> DataFrame:
    """The pairs (a, b) of nodes whose sets reach the similarity."""
    bounds, percent = least_matches(similarity, miss), round(100 * similarity)

    def prune(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                left = np.frombuffer(b"".join(batch["left"]), dtype=np.uint32).reshape(len(batch), -1)
                right = np.frombuffer(b"".join(batch["right"]), dtype=np.uint32).reshape(len(batch), -1)
                alive, matches = np.arange(len(batch)), np.zeros(len(batch), dtype=int)
                for compared, least in bounds.items():
                    part = slice(compared - _BATCH, compared)
                    matches[alive] += (left[alive, part] == right[alive, part]).sum(axis=1)
                    alive = alive[matches[alive] >= least]
                yield batch.iloc[alive][["a", "b"]]

    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for left, right in zip(batch["left"], batch["right"], strict=True):
                a, b = np.frombuffer(left, dtype=np.uint64), np.frombuffer(right, dtype=np.uint64)
                shared = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch[np.array(keep, dtype=bool)][["a", "b"]]

    def beside(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
        left = values.select(F.col("node").alias("a"), F.col(column).alias("left"))
        right = values.select(F.col("node").alias("b"), F.col(column).alias("right"))
        return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right")

    survivors = beside(pairs, nodes, "signature").mapInPandas(prune, "a string, b string")
    return beside(survivors, sets, "shingles").mapInPandas(confirm, "a string, b string")


def components(edges: DataFrame) -> DataFrame:
    """Connected components of edges (a, b): every node with its component's smallest node as `root`.

    Alternates large-star and small-star steps; each is a grouped minimum joined back, so no node's
    neighbours are ever gathered in one task.
    """

    def star(edges: DataFrame, large: bool) -> DataFrame:
        both = edges.union(edges.select("b", "a")) if large else edges
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        moved = both.join(lowest, "a")
        if large:
            return moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        return moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest.select("a", "low"))

    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current, before = stored(ordered.where("a <> b").distinct()), None
    while True:
        mark = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = mark
        step = star(star(current, large=True).where("a <> b").distinct(), large=False)
        current = stored(step.where("a <> b").distinct())


def _mixed_buckets(buckets: DataFrame, found: DataFrame) -> DataFrame:
    """Rows (bucket, node, met, root) of the buckets whose nodes are in different groups."""
    labelled = buckets.join(found, "node", "left").select("bucket", "node", "met", F.coalesce("root", "node").alias("root"))
    mixed = labelled.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    return labelled.join(mixed.select("bucket"), "bucket")


def linked_pairs(signatures: np.ndarray, sets: list[np.ndarray], comparable: np.ndarray, similarity: float, bounds: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the comparable pairs whose sets reach the similarity.

    Batch by batch of hashes, pairs that can't reach it any more are dropped. For the others the shared shingles are counted.
    """
    matches, alive = np.zeros(comparable.shape, dtype=np.uint8), comparable
    for compared, least in bounds.items():
        for column in signatures[:, compared - _BATCH : compared].T:
            matches += column[:, None] == column
        alive = alive & (matches >= least)
        if not alive.any():
            break
    left, right = np.nonzero(alive)
    if not len(left):
        return left, right
    sizes = np.array(list(map(len, sets)))
    codes, _ = pd.factorize(np.concatenate(sets))
    common = np.bincount(codes) > 1
    place, rows = np.cumsum(common) - 1, np.repeat(np.arange(len(sets)), sizes)
    rows, place = rows[common[codes]], place[codes[common[codes]]]
    shared = np.zeros(len(left), dtype=np.int64)
    for start in range(0, int(common.sum()), _COUNTED):
        part = (place >= start) & (place < start + _COUNTED)
        holds = np.zeros((len(sets), _COUNTED), dtype=np.float32)
        holds[rows[part], place[part] - start] = 1
        shared += (holds @ holds.T)[left, right].astype(np.int64)
    near = 100 * shared >= round(100 * similarity) * (sizes[left] + sizes[right] - shared)
    return left[near], right[near]


def _links_across(open_rows: DataFrame, nodes: DataFrame, sets: DataFrame, similarity: float, miss: float) -> DataFrame:
    """The similar pairs (a, b) of nodes that share a bucket but no group yet.

    Pairs are compared inside tasks, and only links leave them. Buckets with the same most central node are joined to one,
    as they hold much the same nodes. A bucket with many nodes is dealt to blocks, and every two blocks meet in a task of
    their own.
    """
    bounds = least_matches(similarity, miss)
    firsts = open_rows.groupBy("bucket").agg(F.max(F.struct("met", "node")).alias("first"))
    open_rows = open_rows.join(firsts, "bucket").select(F.col("first.node").alias("bucket"), "node", "root").distinct()
    sized = open_rows.groupBy("bucket").agg(F.ceil(F.count("*") / _BLOCK_NODES).alias("blocks"))
    dealt = open_rows.join(sized, "bucket").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    keys = ["bucket", "low", "high"]
    met = met.select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "root")
    rows = met.join(nodes.select("node", "signature"), "node").join(sets, "node").select(*keys, "block", "node", "root", "signature", "shingles")

    def links(group: list[tuple]) -> list[tuple[str, str]]:
        low, high = group[0][1:3]
        blocks, names = np.array([row[3] for row in group]), [row[4] for row in group]
        roots, _ = pd.factorize(np.array([row[5] for row in group], dtype=object))
        comparable = np.triu(roots[:, None] != roots)
        if low != high:
            comparable &= blocks[:, None] != blocks
        signatures = np.frombuffer(b"".join(row[6] for row in group), dtype=np.uint32).reshape(len(group), -1)
        shingles = [np.frombuffer(row[7], dtype=np.uint64) for row in group]
        return [(names[a], names[b]) for a, b in zip(*linked_pairs(signatures, shingles, comparable, similarity, bounds), strict=True)]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group: list[tuple] = []
        for batch in batches:
            found = []
            for row in batch.itertuples(index=False, name=None):
                if group and row[:3] != group[0][:3]:
                    found += links(group)
                    group = []
                group.append(row)
            yield pd.DataFrame(found, columns=["a", "b"], dtype=object)
        if group:
            yield pd.DataFrame(links(group), columns=["a", "b"], dtype=object)

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(compare, "a string, b string").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, similarity: float = 0.8, miss: float = 1e-6
) -> DataFrame:
    """One row per input row: doc_id, n_shingles, component_id (smallest id of its group) and kept.

    `miss` is the accepted chance that Bayesian pruning loses a pair at the threshold. Null and empty texts have no
    shingles and stand alone; a row without id stands alone too, with a null component, and is kept. Repeated rows
    each get a row. An empty table gives an empty result; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = stored(signatures(texts, words))
    known = signed.where("node is not null and id is not null")
    # Signatures are equal within a node, so any row's will do.
    nodes = stored(known.groupBy("node").agg(F.min("id").alias("first_id"), F.first("signature").alias("signature")))
    width = _BAND_ROWS * 4
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(_BANDS - 1)),
        lambda band: F.xxhash64(band, F.substring(F.col("signature"), band * width + 1, F.lit(width))),
    )
    spread = nodes.select("node", F.explode(bands).alias("bucket"))
    # Nodes differ, so a bucket with two rows has a candidate pair; most have one row and go first.
    shared = spread.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    buckets = stored(spread.join(shared, "bucket"))
    # The text that others were made from shares more and larger buckets than they do, so it links most of them at once.
    central = buckets.groupBy("node").agg(F.sum("size").alias("met"))
    buckets = stored(buckets.join(central, "node").select("bucket", "node", "met"))
    candidates = nodes.join(buckets.select("node").distinct(), "node", "left_semi")
    sets = stored(_whole_sets(texts, candidates, words))

    pivots = buckets.groupBy("bucket").agg(F.max(F.struct("met", "node")).alias("pivot"))
    links = buckets.join(pivots, "bucket").select(F.col("pivot.node").alias("a"), F.col("node").alias("b")).where("a <> b").distinct()
    found = components(_similar(links, nodes, sets, similarity, miss))
    open_rows = _mixed_buckets(buckets, found)
    firsts = open_rows.groupBy("bucket").agg(F.max(F.struct("met", "node", "root")).alias("first"))
    apart = open_rows.join(firsts, "bucket").where("root <> first.root")
    tops = apart.groupBy("bucket").agg(F.max(F.struct("met", "node", "root")).alias("top"))
    links = open_rows.join(tops, "bucket").where("root <> top.root").select(F.col("top.node").alias("a"), F.col("node").alias("b")).distinct()
    more = _similar(links, nodes, sets, similarity, miss)
    found = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))
    more = _links_across(_mixed_buckets(buckets, found), nodes, sets, similarity, miss)
    found = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))

    rooted = nodes.select("node", "first_id").join(found, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(smallest, "root").select("node", "component_id")
    return (
        signed.select("id", "n_shingles", "node")
        .join(groups, "node", "left")
        .withColumn("component_id", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")))
        .select(
            F.col("id").alias("doc_id"), "n_shingles", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")
        )
    )
