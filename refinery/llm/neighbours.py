"""Nearest neighbours with one vantage-point tree per shard of the vectors.

Every shard builds its tree once; blocks of queries are sent to all shards, and the shards' best are merged. A branch
is skipped when the triangle inequality shows that it can't hold a nearer vector; `relax` above one skips more
branches for speed, one gives the exact result.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LEAF = 128


def build_tree(rows: np.ndarray, vectors: np.ndarray) -> tuple:
    """A leaf (row numbers,) or a node (vantage row, radius, inside, outside)."""
    if len(rows) <= _LEAF:
        return (rows,)
    away = np.linalg.norm(vectors[rows] - vectors[rows[0]], axis=1)
    radius = float(np.median(away))
    inside = away <= radius
    if inside.all():
        # At least half of the rows are equally far, as copies are; halves of equal rank keep the tree shallow.
        inside = np.arange(len(rows)) < len(rows) // 2
        return (rows[0], None, build_tree(rows[inside], vectors), build_tree(rows[~inside], vectors))
    return (rows[0], radius, build_tree(rows[inside], vectors), build_tree(rows[~inside], vectors))


class Search:
    """The nearest rows of one shard for a block of queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, count: int, relax: float) -> None:
        self.ids, self.vectors, self.query_ids, self.queries, self.relax = ids, vectors, query_ids, queries, relax
        self.far = np.full((len(queries), count), np.inf)
        self.best = np.full((len(queries), count), np.iinfo(np.int64).max)

    def visit(self, node: tuple, active: np.ndarray) -> None:
        """Search a branch for the queries at positions `active`."""
        if not len(active):
            return
        if len(node) == 1:
            self._compare(node[0], active)
            return
        vantage, radius, inside, outside = node
        if radius is None:
            self.visit(inside, active)
            self.visit(outside, active)
            return
        gap = np.linalg.norm(self.queries[active] - self.vectors[vantage], axis=1) - radius
        near = gap <= 0
        self.visit(inside, active[near])
        self.visit(outside, active[~near])
        # The slack covers rounding of the distances, so that ties at the edge aren't lost.
        open_ = np.abs(gap) * self.relax <= self.far[active, -1] * (1 + 1e-9) + 1e-12
        self.visit(outside, active[near & open_])
        self.visit(inside, active[~near & open_])

    def _compare(self, rows: np.ndarray, active: np.ndarray) -> None:
        for start in range(0, len(active), 256):
            part = active[start : start + 256]
            away = np.sqrt(((self.queries[part, None, :] - self.vectors[None, rows, :]) ** 2).sum(axis=2))
            away[self.query_ids[part, None] == self.ids[None, rows]] = np.inf
            away = np.hstack([self.far[part], away])
            ids = np.hstack([self.best[part], np.broadcast_to(self.ids[rows], (len(part), len(rows)))])
            order = np.lexsort((ids, away), axis=1)[:, : self.far.shape[1]]
            self.far[part], self.best[part] = np.take_along_axis(away, order, 1), np.take_along_axis(ids, order, 1)


def nearest(
    rows: DataFrame, queries: DataFrame, id_col: str, vector_col: str, count: int = 10, relax: float = 1.0, shard_rows: int = 20_000, block_rows: int = 2_000
) -> DataFrame:
    """Per query its `count` nearest rows by Euclidean distance: query_id, rank, vec_id, score.

    Ties go to the smaller id; a row is never its own neighbour. Null ids and vectors that are null, empty, zero or
    hold null or non-finite components take no part, nor do vectors whose length differs from the most usual one.
    Repeated rows count once. Other columns are ignored; an empty table gives an empty result.
    """

    def usable(df: DataFrame) -> DataFrame:
        plain = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return plain.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))

    known = usable(rows)
    usual = known.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width, total = (usual["width"], usual["count"]) if usual else (0, 0)
    known, asked = (df.where(F.size("vector") == width) for df in (known, usable(queries)))
    shards, blocks = max(1, -(-total // shard_rows)), max(1, -(-asked.count() // block_rows))

    def pack(kind: str):
        def packed(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
            frame = frame.drop_duplicates("id").sort_values("id")
            vectors = np.stack(frame["vector"].to_numpy()).astype(float)
            tree = build_tree(np.arange(len(frame)), vectors) if kind == "tree" else None
            return pd.DataFrame({"part": [key[0]], kind: [pickle.dumps((frame["id"].to_numpy(), vectors, tree))]})

        return packed

    trees = known.dropDuplicates(["id"]).groupBy(F.pmod(F.xxhash64("id"), F.lit(shards)).alias("part"))
    trees = trees.applyInPandas(pack("tree"), "part long, tree binary")
    packs = asked.dropDuplicates(["id"]).groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("part"))
    packs = packs.applyInPandas(pack("queries"), "part long, queries binary")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for tree, block in zip(batch["tree"], batch["queries"], strict=True):
                (ids, vectors, root), (query_ids, points, _) = pickle.loads(tree), pickle.loads(block)
                found = Search(ids, vectors, query_ids, points, count, relax)
                found.visit(root, np.arange(len(points)))
                places = np.isfinite(found.far)
                yield pd.DataFrame({"query_id": np.repeat(query_ids, places.sum(axis=1)), "vec_id": found.best[places], "score": found.far[places]})

    pairs = trees.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(packs.withColumnRenamed("part", "block"), "block")
    found = pairs.select("tree", "queries").mapInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
