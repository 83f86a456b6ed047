"""Exact top-k search by inner product, with a KD-tree for each shard of the vectors.

Vectors are dealt into shards of bounded size. A shard's tree splits at medians along the widest
side and keeps a tight bounding box for every node. A query walks a tree best box first: the
largest inner product that any point of a box could have bounds what lies inside, and the walk
ends when no box can beat the query's k-th score. Every query starts in its own shard; the k-th
score found there goes along to the other shards, so most of their boxes are never opened.

Components are whole numbers, ``floor(scale * x)``, so scores are exact. Defined results: vectors
that are null or hold a null or non-finite component take no part; vectors of different lengths
are never compared; equal scores go to the smaller id. Rows that repeat a query's id count as the
query itself, which is asked once, with the smallest of its vectors; other repeated rows each take
a rank.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pressroom.llm.storage import settle

LEAF = 256
LOWEST = -(1 << 63)
FOUND = "query_id long, vec_id long, score long"
#: Whole numbers up to this are exact in floating point.
EXACT = float(1 << 53)


@dataclass
class Node:
    """Points ``start`` to ``stop`` of the tree's order, and the nodes below, if any."""

    start: int
    stop: int
    below: tuple[int, int] | None = None


class KdTree:
    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self.order = np.arange(len(ids))
        self.nodes: list[Node] = []
        self.low: list[np.ndarray] = []
        self.high: list[np.ndarray] = []
        self._grow(points, 0, len(ids))
        self.ids, self.points = ids[self.order], points[self.order]

    def _grow(self, points: np.ndarray, start: int, stop: int) -> int:
        inside = points[self.order[start:stop]]
        number = len(self.nodes)
        node = Node(start, stop)
        self.nodes.append(node)
        self.low.append(inside.min(axis=0))
        self.high.append(inside.max(axis=0))
        width = self.high[-1] - self.low[-1]
        if stop - start > LEAF and width.size and width.max() > 0:
            middle = (stop - start) // 2
            self.order[start:stop] = self.order[start:stop][np.argpartition(inside[:, width.argmax()], middle)]
            node.below = (self._grow(points, start, start + middle), self._grow(points, start + middle, stop))
        return number

    def search(self, queries: np.ndarray, own_ids: np.ndarray, least: np.ndarray, k: int) -> list[list[tuple[int, int]]]:
        """The best (score, id) of each query that reach its score in ``least``."""
        bounds = (np.maximum(queries, 0) @ np.array(self.high).T + np.minimum(queries, 0) @ np.array(self.low).T)
        out = []
        for query, own, kth, bound in zip(queries, own_ids, least, bounds):
            best: list[tuple[int, int]] = []
            open_boxes = [(-bound[0], 0)]
            while open_boxes and -open_boxes[0][0] >= kth:
                node = self.nodes[heappop(open_boxes)[1]]
                if node.below:
                    for i in node.below:
                        heappush(open_boxes, (-bound[i], i))
                    continue
                scores = self.points[node.start:node.stop] @ query
                ids = self.ids[node.start:node.stop]
                near = np.flatnonzero((scores >= kth) & (ids != own))
                best = sorted([*best, *((-int(scores[i]), int(ids[i])) for i in near)])[:k]
                if len(best) == k:
                    kth = max(kth, -best[-1][0])
            out.append([(-score, i) for score, i in best])
        return out


def _matrix(rows: pa.Table) -> np.ndarray:
    flat = rows["vector"].combine_chunks()
    values = flat.flatten().to_numpy(zero_copy_only=False) if len(rows) else np.empty(0, np.int64)
    return values.reshape(len(rows), -1) if len(rows) else np.empty((0, 0), np.int64)


def _search(points: pa.Table, queries: pa.Table, least: np.ndarray, k: int) -> pa.Table:
    found: list[tuple[int, int, int]] = []
    if len(points) and len(queries):
        a, b = _matrix(points), _matrix(queries)
        if a.size and float(np.abs(a.astype(float)).max()) * float(np.abs(b.astype(float)).max()) * a.shape[1] < EXACT:
            a, b, least = a.astype(float), b.astype(float), least.astype(float)
        ids = queries["vec_id"].to_numpy()
        tree = KdTree(points["vec_id"].to_numpy(), a)
        for query, best in zip(ids.tolist(), tree.search(b, ids, least, k)):
            found += [(query, i, score) for score, i in best]
    columns = list(zip(*found)) or [(), (), ()]
    return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns)})


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, shard_rows: int = 8192,
          block_rows: int = 8192) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` best vectors for
    every row of ``vectors`` (``vec_id``, ``embedding``) that ``is_query`` picks."""
    parts = F.transform("embedding", lambda x: x.cast("double"))
    usable = ~F.exists(parts, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = settle(vectors.where(F.col("vec_id").isNotNull() & usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.coalesce(is_query, F.lit(False)).alias("is_query"),
        F.transform(parts, lambda x: F.floor(x * scale)).alias("vector")), "vectors")
    total, n_asked = rows.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    shards, blocks = max(1, -(-total // shard_rows)), max(1, -(-n_asked // block_rows))
    rows = rows.select("*", F.size("vector").alias("length"),
                       F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"))

    asked = settle(rows.where("is_query").groupBy("vec_id", "shard").agg(F.min("vector").alias("vector"))
                   .select(F.size("vector").alias("length"), "shard", "vec_id", "vector"), "query-vectors")
    home_keys = ["length", "shard"]
    in_own_shard: Callable[[pa.Table, pa.Table], pa.Table] = lambda near, asked_here: _search(
        near, asked_here, np.full(len(asked_here), LOWEST), k)
    home = settle(rows.groupBy(*home_keys).cogroup(asked.groupBy(*home_keys)).applyInArrow(in_own_shard, FOUND),
                  "home-results")
    # With fewer than k at home, anything elsewhere may still count.
    known = home.groupBy("query_id").agg(F.min("score").alias("kth"), F.count(F.lit(1)).alias("n")).select(
        F.col("query_id"), F.when(F.col("n") >= k, F.col("kth")).alias("kth"))
    queries = (asked.join(known, F.col("vec_id") == F.col("query_id"), "left")
               .withColumn("block", F.pmod(F.xxhash64(F.lit(1), "vec_id"), F.lit(blocks)).cast("int"))
               .withColumn("to", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where("to <> shard")
               .select("length", F.col("to").alias("shard"), "block", "vec_id", "vector",
                       F.coalesce("kth", F.lit(LOWEST)).alias("kth")))
    points = rows.select("length", "shard", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                         "vec_id", "vector")
    keys = ["length", "shard", "block"]
    elsewhere: Callable[[pa.Table, pa.Table], pa.Table] = lambda near, asked_here: _search(
        near, asked_here, asked_here["kth"].to_numpy(), k)
    queries = queries.toDF(*queries.columns)  # columns of its own, apart from those of points
    away = points.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(elsewhere, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (home.unionByName(away).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
