"""Approximate nearest neighbours by inner product, with a small-world graph for each shard.

Vectors are dealt into shards of bounded size by a hash of their id. A shard's graph has several
layers: all points lie in the lowest one, and each layer above holds a random sixteenth of the one
below. A search walks from the top down. In each layer it goes on from the nearest points found so
far until none of them has a nearer neighbour; in the lowest layer it keeps ``width`` points.

The graph is stored as flat arrays: a layer's links are one row of neighbours for each of its
points, and points are ordered so that a layer is the first part of them. Many points are added,
and many queries answered, at a time. Vectors of any length are put on a sphere by one more
component, on which the largest inner product is the nearest point. Equal vectors of a shard share
one point, so a large group of copies can't cut off a part of the graph.

Every query visits every shard, and the shards' results are merged. Scores are exact inner
products of the original vectors. Defined results: vectors that are null, empty or zero, or hold a
null or non-finite component, take no part; vectors of different lengths are never compared; of
rows that repeat an id only the smallest vector counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pressroom.llm.storage import settle

#: Links of a point in the upper layers; the lowest has twice as many.
LINKS = 16
#: Points added, and queries answered, together.
TOGETHER = 512
INDEX = ("length int, shard int, ids array<long>, starts array<int>, vectors array<double>, "
         "layers array<int>, links array<int>")
FOUND = "query_id long, vec_id long, score double"


def _on_sphere(vectors: np.ndarray) -> np.ndarray:
    """The vectors with one more component, all of length 1."""
    scaled = vectors / np.sqrt((vectors ** 2).sum(axis=1).max())
    rest = np.sqrt(np.maximum(1 - (scaled ** 2).sum(axis=1, keepdims=True), 0))
    return np.hstack([scaled, rest]).astype(np.float32)


def walk(points: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray,
         width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest points that each query finds from its ``start``, nearest first, and
    their products; -inf where there are fewer."""
    every = np.arange(len(queries))
    seen = np.zeros((len(queries), len(links)), bool)
    found = np.repeat(start[:, None], width, axis=1)
    near = np.full(found.shape, -np.inf, np.float32)
    is_open = np.zeros(found.shape, bool)
    near[:, 0] = np.einsum("ij,ij->i", queries, points[start])
    is_open[:, 0] = seen[every, start] = True
    while True:
        ahead = np.where(is_open, near, -np.inf)
        nearest = ahead.argmax(axis=1)
        live = np.flatnonzero(ahead[every, nearest] > -np.inf)
        if not len(live):
            break
        is_open[live, nearest[live]] = False
        around = links[found[live, nearest[live]]]
        new = ~seen[live[:, None], around]
        seen[live[:, None], around] = True
        products = np.matmul(points[around], queries[live][:, :, None])[:, :, 0]
        both = np.hstack([near[live], np.where(new, products, -np.inf)])
        best = np.argpartition(-both, width - 1, axis=1)[:, :width]
        near[live] = np.take_along_axis(both, best, 1)
        found[live] = np.take_along_axis(np.hstack([found[live], around]), best, 1)
        is_open[live] = np.take_along_axis(np.hstack([is_open[live], new]), best, 1) & (near[live] > -np.inf)
    order = np.argsort(-near, axis=1, kind="stable")
    return np.take_along_axis(found, order, 1), np.take_along_axis(near, order, 1)


def _spread(points: np.ndarray, near: np.ndarray, products: np.ndarray, count: int) -> np.ndarray:
    """Which ``count`` of the points ``near`` (nearest first) to link: first those that are nearer
    to the point itself than to any linked one, so that links lead in all directions."""
    vectors = points[near]
    among = np.matmul(vectors, vectors.transpose(0, 2, 1))
    to_linked = np.full(products.shape, -np.inf, np.float32)
    linked = np.zeros(products.shape, bool)
    for j in range(near.shape[1]):
        linked[:, j] = (products[:, j] > to_linked[:, j]) & (linked.sum(axis=1) < count)
        to_linked = np.where(linked[:, j:j + 1], np.maximum(to_linked, among[:, j]), to_linked)
    # Free places go to the nearest of the others.
    return np.argsort(~linked, axis=1, kind="stable")[:, :count]


def _link(points: np.ndarray, links: np.ndarray, of: np.ndarray, near: np.ndarray, products: np.ndarray) -> None:
    """Give the points ``of`` their links among the points ``near``. A free place links a point to itself."""
    for at in range(0, len(of), TOGETHER):
        own, ids, close = of[at:at + TOGETHER], near[at:at + TOGETHER], products[at:at + TOGETHER]
        order = np.argsort(-close, axis=1, kind="stable")
        ids, close = np.take_along_axis(ids, order, 1), np.take_along_axis(close, order, 1)
        count = min(links.shape[1], ids.shape[1])
        chosen = np.repeat(np.arange(count)[None], len(own), axis=0)
        crowded = np.flatnonzero((close > -np.inf).sum(axis=1) > count)
        if len(crowded):
            chosen[crowded] = _spread(points, ids[crowded], close[crowded], count)
        ids, close = np.take_along_axis(ids, chosen, 1), np.take_along_axis(close, chosen, 1)
        links[own] = own[:, None]
        links[own, :count] = np.where(close > -np.inf, ids, own[:, None])


def _link_back(points: np.ndarray, links: np.ndarray, new: np.ndarray) -> None:
    """Link the neighbours of the ``new`` points to them as well."""
    width = links.shape[1]
    source, target = np.repeat(new, width), links[new].ravel()
    source, target = source[source != target], target[source != target]
    order = np.lexsort([-np.einsum("ij,ij->i", points[source], points[target]), target])
    source, target = source[order], target[order]
    of, first = np.unique(target, return_index=True)
    nth = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
    row = np.searchsorted(of, target)
    incoming = np.repeat(of[:, None], width, axis=1)
    incoming[row[nth < width], nth[nth < width]] = source[nth < width]
    for at in range(0, len(of), TOGETHER):
        own, more = of[at:at + TOGETHER], incoming[at:at + TOGETHER]
        near = np.hstack([links[own], more])
        products = np.matmul(points[near], points[own][:, :, None])[:, :, 0]
        known = (more[:, :, None] == links[own][:, None]).any(axis=2)
        products[(near == own[:, None]) | np.hstack([np.zeros_like(known), known])] = -np.inf
        _link(points, links, own, near, products)


def build_layers(points: np.ndarray, width: int) -> list[np.ndarray]:
    """The links of each layer, the lowest first, for points in random order."""
    sizes = [len(points)]
    while sizes[-1] > 2 * LINKS:
        sizes.append(sizes[-1] // LINKS)
    layers = [np.repeat(np.arange(n, dtype=np.int32)[:, None], LINKS * (1 + (i == 0)), axis=1)
              for i, n in enumerate(sizes)]
    done = 0
    while done < len(points):
        new = np.arange(done, min(len(points), max(2 * done, 2 * LINKS), done + TOGETHER))
        start = np.zeros(len(new), np.int32)
        among = points[new] @ points[new].T
        np.fill_diagonal(among, -np.inf)
        for links in reversed(layers):
            inside = new[new < len(links)]
            near, products = np.empty((len(new), 0), np.int32), np.empty((len(new), 0), np.float32)
            if done:
                # Points of this layer that are linked already.
                near, products = walk(points, links[:done], points[new], start, width if len(inside) else 1)
                start = near[:, 0]
            if len(inside):
                n = len(inside)
                fellows = np.argsort(-among[:n, :n], axis=1)[:, :2 * LINKS]
                _link(points, links, inside, np.hstack([near[:n], inside[fellows].astype(np.int32)]),
                      np.hstack([products[:n], np.take_along_axis(among[:n, :n], fellows, 1)]))
                _link_back(points, links, inside)
        done = int(new[-1]) + 1
    return layers


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


@dataclass(frozen=True)
class Shard:
    """Distinct vectors in random order, and the ids of each in ascending order."""

    ids: np.ndarray
    starts: np.ndarray
    vectors: np.ndarray
    layers: list[np.ndarray]


def _build(rows: pa.Table, width: int) -> Shard:
    ids, vectors = rows["vec_id"].to_numpy(), _matrix(rows["vector"], len(rows))
    order = np.lexsort([*vectors.T[::-1], ids])
    ids, vectors = ids[order], vectors[order]
    once = np.concatenate([[True], ids[1:] != ids[:-1]])
    vectors, point = np.unique(vectors[once] + 0.0, axis=0, return_inverse=True)
    shuffled = np.random.default_rng(len(vectors)).permutation(len(vectors))
    place = np.argsort(shuffled)[point.ravel()]
    vectors = vectors[shuffled]
    order = np.argsort(place, kind="stable")
    return Shard(ids[once][order], np.searchsorted(place[order], np.arange(len(vectors) + 1)), vectors,
                 build_layers(_on_sphere(vectors), width))


def build_index(rows: DataFrame, shard_rows: int = 8192, width: int = 64) -> DataFrame:
    """One row for each shard of ``rows`` (``vec_id``, ``vector``): its graph as flat arrays."""
    shards = max(1, -(-rows.count() // shard_rows))

    def build(keys: tuple, group: pa.Table) -> pa.Table:
        shard = _build(group, width)
        columns = [shard.ids, shard.starts, shard.vectors.ravel(), [len(x) for x in shard.layers],
                   np.concatenate([x.ravel() for x in shard.layers])]
        types = [pa.int64(), pa.int32(), pa.float64(), pa.int32(), pa.int32()]
        return pa.table([pa.array([k.as_py()], pa.int32()) for k in keys]
                        + [pa.array([c], pa.list_(t)) for c, t in zip(columns, types)],
                        names=["length", "shard", "ids", "starts", "vectors", "layers", "links"])

    return (rows.select("vec_id", "vector", F.size("vector").alias("length"),
                        F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"))
            .groupBy("length", "shard").applyInArrow(build, INDEX))


def _stored(row: pa.Table) -> Shard:
    ids, starts, flat, sizes, links = (row[c].combine_chunks().flatten().to_numpy(zero_copy_only=False)
                                       for c in ("ids", "starts", "vectors", "layers", "links"))
    layers, at = [], 0
    for i, n in enumerate(sizes.tolist()):
        wide = LINKS * (1 + (i == 0))
        layers.append(links[at:at + n * wide].reshape(n, wide))
        at += n * wide
    return Shard(ids, starts, flat.reshape(int(sizes[0]), -1), layers)


def search_shard(shard: Shard, own_ids: np.ndarray, queries: np.ndarray, k: int, width: int
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, id and exact product of the ``k`` best vectors found for each query."""
    points = _on_sphere(shard.vectors)
    # Scaled to length 1, since only the order of the products counts here.
    unit = queries / np.sqrt((queries ** 2).sum(axis=1, keepdims=True))
    asked = np.hstack([unit, np.zeros((len(queries), 1))]).astype(np.float32)
    start = np.zeros(len(queries), np.int32)
    for links in shard.layers[:0:-1]:
        start = walk(points, links, asked, start, 4)[0][:, 0]
    near, products = walk(points, shard.layers[0], asked, start, max(width, k + 1))
    query, nth = np.nonzero(products > -np.inf)
    point = near[query, nth]
    score = np.einsum("ij,ij->i", queries[query], shard.vectors[point])
    # Only the first ids of a group of copies can be among the best; one may be the query itself.
    copies = np.minimum(shard.starts[point + 1] - shard.starts[point], k + 1)
    offset = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
    found = shard.ids[np.repeat(shard.starts[point], copies) + offset]
    query, score = np.repeat(query, copies), np.repeat(score, copies)
    other = found != own_ids[query]
    query, found, score = query[other], found[other], score[other]
    order = np.lexsort([found, -score, query])
    query, found, score = query[order], found[order], score[order]
    best = np.arange(len(query)) - np.searchsorted(query, query) < k
    return own_ids[query[best]], found[best], score[best]


def search_index(index: DataFrame, queries: DataFrame, k: int = 20, width: int = 160,
                 block_rows: int = 16_384) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` nearest vectors found
    for every row of ``queries`` (``vec_id``, ``vector``), itself left out."""
    blocks = max(1, -(-queries.count() // block_rows))

    def search(stored: pa.Table, asked: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(stored) and len(asked):
            shard, ids, vectors = _stored(stored), asked["vec_id"].to_numpy(), _matrix(asked["vector"], len(asked))
            found += [search_shard(shard, ids[at:at + TOGETHER], vectors[at:at + TOGETHER], k, width)
                      for at in range(0, len(ids), TOGETHER)]
        return pa.table([np.concatenate(x) for x in zip(*found)], names=["query_id", "vec_id", "score"])

    keys = ["length", "shard", "block"]
    last_shard = index.agg(F.coalesce(F.max("shard"), F.lit(0))).first()[0]
    asked = (queries.select("vec_id", "vector", F.size("vector").alias("length"),
                            F.pmod(F.xxhash64(F.lit(1), "vec_id"), F.lit(blocks)).cast("int").alias("block"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(last_shard)))))
    stored = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = stored.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows of ``vectors`` (``vec_id``, ``embedding``) that take part."""
    parts = F.transform("embedding", lambda x: x.cast("double"))
    sound = ~F.exists(parts, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & sound & F.exists(parts, lambda x: x != 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"), parts.alias("vector"))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, shard_rows: int = 8192, width: int = 160) -> DataFrame:
    """The ``k`` nearest vectors found for every row of ``vectors`` that ``is_query`` picks by its ``vec_id``."""
    rows = settle(usable_vectors(vectors), "usable-vectors")
    index = settle(build_index(rows, shard_rows), "vector-graphs")
    queries = rows.where(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    return search_index(index, settle(queries, "query-vectors"), k, width)
