"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.llm.storage import settle


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node among them and itself: those above
    the node (``large``), or the node and those below it. Connectivity stays the same."""
    if large:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.min("b").alias("m")).select(
        F.col("a").alias("node"), F.least("a", "m").alias("m"))
    linked = around.join(least, F.col("a") == F.col("node"))
    if large:
        new = linked.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        new = linked.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select(F.col("node").alias("a"), F.col("m").alias("b")))
    return new.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every node of ``edges``
    (``a``, ``b``) that is not a root itself.

    Large and small stars alternate until nothing changes, which takes a number of rounds that
    grows with the logarithm of the longest chain.
    """
    state, before = edges.select("a", "b").where("a <> b"), None
    while True:
        state = settle(_star(_star(state, large=True), large=False), "components")
        now = tuple(state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return state.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
