"""Dimension members: picking one row per natural key, seeding, and surrogate ids.

Dimensions are insert-only: a member that exists keeps its id and attributes, and a new one
takes its attributes from the earliest line that names it. "Earliest" is an explicit order
(load time, file name, line id), never the order rows happen to arrive in.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER = ["load_time", "file_name", "row_num"]


def earliest_per_key(df: DataFrame, key: Sequence[str], attrs: Sequence[str],
                     order: Sequence[str] = ORDER, extra: Sequence[str] = ()) -> DataFrame:
    """One row per ``key``: the attributes of the row that is first in ``order``.

    Implemented as ``min`` over a struct that leads with the order columns, so Spark
    aggregates partially on the map side: a key that holds a third of all rows is reduced
    before the shuffle instead of landing whole in one task. ``extra`` columns are carried
    from the same row (for example the batch in which the member first appears).
    """
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in (*extra, *attrs)]))
    out = df.groupBy(*key).agg(first.alias("__first"))
    return out.select(*key, *[F.col(f"__first.{c}").alias(c) for c in (*extra, *attrs)])


def literal_row(spark, row: Mapping[str, object], schema) -> DataFrame:
    """A one-row table with the given values cast to ``schema``'s types."""
    return spark.range(1).select(*[
        F.lit(row.get(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields
    ])


def new_members(candidates: DataFrame, existing: DataFrame, key: Sequence[str]) -> DataFrame:
    """Candidates whose natural key is absent from ``existing`` (NULL equals NULL)."""
    cond = [candidates[k].eqNullSafe(existing[k]) for k in key]
    return candidates.join(existing.select(*key), on=cond, how="left_anti")


def assign_surrogate_keys(new: DataFrame, key: Sequence[str], id_col: str,
                          start: Column | int = 0, buckets: int = 4096) -> DataFrame:
    """Give each new member a unique bigint id above ``start``, dense and deterministic.

    A global ``row_number`` would rank every member in one task. Instead members are hashed
    into ``buckets`` by their natural key and ranked within each bucket; the buckets' sizes
    (at most ``buckets`` rows, so safe to broadcast) give each bucket its offset. The ids
    depend only on the keys, never on partitioning, so a recomputation gives the same ids.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(buckets))
    order = [F.col(k).asc_nulls_first() for k in key]
    ranked = (new.withColumn("__bucket", bucket)
              .withColumn("__rank", F.row_number().over(
                  Window.partitionBy("__bucket").orderBy(*order))))
    sizes = ranked.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__size"))
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__bucket",
                           F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    out = ranked.join(F.broadcast(offsets), on="__bucket", how="inner")
    out = out.withColumn(id_col, (start_col + F.col("__offset") + F.col("__rank")).cast("bigint"))
    return out.drop("__bucket", "__rank", "__offset")


def max_id(dim: DataFrame, id_col: str) -> Column:
    """Largest id of a dimension (0 when empty), as a scalar subquery."""
    return dim.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint")).scalar()
