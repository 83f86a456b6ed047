"""Ordering a report's rows and taking a first look at a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def sort_report(df: DataFrame, keys: Sequence[tuple[str, str]]) -> DataFrame:
    """Sort by ``(column, "asc" | "desc")`` keys with NULL placed highest, as the reports
    define it: last when ascending, first when descending."""
    order = [F.col(c).asc_nulls_last() if d == "asc" else F.col(c).desc_nulls_first()
             for c, d in keys]
    return df.orderBy(*order)


def number_rows(df: DataFrame) -> DataFrame:
    """Rows of a sorted table with their place ``part`` and ``nth`` in the sort.

    The two must be stored with the rows, since a sort that runs again may deal them out anew.
    """
    place = F.monotonically_increasing_id()
    return df.select("*", F.shiftright(place, 33).alias("part"), place.bitwiseAND(F.lit((1 << 33) - 1)).alias("nth"))


def positions(stored: DataFrame) -> DataFrame:
    """A stored table of ``number_rows`` with ``position``: 1, 2, 3 and so on, without gaps.

    Only the sizes of the parts (one row for each task of the sort) are summed in one place.
    """
    sizes = stored.groupBy("part").agg(F.count(F.lit(1)).alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    return (stored.join(starts, "part").withColumn("position", F.col("start") + F.col("nth") + 1)
            .drop("part", "nth", "start"))


def preview_rows(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order``; Spark plans it as a top-n, not a full sort."""
    return df.orderBy(*order).limit(n)
