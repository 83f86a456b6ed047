"""Window operators. Every window is partitioned; they run on aggregated rows (one per
group and month, or per group and channel), never on raw feed lines, so a hot key holds a
handful of rows rather than a third of the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int
                    ) -> DataFrame:
    """At most ``n`` rows per group in ``order``; ties are cut by the order's later keys.

    Filtering directly on the rank lets Spark plan a per-group limit before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("__rank", rank).where(F.col("__rank") <= n).drop("__rank")


def rolling_mean_rows(df: DataFrame, by: Sequence[str], order: str, col: str, n: int,
                      out: str) -> DataFrame:
    """Mean of the current and up to ``n - 1`` previous rows of the group."""
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(1 - n, 0)
    return df.withColumn(out, F.avg(F.col(col).cast("double")).over(w))


def rolling_mean_months(df: DataFrame, by: Sequence[str], month_date: str, col: str, n: int,
                        out: str) -> DataFrame:
    """Mean over the group's rows whose month lies within the ``n`` calendar months ending at
    this row's month; months without rows are absent, not zero."""
    d = F.col(month_date)
    index = F.year(d) * 12 + F.month(d)
    w = Window.partitionBy(*by).orderBy(index).rangeBetween(1 - n, 0)
    return df.withColumn(out, F.avg(F.col(col).cast("double")).over(w))


def share_of_total(df: DataFrame, by: Sequence[str], col: str, total: str) -> DataFrame:
    """Add the group's total of ``col``; the share is the row's value over it."""
    return df.withColumn(total, F.sum(col).over(Window.partitionBy(*by)))
