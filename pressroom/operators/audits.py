"""Generic data-quality counts: duplicates, orphans, NULLs, ranges, negatives, lengths.

Every audit is one aggregate over the audited table (plus small dimension joins); none
collects rows to the driver except the gate, which reads back a handful of counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_col: str = "dup_count") -> DataFrame:
    """Key tuples that occur more than once (NULLs equal), with their number of rows."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)


def count_duplicated(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One-row table: number of rows whose key occurs more than once."""
    total = F.coalesce(F.sum("dup_count"), F.lit(0)).cast("bigint")
    return duplicate_keys(df, keys).agg(total.alias("violations"))


def count_orphans(child: DataFrame, key: str, parent: DataFrame, parent_key: str | None = None,
                  null_is_orphan: bool = True) -> DataFrame:
    """One-row table: child rows whose key has no parent row."""
    parent_key = parent_key or key
    rows = child if null_is_orphan else child.where(F.col(key).isNotNull())
    members = parent.select(F.col(parent_key).alias(key)).distinct()
    orphans = rows.select(key).join(members, on=key, how="left_anti")
    return orphans.agg(F.count(F.lit(1)).cast("bigint").alias("violations"))


def count_where(df: DataFrame, cond: Column) -> DataFrame:
    """One-row table: rows where ``cond`` holds (NULL counts as false)."""
    return df.agg(F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint").alias("violations"))


def outside_ranges(df: DataFrame, ranges: Mapping[str, tuple[float, float]],
                   label: str = "check") -> DataFrame:
    """One row per column: non-NULL values outside the closed range."""
    counts = df.agg(*[
        F.count_if(F.col(c).isNotNull() & ~F.col(c).between(lo, hi)).cast("bigint").alias(c)
        for c, (lo, hi) in ranges.items()
    ])
    return unpivot_counts(counts, list(ranges), label, "violations")


def unpivot_counts(one_row: DataFrame, cols: Sequence[str], name_col: str,
                   value_col: str) -> DataFrame:
    """Turn a one-row table of counts into one row per counted column."""
    return one_row.unpivot([], list(cols), name_col, value_col)


def negatives(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One-row table: values below zero per column (NULL is not negative)."""
    return df.agg(*[F.count_if(F.col(c) < 0).cast("bigint").alias(c) for c in cols])


def labelled_counts(parts: Mapping[str, DataFrame], label: str, value: str = "violations"
                    ) -> DataFrame:
    """Stack one-row count tables under their labels."""
    out = None
    for name, part in parts.items():
        row = part.select(F.lit(name).alias(label), F.col(value).cast("bigint").alias(value))
        out = row if out is None else out.unionByName(row)
    return out
