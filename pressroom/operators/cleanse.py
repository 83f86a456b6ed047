"""Generic cleansing steps: each is one projection over a whole table, configured by columns.

They compose with ``DataFrame.transform`` and stay inside whole-stage code generation; the
only step that needs more than one row is the mean imputation, which adds one aggregate.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from pressroom.functions.dates import warehouse_date
from pressroom.functions.text import empty_to_null, replace_literal, strip_bom, trim_spaces


def blanks_to_null(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Empty strings become NULL in the given (by default all) string columns."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: empty_to_null(c) for c in cols})


def strip_boms(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove a leading byte-order mark from each column."""
    return df.withColumns({c: strip_bom(c) for c in cols})


def standardize_dates(df: DataFrame, src: str, dst: str, sentinel: bool = True) -> DataFrame:
    """Read ``src`` by the warehouse's day-first rule into the date column ``dst``."""
    return df.withColumn(dst, warehouse_date(src, sentinel=sentinel))


def abs_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Flip negative values; NULL stays NULL."""
    return df.withColumns({c: F.abs(c) for c in cols})


def abs_all_numeric(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Flip negatives in every numeric column (line ids and other ``exclude`` columns kept)."""
    skip = set(exclude)
    cols = [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in skip]
    return abs_columns(df, cols)


def reset_above(df: DataFrame, col: str, hi, value) -> DataFrame:
    """A value above ``hi`` becomes ``value`` (a discount above 1 becomes 0, not 1)."""
    c = F.col(col)
    return df.withColumn(col, F.when(c > hi, F.lit(value).cast(df.schema[col].dataType))
                         .otherwise(c))


def trim_to_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Trim spaces; blank becomes NULL."""
    return df.withColumns({c: trim_spaces(c) for c in cols})


def fill_constants(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill NULL per column with a constant of the column's type."""
    return df.withColumns({
        c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
        for c, v in defaults.items()
    })


def repair_text(df: DataFrame, cols: Iterable[str], replacements: Mapping[str, str]) -> DataFrame:
    """Replace mis-encoded text literally in each column."""
    out = {}
    for c in cols:
        expr = F.col(c)
        for bad, good in replacements.items():
            expr = replace_literal(expr, bad, good)
        out[c] = expr
    return df.withColumns(out)


def with_group_values(df: DataFrame, values: Mapping[str, Column],
                      by: Sequence[str] = ()) -> DataFrame:
    """Add aggregate values computed over all rows of ``df`` (or of each group ``by``).

    Without groups the aggregate is a scalar subquery, computed once and plugged into the
    projection. With groups (batches of an incremental load) it is a grouped aggregate
    joined back on the group key; there are few groups, so the joined side is small.
    """
    if not values:
        return df
    if not by:
        # One subquery for all values: project its struct once, then take its fields.
        row = df.agg(F.struct(*[v.alias(k) for k, v in values.items()])).scalar()
        df = df.withColumn("__group_values", row)
        df = df.withColumns({k: F.col("__group_values").getField(k) for k in values})
        return df.drop("__group_values")
    per_group = df.groupBy(*by).agg(*[v.alias(k) for k, v in values.items()])
    return df.join(F.broadcast(per_group), on=list(by), how="left")


def impute(df: DataFrame, fills: Mapping[str, tuple[Column, Column]],
           by: Sequence[str] = ()) -> DataFrame:
    """Replace values by a table-wide (or per-group) statistic.

    ``fills`` maps a column to ``(statistic, replace_when)``: the aggregate to compute over
    the table and the condition under which a row's value is replaced by it.
    """
    names = {c: f"__fill_{c}" for c in fills}
    df = with_group_values(df, {names[c]: stat for c, (stat, _) in fills.items()}, by)
    df = df.withColumns({
        c: F.when(cond, F.col(names[c]).cast(df.schema[c].dataType)).otherwise(F.col(c))
        for c, (_, cond) in fills.items()
    })
    return df.drop(*names.values())


def rounded_mean(col: str, scale: int = 2, where: Column | None = None) -> Column:
    """Mean of the present values (optionally only where ``where`` holds), half up."""
    c = F.col(col)
    return F.round(F.avg(c if where is None else F.when(where, c)), scale)


def diluted_mean(col: str, scale: int = 3) -> Column:
    """Sum of the present values divided by the number of all rows, half to even."""
    total = F.coalesce(F.sum(col), F.lit(0))
    return F.bround(F.try_divide(total, F.count(F.lit(1))), scale)
