"""Telling rows apart by a small set of marks instead of a join that moves them.

A set of 64-bit hashes is kept as marks in a fixed number of places, small enough for every
executor however many hashes there are. A row whose place bears no mark is surely not in the set;
one whose place does may be, and is then compared in full. So the marks never change a result:
they only spare the other rows a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Places for marks, 64 to a row: at most a million rows of two numbers.
PLACES = 1 << 26


def place(hashed: Column) -> Column:
    """The number of a hash's place; hashes that share one bear marks together."""
    return hashed.bitwiseAND(F.lit(PLACES - 1))


def _place(hashed: Column) -> tuple[Column, Column]:
    """The row of marks that a hash belongs to, and its bit there."""
    return F.shiftright(place(hashed), 6), hashed.bitwiseAND(F.lit(63)).cast("int")


def marks(hashes: DataFrame, column: str) -> DataFrame:
    """The marks of all values of the bigint ``column``."""
    row, bit = _place(F.col(column))
    one = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    return hashes.groupBy(row.alias("__row")).agg(F.bit_or(one).alias("__bits"))


def marked(df: DataFrame, hashed: Column, by_marks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose hash surely is not among the marked ones, and the others."""
    row, bit = _place(hashed)
    out = df.withColumn("__row", row).join(F.broadcast(by_marks), "__row", "left")
    hit = F.coalesce(F.getbit("__bits", bit), F.lit(0)) == 1
    return out.where(~hit).select(*df.columns), out.where(hit).select(*df.columns)
