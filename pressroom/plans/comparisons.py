"""Comparing two stored facts, and guessed vendors with the purchase ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.operators.marks import marked, marks, place
from pressroom.schemas import GRAIN, REPORT_DECIMAL, SUMMED, UNKNOWN


def fact_differences(before: DataFrame, after: DataFrame, only_before: str, only_after: str, suffix: str,
                     both: str) -> DataFrame:
    """The grains on which two facts (as ``fact_by_grain`` gives them) differ, NULL equal to NULL.

    ``state`` is ``only_before``, ``only_after``, or ``both`` if a summed measure differs;
    ``units_<suffix>`` and ``revenue_<suffix>`` are after minus before. A hash of all that is compared
    and the place of the grain's hash tell which grains may differ; only their rows are stacked and
    grouped in full, which needs no join on keys that may be NULL.
    """
    # A hash passes over NULLs, so which values are NULL counts as a value of its own.
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in (*SUMMED, *GRAIN)])
    grain, whole = F.xxhash64(*GRAIN), F.xxhash64(*SUMMED, *GRAIN, nulls)
    hashes = before.select(place(grain).alias("place"), whole.alias("whole")).unionByName(
        after.select(place(grain).alias("place"), whole.alias("whole")))
    # Equal rows of both facts cancel out.
    places = marks(hashes.groupBy("place").agg(F.bit_xor("whole").alias("rest")).where("rest != 0"), "place")
    before, after = marked(before, grain, places)[1], marked(after, grain, places)[1]
    sums = F.struct(*SUMMED)
    stacked = (before.select(*GRAIN, sums.alias("old"), F.lit(None).cast(before.select(sums.alias("s")).schema["s"].dataType).alias("new"))
               .unionByName(after.select(*GRAIN, F.lit(None).cast(after.select(sums.alias("s")).schema["s"].dataType).alias("old"),
                                         sums.alias("new"))))
    pairs = stacked.groupBy(*GRAIN).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    state = (F.when(F.col("new").isNull(), only_before).when(F.col("old").isNull(), only_after).otherwise(both))
    gap = lambda m: (F.coalesce(f"new.{m}", F.lit(0)) - F.coalesce(f"old.{m}", F.lit(0))).cast(REPORT_DECIMAL)
    return pairs.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        *GRAIN, state.alias("state"), gap("units_sold").alias(f"units_{suffix}"), gap("revenue").alias(f"revenue_{suffix}"))


def ledger_vendors(line_vendors: DataFrame) -> DataFrame:
    """The vendor of each feed line by the latest ledger entry for it.

    An entry names its line by ``sales_row`` or by ``daily_row``; both become one key.
    """
    keys = F.array(F.struct(F.lit("sales").alias("feed"), F.col("sales_row").alias("row_num")),
                   F.struct(F.lit("daily").alias("feed"), F.col("daily_row").alias("row_num")))
    entries = line_vendors.select("file_name", "link_id", "vendor_id", F.inline(keys)).where("row_num is not null")
    return entries.groupBy("feed", "file_name", "row_num").agg(F.max(F.struct("link_id", "vendor_id")).alias("last")).select(
        "feed", "file_name", "row_num", F.nullif("last.vendor_id", F.lit("")).alias("true_vendor"))


def vendor_match_check(daily: DataFrame, sales: DataFrame, line_vendors: DataFrame) -> DataFrame:
    """Per vendor the lines and binding cost that it truly has and that it is guessed to have.

    ``daily`` and ``sales`` are cleaned lines with their guessed ``vendor_id``.
    """
    columns = ["file_name", "row_num", "vendor_id", "bc"]
    lines = (daily.select(F.lit("daily").alias("feed"), *columns)
             .unionByName(sales.select(F.lit("sales").alias("feed"), *columns)))
    # A pair of vendors is one row from here on.
    pairs = (lines.join(ledger_vendors(line_vendors), ["feed", "file_name", "row_num"], "left")
             .groupBy("vendor_id", F.coalesce("true_vendor", F.lit(UNKNOWN)).alias("true_vendor"))
             .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("bc"), F.lit(0)).cast(REPORT_DECIMAL).alias("cost")))
    none, no_cost, same = F.lit(0).cast("bigint"), F.lit(0).cast(REPORT_DECIMAL), F.col("vendor_id") == F.col("true_vendor")
    sides = F.array(
        F.struct(F.col("true_vendor").alias("of"), F.col("n").alias("true_lines"), none.alias("guessed_lines"),
                 F.when(same, F.col("n")).otherwise(none).alias("agreeing_lines"), F.col("cost").alias("true_cost"),
                 no_cost.alias("guessed_cost")),
        F.struct(F.col("vendor_id").alias("of"), none.alias("true_lines"), F.col("n").alias("guessed_lines"),
                 none.alias("agreeing_lines"), no_cost.alias("true_cost"), F.col("cost").alias("guessed_cost")))
    counts, costs = ["true_lines", "guessed_lines", "agreeing_lines"], ["true_cost", "guessed_cost"]
    return (pairs.select(F.inline(sides)).groupBy(F.col("of").alias("vendor_id"))
            .agg(*[F.sum(c).alias(c) for c in counts], *[F.sum(c).cast(REPORT_DECIMAL).alias(c) for c in costs]))
