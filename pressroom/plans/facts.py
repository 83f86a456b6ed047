"""From cleaned feed lines to fact rows: vendor by score, DC acceptance, conform, roll-up.

The feeds carry no vendor id; a line's vendor is the one whose score equals the line's
vendor score, and when several vendors share a score the smallest id is taken, so a line
never joins twice and no measure is counted twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressroom.plans.dimensions import vendor_lookup
from pressroom.schemas import AVERAGED, CONFORMED, GRAIN, MEASURES, SUMMED, UNKNOWN


def _known_by(members: DataFrame, b: str) -> Column:
    """A member is known to a line of batch ``b`` when it existed before or came no later."""
    return F.col("first_batch").isNull() | (F.col("first_batch") <= F.col(b))


def assign_vendor(lines: DataFrame, vendors: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``vendor_id``: smallest vendor whose score equals ``vscr``, else 'unknown'.

    ``vendors`` may carry ``first_batch`` (NULL for members of an earlier load); a line of
    batch ``d`` then only sees vendors known after batch ``d``'s inserts. Vendors that share a
    score are reduced to one per batch before they meet the lines' scores. The lookup has at
    most one row per (batch, score), so it is small and the lines are joined where they lie.
    """
    if not by:
        lookup = vendor_lookup(vendors).withColumnRenamed("vendor_score", "vscr")
        out = lines.join(F.broadcast(lookup), on="vscr", how="left")
    else:
        b = by[0]
        pairs = lines.select(b, "vscr").distinct()
        real = vendors.where(F.col("vendor_id") != F.lit(UNKNOWN)) \
                      .groupBy(F.col("vendor_score").alias("vscr"), "first_batch") \
                      .agg(F.min("vendor_id").alias("vendor_id"))
        lookup = (pairs.join(real, on="vscr", how="inner")
                  .where(_known_by(real, b))
                  .groupBy(b, "vscr").agg(F.min("vendor_id").alias("vendor_id")))
        out = lines.join(F.broadcast(lookup), on=[b, "vscr"], how="left")
    return out.withColumn("vendor_id", F.coalesce("vendor_id", F.lit(UNKNOWN)))


def vendor_line_counts(daily: DataFrame, sales: DataFrame, vendors: DataFrame) -> DataFrame:
    """Per vendor (the unknown vendor included): the cleaned feed lines its score draws in.

    Lines are counted per score first (a partial aggregate over a bounded set of scores),
    then each score goes to the vendor that ``assign_vendor`` would give it, so a vendor
    sharing its score with a smaller id gets no lines and every line counts once. Lines
    whose score no vendor has, or that carry none, count for the unknown vendor.
    """
    per_score = (daily.select("vscr", F.lit(1).alias("d"), F.lit(0).alias("s"))
                 .unionByName(sales.select("vscr", F.lit(0).alias("d"), F.lit(1).alias("s")))
                 .groupBy("vscr").agg(F.sum("d").alias("d"), F.sum("s").alias("s")))
    lookup = vendor_lookup(vendors).withColumnRenamed("vendor_score", "vscr")
    per_vendor = (per_score.join(lookup, "vscr", "left")
                  .withColumn("vendor_id", F.coalesce("vendor_id", F.lit(UNKNOWN)))
                  .groupBy("vendor_id").agg(F.sum("d").alias("daily_lines"),
                                            F.sum("s").alias("sales_lines")))
    return (vendors.select("vendor_id", "vendor_name", "vendor_score")
            .join(per_vendor, "vendor_id", "left")
            .select("vendor_id", "vendor_name", "vendor_score",
                    F.coalesce("daily_lines", F.lit(0)).cast("bigint").alias("daily_lines"),
                    F.coalesce("sales_lines", F.lit(0)).cast("bigint").alias("sales_lines")))


def split_by_dc(daily: DataFrame, dcs: DataFrame, by: Sequence[str] = ()
                ) -> tuple[DataFrame, DataFrame]:
    """Daily lines whose ``stncode`` is exactly a DC member, and the rest (rejected)."""
    if not by:
        known = dcs.select(F.col("dc_id").alias("stncode")).distinct()
        keys = ["stncode"]
    else:
        b = by[0]
        pairs = daily.select(b, "stncode").distinct()
        members = dcs.select(F.col("dc_id").alias("stncode"), "first_batch")
        known = (pairs.join(members, on="stncode", how="inner")
                 .where(_known_by(members, b)).select(b, "stncode").distinct())
        keys = [b, "stncode"]
    known = F.broadcast(known)  # at most one row per DC and batch
    accepted = daily.join(known, on=keys, how="left_semi")
    rejected = daily.join(known, on=keys, how="left_anti") \
                    .withColumn("reason", F.lit("unknown dc"))
    return accepted, rejected


def margin_pct(revenue: Column, cost: Column) -> Column:
    """(revenue - cost) / revenue x 100 as a double; NULL when revenue is 0."""
    return F.try_divide((revenue - F.coalesce(cost, F.lit(0))).cast("double"),
                        revenue.cast("double")) * F.lit(100.0)


def _typed(df: DataFrame, extra: Sequence[str]) -> DataFrame:
    return df.select(*extra, *[F.col(c).cast(t).alias(c) for c, t in CONFORMED])


def conform_daily(daily: DataFrame, by: Sequence[str] = (), units_from: str = "units_sold",
                  with_margin: bool = True) -> DataFrame:
    """Daily readings in fact shape: DC, product type, unknown channel, units from misc1.

    ``units_from="rv"`` takes units from the returns column instead, and
    ``with_margin=False`` leaves the daily margin NULL; both reproduce the original load
    script's behaviour, which makes every DC's return rate 100% and the margin report
    sales-only.
    """
    rev = F.col("rev")
    margin = margin_pct(rev, F.col("bc")) if with_margin else F.lit(None).cast("double")
    df = daily.select(
        *by, "file_name", "row_num",
        F.col("reading_dt").alias("dt"),
        F.col("stncode").alias("dc_id"),
        F.lit(None).cast("string").alias("edid"),
        F.col("typ"),
        F.lit(UNKNOWN).alias("channel_code"),
        "vendor_id",
        F.col("pd").alias("printrun"),
        F.col("bc").alias("binding_cost"),
        F.col(units_from).alias("units_sold"),
        F.lit(None).alias("unit_price"),
        F.lit(None).alias("discount"),
        rev.alias("revenue"),
        F.col("rv").alias("returns_count"),
        F.col("tmp").alias("temperature"),
        F.col("hmd").alias("humidity"),
        F.col("vscr").alias("vendor_score"),
        margin.alias("gross_margin_pct"),
    )
    return _typed(df, by)


def sales_revenue(qty: Column, price: Column) -> Column:
    """Gross line revenue, quantity times unit price; currencies are never converted."""
    return (qty * price).cast("decimal(18,4)")


def conform_sales(sales: DataFrame, by: Sequence[str] = (), dc_col: str | None = None
                  ) -> DataFrame:
    """Sales lines in fact shape: unknown DC (or ``dc_col``), edition, channel, revenue."""
    revenue = sales_revenue(F.col("tqty"), F.col("uprice"))
    dc = F.col(dc_col) if dc_col else F.lit(UNKNOWN)
    df = sales.select(
        *by, "file_name", "row_num",
        F.col("sale_dt").alias("dt"),
        dc.alias("dc_id"),
        F.col("edid"),
        F.lit(None).cast("string").alias("typ"),
        F.col("chnl").alias("channel_code"),
        "vendor_id",
        F.col("pd").alias("printrun"),
        F.col("bc").alias("binding_cost"),
        F.col("tqty").alias("units_sold"),
        F.col("uprice").alias("unit_price"),
        F.col("dscnt").alias("discount"),
        revenue.alias("revenue"),
        F.lit(None).alias("returns_count"),
        F.lit(None).alias("temperature"),
        F.lit(None).alias("humidity"),
        F.col("vscr").alias("vendor_score"),
        margin_pct(revenue, F.col("bc")).alias("gross_margin_pct"),
    )
    return _typed(df, by)


ROLLUP_TYPES = {
    "printrun": "bigint", "binding_cost": "decimal(28,4)", "units_sold": "decimal(28,4)",
    "revenue": "decimal(28,4)", "returns_count": "bigint",
    **{c: "double" for c in AVERAGED},
}


def with_keys(conformed: DataFrame) -> DataFrame:
    """Conformed rows that have a product (an edition or a type), a channel and a DC."""
    return conformed.where((F.col("edid").isNotNull() | F.col("typ").isNotNull())
                           & F.col("channel_code").isNotNull() & F.col("dc_id").isNotNull())


def fact_rollup(conformed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Roll conformed rows up to the grain: five sums and six plain (unweighted) means.

    Grain columns compare NULL equal to NULL. Rows without a product (no edition and no
    type), channel or DC are dropped. The aggregate is partial on the map side, so a hot
    edition or the shared unknown DC is reduced before the shuffle.
    """
    return roll_up(with_keys(conformed), [*by, *GRAIN])


def roll_up(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The eleven measures per ``keys``: five sums and six plain means."""
    aggs = [(F.sum(c) if c in SUMMED else F.avg(F.col(c).cast("double")))
            .cast(ROLLUP_TYPES[c]).alias(c) for c in MEASURES]
    return rows.groupBy(*keys).agg(*aggs)


def latest_batch_per_grain(rolled: DataFrame, b: str, grain: Sequence[str] = tuple(GRAIN)) -> DataFrame:
    """For each grain, the roll-up of the last batch that produced it (replace semantics)."""
    measures = [c for c in rolled.columns if c not in grain and c != b]
    last = F.max_by(F.struct(*[F.col(c) for c in measures], F.col(b)), F.col(b))
    out = rolled.groupBy(*grain).agg(last.alias("__last"))
    return out.select(*grain, *[F.col(f"__last.{c}").alias(c) for c in (*measures, b)])
