"""The publisher's reports over the published star.

Each report joins the fact to the few dimensions it needs; dimensions are small next to
the fact, so the planner broadcasts them when their stored size allows. Aggregation comes
before any window, so windows see one row per group and month (or channel), and every
ratio is divided once, after exact sums. Sorting is part of each report's result; NULL counts
as the highest value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressroom.operators.ordering import number_rows, positions, sort_report
from pressroom.operators.windows import (
    rolling_mean_months,
    rolling_mean_rows,
    share_of_total,
    top_n_per_group,
)
from pressroom.plans.star import Star
from pressroom.schemas import GRAIN, MEASURES, REPORT_DECIMAL

# Division of two sums at this precision keeps 18 decimals before the final rounding.
RATIO_DECIMAL = "decimal(20,4)"


def _ratio(num: Column, den: Column, scale: int | None = None, factor: int = 1) -> Column:
    """num / den x factor, NULL when den is 0 or NULL; rounded half up when ``scale`` given."""
    q = F.try_divide(num.cast(RATIO_DECIMAL) * F.lit(factor), den.cast(RATIO_DECIMAL))
    if scale is not None:
        q = F.round(q, scale)
    return q.cast("double")


def star_join(star: Star) -> DataFrame:
    """The fact with the attributes of its time, DC, product, channel, vendor and author.

    Time, DC, product and channel are inner joins (facts without a member drop out); vendor
    and author are left joins, NULL when absent.
    """
    f = star.fact
    t = star.dim_time.select("time_id", "dt", "year_no", "quarter_no", "month_no")
    dc = star.dim_dc.select("dc_id", F.col("name").alias("dc_name"), "region")
    p = star.dim_product.select("product_id", "edid", "typ", "title", "category", "language",
                                "author_id")
    c = star.dim_channel.select("channel_id", "channel_code", "channel_name")
    v = star.dim_vendor.select("vendor_id", "vendor_name")
    a = star.dim_author.select("author_id", "first_name", "last_name")
    out = (f.drop("year_no", "month_no").join(t, "time_id").join(dc, "dc_id").join(p, "product_id")
           .join(c, "channel_id").join(v, "vendor_id", "left").join(a, "author_id", "left"))
    return out.select(*GRAIN, *MEASURES, "year_no", "quarter_no", "month_no", "dc_name",
                      "region", "title", "category", "language", "author_id", "channel_name",
                      "vendor_name", "first_name", "last_name")


def top_editions_by_margin(star: Star, year: int = 2024, quarter: int = 1, n: int = 5
                           ) -> DataFrame:
    """Top ``n`` editions per region by plain mean gross margin in one quarter.

    The stored fact is partitioned by year, so the year filter prunes whole partitions
    before the time join picks the quarter.
    """
    f = star.fact.where((F.col("year_no") == year) & F.col("gross_margin_pct").isNotNull())
    t = star.dim_time.where((F.col("year_no") == year) & (F.col("quarter_no") == quarter)) \
                     .select("time_id")
    dc = star.dim_dc.select("dc_id", "region")
    p = star.dim_product.where(F.col("edid").isNotNull()).select("product_id", "edid", "title")
    groups = (f.join(t, "time_id").join(dc, "dc_id").join(p, "product_id")
              .groupBy("region", "edid", "title")
              .agg(F.avg("gross_margin_pct").alias("avg_gm")))
    top = top_n_per_group(groups, ["region"], [F.desc("avg_gm"), F.asc("edid")], n)
    return sort_report(top, [("region", "asc"), ("avg_gm", "desc"), ("edid", "asc")])


def _vendor_months(star: Star) -> DataFrame:
    f = star.fact.select("time_id", "vendor_id", "binding_cost")
    t = star.dim_time.select("time_id", "year_no", "month_no")
    v = star.dim_vendor.select("vendor_id", "vendor_name")
    monthly = (f.join(t, "time_id").join(v, "vendor_id", "left")
               .groupBy("vendor_id", "vendor_name", "year_no", "month_no")
               .agg(F.sum("binding_cost").cast(REPORT_DECIMAL).alias("binding_cost_month")))
    return monthly.select("vendor_id", "vendor_name",
                          F.make_date("year_no", "month_no", F.lit(1)).alias("ym"),
                          "binding_cost_month")


def vendor_cost_trend(star: Star, months: int = 12) -> DataFrame:
    """Binding cost per vendor and month, with a mean over the vendor's last ``months`` rows.

    Months without facts are not rows, so twelve rows may span more than a year.
    """
    out = rolling_mean_rows(_vendor_months(star), ["vendor_id", "vendor_name"], "ym",
                            "binding_cost_month", months, "binding_cost_rolling_12m")
    return sort_report(out, [("vendor_id", "asc"), ("ym", "asc")])


def vendor_cost_trend_calendar(star: Star, months: int = 12) -> DataFrame:
    """As ``vendor_cost_trend``, with the mean over the calendar months ending at the row."""
    out = rolling_mean_months(_vendor_months(star), ["vendor_id", "vendor_name"], "ym",
                              "binding_cost_month", months, "binding_cost_rolling_12m")
    return sort_report(out, [("vendor_id", "asc"), ("ym", "asc")])


def channel_mix(star: Star) -> DataFrame:
    """Each channel's share of an edition's units sold, in percent rounded to 2 decimals."""
    p = star.dim_product.where(F.col("edid").isNotNull()).select("product_id", "edid")
    c = star.dim_channel.select("channel_id", "channel_code")
    units = (star.fact.select("product_id", "channel_id", "units_sold")
             .join(p, "product_id").join(c, "channel_id")
             .groupBy("edid", "channel_code")
             .agg(F.sum("units_sold").cast(REPORT_DECIMAL).alias("units_by_channel")))
    out = share_of_total(units, ["edid"], "units_by_channel", "total_units")
    out = out.withColumns({
        "total_units": F.col("total_units").cast(REPORT_DECIMAL),
        "pct_of_total_units": _ratio(F.col("units_by_channel"), F.col("total_units"), 2, 100),
    })
    return sort_report(out, [("edid", "asc"), ("pct_of_total_units", "desc"), ("channel_code", "asc")])


def _with_author(star: Star, fact_cols: list[str]) -> DataFrame:
    p = star.dim_product.select("product_id", "author_id")
    a = star.dim_author.select("author_id", "first_name", "last_name")
    f = star.fact.select("product_id", *fact_cols).join(p, "product_id")
    return f.join(a, "author_id", "left")


def author_performance(star: Star, min_revenue: float = 50000) -> DataFrame:
    """Authors whose total revenue is strictly above ``min_revenue``, with mean discount.

    Products without an author (types, editions without metadata) form one NULL row.
    Revenue is summed across currencies without conversion, as the feeds carry no rates.
    """
    rows = _with_author(star, ["revenue", "discount"])
    out = (rows.groupBy("author_id", "first_name", "last_name")
           .agg(F.sum("revenue").cast(REPORT_DECIMAL).alias("total_revenue"),
                F.round(F.avg("discount"), 4).alias("avg_discount"))
           .where(F.col("total_revenue") > F.lit(min_revenue)))
    return sort_report(out, [("total_revenue", "desc"), ("author_id", "asc")])


def hot_dcs(star: Star, min_return_pct: float = 5, max_margin_pct: float = 15) -> DataFrame:
    """DCs with a return rate above and a mean margin below the thresholds (before rounding)."""
    dc = star.dim_dc.select("dc_id", F.col("name").alias("dc_name"), "region")
    per_dc = (star.fact.select("dc_id", "units_sold", "returns_count", "gross_margin_pct")
              .groupBy("dc_id")
              .agg(F.sum("units_sold").cast(REPORT_DECIMAL).alias("units_sold"),
                   F.sum("returns_count").cast("bigint").alias("returns_count"),
                   F.avg("gross_margin_pct").alias("avg_margin_pct")))
    per_dc = per_dc.join(dc, "dc_id").withColumn(
        "returns_pct", _ratio(F.col("returns_count"), F.col("units_sold"), None, 100))
    hot = per_dc.where((F.col("returns_pct") > min_return_pct)
                       & (F.col("avg_margin_pct") < max_margin_pct))
    hot = hot.withColumns({
        "returns_pct": _ratio(F.col("returns_count"), F.col("units_sold"), 2, 100),
        "avg_margin_pct": F.round("avg_margin_pct", 2),
    })
    hot = hot.select("dc_id", "dc_name", "region", "units_sold", "returns_count",
                     "returns_pct", "avg_margin_pct")
    return sort_report(hot, [("returns_pct", "desc"), ("avg_margin_pct", "asc"), ("dc_id", "asc")])


#: The five business reports: their order in print, and the columns that name a row.
PRINTED = {
    "top_editions_by_margin": ([("region", "asc"), ("avg_gm", "desc")], ["region", "edid", "title"]),
    "vendor_cost_trend": ([("vendor_id", "asc"), ("ym", "asc")], ["vendor_id", "ym"]),
    "channel_mix": ([("edid", "asc"), ("pct_of_total_units", "desc")], ["edid", "channel_code"]),
    "author_performance": ([("total_revenue", "desc")], ["author_id"]),
    "hot_dcs": ([("returns_pct", "desc"), ("avg_margin_pct", "asc")], ["dc_id"]),
}


def print_report(report: DataFrame, name: str, path: str) -> DataFrame:
    """Write a report as CSV in its printed order, under ``path``; returns ``report``, ``position``
    and ``row_key`` of its rows.

    Rows that the order leaves equal follow their key. With several part files, each one goes on
    where the one before it ends.
    """
    order, keys = PRINTED[name]
    ordered = number_rows(sort_report(report, [*order, *[(k, "asc") for k in keys]]))
    ordered.write.mode("errorifexists").parquet(f"{path}/rows/{name}")
    placed = positions(report.sparkSession.read.schema(ordered.schema).parquet(f"{path}/rows/{name}"))
    placed.orderBy("position").select(report.columns).write.mode("errorifexists") \
          .option("header", True).option("escape", '"').csv(f"{path}/csv/{name}")
    return placed.select(F.lit(name).alias("report"), "position",
                         F.array(*[F.col(k).cast("string") for k in keys]).alias("row_key"))


def _weighted(value: str, weight: str) -> Column:
    both = F.col(value).isNotNull() & F.col(weight).isNotNull()
    num = F.sum(F.when(both, F.col(value) * F.col(weight).cast("double")))
    den = F.sum(F.when(both, F.col(weight).cast("double")))
    return F.try_divide(num, F.when(den != 0, den))


def weighted_margin(star: Star) -> DataFrame:
    """Margin amount and revenue-weighted gross margin per DC and month."""
    t = star.dim_time.select("time_id", "year_no", "month_no")
    f = star.fact.select("time_id", "dc_id", "revenue", "binding_cost", "gross_margin_pct") \
                 .join(t, "time_id")
    amount = F.when(F.col("revenue").isNotNull() & F.col("binding_cost").isNotNull(),
                    F.col("revenue") - F.col("binding_cost"))
    return f.groupBy("dc_id", "year_no", "month_no").agg(
        F.sum(amount).cast(REPORT_DECIMAL).alias("margin_amt"),
        _weighted("gross_margin_pct", "revenue").alias("weighted_margin_pct"))


def weighted_discount(star: Star) -> DataFrame:
    """Each author's discount weighted by revenue, with the author's total revenue."""
    rows = _with_author(star, ["revenue", "discount"])
    return rows.groupBy("author_id").agg(
        F.sum("revenue").cast(REPORT_DECIMAL).alias("total_revenue"),
        _weighted("discount", "revenue").alias("weighted_discount"))


def _month_dc_product(star: Star, fact_cols: list[str]) -> DataFrame:
    t = star.dim_time.select("time_id", "year_no", "month_no")
    p = star.dim_product.select("product_id", "edid", "typ")
    return star.fact.select("time_id", "product_id", "dc_id", *fact_cols) \
                    .join(t, "time_id").join(p, "product_id")


def production_summary(star: Star) -> DataFrame:
    """Print run and binding cost (sums), temperature and humidity (means) by month, DC and
    product."""
    rows = _month_dc_product(star, ["printrun", "binding_cost", "temperature", "humidity"])
    return rows.groupBy("year_no", "month_no", "dc_id", "edid", "typ").agg(
        F.sum("printrun").cast("bigint").alias("printrun"),
        F.sum("binding_cost").cast(REPORT_DECIMAL).alias("binding_cost"),
        F.avg("temperature").alias("temperature"),
        F.avg("humidity").alias("humidity"))


def returns_quality(star: Star) -> DataFrame:
    """Return rate (returns over units) by month, DC and product; NULL at zero units."""
    rows = _month_dc_product(star, ["returns_count", "units_sold"])
    out = rows.groupBy("year_no", "month_no", "dc_id", "edid", "typ").agg(
        F.sum("returns_count").cast("bigint").alias("returns_count"),
        F.sum("units_sold").cast(REPORT_DECIMAL).alias("units_sold"))
    return out.withColumn("return_rate", _ratio(F.col("returns_count"), F.col("units_sold")))


def dc_monthly_kpis(star: Star) -> DataFrame:
    """Monthly performance of each DC, the unknown DC included; ratios unrounded."""
    t = star.dim_time.select("time_id", "year_no", "month_no")
    dc = star.dim_dc.select("dc_id")
    rows = star.fact.drop("year_no", "month_no").join(t, "time_id").join(dc, "dc_id")
    out = rows.groupBy("dc_id", "year_no", "month_no").agg(
        F.count(F.lit(1)).alias("facts"),
        F.sum("units_sold").cast(REPORT_DECIMAL).alias("units_sold"),
        F.sum("returns_count").cast("bigint").alias("returns_count"),
        F.sum("binding_cost").cast(REPORT_DECIMAL).alias("binding_cost"),
        F.sum("revenue").cast(REPORT_DECIMAL).alias("revenue"),
        F.avg("gross_margin_pct").alias("avg_margin_pct"))
    return out.withColumn(
        "returns_pct", _ratio(F.col("returns_count"), F.col("units_sold"), None, 100)
    ).select("dc_id", "year_no", "month_no", "facts", "units_sold", "returns_count",
             "binding_cost", "revenue", "returns_pct", "avg_margin_pct")


def margin_percentiles_by_region(star: Star, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of fact gross margin per region.

    ``percentile_approx`` keeps a bounded quantile summary per region (rank error about
    1 / accuracy), merged across partitions, so no region's values are ever sorted in one
    task however large it grows.
    """
    dc = star.dim_dc.select("dc_id", "region")
    rows = star.fact.where(F.col("gross_margin_pct").isNotNull()) \
                    .select("dc_id", "gross_margin_pct").join(dc, "dc_id")
    q = F.percentile_approx("gross_margin_pct", [0.5, 0.9], accuracy)
    out = rows.groupBy("region").agg(F.count(F.lit(1)).alias("facts"), q.alias("__q"))
    return out.select("region", "facts", F.col("__q")[0].alias("p50"),
                      F.col("__q")[1].alias("p90"))


def dc_return_trend(star: Star, months: int = 3) -> DataFrame:
    """Per DC and month: returns over units, and the same over the DC's months within the
    last ``months`` calendar months (sums of returns over sums of units, not a mean of
    monthly rates). Months without facts are absent; the unknown DC is included."""
    t = star.dim_time.select("time_id", "year_no", "month_no")
    monthly = (star.fact.select("time_id", "dc_id", "units_sold", "returns_count")
               .join(t, "time_id")
               .groupBy("dc_id", "year_no", "month_no")
               .agg(F.sum("units_sold").cast(REPORT_DECIMAL).alias("units_sold"),
                    F.sum("returns_count").cast("bigint").alias("returns_count")))
    index = F.col("year_no") * 12 + F.col("month_no")
    w = Window.partitionBy("dc_id").orderBy(index).rangeBetween(1 - months, 0)
    out = monthly.withColumns({
        "returns_pct": _ratio(F.col("returns_count"), F.col("units_sold"), None, 100),
        "__units": F.sum("units_sold").over(w),
        "__returns": F.sum("returns_count").over(w),
    })
    out = out.withColumn("returns_pct_3m", _ratio(F.col("__returns"), F.col("__units"), None, 100))
    return out.select("dc_id", "year_no", "month_no", "units_sold", "returns_count",
                      "returns_pct", "returns_pct_3m")


def vendor_scorecard(star: Star) -> DataFrame:
    """Per vendor (the unknown vendor included): facts, binding cost, revenue and the plain
    mean margin of its facts, with its name and score."""
    v = star.dim_vendor.select("vendor_id", "vendor_name", "vendor_score")
    per_vendor = star.fact.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("facts"),
        F.sum("binding_cost").cast(REPORT_DECIMAL).alias("binding_cost"),
        F.sum("revenue").cast(REPORT_DECIMAL).alias("revenue"),
        F.avg("gross_margin_pct").alias("avg_margin_pct"))
    return per_vendor.join(v, "vendor_id", "left").select(
        "vendor_id", "vendor_name", "vendor_score", "facts", "binding_cost", "revenue",
        "avg_margin_pct")
