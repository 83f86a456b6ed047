"""How each month's sales have changed since the month was closed.

A month's closing figures are those of the lines that were current then: of each file the latest
load before that moment, with missing prices filled by the mean of that time. A load is current from
its landing until the file lands again, so each line is read once whatever the number of months.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pressroom.plans.cleansing import read_sales
from pressroom.schemas import DECIMAL, REPORT_DECIMAL, UNKNOWN

#: Later than any landing.
NEVER = _dt.datetime(9999, 1, 1, tzinfo=_dt.timezone.utc)


def month_close_restatement(sales: DataFrame, close_days: int = 5) -> DataFrame:
    """Per month of sale and currency: lines, units and revenue when the month was closed
    (``close_days`` days into the next month, UTC) and now, 0 where there are no lines."""
    moments = Window.partitionBy("file_name").orderBy("load_time")
    loads = (sales.select("file_name", "load_time").distinct()
             .withColumn("replaced", F.coalesce(F.lead("load_time").over(moments), F.lit(NEVER))))
    lines = read_sales(sales.distinct()).join(loads, ["file_name", "load_time"]).select(
        "file_name", "load_time", "replaced", F.trunc("sale_dt", "month").alias("month"),
        F.coalesce("curr", F.lit(UNKNOWN)).alias("curr"), F.coalesce(F.abs("tqty"), F.lit(0)).alias("qty"),
        F.abs("uprice").alias("price"))
    days = F.datediff(F.add_months("month", 1), F.lit(_dt.date(1970, 1, 1))) + close_days
    closes = (lines.where("month is not null").select("month").distinct()
              .withColumn("close", F.timestamp_seconds(days * 86_400))
              .unionByName(sales.sparkSession.range(1).select(F.lit(None).cast("date").alias("month"),
                                                             F.lit(NEVER - _dt.timedelta(days=1)).alias("close"))))
    # Prices are summed per load first; months are few, so every load can meet all of them.
    prices = lines.groupBy("load_time", "replaced").agg(F.sum("price").alias("total"), F.count("price").alias("n"))
    means = (closes.join(prices, (F.col("load_time") < F.col("close")) & (F.col("close") <= F.col("replaced")), "left")
             .groupBy("month", "close")
             .agg(F.round(F.try_divide(F.sum("total"), F.sum("n")), 2).cast(DECIMAL).alias("mean")))
    now = means.where("month is null").select("mean").scalar()
    placed = lines.join(means.where("month is not null").withColumnRenamed("mean", "mean_then"), "month")

    then = (F.col("load_time") < F.col("close")) & (F.col("close") <= F.col("replaced"))
    current = F.col("replaced") == F.lit(NEVER)

    def figures(label: str, counted: Column, mean: Column) -> list[Column]:
        revenue = F.col("qty") * F.coalesce(F.col("price"), mean)
        return [F.count_if(counted).alias(f"lines_{label}"),
                F.coalesce(F.sum(F.when(counted, F.col("qty"))), F.lit(0)).cast("bigint").alias(f"units_{label}"),
                F.coalesce(F.sum(F.when(counted, revenue)), F.lit(0)).cast(REPORT_DECIMAL).alias(f"revenue_{label}")]

    return (placed.withColumn("mean_now", now).groupBy("month", "curr")
            .agg(*figures("at_close", then, F.col("mean_then")), *figures("now", current, F.col("mean_now")))
            .where("lines_at_close + lines_now > 0"))
