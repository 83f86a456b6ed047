"""Closing figures against the cleansing of only the lines that had landed by then."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import data_dir
from pressroom.functions.dates import SENTINEL_DATE
from pressroom.plans.cleansing import clean_sales
from pressroom.plans.month_close import month_close_restatement
from pressroom.sources.current import current_lines


def _figures(sales, month=None):
    rows = clean_sales(current_lines(sales)).where(F.col("sale_dt") != F.lit(SENTINEL_DATE))
    rows = rows.withColumn("month", F.trunc("sale_dt", "month"))
    if month:
        rows = rows.where(F.col("month") == F.lit(month))
    return {(r[0], r[1]): tuple(r)[2:] for r in rows.groupBy("month", "curr").agg(
        F.count(F.lit(1)), F.sum("tqty"), F.sum(F.col("tqty") * F.col("uprice"))).collect()}


def test_closing_figures(spark):
    sales = spark.read.parquet(f"{data_dir('odd')}/sales_feed.parquet")
    found = {(r.month, r.curr): tuple(r)[2:] for r in month_close_restatement(sales).collect()}
    now = _figures(sales)
    assert {k: v[3:] for k, v in found.items() if v[3]} == now
    closed = sorted({k[0] for k, v in found.items() if v[0]})
    for month in (closed[0], closed[len(closed) // 2], closed[-1]):
        first = (month + dt.timedelta(days=31)).replace(day=1)
        then = dt.datetime(first.year, first.month, 6, tzinfo=dt.timezone.utc)
        expected = _figures(sales.where(F.col("load_time") < F.lit(then)), month)
        assert {k: v[:3] for k, v in found.items() if k[0] == month and v[0]} == expected
