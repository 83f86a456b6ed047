"""Whole runs that start from landed files: admitting file loads, and putting lines back into files.

Staging goes by position, so a file whose header differs from the expected one would load wrong
values without an error. Such a file load is set aside whole, and the file's previous accepted
load counts instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.plans.feed_checks import check_file_headers
from pressroom.sources.csv_files import CSV_READ_OPTIONS, header_line, typed_rows
from pressroom.sources.current import latest_loads
from pressroom.sources.landing import FEED_LAYOUT, parse_landed
from pressroom.sources.tables import Feeds


def admit_loads(landing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The latest accepted load of every file (``file_name``, ``load_time``), and the loads set
    aside with what is wrong with their headers."""
    checked = check_file_headers(landing)
    return latest_loads(checked.where("accepted")), checked.where("not accepted").drop("accepted")


def landed_feeds(landing: DataFrame, admitted: DataFrame, dictionary: DataFrame) -> Feeds:
    """The lines of admitted loads as feeds; lines that agree in all fields count once."""
    lines = landing.join(admitted, ["file_name", "load_time"], "left_semi")
    staged = {feed: parse_landed(lines, feed).drop("line_no").distinct() for feed in FEED_LAYOUT}
    return Feeds(**staged, dictionary=dictionary)


def write_files(landing: DataFrame, path: str) -> None:
    """Write landed lines back as the files they came from, each in a folder of its own.

    Lines are dealt out by file and line number, so a large file takes several tasks; the parts of
    a file then follow each other by name.
    """
    (landing.select("file_name", "line_no", F.regexp_replace("raw_line", r"\r\z", "").alias("value"))
     .repartitionByRange("file_name", "line_no").sortWithinPartitions("file_name", "line_no")
     .select("file_name", "value").write.mode("errorifexists").partitionBy("file_name").text(path))


def read_files(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """The rows of one feed from files that ``write_files`` wrote."""
    names = ["row_num", *(name for name, _ in FEED_LAYOUT[feed]["fields"])]
    schema = ", ".join(f"`{name}` string" for name in [*names, "file_name"])
    raw = spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)
    return typed_rows(raw.where(F.col("file_name").startswith(FEED_LAYOUT[feed]["prefix"]) & ~header_line(feed)),
                      feed, F.col("file_name")).distinct()


def summarise_sales(extract: DataFrame) -> DataFrame:
    """Lines, units and unconverted revenue of the sales extract by date, channel and product type."""
    return extract.groupBy("date_stamp", "channel_code", "product_type").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity_sold").cast("bigint").alias("units"),
        F.sum(F.col("quantity_sold") * F.col("unit_price")).cast("decimal(38,4)").alias("revenue"))
