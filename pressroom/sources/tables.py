"""Reading the publisher's input tables from a data directory of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

FEED_TABLES = ["daily_feed", "sales_feed", "meta_feed"]
INPUT_TABLES = FEED_TABLES + ["landing_lines", "data_dictionary"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table; Parquet keeps column pruning and filter pushdown at the scan."""
    return spark.read.parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class Feeds:
    """The three feeds and the data dictionary, as one load receives them."""

    daily: DataFrame
    sales: DataFrame
    meta: DataFrame
    dictionary: DataFrame

    def map(self, fn) -> "Feeds":
        """Apply ``fn`` to each of the three feeds (the dictionary does not grow)."""
        return Feeds(fn(self.daily), fn(self.sales), fn(self.meta), self.dictionary)


def read_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    return Feeds(
        daily=read_table(spark, data_dir, "daily_feed"),
        sales=read_table(spark, data_dir, "sales_feed"),
        meta=read_table(spark, data_dir, "meta_feed"),
        dictionary=read_table(spark, data_dir, "data_dictionary"),
    )
