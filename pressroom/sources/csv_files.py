"""Reading the feeds' CSV files directly into feed tables.

Files are read by Spark's CSV reader as text fields (never inferred), so a
terabyte of files is split across tasks like any other scan. Each row keeps its file name
and the file's modification time as its load time. Header lines are dropped by value: the
header of every feed starts with ``ID`` (after a byte-order mark), and daily files carry a
dummy header line before their real one, which starts ``1,DateID``. Quoted fields may hold
commas; a doubled quote inside them is one quote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.functions.text import strip_bom
from pressroom.sources.landing import FEED_LAYOUT, _typed_field

CSV_READ_OPTIONS = {"header": "false", "quote": '"', "escape": '"', "encoding": "UTF-8",
                    "mode": "PERMISSIVE"}


def header_line(feed: str) -> Column:
    """Whether a raw row is a header line (or empty)."""
    header = (strip_bom("row_num") == "ID") | F.col("row_num").isNull()
    return header | F.col("dateid_raw").eqNullSafe("DateID") if feed == "daily" else header


def typed_rows(raw: DataFrame, feed: str, *keys: Column) -> DataFrame:
    """Raw text rows with the staging types of ``feed``, after the columns ``keys``."""
    return raw.select(*keys, *[_typed_field(F.nullif(F.col(name), F.lit("")), dtype).alias(name)
                               for name, dtype in [("row_num", "bigint"), *FEED_LAYOUT[feed]["fields"]]])


def read_feed_csv(spark: SparkSession, paths: str | list[str], feed: str) -> DataFrame:
    """Rows of a feed's CSV files in the feed table's shape, numbers read by plain patterns."""
    schema = ", ".join(f"`{name}` string" for name in ["row_num", *(name for name, _ in FEED_LAYOUT[feed]["fields"])])
    raw = spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(paths)
    return typed_rows(raw.where(~header_line(feed)), feed, F.col("_metadata.file_name").alias("file_name"),
                      F.col("_metadata.file_modification_time").alias("load_time"))


def read_headed_csv(spark: SparkSession, paths: str | list[str], schema=None) -> DataFrame:
    """A CSV with its header on line 1. With ``schema`` the columns are read with those
    types; without one every column is text (types are never inferred, which would need an
    extra pass over the data). Empty fields are NULL; doubled quotes escape a quote."""
    reader = spark.read.option("header", "true").option("quote", '"').option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(paths)
