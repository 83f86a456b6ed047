"""Landing raw feed files and parsing their lines into typed staging rows.

Landed lines are kept exactly as received (byte-order mark and trailing carriage return
included). Parsing happens on the JVM with ``from_csv``: comma separated, a field in double
quotes may hold commas, and a doubled quote inside it is one quote. Number fields take a
value only when their text is a plain decimal number that fits the type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressroom.functions.numbers import PLAIN_DECIMAL, WHOLE_NUMBER
from pressroom.plans.cleansing import realign_meta
from pressroom.schemas import DAILY_FIELDS, META_FIELDS, SALES_FIELDS

# Feed of a landed file by its name prefix, with its header lines and field layout.
FEED_LAYOUT = {
    "daily": {"prefix": "daily_", "header_lines": 2, "fields": DAILY_FIELDS},
    "sales": {"prefix": "sales_", "header_lines": 1, "fields": SALES_FIELDS},
    "meta": {"prefix": "meta_", "header_lines": 1, "fields": META_FIELDS},
}

CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def land_raw_files(landing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The landed lines as kept, and the load log: one row per file load with its line count."""
    lines = landing.select("file_name", "line_no", "raw_line", "load_time")
    log = lines.groupBy("file_name", "load_time").agg(
        F.count(F.lit(1)).alias("row_count"))
    return lines, log


def _typed_field(text: Column, dtype: str) -> Column:
    """A staging field from its text: text as is; numbers only when plainly written and fitting."""
    if dtype == "string":
        return text
    number = F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("decimal(38,4)"))
    if dtype == "bigint":
        return F.when(text.rlike(WHOLE_NUMBER), number.try_cast("bigint"))
    return number.try_cast(dtype)


def parse_landed(landing: DataFrame, feed: str) -> DataFrame:
    """Data lines of one feed's landed files, split into typed fields.

    Header lines are skipped per file; one trailing carriage return is dropped; empty
    fields are NULL. The result keeps ``file_name``, ``load_time`` and ``line_no``.
    """
    layout = FEED_LAYOUT[feed]
    fields = [("row_num", "bigint"), *layout["fields"]]
    ddl = ", ".join(f"`{name}` string" for name, _ in fields)
    line = F.regexp_replace("raw_line", r"\r\z", "")
    data = landing.where(F.col("file_name").startswith(layout["prefix"])
                         & (F.col("line_no") > layout["header_lines"]))
    parsed = data.select("file_name", "load_time", "line_no",
                         F.from_csv(line, ddl, CSV_OPTIONS).alias("__f"))
    return parsed.select(
        "file_name", "load_time", "line_no",
        *[_typed_field(F.nullif(F.col(f"__f.{name}"), F.lit("")), dtype).alias(name)
          for name, dtype in fields])


def stage_daily_feed(landing: DataFrame) -> DataFrame:
    """Typed staging rows of landed daily production files."""
    return parse_landed(landing, "daily")


def stage_sales_feed(landing: DataFrame) -> DataFrame:
    """Typed staging rows of landed sales files."""
    return parse_landed(landing, "sales")


def stage_meta_feed(landing: DataFrame) -> DataFrame:
    """Staging rows of landed metadata files, spilled addresses rejoined and realigned."""
    raw = parse_landed(landing, "meta")
    return realign_meta(raw, keys=("file_name", "load_time", "line_no", "row_num"))
