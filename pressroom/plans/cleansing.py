"""Cleansing of the three feeds by the warehouse's rules.

Input is the current lines of a feed (see ``sources.current``). The order of the steps is
part of the result: the price mean is taken after signs are flipped, and a discount of -3
becomes 3 and then 0. ``by`` names batch columns; means are then taken per batch, as an
incremental load cleans only its own batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.functions.dates import warehouse_date
from pressroom.functions.numbers import WAREHOUSE_UNITS, guarded_decimal
from pressroom.functions.text import strip_bom, trim_spaces
from pressroom.operators.cleanse import (
    abs_columns,
    blanks_to_null,
    fill_constants,
    impute,
    reset_above,
    rounded_mean,
    strip_boms,
    trim_to_null,
)
from pressroom.schemas import CLEAN_META_COLUMNS, DAILY_FIELDS, META_NAMED, SALES_FIELDS

DAILY_ABS = ["pd", "bc", "units_sold"]
DAILY_ZERO = ["rv", "pd", "bc", "units_sold", "rev", "vscr"]
DAILY_UNKNOWN = ["dateid_raw", "typ", "notes", "stncode"]
HUMIDITY_RANGE = (0, 100)

SALES_ABS = ["pd", "bc", "tqty", "uprice", "dscnt"]
SALES_ZERO = ["pd", "bc", "vscr", "tqty", "dscnt"]
SALES_UNKNOWN = ["datestamp_raw", "edid", "typ", "curr", "chnl"]
MAX_DISCOUNT = 1

DAILY_COLUMNS = ["file_name", "load_time", "row_num", "dateid_raw", "reading_dt", "stncode",
                 "pd", "bc", "units_sold", "rv", "rev", "tmp", "hmd", "vscr", "typ", "notes"]
SALES_COLUMNS = ["file_name", "load_time", "row_num", "sale_num", "datestamp_raw", "sale_dt",
                 "edid", "chnl", "tqty", "uprice", "curr", "dscnt", "pd", "bc", "vscr", "typ"]


def _in_range(col: str, bounds) -> F.Column:
    lo, hi = bounds
    return F.col(col).between(lo, hi)


def read_daily(current: DataFrame) -> DataFrame:
    """Daily lines as read before any repair: blanks NULL, BOM off, date and units parsed.

    ``reading_dt`` is NULL here when the text is unreadable; ``units_sold`` is misc1 when it
    is a number by the warehouse's pattern (no trimming), else NULL.
    """
    df = blanks_to_null(current, [c for c, t in DAILY_FIELDS if t == "string"])
    df = strip_boms(df, ["dateid_raw", "stncode"])
    return df.withColumns({
        "reading_dt": warehouse_date("dateid_raw", sentinel=False),
        "units_sold": guarded_decimal("misc1", WAREHOUSE_UNITS),
    })


def clean_daily(current: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Cleanse daily readings: dates, units, signs, weather means, trimming and defaults."""
    df = read_daily(current)
    df = df.withColumn("reading_dt", warehouse_date("dateid_raw"))
    df = abs_columns(df, DAILY_ABS)
    hmd_ok = _in_range("hmd", HUMIDITY_RANGE)
    df = impute(df, {
        "hmd": (rounded_mean("hmd", 2, where=hmd_ok), F.col("hmd").isNull() | ~hmd_ok),
        "tmp": (rounded_mean("tmp", 2), F.col("tmp").isNull()),
    }, by)
    df = trim_to_null(df, ["typ", "notes"])
    df = fill_constants(df, {**{c: 0 for c in DAILY_ZERO}, **{c: "unknown" for c in DAILY_UNKNOWN}})
    return df.select(*by, *DAILY_COLUMNS)


def read_sales(current: DataFrame) -> DataFrame:
    """Sales lines as read before any repair: blanks NULL, BOM off, date parsed (NULL if bad)."""
    df = blanks_to_null(current, [c for c, t in SALES_FIELDS if t == "string"])
    df = strip_boms(df, ["datestamp_raw"])
    return df.withColumn("sale_dt", warehouse_date("datestamp_raw", sentinel=False))


def clean_sales(current: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Cleanse sales lines: dates, signs, discount reset, price mean, trimming and defaults.

    Codes are neither trimmed nor case-folded: ' CH002' and 'ch002' stay their own codes.
    """
    df = read_sales(current)
    df = df.withColumn("sale_dt", warehouse_date("datestamp_raw"))
    df = abs_columns(df, SALES_ABS)
    df = reset_above(df, "dscnt", MAX_DISCOUNT, 0)
    df = impute(df, {"uprice": (rounded_mean("uprice", 2), F.col("uprice").isNull())}, by)
    df = trim_to_null(df, ["typ"])
    df = fill_constants(df, {**{c: 0 for c in SALES_ZERO},
                             **{c: "unknown" for c in SALES_UNKNOWN},
                             "sale_num": "UNKNOWN"})
    return df.select(*by, *SALES_COLUMNS)


def realign_meta(current: DataFrame, by: Sequence[str] = (),
                 keys: Sequence[str] = ("file_name", "load_time", "row_num")) -> DataFrame:
    """Repair metadata lines whose quoted address spilled over three fields.

    On such a line (``address_raw`` starts with a double quote) the address is rejoined
    from its three parts with ', ', and every later value moves back two fields, the last
    two coming from the overflow fields. Empty strings become NULL everywhere.
    """
    spilled = F.col("address_raw").startswith('"')
    rejoined = F.concat_ws(
        ", ",
        F.regexp_replace("address_raw", '^"', ""),
        F.col("vendor_id"),
        F.regexp_replace("vendor_name", '"$', ""),
    )
    fields = META_NAMED + ["field23", "field24"]
    start = fields.index("vendor_id")
    moved = {"address_raw": F.when(spilled, rejoined).otherwise(F.col("address_raw"))}
    for i in range(start, len(META_NAMED)):
        moved[fields[i]] = F.when(spilled, F.col(fields[i + 2])).otherwise(F.col(fields[i]))
    df = current.withColumns(moved)
    df = blanks_to_null(df, META_NAMED)
    return df.select(*by, *keys, *META_NAMED)


def clean_meta(realigned: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """BOM off station ids, station names trimmed, 'UNKNOWN' for missing ids and names."""
    df = realigned.withColumns({
        "station_id": F.nullif(strip_bom("station_id"), F.lit("")),
        "station_name": trim_spaces("station_name"),
    })
    df = fill_constants(df, {"station_id": "UNKNOWN", "station_name": "UNKNOWN"})
    return df.select(*by, "file_name", "load_time", "row_num", *CLEAN_META_COLUMNS)
