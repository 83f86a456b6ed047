"""Readable extracts of the daily and sales feeds, and the sales trends built on them.

The extracts follow their own rules, which differ from the warehouse's on purpose: dates
are read month first when that gives a valid date, the damaged 'e-Book' is repaired, and a
missing discount takes the mean of present discounts over all lines (missing ones count in
the divisor). Lines whose date fits no shape are set aside, not defaulted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.functions.dates import mixed_date
from pressroom.functions.numbers import EXTRACT_UNITS, guarded_decimal
from pressroom.functions.text import replace_literal, strip_bom
from pressroom.operators.cleanse import abs_all_numeric, diluted_mean, impute

# Mis-encoded product type as it arrives, and its repair.
BROKEN_EBOOK = "eâ€‘Book"
EBOOK = "e-Book"

# Readable CSV headers of each extract, by column.
DAILY_HEADERS = {
    "row_index": "", "date_id": "DateID", "station_code": "Station code",
    "print_run": "Print run", "binding_cost": "Binding cost", "units_sold": "Units sold",
    "returns": "Returns", "revenue": "Revenue", "temperature_c": "Temperature (C)",
    "humidity_pct": "Humidity (%)", "vendor_score": "Vendor score (0-10)",
    "product_type": "Product type", "notes": "Notes",
}
SALES_HEADERS = {
    "id": "ID", "sale_num": "SaleNum", "date_stamp": "DateStamp", "edition_id": "Edition ID",
    "channel_code": "Channel code", "quantity_sold": "Quantity sold", "unit_price": "Unit price",
    "currency": "Currency", "discount": "Discount", "print_run": "Print run",
    "binding_cost": "Binding cost", "vendor_score": "Vendor score (0-10)",
    "product_type": "Product type",
}

DEFAULT_CHANNELS = [f"CH{i:03d}" for i in range(1, 11)]


def _dated(current: DataFrame, raw: str) -> DataFrame:
    return current.withColumn("__date", mixed_date(strip_bom(F.col(raw))))


def daily_extract(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The readable daily extract of current lines, and the lines set aside (no date)."""
    df = _dated(current, "dateid_raw")
    units = guarded_decimal(F.trim("misc1"), EXTRACT_UNITS)
    notes = F.col("notes")
    rows = df.where(F.col("__date").isNotNull()).select(
        "file_name", "row_num",
        (F.col("row_num") - 2).alias("row_index"),
        F.col("__date").alias("date_id"),
        F.col("stncode").alias("station_code"),
        F.col("pd").alias("print_run"),
        F.col("bc").alias("binding_cost"),
        units.alias("units_sold"),
        F.col("rv").alias("returns"),
        F.col("rev").alias("revenue"),
        F.col("tmp").alias("temperature_c"),
        F.col("hmd").alias("humidity_pct"),
        F.col("vscr").alias("vendor_score"),
        replace_literal("typ", BROKEN_EBOOK, EBOOK).alias("product_type"),
        F.when(notes.isNull() | (notes == ""), F.lit("Nil")).otherwise(notes).alias("notes"),
    )
    rows = abs_all_numeric(rows, exclude=["row_num", "row_index"])
    aside = df.where(F.col("__date").isNull()).drop("__date")
    return rows, aside


def sales_extract(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The readable sales extract of current lines, and the lines set aside (no date)."""
    df = _dated(current, "datestamp_raw")
    kept = df.where(F.col("__date").isNotNull())
    kept = impute(kept, {"dscnt": (diluted_mean("dscnt", 3), F.col("dscnt").isNull())})
    rows = kept.select(
        "file_name",
        F.col("row_num").alias("id"),
        "sale_num",
        F.col("__date").alias("date_stamp"),
        F.col("edid").alias("edition_id"),
        F.col("chnl").alias("channel_code"),
        F.col("tqty").alias("quantity_sold"),
        F.col("uprice").alias("unit_price"),
        F.col("curr").alias("currency"),
        F.col("dscnt").alias("discount"),
        F.col("pd").alias("print_run"),
        F.col("bc").alias("binding_cost"),
        F.col("vscr").alias("vendor_score"),
        replace_literal("typ", BROKEN_EBOOK, EBOOK).alias("product_type"),
    )
    aside = df.where(F.col("__date").isNull()).drop("__date")
    return rows, aside


def dated_sales(current: DataFrame) -> DataFrame:
    """The dated lines of the sales extract for the trends, with those of ``channel_code``,
    ``quantity_sold``, ``unit_price`` and ``product_type`` whose feed column ``current`` has."""
    named = {
        "chnl": F.col("chnl").alias("channel_code"),
        "tqty": F.col("tqty").alias("quantity_sold"),
        "uprice": F.col("uprice").alias("unit_price"),
        "typ": replace_literal("typ", BROKEN_EBOOK, EBOOK).alias("product_type"),
    }
    return _dated(current, "datestamp_raw").where(F.col("__date").isNotNull()).select(
        F.col("__date").alias("date_stamp"), *[c for name, c in named.items() if name in current.columns])


def write_extract(df: DataFrame, headers: dict[str, str], path: str) -> None:
    """Write an extract as CSV with a header row of readable names (doubled-quote escaping)."""
    cols = [F.col(c).alias(h) for c, h in headers.items()]
    df.select(*cols).write.mode("errorifexists").option("header", True) \
      .option("escape", '"').csv(path)


def daily_units(extract: DataFrame) -> DataFrame:
    """Units sold per sale date (by day); negatives count as they are."""
    return extract.groupBy("date_stamp").agg(F.sum("quantity_sold").cast("bigint").alias("units"))


def daily_revenue(extract: DataFrame) -> DataFrame:
    """Quantity times unit price summed per sale date, unconverted."""
    both = F.col("quantity_sold").isNotNull() & F.col("unit_price").isNotNull()
    return extract.groupBy("date_stamp").agg(
        F.sum(F.when(both, F.col("quantity_sold") * F.col("unit_price")))
        .cast("decimal(38,4)").alias("revenue"))


def units_by_channel_pivot(extract: DataFrame, channels: Sequence[str] = DEFAULT_CHANNELS
                           ) -> DataFrame:
    """Units with dates as rows and the given channel codes as columns (NULL when none).

    The channel list is fixed, so the pivot needs no pass to discover values and its width
    does not grow with the data.
    """
    out = extract.groupBy("date_stamp").pivot("channel_code", list(channels)) \
                 .agg(F.sum("quantity_sold"))
    return out.select("date_stamp", *[F.col(c).cast("bigint").alias(c) for c in channels])


PRODUCT_TYPES = ["Hardcover", "Paperback", "e-Book"]


def units_by_type_pivot(extract: DataFrame, types: Sequence[str] = PRODUCT_TYPES) -> DataFrame:
    """Units with sale dates as rows and the given product types as columns (NULL when none)."""
    out = extract.groupBy("date_stamp").pivot("product_type", list(types)) \
                 .agg(F.sum("quantity_sold"))
    return out.select("date_stamp", *[F.col(f"`{t}`").cast("bigint").alias(t) for t in types])


def channel_date_matrix(extract: DataFrame, dates: int = 14) -> DataFrame:
    """Units with channels as rows and the last ``dates`` dates that have sales as columns."""
    days = (extract.where("date_stamp is not null").select("date_stamp").distinct()
            .orderBy(F.desc("date_stamp")).limit(dates).collect())
    names = sorted(d[0].isoformat() for d in days)
    rows = extract.where(F.col("date_stamp").isin([d[0] for d in days])) \
                  .withColumn("__day", F.date_format("date_stamp", "yyyy-MM-dd"))
    out = rows.groupBy("channel_code").pivot("__day", names).agg(F.sum("quantity_sold"))
    return out.select("channel_code", *[F.col(f"`{n}`").cast("bigint").alias(n) for n in names])
