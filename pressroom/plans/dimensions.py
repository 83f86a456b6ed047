"""Candidate members of the six dimensions, built from cleaned or realigned feed lines.

Each builder returns one row per natural key, taken from the earliest line that names it.
``by`` names the batch column of a multi-batch load; the result then also carries
``first_batch``, the batch in which the member first appears, so that a line of batch ``d``
sees only members known after batch ``d``'s inserts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.functions.numbers import PLAIN_DECIMAL, guarded_decimal
from pressroom.operators.members import ORDER, earliest_per_key
from pressroom.schemas import DECIMAL, UNKNOWN

DEFAULT_VENDOR_SCORE = 5


def _earliest(df: DataFrame, key: Sequence[str], attrs: Sequence[str],
              by: Sequence[str]) -> DataFrame:
    out = earliest_per_key(df, key, attrs, ORDER, extra=by)
    return out.withColumnRenamed(by[0], "first_batch") if by else out


def calendar(dates: DataFrame, col: str = "dt") -> DataFrame:
    """Calendar parts of each date; the id is the date written as yyyymmdd."""
    d = F.col(col)
    return dates.withColumns({
        "time_id": (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint"),
        "day_no": F.dayofmonth(d),
        "month_no": F.month(d),
        "year_no": F.year(d),
        "quarter_no": F.quarter(d),
        "is_weekend": F.when(F.dayofweek(d).isin(1, 7), F.lit("Y")).otherwise(F.lit("N")),
    })


TIME_COLUMNS = ["time_id", "dt", "day_no", "month_no", "year_no", "quarter_no", "is_weekend"]


def time_members(daily: DataFrame, sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Observed dates of both cleaned feeds (the sentinel included); no gaps are filled."""
    dates = (daily.select(*by, F.col("reading_dt").alias("dt"))
             .unionByName(sales.select(*by, F.col("sale_dt").alias("dt"))))
    if by:
        dates = dates.groupBy("dt").agg(F.min(by[0]).alias("first_batch"))
    else:
        dates = dates.distinct()
    extra = ["first_batch"] if by else []
    return calendar(dates).select(*TIME_COLUMNS, *extra)


def dc_members(clean_meta: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Stations of cleaned metadata ('UNKNOWN' stands for a missing id)."""
    df = clean_meta.select(*by, *ORDER, F.col("station_id").alias("dc_id"),
                           F.col("station_name").alias("name"),
                           F.col("station_region").alias("region"),
                           F.col("station_mgr").alias("mgr"))
    return _earliest(df, ["dc_id"], ["name", "region", "mgr"], by)


def author_members(realigned: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Authors with an id; values kept exactly as they arrived."""
    df = realigned.where(F.col("author_id").isNotNull()).select(
        *by, *ORDER, "author_id",
        F.col("author_first_name").alias("first_name"),
        F.col("author_last_name").alias("last_name"),
        F.col("author_country").alias("country"),
        F.col("author_primary_genre").alias("primary_genre"))
    return _earliest(df, ["author_id"], ["first_name", "last_name", "country", "primary_genre"], by)


def vendor_score(text_col: str = "vendor_score") -> F.Column:
    """The text score trimmed, as a number when it is a plain decimal, else 5."""
    return guarded_decimal(F.trim(F.col(text_col)), PLAIN_DECIMAL, DEFAULT_VENDOR_SCORE, DECIMAL)


def vendor_members(realigned: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Vendors with an id; the score is read from text by the guarded rule."""
    df = realigned.where(F.col("vendor_id").isNotNull()).select(
        *by, *ORDER, "vendor_id", "vendor_name",
        vendor_score().alias("vendor_score"))
    return _earliest(df, ["vendor_id"], ["vendor_name", "vendor_score"], by)


def channel_members(clean_sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct channel codes, compared exactly; a channel is named by its code."""
    if by:
        df = clean_sales.groupBy("chnl").agg(F.min(by[0]).alias("first_batch"))
    else:
        df = clean_sales.select("chnl").distinct()
    df = df.withColumnsRenamed({"chnl": "channel_code"})
    return df.withColumn("channel_name", F.col("channel_code"))


def dictionary_channel_names(dictionary: DataFrame) -> DataFrame:
    """``code=name`` lines of the data dictionary; for a code named twice the last line wins."""
    line = F.col("field1")
    pos = F.instr(line, "=")
    named = dictionary.where(pos > 0).select(
        "entry_id",
        F.trim(F.substring_index(line, "=", 1)).alias("channel_code"),
        F.trim(F.expr("substring(field1, instr(field1, '=') + 1)")).alias("dictionary_name"))
    return named.groupBy("channel_code").agg(
        F.max_by("dictionary_name", "entry_id").alias("dictionary_name"))


def apply_channel_names(channels: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Readable channel names from the dictionary; the channel keeps its own name otherwise."""
    names = dictionary_channel_names(dictionary)
    out = channels.join(names, on="channel_code", how="left")
    return out.withColumn("channel_name", F.coalesce("dictionary_name", "channel_name")) \
              .drop("dictionary_name")


def product_members(clean_sales: DataFrame, clean_daily: DataFrame, realigned: DataFrame,
                    by: Sequence[str] = (), landed: DataFrame | None = None) -> DataFrame:
    """One member per sold edition (with its metadata) and one per daily product type.

    An edition takes title, category, language and author from the earliest metadata line
    for it; without one they stay NULL. Editions that are described but never sold are not
    members. In a multi-batch load an edition is inserted by the batch in which it is first
    sold and takes its metadata from all lines that had landed by then; ``landed`` holds the
    realigned lines of all batches so far, earlier loads included (default: ``realigned``).
    """
    attrs = ["title", "category", "language", "author_id"]
    described = realigned if landed is None else landed
    meta = described.where(F.col("publication_ed").isNotNull()).select(
        *by, *ORDER, F.col("publication_ed").alias("edid"),
        F.col("publication_title").alias("title"),
        F.col("publication_cat").alias("category"),
        F.col("publication_lang").alias("language"), "author_id")
    if by:
        b = by[0]
        sold = clean_sales.groupBy("edid").agg(F.min(b).alias("first_batch"))
        # The earliest line of all is also the earliest of those that landed up to any later batch.
        known = F.col(b) <= F.col("first_batch")
        editions = (sold.join(earliest_per_key(meta, ["edid"], attrs, extra=by), on="edid", how="left")
                    .select("edid", "first_batch", *[F.when(known, F.col(a)).alias(a) for a in attrs]))
        types = clean_daily.groupBy("typ").agg(F.min(b).alias("first_batch"))
    else:
        sold = clean_sales.select("edid").distinct()
        editions = sold.join(earliest_per_key(meta, ["edid"], attrs), on="edid", how="left")
        types = clean_daily.select("typ").distinct()
    editions = editions.withColumn("typ", F.lit(None).cast("string"))
    types = types.withColumns({"edid": F.lit(None).cast("string"),
                               **{c: F.lit(None).cast("string") for c in attrs}})
    return editions.unionByName(types)


def vendor_lookup(vendors: DataFrame) -> DataFrame:
    """One vendor per score: the smallest vendor id; the seeded unknown vendor is left out.

    Scores are a bounded set (one decimal between 0 and 10 for real vendors), so the
    lookup stays small whatever the size of the feeds.
    """
    real = vendors.where(F.col("vendor_id") != F.lit(UNKNOWN))
    return real.groupBy("vendor_score").agg(F.min("vendor_id").alias("vendor_id"))
