"""One spelling for every DC, edition and channel code.

Feeds write one code in several ways (``" DC012 "``, ``dc012``). Left alone, each spelling
becomes a member of its own: reports split, and readings of a DC that the metadata spells
otherwise are rejected.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressroom.functions.text import strip_bom, trim_spaces
from pressroom.schemas import META_NAMED, META_OVERFLOW
from pressroom.sources.tables import Feeds


def merged_code(c: Column | str) -> Column:
    """A code without a leading byte-order mark and outer spaces, in upper case; blank codes and
    'unknown' are NULL."""
    code = F.upper(trim_spaces(strip_bom(c)))
    return F.when(code != "UNKNOWN", code)


def merge_codes(feeds: Feeds) -> Feeds:
    """The raw feeds with every code in its merged spelling."""
    # On lines whose address spilled over, the edition sits two fields further right.
    fields = META_NAMED + META_OVERFLOW
    shifted = fields[fields.index("publication_ed") + 2]
    spilled = F.coalesce(F.col("address_raw").startswith('"'), F.lit(False))
    return replace(
        feeds,
        daily=feeds.daily.withColumn("stncode", merged_code("stncode")),
        sales=feeds.sales.withColumns({"edid": merged_code("edid"), "chnl": merged_code("chnl")}),
        meta=feeds.meta.withColumns({
            "station_id": merged_code("station_id"),
            "publication_ed": F.when(spilled, F.col("publication_ed")).otherwise(merged_code("publication_ed")),
            shifted: F.when(spilled, merged_code(shifted)).otherwise(F.col(shifted))}))


def _by_kind(df: DataFrame, **codes: str) -> DataFrame:
    """Each row once per kind of code, as ``kind`` and ``received``, beside its other columns."""
    pairs = F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(c).alias("received")) for kind, c in codes.items()))
    return df.withColumn("code", F.explode(pairs)).select("code.*", *(c for c in df.columns if c not in codes.values()))


def _units(fact: DataFrame, name: str) -> DataFrame:
    rows = fact.select("dc_id", "edid", "channel_code", "units_sold")
    return (_by_kind(rows, dc="dc_id", edition="edid", channel="channel_code").where("received is not null")
            .groupBy("kind", F.col("received").alias("code")).agg(F.sum("units_sold").alias(name)))


def spelling_effects(daily: DataFrame, sales: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Codes that some current line spells otherwise, with all spellings received and the units
    sold under exactly that code ``before`` and ``after`` merging (facts by grain)."""
    received = (_by_kind(daily.select("stncode"), dc="stncode")
                .unionByName(_by_kind(sales.select("edid", "chnl"), edition="edid", channel="chnl")).distinct())
    found = (received.withColumn("code", merged_code("received")).where("code is not null")
             .groupBy("kind", "code").agg(F.sort_array(F.collect_set("received")).alias("spellings"),
                                          F.max(F.col("received") != F.col("code")).alias("differs"))
             .where("differs"))
    total = lambda name: F.coalesce(name, F.lit(0)).cast("decimal(38,4)").alias(name)
    return (found.join(_units(before, "units_before"), ["kind", "code"], "left")
            .join(_units(after, "units_after"), ["kind", "code"], "left")
            .select("kind", "code", "spellings", total("units_before"), total("units_after")))
