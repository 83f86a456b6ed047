"""Checks and summaries over the feeds themselves, before or beside the warehouse load.

Inputs are raw feed tables, their current lines, or their cleaned lines, as each function
says. Everything is a grouped aggregate or a join against a small aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pressroom.functions.dates import SENTINEL_DATE, mixed_date, utc_date, warehouse_date
from pressroom.functions.text import strip_bom
from pressroom.operators.audits import duplicate_keys, negatives
from pressroom.operators.members import ORDER
from pressroom.plans.cleansing import HUMIDITY_RANGE, MAX_DISCOUNT, read_daily, read_sales
from pressroom.plans.facts import sales_revenue
from pressroom.schemas import META_FIELDS, REPORT_DECIMAL, STAGING_SIZES

LATE_DAYS = 30


def staging_row_counts(current: Mapping[str, DataFrame]) -> DataFrame:
    """Rows of each staging table (current lines of each feed)."""
    out = None
    for name, df in current.items():
        part = df.agg(F.lit(name).alias("name"), F.count(F.lit(1)).alias("cnt"))
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_line_audit(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Feed lines that occur more than once within one file load, with their count."""
    out = None
    for source, df in feeds.items():
        dups = duplicate_keys(df, ["file_name", "load_time", "row_num"])
        dups = dups.select(F.lit(source).alias("source"), "file_name", "load_time", "row_num",
                           "dup_count")
        out = dups if out is None else out.unionByName(dups)
    return out


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Name, type and non-NULL count of every column of every table, in one pass per table."""
    out = None
    for name, df in tables.items():
        fields = df.schema.fields
        counts = df.agg(F.count(F.lit(1)).alias("__total"),
                        *[F.count(F.col(f.name)).alias(f"__n{i}") for i, f in enumerate(fields)])
        stacked = counts.select(
            F.lit(name).alias("table_name"),
            F.explode(F.array(*[
                F.struct(F.lit(f.name).alias("column_name"),
                         F.lit(f.dataType.simpleString()).alias("data_type"),
                         F.col(f"__n{i}").alias("non_null"))
                for i, f in enumerate(fields)])).alias("__c"),
            F.col("__total").alias("total_rows"))
        part = stacked.select("table_name", "__c.column_name", "__c.data_type",
                              "__c.non_null", "total_rows")
        out = part if out is None else out.unionByName(part)
    return out


def length_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Longest value and values over the declared staging size, per listed column."""
    out = None
    for source, df in tables.items():
        sizes = STAGING_SIZES[source]
        row = df.agg(*[F.max(F.length(c)).alias(f"__max_{c}") for c, _ in sizes],
                     *[F.count_if(F.length(c) > n).alias(f"__over_{c}") for c, n in sizes])
        part = row.select(F.explode(F.array(*[
            F.struct(F.lit(source).alias("source"), F.lit(c).alias("column_name"),
                     F.col(f"__max_{c}").cast("int").alias("max_len"),
                     F.col(f"__over_{c}").cast("bigint").alias("over_limit"))
            for c, _ in sizes])).alias("__r")).select("__r.*")
        out = part if out is None else out.unionByName(part)
    return out


DAILY_NUMERIC = ["pd", "bc", "units_sold", "rv", "rev", "tmp", "hmd", "vscr"]
SALES_NUMERIC = ["tqty", "uprice", "dscnt", "pd", "bc", "vscr"]


def _per_column(one_row: DataFrame, feed: str, cols: list[str], name: str) -> DataFrame:
    rows = [F.struct(F.lit(feed).alias("feed"), F.lit(c).alias("column_name"),
                     F.col(c).alias(name)) for c in cols]
    return one_row.select(F.explode(F.array(*rows)).alias("__r")).select("__r.*")


def negative_value_count(daily_current: DataFrame, sales_current: DataFrame,
                         daily_clean: DataFrame, sales_clean: DataFrame) -> DataFrame:
    """Negative values per numeric column before and after cleansing.

    Daily units before cleansing are misc1 read by the warehouse's units rule.
    """
    def one(feed, before, after, cols):
        b = _per_column(negatives(before, cols), feed, cols, "negatives_before")
        a = _per_column(negatives(after, cols), feed, cols, "negatives_after")
        return b.join(a, ["feed", "column_name"])
    return one("daily", read_daily(daily_current), daily_clean, DAILY_NUMERIC).unionByName(
        one("sales", sales_current, sales_clean, SALES_NUMERIC))


def _reasons(conds: Mapping[str, Column]) -> Column:
    flagged = [F.when(F.coalesce(c, F.lit(False)), F.lit(r)) for r, c in conds.items()]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*flagged))))


def _missing(cols: list[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def validate_feed_lines(daily_current: DataFrame, sales_current: DataFrame) -> DataFrame:
    """Lines the cleansing had to repair or default, with sorted reasons.

    Reasons: bad_date, bad_units, negative, out_of_range, imputed, missing. The lines stay
    in the load as cleansed; this is the quarantine report beside it.
    """
    d = read_daily(daily_current).withColumns({
        "typ": F.nullif(F.trim("typ"), F.lit("")),
    })
    hmd_out = F.col("hmd").isNotNull() & ~F.col("hmd").between(*HUMIDITY_RANGE)
    daily = d.select(
        F.lit("daily").alias("feed"), "file_name", "row_num",
        _reasons({
            "bad_date": F.col("reading_dt").isNull(),
            "bad_units": F.col("misc1").isNotNull() & F.col("units_sold").isNull(),
            "negative": (F.col("pd") < 0) | (F.col("bc") < 0) | (F.col("units_sold") < 0),
            "out_of_range": hmd_out,
            "imputed": F.col("tmp").isNull() | F.col("hmd").isNull() | hmd_out,
            "missing": _missing(["rv", "pd", "bc", "misc1", "rev", "vscr", "dateid_raw", "typ",
                                 "stncode"]),
        }).alias("reasons"))
    s = read_sales(sales_current).withColumn("typ", F.nullif(F.trim("typ"), F.lit("")))
    sales = s.select(
        F.lit("sales").alias("feed"), "file_name", "row_num",
        _reasons({
            "bad_date": F.col("sale_dt").isNull(),
            "negative": (F.col("pd") < 0) | (F.col("bc") < 0) | (F.col("tqty") < 0)
                        | (F.col("uprice") < 0) | (F.col("dscnt") < 0),
            "out_of_range": F.abs("dscnt") > MAX_DISCOUNT,
            "imputed": F.col("uprice").isNull(),
            "missing": _missing(["pd", "bc", "vscr", "tqty", "dscnt", "datestamp_raw", "edid",
                                 "typ", "curr", "chnl", "sale_num"]),
        }).alias("reasons"))
    both = daily.unionByName(sales)
    return both.where(F.size("reasons") > 0)


def date_rule_disagreement(daily_current: DataFrame, sales_current: DataFrame) -> DataFrame:
    """Lines whose date reads as different real days by the day-first and month-first rules."""
    def one(df, feed, col):
        text = strip_bom(F.nullif(F.col(col), F.lit("")))
        out = df.select(F.lit(feed).alias("feed"), "file_name", "row_num",
                        F.col(col).alias("raw_date"),
                        warehouse_date(text, sentinel=False).alias("warehouse_date"),
                        mixed_date(text).alias("extract_date"))
        return out.where(F.col("warehouse_date").isNotNull()
                         & F.col("extract_date").isNotNull()
                         & (F.col("warehouse_date") != F.col("extract_date")))
    return one(daily_current, "daily", "dateid_raw").unionByName(
        one(sales_current, "sales", "datestamp_raw"))


def late_arrival_report(daily_clean: DataFrame, sales_clean: DataFrame) -> DataFrame:
    """Per feed and landing day: lines, lines 30 or more days late, and the largest lag."""
    def one(df, feed, col):
        rows = df.where(F.col(col) != F.lit(SENTINEL_DATE)).select(
            F.lit(feed).alias("feed"), utc_date("load_time").alias("load_date"),
            F.datediff(utc_date("load_time"), F.col(col)).alias("lag_days"))
        return rows.groupBy("feed", "load_date").agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("lag_days") >= LATE_DAYS).alias("late_lines"),
            F.max("lag_days").cast("int").alias("max_lag_days"))
    return one(daily_clean, "daily", "reading_dt").unionByName(
        one(sales_clean, "sales", "sale_dt"))


def resent_file_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Files that landed more than once: loads, first and last load, lines of the last load
    and how many distinct lines of the last load were not in the first."""
    out = None
    for source, df in tables.items():
        loads = (df.groupBy("file_name", "load_time").agg(F.count(F.lit(1)).alias("lines"))
                 .groupBy("file_name")
                 .agg(F.count(F.lit(1)).alias("loads"),
                      F.min("load_time").alias("first_load"),
                      F.max("load_time").alias("last_load"),
                      F.max_by("lines", "load_time").alias("lines_last"))
                 .where(F.col("loads") > 1))
        per_file = ["file_name", "loads", "first_load", "last_load", "lines_last"]
        content = [c for c in df.columns if c not in ("file_name", "load_time")]
        # Equal lines of both loads fall into one group; a line is new if the first load lacks it.
        lines = (df.join(loads, "file_name")
                 .where(F.col("load_time").isin(F.col("first_load"), F.col("last_load")))
                 .groupBy(*per_file, *content)
                 .agg(F.bool_or(F.col("load_time") == F.col("first_load")).alias("known")))
        part = (lines.groupBy(*per_file).agg(F.count_if(~F.col("known")).alias("changed_lines"))
                .select(F.lit(source).alias("source"), *per_file, "changed_lines"))
        out = part if out is None else out.unionByName(part)
    return out


def sale_number_collisions(sales_current: DataFrame) -> DataFrame:
    """Sale numbers carried by more than one current line.

    The few repeated numbers are found first, so the distinct counts see only their lines.
    """
    content = [c for c in sales_current.columns if c not in ("file_name", "load_time", "row_num")]
    rows = sales_current.where(F.col("sale_num").isNotNull() & (F.col("sale_num") != ""))
    repeated = rows.groupBy("sale_num").agg(F.count(F.lit(1)).alias("lines")).where("lines > 1")
    return rows.join(repeated, "sale_num", "left_semi").groupBy("sale_num").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("file_name").alias("files"),
        F.countDistinct(F.struct(*content)).alias("differing"))


def editions_without_metadata(sales_clean: DataFrame, realigned: DataFrame) -> DataFrame:
    """Sold editions that no metadata line describes, with their sales."""
    described = realigned.where(F.col("publication_ed").isNotNull()) \
                         .select(F.col("publication_ed").alias("edid")).distinct()
    per_edition = sales_clean.groupBy("edid").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("tqty").cast("bigint").alias("units"),
        F.sum(sales_revenue(F.col("tqty"), F.col("uprice"))).cast(REPORT_DECIMAL)
        .alias("revenue"))
    return per_edition.join(described, "edid", "left_anti")


def unknown_dc_codes(daily_clean: DataFrame, dcs: DataFrame) -> DataFrame:
    """Cleaned DC codes that are not exactly a DC member, which the load rejects."""
    members = dcs.select(F.col("dc_id").alias("stncode")).distinct()
    return (daily_clean.join(members, "stncode", "left_anti")
            .groupBy("stncode").agg(F.count(F.lit(1)).alias("lines"),
                                    F.min("reading_dt").alias("first_date"),
                                    F.max("reading_dt").alias("last_date")))


def edition_sales_summary(sales_clean: DataFrame) -> DataFrame:
    """Per edition: lines, units, revenue by currency, channels and first and last sale."""
    revenue = sales_revenue(F.col("tqty"), F.col("uprice"))
    curr = F.col("curr")

    def in_currency(cond):
        return F.coalesce(F.sum(F.when(cond, revenue)), F.lit(0)).cast(REPORT_DECIMAL)
    dated = F.when(F.col("sale_dt") != F.lit(SENTINEL_DATE), F.col("sale_dt"))
    known = curr.isin("EUR", "GBP", "USD")
    return sales_clean.groupBy("edid").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("tqty").cast("bigint").alias("units"),
        in_currency(curr == "EUR").alias("revenue_eur"),
        in_currency(curr == "GBP").alias("revenue_gbp"),
        in_currency(curr == "USD").alias("revenue_usd"),
        in_currency(~known).alias("revenue_other"),
        F.countDistinct("chnl").alias("channels"),
        F.min(dated).alias("first_sale"),
        F.max(dated).alias("last_sale"))


def net_revenue(sales_clean: DataFrame) -> DataFrame:
    """Gross and net-of-discount revenue per edition and currency, never converted."""
    gross = F.col("tqty") * F.col("uprice")
    # Cleaned discounts lie in [0, 1]; with these types the product keeps all its decimals.
    net = gross.cast("decimal(28,4)") * (F.lit(1) - F.col("dscnt")).cast("decimal(5,4)")
    return sales_clean.groupBy("edid", "curr").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(gross).cast(REPORT_DECIMAL).alias("gross_revenue"),
        F.sum(net).cast("decimal(38,8)").alias("net_revenue"))


def revenue_in_one_currency(sales_clean: DataFrame, rates: DataFrame, home: str = "GBP") -> DataFrame:
    """Gross and net revenue per edition in the ``home`` currency, at the rate of the sale date.

    A rate holds until the currency's next one; of two for a day the later published counts. Lines
    in a currency or on a date without a rate are only counted. Rates become one row per currency
    and day, so sales, summed by day first, find theirs by an equi-join.
    """
    daily = (rates.where(F.col("rate").isNotNull()).groupBy("curr", "rate_date")
             .agg(F.max_by("rate", "rate_id").cast("decimal(8,4)").alias("rate")))
    end = F.lit(daily.agg(F.max("rate_date")).first()[0]).cast("date")
    following = F.lead("rate_date").over(Window.partitionBy("curr").orderBy("rate_date"))
    calendar = (daily.withColumn("until", F.coalesce(F.date_sub(following, 1), end))
                .select("curr", "rate", F.explode(F.sequence("rate_date", "until")).alias("day")))
    gross = (F.col("tqty") * F.col("uprice")).cast("decimal(20,4)")
    sums = (sales_clean.groupBy("edid", "curr", F.least("sale_dt", end).alias("day"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum(gross).cast("decimal(28,4)").alias("gross"),
                 F.sum(gross * (F.lit(1) - F.col("dscnt")).cast("decimal(5,4)"))
                 .cast("decimal(25,8)").alias("net")))
    rated = sums.join(calendar, ["curr", "day"], "left").withColumn(
        "rate", F.when(F.col("curr") == home, F.lit(1).cast("decimal(8,4)")).otherwise(F.col("rate")))
    lines = lambda cond: F.coalesce(F.sum(F.when(cond, F.col("lines"))), F.lit(0)).cast("bigint")
    money = lambda c: F.coalesce(F.round(F.sum(F.col(c) * F.col("rate")), 2), F.lit(0)).cast("decimal(38,2)")
    return rated.groupBy("edid").agg(
        lines(F.col("rate").isNotNull()).alias("converted_lines"), money("gross").alias("revenue_gbp"),
        money("net").alias("net_revenue_gbp"), lines(F.col("rate").isNull()).alias("unconverted_lines"))


MEMBER_KINDS = {
    "station": ("station_id", ["station_name", "station_region", "station_mgr"]),
    "vendor": ("vendor_id", ["vendor_name", "vendor_score"]),
    "author": ("author_id", ["author_first_name", "author_last_name", "author_country",
                             "author_primary_genre"]),
    "edition": ("publication_ed", ["publication_title", "publication_cat", "publication_lang",
                                   "author_id"]),
}


def member_rows(realigned: DataFrame) -> DataFrame:
    """The station, vendor, author and edition of each metadata line as rows of their own:
    ``kind``, ``id`` and ``attrs`` (as text), without members that have no id."""
    members = [F.struct(F.lit(kind).alias("kind"), F.col(key).alias("id"),
                        F.array(*[F.col(a).cast(StringType()) for a in attrs]).alias("attrs"))
               for kind, (key, attrs) in MEMBER_KINDS.items()]
    return realigned.select(*ORDER, F.inline(F.array(*members))).where(F.col("id").isNotNull())


def ignored_dimension_changes(realigned: DataFrame) -> DataFrame:
    """Per member, the later metadata lines whose attributes differ from the chosen ones.

    Dimensions are insert-only, so such changes never reach the warehouse; this report
    makes them visible. Each line becomes one row per kind of member; lines with equal attributes
    are counted together, and all but those of a member's earliest line are changes.
    """
    variants = member_rows(realigned).groupBy("kind", "id", "attrs").agg(
        F.count(F.lit(1)).alias("lines"), F.min(F.struct(*ORDER)).alias("first"))
    changed = F.sum("lines") - F.min_by("lines", F.struct("first", "attrs"))
    return (variants.groupBy("kind", "id").agg(changed.alias("changed_lines"))
            .where(F.col("changed_lines") > 0))


def approx_editions_per_channel(sales_clean: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct editions per channel, with the exact number of lines.

    Each task builds a HyperLogLog sketch per channel and the sketches are merged, so the
    shuffle carries a few kilobytes per channel instead of every (channel, edition) pair.
    At ``lg_config_k`` 14 the relative standard error is about 0.8%; small counts are kept
    exactly in the sketch's list mode.
    """
    return sales_clean.groupBy("chnl").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("edid", lg_config_k)).alias("editions"),
        F.count(F.lit(1)).alias("lines"))


def approx_hot_editions(sales_clean: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Editions whose units are at least ``min_share`` of all units sold.

    Per-edition sums are combined map-side before the shuffle, so the exchange carries one
    row per edition and task, not per line; the sums are then exact, well within the
    allowed error. The total is taken from the same per-edition sums.
    """
    per_edition = sales_clean.groupBy("edid").agg(F.sum("tqty").cast("bigint").alias("units"))
    total = per_edition.agg(F.sum("units")).scalar()
    return per_edition.where(F.col("units") >= total * F.lit(min_share))


def currency_mix_by_channel(sales_clean: DataFrame) -> DataFrame:
    """Per channel and currency: lines, units and gross revenue, never converted."""
    return sales_clean.groupBy("chnl", "curr").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("tqty").cast("bigint").alias("units"),
        F.sum(sales_revenue(F.col("tqty"), F.col("uprice"))).cast(REPORT_DECIMAL)
        .alias("gross_revenue"))


def metadata_after_first_sale(sales: DataFrame, realigned: DataFrame) -> DataFrame:
    """Editions whose first metadata line landed on a later day than their first sale line.

    A load that sees the sale before the metadata inserts the edition without title or author,
    and insert-only dimensions keep it so. Per edition: the first landing day of a sale and
    of its metadata, and the sale lines that landed before the metadata. All loads count.
    """
    sold = sales.where(F.col("edid").isNotNull() & (F.col("edid") != "")).select(
        "edid", utc_date("load_time").alias("load_date"))
    described = (realigned.where(F.col("publication_ed").isNotNull())
                 .groupBy(F.col("publication_ed").alias("edid"))
                 .agg(F.min(utc_date("load_time")).alias("first_meta_date")))
    per_edition = (sold.join(described, "edid", "inner")
                   .groupBy("edid", "first_meta_date")
                   .agg(F.min("load_date").alias("first_sale_date"),
                        F.count_if(F.col("load_date") < F.col("first_meta_date"))
                        .alias("lines_before_metadata")))
    return per_edition.where(F.col("first_meta_date") > F.col("first_sale_date")).select(
        "edid", "first_sale_date", "first_meta_date", "lines_before_metadata")


#: The columns of each feed's files, in order, after the line id.
EXPECTED_HEADERS = {
    "daily": "dateid stncode pd bc misc1 rv rev tmp hmd vscr typ notes".split(),
    "sales": "salenum datestamp edid chnl tqty uprice curr dscnt pd bc vscr typ".split(),
    "meta": ["station_address" if name == "address_raw" else name for name, _ in META_FIELDS],
}


def check_file_headers(landing: DataFrame) -> DataFrame:
    """Per file load, the header names that are missing, extra or out of place, and whether the
    file is accepted. Staging goes by position, so a reordered file would load wrong values.

    Names compare trimmed, in lower case and with ``/`` as ``_``. A file without its header line
    misses every name.
    """
    feed = F.regexp_extract("file_name", "^(daily|sales|meta)_", 1)
    expected = F.create_map(*[F.lit(x) if isinstance(x, str) else F.array(*map(F.lit, x))
                              for item in EXPECTED_HEADERS.items() for x in item])
    line = F.regexp_replace(F.regexp_replace("raw_line", r"\r\z", ""), "^\ufeff", "")
    # All fields, however many: a comma and then a quoted field or what precedes the next comma.
    fields = F.regexp_extract_all(F.concat(F.lit(","), "raw_line"), F.lit(
        r',(\s*+"(?:[^"]++|"")*+"[^,]*+|[^,]*+)'), 1)
    is_header = F.col("line_no") == F.when(F.col("feed") == "daily", 2).otherwise(1)
    loads = (landing.withColumn("feed", feed).where("feed <> ''").groupBy("file_name", "load_time", "feed")
             .agg(F.max(F.when(is_header, line)).alias("raw_line")))
    unquoted = lambda x: F.replace(F.regexp_replace(x, r'(?s)^\s*"(.*)"\s*$', "$1"), F.lit('""'), F.lit('"'))
    # The first field is the line id.
    names = F.transform(F.slice(fields, 2, F.size(fields)), lambda x: F.replace(
        F.lower(F.trim(unquoted(x))), F.lit("/"), F.lit("_")))
    found = loads.select(
        "file_name", "load_time", F.coalesce(F.when(F.col("raw_line").isNotNull(), names),
                                             F.array().cast("array<string>")).alias("names"),
        expected[F.col("feed")].alias("expected"))
    repeated = F.filter("names", lambda x, i: F.array_position(F.col("names"), x) <= i)
    moved = F.filter("expected", lambda x, i: (F.array_position(F.col("names"), x) > 0)
                     & (F.array_position(F.col("names"), x) != i + 1))
    out = found.select(
        "file_name", "load_time", F.sort_array(F.array_except("expected", "names")).alias("missing"),
        F.sort_array(F.array_union(F.array_except("names", "expected"), repeated)).alias("extra"),
        F.sort_array(moved).alias("moved"))
    return out.withColumn("accepted", F.size("missing") + F.size("extra") + F.size("moved") == 0)
