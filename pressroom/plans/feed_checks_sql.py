"""Reference SQL (DuckDB dialect) for the feed checks and sales summaries."""

from pressroom.plans.cleansing_sql import (
    ALL_REALIGNED_META_CTES,
    CLEAN_DAILY_CTES,
    CLEAN_SALES_CTES,
    CURRENT,
    REALIGNED_META_CTES,
    mdate,
    nobom,
    wdate,
)
from pressroom.schemas import STAGING_SIZES

DUPLICATE_LINE_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source, file_name, load_time, row_num, count(*) AS dup_count FROM {t} "
    f"GROUP BY file_name, load_time, row_num HAVING count(*) > 1"
    for t in ["daily_feed", "sales_feed", "meta_feed"])

NET_REVENUE_SQL = f"WITH {CLEAN_SALES_CTES}\n" + """
SELECT edid, curr, count(*) AS lines,
       CAST(sum(tqty * uprice) AS DECIMAL(38,4)) AS gross_revenue,
       CAST(sum(tqty * uprice * (1 - dscnt)) AS DECIMAL(38,8)) AS net_revenue
FROM clean_sales GROUP BY edid, curr"""

REVENUE_IN_ONE_CURRENCY_SQL = f"WITH {CLEAN_SALES_CTES},\n" + """
rates AS (SELECT curr, rate_date, arg_max(rate, rate_id) AS rate FROM exchange_rates
          WHERE rate IS NOT NULL GROUP BY curr, rate_date),
rated AS (SELECT s.edid, s.tqty * s.uprice AS gross, s.dscnt,
                 CASE WHEN s.curr = 'GBP' THEN CAST(1 AS DECIMAL(18,4)) ELSE r.rate END AS rate
          FROM clean_sales s ASOF LEFT JOIN rates r ON s.curr = r.curr AND s.sale_dt >= r.rate_date)
SELECT edid, count(rate) AS converted_lines,
       CAST(COALESCE(round(sum(gross * rate), 2), 0) AS DECIMAL(38,2)) AS revenue_gbp,
       CAST(COALESCE(round(sum(gross * (1 - dscnt) * rate), 2), 0) AS DECIMAL(38,2)) AS net_revenue_gbp,
       count(*) - count(rate) AS unconverted_lines
FROM rated GROUP BY edid"""

EDITION_SALES_SUMMARY_SQL = f"WITH {CLEAN_SALES_CTES}\n" + """
SELECT edid, count(*) AS lines, CAST(sum(tqty) AS BIGINT) AS units,
       CAST(COALESCE(sum(tqty * uprice) FILTER (WHERE curr = 'EUR'), 0) AS DECIMAL(38,4)) AS revenue_eur,
       CAST(COALESCE(sum(tqty * uprice) FILTER (WHERE curr = 'GBP'), 0) AS DECIMAL(38,4)) AS revenue_gbp,
       CAST(COALESCE(sum(tqty * uprice) FILTER (WHERE curr = 'USD'), 0) AS DECIMAL(38,4)) AS revenue_usd,
       CAST(COALESCE(sum(tqty * uprice) FILTER (WHERE curr NOT IN ('EUR', 'GBP', 'USD')), 0)
            AS DECIMAL(38,4)) AS revenue_other,
       count(DISTINCT chnl) AS channels,
       min(sale_dt) FILTER (WHERE sale_dt <> DATE '1900-01-01') AS first_sale,
       max(sale_dt) FILTER (WHERE sale_dt <> DATE '1900-01-01') AS last_sale
FROM clean_sales GROUP BY edid"""

EDITIONS_WITHOUT_METADATA_SQL = f"WITH {CLEAN_SALES_CTES},{REALIGNED_META_CTES}\n" + """
SELECT edid, count(*) AS lines, CAST(sum(tqty) AS BIGINT) AS units,
       CAST(sum(CAST(tqty * uprice AS DECIMAL(18,4))) AS DECIMAL(38,4)) AS revenue
FROM clean_sales
WHERE edid NOT IN (SELECT publication_ed FROM realigned_meta WHERE publication_ed IS NOT NULL)
GROUP BY edid"""

SALE_NUMBER_COLLISIONS_SQL = "WITH " + CURRENT.format(feed="sales_feed") + """
SELECT sale_num, count(*) AS lines, count(DISTINCT file_name) AS files,
       count(DISTINCT (datestamp_raw, edid, chnl, tqty, uprice, curr, dscnt, pd, bc, vscr, typ))
         AS differing
FROM cur_sales_feed WHERE sale_num IS NOT NULL AND sale_num <> ''
GROUP BY sale_num HAVING count(*) > 1"""

LATE_ARRIVAL_REPORT_SQL = f"WITH {CLEAN_DAILY_CTES},{CLEAN_SALES_CTES}\n" + """
SELECT feed, load_date, count(*) AS lines, count(*) FILTER (WHERE lag_days >= 30) AS late_lines,
       CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM (SELECT 'daily' AS feed, CAST(load_time AT TIME ZONE 'UTC' AS DATE) AS load_date,
             CAST(load_time AT TIME ZONE 'UTC' AS DATE) - reading_dt AS lag_days
      FROM clean_daily WHERE reading_dt <> DATE '1900-01-01'
      UNION ALL
      SELECT 'sales', CAST(load_time AT TIME ZONE 'UTC' AS DATE),
             CAST(load_time AT TIME ZONE 'UTC' AS DATE) - sale_dt
      FROM clean_sales WHERE sale_dt <> DATE '1900-01-01')
GROUP BY feed, load_date"""


def _disagree(feed: str, table: str, col: str) -> str:
    x = nobom(col)
    return (f"SELECT '{feed}' AS feed, file_name, row_num, {col} AS raw_date, "
            f"{wdate(x)} AS warehouse_date, {mdate(x)} AS extract_date FROM cur_{table}")


DATE_RULE_DISAGREEMENT_SQL = ("WITH " + CURRENT.format(feed="daily_feed") + ","
                              + CURRENT.format(feed="sales_feed") + "\nSELECT * FROM ("
                              + _disagree("daily", "daily_feed", "dateid_raw") + " UNION ALL "
                              + _disagree("sales", "sales_feed", "datestamp_raw")
                              + ") WHERE warehouse_date IS NOT NULL AND extract_date IS NOT NULL"
                              " AND warehouse_date <> extract_date")

IGNORED_DIMENSION_CHANGES_SQL = f"WITH {REALIGNED_META_CTES}\n" + " UNION ALL ".join(
    f"""SELECT '{kind}' AS kind, id, count(*) AS changed_lines FROM (
  SELECT {key} AS id, {', '.join(attrs)},
         first_value(({', '.join(attrs)},)) OVER (PARTITION BY {key}
             ORDER BY load_time, file_name, row_num) AS first_attrs
  FROM realigned_meta WHERE {key} IS NOT NULL)
WHERE ({', '.join(attrs)},) IS DISTINCT FROM first_attrs GROUP BY id"""
    for kind, key, attrs in [
        ("station", "station_id", ["station_name", "station_region", "station_mgr"]),
        ("vendor", "vendor_id", ["vendor_name", "vendor_score"]),
        ("author", "author_id", ["author_first_name", "author_last_name", "author_country",
                                 "author_primary_genre"]),
        ("edition", "publication_ed", ["publication_title", "publication_cat",
                                       "publication_lang", "author_id"]),
    ])

RESENT_FILE_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS source, l.file_name, l.loads, l.first_load, l.last_load,
       (SELECT count(*) FROM {t} x WHERE x.file_name = l.file_name AND x.load_time = l.last_load)
         AS lines_last,
       (SELECT count(*) FROM (
          SELECT {cols} FROM {t} x WHERE x.file_name = l.file_name AND x.load_time = l.last_load
          EXCEPT
          SELECT {cols} FROM {t} x WHERE x.file_name = l.file_name AND x.load_time = l.first_load))
         AS changed_lines
FROM (SELECT file_name, count(DISTINCT load_time) AS loads, min(load_time) AS first_load,
             max(load_time) AS last_load FROM {t} GROUP BY file_name
      HAVING count(DISTINCT load_time) > 1) l"""
    for t, cols in [
        ("daily_feed", "file_name, row_num, dateid_raw, stncode, pd, bc, misc1, rv, rev, tmp, "
                       "hmd, vscr, typ, notes"),
        ("sales_feed", "file_name, row_num, sale_num, datestamp_raw, edid, chnl, tqty, uprice, "
                       "curr, dscnt, pd, bc, vscr, typ"),
        ("meta_feed", "file_name, row_num, station_id, station_name, station_region, station_mgr, "
                      "address_raw, vendor_id, vendor_name, vendor_score, vendor_services_0_type, "
                      "vendor_services_0_qual, vendor_services_1_type, vendor_services_1_qual, "
                      "publication_ed, publication_title, publication_cat, publication_lang, "
                      "publication_author, author_id, author_first_name, author_last_name, "
                      "author_country, author_primary_genre, field23, field24"),
        ("landing_lines", "file_name, line_no, raw_line"),
    ])

LAND_RAW_FILES_SQL = """
SELECT file_name, load_time, count(*) AS row_count FROM landing_lines GROUP BY file_name, load_time"""

APPROX_HOT_EDITIONS_SQL = f"WITH {CLEAN_SALES_CTES}\n" + """
SELECT edid, CAST(sum(tqty) AS BIGINT) AS units FROM clean_sales GROUP BY edid
HAVING sum(tqty) >= 0.01 * (SELECT sum(tqty) FROM clean_sales)"""

NEGATIVE_VALUE_COUNT_SQL = (
    "WITH " + CLEAN_DAILY_CTES + "," + CLEAN_SALES_CTES + """,
daily_before AS (
  SELECT pd, bc, CASE WHEN regexp_full_match(NULLIF(misc1, ''), '-?[0-9]+\\.?[0-9]*')
                      THEN TRY_CAST(misc1 AS DECIMAL(18,4)) END AS units_sold,
         rv, rev, tmp, hmd, vscr FROM cur_daily_feed)
""" + "\nUNION ALL\n".join(
        [f"SELECT 'daily' AS feed, '{c}' AS column_name, "
         f"(SELECT count(*) FROM daily_before WHERE {c} < 0) AS negatives_before, "
         f"(SELECT count(*) FROM clean_daily WHERE {c} < 0) AS negatives_after"
         for c in ["pd", "bc", "units_sold", "rv", "rev", "tmp", "hmd", "vscr"]]
        + [f"SELECT 'sales', '{c}', (SELECT count(*) FROM cur_sales_feed WHERE {c} < 0), "
           f"(SELECT count(*) FROM clean_sales WHERE {c} < 0)"
           for c in ["tqty", "uprice", "dscnt", "pd", "bc", "vscr"]]))

_STAGE_TABLES = {"daily_feed": "cur_daily_feed", "sales_feed": "cur_sales_feed",
                 "meta_feed": "realigned_meta"}

LENGTH_AUDIT_SQL = ("WITH " + CURRENT.format(feed="daily_feed") + ","
                    + CURRENT.format(feed="sales_feed") + "," + REALIGNED_META_CTES + "\n"
                    + "\nUNION ALL\n".join(
                        f"SELECT '{src}' AS source, '{c}' AS column_name, "
                        f"CAST(max(length({c})) AS INTEGER) AS max_len, "
                        f"count(*) FILTER (WHERE length({c}) > {n}) AS over_limit "
                        f"FROM {_STAGE_TABLES[src]}"
                        for src, cols in STAGING_SIZES.items() for c, n in cols))



def _reasons(conds: dict[str, str]) -> str:
    items = ", ".join(f"CASE WHEN COALESCE({c}, false) THEN '{r}' END" for r, c in conds.items())
    return f"list_sort(list_distinct(list_filter([{items}], lambda x: x IS NOT NULL)))"


_DAILY_REASONS = _reasons({
    "bad_date": f"{wdate(nobom('dateid_raw'))} IS NULL",
    "bad_units": "NULLIF(misc1, '') IS NOT NULL AND units IS NULL",
    "negative": "pd < 0 OR bc < 0 OR units < 0",
    "out_of_range": "hmd NOT BETWEEN 0 AND 100",
    "imputed": "tmp IS NULL OR hmd IS NULL OR hmd NOT BETWEEN 0 AND 100",
    "missing": f"rv IS NULL OR pd IS NULL OR bc IS NULL OR NULLIF(misc1, '') IS NULL "
               f"OR rev IS NULL OR vscr IS NULL OR {nobom('dateid_raw')} IS NULL "
               f"OR NULLIF(trim(typ), '') IS NULL OR {nobom('stncode')} IS NULL",
})
_SALES_REASONS = _reasons({
    "bad_date": f"{wdate(nobom('datestamp_raw'))} IS NULL",
    "negative": "pd < 0 OR bc < 0 OR tqty < 0 OR uprice < 0 OR dscnt < 0",
    "out_of_range": "abs(dscnt) > 1",
    "imputed": "uprice IS NULL",
    "missing": f"pd IS NULL OR bc IS NULL OR vscr IS NULL OR tqty IS NULL OR dscnt IS NULL "
               f"OR {nobom('datestamp_raw')} IS NULL OR NULLIF(edid, '') IS NULL "
               f"OR NULLIF(trim(typ), '') IS NULL OR NULLIF(curr, '') IS NULL "
               f"OR NULLIF(chnl, '') IS NULL OR NULLIF(sale_num, '') IS NULL",
})

VALIDATE_FEED_LINES_SQL = ("WITH " + CURRENT.format(feed="daily_feed") + ","
                           + CURRENT.format(feed="sales_feed") + """,
daily_read AS (
  SELECT *, CASE WHEN regexp_full_match(NULLIF(misc1, ''), '-?[0-9]+\\.?[0-9]*')
                 THEN TRY_CAST(misc1 AS DECIMAL(18,4)) END AS units
  FROM cur_daily_feed)
SELECT * FROM (
  SELECT 'daily' AS feed, file_name, row_num, """ + _DAILY_REASONS + """ AS reasons FROM daily_read
  UNION ALL
  SELECT 'sales', file_name, row_num, """ + _SALES_REASONS + """ FROM cur_sales_feed)
WHERE len(reasons) > 0""")

CURRENCY_MIX_BY_CHANNEL_SQL = f"WITH {CLEAN_SALES_CTES}\n" + """
SELECT chnl, curr, count(*) AS lines, CAST(sum(tqty) AS BIGINT) AS units,
       CAST(sum(CAST(tqty * uprice AS DECIMAL(18,4))) AS DECIMAL(38,4)) AS gross_revenue
FROM clean_sales GROUP BY chnl, curr"""


# Column types of the input tables in simple SQL form, as the profile reports them.
_PROFILE_TYPES = {
    "daily_feed": ["string", "timestamp", "bigint", "string", "string", "bigint",
                   "decimal(18,4)", "string", "bigint", "decimal(18,4)", "decimal(18,4)",
                   "decimal(18,4)", "decimal(18,4)", "string", "string"],
    "sales_feed": ["string", "timestamp", "bigint", "string", "string", "string", "string",
                   "bigint", "decimal(18,4)", "string", "decimal(18,4)", "bigint",
                   "decimal(18,4)", "decimal(18,4)", "string"],
    "meta_feed": ["string", "timestamp", "bigint"] + ["string"] * 24,
    "landing_lines": ["string", "bigint", "string", "timestamp"],
    "data_dictionary": ["bigint", "string", "string", "string"],
}
_PROFILE_COLUMNS = {
    "daily_feed": ["file_name", "load_time", "row_num", "dateid_raw", "stncode", "pd", "bc",
                   "misc1", "rv", "rev", "tmp", "hmd", "vscr", "typ", "notes"],
    "sales_feed": ["file_name", "load_time", "row_num", "sale_num", "datestamp_raw", "edid",
                   "chnl", "tqty", "uprice", "curr", "dscnt", "pd", "bc", "vscr", "typ"],
    "meta_feed": ["file_name", "load_time", "row_num", "station_id", "station_name",
                  "station_region", "station_mgr", "address_raw", "vendor_id", "vendor_name",
                  "vendor_score", "vendor_services_0_type", "vendor_services_0_qual",
                  "vendor_services_1_type", "vendor_services_1_qual", "publication_ed",
                  "publication_title", "publication_cat", "publication_lang",
                  "publication_author", "author_id", "author_first_name", "author_last_name",
                  "author_country", "author_primary_genre", "field23", "field24"],
    "landing_lines": ["file_name", "line_no", "raw_line", "load_time"],
    "data_dictionary": ["entry_id", "field1", "field2", "field3"],
}

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{ty}' AS data_type, "
    f"count({c}) AS non_null, count(*) AS total_rows FROM {t}"
    for t, cols in _PROFILE_COLUMNS.items()
    for c, ty in zip(cols, _PROFILE_TYPES[t]))

METADATA_AFTER_FIRST_SALE_SQL = "WITH " + ALL_REALIGNED_META_CTES + """,
described AS (
  SELECT publication_ed AS edid, min(CAST(load_time AT TIME ZONE 'UTC' AS DATE)) AS first_meta_date
  FROM all_realigned_meta WHERE publication_ed IS NOT NULL GROUP BY 1),
sold AS (
  SELECT edid, CAST(load_time AT TIME ZONE 'UTC' AS DATE) AS load_date
  FROM sales_feed WHERE edid IS NOT NULL AND edid <> '')
SELECT s.edid, min(s.load_date) AS first_sale_date, d.first_meta_date,
       count(*) FILTER (WHERE s.load_date < d.first_meta_date) AS lines_before_metadata
FROM sold s JOIN described d USING (edid)
GROUP BY s.edid, d.first_meta_date
HAVING d.first_meta_date > min(s.load_date)"""
