"""Reference SQL (DuckDB dialect) for the cleansing jobs, over views named as the input tables.

Tests compare the Spark jobs with these statements. The statements are written from the
rules, not from the Spark code, so the two implementations check each other. Fragments
are composed into complete statements at import time.
"""

BOM = "chr(65279)"

# Current lines of one feed: the latest load of each file, each line once.
CURRENT = """
cur_{feed} AS (
  SELECT DISTINCT f.* FROM {feed} f
  JOIN (SELECT file_name, max(load_time) AS lt FROM {feed} GROUP BY file_name) m
    ON f.file_name = m.file_name AND f.load_time = m.lt
)"""


def _current(feed: str) -> str:
    return CURRENT.format(feed=feed)


# Warehouse date rule: year first, else day first; NULL when unreadable.
WAREHOUSE_DATE = """CASE
  WHEN regexp_full_match({x}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') THEN CAST(try_strptime({x}, '%Y/%m/%d') AS DATE)
  WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE)
  WHEN regexp_full_match({x}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') THEN CAST(try_strptime({x}, '%d-%m-%Y') AS DATE)
  WHEN regexp_full_match({x}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN CAST(try_strptime({x}, '%d/%m/%Y') AS DATE)
END"""

# Extract date rule: year first, else month first when valid, else day first.
MIXED_DATE = """COALESCE(
  CASE WHEN regexp_full_match({x}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') THEN CAST(try_strptime({x}, '%Y/%m/%d') AS DATE) END,
  CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END,
  CASE WHEN regexp_full_match({x}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') THEN CAST(try_strptime({x}, '%m-%d-%Y') AS DATE) END,
  CASE WHEN regexp_full_match({x}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN CAST(try_strptime({x}, '%m/%d/%Y') AS DATE) END,
  CASE WHEN regexp_full_match({x}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') THEN CAST(try_strptime({x}, '%d-%m-%Y') AS DATE) END,
  CASE WHEN regexp_full_match({x}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN CAST(try_strptime({x}, '%d/%m/%Y') AS DATE) END
)"""


def nobom(x: str) -> str:
    """Text with one leading byte-order mark removed, empty as NULL."""
    return f"regexp_replace(NULLIF({x}, ''), '^' || {BOM}, '')"


def wdate(x: str) -> str:
    return WAREHOUSE_DATE.format(x=x)


def mdate(x: str) -> str:
    return MIXED_DATE.format(x=x)


CLEAN_DAILY_CTES = _current("daily_feed") + f""",
d0 AS (
  SELECT file_name, load_time, row_num,
         {nobom('dateid_raw')} AS dateid_raw,
         {nobom('stncode')} AS stncode,
         abs(pd) AS pd, abs(bc) AS bc,
         abs(CASE WHEN regexp_full_match(NULLIF(misc1, ''), '-?[0-9]+\\.?[0-9]*')
                  THEN TRY_CAST(misc1 AS DECIMAL(18,4)) END) AS units_sold,
         rv, rev, tmp, hmd, vscr,
         NULLIF(trim(typ), '') AS typ, NULLIF(trim(notes), '') AS notes
  FROM cur_daily_feed
),
d_means AS (
  SELECT round(avg(CASE WHEN hmd BETWEEN 0 AND 100 THEN hmd END), 2) AS hmd_mean,
         round(avg(tmp), 2) AS tmp_mean
  FROM d0
),
clean_daily AS (
  SELECT file_name, load_time, row_num,
         COALESCE(dateid_raw, 'unknown') AS dateid_raw,
         COALESCE({wdate('dateid_raw')}, DATE '1900-01-01') AS reading_dt,
         COALESCE(stncode, 'unknown') AS stncode,
         COALESCE(pd, 0) AS pd, COALESCE(bc, 0) AS bc,
         COALESCE(units_sold, 0) AS units_sold,
         COALESCE(rv, 0) AS rv, COALESCE(rev, 0) AS rev,
         CAST(COALESCE(tmp, tmp_mean) AS DECIMAL(18,4)) AS tmp,
         CAST(CASE WHEN hmd IS NULL OR hmd NOT BETWEEN 0 AND 100 THEN hmd_mean ELSE hmd END
              AS DECIMAL(18,4)) AS hmd,
         COALESCE(vscr, 0) AS vscr,
         COALESCE(typ, 'unknown') AS typ, COALESCE(notes, 'unknown') AS notes
  FROM d0, d_means
)"""

CLEAN_SALES_CTES = _current("sales_feed") + f""",
s0 AS (
  SELECT file_name, load_time, row_num,
         NULLIF(sale_num, '') AS sale_num,
         {nobom('datestamp_raw')} AS datestamp_raw,
         NULLIF(edid, '') AS edid, NULLIF(chnl, '') AS chnl,
         abs(tqty) AS tqty, abs(uprice) AS uprice, NULLIF(curr, '') AS curr,
         CASE WHEN abs(dscnt) > 1 THEN 0 ELSE abs(dscnt) END AS dscnt,
         abs(pd) AS pd, abs(bc) AS bc, vscr,
         NULLIF(trim(typ), '') AS typ
  FROM cur_sales_feed
),
s_means AS (SELECT round(avg(uprice), 2) AS uprice_mean FROM s0),
clean_sales AS (
  SELECT file_name, load_time, row_num,
         COALESCE(sale_num, 'UNKNOWN') AS sale_num,
         COALESCE(datestamp_raw, 'unknown') AS datestamp_raw,
         COALESCE({wdate('datestamp_raw')}, DATE '1900-01-01') AS sale_dt,
         COALESCE(edid, 'unknown') AS edid, COALESCE(chnl, 'unknown') AS chnl,
         COALESCE(tqty, 0) AS tqty,
         CAST(COALESCE(uprice, uprice_mean) AS DECIMAL(18,4)) AS uprice,
         COALESCE(curr, 'unknown') AS curr,
         CAST(COALESCE(dscnt, 0) AS DECIMAL(18,4)) AS dscnt,
         COALESCE(pd, 0) AS pd, COALESCE(bc, 0) AS bc, COALESCE(vscr, 0) AS vscr,
         COALESCE(typ, 'unknown') AS typ
  FROM s0, s_means
)"""

_META_NAMED = [
    "station_id", "station_name", "station_region", "station_mgr", "address_raw",
    "vendor_id", "vendor_name", "vendor_score",
    "vendor_services_0_type", "vendor_services_0_qual",
    "vendor_services_1_type", "vendor_services_1_qual",
    "publication_ed", "publication_title", "publication_cat", "publication_lang",
    "publication_author",
    "author_id", "author_first_name", "author_last_name", "author_country",
    "author_primary_genre", "field23", "field24",
]


def _realigned_select() -> str:
    cols = []
    spilled = "starts_with(address_raw, '\"')"
    joined = ("concat_ws(', ', regexp_replace(address_raw, '^\"', ''), vendor_id, "
              "regexp_replace(vendor_name, '\"$', ''))")
    cols.append(f"NULLIF(station_id, '') AS station_id")
    for c in _META_NAMED[1:4]:
        cols.append(f"NULLIF({c}, '') AS {c}")
    cols.append(f"NULLIF(CASE WHEN {spilled} THEN {joined} ELSE address_raw END, '') AS address_raw")
    for i in range(5, 22):
        c, moved = _META_NAMED[i], _META_NAMED[i + 2]
        cols.append(f"NULLIF(CASE WHEN {spilled} THEN {moved} ELSE {c} END, '') AS {c}")
    return ",\n         ".join(cols)


REALIGNED_META_CTES = _current("meta_feed") + f""",
realigned_meta AS (
  SELECT file_name, load_time, row_num,
         {_realigned_select()}
  FROM cur_meta_feed
)"""

# Every metadata line of every load, realigned (not only current lines).
ALL_REALIGNED_META_CTES = f"""
all_realigned_meta AS (
  SELECT file_name, load_time, row_num,
         {_realigned_select()}
  FROM meta_feed
)"""

CLEAN_META_CTES = REALIGNED_META_CTES + f""",
clean_meta AS (
  SELECT file_name, load_time, row_num,
         COALESCE({nobom('station_id')}, 'UNKNOWN') AS station_id,
         COALESCE(NULLIF(trim(station_name), ''), 'UNKNOWN') AS station_name,
         station_region, station_mgr, address_raw, vendor_id, vendor_name, vendor_score,
         publication_ed, publication_title, publication_cat, publication_lang,
         author_id, author_first_name, author_last_name, author_country, author_primary_genre
  FROM realigned_meta
)"""

CLEAN_DAILY_SQL = f"WITH {CLEAN_DAILY_CTES}\nSELECT * FROM clean_daily"
CLEAN_SALES_SQL = f"WITH {CLEAN_SALES_CTES}\nSELECT * FROM clean_sales"
REALIGN_META_FEED_SQL = f"WITH {REALIGNED_META_CTES}\nSELECT * FROM realigned_meta"
CLEAN_META_SQL = f"WITH {CLEAN_META_CTES}\nSELECT * FROM clean_meta"

STAGING_ROW_COUNTS_SQL = "WITH " + ",".join(
    _current(f) for f in ["daily_feed", "sales_feed", "meta_feed"]) + """
SELECT 'stg_daily' AS name, count(*) AS cnt FROM cur_daily_feed
UNION ALL SELECT 'stg_sales', count(*) FROM cur_sales_feed
UNION ALL SELECT 'stg_meta', count(*) FROM cur_meta_feed"""
