"""Reference SQL (DuckDB dialect) for the full warehouse load and what it produces.

``WAREHOUSE_CTES`` states the load as common table expressions over the input views: cleaned
feeds, the six dimensions with seeded members, the vendor of each line, conformed rows, the
roll-up and the fact with its load stamp. Statements for single jobs select from them.
"""

from pressroom.plans.cleansing_sql import (
    CLEAN_DAILY_CTES,
    CLEAN_META_CTES,
    CLEAN_SALES_CTES,
)

WAREHOUSE_CTES = CLEAN_DAILY_CTES + "," + CLEAN_SALES_CTES + "," + CLEAN_META_CTES + """,
dim_time AS (
  SELECT CAST(year(dt) * 10000 + month(dt) * 100 + day(dt) AS BIGINT) AS time_id, dt,
         CAST(day(dt) AS INTEGER) AS day_no, CAST(month(dt) AS INTEGER) AS month_no,
         CAST(year(dt) AS INTEGER) AS year_no, CAST(quarter(dt) AS INTEGER) AS quarter_no,
         CASE WHEN dayofweek(dt) IN (0, 6) THEN 'Y' ELSE 'N' END AS is_weekend
  FROM (SELECT reading_dt AS dt FROM clean_daily UNION SELECT sale_dt FROM clean_sales)
),
dc_first AS (
  SELECT station_id AS dc_id, station_name AS name, station_region AS region, station_mgr AS mgr
  FROM (SELECT *, row_number() OVER (PARTITION BY station_id
                                     ORDER BY load_time, file_name, row_num) AS rn
        FROM clean_meta) WHERE rn = 1
),
dim_dc AS (
  SELECT * FROM dc_first
  UNION ALL
  SELECT 'unknown', 'Unknown DC', 'Unknown', 'Unknown'
  WHERE NOT EXISTS (SELECT 1 FROM dc_first WHERE dc_id = 'unknown')
),
dim_author AS (
  SELECT author_id, author_first_name AS first_name, author_last_name AS last_name,
         author_country AS country, author_primary_genre AS primary_genre
  FROM (SELECT *, row_number() OVER (PARTITION BY author_id
                                     ORDER BY load_time, file_name, row_num) AS rn
        FROM realigned_meta WHERE author_id IS NOT NULL) WHERE rn = 1
),
vendor_first AS (
  SELECT vendor_id, vendor_name,
         CAST(COALESCE(CASE WHEN regexp_full_match(trim(vendor_score), '-?[0-9]+(\\.[0-9]+)?')
                            THEN TRY_CAST(trim(vendor_score) AS DECIMAL(18,4)) END, 5)
              AS DECIMAL(18,4)) AS vendor_score
  FROM (SELECT *, row_number() OVER (PARTITION BY vendor_id
                                     ORDER BY load_time, file_name, row_num) AS rn
        FROM realigned_meta WHERE vendor_id IS NOT NULL) WHERE rn = 1
),
dim_vendor AS (
  SELECT * FROM vendor_first
  UNION ALL
  SELECT 'unknown', 'Unknown Vendor', CAST(5 AS DECIMAL(18,4))
  WHERE NOT EXISTS (SELECT 1 FROM vendor_first WHERE vendor_id = 'unknown')
),
vendor_lookup AS (
  SELECT vendor_score, min(vendor_id) AS vendor_id FROM dim_vendor
  WHERE vendor_id <> 'unknown' GROUP BY vendor_score
),
dictionary_names AS (
  SELECT trim(split_part(field1, '=', 1)) AS channel_code,
         arg_max(trim(substr(field1, strpos(field1, '=') + 1)), entry_id) AS dictionary_name
  FROM data_dictionary WHERE strpos(field1, '=') > 0 GROUP BY 1
),
channel_codes AS (
  SELECT DISTINCT chnl AS channel_code, chnl AS channel_name FROM clean_sales
  UNION ALL
  SELECT 'unknown', 'Unknown'
  WHERE NOT EXISTS (SELECT 1 FROM clean_sales WHERE chnl = 'unknown')
),
dim_channel AS (
  SELECT c.channel_code, COALESCE(n.dictionary_name, c.channel_name) AS channel_name
  FROM channel_codes c LEFT JOIN dictionary_names n USING (channel_code)
),
edition_meta AS (
  SELECT publication_ed AS edid, publication_title AS title, publication_cat AS category,
         publication_lang AS language, author_id
  FROM (SELECT *, row_number() OVER (PARTITION BY publication_ed
                                     ORDER BY load_time, file_name, row_num) AS rn
        FROM realigned_meta WHERE publication_ed IS NOT NULL) WHERE rn = 1
),
dim_product AS (
  SELECT e.edid, CAST(NULL AS VARCHAR) AS typ, m.title, m.category, m.language, m.author_id
  FROM (SELECT DISTINCT edid FROM clean_sales) e LEFT JOIN edition_meta m USING (edid)
  UNION ALL
  SELECT NULL, typ, NULL, NULL, NULL, NULL FROM (SELECT DISTINCT typ FROM clean_daily)
),
daily_vendor AS (
  SELECT d.*, COALESCE(v.vendor_id, 'unknown') AS vendor_id
  FROM clean_daily d LEFT JOIN vendor_lookup v ON d.vscr = v.vendor_score
),
sales_vendor AS (
  SELECT s.*, COALESCE(v.vendor_id, 'unknown') AS vendor_id
  FROM clean_sales s LEFT JOIN vendor_lookup v ON s.vscr = v.vendor_score
),
conform_daily AS (
  SELECT file_name, row_num, reading_dt AS dt, stncode AS dc_id, CAST(NULL AS VARCHAR) AS edid,
         typ, 'unknown' AS channel_code, vendor_id, pd AS printrun, bc AS binding_cost,
         units_sold, CAST(NULL AS DECIMAL(18,4)) AS unit_price,
         CAST(NULL AS DECIMAL(18,4)) AS discount, rev AS revenue, rv AS returns_count,
         tmp AS temperature, hmd AS humidity, vscr AS vendor_score,
         CASE WHEN rev <> 0 THEN CAST(rev - bc AS DOUBLE) / CAST(rev AS DOUBLE) * 100 END
           AS gross_margin_pct
  FROM daily_vendor WHERE stncode IN (SELECT dc_id FROM dim_dc)
),
rejected_daily AS (
  SELECT * FROM daily_vendor WHERE stncode NOT IN (SELECT dc_id FROM dim_dc)
),
conform_sales AS (
  SELECT file_name, row_num, sale_dt AS dt, 'unknown' AS dc_id, edid,
         CAST(NULL AS VARCHAR) AS typ, chnl AS channel_code, vendor_id, pd AS printrun,
         bc AS binding_cost, CAST(tqty AS DECIMAL(18,4)) AS units_sold, uprice AS unit_price,
         dscnt AS discount, CAST(tqty * uprice AS DECIMAL(18,4)) AS revenue,
         CAST(NULL AS BIGINT) AS returns_count, CAST(NULL AS DECIMAL(18,4)) AS temperature,
         CAST(NULL AS DECIMAL(18,4)) AS humidity, vscr AS vendor_score,
         CASE WHEN tqty * uprice <> 0
              THEN CAST(tqty * uprice - bc AS DOUBLE) / CAST(tqty * uprice AS DOUBLE) * 100
         END AS gross_margin_pct
  FROM sales_vendor
),
fact_rollup AS (
  SELECT dt, dc_id, edid, typ, channel_code, vendor_id,
         CAST(sum(printrun) AS BIGINT) AS printrun,
         CAST(sum(binding_cost) AS DECIMAL(28,4)) AS binding_cost,
         CAST(sum(units_sold) AS DECIMAL(28,4)) AS units_sold,
         avg(unit_price) AS unit_price, avg(discount) AS discount,
         CAST(sum(revenue) AS DECIMAL(28,4)) AS revenue,
         CAST(sum(returns_count) AS BIGINT) AS returns_count,
         avg(temperature) AS temperature, avg(humidity) AS humidity,
         avg(vendor_score) AS vendor_score, avg(gross_margin_pct) AS gross_margin_pct
  FROM (SELECT * FROM conform_daily UNION ALL SELECT * FROM conform_sales)
  WHERE (edid IS NOT NULL OR typ IS NOT NULL) AND channel_code IS NOT NULL
    AND dc_id IS NOT NULL
  GROUP BY ALL
),
fact AS (
  SELECT *, (SELECT max(load_time) FROM (SELECT load_time FROM daily_feed
                                         UNION ALL SELECT load_time FROM sales_feed
                                         UNION ALL SELECT load_time FROM meta_feed)) AS load_ts
  FROM fact_rollup
),
fact_dims AS (
  SELECT f.*, t.year_no, t.quarter_no, t.month_no, d.name AS dc_name, d.region,
         p.title, p.category, p.language, p.author_id, c.channel_name, v.vendor_name,
         a.first_name, a.last_name
  FROM fact f
  JOIN dim_time t ON f.dt = t.dt
  JOIN dim_dc d ON f.dc_id = d.dc_id
  JOIN dim_product p ON f.edid IS NOT DISTINCT FROM p.edid AND f.typ IS NOT DISTINCT FROM p.typ
  JOIN dim_channel c ON f.channel_code = c.channel_code
  LEFT JOIN dim_vendor v ON f.vendor_id = v.vendor_id
  LEFT JOIN dim_author a ON p.author_id = a.author_id
)"""


def _with(select: str) -> str:
    return f"WITH {WAREHOUSE_CTES}\n{select}"


LOAD_DIM_DC_SQL = _with("SELECT dc_id, name, region, mgr FROM dim_dc")
LOAD_DIM_AUTHOR_SQL = _with("SELECT * FROM dim_author")
LOAD_DIM_VENDOR_SQL = _with("SELECT * FROM dim_vendor")
CHANNEL_NAMES_SQL = _with("SELECT channel_code, channel_name FROM dim_channel")
VENDOR_BY_SCORE_SQL = _with("""
SELECT 'daily' AS feed, file_name, row_num, vscr, vendor_id FROM daily_vendor
UNION ALL SELECT 'sales', file_name, row_num, vscr, vendor_id FROM sales_vendor""")
UNMATCHED_SCORES_SQL = _with("""
SELECT vscr, CAST(sum(d) AS BIGINT) AS daily_lines, CAST(sum(s) AS BIGINT) AS sales_lines
FROM (SELECT vscr, 1 AS d, 0 AS s FROM clean_daily UNION ALL SELECT vscr, 0, 1 FROM clean_sales)
WHERE vscr NOT IN (SELECT vendor_score FROM vendor_lookup)
GROUP BY vscr""")
VENDOR_SCORECARD_LINES_SQL = _with("""
SELECT v.vendor_id, v.vendor_name, v.vendor_score,
       CAST(COALESCE(sum(l.d), 0) AS BIGINT) AS daily_lines,
       CAST(COALESCE(sum(l.s), 0) AS BIGINT) AS sales_lines
FROM dim_vendor v LEFT JOIN (
  SELECT vendor_id, 1 AS d, 0 AS s FROM daily_vendor
  UNION ALL SELECT vendor_id, 0, 1 FROM sales_vendor) l ON l.vendor_id = v.vendor_id
GROUP BY v.vendor_id, v.vendor_name, v.vendor_score""")
CONFORM_DAILY_SQL = _with("SELECT * FROM conform_daily")
CONFORM_SALES_SQL = _with("SELECT * FROM conform_sales")
FACT_ROLLUP_SQL = _with("SELECT * FROM fact_rollup")
BUILD_WAREHOUSE_SQL = _with("SELECT * FROM fact")
RESUME_INTERRUPTED_LOAD_SQL = BUILD_WAREHOUSE_SQL
STAR_JOIN_SQL = _with("""
SELECT dt, dc_id, edid, typ, channel_code, vendor_id, printrun, binding_cost, units_sold,
       unit_price, discount, revenue, returns_count, temperature, humidity, vendor_score,
       gross_margin_pct, year_no, quarter_no, month_no, dc_name, region, title, category,
       language, author_id, channel_name, vendor_name, first_name, last_name
FROM fact_dims""")
WAREHOUSE_ROW_COUNTS_SQL = _with("""
SELECT 'dim_time' AS table_name, count(*) AS row_count FROM dim_time
UNION ALL SELECT 'dim_dc', count(*) FROM dim_dc
UNION ALL SELECT 'dim_author', count(*) FROM dim_author
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_vendor', count(*) FROM dim_vendor
UNION ALL SELECT 'dim_channel', count(*) FROM dim_channel
UNION ALL SELECT 'fact_production_sales', count(*) FROM fact""")
UNKNOWN_DC_CODES_SQL = _with("""
SELECT stncode, count(*) AS lines, min(reading_dt) AS first_date, max(reading_dt) AS last_date
FROM clean_daily WHERE stncode NOT IN (SELECT dc_id FROM dim_dc) GROUP BY stncode""")
RANGE_CHECK_AUDIT_SQL = _with("""
SELECT 'discount' AS "check", count(*) FILTER (WHERE discount NOT BETWEEN 0 AND 1) AS violations FROM fact
UNION ALL SELECT 'humidity', count(*) FILTER (WHERE humidity NOT BETWEEN 0 AND 100) FROM fact
UNION ALL SELECT 'gross_margin_pct', count(*) FILTER (WHERE gross_margin_pct NOT BETWEEN -100 AND 100) FROM fact""")
FACT_FEED_RECONCILIATION_SQL = _with("""
SELECT measure, feed_total, rejected_total, fact_total,
       CAST(feed_total - rejected_total - fact_total AS DECIMAL(38,4)) AS difference
FROM (
  SELECT m.measure,
         CAST(CASE m.measure WHEN 'printrun' THEN fd.pd WHEN 'binding_cost' THEN fd.bc
              WHEN 'units_sold' THEN fd.units WHEN 'revenue' THEN fd.rev ELSE fd.rv END
              AS DECIMAL(38,4)) AS feed_total,
         CAST(CASE m.measure WHEN 'printrun' THEN rj.pd WHEN 'binding_cost' THEN rj.bc
              WHEN 'units_sold' THEN rj.units WHEN 'revenue' THEN rj.rev ELSE rj.rv END
              AS DECIMAL(38,4)) AS rejected_total,
         CAST(CASE m.measure WHEN 'printrun' THEN ft.pd WHEN 'binding_cost' THEN ft.bc
              WHEN 'units_sold' THEN ft.units WHEN 'revenue' THEN ft.rev ELSE ft.rv END
              AS DECIMAL(38,4)) AS fact_total
  FROM (VALUES ('printrun'), ('binding_cost'), ('units_sold'), ('revenue'), ('returns_count'))
       m(measure),
       (SELECT COALESCE(sum(pd), 0) AS pd, COALESCE(sum(bc), 0) AS bc,
               COALESCE(sum(units), 0) AS units, COALESCE(sum(rev), 0) AS rev,
               COALESCE(sum(rv), 0) AS rv
        FROM (SELECT pd, bc, units_sold AS units, rev, rv FROM clean_daily
              UNION ALL SELECT pd, bc, tqty, tqty * uprice, NULL FROM clean_sales)) fd,
       (SELECT COALESCE(sum(pd), 0) AS pd, COALESCE(sum(bc), 0) AS bc,
               COALESCE(sum(units_sold), 0) AS units, COALESCE(sum(rev), 0) AS rev,
               COALESCE(sum(rv), 0) AS rv FROM rejected_daily) rj,
       (SELECT COALESCE(sum(printrun), 0) AS pd, COALESCE(sum(binding_cost), 0) AS bc,
               COALESCE(sum(units_sold), 0) AS units, COALESCE(sum(revenue), 0) AS rev,
               COALESCE(sum(returns_count), 0) AS rv FROM fact) ft
)""")
NULL_KEY_AUDIT_SQL = _with("""
SELECT count(*) FILTER (WHERE dt IS NULL) AS null_time_id,
       count(*) FILTER (WHERE dc_id IS NULL) AS null_dc_id,
       count(*) FILTER (WHERE edid IS NULL AND typ IS NULL) AS null_product_id,
       count(*) FILTER (WHERE channel_code IS NULL) AS null_channel_id
FROM fact""")
ORPHAN_KEY_AUDIT_SQL = _with("""
SELECT count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_time t WHERE t.dt = f.dt)) AS bad_time_fk,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_dc d WHERE d.dc_id = f.dc_id)) AS bad_dc_fk,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_product p
                                           WHERE p.edid IS NOT DISTINCT FROM f.edid
                                             AND p.typ IS NOT DISTINCT FROM f.typ)) AS bad_product_fk,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_channel c
                                           WHERE c.channel_code = f.channel_code)) AS bad_channel_fk,
       count(*) FILTER (WHERE f.vendor_id IS NOT NULL AND NOT EXISTS (
                          SELECT 1 FROM dim_vendor v WHERE v.vendor_id = f.vendor_id)) AS bad_vendor_fk
FROM fact f""")
LOAD_DIM_TIME_SQL = _with("SELECT * FROM dim_time")
