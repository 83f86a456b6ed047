"""Reference SQL (DuckDB dialect) for the readable extracts and the sales trends on them."""

from pressroom.plans.cleansing_sql import CURRENT, mdate, nobom

BROKEN_EBOOK = "eâ€‘Book"

SALES_EXTRACT_CTES = CURRENT.format(feed="sales_feed") + f""",
sx0 AS (SELECT *, {mdate(nobom('datestamp_raw'))} AS date_stamp FROM cur_sales_feed),
sx1 AS (SELECT * FROM sx0 WHERE date_stamp IS NOT NULL),
sales_extract AS (
  SELECT file_name, row_num AS id, sale_num, date_stamp, edid AS edition_id,
         chnl AS channel_code, tqty AS quantity_sold, uprice AS unit_price, curr AS currency,
         CAST(COALESCE(dscnt, (SELECT round_even(COALESCE(sum(dscnt), 0) / count(*), 3) FROM sx1))
              AS DECIMAL(18,4)) AS discount,
         pd AS print_run, bc AS binding_cost, vscr AS vendor_score,
         replace(typ, '{BROKEN_EBOOK}', 'e-Book') AS product_type
  FROM sx1
)"""

SALES_EXTRACT_SQL = f"WITH {SALES_EXTRACT_CTES}\nSELECT * FROM sales_extract"

DAILY_EXTRACT_SQL = "WITH " + CURRENT.format(feed="daily_feed") + f""",
dx0 AS (SELECT *, {mdate(nobom('dateid_raw'))} AS date_id FROM cur_daily_feed)
SELECT file_name, row_num, row_num - 2 AS row_index, date_id, stncode AS station_code,
       abs(pd) AS print_run, abs(bc) AS binding_cost,
       abs(CASE WHEN regexp_full_match(trim(misc1), '-?[0-9]+(\\.[0-9]*)?')
                THEN TRY_CAST(trim(misc1) AS DECIMAL(18,4)) END) AS units_sold,
       abs(rv) AS returns, abs(rev) AS revenue, abs(tmp) AS temperature_c,
       abs(hmd) AS humidity_pct, abs(vscr) AS vendor_score,
       replace(typ, '{BROKEN_EBOOK}', 'e-Book') AS product_type,
       CASE WHEN notes IS NULL OR notes = '' THEN 'Nil' ELSE notes END AS notes
FROM dx0 WHERE date_id IS NOT NULL"""

DAILY_UNITS_SQL = f"WITH {SALES_EXTRACT_CTES}\n" + """
SELECT date_stamp, CAST(sum(quantity_sold) AS BIGINT) AS units FROM sales_extract GROUP BY date_stamp"""

DAILY_REVENUE_SQL = f"WITH {SALES_EXTRACT_CTES}\n" + """
SELECT date_stamp, CAST(sum(quantity_sold * unit_price) AS DECIMAL(38,4)) AS revenue
FROM sales_extract GROUP BY date_stamp"""

UNITS_BY_CHANNEL_PIVOT_SQL = f"WITH {SALES_EXTRACT_CTES}\n" + "SELECT date_stamp, " + ", ".join(
    f"CAST(sum(quantity_sold) FILTER (WHERE channel_code = 'CH{i:03d}') AS BIGINT) AS CH{i:03d}"
    for i in range(1, 11)) + "\nFROM sales_extract GROUP BY date_stamp"

UNITS_BY_TYPE_PIVOT_SQL = f"WITH {SALES_EXTRACT_CTES}\n" + "SELECT date_stamp, " + ", ".join(
    f"CAST(sum(quantity_sold) FILTER (WHERE product_type = '{t}') AS BIGINT) AS \"{t}\""
    for t in ["Hardcover", "Paperback", "e-Book"]) + "\nFROM sales_extract GROUP BY date_stamp"
