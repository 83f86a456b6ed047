"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs over the whole
input tables."""

from pressroom.plans.cleansing_sql import CURRENT, nobom, wdate

STREAM_FEED_INGEST_SQL = """
SELECT feed, file_name, load_time,
       count(*) FILTER (WHERE line_no > CASE feed WHEN 'daily' THEN 2 ELSE 1 END) AS staged_lines
FROM (SELECT *, CASE WHEN starts_with(file_name, 'daily_') THEN 'daily'
                     WHEN starts_with(file_name, 'sales_') THEN 'sales'
                     WHEN starts_with(file_name, 'meta_') THEN 'meta' END AS feed
      FROM landing_lines)
WHERE feed IS NOT NULL
GROUP BY feed, file_name, load_time"""

STREAM_DAILY_SALES_TOTALS_SQL = "WITH " + CURRENT.format(feed="sales_feed") + f""",
dated AS (
  SELECT *, {wdate(nobom('datestamp_raw'))} AS sale_dt,
         CAST(load_time AT TIME ZONE 'UTC' AS DATE) AS load_date
  FROM cur_sales_feed),
flagged AS (
  SELECT *, load_date - sale_dt > 30 AS late FROM dated WHERE sale_dt IS NOT NULL)
SELECT sale_dt, count(*) FILTER (WHERE NOT late) AS lines,
       CAST(sum(abs(tqty)) FILTER (WHERE NOT late) AS BIGINT) AS units,
       CAST(sum(abs(tqty) * abs(uprice)) FILTER (WHERE NOT late) AS DECIMAL(38,4)) AS revenue,
       count(*) FILTER (WHERE late) AS late_lines
FROM flagged GROUP BY sale_dt"""
