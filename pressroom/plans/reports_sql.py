"""Reference SQL (DuckDB dialect) for the reports, over the warehouse stated in
``warehouse_sql``. Rounded percentages use integer arithmetic so that halves round up
exactly as the decimal arithmetic of the reports does."""

from pressroom.plans.warehouse_sql import WAREHOUSE_CTES


def _with(select: str) -> str:
    return f"WITH {WAREHOUSE_CTES}\n{select}"


TOP_EDITIONS_BY_MARGIN_SQL = _with("""
SELECT region, edid, title, avg_gm FROM (
  SELECT *, row_number() OVER (PARTITION BY region ORDER BY avg_gm DESC, edid) AS rn
  FROM (SELECT region, edid, title, avg(gross_margin_pct) AS avg_gm FROM fact_dims
        WHERE year_no = 2024 AND quarter_no = 1 AND gross_margin_pct IS NOT NULL
          AND edid IS NOT NULL
        GROUP BY region, edid, title))
WHERE rn <= 5""")

_VENDOR_MONTHS = """
vendor_months AS (
  SELECT f.vendor_id, v.vendor_name, make_date(t.year_no, t.month_no, 1) AS ym,
         t.year_no * 12 + t.month_no AS month_index,
         CAST(sum(f.binding_cost) AS DECIMAL(38,4)) AS binding_cost_month
  FROM fact f JOIN dim_time t ON f.dt = t.dt LEFT JOIN dim_vendor v ON f.vendor_id = v.vendor_id
  GROUP BY f.vendor_id, v.vendor_name, t.year_no, t.month_no
)"""

VENDOR_COST_TREND_SQL = f"WITH {WAREHOUSE_CTES},{_VENDOR_MONTHS}" + """
SELECT vendor_id, vendor_name, ym, binding_cost_month,
       avg(CAST(binding_cost_month AS DOUBLE)) OVER (
         PARTITION BY vendor_id, vendor_name ORDER BY ym
         ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS binding_cost_rolling_12m
FROM vendor_months"""

VENDOR_COST_TREND_CALENDAR_SQL = f"WITH {WAREHOUSE_CTES},{_VENDOR_MONTHS}" + """
SELECT vendor_id, vendor_name, ym, binding_cost_month,
       avg(CAST(binding_cost_month AS DOUBLE)) OVER (
         PARTITION BY vendor_id, vendor_name ORDER BY month_index
         RANGE BETWEEN 11 PRECEDING AND CURRENT ROW) AS binding_cost_rolling_12m
FROM vendor_months"""

CHANNEL_MIX_SQL = _with("""
SELECT edid, channel_code, units_by_channel, total_units,
       CASE WHEN total_units <> 0 THEN
         CAST((2 * CAST(units_by_channel * 10000 AS HUGEINT) * 10000 + CAST(total_units * 10000 AS HUGEINT))
              // (2 * CAST(total_units * 10000 AS HUGEINT)) AS DOUBLE) / 100 END
         AS pct_of_total_units
FROM (SELECT edid, channel_code, units_by_channel,
             CAST(sum(units_by_channel) OVER (PARTITION BY edid) AS DECIMAL(38,4)) AS total_units
      FROM (SELECT edid, channel_code, CAST(sum(units_sold) AS DECIMAL(38,4)) AS units_by_channel
            FROM fact_dims WHERE edid IS NOT NULL GROUP BY edid, channel_code))""")

AUTHOR_PERFORMANCE_SQL = _with("""
SELECT author_id, first_name, last_name,
       CAST(sum(revenue) AS DECIMAL(38,4)) AS total_revenue,
       round(avg(discount), 4) AS avg_discount
FROM fact_dims GROUP BY author_id, first_name, last_name
HAVING sum(revenue) > 50000""")

HOT_DCS_SQL = _with("""
SELECT dc_id, dc_name, region, units_sold, returns_count,
       round(CAST(returns_count AS DOUBLE) / CAST(units_sold AS DOUBLE) * 100, 2) AS returns_pct,
       round(avg_margin_pct, 2) AS avg_margin_pct
FROM (SELECT f.dc_id, d.name AS dc_name, d.region,
             CAST(sum(f.units_sold) AS DECIMAL(38,4)) AS units_sold,
             CAST(sum(f.returns_count) AS BIGINT) AS returns_count,
             avg(f.gross_margin_pct) AS avg_margin_pct
      FROM fact f JOIN dim_dc d ON f.dc_id = d.dc_id GROUP BY f.dc_id, d.name, d.region)
WHERE units_sold <> 0
  AND CAST(returns_count AS DOUBLE) / CAST(units_sold AS DOUBLE) * 100 > 5
  AND avg_margin_pct < 15""")

WEIGHTED_MARGIN_SQL = _with("""
SELECT f.dc_id, t.year_no, t.month_no,
       CAST(sum(f.revenue - f.binding_cost) AS DECIMAL(38,4)) AS margin_amt,
       sum(CASE WHEN f.gross_margin_pct IS NOT NULL AND f.revenue IS NOT NULL
                THEN f.gross_margin_pct * CAST(f.revenue AS DOUBLE) END)
         / NULLIF(sum(CASE WHEN f.gross_margin_pct IS NOT NULL AND f.revenue IS NOT NULL
                           THEN CAST(f.revenue AS DOUBLE) END), 0) AS weighted_margin_pct
FROM fact f JOIN dim_time t ON f.dt = t.dt
GROUP BY f.dc_id, t.year_no, t.month_no""")

WEIGHTED_DISCOUNT_SQL = _with("""
SELECT author_id, CAST(sum(revenue) AS DECIMAL(38,4)) AS total_revenue,
       sum(CASE WHEN discount IS NOT NULL AND revenue IS NOT NULL
                THEN discount * CAST(revenue AS DOUBLE) END)
         / NULLIF(sum(CASE WHEN discount IS NOT NULL AND revenue IS NOT NULL
                           THEN CAST(revenue AS DOUBLE) END), 0) AS weighted_discount
FROM fact_dims GROUP BY author_id""")

PRODUCTION_SUMMARY_SQL = _with("""
SELECT year_no, month_no, dc_id, edid, typ, CAST(sum(printrun) AS BIGINT) AS printrun,
       CAST(sum(binding_cost) AS DECIMAL(38,4)) AS binding_cost,
       avg(temperature) AS temperature, avg(humidity) AS humidity
FROM fact_dims GROUP BY ALL""")

RETURNS_QUALITY_SQL = _with("""
SELECT year_no, month_no, dc_id, edid, typ, returns_count, units_sold,
       CASE WHEN units_sold <> 0 THEN CAST(returns_count AS DOUBLE) / CAST(units_sold AS DOUBLE) END
         AS return_rate
FROM (SELECT year_no, month_no, dc_id, edid, typ,
             CAST(sum(returns_count) AS BIGINT) AS returns_count,
             CAST(sum(units_sold) AS DECIMAL(38,4)) AS units_sold
      FROM fact_dims GROUP BY ALL)""")

DC_MONTHLY_KPIS_SQL = _with("""
SELECT dc_id, year_no, month_no, count(*) AS facts,
       CAST(sum(units_sold) AS DECIMAL(38,4)) AS units_sold,
       CAST(sum(returns_count) AS BIGINT) AS returns_count,
       CAST(sum(binding_cost) AS DECIMAL(38,4)) AS binding_cost,
       CAST(sum(revenue) AS DECIMAL(38,4)) AS revenue,
       CASE WHEN sum(units_sold) <> 0
            THEN CAST(sum(returns_count) AS DOUBLE) / CAST(sum(units_sold) AS DOUBLE) * 100 END
         AS returns_pct,
       avg(gross_margin_pct) AS avg_margin_pct
FROM fact_dims GROUP BY dc_id, year_no, month_no""")

DC_RETURN_TREND_SQL = _with("""
SELECT dc_id, year_no, month_no, units_sold, returns_count,
       CASE WHEN units_sold <> 0 THEN CAST(returns_count AS DOUBLE) / CAST(units_sold AS DOUBLE) * 100 END
         AS returns_pct,
       CASE WHEN u3 <> 0 THEN CAST(r3 AS DOUBLE) / CAST(u3 AS DOUBLE) * 100 END AS returns_pct_3m
FROM (SELECT *,
             sum(units_sold) OVER w AS u3, sum(returns_count) OVER w AS r3
      FROM (SELECT dc_id, year_no, month_no, CAST(sum(units_sold) AS DECIMAL(38,4)) AS units_sold,
                   CAST(sum(returns_count) AS BIGINT) AS returns_count
            FROM fact_dims GROUP BY dc_id, year_no, month_no)
      WINDOW w AS (PARTITION BY dc_id ORDER BY year_no * 12 + month_no
                   RANGE BETWEEN 2 PRECEDING AND CURRENT ROW))""")

VENDOR_SCORECARD_SQL = _with("""
SELECT f.vendor_id, v.vendor_name, v.vendor_score, count(*) AS facts,
       CAST(sum(f.binding_cost) AS DECIMAL(38,4)) AS binding_cost,
       CAST(sum(f.revenue) AS DECIMAL(38,4)) AS revenue, avg(f.gross_margin_pct) AS avg_margin_pct
FROM fact f LEFT JOIN dim_vendor v ON f.vendor_id = v.vendor_id
GROUP BY f.vendor_id, v.vendor_name, v.vendor_score""")
