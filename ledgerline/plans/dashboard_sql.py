"""Reference SQL (DuckDB dialect) stating what the dashboard queries return for the
opening view (no filters, amount metric, last panel year)."""

from ledgerline.plans.panel_sql import ENRICHED_PANEL_SQL

_E = f"WITH e AS ({ENRICHED_PANEL_SQL})"
NET = "'Total Collection - Net of Tax Refund'"
REG = "row_type = 'region' AND particulars <> 'Large Taxpayers Service'"

REGION_LIST_SQL = f"{_E} SELECT DISTINCT region FROM e WHERE row_type = 'region' AND region IS NOT NULL"

TREND_SQL = f"{_E} SELECT year, sum(amount_millions) AS amount, avg(yoy_pct) AS avg_yoy FROM e WHERE particulars = {NET} GROUP BY year"

REGION_TOTALS_SQL = f"{_E} SELECT region, sum(amount_millions) AS total FROM e WHERE {REG} GROUP BY region"

TOP_PROVINCES_SQL = f"""{_E}
SELECT CAST(position AS INTEGER), particulars, total FROM (
  SELECT particulars, total, row_number() OVER (ORDER BY total DESC NULLS LAST, particulars) AS position
  FROM (SELECT particulars, sum(amount_millions) AS total FROM e WHERE row_type = 'province_city' GROUP BY particulars))
WHERE position <= 15
"""

REGION_YEAR_METRIC_SQL = f"{_E} SELECT particulars AS region, year, sum(amount_millions) AS value FROM e WHERE {REG} GROUP BY ALL"

HEATMAP_PIVOT_SQL = f"""WITH m AS ({REGION_YEAR_METRIC_SQL})
SELECT region, {', '.join(f'max(value) FILTER (WHERE year = {y}) AS y{y}' for y in range(2005, 2025))}
FROM m GROUP BY region
"""

HEATMAP_SCALE_SQL = f"""WITH m AS ({REGION_YEAR_METRIC_SQL}), b AS (SELECT min(value) AS lo, max(value) AS hi FROM m)
SELECT region, year, value, CASE WHEN value IS NULL THEN NULL
  ELSE 0.15 + 0.75 * CASE WHEN hi = lo THEN 0.5 ELSE (value - lo) / (hi - lo) END END AS intensity
FROM m, b
"""

YOY_SERIES_SQL = f"{_E} SELECT particulars AS region, year, yoy_pct FROM e WHERE {REG} AND year > 2005"

YOY_GRID_SQL = f"""WITH s AS ({YOY_SERIES_SQL})
SELECT y.year, r.region, s.yoy_pct FROM (SELECT DISTINCT region FROM s) r CROSS JOIN (SELECT DISTINCT year FROM s) y
LEFT JOIN s ON s.region = r.region AND s.year = y.year
"""

RANKINGS_SQL = f"""{_E}
SELECT CAST(position AS INTEGER), particulars, region, total, avg_yoy,
  CASE WHEN position <= 3 THEN 'top_3' WHEN position <= 10 THEN 'top_10' ELSE 'rest' END AS tier
FROM (SELECT *, row_number() OVER (ORDER BY total DESC NULLS LAST, particulars, region NULLS FIRST) AS position
      FROM (SELECT particulars, region, sum(amount_millions) AS total, avg(yoy_pct) AS avg_yoy
            FROM e WHERE row_type = 'province_city' GROUP BY particulars, region))
WHERE position <= 25
"""

KPI_CARD_SQL = f"""{_E},
k AS (SELECT sum(amount_millions) FILTER (WHERE year = 2024 AND particulars = {NET}) AS net_total,
        sum(amount_millions) FILTER (WHERE year = 2023 AND particulars = {NET}) AS prev_net_total,
        sum(amount_millions) FILTER (WHERE year = 2024 AND particulars = 'Tax Refund') AS tax_refund,
        sum(amount_millions) FILTER (WHERE year = 2024 AND particulars = 'Total Gross Collection') AS gross_total
      FROM e),
t AS (SELECT particulars FROM e WHERE year = 2024 AND {REG}
      ORDER BY amount_millions DESC NULLS LAST, particulars LIMIT 1)
SELECT 2024 AS year, net_total, prev_net_total, tax_refund, gross_total, (SELECT particulars FROM t) AS top_region,
  CASE WHEN net_total IS NULL OR prev_net_total IS NULL OR net_total = 0 OR prev_net_total = 0 THEN NULL
       ELSE (net_total - prev_net_total) / prev_net_total * 100 END AS net_yoy_pct
FROM k
"""

EXTRACT_SQL = f"""{_E} SELECT particulars, region, row_type, year, amount_millions, yoy_pct, share_of_national_pct FROM e"""

MAP_DATA_SQL = f"""{_E},
per AS (SELECT particulars AS region, coalesce(sum(amount_millions), 0) AS value, count(DISTINCT year) AS year_count,
          min(year) AS from_year, max(year) AS to_year FROM e WHERE {REG} GROUP BY particulars),
b AS (SELECT min(value) FILTER (WHERE value > 0) AS lo, max(value) FILTER (WHERE value > 0) AS hi FROM per),
pl AS (SELECT * FROM region_catalog WHERE lat IS NOT NULL AND lon IS NOT NULL),
x AS (SELECT per.*, (per.value - b.lo) / CASE WHEN b.hi - b.lo = 0 THEN 1 ELSE b.hi - b.lo END AS t FROM per, b
      WHERE b.lo IS NOT NULL AND per.value > 0)
SELECT region, value, year_count, from_year, to_year, t,
  coalesce((SELECT lat FROM pl WHERE region_name = trim(x.region) ORDER BY region_id LIMIT 1),
           (SELECT lat FROM pl WHERE contains(lower(region_name), lower(x.region)) OR contains(lower(x.region), lower(region_name))
            ORDER BY region_id LIMIT 1), 12.8797) AS lat,
  coalesce((SELECT lon FROM pl WHERE region_name = trim(x.region) ORDER BY region_id LIMIT 1),
           (SELECT lon FROM pl WHERE contains(lower(region_name), lower(x.region)) OR contains(lower(x.region), lower(region_name))
            ORDER BY region_id LIMIT 1), 121.774) AS lon
FROM x
"""

SHARE_SQL = f"""WITH t AS ({REGION_TOTALS_SQL}), s AS (SELECT sum(total) AS s FROM t)
SELECT region, total, CASE WHEN total IS NULL OR s = 0 THEN NULL ELSE round(total / s * 100, 1) END AS share_pct FROM t, s
"""
