"""Reference SQL (DuckDB dialect) stating what the question queries return."""

from ledgerline.plans.panel_sql import ENRICHED_PANEL_SQL

YEAR_RX = r"\b(200[5-9]|201\d|202[0-4])\b"

ROUTED_SQL = rf"""
WITH q AS (SELECT question_id, trim(coalesce(text, '')) AS t, lower(trim(coalesce(text, ''))) AS l FROM questions),
s AS (
  SELECT q.*,
    (SELECT keyword FROM region_catalog WHERE keyword IS NOT NULL AND contains(q.l, keyword)
      ORDER BY region_id LIMIT 1) AS kw,
    (SELECT faq_id FROM faq_entries WHERE contains(q.l, phrase) ORDER BY faq_id LIMIT 1) AS fid,
    regexp_extract(q.t, '{YEAR_RX}', 1) AS y,
    regexp_extract(q.t, '[0-9]+', 0) AS digits
  FROM q),
r AS (
  SELECT *, CASE
    WHEN regexp_matches(l, '^(hi|hello|hey|good\s+(morning|afternoon|evening))') THEN 'greeting'
    WHEN regexp_matches(l, '^(help|what can you|capabilities)') THEN 'help'
    WHEN fid IS NOT NULL THEN 'faq'
    WHEN regexp_matches(t, '(?i)top\s+region|best\s+region|highest\s+region|#1\s+region') THEN 'top_region'
    WHEN regexp_matches(t, '(?i)national|total collection|net collection|overall|how much.*country') THEN 'national'
    WHEN kw IS NOT NULL AND regexp_matches(t, '(?i)how much|collection|revenue|collected') THEN 'region_value'
    WHEN regexp_matches(t, '(?i)top\s+\d*\s*(province|city|cities|provinces)') THEN 'top_provinces'
    WHEN regexp_matches(t, '(?i)yoy|growth|grew|decline|increase|dropped') THEN 'yoy'
    WHEN regexp_matches(t, '(?i)compare|vs|versus') THEN 'compare'
    WHEN regexp_matches(t, '(?i)fastest|best growth|most improved') THEN 'fastest'
    WHEN regexp_matches(t, '(?i)lowest|worst|bottom|least') AND regexp_matches(t, '(?i)region|collection') THEN 'lowest'
    ELSE 'fallback' END AS intent
  FROM s)
SELECT question_id, intent, CAST(CASE WHEN y = '' THEN 2024 ELSE CAST(y AS INTEGER) END AS INTEGER) AS year,
  kw AS region_keyword, CASE WHEN intent = 'faq' THEN fid END AS faq_id,
  CAST(CASE WHEN intent <> 'top_provinces' THEN NULL WHEN digits = '' THEN 5
       WHEN length(ltrim(digits, '0')) > 2 THEN 10
       ELSE least(coalesce(TRY_CAST(ltrim(digits, '0') AS INTEGER), 0), 10) END AS INTEGER) AS top_n,
  t
FROM r
"""

ROUTE_QUESTIONS_SQL = f"SELECT question_id, intent, year, region_keyword, faq_id, top_n FROM ({ROUTED_SQL})"

INTENT_COUNTS_SQL = f"""
WITH r AS ({ROUTED_SQL})
SELECT intent, count(*) AS questions, round(count(*) * 100.0 / (SELECT count(*) FROM r), 2) AS share_pct
FROM r GROUP BY intent
"""

_HEAD = f"WITH r AS ({ROUTED_SQL}), e AS ({ENRICHED_PANEL_SQL})"
NET = "'Total Collection - Net of Tax Refund'"

ANSWER_TOP_REGION_SQL = f"""{_HEAD},
t AS (SELECT year, particulars, amount_millions FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY amount_millions DESC NULLS LAST, particulars) AS rn
  FROM e WHERE row_type = 'region' AND particulars <> 'Large Taxpayers Service') WHERE rn = 1)
SELECT r.question_id, r.year, t.particulars AS region, t.amount_millions AS amount
FROM r LEFT JOIN t ON r.year = t.year WHERE r.intent = 'top_region'
"""

ANSWER_NATIONAL_SQL = f"""{_HEAD}
SELECT r.question_id, r.year, e.amount_millions AS amount
FROM r LEFT JOIN e ON r.year = e.year AND e.particulars = {NET} WHERE r.intent = 'national'
"""

_KW = """k AS (
  SELECT r.question_id, r.year, r.region_keyword, e.particulars, e.amount_millions, e.yoy_pct,
    row_number() OVER (PARTITION BY r.question_id ORDER BY e.particulars) AS rn
  FROM r LEFT JOIN e ON e.row_type = 'region' AND e.year = r.year AND contains(lower(e.particulars), r.region_keyword)
  WHERE r.intent = '{intent}' AND r.region_keyword IS NOT NULL)"""

ANSWER_REGION_VALUE_SQL = f"""{_HEAD}, {_KW.format(intent='region_value')}
SELECT question_id, year, region_keyword, particulars, amount_millions AS amount, yoy_pct FROM k WHERE rn = 1
"""

ANSWER_TOP_PROVINCES_SQL = f"""{_HEAD},
p AS (SELECT year, particulars, region, amount_millions,
        row_number() OVER (PARTITION BY year ORDER BY amount_millions DESC NULLS LAST, particulars) AS position
      FROM e WHERE row_type = 'province_city')
SELECT r.question_id, CAST(p.position AS INTEGER), p.particulars, p.region, p.amount_millions AS amount
FROM r JOIN p ON p.year = r.year AND p.position <= r.top_n WHERE r.intent = 'top_provinces'
"""

ANSWER_YOY_SQL = f"""{_HEAD}, {_KW.format(intent='yoy')}
SELECT question_id, year, 'region' AS scope, particulars, yoy_pct, amount_millions AS amount FROM k WHERE rn = 1
UNION ALL
SELECT r.question_id, r.year, 'national', e.particulars, e.yoy_pct, e.amount_millions
FROM r LEFT JOIN e ON e.year = r.year AND e.particulars = {NET}
WHERE r.intent = 'yoy' AND r.region_keyword IS NULL
"""

ANSWER_COMPARE_SQL = rf"""{_HEAD},
c AS (SELECT question_id, regexp_extract_all(t, '{YEAR_RX}', 1) AS ys FROM r WHERE intent = 'compare'),
d AS (SELECT question_id, len(ys) AS n, CAST(list_min(ys) AS INTEGER) AS yf, CAST(list_max(ys) AS INTEGER) AS yt FROM c),
j AS (SELECT d.*, a.amount_millions AS af, a.particulars IS NOT NULL AS hf, b.amount_millions AS a_to,
        b.particulars IS NOT NULL AS ht
      FROM d LEFT JOIN e a ON a.year = d.yf AND a.particulars = {NET}
             LEFT JOIN e b ON b.year = d.yt AND b.particulars = {NET})
SELECT question_id,
  CASE WHEN n < 2 THEN 'need_two_years' WHEN yf = yt OR NOT hf OR NOT ht THEN 'no_data' ELSE 'ok' END AS status,
  CASE WHEN n >= 2 THEN yf END AS year_from, CASE WHEN n >= 2 THEN yt END AS year_to,
  CASE WHEN n >= 2 AND yf <> yt AND hf AND ht THEN af END AS amount_from,
  CASE WHEN n >= 2 AND yf <> yt AND hf AND ht THEN a_to END AS amount_to,
  CASE WHEN n >= 2 AND yf <> yt AND hf AND ht THEN a_to - af END AS diff,
  CASE WHEN n >= 2 AND yf <> yt AND hf AND ht AND af <> 0 THEN round((a_to - af) / af * 100, 1) END AS pct_change
FROM j
"""

ANSWER_FASTEST_SQL = f"""{_HEAD},
g AS (SELECT particulars, region, max(amount_millions) FILTER (WHERE year = 2005) AS v05,
        max(amount_millions) FILTER (WHERE year = 2024) AS v24
      FROM e WHERE row_type = 'province_city' GROUP BY particulars, region),
f AS (SELECT *, row_number() OVER (ORDER BY v24 / v05 DESC, particulars) AS position FROM g WHERE v05 > 0 AND v24 > 0)
SELECT r.question_id, CAST(f.position AS INTEGER), f.particulars, f.region,
  round((pow(v24 / v05, 1.0 / 19) - 1) * 100, 1) AS cagr_pct
FROM r CROSS JOIN f WHERE r.intent = 'fastest' AND f.position <= 5
"""

ANSWER_LOWEST_SQL = f"""{_HEAD},
l AS (SELECT year, particulars, amount_millions,
        row_number() OVER (PARTITION BY year ORDER BY amount_millions, particulars) AS position
      FROM e WHERE row_type = 'region' AND particulars <> 'Large Taxpayers Service' AND amount_millions > 0)
SELECT r.question_id, CAST(l.position AS INTEGER), l.particulars, l.amount_millions AS amount
FROM r JOIN l ON l.year = r.year AND l.position <= 3 WHERE r.intent = 'lowest'
"""
