"""Reference SQL (DuckDB dialect) stating what the customer queries return.

The cleaning statement takes the run date as the literal placeholder ``{run_date}``;
``cleaned_customers_sql`` fills it in. It calls ``title_case``, which the connection must define.
"""

NUM = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
COLS = "customer_id, full_name, email, region, segment, revenue, order_count, signup_date, status"


MISSING_BY_COLUMN_SQL = f"""
SELECT column_name, missing, total_rows FROM (
  UNPIVOT (SELECT count(*) AS total_rows,
    {', '.join(f"count(*) FILTER (WHERE {c} IS NULL OR trim({c}) = '') AS {c}" for c in COLS.split(', '))}
    FROM customer_rows)
  ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME column_name VALUE missing)
"""

DISTINCT_BY_COLUMN_SQL = f"""
SELECT column_name, distinct_values FROM (
  UNPIVOT (SELECT {', '.join(f"count(DISTINCT {c}) AS {c}" for c in COLS.split(', '))} FROM customer_rows)
  ON COLUMNS(*) INTO NAME column_name VALUE distinct_values)
"""

DUPLICATE_ROWS_SQL = f"""
SELECT {COLS}, count(*) AS copies FROM customer_rows GROUP BY ALL HAVING count(*) >= 2
"""

DUPLICATE_IDS_SQL = f"""
SELECT customer_id, count(*) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT {COLS} FROM customer_rows r2 WHERE r2.customer_id = r.customer_id)) AS versions
FROM customer_rows r GROUP BY customer_id HAVING count(*) >= 2
"""

UNCASTABLE_REVENUE_SQL = f"""
SELECT customer_id, revenue FROM customer_rows
WHERE revenue IS NOT NULL AND trim(revenue) <> '' AND NOT regexp_full_match(trim(revenue), '{NUM}')
"""

VALUE_FREQUENCY_SQL = """
SELECT segment AS value, count(*) AS rows FROM customer_rows GROUP BY segment
"""

ROW_DISTINCTNESS_SQL = f"""
SELECT count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT {COLS} FROM customer_rows)) AS distinct_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT {COLS} FROM customer_rows)) AS surplus_rows
FROM customer_rows
"""

CLEANED_CUSTOMERS_SQL = f"""
WITH r AS (
  SELECT {', '.join(f"CASE WHEN {c} = '' THEN NULL ELSE {c} END AS {c}" for c in COLS.split(', '))} FROM customer_rows),
d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY
      (email IS NOT NULL)::INT + (full_name IS NOT NULL)::INT + (signup_date IS NOT NULL)::INT
        + (order_count IS NOT NULL)::INT + (revenue IS NOT NULL)::INT DESC,
      full_name DESC NULLS LAST, email DESC NULLS LAST, region DESC NULLS LAST, segment DESC NULLS LAST,
      revenue DESC NULLS LAST, order_count DESC NULLS LAST, signup_date DESC NULLS LAST, status DESC NULLS LAST) AS rn
    FROM r) WHERE rn = 1)
SELECT trim(customer_id) AS customer_id,
  coalesce(title_case(trim(full_name)), 'Unknown') AS full_name,
  CASE WHEN trim(email) = '' THEN NULL ELSE lower(trim(email)) END AS email,
  CASE WHEN upper(trim(region)) IN ('CMR', 'HAR', 'RAR') THEN upper(trim(region)) ELSE title_case(trim(region)) END
    AS region,
  upper(trim(segment)) AS segment,
  coalesce(CASE WHEN regexp_full_match(regexp_replace(revenue, '[,\\s]', '', 'g'), '{NUM}')
    THEN TRY_CAST(TRY_CAST(regexp_replace(revenue, '[,\\s]', '', 'g') AS DOUBLE) AS DECIMAL(15,2)) END, 0.00)
    AS revenue,
  coalesce(CASE WHEN regexp_full_match(trim(order_count), '{NUM}')
    THEN TRY_CAST(round(TRY_CAST(trim(order_count) AS DOUBLE)) AS INTEGER) END, 0) AS order_count,
  coalesce(CASE WHEN regexp_full_match(trim(signup_date), '\\d{{4}}-\\d{{2}}-\\d{{2}}')
    THEN TRY_CAST(trim(signup_date) AS DATE) END, DATE '{{run_date}}') AS signup_date,
  lower(trim(status)) AS status
FROM d
"""


def cleaned_customers_sql(run_date: str) -> str:
    return CLEANED_CUSTOMERS_SQL.replace("{run_date}", run_date)


def over_clean(run_date: str, body: str) -> str:
    """A statement over the cleaned customers, visible as ``c``."""
    head = f"WITH c AS ({cleaned_customers_sql(run_date)})"
    text = body.lstrip()
    if text.upper().startswith("WITH "):
        return f"{head}, {text[5:]}"
    return f"{head} {text}"


POST_CLEAN_NULLS_BODY = f"""
SELECT column_name, nulls FROM (
  UNPIVOT (SELECT {', '.join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in COLS.split(', '))},
                  {' + '.join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in COLS.split(', '))} AS "TOTAL" FROM c)
  ON COLUMNS(*) INTO NAME column_name VALUE nulls)
"""

CUSTOMER_PROFILE_BODY = """
SELECT count(*) AS rows, count(DISTINCT customer_id) AS customers, count(DISTINCT region) AS regions,
  count(DISTINCT segment) AS segments, CAST(sum(revenue) AS DECIMAL(25,2)) AS total_revenue,
  CAST(sum(revenue) AS DOUBLE) / count(*) AS avg_revenue, CAST(sum(order_count) AS BIGINT) AS total_orders,
  min(signup_date) AS first_signup, max(signup_date) AS last_signup
FROM c
"""

TOP_CUSTOMERS_BODY = """
SELECT CAST(rank AS INTEGER), customer_id, full_name, revenue,
  format('{:,}', CAST(round(revenue, 0) AS BIGINT)) AS label, rank = 1 AS is_top
FROM (SELECT *, row_number() OVER (ORDER BY revenue DESC, customer_id) AS rank FROM c) WHERE rank <= 10
"""

SEGMENT_MIX_BODY = """
SELECT segment, CAST(sum(revenue) AS DECIMAL(25,2)) AS revenue, count(*) AS customers,
  (SELECT CAST(sum(revenue) AS DECIMAL(25,2)) FROM c) AS grand_total
FROM c GROUP BY segment
"""

REGION_MIX_BODY = """
WITH g AS (SELECT region, CAST(sum(revenue) AS DECIMAL(25,2)) AS revenue, count(*) AS customers FROM c GROUP BY region),
t AS (SELECT CAST(sum(revenue) AS DOUBLE) AS total FROM c)
SELECT region, revenue, customers, CAST(revenue AS DOUBLE) / customers AS avg_revenue,
  CASE WHEN total = 0 THEN NULL ELSE round(CAST(revenue AS DOUBLE) / total * 100, 1) END AS share_pct,
  region || ' (' || printf('%.1f', CASE WHEN total = 0 THEN NULL ELSE round(CAST(revenue AS DOUBLE) / total * 100, 1) END)
    || '%)' AS label
FROM g, t
"""

SEGMENT_FOCUS_BODY = """
SELECT customer_id, full_name, region, revenue, order_count, greatest(10.0, order_count / 2.0) AS weight
FROM c WHERE segment = 'ENTERPRISE'
"""

UPPER_MEDIAN_BODY = """
SELECT 'ENTERPRISE' AS segment, count(*) AS n,
  (SELECT revenue FROM (SELECT revenue, row_number() OVER (ORDER BY revenue) - 1 AS pos FROM c
                         WHERE segment = 'ENTERPRISE')
   WHERE pos = (SELECT count(*) // 2 FROM c WHERE segment = 'ENTERPRISE')) AS upper_median
FROM c WHERE segment = 'ENTERPRISE'
"""

MEDIAN_BODY = """
SELECT segment, count(*) AS n, median(CAST(revenue AS DOUBLE)) AS median FROM c WHERE segment IS NOT NULL GROUP BY segment
"""

CONCENTRATION_BODY = """
WITH o AS (SELECT *, CAST(revenue AS DOUBLE) AS rv,
                  row_number() OVER (ORDER BY revenue DESC, customer_id) AS pos, count(*) OVER () AS n FROM c),
a AS (SELECT sum(rv) AS total_revenue, sum(rv) FILTER (WHERE pos <= 3) AS top3_revenue,
             sum(rv) FILTER (WHERE region = 'CMR') AS flag, sum(rv) FILTER (WHERE segment = 'ENTERPRISE') AS ent,
             sum(rv) FILTER (WHERE segment = 'SME') AS sme, sum(rv) FILTER (WHERE pos > n - 5) AS bottom5,
             count(*) AS customers, count(DISTINCT region) AS regions FROM o)
SELECT total_revenue, top3_revenue,
  CASE WHEN total_revenue <> 0 THEN top3_revenue / total_revenue * 100 END AS top3_share_pct,
  CASE WHEN total_revenue <> 0 THEN flag / total_revenue * 100 END AS flagship_share_pct,
  ent AS enterprise_revenue, sme AS sme_revenue, CASE WHEN sme <> 0 THEN ent / sme END AS enterprise_sme_ratio,
  bottom5 AS bottom5_revenue, CASE WHEN bottom5 <> 0 THEN top3_revenue / bottom5 END AS top3_bottom5_ratio,
  customers, regions
FROM a
"""

ASSERTIONS_BODY = """
WITH k AS (SELECT count(*) AS rows_c,
  count(*) FILTER (WHERE customer_id IS NULL) AS n_id, count(*) FILTER (WHERE full_name IS NULL) AS n_name,
  count(*) FILTER (WHERE region IS NULL) AS n_region, count(*) FILTER (WHERE segment IS NULL) AS n_segment,
  count(*) FILTER (WHERE revenue IS NULL) AS n_revenue, count(*) FILTER (WHERE order_count IS NULL) AS n_orders,
  count(*) FILTER (WHERE signup_date IS NULL) AS n_date, count(*) FILTER (WHERE status IS NULL) AS n_status,
  count(*) FILTER (WHERE revenue < 0) AS neg_rev, count(*) FILTER (WHERE order_count < 0) AS neg_orders,
  count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('active', 'inactive')) AS bad_status,
  count(*) FILTER (WHERE segment IS NOT NULL AND segment NOT IN ('ENTERPRISE', 'SME')) AS bad_segment,
  count(*) FILTER (WHERE signup_date > DATE '{run_date}') AS future,
  count(*) FILTER (WHERE NOT coalesce(regexp_matches(customer_id, '^C\\d+$'), false)) AS bad_ids,
  (SELECT count(*) FROM customer_rows) AS rows_r,
  (SELECT count(*) FROM (SELECT customer_id FROM c GROUP BY customer_id HAVING count(*) > 1)) AS dup_ids
  FROM c)
SELECT * FROM (VALUES
  ('customer_id nulls', (SELECT n_id FROM k), 0, '='), ('full_name nulls', (SELECT n_name FROM k), 0, '='),
  ('region nulls', (SELECT n_region FROM k), 0, '='), ('segment nulls', (SELECT n_segment FROM k), 0, '='),
  ('revenue nulls', (SELECT n_revenue FROM k), 0, '='), ('order_count nulls', (SELECT n_orders FROM k), 0, '='),
  ('signup_date nulls', (SELECT n_date FROM k), 0, '='), ('status nulls', (SELECT n_status FROM k), 0, '='),
  ('rows <= raw', (SELECT rows_c FROM k), (SELECT rows_r FROM k), '<='),
  ('rows > 0', (SELECT rows_c FROM k), 0, '>'), ('rows >= minimum', (SELECT rows_c FROM k), 20, '>='),
  ('duplicate ids', (SELECT dup_ids FROM k), 0, '='), ('negative revenue', (SELECT neg_rev FROM k), 0, '='),
  ('negative order_count', (SELECT neg_orders FROM k), 0, '='), ('bad status', (SELECT bad_status FROM k), 0, '='),
  ('bad segment', (SELECT bad_segment FROM k), 0, '='), ('future signup', (SELECT future FROM k), 0, '='),
  ('malformed ids', (SELECT bad_ids FROM k), 0, '=')
) AS t(check_name, value, expected, op)
"""


def assertions_sql(run_date: str) -> str:
    body = ASSERTIONS_BODY.replace("{run_date}", run_date)
    return over_clean(run_date, f"""SELECT check_name, value, expected, op,
      CASE op WHEN '=' THEN value = expected WHEN '<=' THEN value <= expected WHEN '>' THEN value > expected
              WHEN '>=' THEN value >= expected END AS ok FROM ({body})""")
