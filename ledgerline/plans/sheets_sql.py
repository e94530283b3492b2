"""Reference SQL (DuckDB dialect) stating what the sheet ingest queries return."""

FIELDS = ", ".join(f"field{i}" for i in range(1, 22))
YEARS = list(range(2005, 2025))
WS = r"[\s\x{00A0}]"
NUM = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
SUMMARY = ("'Total Bureau Operations', 'Total Non-Bureau Operations', 'Others', 'Total Gross Collection', "
           "'Tax Refund', 'Total Collection - Net of Tax Refund'")


def _parse(f: str) -> str:
    return (f"TRY_CAST(NULLIF(regexp_extract(replace({f}, ',', ''), '^{WS}*({NUM})', 1), '') AS DOUBLE)")


GROUPS_SQL = f"SELECT source_file, {FIELDS}, min(row_no) AS row_no, count(*) AS copies FROM sheet_rows GROUP BY ALL"

CLASSIFIED_SQL = f"""
WITH g AS ({GROUPS_SQL}),
h AS (SELECT source_file, min(row_no) AS hdr FROM g WHERE upper(trim(field1)) = 'PARTICULARS' GROUP BY source_file),
b AS (SELECT g.* FROM g JOIN h USING (source_file) WHERE g.row_no > h.hdr),
l AS (SELECT b.*,
        NULLIF(trim(regexp_replace(regexp_replace(field1, '{WS}+[0-9]{{1,2}}/{WS}*$', ''), '{WS}+', ' ', 'g'), ' '), '')
          AS label,
        {', '.join(f"{_parse(f'field{i}')} AS y{y}" for i, y in zip(range(2, 22), YEARS))}
      FROM b)
SELECT l.*,
  CASE WHEN label IS NULL THEN 'blank'
       WHEN regexp_matches(label, '^(\\*|Source|Notes:|\\d{{1,2}}/)') THEN 'footnote'
       WHEN {' AND '.join(f'y{y} IS NULL' for y in YEARS)} THEN 'no_data' END AS drop_reason,
  CASE WHEN label IN ({SUMMARY}) THEN 'summary'
       WHEN label IN (SELECT region_name FROM region_catalog)
         OR regexp_matches(label, '(?i)^(Region\\s+(I|V|X)|Cordillera|National Capital|Bangsamoro|Large Taxpayer)')
         THEN 'region'
       ELSE 'province_city' END AS row_type
FROM l
"""

KEPT_SQL = f"""
WITH c AS ({CLASSIFIED_SQL}),
k AS (SELECT * FROM c WHERE drop_reason IS NULL)
SELECT k.*, CASE WHEN row_type = 'region' THEN label WHEN row_type = 'summary' THEN 'SUMMARY'
  ELSE last_value(CASE WHEN row_type = 'region' THEN label END IGNORE NULLS) OVER (
    PARTITION BY source_file ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS region
FROM k
"""

SHEET_INGEST_SQL = f"""
WITH k AS ({KEPT_SQL})
SELECT source_file, row_no, label AS particulars, region, row_type, 2005 + i AS year,
  [{', '.join(f'y{y}' for y in YEARS)}][i + 1] AS amount_millions
FROM k, range(20) t(i)
"""

SHEET_DUPLICATE_GROUPS_SQL = f"""
WITH g AS ({GROUPS_SQL}) SELECT source_file, row_no AS first_row_no, copies, field1 FROM g WHERE copies >= 2
"""

SHEET_ORPHANS_SQL = f"""
WITH k AS ({KEPT_SQL}) SELECT source_file, row_no, label AS particulars FROM k
WHERE row_type = 'province_city' AND region IS NULL
"""

SHEET_ENTITY_CLASSES_SQL = f"""
WITH p AS ({SHEET_INGEST_SQL})
SELECT row_type, count(DISTINCT particulars) AS entities, count(*) AS records, count(DISTINCT source_file) AS files,
  count(DISTINCT region) AS parents
FROM p GROUP BY row_type
"""

SHEET_UNPARSED_SQL = f"""
WITH k AS ({KEPT_SQL}),
u AS (SELECT source_file, row_no, 2005 + i AS year, [{', '.join(f'field{i}' for i in range(2, 22))}][i + 1] AS cell,
        [{', '.join(f'y{y}' for y in YEARS)}][i + 1] AS parsed
      FROM k, range(20) t(i))
SELECT * FROM u WHERE cell IS NOT NULL AND trim(replace(cell, ',', '')) <> ''
  AND NOT regexp_full_match(trim(replace(cell, ',', '')), '{NUM}')
"""

SHEET_REPORT_SQL = f"""
WITH g AS ({GROUPS_SQL}),
raw AS (SELECT source_file, sum(copies) AS raw_rows, count(*) FILTER (WHERE copies >= 2) AS dup_groups
        FROM g GROUP BY source_file),
h AS (SELECT source_file, true AS has_header FROM g WHERE upper(trim(field1)) = 'PARTICULARS' GROUP BY source_file),
c AS ({CLASSIFIED_SQL}),
d AS (SELECT source_file, count(*) FILTER (WHERE drop_reason = 'blank') AS dropped_blank,
        count(*) FILTER (WHERE drop_reason = 'footnote') AS dropped_footnote,
        count(*) FILTER (WHERE drop_reason = 'no_data') AS dropped_no_data FROM c GROUP BY source_file),
k AS ({KEPT_SQL}),
s AS (SELECT source_file, count(*) AS wide_rows,
        sum({' + '.join(f'(y{y} IS NULL)::INT' for y in YEARS)}) AS null_amounts,
        sum({' + '.join(f'coalesce((y{y} = 0)::INT, 0)' for y in YEARS)}) AS zero_amounts,
        count(DISTINCT label) FILTER (WHERE row_type = 'province_city') AS province_entities,
        count(DISTINCT label) FILTER (WHERE row_type = 'region') AS region_entities,
        count(DISTINCT label) FILTER (WHERE row_type = 'summary') AS summary_entities,
        count(DISTINCT region) FILTER (WHERE row_type = 'province_city') AS parents,
        count(*) FILTER (WHERE row_type = 'province_city' AND region IS NULL) AS orphans
      FROM k GROUP BY source_file)
SELECT raw.source_file, raw.raw_rows, raw.dup_groups, coalesce(h.has_header, false) AS has_header,
  coalesce(dropped_blank, 0), coalesce(dropped_footnote, 0), coalesce(dropped_no_data, 0),
  coalesce(wide_rows, 0), 20 * coalesce(wide_rows, 0) AS long_records, coalesce(null_amounts, 0),
  coalesce(zero_amounts, 0), coalesce(province_entities, 0), coalesce(region_entities, 0),
  coalesce(summary_entities, 0), coalesce(parents, 0), coalesce(orphans, 0)
FROM raw LEFT JOIN h USING (source_file) LEFT JOIN d USING (source_file) LEFT JOIN s USING (source_file)
"""
