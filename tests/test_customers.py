import datetime as dt

import pytest

from ledgerline.operators import checks, customers
from ledgerline.plans import customers as plans
from ledgerline.plans import customers_sql as sql
from ledgerline.sources.tables import read_table
from tests.compare import assert_same_rows, duck

RUN = dt.date(2026, 7, 1)
RUN_TEXT = RUN.isoformat()

RAW_CASES = [
    (plans.missing_by_column, sql.MISSING_BY_COLUMN_SQL),
    (plans.distinct_by_column, sql.DISTINCT_BY_COLUMN_SQL),
    (plans.customer_duplicate_rows, sql.DUPLICATE_ROWS_SQL),
    (plans.customer_duplicate_ids, sql.DUPLICATE_IDS_SQL),
    (plans.uncastable_revenue, sql.UNCASTABLE_REVENUE_SQL),
    (plans.value_frequency, sql.VALUE_FREQUENCY_SQL),
    (plans.row_distinctness, sql.ROW_DISTINCTNESS_SQL),
]

CLEAN_CASES = [
    ("clean", lambda c: c, "SELECT * FROM c"),
    ("nulls", customers.post_clean_nulls, sql.POST_CLEAN_NULLS_BODY),
    ("profile", customers.customer_profile, sql.CUSTOMER_PROFILE_BODY),
    ("top", customers.top_customers, sql.TOP_CUSTOMERS_BODY),
    ("segment_mix", customers.segment_mix, sql.SEGMENT_MIX_BODY),
    ("region_mix", customers.region_mix, sql.REGION_MIX_BODY),
    ("focus", customers.segment_focus, sql.SEGMENT_FOCUS_BODY),
    ("upper_median", customers.upper_median, sql.UPPER_MEDIAN_BODY),
    ("median", customers.median_by_segment, sql.MEDIAN_BODY),
    ("concentration", customers.revenue_concentration, sql.CONCENTRATION_BODY),
]


@pytest.mark.parametrize("query,statement", RAW_CASES, ids=[c[0].__name__ for c in RAW_CASES])
def test_raw_audit_matches_sql(spark, data_root, query, statement):
    for name in ("sf0.01", "odd"):
        folder = f"{data_root}/{name}"
        assert_same_rows(query(spark, folder), duck(folder), statement)


@pytest.mark.parametrize("name,build,body", CLEAN_CASES, ids=[c[0] for c in CLEAN_CASES])
def test_clean_queries_match_sql(spark, data_root, name, build, body):
    for sf in ("sf0.01", "odd"):
        folder = f"{data_root}/{sf}"
        clean = customers.clean_customers(read_table(spark, folder, "customer_rows"), RUN)
        assert_same_rows(build(clean), duck(folder), sql.over_clean(RUN_TEXT, body))


def test_assertions_match_sql(spark, data_root):
    for sf in ("sf0.01", "odd"):
        folder = f"{data_root}/{sf}"
        raw = read_table(spark, folder, "customer_rows")
        got = checks.customer_assertions(customers.clean_customers(raw, RUN), raw, RUN)
        assert_same_rows(got, duck(folder), sql.assertions_sql(RUN_TEXT))


def test_approx_distinct_within_five_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact = {r[0]: r[1] for r in plans.distinct_by_column(spark, folder).collect()}
    approx = {r[0]: r[1] for r in plans.approx_distinct_by_column(spark, folder).collect()}
    for col, n in exact.items():
        assert (approx[col] == 0) if n == 0 else abs(approx[col] - n) <= 0.05 * n


def test_approx_median_rank_within_one_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    clean = customers.clean_customers(read_table(spark, folder, "customer_rows"), RUN)
    approx = {r["segment"]: (r["n"], r["approx_median"]) for r in customers.approx_median_by_segment(clean).collect()}
    for seg, (n, value) in approx.items():
        vals = sorted(float(r[0]) for r in clean.where(clean.segment == seg).select("revenue").collect())
        assert len(vals) == n and value in vals
        target = -(-n // 2)
        ranks = [i + 1 for i, v in enumerate(vals) if v == value]
        assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)
