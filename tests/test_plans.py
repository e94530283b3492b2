"""Plan-shape checks: the physical plans keep the properties the jobs rely on at scale."""

import re

from ledgerline.params import Filters
from ledgerline.plans import customers, dashboard, panel


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_window_is_partitioned_by_year_or_region_alone(spark, sf_small):
    plan = _plan(panel.clean_panel(spark, sf_small))
    specs = re.findall(r"windowspecdefinition\(([^)]*?)(?:,\s*specifiedwindowframe|\))", plan)
    assert specs
    for spec in specs:
        if "_part" in spec:
            continue  # windows inside range partitions, or over the table with one row for each of their groups
        keys = [k.strip().split("#")[0] for k in spec.split(",") if " ASC" not in k and " DESC" not in k]
        assert keys not in (["year"], ["year", "region"], ["region", "year"], ["row_type", "year"]), spec


def test_filters_reach_the_scan_when_no_window_needs_other_years(spark, sf_small):
    plan = _plan(dashboard.kpi_card(spark, sf_small, 2024))
    assert "PushedFilters: [In(year, [2023,2024])" in plan
    # Growth needs each entity's previous year, so a year filter on the extract must stay
    # above the entity window rather than reach the scan.
    plan = _plan(dashboard.filtered_extract(spark, sf_small, Filters(year_min=2010)))
    assert "GreaterThanOrEqual(year,2010)" not in plan.split("Scan parquet")[-1].split("ReadSchema")[0]


def test_top_lists_are_distributed_top_k(spark, sf_small):
    assert "TakeOrderedAndProject" in _plan(customers.top_customers(spark, sf_small))
    assert "TakeOrderedAndProject" in _plan(dashboard.top_provinces_slice(spark, sf_small))


def test_feed_is_dealt_out_by_entity_once_and_not_sorted_before(spark, sf_small):
    plan = _plan(panel.kpi_by_year(spark, sf_small))
    by_entity = re.findall(r"Exchange hashpartitioning\(particulars#.*", plan)
    assert len(by_entity) == 1 and "year" not in by_entity[0]
    assert "Sort" not in plan.split(by_entity[0])[1]


def test_yearly_totals_are_joined_without_shuffling_the_panel_by_year(spark, sf_small):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables of unknown size
    try:
        plan = _plan(panel.panel_enrich(spark, sf_small))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
