import pytest

from ledgerline.operators import slices
from ledgerline.params import Filters
from ledgerline.plans import dashboard as plans
from ledgerline.plans import dashboard_sql as sql
from ledgerline.plans.panel import enriched_panel
from tests.compare import assert_same_rows, duck

CASES = [
    (plans.region_list, sql.REGION_LIST_SQL),
    (plans.trend_slice, sql.TREND_SQL),
    (plans.region_totals_slice, sql.REGION_TOTALS_SQL),
    (plans.top_provinces_slice, sql.TOP_PROVINCES_SQL),
    (plans.region_year_metric, sql.REGION_YEAR_METRIC_SQL),
    (plans.heatmap_pivot, sql.HEATMAP_PIVOT_SQL),
    (plans.heatmap_scale, sql.HEATMAP_SCALE_SQL),
    (plans.yoy_series_slice, sql.YOY_SERIES_SQL),
    (plans.yoy_series_grid, sql.YOY_GRID_SQL),
    (plans.province_rankings_tiers, sql.RANKINGS_SQL),
    (plans.kpi_card, sql.KPI_CARD_SQL),
    (plans.filtered_extract, sql.EXTRACT_SQL),
    (plans.map_data, sql.MAP_DATA_SQL),
    (plans.region_share_of_slice, sql.SHARE_SQL),
]


@pytest.mark.parametrize("query,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_dashboard_query_matches_sql(spark, data_root, query, statement):
    for name in ("sf0.01", "odd"):
        folder = f"{data_root}/{name}"
        assert_same_rows(query(spark, folder), duck(folder), statement)


def test_filters_narrow_the_slice(spark, data_root):
    folder = f"{data_root}/sf0.01"
    panel = enriched_panel(spark, folder)
    f = Filters(year_min=2010, year_max=2012, region="Capital Metro Region (CMR)", row_types=("province_city",))
    rows = slices.extract(panel, f).collect()
    assert rows and all(2010 <= r["year"] <= 2012 and r["region"] == f.region and r["row_type"] == "province_city"
                        for r in rows)
    assert slices.trend(panel, f).count() == 0


def test_growth_metric_scale_is_capped(spark, data_root):
    folder = f"{data_root}/sf0.01"
    f = Filters(metric="yoy_pct")
    scaled = slices.heatmap_scale(slices.region_year_metric(enriched_panel(spark, folder), f), "yoy_pct").collect()
    assert scaled and all(r["intensity"] is None or 0 <= r["intensity"] <= 0.85 for r in scaled)
