import pytest

from ledgerline.operators import aggregates


# The odd-rows folder is run for the queries whose inputs carry the most dirt.
ODD_CASES = {"event_impact", "growth_summary", "validation_top_lists", "region_year_summary"}


_CLEAN = ("year int, particulars string, region string, row_type string, amount_millions double, yoy_pct double, "
          "yoy_change_millions double, rolling_3yr_avg double, is_covid_year boolean")


def _clean_year(spark):
    rows = [("Total Collection - Net of Tax Refund", "SUMMARY", "summary", 90.0, 5.0, 4.0, 80.0),
            ("Total Gross Collection", "SUMMARY", "summary", 100.0, 1.0, 1.0, 1.0), ("Tax Refund", "SUMMARY", "summary", -10.0, 1.0, 1.0, 1.0),
            ("Large Taxpayers Service", "Large Taxpayers Service", "region", 70.0, 1.0, 1.0, 1.0),
            ("North", None, "region", 40.0, 1.0, 1.0, 1.0), ("South", "South", "region", 30.0, 1.0, 1.0, 1.0),
            ("Town B", "South", "province_city", 20.0, 1.0, 1.0, 1.0), ("Town A", "North", "province_city", 20.0, 1.0, 1.0, 1.0)]
    return spark.createDataFrame([(2020, *r, True) for r in rows], _CLEAN)


def test_kpi_row_of_a_year(spark):
    row, = aggregates.kpi_by_year(_clean_year(spark)).collect()
    # the largest region row carries no region name, so the top region is unknown but its amount is not
    assert row.asDict() == {
        "year": 2020, "net_collection": 90.0, "net_yoy_pct": 5.0, "net_yoy_change": 4.0, "net_rolling_3yr": 80.0, "gross_collection": 100.0,
        "tax_refund": 10.0, "net_check": 90.0, "top_region": None, "top_region_amount": 40.0, "top_province": "Town A",
        "top_province_amount": 20.0, "top_province_region": "North", "is_covid_year": True}


def test_national_trend_row_of_a_year(spark):
    row, = aggregates.national_trend(_clean_year(spark)).collect()
    assert row.asDict() == {"year": 2020, "net_collection": 90.0, "gross_collection": 100.0, "tax_refund": 10.0, "net_yoy_pct": 5.0,
                            "net_yoy_change": 4.0, "rolling_3yr_avg": 80.0, "is_covid_year": True}
