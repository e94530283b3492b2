"""Every data-quality check passes a clean table and catches a planted fault."""

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import checks
from ledgerline.params import DEFAULT_PANEL as P

PANEL = ("particulars string, region string, row_type string, year int, amount_millions double, prev_amount double, "
         "yoy_pct double, rolling_3yr_avg double, national_rank long, decade_bucket string, is_covid_year boolean, "
         "is_flagship boolean")


@pytest.fixture(scope="module")
def clean(spark):
    """Two provinces, their region and the net total in every year; amounts grow by ten a year."""
    rows = []
    for year in P.years:
        bucket = next(b[0] for b in P.buckets if b[1] <= year <= b[2])
        for rank, (name, region, kind) in enumerate([("North", "Hills", "province_city"), ("South", "Hills", "province_city"),
                                                     ("Hills", "Hills", "region"), (P.net_label, P.summary_region, "summary")], 1):
            amount = 100.0 + 10 * (year - P.first_year)
            prev = amount - 10 if year > P.first_year else None
            rows.append((name, region, kind, year, amount, prev, prev and round(1000 / prev, 4), amount - min(year - P.first_year, 2) * 5,
                         rank, bucket, year in P.event_years, False))
    return spark.createDataFrame(rows, PANEL).cache()


def _on(row, column, value):
    """The change of one column in the rows that fit ``row``."""
    return lambda df: df.withColumn(column, F.when(F.expr(row), F.lit(value)).otherwise(F.col(column)).cast(df.schema[column].dataType))


NORTH = "particulars = 'North' AND year = 2015"


@pytest.mark.parametrize(("check", "spoil", "status"), [
    (checks.null_audit, _on(NORTH, "decade_bucket", None), "fail"),
    (checks.null_audit, _on(NORTH, "amount_millions", None), "warn"),
    (checks.null_audit, _on(NORTH, "region", None), "fail"),
    (checks.region_integrity, _on(NORTH, "region", "Nowhere"), "fail"),
    (checks.year_range, lambda df: df.where("year != 2015"), "fail"),
    (checks.year_range, _on(NORTH, "year", 2031), "fail"),
    (checks.row_classes, _on(NORTH, "row_type", "Province_City"), "fail"),
    (checks.stored_yoy, _on(NORTH, "yoy_pct", 99.0), "fail"),
    (checks.event_flags, _on(NORTH, "is_covid_year", True), "fail"),
    (checks.event_flags, _on(f"year = {P.event_years[0]}", "is_covid_year", False), "fail"),
    (checks.rank_ties, _on(NORTH, "national_rank", 2), "warn"),
    (checks.rolling_bounds, _on(NORTH, "rolling_3yr_avg", 900.0), "fail"),
    (checks.bucket_coverage, lambda df: df.where(F.col("decade_bucket") != P.buckets[0][0]), "fail"),
])
def test_clean_panel_checks(clean, check, spoil, status):
    assert {r["status"] for r in check(clean).collect()} == {"pass"}
    assert {r["status"] for r in check(spoil(clean)).collect()} - {"pass"} == {status}


def test_schema_contract(spark):
    contract = [("a", "string"), ("b", "bigint")]
    good = spark.createDataFrame([], "a string, b long")
    assert [r["status"] for r in checks.schema_contract(spark, good, contract).collect()] == ["pass", "pass"]
    bad = spark.createDataFrame([], "b int")
    assert {r["column_name"]: r["status"] for r in checks.schema_contract(spark, bad, contract).collect()} == {"a": "fail", "b": "warn"}


def test_growth_range(spark):
    def status(*values):
        return checks.cagr_range(spark.createDataFrame([(v,) for v in values], "cagr_2005_2024_pct double")).first()["status"]
    assert (status(5.0, None), status(5.0, 60.0), status(-11.0), status(float("nan"))) == ("pass", "warn", "warn", "warn")


def test_kpi_checks(spark, clean):
    def kpi(net):
        return spark.createDataFrame([(P.last_year, net, 5.0, "Hills", "North")],
                                     "year int, net_collection double, net_yoy_pct double, top_region string, top_province string")
    total = clean.where((F.col("year") == P.last_year) & (F.col("particulars") == P.net_label)).first()["amount_millions"]

    def spot(df, *expected):
        return {r["check"]: r["status"] for r in checks.kpi_spot(df, *expected).collect()}
    assert {*spot(kpi(total), total, "Hills", "North").values()} == {"pass"}
    assert spot(kpi(total), total + 50, "Hills", "South") == {
        "net_collection": "fail", "net_yoy_pct": "pass", "top_region": "pass", "top_province": "warn"}
    assert {*spot(kpi(total).limit(0), total, "Hills", "North").values()} == {"fail"}
    assert checks.kpi_reconcile(kpi(total), clean).first()["status"] == "pass"
    assert tuple(checks.kpi_reconcile(kpi(total + 1), clean).first()) == (1, "fail")


def test_event_drop(spark):
    def status(drop):
        columns = f"y{P.pre_event_year} double, y{P.event_year} double, pct_drop_{P.event_year} double"
        return checks.event_drop(spark.createDataFrame([(200.0, 150.0, drop)], columns)).first()["status"]
    assert (status(-25.0), status(-20.0), status(None)) == ("pass", "fail", "pass")


def test_presence_and_summary(spark):
    found = spark.createDataFrame([("a", True, 10, 500), ("b", True, 10, 5), ("c", True, 1, 500), ("d", False, None, None)],
                                  "table_name string, present boolean, row_count long, bytes long")
    result = checks.table_presence(spark, found, [(name, 5, 100) for name in "abcde"])
    assert {r["table_name"]: r["status"] for r in result.collect()} == {"a": "pass", "b": "warn", "c": "fail", "d": "fail", "e": "fail"}
    assert tuple(checks.suite_summary(result).first()) == (1, 1, 3, "FAIL", 1)
    assert tuple(checks.suite_summary(result.where("status != 'fail'")).first()) == (1, 1, 0, "PASS_WITH_WARNINGS", 0)
    assert tuple(checks.suite_summary(result.where("status = 'pass'")).first()) == (1, 0, 0, "PASS", 0)
