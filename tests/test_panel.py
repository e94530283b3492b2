import pytest
from pyspark.sql import functions as F

from ledgerline.operators import enrich
from ledgerline.plans import panel as plans


def test_trend_view_and_head_rows(spark, sf_small):
    trend = plans.national_trend_view(spark, sf_small).collect()
    stored = {(r["year"], r["amount_millions"], r["yoy_pct"]) for r in plans.panel_enrich(spark, sf_small).where(
        "particulars = 'Total Collection - Net of Tax Refund'").collect()}
    assert [r["year"] for r in trend] == sorted(r["year"] for r in trend)
    assert {(r["year"], r["net_collection"], r["yoy_pct"]) for r in trend} == stored
    assert spark.table("v_national_trend").count() == len(trend)
    whole = sorted((r["year"], r["particulars"]) for r in plans.panel_enrich(spark, sf_small).collect())
    assert [(r["year"], r["particulars"]) for r in plans.panel_head(spark, sf_small, 7).collect()] == whole[:7]


def test_entities_stay_in_many_partitions(spark, sf_small):
    measures = plans.panel_measures(spark, sf_small)
    assert measures.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_clean_panel_comes_in_ranges_of_particulars(spark, sf_small):
    clean = enrich.clean_panel(plans.loaded_panel(spark, sf_small), by_range=True)
    ranges = clean.groupBy(F.spark_partition_id()).agg(F.min("particulars").alias("low"), F.max("particulars").alias("high")) \
        .orderBy("low").collect()
    assert len(ranges) > 1 and all(a["high"] < b["low"] for a, b in zip(ranges, ranges[1:]))
