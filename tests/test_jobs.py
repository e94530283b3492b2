import csv
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.checks import GateError
from ledgerline.params import Filters
from ledgerline.plans import jobs
from ledgerline.plans.panel import enriched_panel
from ledgerline.sources import writers
from ledgerline.sources.tables import CUSTOMER_COLUMNS, read_table


def test_panel_table_load_skip_force_and_upsert(spark, sf_small, scratch_dir):
    table = os.path.join(scratch_dir, "panel")
    records = read_table(spark, sf_small, "collection_records")
    first = jobs.load_panel_table(spark, records, table)
    assert jobs.load_panel_table(spark, records, table) == first
    forced = jobs.load_panel_table(spark, records, table, force=True)
    assert forced != first and writers.current_version(spark, table) == forced
    updates = read_table(spark, sf_small, "collection_updates")
    once = jobs.upsert_panel_table(spark, table, updates)
    rows_once = set(map(tuple, spark.read.parquet(once).collect()))
    twice = jobs.upsert_panel_table(spark, table, updates)
    merged = spark.read.parquet(twice)
    assert set(map(tuple, merged.collect())) == rows_once
    assert merged.groupBy("particulars", "year").count().where("count > 1").count() == 0
    assert spark.read.parquet(forced).count() == spark.read.parquet(first).count()


def test_extract_files_quote_every_field_and_leave_nulls_empty(spark, sf_small, scratch_dir):
    f = Filters(year_min=2023, year_max=2024)
    n = jobs.export_extract(enriched_panel(spark, sf_small), f, scratch_dir)
    csv_files = glob.glob(os.path.join(scratch_dir, "extract_csv", "*.csv"))
    lines = [line for fn in csv_files for line in open(fn, encoding="utf-8").read().splitlines()]
    data = [line for line in lines if not line.startswith('"particulars"')]
    assert len(data) == n and all(line.startswith('"') for line in data)
    parsed = list(csv.reader(data))
    assert any(row[5] == "" for row in parsed)
    json_rows = [json.loads(line) for fn in glob.glob(os.path.join(scratch_dir, "extract_json", "*.json"))
                 for line in open(fn, encoding="utf-8")]
    assert len(json_rows) == n and all(2023 <= r["year"] <= 2024 for r in json_rows)


def test_customer_clean_job_reports_dedupe(spark, sf_small, scratch_dir):
    raw = read_table(spark, sf_small, "customer_rows")
    report = {r["stage"]: r["rows"] for r in jobs.run_customer_clean(spark, raw, scratch_dir).collect()}
    ids = raw.select(F.col("customer_id")).distinct().count()
    assert report == {"raw": raw.count(), "deduplicated": ids}


def _customers(spark, revenue):
    """Made-up customers whose fields all pass the gate, if their revenue does."""
    rows = [(f"C{i:09d}", f"Name {i}", f"n{i}@mail.example", "CMR", "SME", revenue, "3", "2024-01-05", "active") for i in range(25)]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in CUSTOMER_COLUMNS))


def test_customer_export_writes_typed_rows_or_reports_and_raises(spark, scratch_dir):
    result = jobs.export_customers(spark, _customers(spark, "1,250.50"), f"{scratch_dir}/good")
    assert tuple(result.first())[1:] == (0, True, 25, 25)
    stored = writers.read_current(spark, f"{scratch_dir}/good/customers_clean")
    assert dict(stored.dtypes)["revenue"] == "decimal(15,2)" and str(stored.first()["revenue"]) == "1250.50"
    with pytest.raises(GateError, match="negative revenue"):
        jobs.export_customers(spark, _customers(spark, "-4"), f"{scratch_dir}/bad")
    assert tuple(writers.read_current(spark, f"{scratch_dir}/bad/result").first())[1:] == (1, False, None, None)
    assert not writers.table_exists(spark, f"{scratch_dir}/bad/customers_clean")


def test_exported_tables_and_views_are_read_back(spark, scratch_dir):
    clean = spark.createDataFrame([("R", "R", "region", 2020, 5.0), ("b", "R", "province_city", 2020, 3.0), ("a", "R", "province_city", 2020, 2.0)],
                                  "particulars string, region string, row_type string, year int, amount_millions double")
    tables = {"clean_panel": clean, "national_trend": clean.groupBy("year").count()}
    report = jobs.export_tables(spark, tables, f"{scratch_dir}/out", publish_dir=f"{scratch_dir}/published").collect()
    assert sorted(map(tuple, report)) == [("clean_panel", 3, 3, True), ("national_trend", 1, 1, True)]
    for folder in ("out", "published"):
        assert sorted(map(tuple, jobs.read_export(spark, f"{scratch_dir}/{folder}", "clean_panel").collect())) == sorted(map(tuple, clean.collect()))
    with pytest.raises(KeyError, match="growth_summary"):
        jobs.export_tables(spark, tables, f"{scratch_dir}/other", ["clean_panel", "growth_summary"])
    assert not os.path.exists(f"{scratch_dir}/other")
    state = {r["table_name"]: (r["present"], r["row_count"]) for r in jobs.exported_state(spark, f"{scratch_dir}/out", ["clean_panel", "lost"]).collect()}
    assert state == {"clean_panel": (True, 3), "lost": (False, None)}
    jobs.register_views(spark, clean, clean.limit(1))
    assert [r[0] for r in spark.table("v_regions").collect()] == ["R"]
    assert sorted(r["particulars"] for r in spark.table("v_province_detail").collect()) == ["a", "b"]
    assert (spark.table("collections_clean").count(), spark.table("collections_enriched").count()) == (3, 1)


def test_export_holds_no_second_copy_of_panel_rows(spark, scratch_dir, monkeypatch):
    clean = spark.createDataFrame([("a", 2020, 2.0), ("b", 2020, 3.0)], "particulars string, year int, amount_millions double").persist()
    tables = {"clean_panel": clean, "province_rank_table": clean.where("amount_millions > 2"), "national_trend": clean.groupBy("year").count()}
    held, write = {}, writers.write_parquet_table
    monkeypatch.setattr(writers, "write_parquet_table", lambda df, path, name, *more: held.update({name: df.storageLevel.useMemory}) or write(df, path, name, *more))
    report = jobs.export_tables(spark, tables, scratch_dir, in_ranges=jobs.PANEL_ROWS).collect()
    assert sorted(map(tuple, report)) == [("clean_panel", 2, 2, True), ("national_trend", 1, 1, True), ("province_rank_table", 1, 1, True)]
    assert held == {"clean_panel": True, "province_rank_table": False, "national_trend": True}
    assert not clean.storageLevel.useMemory


def test_dashboard_datasets_are_saved_in_order(spark, sf_small):
    paths = {r["dataset"]: r["path"] for r in jobs.dashboard_refresh(spark, sf_small).collect()}
    for dataset, key in (("trend", "year"), ("heatmap", "region"), ("map", "region")):
        file, = glob.glob(os.path.join(paths[dataset].removeprefix("file:"), "*.json"))
        values = [json.loads(line)[key] for line in open(file, encoding="utf-8")]
        assert len(values) > 1 and values == sorted(values)
