"""Batch jobs with side effects: table loads and merges, exports with read-back, the
data-quality suite, the gated customer export, chart datasets and dashboard refresh.

Every job writes below a folder it is given (or, for the (spark, folder) query forms, a
fresh run folder inside the session's shared working folder) through versioned commits,
and returns a small DataFrame describing what it did.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
from collections.abc import Collection

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import aggregates, checks, customers, enrich, panel, sheets, slices
from ledgerline.params import DEFAULT_CUSTOMERS, DEFAULT_PANEL, CustomerParams, Filters, PanelParams
from ledgerline.session import materialize, run_dir
from ledgerline.sources import writers
from ledgerline.sources.tables import read_csv_exports, read_table

AGGREGATE_KEYS: dict[str, list[str]] = {
    "clean_panel": ["particulars", "year"],
    "national_trend": ["year"],
    "region_year_summary": ["region", "year"],
    "province_rank_table": ["particulars", "year"],
    "period_bucket_summary": ["particulars", "region", "row_type", "decade_bucket"],
    "event_impact": ["particulars", "region", "row_type"],
    "growth_summary": ["particulars", "region", "row_type"],
    "kpi_by_year": ["year"],
    "region_yoy_heatmap": ["region_name", "year"],
}
EXPORT_SUMMARY = "_export_summary"
# Tables that keep the clean panel's rows, and so its partitions by ranges of particulars.
PANEL_ROWS = ("clean_panel", "province_rank_table")


# ---------------------------------------------------------------- panel table steps

def load_panel_table(spark: SparkSession, records: DataFrame, table_dir: str, force: bool = False) -> str:
    """Store the keyed panel as a Parquet table. An existing table is kept unless
    ``force``; a forced load commits a new version that replaces it for readers."""
    existing = writers.current_version(spark, table_dir)
    if existing and not force:
        return existing
    return writers.commit_version(panel.load_panel(records), table_dir, "parquet", {"compression": "zstd"},
                                  sort_by=["particulars", "year"])


def upsert_panel_table(spark: SparkSession, table_dir: str, updates: DataFrame) -> str:
    """Merge the newest correction per key into the stored panel: read the current
    version, write the merged table as a new version and commit it (the version being
    read is never overwritten)."""
    current = writers.read_current(spark, table_dir)
    base = current if "source" in current.columns else panel.as_merged(current)
    merged = panel.merge_updates(base.select(*panel.MERGED_COLUMNS), panel.latest_updates(updates))
    return writers.commit_version(merged, table_dir, "parquet", {"compression": "zstd"}, sort_by=["particulars", "year"])


# ---------------------------------------------------------------- transform and export

def build_tables(loaded: DataFrame, p: PanelParams = DEFAULT_PANEL) -> dict[str, DataFrame]:
    """The clean panel of a loaded panel and the eight aggregate tables, fanned out from one
    persisted clean panel. ``PANEL_ROWS`` come in ranges of particulars."""
    clean = enrich.clean_panel(loaded, p, by_range=True).persist(StorageLevel.MEMORY_AND_DISK)
    return {
        "clean_panel": clean,
        "national_trend": aggregates.national_trend(clean, p),
        "region_year_summary": aggregates.region_year_summary(clean),
        "province_rank_table": aggregates.province_rank_table(clean),
        "period_bucket_summary": aggregates.period_bucket_summary(clean),
        "event_impact": aggregates.event_impact(clean, p),
        "growth_summary": aggregates.growth_summary(clean, p),
        "kpi_by_year": aggregates.kpi_by_year(clean, p),
        "region_yoy_heatmap": aggregates.region_yoy_heatmap(clean, p),
    }


def register_views(spark: SparkSession, clean: DataFrame, enriched: DataFrame) -> None:
    """Temp views over the clean panel: region names, province detail, enriched panel."""
    clean.where(F.col("row_type") == "region").select(F.col("particulars").alias("region")).distinct() \
        .createOrReplaceTempView("v_regions")
    clean.where(F.col("row_type") == "province_city").createOrReplaceTempView("v_province_detail")
    enriched.createOrReplaceTempView("collections_enriched")
    clean.createOrReplaceTempView("collections_clean")


def export_tables(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str,
                  requested: list[str] | None = None, publish_dir: str | None = None,
                  in_ranges: Collection[str] = ()) -> DataFrame:
    """Write each requested table as ZSTD Parquet sorted by its key, read it back and
    compare row counts; publish a canonical copy of the clean panel. Tables named in
    ``in_ranges`` come in ranges of their key and are not shuffled again. Fails before any
    write when a requested table does not exist. Returns (table_name, written_rows,
    read_rows, ok) and records rows and bytes per table in ``<out_dir>/_export_summary``."""
    names = requested or list(tables)
    missing = [n for n in names if n not in tables]
    if missing:
        raise KeyError(f"requested tables do not exist: {', '.join(missing)}")
    results = []
    for name in names:
        # Tables in ranges only pick rows of the clean panel, which is persisted: no second copy.
        df = tables[name] if name in in_ranges else tables[name].persist(StorageLevel.MEMORY_AND_DISK)
        written = df.count()
        res = writers.write_parquet_table(df, f"{out_dir}/{name}", name, "zstd", AGGREGATE_KEYS.get(name), name in in_ranges)
        results.append((name, written, res.rows, written == res.rows, res.bytes, res.path))
        if name == "clean_panel" and publish_dir:
            writers.write_parquet_table(df, f"{publish_dir}/{name}", name, "zstd", AGGREGATE_KEYS[name], name in in_ranges)
    # Only now: most tables are made from the clean panel, and would compute it again.
    for name in names:
        tables[name].unpersist()
    report = spark.createDataFrame(results, "table_name string, written_rows long, read_rows long, ok boolean, "
                                            "bytes long, path string")
    writers.commit_version(report.coalesce(1), f"{out_dir}/{EXPORT_SUMMARY}", "json")
    return report.select("table_name", "written_rows", "read_rows", "ok")


def exported_state(spark: SparkSession, out_dir: str, names: list[str]) -> DataFrame:
    """(table_name, present, row_count, bytes) of committed exported tables."""
    rows = []
    for name in names:
        path = writers.current_version(spark, f"{out_dir}/{name}")
        if path is None:
            rows.append((name, False, None, None))
        else:
            rows.append((name, True, spark.read.parquet(path).count(), writers._folder_bytes(spark, path)))
    return spark.createDataFrame(rows, "table_name string, present boolean, row_count long, bytes long")


def read_export(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    return writers.read_current(spark, f"{out_dir}/{name}")


def quality_suite(spark: SparkSession, out_dir: str, p: PanelParams = DEFAULT_PANEL,
                  expected_net: float | None = None, expected_top_region: str | None = None,
                  expected_top_province: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Run every data-quality check over the exported tables. Spot checks of the net total
    and the top province are left out where no expected value is given.

    Returns (checks, summary): checks as (check, detail, value, status) rows, summary as
    passed/warned/failed counts, verdict and exit status."""
    names = [n for n, _, _ in checks.EXPORT_MINIMA]
    clean = read_export(spark, out_dir, "clean_panel")
    kpi = read_export(spark, out_dir, "kpi_by_year")
    growth = read_export(spark, out_dir, "growth_summary")
    impact = read_export(spark, out_dir, "event_impact")

    spot = checks.kpi_spot(kpi, expected_net, expected_top_region or p.flagship_region, expected_top_province, p)
    unknown = [name for name, value in (("net_collection", expected_net), ("top_province", expected_top_province)) if value is None]

    def one(df: DataFrame, check: str, detail, value) -> DataFrame:
        return df.select(F.lit(check).alias("check"), F.col(detail).cast("string").alias("detail") if isinstance(detail, str)
                         else detail.cast("string").alias("detail"),
                         (F.col(value) if isinstance(value, str) else value).cast("string").alias("value"), "status")

    parts = [
        one(checks.table_presence(spark, exported_state(spark, out_dir, names)), "table_presence", "table_name",
            "row_count"),
        one(checks.schema_contract(spark, clean), "schema_contract", "column_name", "actual_type"),
        one(checks.null_audit(clean), "null_audit", "check", "value"),
        one(checks.region_integrity(clean, p), "region_integrity", F.lit(None), "value"),
        one(checks.year_range(clean, p), "year_range",
            F.concat_ws("-", F.col("first_year").cast("string"), F.col("last_year").cast("string")), "distinct_years"),
        one(checks.row_classes(clean), "row_classes", F.lit(None), F.array_join("unknown_types", ",")),
        one(spot.where(~F.col("check").isin(unknown)), "kpi_spot", "check", "actual"),
        one(checks.stored_yoy(clean), "stored_yoy", F.lit(None), "value"),
        one(checks.event_flags(clean, p), "event_flags", "check", "value"),
        one(checks.rank_ties(clean), "rank_ties", F.lit(None), "value"),
        one(checks.cagr_range(growth), "cagr_range", F.lit(None), "extreme_positive"),
        one(checks.rolling_bounds(clean), "rolling_bounds", F.lit(None), "value"),
        one(checks.bucket_coverage(clean, p), "bucket_coverage", "decade_bucket", "rows"),
        one(checks.kpi_reconcile(kpi, clean, p), "kpi_reconcile", F.lit(None), "value"),
        one(checks.event_drop(impact, p), "event_drop", F.lit(None), "value"),
    ]
    suite = parts[0]
    for part in parts[1:]:
        suite = suite.unionByName(part)
    suite = suite.persist(StorageLevel.MEMORY_AND_DISK)
    return suite, checks.suite_summary(suite)


def _export_run(spark: SparkSession, folder: str) -> str:
    out = run_dir(spark, "export")
    tables = build_tables(panel.load_panel(read_table(spark, folder, "collection_records")))
    export_tables(spark, tables, out, publish_dir=f"{out}/published", in_ranges=PANEL_ROWS)
    return out


def export_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Export the clean panel and the eight aggregates with read-back verification."""
    out = run_dir(spark, "export")
    tables = build_tables(panel.load_panel(read_table(spark, folder, "collection_records")))
    return export_tables(spark, tables, out, publish_dir=f"{out}/published", in_ranges=PANEL_ROWS)


def check_table_presence(spark: SparkSession, folder: str) -> DataFrame:
    """Export the tables, then check presence, rows and bytes of each."""
    out = _export_run(spark, folder)
    names = [n for n, _, _ in checks.EXPORT_MINIMA]
    return checks.table_presence(spark, exported_state(spark, out, names))


def panel_quality_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Export the tables and run the whole suite over the files; the last row carries
    the verdict and the exit status a command-line run would return."""
    out = _export_run(spark, folder)
    suite, summary = quality_suite(spark, out)
    verdict = summary.select(F.lit("suite").alias("check"), F.col("verdict").alias("detail"),
                             F.concat_ws("/", F.col("passed").cast("string"), F.col("warned").cast("string"),
                                         F.col("failed").cast("string")).alias("value"),
                             F.when(F.col("exit_status") == 0, "pass").otherwise("fail").alias("status"))
    return suite.unionByName(verdict)


def panel_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Transform stage: clean panel, aggregate tables (saved as agg_* tables), views and
    spot checks. Returns (table_name, rows, path) plus the spot-check rows."""
    out = run_dir(spark, "transform")
    records = read_table(spark, folder, "collection_records")
    loaded = materialize(panel.load_panel(records), "loaded-panel")
    tables = build_tables(loaded)
    enriched = enrich.enrich_panel(loaded)
    register_views(spark, tables["clean_panel"], enriched)
    saved_names = {"clean_panel": "collections_clean", "national_trend": "agg_national_trend",
                   "region_year_summary": "agg_region_year", "province_rank_table": "agg_province_rank",
                   "period_bucket_summary": "agg_decade", "event_impact": "agg_covid_impact",
                   "growth_summary": "agg_cagr", "kpi_by_year": "agg_kpi_by_year",
                   "region_yoy_heatmap": "agg_yoy_heatmap"}
    rows = []
    for name, df in tables.items():
        res = writers.write_parquet_table(df, f"{out}/{saved_names[name]}", saved_names[name], "zstd",
                                          AGGREGATE_KEYS[name], name in PANEL_ROWS)
        rows.append((saved_names[name], "rows", str(res.rows), res.path))
    saved = spark.createDataFrame(rows, "item string, metric string, value string, path string")
    clean = tables["clean_panel"]
    spot = aggregates.validation_top_lists(loaded, tables["event_impact"],
                                           tables["growth_summary"])
    spot_rows = spot.select(F.col("list_name").alias("item"), F.col("position").cast("string").alias("metric"),
                            F.concat_ws(" = ", "particulars", F.col("value").cast("string")).alias("value"),
                            F.lit(None).cast("string").alias("path"))
    dup = panel.duplicate_keys(records).agg(F.count(F.lit(1)).cast("string").alias("value")) \
        .select(F.lit("duplicate_keys").alias("item"), F.lit("count").alias("metric"), "value",
                F.lit(None).cast("string").alias("path"))
    pop = enrich.derived_population(clean).select(F.lit("population").alias("item"), F.col("column_name").alias("metric"),
                                                  F.col("populated").cast("string").alias("value"),
                                                  F.lit(None).cast("string").alias("path"))
    return saved.unionByName(spot_rows).unionByName(dup).unionByName(pop)


def collections_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Nightly refresh: workbook ingest, keyed load with corrections, cleaning, the eight
    aggregates, export and the quality suite. Returns the suite rows and verdict."""
    out = run_dir(spark, "refresh")
    run_sheet_ingest(spark, read_table(spark, folder, "sheet_rows"), read_table(spark, folder, "region_catalog"),
                     f"{out}/sheets")
    table = f"{out}/panel"
    load_panel_table(spark, read_table(spark, folder, "collection_records"), table)
    upsert_panel_table(spark, table, read_table(spark, folder, "collection_updates"))
    merged = writers.read_current(spark, table).select("particulars", "region", "row_type", "year",
                                                       "amount_millions")
    export_tables(spark, build_tables(merged), f"{out}/export", publish_dir=f"{out}/published", in_ranges=PANEL_ROWS)
    suite, summary = quality_suite(spark, f"{out}/export")
    verdict = summary.select(F.lit("suite").alias("check"), F.col("verdict").alias("detail"),
                             F.col("exit_status").cast("string").alias("value"),
                             F.when(F.col("exit_status") == 0, "pass").otherwise("fail").alias("status"))
    return suite.unionByName(verdict)


# ---------------------------------------------------------------- single checks over the clean panel

def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.clean_panel(panel.load_panel(read_table(spark, folder, "collection_records")))


def _measures(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.clean_measures(panel.load_panel(read_table(spark, folder, "collection_records")))


def check_schema_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Clean panel columns and types against the contract."""
    return checks.schema_contract(spark, _clean(spark, folder))


def check_null_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Null audit of key columns and flags."""
    return checks.null_audit(_measures(spark, folder))


def check_region_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Provinces whose region is not a region row."""
    return checks.region_integrity(_measures(spark, folder))


def check_year_range(spark: SparkSession, folder: str) -> DataFrame:
    """Year span of the clean panel."""
    return checks.year_range(_measures(spark, folder))


def check_row_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Unknown row classes of the clean panel."""
    return checks.row_classes(_measures(spark, folder))


def check_kpi_spot(spark: SparkSession, folder: str, expected_net: float | None = None,
                   expected_top_region: str | None = None, expected_top_province: str | None = None) -> DataFrame:
    """Spot checks of the last year's KPI row (expected top region: the flagship)."""
    kpi = aggregates.kpi_by_year(_measures(spark, folder))
    return checks.kpi_spot(kpi, expected_net, expected_top_region or DEFAULT_PANEL.flagship_region,
                           expected_top_province)


def check_stored_yoy(spark: SparkSession, folder: str) -> DataFrame:
    """Stored growth against growth recomputed from the previous amount."""
    return checks.stored_yoy(_measures(spark, folder))


def check_event_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Event flags both ways."""
    return checks.event_flags(_measures(spark, folder))


def check_rank_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Tied national ranks among provinces."""
    return checks.rank_ties(_clean(spark, folder))


def check_cagr_range(spark: SparkSession, folder: str) -> DataFrame:
    """Compound growth extremes of the growth table."""
    return checks.cagr_range(aggregates.growth_summary(_measures(spark, folder)))


def check_rolling_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling averages within their window's range."""
    return checks.rolling_bounds(_measures(spark, folder))


def check_bucket_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per expected five-year period."""
    return checks.bucket_coverage(_measures(spark, folder))


def check_kpi_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """KPI net totals against the clean panel's net rows."""
    clean = _measures(spark, folder)
    return checks.kpi_reconcile(aggregates.kpi_by_year(clean), clean)


def check_event_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Stored event drop against the stored pivot columns."""
    return checks.event_drop(aggregates.event_impact(_measures(spark, folder)))


# ---------------------------------------------------------------- sheet ingest outputs

def run_sheet_ingest(spark: SparkSession, rows: DataFrame, catalog: DataFrame, out_dir: str) -> DataFrame:
    """Ingest workbook rows: quarantine files without a header, commit the long panel as
    Parquet, write the same rows as JSON lines and the per-file report as JSON."""
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    writers.commit_version(sheets.headerless_files(rows), f"{out_dir}/quarantine", "parquet")
    long = sheets.ingest(rows, catalog).persist(StorageLevel.MEMORY_AND_DISK)
    path = writers.commit_version(long, f"{out_dir}/panel", "parquet", {"compression": "zstd"},
                                  sort_by=["source_file", "row_no", "year"])
    writers.write_json_lines(spark.read.parquet(path), f"{out_dir}/panel_json/{writers.new_version_name()}")
    report = sheets.ingest_report(rows, catalog)
    path = writers.commit_version(report, f"{out_dir}/report", "json")
    rows.unpersist()
    long.unpersist()
    return spark.read.schema(report.schema).json(path)


# ---------------------------------------------------------------- customers

def export_customers(spark: SparkSession, raw: DataFrame, out_dir: str, run_date: dt.date | None = None,
                     params: CustomerParams = DEFAULT_CUSTOMERS) -> DataFrame:
    """Clean, assert, and write the typed customer file only when every assertion holds;
    read it back. The assertions are committed as ``assertions`` before the decision, and
    its outcome as the one row of ``result``. A blocked export writes no customers and
    raises GateError once both are committed."""
    clean = customers.clean_customers(raw, run_date).persist(StorageLevel.MEMORY_AND_DISK)
    report = checks.customer_assertions(clean, raw, run_date, params).collect()
    writers.commit_version(spark.createDataFrame(report, checks.ASSERTION_SCHEMA).coalesce(1), f"{out_dir}/assertions", "json")
    failed = sum(not r["ok"] for r in report)
    written = read = None
    if not failed:
        typed = clean.selectExpr(*[f"CAST({c.split()[0]} AS {c.split()[1]}) AS {c.split()[0]}"
                                   for c in customers.CLEAN_SCHEMA_DDL.split(", ")])
        path = writers.commit_version(typed, f"{out_dir}/customers_clean", "parquet", {"compression": "snappy"},
                                      sort_by=["customer_id"])
        written, read = clean.count(), spark.read.parquet(path).count()
    clean.unpersist()
    result = spark.createDataFrame([(len(report) - failed, failed, not failed, written, read)],
                                   "passed long, failed long, exported boolean, written_rows long, read_rows long")
    writers.commit_version(result.coalesce(1), f"{out_dir}/result")
    checks.assert_gate(report, "customer export")
    return result


def customer_gated_export(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """The committed result row of a customer export, also of a blocked one."""
    out = run_dir(spark, "customers")
    try:
        export_customers(spark, read_table(spark, folder, "customer_rows"), out, run_date)
    except checks.GateError as blocked:
        logging.getLogger(__name__).warning("%s", blocked)
    return writers.read_current(spark, f"{out}/result")


def customer_chart_datasets(spark: SparkSession, folder: str, run_date: dt.date | None = None,
                            out_dir: str | None = None) -> DataFrame:
    """Commit the cleaned customers, build the five chart datasets from that file and save
    each as JSON lines. The charts also show customers that the export gate would hold
    back. Returns (dataset, rows, path)."""
    out = out_dir or run_dir(spark, "charts")
    raw = read_table(spark, folder, "customer_rows")
    src = writers.commit_version(customers.clean_customers(raw, run_date), f"{out}/customers_clean", "parquet",
                                 {"compression": "snappy"}, sort_by=["customer_id"])
    clean = spark.read.parquet(src)
    datasets = {
        "top_revenue": customers.top_customers(clean),
        "segment_mix": customers.segment_mix(clean),
        "regional_mix": customers.region_mix(clean),
        "segment_exception": customers.segment_focus(clean).crossJoin(
            F.broadcast(customers.upper_median(clean).select("upper_median"))),
        "concentration": customers.revenue_concentration(clean),
    }
    rows = []
    for name, df in datasets.items():
        path = writers.commit_version(df, f"{out}/{name}", "json")
        rows.append((name, spark.read.json(path).count(), path))
    return spark.createDataFrame(rows, "dataset string, rows long, path string")


# ---------------------------------------------------------------- dashboard

def export_extract(panel_df: DataFrame, f: Filters, out_dir: str) -> int:
    """Write the filtered slice as CSV (header, all fields quoted, NULL empty) and JSON
    lines; returns its record count."""
    rows = slices.extract(panel_df, f).persist(StorageLevel.MEMORY_AND_DISK)
    writers.write_csv_extract(rows, f"{out_dir}/extract_csv")
    writers.write_json_lines(rows, f"{out_dir}/extract_json")
    return rows.count()


def dashboard_refresh(spark: SparkSession, folder: str, f: Filters = Filters(), year: int = 2024) -> DataFrame:
    """Recompute every dashboard dataset for one filter choice from one persisted
    enriched panel, and save each as JSON. Returns (dataset, rows, path).

    Each dataset is small and saved as one sorted file. Its rows are shuffled there: merely
    merging partitions would have one task read the whole persisted panel."""
    out = run_dir(spark, "dashboard")
    enriched = enrich.enrich_panel(panel.load_panel(read_table(spark, folder, "collection_records"))) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    catalog = read_table(spark, folder, "region_catalog")
    metric_rows = slices.region_year_metric(enriched, f)
    series = slices.yoy_series(enriched, f)
    totals = slices.region_totals(enriched, f)
    datasets = {
        "regions": (slices.region_list(enriched), ["region"]),
        "trend": (slices.trend(enriched, f), ["year"]),
        "region_totals": (slices.share_of_slice(totals), [F.col("total").desc_nulls_last(), "region"]),
        "top_provinces": (slices.top_provinces(enriched, f), ["position"]),
        "heatmap": (slices.heatmap_pivot(metric_rows), ["region"]),
        "heatmap_scale": (slices.heatmap_scale(metric_rows, f.metric), ["region", "year"]),
        "yoy_series": (slices.yoy_grid(series), ["year", "region"]),
        "rankings": (slices.rankings(enriched, f), ["position"]),
        "kpis": (slices.kpi_card(enriched, year), ["year"]),
        "map": (slices.map_data(enriched, catalog, f), ["region"]),
    }
    rows = []
    for name, (df, order) in datasets.items():
        path = writers.commit_version(df, f"{out}/{name}", "json", sort_by=order, partitions=1)
        rows.append((name, spark.read.json(path).count(), path))
    rows.append(("extract", export_extract(enriched, f, f"{out}/extract"), f"{out}/extract"))
    enriched.unpersist()
    meta = json.dumps({"year_min": f.year_min, "year_max": f.year_max, "region": f.region,
                       "row_types": list(f.row_types), "metric": f.metric})
    rows.append(("filters", 1, meta))
    return spark.createDataFrame(rows, "dataset string, rows long, path string")


def run_customer_clean(spark: SparkSession, raw: DataFrame, out_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Clean the customer table, commit it as Parquet under ``out_dir`` and report the row
    counts before and after the per-id dedupe: (stage, rows)."""
    clean = customers.clean_customers(raw, run_date).persist(StorageLevel.MEMORY_AND_DISK)
    path = writers.commit_version(clean, f"{out_dir}/customers_clean", "parquet", {"compression": "snappy"},
                                  sort_by=["customer_id"])
    before = raw.count()
    after = spark.read.parquet(path).count()
    return spark.createDataFrame([("raw", before), ("deduplicated", after)], "stage string, rows long")


def load_customer_exports(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """Store landed customer CSV exports as the raw customer table, every column as text, and
    log the number of rows loaded."""
    path = writers.commit_version(read_csv_exports(spark, csv_path, "customer_rows"), f"{out_dir}/customer_rows")
    loaded = spark.read.parquet(path)
    logging.getLogger(__name__).info("loaded %d customer rows", loaded.count())
    return loaded
