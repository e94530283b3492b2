"""Data-quality checks and the export gate.

Every check returns rows, never raises, so a whole suite is one DataFrame: counts come
from single-pass aggregates over the checked tables and statuses are column
expressions. Only the gate (``assert_gate``) turns a failed suite into an error.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.params import DEFAULT_CUSTOMERS, DEFAULT_PANEL, ROW_CLASSES, CustomerParams, PanelParams
from ledgerline.sources.tables import CUSTOMER_COLUMNS


class GateError(RuntimeError):
    """Raised when a suite that guards a write has failed checks."""

    def __init__(self, message: str, report: DataFrame | None = None):
        super().__init__(message)
        self.report = report


def _status(bad: Column, fail: str = "fail") -> Column:
    return F.when(bad, F.lit(fail)).otherwise(F.lit("pass"))


def _one_value(value: Column, fail: str = "fail") -> list[Column]:
    return [value.cast("long").alias("value"), _status(value != 0, fail).alias("status")]


# ---------------------------------------------------------------- clean panel contract

CLEAN_CONTRACT: tuple[tuple[str, str], ...] = (
    ("particulars", "string"), ("region", "string"), ("row_type", "string"), ("year", "smallint"),
    ("amount_millions", "double"), ("yoy_pct", "double"), ("yoy_change_millions", "double"),
    ("national_total", "double"), ("share_of_national_pct", "double"), ("rolling_3yr_avg", "double"),
    ("cagr_from_base", "double"), ("national_rank", "bigint"), ("regional_rank", "bigint"),
    ("vs_peer_avg", "double"), ("decade_bucket", "string"), ("is_covid_year", "boolean"),
    ("is_flagship", "boolean"), ("is_lts", "boolean"),
)

# Minimum rows and bytes of each exported table.
EXPORT_MINIMA: tuple[tuple[str, int, int], ...] = (
    ("clean_panel", 2400, 50000), ("national_trend", 20, 1000), ("region_year_summary", 300, 5000),
    ("province_rank_table", 2000, 30000), ("period_bucket_summary", 400, 5000), ("event_impact", 100, 3000),
    ("growth_summary", 100, 2000), ("kpi_by_year", 20, 1000), ("region_yoy_heatmap", 300, 2000),
)


def schema_contract(spark: SparkSession, df: DataFrame,
                    contract: Sequence[tuple[str, str]] = CLEAN_CONTRACT) -> DataFrame:
    """Compare a table's columns with (column, type): missing fails, another type warns.
    Works on schema metadata only; the table is not scanned."""
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = []
    for name, expected in contract:
        got = actual.get(name)
        status = "fail" if got is None else ("warn" if got != expected else "pass")
        rows.append((name, expected, got, status))
    schema = "column_name string, expected_type string, actual_type string, status string"
    return spark.createDataFrame(rows, schema)


def null_audit(clean: DataFrame, amount_warn_max: int = 20) -> DataFrame:
    """Null counts of key columns and flags, a tolerance band for null amounts, and the
    number of orphan provinces."""
    cols = ["particulars", "row_type", "year", "decade_bucket", "is_covid_year", "is_flagship"]
    agg = clean.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in cols],
        F.count_if(F.col("amount_millions").isNull()).alias("_amount"),
        F.count_if((F.col("row_type") == "province_city") & F.col("region").isNull()).alias("_orphans"))
    parts = [F.struct(F.lit(f"{c} nulls").alias("check"), F.col(c).alias("value"),
                      _status(F.col(c) != 0).alias("status")) for c in cols]
    amount = F.col("_amount")
    parts.append(F.struct(F.lit("amount nulls").alias("check"), amount.alias("value"),
                          F.when(amount == 0, "pass").when(amount <= amount_warn_max, "warn")
                          .otherwise("fail").alias("status")))
    parts.append(F.struct(F.lit("orphan provinces").alias("check"), F.col("_orphans").alias("value"),
                          _status(F.col("_orphans") != 0).alias("status")))
    return agg.select(F.explode(F.array(*parts)).alias("c")).select(
        "c.check", F.col("c.value").cast("long").alias("value"), "c.status")


def region_integrity(clean: DataFrame, p: PanelParams = DEFAULT_PANEL) -> DataFrame:
    """Distinct provinces whose region is not a region row (anti join against the
    distinct region names)."""
    regions = clean.where(F.col("row_type") == "region").select(F.col("particulars").alias("region")).distinct()
    prov = clean.where((F.col("row_type") == "province_city") & F.col("region").isNotNull()
                       & (F.col("region") != p.summary_region))
    bad = prov.join(regions, "region", "left_anti")
    return bad.agg(F.count_distinct("particulars").alias("v")).select(*_one_value(F.col("v")))


def year_range(clean: DataFrame, p: PanelParams = DEFAULT_PANEL) -> DataFrame:
    """First, last and distinct years against the panel's span."""
    agg = clean.agg(F.min("year").cast("int").alias("first_year"), F.max("year").cast("int").alias("last_year"),
                    F.count_distinct("year").alias("distinct_years"))
    ok = ((F.col("first_year") == p.first_year) & (F.col("last_year") == p.last_year)
          & (F.col("distinct_years") == len(p.years)))
    return agg.select("*", F.when(ok, "pass").otherwise("fail").alias("status"))


def row_classes(clean: DataFrame, known: Sequence[str] = ROW_CLASSES) -> DataFrame:
    """Sorted distinct row classes outside the known set (distinct values first, so the
    list is built from one row per class)."""
    classes = clean.where(F.col("row_type").isNotNull()).select("row_type").distinct()
    unknown = classes.where(~F.col("row_type").isin(list(known)))
    agg = unknown.agg(F.sort_array(F.collect_list("row_type")).alias("unknown_types"))
    return agg.select(F.coalesce("unknown_types", F.array().cast("array<string>")).alias("unknown_types")) \
        .select("unknown_types", _status(F.size("unknown_types") > 0).alias("status"))


def kpi_spot(kpi: DataFrame, expected_net: float | None, expected_top_region: str | None,
             expected_top_province: str | None, p: PanelParams = DEFAULT_PANEL,
             tolerance: float = 10.0) -> DataFrame:
    """Spot checks of the last year's KPI row; every check fails when the row is missing."""
    row = kpi.where(F.col("year") == p.last_year).agg(
        F.count(F.lit(1)).alias("_n"), F.max("net_collection").alias("net"),
        F.max("net_yoy_pct").alias("yoy"), F.max("top_region").alias("top_region"),
        F.max("top_province").alias("top_province"))
    present = F.col("_n") > 0

    def item(name: str, actual: Column, ok: Column, soft: str) -> Column:
        status = F.when(~present, "fail").when(F.coalesce(ok, F.lit(False)), "pass").otherwise(soft)
        return F.struct(F.lit(name).alias("check"), actual.cast("string").alias("actual"), status.alias("status"))

    net_ok = F.abs(F.col("net") - F.lit(expected_net)) < tolerance if expected_net is not None else F.lit(False)
    parts = [
        item("net_collection", F.col("net"), net_ok, "fail"),
        item("net_yoy_pct", F.col("yoy"), (F.col("yoy") > 0) & (F.col("yoy") < 30), "warn"),
        item("top_region", F.col("top_region"), F.col("top_region") == F.lit(expected_top_region), "warn"),
        item("top_province", F.col("top_province"), F.col("top_province") == F.lit(expected_top_province), "warn"),
    ]
    return row.select(F.explode(F.array(*parts)).alias("c")).select("c.check", "c.actual", "c.status")


def stored_yoy(clean: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Rows whose stored yoy_pct differs from one recomputed from prev_amount."""
    prev, amount = F.col("prev_amount"), F.col("amount_millions")
    recomputed = F.round((amount - prev) / prev * F.lit(100.0), 4)
    rows = clean.where(prev.isNotNull() & (prev != 0) & F.col("yoy_pct").isNotNull())
    agg = rows.agg(F.count_if(F.abs(F.col("yoy_pct") - recomputed) > tolerance).alias("v"))
    return agg.select(*_one_value(F.col("v")))


def event_flags(clean: DataFrame, p: PanelParams = DEFAULT_PANEL) -> DataFrame:
    """Event flag set on every event-year row and on no other (NULL flags count in neither)."""
    in_event = F.col("year").isin(list(p.event_years))
    flag = F.col("is_covid_year")
    agg = clean.agg(F.count_if(in_event & (flag == F.lit(False))).alias("a"),
                    F.count_if(~in_event & (flag == F.lit(True))).alias("b"))
    parts = [F.struct(F.lit("event years not flagged").alias("check"), F.col("a").alias("value")),
             F.struct(F.lit("other years flagged").alias("check"), F.col("b").alias("value"))]
    return agg.select(F.explode(F.array(*parts)).alias("c")).select(
        "c.check", F.col("c.value").cast("long").alias("value"), _status(F.col("c.value") != 0).alias("status"))


def rank_ties(clean: DataFrame) -> DataFrame:
    """(year, national_rank) pairs of provinces held by more than one row, as a warning."""
    prov = clean.where((F.col("row_type") == "province_city") & F.col("national_rank").isNotNull())
    pairs = prov.groupBy("year", "national_rank").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return pairs.agg(F.count(F.lit(1)).alias("v")).select(*_one_value(F.col("v"), "warn"))


def cagr_range(growth: DataFrame, column: str = "cagr_2005_2024_pct",
               low: float = -10.0, high: float = 50.0) -> DataFrame:
    """Extreme compound growth counts and min/max/mean; NaN sorts above every number, so
    it counts as extreme positive and turns max and mean into NaN."""
    c = F.col(column)
    rows = growth.where(c.isNotNull())
    agg = rows.agg(F.count_if(c < low).alias("extreme_negative"), F.count_if(c > high).alias("extreme_positive"),
                   F.min(c).alias("min_cagr"), F.max(c).alias("max_cagr"), F.avg(c).alias("avg_cagr"))
    bad = (F.col("extreme_negative") > 0) | (F.col("extreme_positive") > 0)
    return agg.select(F.col("extreme_negative").cast("long"), F.col("extreme_positive").cast("long"),
                      "min_cagr", "max_cagr", "avg_cagr", _status(bad, "warn").alias("status"))


def rolling_bounds(clean: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Rolling averages outside the min/max of their own three-row window (windows over
    rows with both values present, per entity)."""
    rows = clean.where(F.col("rolling_3yr_avg").isNotNull() & F.col("amount_millions").isNotNull())
    w = Window.partitionBy("particulars").orderBy("year").rowsBetween(-2, 0)
    amount = F.col("amount_millions")
    bounded = rows.select("rolling_3yr_avg", F.min(amount).over(w).alias("lo"), F.max(amount).over(w).alias("hi"))
    bad = (F.col("rolling_3yr_avg") > F.col("hi") + tolerance) | (F.col("rolling_3yr_avg") < F.col("lo") - tolerance)
    return bounded.agg(F.count_if(bad).alias("v")).select(*_one_value(F.col("v")))


def bucket_coverage(clean: DataFrame, p: PanelParams = DEFAULT_PANEL) -> DataFrame:
    """Rows per expected five-year period; a period with no rows fails."""
    labels = [b[0] for b in p.buckets]
    agg = clean.agg(*[F.count_if(F.col("decade_bucket") == F.lit(lbl)).alias(f"_b{i}") for i, lbl in enumerate(labels)])
    parts = [F.struct(F.lit(lbl).alias("decade_bucket"), F.col(f"_b{i}").alias("rows")) for i, lbl in enumerate(labels)]
    return agg.select(F.explode(F.array(*parts)).alias("c")).select(
        "c.decade_bucket", F.col("c.rows").cast("long").alias("rows"),
        _status(F.col("c.rows") == 0).alias("status"))


def kpi_reconcile(kpi: DataFrame, clean: DataFrame, p: PanelParams = DEFAULT_PANEL,
                  tolerance: float = 0.01) -> DataFrame:
    """Years whose KPI net total differs from the clean panel's net total row."""
    net = clean.where(F.col("particulars") == p.net_label).select("year", "amount_millions")
    joined = kpi.select("year", "net_collection").join(net, "year")
    agg = joined.agg(F.count_if(F.abs(F.col("net_collection") - F.col("amount_millions")) > tolerance).alias("v"))
    return agg.select(*_one_value(F.col("v")))


def event_drop(impact: DataFrame, p: PanelParams = DEFAULT_PANEL, tolerance: float = 0.01) -> DataFrame:
    """Event-table rows whose stored drop differs from one recomputed from the stored
    pre-event and event columns."""
    drop = F.col(f"pct_drop_{p.event_year}")
    pre, ev = F.col(f"y{p.pre_event_year}"), F.col(f"y{p.event_year}")
    recomputed = F.round(F.when(pre.isNotNull() & (pre != 0) & ev.isNotNull(), (ev - pre) / pre * F.lit(100.0)), 2)
    rows = impact.where(drop.isNotNull())
    agg = rows.agg(F.count_if(recomputed.isNotNull() & (F.abs(drop - recomputed) > tolerance)).alias("v"))
    return agg.select(*_one_value(F.col("v")))


def table_presence(spark: SparkSession, written: DataFrame,
                   minima: Sequence[tuple[str, int, int]] = EXPORT_MINIMA) -> DataFrame:
    """Presence, rows and bytes of exported tables against their minima.

    ``written`` has (table_name, present, row_count, bytes) per table found on disk."""
    mins = spark.createDataFrame(list(minima), "table_name string, min_rows long, min_bytes long")
    j = mins.join(F.broadcast(written), "table_name", "left")
    present = F.coalesce(F.col("present"), F.lit(False))
    status = (F.when(~present | (F.col("row_count") < F.col("min_rows")), "fail")
              .when(F.col("bytes") < F.col("min_bytes"), "warn").otherwise("pass"))
    return j.select("table_name", present.alias("present"),
                    F.when(present, F.col("row_count")).cast("long").alias("row_count"), status.alias("status"))


def suite_summary(checks: DataFrame) -> DataFrame:
    """Passed, warned and failed counts of a suite and its verdict with an exit status."""
    agg = checks.agg(F.count_if(F.col("status") == "pass").alias("passed"),
                     F.count_if(F.col("status") == "warn").alias("warned"),
                     F.count_if(F.col("status") == "fail").alias("failed"))
    verdict = F.when(F.col("failed") > 0, "FAIL").when(F.col("warned") > 0, "PASS_WITH_WARNINGS").otherwise("PASS")
    return agg.select("passed", "warned", "failed", verdict.alias("verdict"),
                      F.when(F.col("failed") > 0, 1).otherwise(0).alias("exit_status"))


# ---------------------------------------------------------------- customer assertions

ASSERTION_SCHEMA = T.StructType([
    T.StructField("check", T.StringType()), T.StructField("value", T.LongType()),
    T.StructField("expected", T.LongType()), T.StructField("op", T.StringType()),
    T.StructField("ok", T.BooleanType())])


def _compare(value: Column, expected: Column, op: str) -> Column:
    return {"=": value == expected, "<=": value <= expected, ">": value > expected,
            ">=": value >= expected, "<": value < expected}[op]


def customer_assertions(clean: DataFrame, raw: DataFrame, run_date: dt.date | None = None,
                        params: CustomerParams = DEFAULT_CUSTOMERS) -> DataFrame:
    """Pre-export assertions over the cleaned (C) and raw (R) customer tables, one row
    each with value, expectation, operator and result. Counts come from one aggregate
    per table plus one for repeated ids."""
    null_cols = [c for c in CUSTOMER_COLUMNS if c != "email"]
    run = F.lit(run_date) if run_date is not None else F.current_date()
    c_agg = clean.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in null_cols],
        F.count_if(F.col("revenue") < 0).alias("_neg_rev"),
        F.count_if(F.col("order_count") < 0).alias("_neg_orders"),
        F.count_if(F.col("status").isNotNull() & ~F.col("status").isin(list(params.statuses))).alias("_bad_status"),
        F.count_if(F.col("segment").isNotNull() & ~F.col("segment").isin(list(params.segments))).alias("_bad_segment"),
        F.count_if(F.col("signup_date") > run).alias("_future"),
        F.count_if(~F.coalesce(F.col("customer_id").rlike(params.id_pattern), F.lit(False))).alias("_bad_ids"))
    r_agg = raw.agg(F.count(F.lit(1)).alias("_raw_rows"))
    dup = clean.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1") \
        .agg(F.count(F.lit(1)).alias("_dup_ids"))
    one = c_agg.crossJoin(r_agg).crossJoin(dup)
    items: list[tuple[str, Column, Column, str]] = [
        *[(f"{c} nulls", F.col(f"_null_{c}"), F.lit(0), "=") for c in null_cols],
        ("rows <= raw", F.col("_rows"), F.col("_raw_rows"), "<="),
        ("rows > 0", F.col("_rows"), F.lit(0), ">"),
        ("rows >= minimum", F.col("_rows"), F.lit(params.min_rows), ">="),
        ("duplicate ids", F.col("_dup_ids"), F.lit(0), "="),
        ("negative revenue", F.col("_neg_rev"), F.lit(0), "="),
        ("negative order_count", F.col("_neg_orders"), F.lit(0), "="),
        ("bad status", F.col("_bad_status"), F.lit(0), "="),
        ("bad segment", F.col("_bad_segment"), F.lit(0), "="),
        ("future signup", F.col("_future"), F.lit(0), "="),
        ("malformed ids", F.col("_bad_ids"), F.lit(0), "="),
    ]
    parts = [F.struct(F.lit(name).alias("check"), v.cast("long").alias("value"), e.cast("long").alias("expected"),
                      F.lit(op).alias("op"), _compare(v.cast("long"), e.cast("long"), op).alias("ok"))
             for name, v, e, op in items]
    return one.select(F.explode(F.array(*parts)).alias("a")).select("a.*")


def assert_gate(report_rows: list, label: str = "export") -> None:
    """Raise GateError when any collected assertion row has ok = false."""
    failed = [r["check"] for r in report_rows if not r["ok"]]
    if failed:
        raise GateError(f"{label} blocked by {len(failed)} failed check(s): {', '.join(failed)}")
