"""Customer queries over a folder of input tables: each takes (spark, folder) and returns
a lazy DataFrame built from the raw customer rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import checks, customers
from ledgerline.sources.tables import read_table


def raw_customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "customer_rows")


def cleaned_customers(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    return customers.clean_customers(raw_customers(spark, folder), run_date)


def missing_by_column(spark: SparkSession, folder: str) -> DataFrame:
    """Null-or-blank counts per raw column."""
    return customers.missing_by_column(raw_customers(spark, folder))


def distinct_by_column(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct counts per raw column."""
    return customers.distinct_by_column(raw_customers(spark, folder))


def approx_distinct_by_column(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based distinct counts per raw column."""
    return customers.approx_distinct_by_column(raw_customers(spark, folder))


def customer_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of exactly repeated raw rows."""
    return customers.duplicate_rows(raw_customers(spark, folder))


def customer_duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids on more than one raw row."""
    return customers.duplicate_ids(raw_customers(spark, folder))


def uncastable_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Raw revenue texts that are present but not numbers."""
    return customers.uncastable_revenue(raw_customers(spark, folder))


def value_frequency(spark: SparkSession, folder: str, column: str = "segment") -> DataFrame:
    """Raw spellings of a categorical column with row counts."""
    return customers.value_frequency(raw_customers(spark, folder), column)


def row_distinctness(spark: SparkSession, folder: str) -> DataFrame:
    """Total, distinct and surplus raw rows."""
    return customers.row_distinctness(raw_customers(spark, folder))


def customer_audit(spark: SparkSession, folder: str) -> DataFrame:
    """All raw-table audits in one long report: (section, item, metric, value)."""
    raw = raw_customers(spark, folder)

    def part(section: str, df: DataFrame, item: str, metrics: list[str]) -> DataFrame:
        out = None
        for m in metrics:
            piece = df.select(F.lit(section).alias("section"), F.col(item).cast("string").alias("item"),
                              F.lit(m).alias("metric"), F.col(m).cast("long").alias("value"))
            out = piece if out is None else out.unionByName(piece)
        return out

    dup_rows = customers.duplicate_rows(raw).agg(F.count(F.lit(1)).alias("groups"),
                                                 F.coalesce(F.sum("copies"), F.lit(0)).alias("rows"))
    dup_ids = customers.duplicate_ids(raw).agg(F.count(F.lit(1)).alias("ids"),
                                               F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"))
    unc = customers.uncastable_revenue(raw).agg(F.count(F.lit(1)).alias("rows"))
    pieces = [
        part("missing", customers.missing_by_column(raw), "column_name", ["missing", "total_rows"]),
        part("distinct", customers.distinct_by_column(raw), "column_name", ["distinct_values"]),
        part("duplicate_rows", dup_rows.select(F.lit("all columns").alias("item"), "groups", "rows"),
             "item", ["groups", "rows"]),
        part("duplicate_ids", dup_ids.select(F.lit("customer_id").alias("item"), "ids", "rows"),
             "item", ["ids", "rows"]),
        part("uncastable_revenue", unc.select(F.lit("revenue").alias("item"), "rows"), "item", ["rows"]),
        *[part(f"spelling:{c}", customers.value_frequency(raw, c), "value", ["rows"])
          for c in ("segment", "status", "region")],
        part("distinctness", customers.row_distinctness(raw).select(F.lit("all columns").alias("item"), "*"),
             "item", ["total_rows", "distinct_rows", "surplus_rows"]),
    ]
    out = pieces[0]
    for piece in pieces[1:]:
        out = out.unionByName(piece)
    return out


def customer_clean(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """The cleaned, typed and imputed customer table. The run date (today if not given) stands in
    for missing signup dates."""
    return cleaned_customers(spark, folder, run_date)


def post_clean_null_report(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls left per column after cleaning and imputation."""
    return customers.post_clean_nulls(cleaned_customers(spark, folder))


def customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One-row profile of the cleaned customers."""
    return customers.customer_profile(cleaned_customers(spark, folder))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Ten highest-revenue customers."""
    return customers.top_customers(cleaned_customers(spark, folder))


def segment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and customers per segment."""
    return customers.segment_mix(cleaned_customers(spark, folder))


def region_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue share per customer region."""
    return customers.region_mix(cleaned_customers(spark, folder))


def segment_focus(spark: SparkSession, folder: str, segment: str = "ENTERPRISE") -> DataFrame:
    """Customers of one segment for the exception chart."""
    return customers.segment_focus(cleaned_customers(spark, folder), segment)


def upper_median_revenue(spark: SparkSession, folder: str, segment: str = "ENTERPRISE") -> DataFrame:
    """Upper median revenue of one segment."""
    return customers.upper_median(cleaned_customers(spark, folder), segment)


def median_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median revenue per segment."""
    return customers.median_by_segment(cleaned_customers(spark, folder))


def approx_median_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based median revenue per segment."""
    return customers.approx_median_by_segment(cleaned_customers(spark, folder))


def revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Portfolio concentration figures."""
    return customers.revenue_concentration(cleaned_customers(spark, folder))


def customer_assertions(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """Pre-export assertions over the cleaned customers."""
    raw = raw_customers(spark, folder)
    return checks.customer_assertions(customers.clean_customers(raw, run_date), raw, run_date)


def customer_rejects(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """Raw customer values that would block the export, for the source to correct."""
    return customers.rejects(raw_customers(spark, folder), run_date)
