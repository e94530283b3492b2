"""Dashboard queries over a folder of input tables: each takes (spark, folder) and an
optional filter choice; the defaults are the dashboard's opening view (no filters, the
amount metric, the last panel year)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import slices
from ledgerline.params import Filters
from ledgerline.plans.panel import enriched_panel
from ledgerline.sources.tables import read_table

OPENING_VIEW = Filters()


def region_list(spark: SparkSession, folder: str) -> DataFrame:
    """Region names for the region picker."""
    return slices.region_list(enriched_panel(spark, folder))


def trend_slice(spark: SparkSession, folder: str, f: Filters = OPENING_VIEW) -> DataFrame:
    """Net national total and mean growth per year."""
    return slices.trend(enriched_panel(spark, folder), f)


def region_totals_slice(spark: SparkSession, folder: str, f: Filters = OPENING_VIEW) -> DataFrame:
    """Total collections per region, largest first."""
    return slices.region_totals(enriched_panel(spark, folder), f)


def top_provinces_slice(spark: SparkSession, folder: str, f: Filters = OPENING_VIEW) -> DataFrame:
    """The fifteen largest provinces."""
    return slices.top_provinces(enriched_panel(spark, folder), f)


def region_year_metric(spark: SparkSession, folder: str, f: Filters = OPENING_VIEW) -> DataFrame:
    """One metric per region and year."""
    return slices.region_year_metric(enriched_panel(spark, folder), f)


def heatmap_pivot(spark: SparkSession, folder: str, f: Filters = OPENING_VIEW) -> DataFrame:
    """Region-by-year heat map table."""
    return slices.heatmap_pivot(region_year_metric(spark, folder, f))


def heatmap_scale(spark: SparkSession, folder: str, f: Filters = OPENING_VIEW) -> DataFrame:
    """Heat map shading intensities."""
    return slices.heatmap_scale(region_year_metric(spark, folder, f), f.metric)


def yoy_series_slice(spark: SparkSession, folder: str, f: Filters = OPENING_VIEW) -> DataFrame:
    """Growth per region and year."""
    return slices.yoy_series(enriched_panel(spark, folder), f)


def yoy_series_grid(spark: SparkSession, folder: str, f: Filters = OPENING_VIEW) -> DataFrame:
    """Growth lines filled into a full region-by-year grid."""
    return slices.yoy_grid(yoy_series_slice(spark, folder, f))


def province_rankings_tiers(spark: SparkSession, folder: str, f: Filters = OPENING_VIEW) -> DataFrame:
    """The 25 largest provinces with position and tier."""
    return slices.rankings(enriched_panel(spark, folder), f)


def kpi_card(spark: SparkSession, folder: str, year: int = 2024) -> DataFrame:
    """KPI card of one year."""
    return slices.kpi_card(enriched_panel(spark, folder), year)


def filtered_extract(spark: SparkSession, folder: str, f: Filters = OPENING_VIEW) -> DataFrame:
    """The filtered slice of the enriched panel."""
    return slices.extract(enriched_panel(spark, folder), f)


def map_data(spark: SparkSession, folder: str, f: Filters = OPENING_VIEW) -> DataFrame:
    """Map layer with scale and coordinates."""
    return slices.map_data(enriched_panel(spark, folder), read_table(spark, folder, "region_catalog"), f)


def region_share_of_slice(spark: SparkSession, folder: str, f: Filters = OPENING_VIEW) -> DataFrame:
    """Each region's share of the filtered regional total."""
    return slices.share_of_slice(region_totals_slice(spark, folder, f))
