"""Panel queries over a folder of input tables: each takes (spark, folder) and returns a
lazy DataFrame built from the collections feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import aggregates, enrich, panel
from ledgerline.params import DEFAULT_PANEL, PanelParams
from ledgerline.sources.tables import read_table


def loaded_panel(spark: SparkSession, folder: str) -> DataFrame:
    return panel.load_panel(read_table(spark, folder, "collection_records"))


def enriched_panel(spark: SparkSession, folder: str, p: PanelParams = DEFAULT_PANEL) -> DataFrame:
    return enrich.enrich_panel(loaded_panel(spark, folder), p)


def cleaned_panel(spark: SparkSession, folder: str, p: PanelParams = DEFAULT_PANEL) -> DataFrame:
    return enrich.clean_panel(loaded_panel(spark, folder), p)


def panel_measures(spark: SparkSession, folder: str, p: PanelParams = DEFAULT_PANEL) -> DataFrame:
    """Clean-panel rows without ranks, for the aggregates that do not read them."""
    return enrich.clean_measures(loaded_panel(spark, folder), p)


def panel_load(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed panel: one record per (particulars, year)."""
    return loaded_panel(spark, folder)


def panel_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Entity-year keys delivered under two or more records."""
    return panel.duplicate_keys(read_table(spark, folder, "collection_records"))


def panel_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The loaded panel with the newest correction per key merged in."""
    return panel.upsert_panel(loaded_panel(spark, folder), read_table(spark, folder, "collection_updates"))


def panel_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Panel rows with previous value, national total, growth, share and flags."""
    return enriched_panel(spark, folder)


def clean_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The clean panel (collections_clean)."""
    return cleaned_panel(spark, folder)


def province_rank_view(spark: SparkSession, folder: str) -> DataFrame:
    """Provinces ranked among provinces only."""
    return enrich.province_rank_view(enriched_panel(spark, folder))


def derived_population(spark: SparkSession, folder: str) -> DataFrame:
    """How many clean-panel rows carry each derived column."""
    return enrich.derived_population(cleaned_panel(spark, folder))


def panel_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row overview of the loaded panel."""
    return panel.panel_summary(loaded_panel(spark, folder))


def panel_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Entities and records per row class."""
    return panel.class_counts(loaded_panel(spark, folder))


def region_year_view(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded province totals per region and year."""
    return panel.region_year_view(loaded_panel(spark, folder))


def national_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly net, gross and refund totals (agg_national_trend)."""
    return aggregates.national_trend(panel_measures(spark, folder))


def region_year_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Province totals and distribution per region and year (agg_region_year)."""
    return aggregates.region_year_summary(panel_measures(spark, folder))


def province_rank_table(spark: SparkSession, folder: str) -> DataFrame:
    """Province rows with ranks for ranking charts (agg_province_rank)."""
    return aggregates.province_rank_table(cleaned_panel(spark, folder))


def period_bucket_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per entity and five-year period summary (agg_decade)."""
    return aggregates.period_bucket_summary(panel_measures(spark, folder))


def event_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Event-year drop and recovery per entity (agg_covid_impact)."""
    return aggregates.event_impact(panel_measures(spark, folder))


def growth_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compound growth over the panel per entity (agg_cagr)."""
    return aggregates.growth_summary(panel_measures(spark, folder))


def kpi_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """One KPI row per year (agg_kpi_by_year)."""
    return aggregates.kpi_by_year(panel_measures(spark, folder))


def region_yoy_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Region rows for the region-by-year heat map (agg_yoy_heatmap)."""
    return aggregates.region_yoy_heatmap(panel_measures(spark, folder))


def event_impact_view(spark: SparkSession, folder: str) -> DataFrame:
    """Light event view over the loaded panel."""
    return aggregates.event_impact_view(loaded_panel(spark, folder))


def validation_top_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Three spot lists for review."""
    clean = panel_measures(spark, folder)
    return aggregates.validation_top_lists(loaded_panel(spark, folder), aggregates.event_impact(clean),
                                           aggregates.growth_summary(clean))


def region_growth_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Provinces' contributions to their region's yearly change."""
    return aggregates.region_growth_contributions(enriched_panel(spark, folder))


def province_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Spread of each province's year-on-year growth, to flag unstable reporting units."""
    return aggregates.province_volatility(enriched_panel(spark, folder))


def region_concentration_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each region's yearly total held by its three largest provinces."""
    return aggregates.region_concentration_trend(enriched_panel(spark, folder))


def national_trend_view(spark: SparkSession, folder: str, p: PanelParams = DEFAULT_PANEL) -> DataFrame:
    """The net national total per year with its growth; also registered as the view
    ``v_national_trend`` for later queries of the session."""
    rows = enriched_panel(spark, folder, p).where(F.col("particulars") == p.net_label)
    view = rows.select("year", F.col("amount_millions").alias("net_collection"), "yoy_pct",
                       F.col("national_total").alias("gross_national")).orderBy("year")
    view.createOrReplaceTempView("v_national_trend")
    return view


def panel_head(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the enriched panel by year and particulars, for a look after a load."""
    return enriched_panel(spark, folder).orderBy("year", "particulars").limit(n)


def entity_restatement_history(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered records per entity and year in load order, to audit late corrections."""
    return panel.restatement_history(read_table(spark, folder, "collection_records"))


def entity_year_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Missing years inside each entity's series, where growth spans more than one year."""
    return panel.year_gaps(loaded_panel(spark, folder))


def entity_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Entities whose region or row class changes, which aggregate tables would split."""
    return panel.attribute_conflicts(loaded_panel(spark, folder))
