"""Dashboard slice queries over the enriched panel, driven by one filter choice.

Filters become one Column predicate, so Catalyst pushes the year and region bounds into
the scan. Per-slice totals, scales and shares use one-row aggregates broadcast back to
the few result rows instead of un-partitioned windows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.ranking import top_k
from ledgerline.functions.text import strip_ws
from ledgerline.params import DEFAULT_PANEL, Filters, PanelParams

METRICS = ("amount_millions", "yoy_pct", "share_of_national_pct")
DEFAULT_CENTRE = (12.8797, 121.774)


def filter_predicate(f: Filters, use_row_types: bool = True) -> Column:
    """AND of the set parts of a filter choice; unset parts (0, None, empty) are skipped."""
    parts: list[Column] = []
    if f.year_min:
        parts.append(F.col("year") >= F.lit(f.year_min))
    if f.year_max:
        parts.append(F.col("year") <= F.lit(f.year_max))
    if f.region:
        parts.append(F.col("region") == F.lit(f.region))
    if use_row_types and f.row_types:
        parts.append(F.col("row_type").isin(list(f.row_types)))
    return reduce(lambda a, b: a & b, parts, F.lit(True))


def _regions_only(panel: DataFrame, p: PanelParams) -> Column:
    return (F.col("row_type") == "region") & (F.col("particulars") != p.excluded_entity)


def region_list(panel: DataFrame) -> DataFrame:
    """Distinct non-null regions of region rows, in code point order."""
    return (panel.where((F.col("row_type") == "region") & F.col("region").isNotNull())
            .select("region").distinct().orderBy("region"))


def trend(panel: DataFrame, f: Filters = Filters(), p: PanelParams = DEFAULT_PANEL) -> DataFrame:
    """Net national total and mean growth per year within the filters (row classes are
    ignored; the net rows carry the summary region, so any other region empties it)."""
    rows = panel.where((F.col("particulars") == p.net_label) & filter_predicate(f, use_row_types=False))
    return rows.groupBy("year").agg(F.sum("amount_millions").alias("amount"), F.avg("yoy_pct").alias("avg_yoy"))


def region_totals(panel: DataFrame, f: Filters = Filters(), p: PanelParams = DEFAULT_PANEL) -> DataFrame:
    """Total per region of region rows within the filters, largest first."""
    rows = panel.where(filter_predicate(f) & _regions_only(panel, p))
    return (rows.groupBy("region").agg(F.sum("amount_millions").alias("total"))
            .orderBy(F.col("total").desc_nulls_last(), F.col("region")))


def top_provinces(panel: DataFrame, f: Filters = Filters(), k: int = 15) -> DataFrame:
    """The k provinces with the largest total within the filters."""
    rows = panel.where(filter_predicate(f) & (F.col("row_type") == "province_city"))
    per = rows.groupBy("particulars").agg(F.sum("amount_millions").alias("total"))
    head = top_k(per, [F.col("total").desc_nulls_last(), F.col("particulars")], k)
    return head.select(F.col("position").cast("int").alias("position"), "particulars", "total")


def _metric_agg(metric: str) -> Column:
    if metric not in METRICS:
        raise ValueError(f"unknown metric: {metric}")
    return F.sum(metric) if metric == "amount_millions" else F.avg(metric)


def region_year_metric(panel: DataFrame, f: Filters = Filters(), p: PanelParams = DEFAULT_PANEL) -> DataFrame:
    """One metric per (region row, year) within the year and region filters."""
    rows = panel.where(filter_predicate(f, use_row_types=False) & _regions_only(panel, p))
    return rows.groupBy(F.col("particulars").alias("region"), "year").agg(_metric_agg(f.metric).alias("value"))


def heatmap_pivot(metric_rows: DataFrame, p: PanelParams = DEFAULT_PANEL) -> DataFrame:
    """One row per region, one column per panel year (explicit list: no value scan)."""
    return metric_rows.groupBy("region").agg(
        *[F.max(F.when(F.col("year") == y, F.col("value"))).alias(f"y{y}") for y in p.years])


def heatmap_scale(metric_rows: DataFrame, metric: str = "amount_millions") -> DataFrame:
    """Shading intensity per value: signed caps for growth, min-max otherwise."""
    bounds = metric_rows.agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    v = F.col("value")
    if metric == "yoy_pct":
        intensity = F.when(v < 0, F.least(F.lit(0.85), F.abs(v) / 25 * 0.85)) \
            .otherwise(F.least(F.lit(0.85), v / 35 * 0.85))
    else:
        t = F.when(F.col("_hi") == F.col("_lo"), F.lit(0.5)).otherwise((v - F.col("_lo")) / (F.col("_hi") - F.col("_lo")))
        intensity = F.lit(0.15) + F.lit(0.75) * t
    return metric_rows.crossJoin(F.broadcast(bounds)).select(
        "region", "year", "value", F.when(v.isNotNull(), intensity).alias("intensity"))


def yoy_series(panel: DataFrame, f: Filters = Filters(), p: PanelParams = DEFAULT_PANEL) -> DataFrame:
    """Growth per region row and year after the first filtered year."""
    after = f.year_min if f.year_min else p.first_year
    rows = panel.where(filter_predicate(f, use_row_types=False) & _regions_only(panel, p) & (F.col("year") > after))
    return rows.select(F.col("particulars").alias("region"), "year", "yoy_pct").orderBy("region", "year")


def yoy_grid(series: DataFrame) -> DataFrame:
    """Every (year, region) pair of the years and regions present, gaps as NULL. The grid
    is the product of two distinct lists; the year list is no longer than the panel has years."""
    regions = series.select("region").distinct()
    years = F.broadcast(series.select("year").distinct())
    grid = regions.crossJoin(years)
    values = series.select("year", "region", "yoy_pct")
    return grid.join(values, ["year", "region"], "left").select("year", "region", "yoy_pct")


def rankings(panel: DataFrame, f: Filters = Filters(), k: int = 25) -> DataFrame:
    """The k largest provinces within the filters with mean growth, position and tier."""
    rows = panel.where(filter_predicate(f) & (F.col("row_type") == "province_city"))
    per = rows.groupBy("particulars", "region").agg(F.sum("amount_millions").alias("total"),
                                                    F.avg("yoy_pct").alias("avg_yoy"))
    head = top_k(per, [F.col("total").desc_nulls_last(), F.col("particulars"), F.col("region").asc_nulls_first()], k)
    pos = F.col("position")
    tier = F.when(pos <= 3, "top_3").when(pos <= 10, "top_10").otherwise("rest")
    return head.select(pos.cast("int").alias("position"), "particulars", "region", "total", "avg_yoy",
                       tier.alias("tier"))


def kpi_card(panel: DataFrame, year: int = 2024, p: PanelParams = DEFAULT_PANEL) -> DataFrame:
    """KPI card of one year: net, previous-year net, refund, gross, top region and net
    growth, from one aggregate over the two years' rows."""
    rows = panel.where(F.col("year").isin(year, year - 1))
    this = F.col("year") == year
    amount = F.col("amount_millions")

    def total(label: str, cond: Column) -> Column:
        return F.sum(F.when(cond & (F.col("particulars") == label), amount))

    is_region = this & (F.col("row_type") == "region") & (F.col("particulars") != p.excluded_entity)
    key = F.struct(amount.isNull().alias("k0"), (-amount).alias("k1"), F.col("particulars").alias("k2"))
    agg = rows.agg(
        total(p.net_label, this).alias("net_total"),
        total(p.net_label, F.col("year") == year - 1).alias("prev_net_total"),
        total(p.refund_label, this).alias("tax_refund"),
        total(p.gross_label, this).alias("gross_total"),
        F.min(F.when(is_region, key)).alias("_top"))
    net, prev = F.col("net_total"), F.col("prev_net_total")
    yoy = F.when(net.isNotNull() & prev.isNotNull() & (net != 0) & (prev != 0), (net - prev) / prev * F.lit(100.0))
    return agg.select(F.lit(year).alias("year"), "net_total", "prev_net_total", "tax_refund", "gross_total",
                      F.col("_top.k2").alias("top_region"), yoy.alias("net_yoy_pct"))


EXTRACT_COLUMNS = ["particulars", "region", "row_type", "year", "amount_millions", "yoy_pct", "share_of_national_pct"]


def extract(panel: DataFrame, f: Filters = Filters()) -> DataFrame:
    """The filtered slice's seven columns, ordered by year, region, particulars."""
    return panel.where(filter_predicate(f)).select(*EXTRACT_COLUMNS) \
        .orderBy("year", F.col("region").asc_nulls_first(), "particulars")


def _coordinates(catalog: DataFrame) -> DataFrame:
    """One row holding the catalog entries with coordinates, in region_id order."""
    with_coords = catalog.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return with_coords.agg(F.sort_array(F.collect_list(F.struct("region_id", "region_name", "lat", "lon")))
                           .alias("_places"))


def attach_coordinates(df: DataFrame, catalog: DataFrame, default: tuple[float, float] = DEFAULT_CENTRE) -> DataFrame:
    """lat/lon per region: exact catalog name, else the first catalog name (by region_id)
    containing or contained in the region (case-insensitive), else the default centre."""
    x = df.crossJoin(F.broadcast(_coordinates(catalog)))
    name = strip_ws(F.col("region"))
    low = F.lower(F.col("region"))
    exact = F.get(F.filter("_places", lambda e: e["region_name"] == name), 0)
    fuzzy = F.get(F.filter("_places", lambda e: (F.instr(F.lower(e["region_name"]), low) > 0)
                           | (F.instr(low, F.lower(e["region_name"])) > 0)), 0)
    hit = F.coalesce(exact, fuzzy)
    return x.withColumns({"lat": F.coalesce(hit["lat"], F.lit(default[0])),
                          "lon": F.coalesce(hit["lon"], F.lit(default[1]))}).drop("_places")


def map_data(panel: DataFrame, catalog: DataFrame, f: Filters = Filters(), p: PanelParams = DEFAULT_PANEL) -> DataFrame:
    """Map layer: one metric per region row with year coverage, a positive-range scale and
    coordinates. The positive range is a one-row aggregate broadcast back."""
    rows = panel.where(filter_predicate(f, use_row_types=False) & _regions_only(panel, p))
    per = rows.groupBy(F.col("particulars").alias("region")).agg(
        F.coalesce(_metric_agg(f.metric), F.lit(0.0)).alias("value"),
        F.count_distinct("year").alias("year_count"),
        F.min("year").alias("from_year"), F.max("year").alias("to_year"))
    positive = F.when(F.col("value") > 0, F.col("value"))
    bounds = per.agg(F.min(positive).alias("_lo"), F.max(positive).alias("_hi")).where(F.col("_lo").isNotNull())
    x = per.crossJoin(F.broadcast(bounds))
    if f.metric == "amount_millions":
        x = x.where(F.col("value") > 0)
    span = F.when(F.col("_hi") - F.col("_lo") == 0, F.lit(1.0)).otherwise(F.col("_hi") - F.col("_lo"))
    x = x.withColumn("t", (F.col("value") - F.col("_lo")) / span).drop("_lo", "_hi")
    return attach_coordinates(x, catalog).select("region", "value", "year_count", "from_year", "to_year",
                                                 "t", "lat", "lon")


def share_of_slice(totals: DataFrame) -> DataFrame:
    """Each region's share of the sum of non-null totals (one-row sum broadcast back)."""
    s = totals.agg(F.sum("total").alias("_sum"))
    share = F.when(F.col("total").isNotNull() & (F.col("_sum") != 0),
                   F.round(F.col("total") / F.col("_sum") * F.lit(100.0), 1))
    return totals.crossJoin(F.broadcast(s)).select("region", "total", share.alias("share_pct"))
