"""The pre-aggregated tables built from the clean panel, and the light views of the
loaded panel.

All of them are hash aggregates (partial per task, then one shuffle of small partial
results) or row filters of the clean panel; pivots over years are conditional
aggregates with an explicit year list, so no extra job is needed to find pivot values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.numbers import compound_growth_pct, pct_change
from ledgerline.functions.ranking import join_lookup, top_k, top_k_per_group
from ledgerline.operators.enrich import clean_measures
from ledgerline.params import DEFAULT_PANEL, PanelParams

ENTITY = ["particulars", "region", "row_type"]


def _r4(c: Column | str) -> Column:
    return F.round(F.col(c) if isinstance(c, str) else c, 4)


def _pick(label_col: str, label: str, value: str) -> Column:
    """Value of the row whose ``label_col`` equals ``label`` inside a group (keys are
    unique, so at most one row qualifies)."""
    return F.max(F.when(F.col(label_col) == F.lit(label), F.col(value)))


def _year_value(year: int, value: str = "amount_millions") -> Column:
    return F.max(F.when(F.col("year") == year, F.col(value)))


def national_trend(clean: DataFrame, p: PanelParams = DEFAULT_PANEL) -> DataFrame:
    """Per year: net, gross and refund totals with the net row's growth, change, rolling
    average and event flag."""
    def net(c: str) -> Column:
        return _pick("particulars", p.net_label, c)

    return clean.groupBy("year").agg(
        _r4(net("amount_millions")).alias("net_collection"),
        _r4(_pick("particulars", p.gross_label, "amount_millions")).alias("gross_collection"),
        _r4(F.abs(_pick("particulars", p.refund_label, "amount_millions"))).alias("tax_refund"),
        _r4(net("yoy_pct")).alias("net_yoy_pct"),
        _r4(net("yoy_change_millions")).alias("net_yoy_change"),
        _r4(net("rolling_3yr_avg")).alias("rolling_3yr_avg"),
        F.max(F.when(F.col("particulars") == p.net_label, F.col("is_covid_year").cast("int"))).cast("boolean")
        .alias("is_covid_year"),
    )


def region_year_summary(clean: DataFrame) -> DataFrame:
    """Per (region, year) of province rows: totals, distinct provinces, mean, max,
    smallest positive amount, mean growth, mean share and the event flag."""
    amount = F.col("amount_millions")
    return (clean.where(F.col("row_type") == "province_city")
            .groupBy("region", "year")
            .agg(_r4(F.sum(amount)).alias("total_amount"),
                 F.count_distinct("particulars").alias("province_count"),
                 _r4(F.avg(amount)).alias("avg_province_amount"),
                 _r4(F.max(amount)).alias("max_province_amount"),
                 _r4(F.min(F.when(amount > 0, amount))).alias("min_province_amount"),
                 _r4(F.avg("yoy_pct")).alias("avg_yoy_pct"),
                 _r4(F.avg("share_of_national_pct")).alias("avg_share_of_national"),
                 F.bool_or("is_covid_year").alias("is_covid_year")))


def province_rank_table(clean: DataFrame) -> DataFrame:
    """Province rows of the clean panel with rounded measures and both ranks."""
    return clean.where(F.col("row_type") == "province_city").select(
        "particulars", "region", "year",
        *[_r4(c).alias(c) for c in ("amount_millions", "yoy_pct", "yoy_change_millions", "rolling_3yr_avg",
                                    "share_of_national_pct", "vs_peer_avg")],
        "national_rank", "regional_rank", "is_covid_year", "is_flagship")


def period_bucket_summary(clean: DataFrame) -> DataFrame:
    """Per entity and five-year period: total, mean, mean growth, peak, positive trough
    and number of rows."""
    amount = F.col("amount_millions")
    return (clean.where(F.col("decade_bucket").isNotNull())
            .groupBy(*ENTITY, "decade_bucket")
            .agg(_r4(F.sum(amount)).alias("decade_total"),
                 _r4(F.avg(amount)).alias("decade_avg"),
                 _r4(F.avg("yoy_pct")).alias("decade_avg_yoy"),
                 _r4(F.max(amount)).alias("decade_peak"),
                 _r4(F.min(F.when(amount > 0, amount))).alias("decade_trough"),
                 F.count(F.lit(1)).alias("year_count")))


def _known_classes(df: DataFrame) -> DataFrame:
    return df.where(F.col("row_type").isin("region", "province_city", "summary"))


def event_impact(clean: DataFrame, p: PanelParams = DEFAULT_PANEL) -> DataFrame:
    """Per entity: amounts of the pivot years side by side, the event-year drop against
    the pre-event year, the recovery and whether the recovery year regained it. Ordered
    by the drop ascending, NULLs last."""
    pivot = _known_classes(clean).groupBy(*ENTITY).agg(
        *[_year_value(y).alias(f"_a{y}") for y in p.pivot_years])
    pre, ev, rec = (F.col(f"_a{y}") for y in (p.pre_event_year, p.event_year, p.recovery_year))
    out = pivot.select(
        *ENTITY,
        *[_r4(f"_a{y}").alias(f"y{y}") for y in p.pivot_years],
        pct_change(ev, pre, 2).alias(f"pct_drop_{p.event_year}"),
        pct_change(rec, pre, 2).alias(f"pct_recovery_vs_{p.pre_event_year}"),
        (rec >= pre).alias(f"recovered_by_{p.recovery_year}"),
    )
    return out.orderBy(F.col(f"pct_drop_{p.event_year}").asc_nulls_last(), *ENTITY)


def growth_summary(clean: DataFrame, p: PanelParams = DEFAULT_PANEL) -> DataFrame:
    """Per entity: first- and last-year amounts, compound growth over the panel's
    periods (NaN for a negative ratio) and absolute growth; ordered by growth
    descending, NULLs last."""
    agg = _known_classes(clean).groupBy(*ENTITY).agg(
        _year_value(p.first_year).alias("_first"), _year_value(p.last_year).alias("_last"))
    first, last = F.col("_first"), F.col("_last")
    cagr_name = f"cagr_{p.first_year}_{p.last_year}_pct"
    out = agg.select(
        *ENTITY,
        _r4(first).alias(f"amt_{p.first_year}"),
        _r4(last).alias(f"amt_{p.last_year}"),
        compound_growth_pct(last, first, F.lit(p.n_periods), 4).alias(cagr_name),
        _r4(last - first).alias("absolute_growth"),
    )
    return out.orderBy(F.col(cagr_name).desc_nulls_last(), *ENTITY)


def _largest(cond: Column, *fields: str) -> Column:
    """The row with the largest amount among rows meeting ``cond`` (NULL amounts last,
    ties to the smaller particulars), as a struct of ``fields``; NULL when none."""
    amount = F.col("amount_millions")
    key = F.struct(amount.isNull().alias("k0"), (-amount).alias("k1"), F.col("particulars").alias("k2"),
                   *[F.col(f).alias(f) for f in fields])
    return F.min(F.when(cond, key))


def kpi_by_year(clean: DataFrame, p: PanelParams = DEFAULT_PANEL) -> DataFrame:
    """One KPI row per year with a net total row: net and its growth, gross, refund, net
    check, top region (excluded entity left out) and top province. One aggregate over
    the year, so tops are picked by partial min-of-struct, never by a per-year sort."""
    def net(c: str) -> Column:
        return _pick("particulars", p.net_label, c)

    is_region = (F.col("row_type") == "region") & (F.col("particulars") != p.excluded_entity)
    agg = clean.groupBy("year").agg(
        F.max(F.when(F.col("particulars") == p.net_label, F.lit(1))).alias("_has_net"),
        net("amount_millions").alias("net_collection"),
        net("yoy_pct").alias("net_yoy_pct"),
        net("yoy_change_millions").alias("net_yoy_change"),
        net("rolling_3yr_avg").alias("net_rolling_3yr"),
        _pick("particulars", p.gross_label, "amount_millions").alias("gross_collection"),
        F.coalesce(F.abs(_pick("particulars", p.refund_label, "amount_millions")), F.lit(0.0)).alias("tax_refund"),
        _largest(is_region, "region", "amount_millions").alias("_top_region"),
        _largest(F.col("row_type") == "province_city", "particulars", "amount_millions", "region")
        .alias("_top_province"),
    )
    return agg.where(F.col("_has_net").isNotNull()).select(
        "year", "net_collection", "net_yoy_pct", "net_yoy_change", "net_rolling_3yr", "gross_collection",
        "tax_refund",
        _r4(F.col("gross_collection") - F.col("tax_refund")).alias("net_check"),
        F.col("_top_region.region").alias("top_region"),
        F.col("_top_region.amount_millions").alias("top_region_amount"),
        F.col("_top_province.particulars").alias("top_province"),
        F.col("_top_province.amount_millions").alias("top_province_amount"),
        F.col("_top_province.region").alias("top_province_region"),
        F.col("year").isin(list(p.event_years)).alias("is_covid_year"),
    )


def refresh_kpis(kpis: DataFrame, merged: DataFrame, changed: DataFrame, p: PanelParams = DEFAULT_PANEL) -> DataFrame:
    """``kpis`` brought up to date after the rows ``changed`` (particulars, year) were merged into the
    panel. Only the years that they touch are worked out again, from these years' rows and the few
    net totals. A corrected net total also moves the growth and averages of all later years."""
    touched = changed.agg(F.collect_set("year").alias("years"), F.min(F.when(F.col("particulars") == p.net_label, F.col("year"))).alias("net")).first()
    years = set(touched["years"])
    if touched["net"] is not None:
        years |= {r["year"] for r in merged.where((F.col("particulars") == p.net_label) & (F.col("year") > touched["net"])).select("year").collect()}
    needed = merged.where(F.col("year").isin(*years) | (F.col("particulars") == p.net_label))
    fresh = kpi_by_year(clean_measures(needed, p), p).where(F.col("year").isin(*years))
    return kpis.where(~F.col("year").isin(*years)).unionByName(fresh)


def region_yoy_heatmap(clean: DataFrame, p: PanelParams = DEFAULT_PANEL) -> DataFrame:
    """Region rows after the first panel year with rounded amount, growth and change."""
    return clean.where((F.col("row_type") == "region") & (F.col("year") > p.first_year)).select(
        F.col("particulars").alias("region_name"), "region", "year",
        _r4("amount_millions").alias("amount_millions"), _r4("yoy_pct").alias("yoy_pct"),
        _r4("yoy_change_millions").alias("yoy_change_millions"), "is_covid_year")


def event_impact_view(panel: DataFrame, p: PanelParams = DEFAULT_PANEL) -> DataFrame:
    """Light event view of the loaded panel: region and province rows with the four
    event-period amounts unrounded, the drop and the recovery."""
    y_pre, y_ev, y_after, y_rec = p.light_event_years
    pivot = (panel.where(F.col("row_type").isin("region", "province_city"))
             .groupBy(*ENTITY)
             .agg(_year_value(y_pre).alias(f"pre_covid_{y_pre}"),
                  _year_value(y_ev).alias(f"covid_{y_ev}"),
                  _year_value(y_after).alias(f"covid_{y_after}"),
                  _year_value(y_rec).alias(f"recovery_{y_rec}")))
    pre = F.col(f"pre_covid_{y_pre}")
    return pivot.select(
        "*", pct_change(F.col(f"covid_{y_ev}"), pre, 2).alias(f"pct_drop_{y_ev}"),
        pct_change(F.col(f"recovery_{y_rec}"), pre, 2).alias(f"pct_recovery_vs_{y_pre}"))


def validation_top_lists(panel: DataFrame, impact: DataFrame, growth: DataFrame,
                         p: PanelParams = DEFAULT_PANEL) -> DataFrame:
    """Three review lists: top five provinces of the last year, the three hardest-hit
    regions and the three fastest-growing provinces; ties to the smaller particulars."""
    drop = f"pct_drop_{p.event_year}"
    cagr = f"cagr_{p.first_year}_{p.last_year}_pct"
    tops = panel.where((F.col("row_type") == "province_city") & (F.col("year") == p.last_year)
                       & F.col("amount_millions").isNotNull()) \
        .select("particulars", "region", F.col("amount_millions").alias("value"))
    hit = impact.where((F.col("row_type") == "region") & F.col(drop).isNotNull()) \
        .select("particulars", "region", F.col(drop).alias("value"))
    fast = growth.where((F.col("row_type") == "province_city") & F.col(cagr).isNotNull() & ~F.isnan(cagr)) \
        .select("particulars", "region", F.col(cagr).alias("value"))
    lists = [
        (f"top_provinces_{p.last_year}", top_k(tops, [F.col("value").desc(), F.col("particulars")], 5)),
        ("hardest_hit_regions", top_k(hit, [F.col("value").asc(), F.col("particulars")], 3)),
        ("fastest_provinces", top_k(fast, [F.col("value").desc(), F.col("particulars")], 3)),
    ]
    out = None
    for name, df in lists:
        part = df.select(F.lit(name).alias("list_name"), F.col("position").cast("int").alias("position"),
                         "particulars", "region", "value")
        out = part if out is None else out.unionByName(part)
    return out


def region_growth_contributions(enriched: DataFrame) -> DataFrame:
    """Each province's part of its region's yearly change: change = amount − previous
    amount, region_change = the sum of its provinces' changes that year, contribution_pct
    = round(change / region_change × 100, 2) (NULL when either is NULL or the region
    change is 0). The per-(region, year) sums are a small lookup joined back."""
    prov = enriched.where((F.col("row_type") == "province_city") & F.col("prev_amount").isNotNull()) \
        .select("region", "year", "particulars", (F.col("amount_millions") - F.col("prev_amount")).alias("change"))
    sums = prov.groupBy("region", "year").agg(F.sum("change").alias("region_change"))
    out = join_lookup(prov, sums, ["region", "year"])
    share = F.when(F.col("region_change") != 0, F.col("change") / F.col("region_change") * F.lit(100.0))
    return out.select("region", "year", "particulars", F.round("change", 6).alias("change"),
                      F.round("region_change", 6).alias("region_change"),
                      F.round(share, 2).alias("contribution_pct"))


def province_volatility(enriched: DataFrame) -> DataFrame:
    """Per province or city (particulars, region): how many years carry a growth figure,
    the sample standard deviation of year-on-year growth (round 4), the worst drop and the
    best rise (round 2); NULL where there are too few figures. One partial aggregate."""
    yoy = F.col("yoy_pct")
    return (enriched.where(F.col("row_type") == "province_city")
            .groupBy("particulars", "region")
            .agg(F.count(yoy).alias("growth_years"),
                 F.round(F.stddev_samp(yoy), 4).alias("yoy_stddev"),
                 F.round(F.min(yoy), 2).alias("worst_drop_pct"),
                 F.round(F.max(yoy), 2).alias("best_rise_pct")))


def region_concentration_trend(enriched: DataFrame, k: int = 3) -> DataFrame:
    """Per (region, year) of province rows: the total, the sum of the k largest amounts
    (ties to the smaller particulars) and their share of the total, round 2 (NULL when
    the total is NULL or 0). The top k per group come from a bounded per-group top-k, the
    totals from a partial aggregate; both are keyed by (region, year)."""
    prov = enriched.where((F.col("row_type") == "province_city") & F.col("amount_millions").isNotNull()) \
        .select("region", "year", "particulars", "amount_millions")
    totals = prov.groupBy("region", "year").agg(F.sum("amount_millions").alias("region_total"),
                                                F.count(F.lit(1)).alias("provinces"))
    tops = top_k_per_group(prov, ["region", "year"], [F.col("amount_millions").desc(), F.col("particulars")], k) \
        .groupBy("region", "year").agg(F.sum("amount_millions").alias(f"top{k}_total"))
    out = join_lookup(totals, tops, ["region", "year"])
    share = F.when(F.col("region_total") != 0, F.col(f"top{k}_total") / F.col("region_total") * F.lit(100.0))
    return out.select("region", "year", "provinces", F.round("region_total", 4).alias("region_total"),
                      F.round(f"top{k}_total", 4).alias(f"top{k}_total"), F.round(share, 2).alias(f"top{k}_share_pct"))
