"""Panel enrichment: growth, share, rolling, base growth, buckets, ranks and peer gaps.

Per-entity columns come from windows partitioned by particulars (an entity has one row
per year, so these partitions stay small). Per-year and per-class values come from small
aggregate tables joined back, and ranks over a year or a region use ``ranks_desc``,
which sorts by range, so no window is ever partitioned by a low-cardinality key alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.numbers import pct_change, safe_div
from ledgerline.functions.ranking import join_lookup, ranks_desc
from ledgerline.params import DEFAULT_PANEL, PanelParams
from ledgerline.session import materialize, shuffle_partitions

ENRICHED_COLUMNS = ["particulars", "region", "row_type", "year", "amount_millions", "prev_amount",
                    "national_total", "yoy_pct", "share_of_national_pct", "is_covid_year", "is_flagship"]

CLEAN_COLUMNS = ["particulars", "region", "row_type", "year", "amount_millions", "prev_amount",
                 "national_total", "yoy_pct", "share_of_national_pct", "is_covid_year", "is_flagship",
                 "rolling_3yr_avg", "cagr_from_base", "decade_bucket", "is_lts", "yoy_change_millions",
                 "regional_rank", "national_rank", "vs_peer_avg"]

DERIVED_COLUMNS = ["prev_amount", "national_total", "yoy_pct", "share_of_national_pct", "rolling_3yr_avg",
                   "cagr_from_base", "decade_bucket", "yoy_change_millions", "regional_rank",
                   "national_rank", "vs_peer_avg"]



def national_totals(panel: DataFrame, p: PanelParams = DEFAULT_PANEL) -> DataFrame:
    """(year, national_total): the rounded amount of the net total row of each year."""
    return (panel.where(F.col("particulars") == p.net_label)
            .select("year", F.round("amount_millions", 6).alias("national_total")))


def _with_entity_windows(panel: DataFrame, totals: DataFrame, p: PanelParams, keep: Sequence[str] = (),
                         by_range: bool = False) -> DataFrame:
    """Rounded amounts plus every per-entity window column, all over one partitioning by
    particulars (so one shuffle serves them), followed by the lookup of the year's total.
    ``keep`` names columns of the panel to pass on. ``by_range`` deals the entities out in
    label order, which reads the panel once more to find the ranges."""
    amount = F.col("amount_millions")
    by_entity = Window.partitionBy("particulars")
    ordered = by_entity.orderBy("year")
    base = panel.select("particulars", "region", "row_type", "year",
                        F.round("amount_millions", 6).alias("amount_millions"), *keep)
    deal = base.repartitionByRange if by_range else base.repartition
    base = deal(shuffle_partitions(panel.sparkSession), "particulars")
    windowed = base.select(
        "*",
        F.lag("amount_millions").over(ordered).alias("prev_amount"),
        F.round(F.avg(amount).over(ordered.rowsBetween(-2, 0)), 4).alias("rolling_3yr_avg"),
        F.min("year").over(by_entity).alias("_base_year"),
        F.min(F.when(amount > 0, amount)).over(by_entity).alias("_base_amount"),
    )
    # One row a year: with the hint, the panel is never shuffled by year while the totals are worked out.
    with_total = join_lookup(windowed, F.broadcast(totals), ["year"])
    return with_total.withColumns({
        "yoy_pct": pct_change(amount, F.col("prev_amount"), 2),
        "share_of_national_pct": F.round(safe_div(amount, F.col("national_total")) * F.lit(100.0), 4),
        "is_covid_year": F.col("year").isin(list(p.event_years)),
        "is_flagship": F.col("region") == F.lit(p.flagship_region),
    })


def enrich_panel(panel: DataFrame, p: PanelParams = DEFAULT_PANEL) -> DataFrame:
    """Add prev_amount, national_total, yoy_pct, share_of_national_pct and the event and
    flagship flags to each row of the loaded panel.

    prev_amount is the entity's previous row (not the previous calendar year). The year's
    net total is a small per-year lookup, joined after the entity window."""
    return _with_entity_windows(panel, national_totals(panel, p), p).select(*ENRICHED_COLUMNS)


def bucket_label(year: Column, p: PanelParams = DEFAULT_PANEL) -> Column:
    """Label of the five-year period holding ``year``; NULL outside every period."""
    expr = None
    for label, lo, hi in p.buckets:
        cond = year.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


MEASURE_COLUMNS = [c for c in CLEAN_COLUMNS if c not in ("regional_rank", "national_rank", "vs_peer_avg")]


def _measures(panel: DataFrame, totals: DataFrame, p: PanelParams, keep: Sequence[str] = (),
              by_range: bool = False) -> DataFrame:
    amount = F.col("amount_millions")
    df = _with_entity_windows(panel, totals, p, keep, by_range)
    years_on = F.col("year") - F.col("_base_year")
    cagr = F.when((F.col("year") != F.col("_base_year")) & (amount > 0),
                  F.round((F.pow(safe_div(amount, F.col("_base_amount")), F.lit(1.0) / years_on.cast("double"))
                           - F.lit(1.0)) * F.lit(100.0), 4))
    return df.withColumns({
        "cagr_from_base": cagr,
        "decade_bucket": bucket_label(F.col("year"), p),
        "is_lts": F.col("particulars") == F.lit(p.excluded_entity),
        "yoy_change_millions": F.round(amount - F.col("prev_amount"), 6),
    })


def clean_measures(panel: DataFrame, p: PanelParams = DEFAULT_PANEL) -> DataFrame:
    """The clean panel's per-row columns without the two ranks and the peer gap: every
    value equals the clean panel's, for consumers that never read ranks (the aggregate
    tables), so they skip the rank shuffles."""
    return _measures(panel, national_totals(panel, p), p).select(*ENRICHED_COLUMNS[:3], F.col("year").cast("smallint").alias("year"),
                                      *MEASURE_COLUMNS[4:])


def clean_panel(panel: DataFrame, p: PanelParams = DEFAULT_PANEL, by_range: bool = False) -> DataFrame:
    """The clean panel from the loaded panel: enriched rows plus rolling average, growth
    from base, period bucket, change, the two ranks and the gap to the peer mean.

    Ranks are taken among rows of every class (a region's own row shares its year), and
    shown on 'province_city' rows only. The loaded panel is stored once, since the totals,
    the peer means, the ranks and the rows themselves are all read from it. With ``by_range``
    each partition holds a range of particulars, so that the rows can be written in key order
    without another shuffle."""
    amount = F.col("amount_millions")
    panel = materialize(panel.select("particulars", "region", "row_type", "year", F.round(amount, 6).alias("amount_millions")),
                        "loaded-panel")
    ranks = ["_national_rank", "_regional_rank"]
    ranked = ranks_desc(panel, list(zip((["year"], ["year", "region"]), ranks, strict=True)), "amount_millions")
    peers = panel.groupBy("row_type", "year").agg(F.avg("amount_millions").alias("_peer_avg"))
    df = join_lookup(_measures(ranked, national_totals(panel, p), p, ranks, by_range), peers, ["row_type", "year"])
    is_province = F.col("row_type") == "province_city"
    return df.select(
        *ENRICHED_COLUMNS[:3], F.col("year").cast("smallint").alias("year"), *ENRICHED_COLUMNS[4:],
        "rolling_3yr_avg", "cagr_from_base", "decade_bucket", "is_lts", "yoy_change_millions",
        F.when(is_province, F.col("_regional_rank")).alias("regional_rank"),
        F.when(is_province, F.col("_national_rank")).alias("national_rank"),
        F.round(amount - F.col("_peer_avg"), 4).alias("vs_peer_avg"),
    )


def province_rank_view(enriched: DataFrame) -> DataFrame:
    """Ranks of provinces and cities among themselves only: nationally per year and
    within (year, region), NULL region one group, ties sharing a rank."""
    prov = enriched.where(F.col("row_type") == "province_city") \
        .select("year", "region", "particulars", "amount_millions", "yoy_pct")
    prov = ranks_desc(prov, [(["year"], "national_rank"), (["year", "region"], "regional_rank")],
                      "amount_millions")
    return prov.select("year", "region", "particulars", "amount_millions", "yoy_pct",
                       "national_rank", "regional_rank")


def derived_population(clean: DataFrame) -> DataFrame:
    """Rows carrying a value in each derived column, from one global aggregate."""
    counts = clean.agg(F.count(F.lit(1)).alias("total_rows"),
                       *[F.count(c).alias(c) for c in DERIVED_COLUMNS])
    pairs = ", ".join(f"'{c}', `{c}`" for c in DERIVED_COLUMNS)
    return counts.selectExpr(f"stack({len(DERIVED_COLUMNS)}, {pairs}) as (column_name, populated)",
                             "total_rows")
