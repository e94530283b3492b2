"""How the panel moves as records and corrections arrive: baselines, releases and coverage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import strip_ws
from ledgerline.functions.timejoin import as_of_join, interval_join
from ledgerline.operators import panel

VALUES = ["region", "row_type", "amount_millions"]
#: 2 to this power registers a sketch: a standard error under 1%, in 16 KB a month.
SKETCH_LOG_SIZE = 14


def correction_baselines(records: DataFrame, updates: DataFrame) -> DataFrame:
    """Each correction with the feed record that it corrected: the one of its entity and year that was
    loaded last when the correction was received (ties: the largest record_id)."""
    label = strip_ws(F.col("particulars")).alias("particulars")
    corrected = as_of_join(updates.select("update_id", label, "year", "received_at", "amount_millions"),
                           records.select("record_id", label, "year", "loaded_at", "amount_millions"),
                           ["particulars", "year"], "received_at", "loaded_at", "record_id", "feed")
    return corrected.select("update_id", "particulars", "year", "received_at", "amount_millions", "feed.record_id", "feed.loaded_at",
                            F.col("feed.amount_millions").alias("feed_amount"),
                            F.round(F.col("amount_millions") - F.col("feed.amount_millions"), 6).alias("amount_change"))


def questions_during_corrections(questions: DataFrame, updates: DataFrame) -> DataFrame:
    """Questions asked while a correction batch was arriving, whose answers may mix old and new figures.

    A batch arrives from the first to the last received_at of its updates."""
    batches = updates.groupBy("batch_id").agg(F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"))
    return interval_join(questions.select("question_id", "asked_at"), batches, "asked_at", "first_received", "last_received", 86_400)


def release_changes(records: DataFrame, updates: DataFrame, released_at: dt.datetime) -> DataFrame:
    """Rows of the merged panel that were added or changed since the release: with everything that had
    arrived before ``released_at``, replacing or adding these rows gives today's panel."""
    key = ["particulars", "year"]
    new = panel.upsert_panel(panel.load_panel(records), updates).select(*key, *VALUES)
    old = panel.upsert_panel(panel.load_panel(records.where(F.col("loaded_at") < F.lit(released_at))),
                             updates.where(F.col("received_at") < F.lit(released_at))).select(*key, *VALUES)
    before = old.select(*key, F.col("amount_millions").alias("old_amount"), F.lit(True).alias("known"))
    return (new.exceptAll(old).join(before, key, "left")
            .select(*key, F.when(F.col("known"), "changed").otherwise("added").alias("change"), *VALUES, "old_amount"))


def month_sketches(records: DataFrame) -> DataFrame:
    """One row per month of loading with a small sketch of the entities that delivered in it."""
    return (records.groupBy(F.trunc("loaded_at", "month").alias("month"))
            .agg(F.hll_sketch_agg(strip_ws(F.col("particulars")), SKETCH_LOG_SIZE).alias("sketch")))


def coverage_spans(sketches: DataFrame) -> DataFrame:
    """Estimated number of entities that delivered in each span of months, from stored sketches."""
    months = sketches.select("month")
    spans = (months.toDF("first_month").join(months.toDF("last_month"), F.col("first_month") <= F.col("last_month")))
    return (spans.join(sketches, F.col("month").between(F.col("first_month"), F.col("last_month")))
            .groupBy("first_month", "last_month").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("entities")))


def screen_updates(loaded: DataFrame, updates: DataFrame, factor: float = 5.0) -> DataFrame:
    """``updates`` with ``held``: whether the amount is more than ``factor`` times that of the panel, or
    less than its ``factor``-th part, as a wrong unit makes it. Without both amounts, or with a panel
    amount of 0, an update isn't held."""
    before = loaded.select("particulars", "year", F.abs("amount_millions").alias("_known"), F.col("region").alias("panel_region"),
                           F.col("row_type").alias("panel_row_type"))
    amount = F.abs("amount_millions")
    held = (F.col("_known") != 0) & ((amount > F.col("_known") * factor) | (amount < F.col("_known") / factor))
    return (panel.trim_labels(updates).join(before, ["particulars", "year"], "left")
            .withColumn("held", F.coalesce(held, F.lit(False))).drop("_known"))


def region_movements(loaded: DataFrame, merged: DataFrame, held: DataFrame) -> DataFrame:
    """Per region and year, the total of provinces and cities before and after a merge, with the number
    of merged and of held updates behind it. Provinces without a region are a group of their own."""
    def rows(table: DataFrame, **values) -> DataFrame:
        names = ("before", "after", "updated_rows", "held_updates")
        return table.select("region", "year", *[values.get(name, F.lit(None)).cast("double").alias(name) for name in names])
    province = F.col("row_type") == "province_city"
    amount = F.coalesce("amount_millions", F.lit(0.0))
    both = (rows(loaded.where(province), before=amount)
            .unionByName(rows(merged.where(province), after=amount, updated_rows=(F.col("source") == "update").cast("int")))
            .unionByName(rows(held.where(F.col("panel_row_type") == "province_city")
                              .select(F.col("panel_region").alias("region"), "year"), held_updates=F.lit(1))))

    def total(name: str):
        return F.round(F.coalesce(F.sum(name), F.lit(0.0)), 6)
    return (both.groupBy("region", "year")
            .agg(total("before").alias("total_before"), total("after").alias("total_after"),
                 total("updated_rows").cast("long").alias("updated_rows"), total("held_updates").cast("long").alias("held_updates"))
            .select("region", "year", "total_before", "total_after", F.round(F.col("total_after") - F.col("total_before"), 6).alias("change"),
                    "updated_rows", "held_updates"))


def reconcile_totals(loaded: DataFrame, bureau: str = "Total Bureau Operations", other: str = "Total Non-Bureau Operations",
                     gross: str = "Total Gross Collection", refund: str = "Tax Refund",
                     net: str = "Total Collection - Net of Tax Refund") -> DataFrame:
    """Every reported total beside the sum of its parts: regions with their provinces and cities, the
    bureau with its regions, gross and net with their components."""
    name, kind = F.col("particulars"), F.col("row_type")

    def total(level: str, label: Column) -> Column:
        return F.struct(F.lit(level).alias("level"), label.alias("total"))
    part_of = F.array(
        F.when(kind == "province_city", total("region", F.col("region"))), F.when(kind == "region", total("bureau", F.lit(bureau))),
        F.when(name.isin(bureau, other), total("gross", F.lit(gross))), F.when(name.isin(gross, refund), total("net", F.lit(net))))
    parts = (loaded.select("year", "amount_millions", F.explode(part_of).alias("of")).where("of IS NOT NULL")
             .groupBy(F.col("of.level").alias("level"), F.col("of.total").alias("particulars"), "year")
             .agg(F.count("*").alias("part_rows"), F.round(F.sum("amount_millions"), 6).alias("parts_total")))
    levels = F.array(F.when(kind == "region", "region"), F.when(name == bureau, "bureau"), F.when(name == gross, "gross"), F.when(name == net, "net"))
    totals = (loaded.select("particulars", "year", F.col("amount_millions").alias("reported"), F.explode(levels).alias("level"))
              .where("level IS NOT NULL"))
    gap = F.round(F.col("reported") - F.col("parts_total"), 6)
    return (totals.join(parts, ["level", "particulars", "year"], "left")
            .select("level", "particulars", "year", "reported", F.coalesce("part_rows", F.lit(0)).alias("part_rows"), "parts_total",
                    gap.alias("gap"), F.round(F.when(F.col("reported") != 0, gap / F.col("reported")) * 100, 4).alias("gap_pct")))


def scale_suspects(loaded: DataFrame, factor: float = 5.0) -> DataFrame:
    """Amounts that are more than ``factor`` times those of the entity's nearest earlier and later year,
    or that are exceeded by both in the same way. Missing and zero amounts take no part."""
    by_year = Window.partitionBy("particulars").orderBy("year")
    known = loaded.where("amount_millions != 0").select(
        "particulars", "year", "amount_millions", F.lag("amount_millions").over(by_year).alias("previous_amount"),
        F.lead("amount_millions").over(by_year).alias("next_amount"))
    size = F.abs("amount_millions")
    neighbours = F.array_compact(F.array(F.abs("previous_amount"), F.abs("next_amount")))
    direction = (F.when(F.forall(neighbours, lambda n: size > n * factor), "high")
                 .when(F.forall(neighbours, lambda n: size * factor < n), "low"))
    return known.withColumn("direction", direction).where((F.size(neighbours) > 0) & F.col("direction").isNotNull())
