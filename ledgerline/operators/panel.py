"""Keyed yearly panel: load from the collections feed, merge corrections, overview counts.

The panel has one row per (particulars, year). The feed can deliver a record twice (same
record_id) and can restate a key under a new record, so loading is a keyed dedupe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import strip_ws
from ledgerline.params import DEFAULT_PANEL, PanelParams
from ledgerline.session import shuffle_partitions

PANEL_COLUMNS = ["record_id", "particulars", "region", "row_type", "year", "amount_millions", "loaded_at"]
KEY = ["particulars", "year"]


def trim_labels(df: DataFrame) -> DataFrame:
    """Strip leading and trailing blanks (no-break spaces included) of particulars, region
    and row_type."""
    return df.withColumns({c: strip_ws(F.col(c)) for c in ("particulars", "region", "row_type")})


def load_panel(records: DataFrame) -> DataFrame:
    """One row per (particulars, year) from the feed.

    Copies of a record_id are one record. Per key the kept record has the largest amount
    (NULL amounts last), then the latest loaded_at, then the largest record_id. Labels lose
    leading and trailing spaces; nothing else changes.

    Records are shuffled once, by entity, and sorted once. Windows over an entity's years
    then find the panel dealt out and sorted as they need it. Aggregating before the shuffle
    would sort every input split in memory to drop the few copies and restatements.
    """
    recs = trim_labels(records).repartition(shuffle_partitions(records.sparkSession), "particulars")
    best = F.max(F.struct(
        F.col("amount_millions").isNotNull().alias("has_amount"),
        F.col("amount_millions").alias("amount_millions"),
        F.col("loaded_at").alias("loaded_at"),
        F.col("record_id").alias("record_id"),
        F.col("region").alias("region"),
        F.col("row_type").alias("row_type"),
    )).alias("best")
    kept = recs.groupBy("particulars", "year").agg(best)
    return kept.select(
        "best.record_id", "particulars", "best.region", "best.row_type", "year",
        "best.amount_millions", "best.loaded_at")


def duplicate_keys(records: DataFrame) -> DataFrame:
    """Keys (trimmed particulars, year) held by two or more distinct record_ids, with the
    number of distinct non-null amounts and their range."""
    recs = records.select(strip_ws(F.col("particulars")).alias("particulars"), "year", "record_id", "amount_millions")
    # Copies of a record repeat its values, so distinct counts and min/max need no dedupe.
    return (recs.groupBy("particulars", "year")
            .agg(F.count_distinct("record_id").alias("records"),
                 F.count_distinct("amount_millions").alias("distinct_amounts"),
                 F.min("amount_millions").alias("min_amount"),
                 F.max("amount_millions").alias("max_amount"))
            .where(F.col("records") >= 2))


def latest_updates(updates: DataFrame) -> DataFrame:
    """The winning correction per (particulars, year): latest received_at, ties to the
    largest update_id. One aggregate with partial combine, like ``load_panel``."""
    upd = trim_labels(updates)
    best = F.max(F.struct("received_at", "update_id", "region", "row_type", "amount_millions")).alias("w")
    return (upd.groupBy("particulars", "year").agg(best)
            .select("particulars", "year", F.col("w.region").alias("region"),
                    F.col("w.row_type").alias("row_type"),
                    F.col("w.amount_millions").alias("amount_millions"),
                    F.col("w.received_at").alias("received_at"),
                    F.col("w.update_id").alias("update_id")))


MERGED_COLUMNS = ["particulars", "region", "row_type", "year", "amount_millions", "source", "changed_at"]


def as_merged(panel: DataFrame) -> DataFrame:
    """Panel rows in the merged layout, all from the feed."""
    return panel.select("particulars", "region", "row_type", "year", "amount_millions",
                        F.lit("feed").alias("source"), F.col("loaded_at").alias("changed_at"))


def merge_updates(merged: DataFrame, winners: DataFrame) -> DataFrame:
    """Upsert winning updates into a merged panel by (particulars, year).

    A key with an update takes the update's region, row_type and amount (even a NULL
    amount) and is marked 'update'; other rows stay. Written as an anti join of the panel
    against the update keys plus the updates: adaptive execution broadcasts the key side
    when its measured size allows, so the large panel is not shuffled. Re-applying the
    same winners gives the same table.
    """
    keys = winners.select("particulars", "year")
    kept = merged.join(keys, on=["particulars", "year"], how="left_anti")
    incoming = winners.select("particulars", "region", "row_type", "year", "amount_millions",
                              F.lit("update").alias("source"), F.col("received_at").alias("changed_at"))
    return kept.select(*MERGED_COLUMNS).unionByName(incoming)


def upsert_panel(panel: DataFrame, updates: DataFrame) -> DataFrame:
    """The loaded panel with the newest correction per key applied."""
    return merge_updates(as_merged(panel), latest_updates(updates))


def panel_summary(panel: DataFrame, p: PanelParams = DEFAULT_PANEL) -> DataFrame:
    """One-row overview: size, entities, year span, null and zero amounts, and the net
    total of the last year (one global aggregate, partial per task)."""
    amount = F.col("amount_millions")
    agg = panel.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("particulars").alias("entities"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_distinct("year").alias("distinct_years"),
        F.count_if(amount.isNull()).alias("null_amounts"),
        F.count_if(amount == 0).alias("zero_amounts"),
        F.max_by(F.struct("year", "amount_millions"),
                 F.when(F.col("particulars") == p.net_label, F.col("year"))).alias("_net"),
    )
    net_last = F.when(F.col("_net.year") == F.col("last_year"), F.col("_net.amount_millions"))
    return agg.select("records", "entities", "first_year", "last_year", "distinct_years",
                      "null_amounts", "zero_amounts", net_last.alias("net_total_last_year"))


def class_counts(panel: DataFrame) -> DataFrame:
    """Entities and records per exact row_type value."""
    return panel.groupBy("row_type").agg(F.count_distinct("particulars").alias("entities"),
                                         F.count(F.lit(1)).alias("records"))


def region_year_view(panel: DataFrame) -> DataFrame:
    """Unrounded province totals and distinct province counts per (region, year)."""
    return (panel.where(F.col("row_type") == "province_city")
            .groupBy("region", "year")
            .agg(F.sum("amount_millions").alias("total_amount"),
                 F.count_distinct("particulars").alias("province_count")))


def restatement_history(records: DataFrame) -> DataFrame:
    """Every delivered record per particulars and year in load order (ties by record_id), with
    its change against the record before. Copies of a record count once; a change from or to
    a missing amount is NULL."""
    once = records.select("record_id", strip_ws(F.col("particulars")).alias("particulars"), "year", "loaded_at", "amount_millions") \
        .dropDuplicates(["record_id"])
    order = Window.partitionBy("particulars", "year").orderBy("loaded_at", "record_id")
    change = F.round(F.col("amount_millions") - F.lag("amount_millions").over(order), 6)
    return once.select("particulars", "year", F.row_number().over(order).cast("long").alias("delivery"), "record_id",
                       "loaded_at", "amount_millions", change.alias("amount_change"))


def year_gaps(loaded: DataFrame) -> DataFrame:
    """Unbroken runs of missing years between an entity's first and last panel year."""
    before = F.lag("year").over(Window.partitionBy("particulars").orderBy("year"))
    return (loaded.select("particulars", "year", before.alias("before")).where("year - before > 1")
            .select("particulars", (F.col("before") + 1).alias("from_year"), (F.col("year") - 1).alias("to_year"),
                    (F.col("year") - F.col("before") - 1).alias("missing_years")))


def attribute_conflicts(loaded: DataFrame) -> DataFrame:
    """Entities with more than one pair of region and row class, one row per pair. A missing
    region is a value of its own."""
    pairs = loaded.groupBy("particulars", "region", "row_type").agg(
        F.count("*").alias("years"), F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    held = F.count("*").over(Window.partitionBy("particulars"))
    return pairs.withColumn("held", held).where("held > 1").drop("held")
