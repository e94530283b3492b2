"""Ranks and order statistics are exact, and no partition holds a whole group."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.functions import ranking
from ledgerline.functions.order_stats import values_at_ranks


def _rows(spark, n):
    """A third of the rows tie on one value, and some have none."""
    value = F.when(F.col("id") % 3 == 0, 7.0).when(F.col("id") % 50 == 1, None).otherwise(F.pmod(F.xxhash64("id"), F.lit(10**6)) / 10)
    return spark.range(n).select("id", (F.col("id") % 2).alias("g"), (F.col("id") % 5).alias("h"), value.alias("v"))


@pytest.fixture
def fixed_ranges(spark):
    """Keep all range partitions, which adaptive execution would join for so few rows."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def _plain(by):
    return F.rank().over(Window.partitionBy(*by).orderBy(F.col("v").desc_nulls_last()))


@pytest.mark.parametrize("values", ["v", "CAST(7 AS DOUBLE)", "CAST(NULL AS DOUBLE)", "IF(id % 9 = 0, double('NaN'), id % 3)"])
def test_ranks_equal_a_plain_window(spark, fixed_ranges, values):
    df = _rows(spark, 3_000).withColumn("v", F.expr(values)).withColumn("h", F.expr("nullif(h, 3)"))
    got = ranking.ranks_desc(df, [(["g"], "r"), (["g", "h"], "s")], "v")
    wrong = got.withColumns({"r0": _plain(["g"]), "s0": _plain(["g", "h"])}).where("NOT r <=> r0 OR NOT s <=> s0")
    assert got.columns == [*df.columns, "r", "s"]
    assert wrong.count() == 0 and got.count() == 3_000
    assert ranking.rank_desc(df.limit(0), ["g"], "v", "r").count() == 0


def test_a_hot_tie_is_parted(spark, fixed_ranges, monkeypatch):
    stored = []
    keep = ranking.materialize
    monkeypatch.setattr(ranking, "materialize", lambda df, job: stored.append(keep(df, job)) or stored[-1])
    ranking.rank_desc(_rows(spark, 20_000), ["g"], "v", "r")
    sizes = [r["count"] for r in stored[0].groupBy("_part").count().collect()]
    assert len(sizes) == fixed_ranges and max(sizes) < 2 * 20_000 / fixed_ranges


def test_the_plan_does_not_grow_with_the_rows(spark):
    def length(n):
        ranked = ranking.rank_desc(_rows(spark, n), ["g"], "v", "r")
        return len(ranked._jdf.queryExecution().optimizedPlan().toString())
    assert abs(length(100) - length(50_000)) < 50


def test_values_at_positions_equal_a_sorted_list(spark, fixed_ranges):
    df = _rows(spark, 3_000)
    wanted = spark.createDataFrame([(g, k) for g in (0, 1) for k in (1, 400, 735, 1400, 9_999)], "g long, _k long")
    got = {(r["g"], r["_k"]): r["v"] for r in values_at_ranks(df, ["g"], "v", wanted).collect()}
    values = {g: sorted(r["v"] for r in df.where((F.col("g") == g) & F.col("v").isNotNull()).collect()) for g in (0, 1)}
    assert got == {(g, k): values[g][k - 1] for g in (0, 1) for k in (1, 400, 735, 1400)}
