"""Ranking, top-k and join helpers that stay parallel on skewed keys.

Ranks over low-cardinality groups (a year, a region) would put a whole group into one
window task. ``rank_desc`` instead sorts the rows by range, ranks inside each range
partition and adds the group's rows of earlier partitions, so no task ever holds more
than a slice of a group, and a hot tied value is spread over several partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import materialize, shuffle_partitions


def join_lookup(df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join a derived lookup table on ``keys`` (NULL keys match NULL keys); keys appear
    once in the output.

    No broadcast hint: the lookup's size is checked at run time by adaptive execution,
    which plans a broadcast hash join when the materialised lookup is below
    ``spark.sql.adaptive.autoBroadcastJoinThreshold`` and keeps the sort-merge join (with
    skewed partitions split) when it is not."""
    renamed = lookup.select(*[F.col(k).alias(f"_lk_{k}") for k in keys],
                            *[c for c in lookup.columns if c not in keys])
    cond = None
    for k in keys:
        term = df[k].eqNullSafe(renamed[f"_lk_{k}"])
        cond = term if cond is None else cond & term
    return df.join(renamed, cond, how).drop(*[f"_lk_{k}" for k in keys])


def top_k(df: DataFrame, order: Sequence[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based position column.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps k rows), so only
    k rows per task ever reach the final merge; numbering runs over those k rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(position, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    position: str = "position") -> DataFrame:
    """The first ``k`` rows per group in ``order`` with their 1-based position.

    A ``row_number() <= k`` filter lets Catalyst insert a partial WindowGroupLimit before
    the shuffle, so each task sends at most k rows per group even when a group is huge.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= k)


def rank_desc(df: DataFrame, by: Sequence[str], value: str, out: str) -> DataFrame:
    """Add ``out`` = RANK() OVER (PARTITION BY by ORDER BY value DESC NULLS LAST) as bigint."""
    return ranks_desc(df, [(list(by), out)], value)


def ranks_desc(df: DataFrame, groupings: Sequence[tuple[Sequence[str], str]], value: str) -> DataFrame:
    """Add one RANK() OVER (PARTITION BY by ORDER BY value DESC NULLS LAST) column per
    (by, out) grouping, as bigint; NULL group values form one group.

    The first grouping's keys must be among those of each other one (e.g. year, then year
    and region), so that one sorted order serves them all:
    1. rows are range-partitioned by the first keys and the value. A hash of the row comes
       last, so that the rows of a hot tied value are parted too;
    2. each row is ranked within its slice, the part of its group in one partition, and
       stored, because another evaluation could draw the ranges elsewhere;
    3. ``_slice_starts`` adds up the slices before, a table of one row per slice. It is stored
       too: with its size known, a small one is joined without shuffling the rows.
    The number of partitions is ``spark.sql.shuffle.partitions``.
    """
    order = F.col(value).desc_nulls_last()
    n = shuffle_partitions(df.sparkSession)
    x = (df.repartitionByRange(n, *groupings[0][0], order, F.xxhash64(*df.columns))
         .withColumn("_part", F.spark_partition_id()).repartitionByRange(n, "_part"))
    for by, out in groupings:
        x = x.withColumn(f"_in_{out}", F.rank().over(Window.partitionBy("_part", *by).orderBy(order)).cast("long"))
    x = stored = materialize(x, "ranks")
    for by, out in groupings:
        x = join_lookup(x, materialize(_slice_starts(stored, by, value, f"_in_{out}"), "slice-starts"), ["_part", *by])
        inside = F.col(f"_in_{out}")
        x = x.withColumn(out, F.when(inside == 1, F.col("_first_rank")).otherwise(F.col("_before") + inside))
        x = x.drop("_before", "_first_rank", f"_in_{out}")
    return x.drop("_part")


def _slice_starts(ranked: DataFrame, by: Sequence[str], value: str, inside: str) -> DataFrame:
    """(_part, by..., _before, _first_rank): for each slice the rows of its group in earlier
    partitions, and the rank of its first value.

    A slice may begin with the value that ended the one before. That value's rank comes from
    the slice where it began: the last one that holds a larger value or starts with it."""
    v = F.col(value)
    slices = ranked.groupBy("_part", *by).agg(
        F.count(F.lit(1)).alias("_n"), F.max(inside).alias("_last_inside"), F.max(v).alias("_top"),
        F.when(F.count(v) == F.count(F.lit(1)), F.min(v)).alias("_low"))
    group = Window.partitionBy(*by).orderBy("_part")
    earlier = group.rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(
        "*", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        ((F.row_number().over(group) > 1) & F.col("_top").eqNullSafe(F.lag("_low").over(group))).alias("_goes_on"))
    last_rank = F.when((F.col("_last_inside") > 1) | ~F.col("_goes_on"), F.col("_before") + F.col("_last_inside"))
    slices = slices.withColumn("_last_rank", last_rank)
    first_rank = F.when(F.col("_goes_on"), F.last("_last_rank", ignorenulls=True).over(earlier)).otherwise(F.col("_before") + 1)
    return slices.select("_part", *by, "_before", first_rank.alias("_first_rank"))
