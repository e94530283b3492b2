"""Joins by time that never pair every row of one side with every row of the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(left: DataFrame, right: DataFrame, keys: list[str], left_time: str, right_time: str,
               tie: str, alias: str) -> DataFrame:
    """``left`` with a struct column ``alias``: the last row of ``right`` with the same keys whose
    ``right_time`` isn't after ``left_time``. Equal times go to the largest ``tie``; without such a
    row the struct is null. Null keys match null keys.

    Both sides are stacked and sorted by key and time once, and each row of ``left`` takes the last
    row of ``right`` before it. So the work grows with the rows, not with pairs of rows."""
    marked = right.select(*keys, F.col(right_time).alias("_at"), F.lit(0).alias("_side"), F.struct(*right.columns).alias(alias),
                          F.col(tie).alias("_tie"))
    asked = left.select(*keys, F.col(left_time).alias("_at"), F.lit(1).alias("_side"), F.struct(*left.columns).alias("_left"))
    order = Window.partitionBy(*keys).orderBy("_at", "_side", "_tie").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stacked = marked.unionByName(asked, allowMissingColumns=True)
    return (stacked.withColumn(alias, F.last(alias, ignorenulls=True).over(order)).where("_side = 1").select("_left.*", alias))


def interval_join(points: DataFrame, intervals: DataFrame, time: str, start: str, end: str, bin_seconds: int) -> DataFrame:
    """Each row of ``points`` with every row of ``intervals`` that holds its ``time``, ends included.

    Intervals are cut at multiples of ``bin_seconds``, so that both sides are joined on equal bins.
    Bins about as long as a usual interval keep both the copies of intervals and the misses few.
    Null times and ends match nothing."""
    def place(column: str):
        return F.floor(F.unix_seconds(column) / bin_seconds)
    binned = intervals.where(f"`{start}` <= `{end}`").withColumn("_bin", F.explode(F.sequence(place(start), place(end))))
    return (points.withColumn("_bin", place(time)).join(binned, "_bin")
            .where((F.col(time) >= F.col(start)) & (F.col(time) <= F.col(end))).drop("_bin"))
