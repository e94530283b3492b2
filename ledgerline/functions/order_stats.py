"""Exact order statistics per group without gathering a group into one task.

``values_at_ranks`` finds the value at given 1-based positions of each group's ascending
order. Equal values are counted first, so that a hot one is a single row, and the counted
values are sorted by range. Sums per group and partition then tell where each wanted
position lies, and only those slices are looked through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.ranking import join_lookup
from ledgerline.session import materialize


def values_at_ranks(df: DataFrame, by: Sequence[str], value: str, positions: DataFrame) -> DataFrame:
    """For each row (by..., ``_k``) of ``positions``, the ``value`` at 1-based position
    ``_k`` of its group's ascending order (NULL values excluded).

    Returns columns by..., ``_k``, ``value`` (as double); positions outside 1..n give none.
    The number of partitions follows ``spark.sql.shuffle.partitions``."""
    rows = df.select(*by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    counted = rows.groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_n"))
    # Stored, because another evaluation could draw the ranges elsewhere.
    counted = materialize(counted.repartitionByRange(*by, "_v").withColumn("_part", F.spark_partition_id()), "counted-values")

    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    slices = (counted.groupBy("_part", *by).agg(F.sum("_n").alias("_rows"))
              .withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))))
    inside = F.col("_k") - F.col("_before")
    wanted = (join_lookup(positions.select(*by, "_k"), slices, by, how="inner").where(inside.between(1, F.col("_rows")))
              .select("_part", *by, "_k", inside.alias("_inside")))
    up_to = F.sum("_n").over(Window.partitionBy("_part", *by, "_k").orderBy("_v"))
    return (join_lookup(counted, wanted, ["_part", *by], how="inner").withColumn("_up_to", up_to)
            .where((F.col("_inside") <= F.col("_up_to")) & (F.col("_inside") > F.col("_up_to") - F.col("_n")))
            .select(*by, "_k", F.col("_v").alias(value)))
