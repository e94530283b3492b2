"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import work_dir


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node that has an edge to a smaller node.

    ``component`` is the smallest node reachable. Nodes that are absent from the result,
    among them each component's smallest node, are their own component. Self-loops, null
    ends and repeated edges are ignored.

    Each pass hangs every node's larger neighbours under its smallest neighbour, then does
    the same for the smaller ones, so paths shorten exponentially and the edge count never
    grows. All steps are grouped minima and equi-joins; every pass is checkpointed, so the
    plan stays short and survives lost executors.
    """
    work_dir(edges.sparkSession)  # checkpoints need the shared folder
    links = (edges.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
             .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("u") > F.col("v")))
             .distinct().checkpoint())
    seen = _fingerprint(links)
    while seen[0]:
        links = _small_star(_large_star(links)).checkpoint()
        now = _fingerprint(links)
        if now == seen:
            break
        seen = now
    return links.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    return (both.join(lowest, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(lowest, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(lowest.withColumnRenamed("m", "v")).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
