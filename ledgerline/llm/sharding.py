"""Shards by a consistent-hash ring with virtual nodes and bounded loads.

The ring has a fixed number of points. Each shard owns the arcs before its virtual nodes,
and a document belongs to the shard that follows its point clockwise. A shard takes at
most its share of all documents; what it can't take goes on clockwise to the next shard
with room. So counts differ by at most one, and most documents stay where plain
consistent hashing puts them, also when shards are added.

Only the number of documents at each ring point is needed to decide this, which is a table
of fixed size whatever the corpus. Documents are then placed by joining it.
"""

from __future__ import annotations

import bisect
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RING_POINTS = 1 << 16
VIRTUAL_NODES = 256


def ring_nodes(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """(point, shard) of every virtual node, clockwise. A shard's nodes depend on its number
    alone; where two fall on one point, the lower shard keeps it."""
    at: dict[int, int] = {}
    for shard in range(shards):
        for copy in range(virtual_nodes):
            at.setdefault(zlib.crc32(f"shard-{shard}/{copy}".encode()) % RING_POINTS, shard)
    return sorted(at.items())


def plan_ring(counts: dict[int, int], shards: int,
              virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int, int, int, int]]:
    """Pieces (point, from rank, to rank, shard, first slot) that place every document.

    ``counts`` holds the documents at each ring point. In every round each waiting point
    offers its documents to the next virtual node clockwise, whose shard takes what it has
    room for. Room adds up to the number of documents, so all are placed."""
    nodes = ring_nodes(shards, virtual_nodes)
    points = [p for p, _ in nodes]
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    filled = [0] * shards
    waiting = [(p, 0, n, bisect.bisect_left(points, p) % len(nodes)) for p, n in sorted(counts.items())]
    pieces = []
    while waiting:
        later = []
        for point, done, n, node in waiting:
            shard = nodes[node][1]
            taken = min(n - done, room[shard] - filled[shard])
            if taken:
                pieces.append((point, done, done + taken, shard, filled[shard]))
                filled[shard] += taken
            if done + taken < n:
                later.append((point, done + taken, n, (node + 1) % len(nodes)))
        waiting = later
    return pieces


def assign_shards(docs: DataFrame, shards: int, id_column: str = "doc_id",
                  virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """``docs`` with columns shard (0 to ``shards`` - 1) and slot (its gapless place there).

    Existing columns of these names are replaced. Ids should be unique: rows that repeat one,
    or have none, share a ring point but are placed singly. An empty table stays empty."""
    spark: SparkSession = docs.sparkSession
    key = F.col(id_column).cast("string")
    point = F.pmod(F.xxhash64(key), F.lit(RING_POINTS)).cast("int")
    counts = {r["p"]: r["n"] for r in docs.groupBy(point.alias("p")).agg(F.count("*").alias("n")).collect()}
    pieces = spark.createDataFrame(plan_ring(counts, shards, virtual_nodes),
                                   "_point int, _from long, _to long, _shard int, _slot long")
    docs = docs.drop("shard", "slot")
    columns = docs.columns
    # The rank needs the id alone as tie-breaker: rows that repeat an id are equal for the ring.
    ranked = docs.withColumns({"_at": point}).selectExpr(
        "*", f"row_number() OVER (PARTITION BY _at ORDER BY xxhash64(string(`{id_column}`), 1), `{id_column}`) - 1 AS _rank")
    return (ranked.join(F.broadcast(pieces), (F.col("_at") == F.col("_point")) & (F.col("_rank") >= F.col("_from"))
                        & (F.col("_rank") < F.col("_to")))
            .select(*[F.col(f"`{c}`") for c in columns], F.col("_shard").alias("shard"),
                    (F.col("_slot") + F.col("_rank") - F.col("_from")).alias("slot")))
