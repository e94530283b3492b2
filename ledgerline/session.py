"""Spark session settings and the shared working folder of a job."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: AQE re-plans joins and coalesces or splits shuffle
# partitions at run time, and timestamps are read and written in UTC. Coalesced
# partitions may be small (64 KB) so that CPU-heavy text parsing after a small shuffle
# still uses every core; large shuffles are cut at the advisory size as usual.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "ledgerline", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, swapped tables and exports of this session.

    Uses the cluster's checkpoint folder (``spark.checkpoint.dir``). A local session that
    has none gets one under its warehouse folder. On a cluster a missing setting is an
    error, because executors would each write to their own disk."""
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_ledgerline_work"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared working folder."""
    return f"{work_dir(spark)}/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared working folder and read it back.

    Later steps then start from stored rows: they read only the columns they need, and a
    lost executor costs a re-read, not a recomputation."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, for shuffles that must not be merged into fewer.

    Adaptive execution merges small partitions by their compressed size. Where tasks sort or
    window the rows, such a merged partition takes many times that size in memory."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def scale_conf(input_bytes: int, cores: int, partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Settings sized to the input: scan splits of ``partition_bytes``, and enough shuffle
    partitions that each holds about one split before AQE coalesces the small ones, so
    sorts and windows fit executor memory instead of spilling heavily. Skew-join
    splitting stays on for hot keys."""
    shuffle = max(cores * 2, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
    }
