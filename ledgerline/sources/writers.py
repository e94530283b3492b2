"""Writers: versioned table commits, typed Parquet exports, CSV and JSON-lines extracts.

A table folder holds immutable versions plus an append-only commit log:

    <table>/version=<stamp>/part-*      data of one committed write
    <table>/_commits/part-*.json        one record per successful write

A write lands in a new version folder first; only after it has fully succeeded is its
commit record appended, and readers take the newest committed version. So a failed
write never replaces the table, a reader never sees a half-written version, and the
folder being read is never overwritten. Nothing is deleted: old versions stay for
rollback until an operator's retention job removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMMITS = "_commits"
# Parquet row groups are sized in bytes in Spark; about 10 000 panel rows per group.
PARQUET_BLOCK_BYTES = 8 * 1024 * 1024


@dataclass(frozen=True)
class WriteResult:
    table: str
    path: str
    rows: int
    bytes: int


def new_version_name() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest committed version of a table folder, or None."""
    try:
        log = spark.read.schema("version string, path string, committed_at timestamp").json(f"{table_dir}/{COMMITS}")
        row = log.agg(F.max_by("path", "version").alias("path")).first()
    except AnalysisException:
        return None
    return row["path"] if row and row["path"] else None


def table_exists(spark: SparkSession, table_dir: str) -> bool:
    return current_version(spark, table_dir) is not None


def read_current(spark: SparkSession, table_dir: str, fmt: str = "parquet") -> DataFrame:
    path = current_version(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no committed version in {table_dir}")
    return spark.read.format(fmt).load(path)


def _folder_bytes(spark: SparkSession, path: str) -> int:
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
    row = files.agg(F.sum("length").alias("b")).first()
    return int(row["b"] or 0)


def commit_version(df: DataFrame, table_dir: str, fmt: str = "parquet", options: dict[str, str] | None = None,
                   sort_by: Sequence[str | Column] | None = None, partitions: int | None = None,
                   in_ranges: bool = False) -> str:
    """Write ``df`` as a new version of ``table_dir`` and commit it; returns its path.

    With ``sort_by`` the rows are range-partitioned and sorted on the key, so every file
    covers a key range and carries tight min/max statistics for readers' pruning. Rows that
    come in such ranges already (``in_ranges``) are sorted without a shuffle."""
    spark = df.sparkSession
    version = new_version_name()
    path = f"{table_dir}/version={version}"
    out = df
    if sort_by:
        if not in_ranges:
            out = (out.repartitionByRange(partitions, *sort_by) if partitions else out.repartitionByRange(*sort_by))
        out = out.sortWithinPartitions(*sort_by)
    writer = out.write.format(fmt).mode("errorifexists")
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(path)
    record = spark.createDataFrame([(version, path, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
                                   "version string, path string, committed_at timestamp")
    record.coalesce(1).write.mode("append").json(f"{table_dir}/{COMMITS}")
    return path


def write_parquet_table(df: DataFrame, table_dir: str, name: str, codec: str = "zstd",
                        sort_by: list[str] | None = None, in_ranges: bool = False) -> WriteResult:
    """Commit ``df`` as ZSTD (or other codec) Parquet sorted by its key, then read the
    committed files back for their row count and size."""
    path = commit_version(df, table_dir, "parquet",
                          {"compression": codec, "parquet.block.size": str(PARQUET_BLOCK_BYTES)}, sort_by,
                          in_ranges=in_ranges)
    spark = df.sparkSession
    rows = spark.read.parquet(path).count()
    return WriteResult(name, path, rows, _folder_bytes(spark, path))


def write_csv_extract(df: DataFrame, path: str) -> None:
    """CSV with a header, every field quoted, NULL written as an empty field."""
    (df.write.mode("errorifexists").option("header", True).option("quoteAll", True)
     .option("nullValue", "").option("emptyValue", "").csv(path))


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per line (NULL fields omitted, as Spark writes them)."""
    df.write.mode("errorifexists").json(path)


# ---------------------------------------------------------------- append tables

APPEND_LOG_SCHEMA = ("part string, path string, batch_id long, keys array<string>, high timestamp, "
                     "committed_at timestamp")


def append_log(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """Commit records of an append table (one per committed part), or None when empty."""
    try:
        return spark.read.schema(APPEND_LOG_SCHEMA).json(f"{table_dir}/{COMMITS}")
    except AnalysisException:
        return None


def new_part(table_dir: str) -> str:
    """Folder for a part that isn't committed yet: readers ignore it until it is."""
    return f"{table_dir}/part={new_version_name()}"


def commit_part(spark: SparkSession, path: str, batch_id: int | None = None, keys: list[str] | None = None,
                high: dt.datetime | None = None) -> None:
    """Make a written part visible. The commit record names the batch, the keys the part
    covers and an optional high-water time, so a replayed batch can be recognised and
    readers can pick parts without scanning them."""
    table_dir, part = path.rsplit("/part=", 1)
    record = spark.createDataFrame([(part, path, batch_id, keys or [], high,
                                     dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))], APPEND_LOG_SCHEMA)
    record.coalesce(1).write.mode("append").json(f"{table_dir}/{COMMITS}")


def append_part(df: DataFrame, table_dir: str, batch_id: int | None = None, keys: list[str] | None = None,
                fmt: str = "parquet", options: dict[str, str] | None = None,
                high: dt.datetime | None = None) -> str:
    """Add ``df`` as one more committed part of an append table."""
    path = new_part(table_dir)
    writer = df.write.format(fmt).mode("errorifexists")
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(path)
    commit_part(df.sparkSession, path, batch_id, keys, high)
    return path


def read_appended(spark: SparkSession, table_dir: str, schema: str | StructType | None = None,
                  fmt: str = "parquet", paths: list[str] | None = None, member: str | None = None) -> DataFrame:
    """Committed parts of an append table (uncommitted leftovers are ignored): all of
    them, or the given committed part paths. Where parts hold several tables that were
    committed together, ``member`` names the one to read."""
    if paths is None:
        log = append_log(spark, table_dir)
        paths = [r["path"] for r in log.select("path").distinct().collect()] if log is not None else []
    if member:
        paths = [f"{path}/{member}" for path in paths]
    if not paths:
        if schema is None:
            raise FileNotFoundError(f"no committed part in {table_dir}")
        return spark.createDataFrame([], schema)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(paths)
