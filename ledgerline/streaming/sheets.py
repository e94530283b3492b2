"""Continuous workbook ingest: rows arrive in received_at order, all rows of a source
file share its received_at, and a file is ingested once it is complete.

Each micro-batch stages its rows (one committed part per batch; a replayed batch is
recognised by its id). A staged file is complete when rows with a later received_at have
been staged, or when the input is known to be fully read (``flush``). Complete files not
yet ingested are run through the batch ingest together. Their names, panel rows, per-file
report rows and quarantined headerless rows form one part with one commit record: a stop
before that record leaves nothing visible, and the files are ingested again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators import sheets
from ledgerline.sources import writers
from ledgerline.sources.tables import SCHEMAS

STAGING, INGESTED = "staging", "ingested"
#: The tables of an ingested part.
FILES, PANEL, REPORT, QUARANTINE = "files", "panel", "report", "quarantine"


def ingest_complete_files(spark: SparkSession, catalog: DataFrame, out_dir: str, final: bool = False,
                          batch_id: int | None = None) -> int:
    """Ingest staged files that are complete and not yet ingested; returns their number.

    Only the staging parts that hold pending files are read: each part's commit record
    lists its files and newest received_at, so finished history is never rescanned."""
    log = writers.append_log(spark, f"{out_dir}/{STAGING}")
    if log is None:
        return 0
    done = writers.read_appended(spark, f"{out_dir}/{INGESTED}", "source_file string", member=FILES)
    pending = log.select("path", F.explode("keys").alias("source_file")).join(done, "source_file", "left_anti")
    parts = [r["path"] for r in pending.select("path").distinct().collect()]
    if not parts:
        return 0
    staged = writers.read_appended(spark, f"{out_dir}/{STAGING}", SCHEMAS["sheet_rows"], paths=parts)
    files = staged.groupBy("source_file").agg(F.max("received_at").alias("received_at"))
    if not final:
        files = files.where(F.col("received_at") < F.lit(log.agg(F.max("high")).first()[0]))
    part = writers.new_part(f"{out_dir}/{INGESTED}")
    files.select("source_file").join(done, "source_file", "left_anti").write.parquet(f"{part}/{FILES}")
    names = spark.read.schema("source_file string").parquet(f"{part}/{FILES}")
    count = names.count()
    if count:
        rows = staged.join(names, "source_file", "left_semi")
        sheets.ingest(rows, catalog).write.parquet(f"{part}/{PANEL}")
        sheets.headerless_files(rows).write.parquet(f"{part}/{QUARANTINE}")
        sheets.ingest_report(rows, catalog).write.parquet(f"{part}/{REPORT}")
        writers.commit_part(spark, part, batch_id)
    return count


def _on_batch(batch: DataFrame, batch_id: int, catalog: DataFrame, out_dir: str) -> None:
    spark = batch.sparkSession
    log = writers.append_log(spark, f"{out_dir}/{STAGING}")
    seen = log is not None and log.where(F.col("batch_id") == batch_id).limit(1).count() > 0
    if not seen:
        part = writers.new_part(f"{out_dir}/{STAGING}")
        # A batch can arrive as one large file. Dealt out here, it is ingested by many tasks.
        batch.repartition("source_file", "row_no").write.parquet(part)
        # Files and newest arrival time of this batch: one row per file in the batch.
        meta = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(part).groupBy("source_file") \
            .agg(F.max("received_at").alias("t")).collect()
        if meta:
            writers.commit_part(spark, part, batch_id, sorted(r["source_file"] for r in meta), high=max(r["t"] for r in meta))
    ingest_complete_files(spark, catalog, out_dir, batch_id=batch_id)


def start_sheet_ingest(rows_stream: DataFrame, catalog: DataFrame, out_dir: str, checkpoint_dir: str,
                       available_now: bool = True) -> StreamingQuery:
    """Start the staging-and-ingest stream over arriving sheet rows."""
    writer = (rows_stream.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda df, bid: _on_batch(df, bid, catalog, out_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def flush(spark: SparkSession, catalog: DataFrame, out_dir: str) -> int:
    """Ingest every staged file still pending once the input is known to be complete."""
    return ingest_complete_files(spark, catalog, out_dir, final=True)


def ingested_panel(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = ("source_file string, row_no long, particulars string, region string, row_type string, year int, "
              "amount_millions double")
    return writers.read_appended(spark, f"{out_dir}/{INGESTED}", schema, member=PANEL)
