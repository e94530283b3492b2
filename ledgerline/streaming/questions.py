"""Continuous question routing with running counts per intent.

Routing is stateless (the cue lists are static one-row tables joined to the stream).
Routed rows go to an exactly-once Parquet file sink; counts per intent are a streaming
aggregation whose state lives in the checkpoint, written in complete mode as one
committed version per micro-batch. A restart resumes both from their checkpoints, so no
question is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators import questions as qa
from ledgerline.sources import writers


def start_routing(questions_stream: DataFrame, catalog: DataFrame, faqs: DataFrame, routed_dir: str,
                  counts_dir: str, checkpoint_dir: str, available_now: bool = True) -> list[StreamingQuery]:
    """Start the routed-rows sink and the running-counts query."""
    routed = qa.route_questions(questions_stream, catalog, faqs).select(*qa.ROUTED_COLUMNS)
    rows = (routed.writeStream.format("parquet").option("path", routed_dir)
            .option("checkpointLocation", f"{checkpoint_dir}/routed").outputMode("append"))
    counts = (routed.groupBy("intent").agg(F.count(F.lit(1)).alias("questions"))
              .writeStream.outputMode("complete").option("checkpointLocation", f"{checkpoint_dir}/counts")
              .foreachBatch(lambda df, bid: writers.commit_version(df.coalesce(1), counts_dir, "parquet")))
    if available_now:
        rows, counts = rows.trigger(availableNow=True), counts.trigger(availableNow=True)
    return [rows.start(), counts.start()]


def running_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    path = writers.current_version(spark, counts_dir)
    if path is None:
        return spark.createDataFrame([], "intent string, questions long")
    return spark.read.parquet(path)
