"""Questions grouped into cases and counted by the hour as they arrive.

A case is a session's run of questions with less than ``gap`` between one and the next. Questions
may arrive late by up to ``max_delay``, so a case is closed, and its state freed, once the newest
question of all sessions is that much later than the case could still grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators import questions as qa

CASE_SCHEMA = ("session_id long, started_at timestamp, ended_at timestamp, questions long, unanswered long, "
               "gave_up boolean")
HOUR_SCHEMA = "hour timestamp, intent string, questions long"


def question_cases(questions: DataFrame, catalog: DataFrame, faqs: DataFrame, gap: str = "14 days",
                   max_delay: str = "60 days") -> DataFrame:
    """One row per case, from a table or a stream of questions. ``unanswered`` counts the questions that
    no routing rule catches; ``gave_up`` tells whether the last one is such a question."""
    routed = qa.route_questions(questions.withWatermark("asked_at", max_delay), catalog, faqs, keep=("session_id", "asked_at"))
    unanswered = F.col("intent") == "fallback"
    within = f"{gap} -1 microsecond"  # windows that only touch are merged
    return (routed.groupBy("session_id", F.session_window("asked_at", within))
            .agg(F.min("asked_at").alias("started_at"), F.max("asked_at").alias("ended_at"), F.count("*").alias("questions"),
                 F.count_if(unanswered).alias("unanswered"),
                 F.max(F.struct("asked_at", "question_id", unanswered.alias("open")))["open"].alias("gave_up"))
            .select("session_id", "started_at", "ended_at", "questions", "unanswered", "gave_up"))


def hourly_intents(questions: DataFrame, catalog: DataFrame, faqs: DataFrame, max_delay: str = "3 days") -> DataFrame:
    """Questions per hour and intent, from a table or a stream of questions. In a stream, an hour is
    complete ``max_delay`` after its end; questions that arrive later than that are left out."""
    routed = qa.route_questions(questions.withWatermark("asked_at", max_delay), catalog, faqs, keep=("asked_at",))
    return (routed.groupBy(F.window("asked_at", "1 hour"), "intent").agg(F.count("*").alias("questions"))
            .select(F.col("window.start").alias("hour"), "intent", "questions"))


def start_append(closed: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append each row of a windowed stream to ``out_dir`` once, when its window closes."""
    writer = closed.writeStream.format("parquet").outputMode("append").option("path", out_dir).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def closed_rows(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """Rows appended so far, each once, also if runs were stopped in between."""
    return spark.read.schema(schema).parquet(out_dir)
