"""Question queries over a folder of input tables: each takes (spark, folder)."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import questions as qa
from ledgerline.plans.panel import enriched_panel
from ledgerline.sources.tables import read_table


def routed_questions(spark: SparkSession, folder: str, default_year: int = 2024) -> DataFrame:
    return qa.route_questions(read_table(spark, folder, "questions"), read_table(spark, folder, "region_catalog"),
                              read_table(spark, folder, "faq_entries"), default_year)


def route_questions(spark: SparkSession, folder: str, default_year: int = 2024) -> DataFrame:
    """Intent, year (``default_year`` if none is named), region keyword, FAQ id and list size per question."""
    return routed_questions(spark, folder, default_year).select(*qa.ROUTED_COLUMNS)


def question_intent_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Questions per routed intent with their share."""
    return qa.intent_counts(routed_questions(spark, folder))


def answer_top_region(spark: SparkSession, folder: str) -> DataFrame:
    """Answers to 'top region' questions."""
    return qa.answer_top_region(routed_questions(spark, folder), enriched_panel(spark, folder))


def answer_national_total(spark: SparkSession, folder: str) -> DataFrame:
    """Answers to national-total questions."""
    return qa.answer_national_total(routed_questions(spark, folder), enriched_panel(spark, folder))


def answer_region_value(spark: SparkSession, folder: str) -> DataFrame:
    """Answers to one-region questions."""
    return qa.answer_region_value(routed_questions(spark, folder), enriched_panel(spark, folder),
                                  read_table(spark, folder, "region_catalog"))


def answer_top_provinces(spark: SparkSession, folder: str) -> DataFrame:
    """Answers to 'top N provinces' questions."""
    return qa.answer_top_provinces(routed_questions(spark, folder), enriched_panel(spark, folder))


def answer_yoy(spark: SparkSession, folder: str) -> DataFrame:
    """Answers to growth questions."""
    return qa.answer_yoy(routed_questions(spark, folder), enriched_panel(spark, folder),
                         read_table(spark, folder, "region_catalog"))


def answer_compare_years(spark: SparkSession, folder: str) -> DataFrame:
    """Answers to year-comparison questions."""
    return qa.answer_compare_years(routed_questions(spark, folder), enriched_panel(spark, folder))


def answer_fastest_growers(spark: SparkSession, folder: str) -> DataFrame:
    """Answers to fastest-growth questions."""
    return qa.answer_fastest_growers(routed_questions(spark, folder), enriched_panel(spark, folder))


def answer_lowest_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Answers to lowest-collection questions."""
    return qa.answer_lowest_regions(routed_questions(spark, folder), enriched_panel(spark, folder))


def answer_questions(spark: SparkSession, folder: str) -> DataFrame:
    """One templated answer per question, end to end. The routed questions and the
    enriched panel feed eight answer lookups, so both are persisted once."""
    routed = routed_questions(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    enriched = enriched_panel(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    return qa.answer_questions(routed, enriched, read_table(spark, folder, "region_catalog"),
                               read_table(spark, folder, "faq_entries"))


def question_answer_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per intent, questions answered with data versus the no-data reply."""
    return qa.answer_coverage(answer_questions(spark, folder))


def unanswered_wordings(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked wordings of the questions that fall through every rule."""
    asked = read_table(spark, folder, "questions").withColumn("asked", F.col("text"))
    return qa.unanswered_wordings(qa.route_questions(asked, read_table(spark, folder, "region_catalog"), read_table(spark, folder, "faq_entries"),
                                                     keep=("session_id", "asked_at", "asked")))
