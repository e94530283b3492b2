"""The corpus pipeline: from raw documents to sharded training text.

Each stage takes (spark, documents, folder) and returns documents. Its result is stored and read
again as the next one's input. A run with a name can be started again under it after a failure:
it goes on from the last stored stage.

Documents without an id are kept or dropped by their own text, except that near duplicates among
them all stay, as no id says which of them comes first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.decontaminate import benchmark_matches
from ledgerline.llm.language_id import UNDETERMINED, add_language, learn_profiles
from ledgerline.llm.mixing import mix
from ledgerline.llm.near_dedup import near_duplicates
from ledgerline.llm.queries import SHARDS, mix_dimensions
from ledgerline.llm.sharding import assign_shards
from ledgerline.session import materialize, work_dir
from ledgerline.sources import writers
from ledgerline.sources.tables import table_path


def _without(docs: DataFrame, key: Column, rejected: DataFrame) -> DataFrame:
    """Documents whose ``key`` isn't in the only column of ``rejected``. These are stored first, so
    that Spark knows how few they are and needn't shuffle the texts."""
    return docs.join(materialize(rejected.toDF("rejected_key"), "rejected"), key == F.col("rejected_key"), "left_anti")


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put each document's language, as read from its text, into lang, and drop documents without a
    recognisable one, such as null, empty and letterless ones."""
    found = add_language(docs, learn_profiles(docs)).where(F.col("lang_pred") != UNDETERMINED)
    return found.withColumn("lang", F.col("lang_pred")).select(*[F.col(f"`{c}`") for c in docs.columns])


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return _without(docs, F.col("doc_id"), near_duplicates(docs).where(~F.col("kept")).select("doc_id"))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with a ten-word passage of the benchmark."""
    by_text = F.xxhash64("doc_id", "text")  # also tells documents without an id apart
    found = benchmark_matches(docs.select(by_text.alias("doc_id"), "text"), spark.read.parquet(table_path(folder, "benchmark")))
    return _without(docs, by_text, found.where("n_hit > 0").select("doc_id"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents so that sources, languages and topics have their target shares."""
    return mix(docs, mix_dimensions()).select(*[F.col(f"`{c}`") for c in docs.columns])


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's shard and its slot there."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("language_id", known_language),
    ("near_dedup", one_of_each_group),
    ("decontamination", without_benchmark),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """All stages over the documents of ``folder``. Stages that an earlier run of the same ``name``
    has stored are read and not computed again, so a name belongs to one folder."""
    stored = f"{work_dir(spark)}/corpus/{name or uuid.uuid4().hex}"
    docs = spark.read.parquet(table_path(folder, "documents"))
    for step, stage in STAGES:
        if not writers.table_exists(spark, f"{stored}/{step}"):
            writers.commit_version(stage(spark, docs, folder), f"{stored}/{step}")
        docs = writers.read_current(spark, f"{stored}/{step}")
    return docs
