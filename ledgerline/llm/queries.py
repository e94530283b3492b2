"""The corpus operators applied to the tables of a folder, each with its production settings.

Every function takes (spark, folder), reads whole tables and returns one row per document,
page or conversation, with digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.decontaminate import benchmark_matches
from ledgerline.llm.language_id import identify, learn_profiles
from ledgerline.llm.mixing import mix, topic_by_cues
from ledgerline.llm.near_dedup import near_duplicates
from ledgerline.llm.quality import judge_quality
from ledgerline.llm.resampling import resample
from ledgerline.llm.secret_scan import PATTERNS, find_secrets
from ledgerline.llm.sharding import assign_shards
from ledgerline.llm.simhash import simhash_duplicates
from ledgerline.llm.source_audit import source_divergences
from ledgerline.llm.token_files import token_index, write_token_files
from ledgerline.llm.url_filter import UrlRule, judge_urls
from ledgerline.session import run_dir
from ledgerline.sources.tables import table_path

SHARDS = 40
URL_RULES = [UrlRule("allow", "org", "/"), UrlRule("block", "example.org", "/es/"), UrlRule("block", "example.org", "/en/1"),
             UrlRule("allow", "com", "/fr/"), UrlRule("block", "com", "/de/")]
#: What sets the topics of the mix apart: a text is of the first topic with a cue in it.
TOPIC_CUES = {"legal": ["icense", "opyright"], "contacts": ["@"], "markup": ["%%%", "</", "{"]}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def mix_dimensions() -> dict[str, Column]:
    return {"source": F.col("source"), "language": F.col("lang"), "topic": topic_by_cues(F.col("text"), TOPIC_CUES, "general")}


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents on 40 shards of equal counts, with size and checksum of each."""
    data = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(data) + 16).cast("long").alias("size"), F.crc32(data).alias("text_crc32"), F.lit("rows").alias("law"))
    return assign_shards(docs, SHARDS).withColumn("grown_shard", F.lit(None).cast("int"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per pattern, and all spans as kind:start:end."""
    found = find_secrets(_table(spark, folder, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(joined(F.filter("secrets", lambda s: s["kind"] != "markov")), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's url."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80% of their four-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"), shingle_words=4, percent=80)


def tokenize_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as token files, and index what is read back from them."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        tokenizer = f.read()
    out = run_dir(spark, "tokens")
    write_token_files(_table(spark, folder, "documents"), tokenizer, out)
    return token_index(spark, out)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in ten-word passages of the benchmark."""
    found = benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A sample of the documents with tempered shares of source, language and topic."""
    return mix(_table(spark, folder, "documents"), mix_dimensions())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    predicted = identify(docs, learn_profiles(docs.where(fold != 0)))
    return predicted.select("doc_id", (fold == 0).alias("held_out"), "lang_pred", "score")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twentieth of the documents that look most like the benchmark, drawn by weight."""
    return resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def audited_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How the words of each source differ from those of its language's other sources."""
    return source_divergences(_table(spark, folder, "documents"))


def simhash_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints of four-word shingles differ in at most 4 bits."""
    return simhash_duplicates(_table(spark, folder, "documents"), shingle_words=4)
