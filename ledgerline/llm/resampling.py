"""Draw the documents that look most like a target corpus, by importance resampling.

Runs of one to three words are hashed into buckets. A bucket's gain says how much more of the
target falls into it than of the documents, and a document's weight is the sum of its gains.
With Gumbel noise added to the weights, the highest scores are a sample without replacement.

The scores are ranked by regular sampling: rows at regular places of locally sorted runs give
the splitters, rows are exchanged by the segment that they fall into, and the segments' counts,
summed up, turn a place in a segment into an exact rank. Only segments that hold drawn rows
are exchanged.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import LETTERS_AND_DIGITS, word_blocks
from ledgerline.session import materialize

BUCKETS = 10_000
#: Rows at regular places that stand for one segment. More of them make segments more even.
SAMPLES = 16


def _hashed_runs(text: bytes | None) -> Iterator[tuple[int, np.ndarray]]:
    """For each block of a text: its number of words, and the hashes of all runs that end in it."""
    for words, carried in word_blocks(text, LETTERS_AND_DIGITS, carry=2):
        spaced = [b" " + word for word in words]
        one = list(map(crc32, words))
        two = list(map(crc32, spaced[1:], one))  # goes on from the hash of the word before
        three = list(map(crc32, spaced[2:], two))
        new = one[carried:] + two[max(carried - 1, 0):] + three[max(carried - 2, 0):]
        yield len(words) - carried, np.array(new, np.int64)


def _count_buckets(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            held = [np.empty(0, np.int64)]
            for text in batch.column(0):
                for _, hashes in _hashed_runs(text.as_py()):
                    held.append(hashes % buckets)
                    if len(hashes) > 100_000:
                        counts += np.bincount(np.concatenate(held), minlength=buckets)
                        held = held[:1]
            counts += np.bincount(np.concatenate(held), minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])
    return run


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> list[int]:
    """How many word runs of all texts (the only column) fall into each bucket."""
    found = texts.mapInArrow(_count_buckets(buckets), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = [0] * buckets
    for row in found.collect():  # one row per bucket, however large the corpus
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(documents: list[int], target: list[int]) -> np.ndarray:
    """1000 times the logarithm of each bucket's share in the target over that in the documents,
    rounded down. One run more in every bucket keeps empty ones finite."""
    all_documents, all_target = sum(documents) + len(documents), sum(target) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * float(all_documents) / ((s + 1) * float(all_target))))
                     for s, t in zip(documents, target, strict=True)], np.int64)


def _noise(doc_id: int | None, seed: int) -> int:
    """1000 times a Gumbel variate that only the id and the seed decide, rounded down."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))


def _scores(gains: np.ndarray, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = features = weight = 0
                for new_words, hashes in _hashed_runs(text.as_py()):
                    words += new_words
                    features += len(hashes)
                    weight += int(gains[hashes % len(gains)].sum())
                rows.append((words, features, weight, weight + _noise(doc_id, seed)))
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)],
                                             names=["doc_id", "n_words", "n_features", "weight", "score"])
    return run


#: Stands for a null id, which comes first.
_NO_ID = np.iinfo(np.int64).min


def _keys(batch: pa.RecordBatch, names: tuple[str, str] = ("score", "doc_id")) -> np.ndarray:
    """Negated scores and ids as two rows, so that ascending order is that of the ranks."""
    score, doc_id = (batch.column(name) for name in names)
    return np.stack([-np.asarray(score), np.asarray(doc_id.fill_null(_NO_ID))])


def _regular_places(step: int):
    """Every ``step``-th row of a sorted run. Runs begin at different places, so that many short
    ones are sampled as well as a few long ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        skip = TaskContext.get().partitionId() * 0x9E3779B1 % step
        for batch in batches:
            places = np.arange(skip, batch.num_rows, step)
            skip += len(places) * step - batch.num_rows
            yield batch.take(pa.array(places))
    return run


def _segments(splitters: np.ndarray):
    """Add each row's segment: how many splitters come before it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = np.concatenate([splitters, _keys(batch)], axis=1)
            is_row = np.arange(both.shape[1]) >= splitters.shape[1]
            order = np.lexsort((is_row, both[1], both[0]))
            before = np.empty(len(order), np.int32)
            before[order] = np.cumsum(~is_row[order])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(before[is_row])], names=[*batch.schema.names, "segment"])
    return run


def _ranks(first: list[int], draws: int):
    """Number the rows of sorted segments from each segment's first rank on, up to ``draws``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, seen = -1, 0
        for batch in batches:
            ranks = []
            for segment in batch.column("segment").to_pylist():
                if segment != current:
                    current, seen = segment, 0
                seen += 1
                rank = first[segment] + seen
                ranks.append(rank if rank <= draws else None)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ranks, pa.int64())], names=[*batch.schema.names, "rank"])
    return run


def rank_highest(scored: DataFrame, rows: int, draws: int) -> DataFrame:
    """``scored`` (stored, with doc_id and score) with the ``rank`` of its ``draws`` highest scores.

    Ties go to the smaller id, null first. ``rows`` is the number of rows. Segments grow in number
    and in size with the square root of it, so neither the splitters nor a segment gets large."""
    segments = math.isqrt(rows) // 8 + 1
    runs = scored.select("score", "doc_id").sortWithinPartitions("score", "doc_id", ascending=[False, True])
    sampled = runs.mapInArrow(_regular_places(max(1, rows // (segments * SAMPLES))), "score long, doc_id long").toArrow()
    keys = _keys(sampled.combine_chunks()) if sampled.num_rows else np.empty((2, 0), np.int64)
    splitters = keys[:, np.lexsort((keys[1], keys[0]))][:, SAMPLES::SAMPLES]

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in scored.schema)
    placed = scored.mapInArrow(_segments(splitters), f"{columns}, segment int")
    sizes = [0] * (splitters.shape[1] + 1)
    for row in placed.groupBy("segment").count().collect():  # one row per segment
        sizes[row["segment"]] = row["count"]
    first = np.concatenate([[0], np.cumsum(sizes)]).tolist()
    needed = sum(before < draws for before in first[:-1])
    merged = (placed.where(F.col("segment") < needed).repartitionById(max(needed, 1), F.col("segment"))
              .sortWithinPartitions("segment", "score", "doc_id", ascending=[True, False, True]))
    ranked = merged.mapInArrow(_ranks(first, draws), f"{columns}, segment int, rank long")
    rest = placed.where(F.col("segment") >= needed).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).drop("segment")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, buckets: int = BUCKETS,
             seed: int = 42, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, n_features (its word runs), weight, score, and rank (from 1,
    highest score first) of the ``percent`` of documents that are drawn; null for the others.

    Words are letters, digits and all characters beyond ASCII; only A-Z are lower-cased. Documents
    with fewer than ``min_words`` are weighed, but neither counted nor drawn. Null and empty texts
    have no runs and a weight of 0. Equal scores go to the smaller id, a null id first. Repeated rows
    are weighed and drawn one by one. Without a target text, rare runs weigh more. An empty table
    gives an empty result; other columns are ignored."""
    text = F.col(text_column).cast("string").cast("binary").alias("text")
    gains = bucket_gains(bucket_counts(docs.select(text), buckets), bucket_counts(target.select(text), buckets))
    scored = materialize(
        docs.select(F.col(id_column).cast("long").alias("doc_id"), text)
        .mapInArrow(_scores(gains, seed), "doc_id long, n_words long, n_features long, weight long, score long"), "resampling-scores")
    enough = scored.where(F.col("n_words") >= min_words)
    rows = enough.count()
    short = scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long"))
    return (rank_highest(enough, rows, rows * percent // 100).unionByName(short)
            .select("doc_id", "n_features", "weight", "score", "rank"))
