"""Benchmark decontamination with suffix arrays of the training text.

Each task turns its documents into word numbers and sorts their suffixes into one suffix
array per shard of documents. Every suffix of every benchmark item is then found by binary
search. Matches of a window's length mark the document's words; neighbouring matches join
to the longest verbatim passages, with their places.

Only suffixes that can begin a match are kept in an array: those whose words all occur in
the benchmark, for the length of the shortest window that begins with their first word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of benchmark text that are sent to the executors at once. Larger benchmarks go in several blocks.
BLOCK_BYTES = 16 << 20
#: Words in a shard's suffix array, at least one document.
SHARD_WORDS = 4_000_000

#: Letters, digits and everything beyond ASCII stay, A-Z become a-z, the rest separates words.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


class BenchmarkSuffixes:
    """Benchmark windows as rows of word numbers, ready to be searched for.

    A window is ``window`` consecutive words of an item; a shorter item is one window."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.window = window
        self.numbers: dict[bytes, int] = {}
        rows, lengths, owners = [], [], []
        self.items = [item for item, _ in items]
        for owner, (_, text) in enumerate(items):
            codes = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            for start in range(max(1, len(codes) - window + 1) if codes else 0):
                part = codes[start:start + window]
                rows.append(part + [0] * (window - len(part)))
                lengths.append(len(part))
                owners.append(owner)
        self.rows = np.array(rows, ">u4").reshape(-1, window)
        self.lengths, self.owners = np.array(lengths, np.int64), np.array(owners, np.int64)
        #: Shortest window that begins with each word; no window begins with 0.
        self.shortest = np.full(len(self.numbers) + 1, window + 1, np.int64)
        if len(rows):
            np.minimum.at(self.shortest, self.rows[:, 0].astype(np.int64), self.lengths)

    def matches(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``codes`` and the windows that occur there. 0 separates documents."""
        none = np.empty(0, np.int64), np.empty(0, np.int64)
        if not len(codes) or not len(self.rows):
            return none
        gaps = np.flatnonzero(codes == 0)
        after = np.searchsorted(gaps, np.arange(len(codes)))
        run = np.r_[gaps, len(codes)][after] - np.arange(len(codes))  # known words from here on
        starts = np.flatnonzero((run > 0) & (run >= self.shortest[codes]))
        if not len(starts):
            return none
        padded = np.concatenate([codes, np.zeros(self.window, codes.dtype)]).astype(">u4")
        suffixes = padded[starts[:, None] + np.arange(self.window)]
        keys = np.ascontiguousarray(suffixes).view(f"S{4 * self.window}").reshape(-1)
        order = np.argsort(keys, kind="stable")  # the suffix array
        keys, starts = keys[order], starts[order]
        upper = self.rows.copy()
        upper[np.arange(self.window) >= self.lengths[:, None]] = 0xFFFFFFFF
        low = np.searchsorted(keys, np.ascontiguousarray(self.rows).view(keys.dtype).reshape(-1), "left")
        high = np.searchsorted(keys, np.ascontiguousarray(upper).view(keys.dtype).reshape(-1), "right")
        found = np.flatnonzero(high > low)
        counts = (high - low)[found]
        inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return starts[np.repeat(low[found], counts) + inside], np.repeat(found, counts)


_MATCH_SCHEMA = ("doc_id long, n_words long, passages array<struct<start: long, end: long>>, items array<string>")


def _search(suffixes):
    """Passages of each document that occur in the benchmark, a shard of documents at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bench: BenchmarkSuffixes = suffixes.value
        for ids, codes in _shards(batches, bench.numbers):
            yield _passages(bench, ids, codes)
    return run


def _shards(batches, numbers):
    ids, codes, held = [], [], 0
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            words = words_of(text.as_py())
            ids.append(doc)
            codes.append(np.fromiter(map(numbers.get, words, repeat(0)), np.int64, len(words)))
            held += len(words)
            if held >= SHARD_WORDS:
                yield ids, codes
                ids, codes, held = [], [], 0
    if ids:
        yield ids, codes


def _passages(bench: BenchmarkSuffixes, ids: list, codes: list[np.ndarray]) -> pa.RecordBatch:
    sizes = np.array([len(c) for c in codes])
    begins = np.cumsum(sizes + 1) - sizes - 1  # a 0 after each document
    text = np.zeros(int((sizes + 1).sum()), np.int64)
    for begin, part in zip(begins, codes, strict=True):
        text[begin:begin + len(part)] = part
    places, windows = bench.matches(text)
    passages, items = [[] for _ in ids], [[] for _ in ids]
    if len(places):
        order = np.argsort(places, kind="stable")
        places, windows = places[order], windows[order]
        docs, ends = np.searchsorted(begins, places, "right") - 1, places + bench.lengths[windows]
        for doc, owner in np.unique(np.stack([docs, bench.owners[windows]]), axis=1).T.tolist():
            if bench.items[owner] is not None:
                items[doc].append(bench.items[owner])
        reach = np.maximum.accumulate(ends)
        first = np.flatnonzero(np.r_[True, (places[1:] > reach[:-1]) | (docs[1:] != docs[:-1])])
        for doc, start, end in zip(docs[first].tolist(), (places[first] - begins[docs[first]]).tolist(),
                                   (reach[np.r_[first[1:] - 1, len(places) - 1]] - begins[docs[first]]).tolist(), strict=True):
            passages[doc].append({"start": start, "end": end})
    kinds = [pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.list_(pa.string())]
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip((ids, sizes, passages, items), kinds, strict=True)],
                                      names=["doc_id", "n_words", "passages", "items"])


def _blocks(benchmark: DataFrame) -> Iterator[list]:
    """Benchmark items in blocks of bounded size, as they stream in from the executors; at
    least one block, even if it is empty."""
    rows = benchmark.where("text IS NOT NULL").toLocalIterator()
    block, held = [], 0
    for row in rows:
        block.append((row["item"], row["text"]))
        held += len(row["text"])
        if held >= BLOCK_BYTES:
            yield block
            block, held = [], 0
    yield block


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """One row per document: doc_id, n_words, passages (word ranges that also occur in the
    benchmark, end exclusive), n_hit (words in them) and items (ids of the matched items).

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns are ignored.
    Null and empty texts have no words and no matches. Rows that repeat a doc_id are one
    document: a word is hit if it is in any of them. Items that repeat an id count as one,
    and an item without an id marks words but isn't listed."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string").alias("text"))
    send = docs.sparkSession.sparkContext.broadcast
    searches = [docs.mapInArrow(_search(send(BenchmarkSuffixes(block, window))), _MATCH_SCHEMA) for block in _blocks(items)]
    found = (reduce(DataFrame.unionByName, searches).groupBy("doc_id")
             .agg(F.max("n_words").alias("n_words"), F.flatten(F.collect_list("passages")).alias("passages"),
                  F.flatten(F.collect_list("items")).alias("items")))
    words = F.flatten(F.transform("passages", lambda p: F.sequence(p["start"], p["end"] - 1)))
    return found.select("doc_id", "n_words", F.array_distinct("passages").alias("passages"),
                        F.size(F.array_distinct(words)).cast("long").alias("n_hit"),
                        F.array_sort(F.array_distinct("items")).alias("items"))
