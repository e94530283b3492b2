"""Near-duplicate search with SimHash fingerprints and an inverted index over their bytes.

A fingerprint has 64 bits in 8 bytes. Where two fingerprints differ in at most 4 bits, at most
4 bytes differ, so 4 or more bytes at the same positions are equal: the guaranteed minimum of
matches. Counting the matches of each pair over lists of single bytes would touch nearly every
pair of a large corpus. The index therefore has a list for every combination of 4 positions and
the bytes there. A pair is in a common list exactly when its count reaches the minimum. Pairs
within a list are then verified bit by bit.

A list reports links that join its members, at most one per member, and not all pairs. Lists are
sorted into partitions of about equal size. Parts of a list that falls on several partitions are
compared with one another in a second step, so no list has to fit one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.graph import connected_components
from ledgerline.llm.words import NON_BLANKS, word_blocks
from ledgerline.session import materialize

#: Seed of the shingle hashes.
SEED = 42
#: Fingerprints compared at once.
CELLS = 1 << 21


def _hashes(words: list[bytes], size: int) -> np.ndarray:
    """XXH64 of each run of ``size`` words, joined by single spaces."""
    text = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    hashed = [xxhash.xxh64_intdigest(text[a:b], SEED)
              for a, b in zip(starts.tolist(), ends[size - 1:].tolist(), strict=False)]
    return np.array(hashed, np.uint64)


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """A bit is 1 if it is set in over half of the hashes of the text's shingles, repeats included.

    Words are split at ASCII white space and A-Z lower-cased. A text with fewer words is one
    shingle; one without words has fingerprint 0."""
    ones, count, words = np.zeros(64, np.int64), 0, []
    for words, _ in word_blocks(text, NON_BLANKS, carry=shingle_words - 1):
        if len(words) >= shingle_words:
            hashes = _hashes(words, shingle_words)
            ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
            count += len(hashes)
    if words and not count:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py(), shingle_words) for text in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=["doc_id", "print"])
    return run


def _index(max_bits: int):
    """One row (list, print) for each combination of the byte positions that must be equal. A
    list's number holds the combination and, hashed if longer than 4, the bytes there."""
    places = np.array(list(combinations(range(8), 8 - max_bits)))
    odd = np.uint64(0x9E3779B97F4A7C15)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.asarray(batch.column(0))
            at_places = np.ascontiguousarray(prints).view(np.uint8).reshape(-1, 8)[:, places].astype(np.uint64)
            lists = np.broadcast_to(np.arange(len(places), dtype=np.uint64), at_places.shape[:2])
            for i in range(places.shape[1]):
                lists = (lists << np.uint64(8) | at_places[:, :, i]) if places.shape[1] <= 4 else (lists ^ at_places[:, :, i]) * odd
            yield pa.RecordBatch.from_arrays([pa.array(lists.reshape(-1).view(np.int64)), pa.array(np.repeat(prints, len(places)))],
                                             names=["list", "a"])
    return run


def _joining_links(members: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """Links (2, n) that join the members which differ in at most ``max_bits`` bits, directly or
    through others. Each member is linked when it is first reached."""
    while len(members) > 1:
        reached, members = members[:1], members[1:]
        while len(reached) and len(members):
            block = max(1, CELLS // len(members))
            seeds, reached = reached[:block], reached[block:]
            near = np.bitwise_count((seeds[:, None] ^ members).view(np.uint64)) <= max_bits
            hit = near.any(axis=0)
            if hit.any():
                yield np.stack([seeds[near[:, hit].argmax(axis=0)], members[hit]])
                reached, members = np.concatenate([reached, members[hit]]), members[~hit]


_LINK_SCHEMA = "a long, b long, list long, part int"


def _links(max_bits: int):
    """Search the lists of one partition, which are sorted. Emits links (a, b), and with an empty b
    the members of the first and the last list, which may go on in other partitions."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()

        def found(rows: np.ndarray) -> pa.RecordBatch:
            edges = np.flatnonzero(np.diff(rows[0])) + 1
            starts, ends = np.r_[0, edges], np.r_[edges, rows.shape[1]]
            links = [np.empty((2, 0), np.int64)]
            for at in np.flatnonzero(ends - starts > 1):
                links += _joining_links(rows[1, starts[at]:ends[at]], max_bits)
            a, b = np.unique(np.concatenate(links, axis=1), axis=1)
            return batch_of(a, b, None)

        def batch_of(a: np.ndarray, b: np.ndarray | None, number: np.ndarray | None) -> pa.RecordBatch:
            none = pa.nulls(len(a), pa.int64())
            return pa.RecordBatch.from_arrays(
                [pa.array(a), none if b is None else pa.array(b), none if number is None else pa.array(number),
                 pa.array(np.full(len(a), part, np.int32))], names=["a", "b", "list", "part"])

        held, first = np.empty((2, 0), np.int64), None
        for batch in batches:
            rows = np.concatenate([held, np.stack([np.asarray(c) for c in batch.columns])], axis=1)
            if not rows.shape[1]:
                continue
            if first is None:
                first = rows[0, 0]
            new = rows[:, held.shape[1]:]
            opening = new[:, new[0] == first]
            yield batch_of(opening[1], None, opening[0])
            last = np.searchsorted(rows[0], rows[0, -1])  # this list may go on in the next batch
            yield found(rows[:, :last])
            held = rows[:, last:]
        if held.shape[1]:
            yield found(held)
            if held[0, 0] != first:
                yield batch_of(held[1], None, held[0])
    return run


def fingerprint_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) that join all fingerprints (the only column, distinct) which differ in at most
    ``max_bits`` bits, directly or through others."""
    lists = prints.mapInArrow(_index(max_bits), "list long, a long")
    ordered = lists.repartitionByRange("list", "a").sortWithinPartitions("list", "a")
    searched = materialize(ordered.mapInArrow(_links(max_bits), _LINK_SCHEMA), "simhash-links")
    ends = searched.where("b IS NULL")
    cut = ends.groupBy("list").agg(F.collect_set("part").alias("parts")).where(F.size("parts") > 1)
    across = (ends.join(cut, "list").withColumn("other", F.explode("parts")).where("part != other")
              .select(F.xxhash64("list", F.least("part", "other"), F.greatest("part", "other")).alias("list"), "a")
              .repartition("list").sortWithinPartitions("list", "a").mapInArrow(_links(max_bits), _LINK_SCHEMA))
    return searched.unionByName(across).where("b IS NOT NULL").select("a", "b")


def simhash_duplicates(docs: DataFrame, shingle_words: int = 5, max_bits: int = 4,
                       id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id, the smallest id
    reachable over fingerprints that differ in at most ``max_bits`` (0 to 7) bits.

    Null, empty and blank texts have fingerprint 0 and are linked like any other. Rows are linked by
    their texts alone, also those that repeat an id. Rows without an id link others, but give no
    component its name: one of such rows only has a null component_id. An empty table gives an empty
    result; other columns are ignored."""
    prints = materialize(
        docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").cast("binary").alias("text"))
        .mapInArrow(_fingerprints(shingle_words), "doc_id long, print long"), "simhash-prints")
    firsts = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "simhash-firsts")
    components = connected_components(fingerprint_links(firsts.select("print"), max_bits), "a", "b")
    labelled = firsts.join(components, F.col("print") == F.col("node"), "left").withColumn("component", F.coalesce("component", "print"))
    names = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = labelled.join(names, "component").select(F.col("print").alias("of"), "component_id")
    return (prints.join(labels, F.col("print") == F.col("of"))
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))
