"""Near-duplicate search with an LSH forest over MinHash signatures.

Every document is a set of word shingles. Its MinHash signature is read in several
rotations; each rotation is one tree of the forest, kept as one sorted order. Documents
that share a tree's first components and stand next to each other in its order have the
longest common prefixes, so they are the candidates: a sparse region pairs documents on
a short prefix, a dense one only on a long prefix. Dense regions also compare everyone
with their hub, the member nearest to what most members have in common, which finds the
original behind many differing copies. Every candidate is then confirmed on the full
shingle sets.

A dense region first gives each document its closest neighbour and its closest hub. This
joins most copies, and what is joined needs no more comparisons. Where documents of one
region still are in different groups, such as many that share a template, they are searched
again in fresh forests, for pairs between groups only, until these find no more links. Their
signatures are compared in more bits, as most of these pairs are just below the limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.graph import connected_components
from ledgerline.session import materialize

TREES = 24
#: Signature components that two documents must share to meet in a tree. At the default
#: similarity of 0.8 a pair meets in none of the 24 trees with a probability of 3 in a million.
#: In a bucket fuller than the reach, a pair that meets can still be missed in one forest.
DEPTH = 4
HASHES = TREES * DEPTH
#: Neighbours looked at on each side in a tree's order.
REACH = 3
#: Further neighbours, of which only those are taken that look very close.
FAR_REACH = 8
FAR_DIFFERING_BITS = 10
#: Of the 96 one-bit samples of two signatures, a pair at 0.8 differs in 10 on average,
#: and in more than 26 about twice in a million. Other pairs are dropped unconfirmed.
MAX_DIFFERING_BITS = 26
#: One-bit samples compared for pairs between groups, and their limit. A pair at 0.8 differs in 51 on
#: average and exceeds the limit about once in 2,000 forests, and dense regions are searched in
#: several. Pairs below 0.65 are mostly dropped unconfirmed.
BETWEEN_BITS = 512
BETWEEN_DIFFERING_BITS = 75
#: Members compared with one anchor document per task group.
GROUP_MEMBERS = 64
#: Forests in a row that must find no new link before the search of dense regions ends.
QUIET_FORESTS = 2

_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)]


def _factors(forest: int, count: int) -> np.ndarray:
    """Odd multipliers, one for each hash function of a forest. More of them begin with the same ones."""
    return np.random.default_rng(20240501 + forest).integers(1, 2**63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class _WordHashes(dict):
    """64-bit hashes of words seen by this worker, forgotten when they grow too many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


_WORDS = _WordHashes()


def shingle_hashes(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's ``size``-word shingles.

    Words are split at ASCII white space, and A-Z are lower-cased. A text with fewer
    words has one shingle, all of it; one without words has none."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    size = min(size, len(words))
    codes = np.fromiter(map(_WORDS.__getitem__, words), np.uint64, len(words))
    count = len(words) - size + 1
    out = np.full(count, size, np.uint64)
    for i in range(size):
        out = (out ^ (out >> np.uint64(29))) * _MIX[i % 4] + codes[i:i + count]
    out = (out ^ (out >> np.uint64(32))) * _MIX[0]
    return np.unique(out ^ (out >> np.uint64(29)))


def _signature(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    low = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 256):
        np.minimum(low, (shingles[start:start + 256, None] * factors).min(axis=0), out=low)
    return low >> np.uint64(32)


_SKETCH_SCHEMA = ("doc_id long, n_shingles long, set_key binary, buckets array<long>, orders array<long>, "
                  "bits binary")


def _sketches(size: int, forest: int = 0, n_bits: int = HASHES):
    """Signature of each text as its place in every tree: the bucket of the first
    components, and an order key of the next eight, one byte each. ``n_bits`` components
    give one bit each."""
    factors = _factors(forest, n_bits)
    rotation = (np.arange(TREES)[:, None] * DEPTH + np.arange(DEPTH + 8)[None, :]) % HASHES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, signatures = [], [], []
            for text in batch.column(1):
                shingles = shingle_hashes(text.as_py(), size)
                counts.append(len(shingles))
                keys.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                signatures.append(_signature(shingles, factors))
            if not counts:
                continue
            signature = np.stack(signatures)
            trees = signature[:, rotation]
            bucket = np.broadcast_to(np.arange(TREES, dtype=np.uint64) + np.uint64(1), trees.shape[:2]).copy()
            for i in range(DEPTH):
                bucket = (bucket ^ (bucket >> np.uint64(31))) * _MIX[i] + trees[:, :, i]
            bucket = (bucket ^ (bucket >> np.uint64(32))) * _MIX[0]
            order = np.zeros_like(bucket)
            for i in range(8):
                order = (order << np.uint64(8)) | (trees[:, :, DEPTH + i] & np.uint64(0xFF))
            bits = np.packbits((signature >> np.uint64(9)) & np.uint64(1) != 0, axis=1)
            edges = pa.array(np.arange(0, bucket.size + 1, TREES, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
                 *(pa.ListArray.from_arrays(edges, pa.array(x.reshape(-1).view(np.int64))) for x in (bucket, order)),
                 pa.array([x.tobytes() for x in bits], pa.binary())],
                names=["doc_id", "n_shingles", "set_key", "buckets", "orders", "bits"])
    return run


_CANDIDATE_SCHEMA = "a long, b long, differing long, choice int, bucket long"
#: Candidates that only count if they are a document's closest of their kind.
_NEIGHBOUR, _HUB = 1, 2
#: Bits of an order key that part a dense region into smaller ones, each with a hub of its own.
_REGION_BITS = (0, 16, 32)


def _differing(bits: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits[left] ^ bits[right]).sum(axis=1, dtype=np.int64)


def _lengths(starts: np.ndarray, rows: int) -> np.ndarray:
    return np.diff(np.r_[starts, rows])


def _hubs(region: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Each row's hub: the member of its region that is nearest to the majority of its bits."""
    starts = np.flatnonzero(np.r_[True, region[1:] != region[:-1]])
    lengths = _lengths(starts, len(region))
    of = np.repeat(np.arange(len(starts)), lengths)
    single = np.unpackbits(bits.view(np.uint8), axis=1)
    common = 2 * np.add.reduceat(single, starts, axis=0, dtype=np.int32) > lengths[:, None]
    away = (single != common[of]).sum(axis=1)
    return np.lexsort((away, of))[starts][of]


def _find_candidates(between_groups: bool):
    """Scan one stretch of the sorted orders: bucket, place, doc_id, group, bits.

    Emits candidate pairs (a, b) of different groups, and with an empty b the documents of buckets
    too full for the reach. At first, when every document is a group, only the closest neighbour and
    hub are candidates of a document there, marked as a ``choice``. ``between_groups`` takes all
    neighbours and hubs, and of full buckets only those with a candidate."""
    limit = BETWEEN_DIFFERING_BITS if between_groups else MAX_DIFFERING_BITS
    far_limit = FAR_DIFFERING_BITS * BETWEEN_BITS // HASHES if between_groups else FAR_DIFFERING_BITS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_bits = np.empty((4, 0), np.int64), b""
        for batch in batches:
            rows = np.concatenate([held, np.stack([np.asarray(c).astype(np.int64, copy=False) for c in batch.columns[:4]])], axis=1)
            bucket, place, doc, group = rows
            if not len(bucket):
                continue
            bits = np.frombuffer(held_bits + b"".join(batch.column(4).to_pylist()), np.uint32).reshape(len(bucket), -1)
            starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
            lengths = _lengths(starts, len(bucket))
            full = lengths > REACH + 1
            full[[0, -1]] |= lengths[[0, -1]] > 1  # these may go on in another batch
            dense = np.repeat(full, lengths)

            found = []
            for step in range(1, FAR_REACH + 1):
                near = np.flatnonzero((bucket[step:] == bucket[:-step]) & (group[step:] != group[:-step]))
                differing = _differing(bits, near, near + step)
                close = differing <= (limit if step <= REACH else far_limit)
                found.append(np.stack([near[close], near[close] + step, differing[close]]))
            neighbours = np.concatenate(found, axis=1)
            crowded, hubs = np.flatnonzero(dense), [np.empty((3, 0), np.int64)]
            for length in _REGION_BITS if len(crowded) else ():
                prefix = place[crowded].astype(np.uint64) >> np.uint64(63 - length) >> np.uint64(1)
                changes = (np.diff(bucket[crowded]) != 0) | (np.diff(prefix) != 0)
                hub = crowded[_hubs(np.r_[0, np.cumsum(changes)], bits[crowded])]
                differing = _differing(bits, crowded, hub)
                close = (group[crowded] != group[hub]) & (differing <= limit)
                hubs.append(np.stack([crowded[close], hub[close], differing[close]]))
            hubs = np.concatenate(hubs, axis=1)

            if between_groups:
                kinds = [(neighbours, None), (hubs, None)]
                met = np.zeros(len(bucket), bool)
                met[neighbours[:2]] = met[hubs[:2]] = True
                dense &= np.repeat(np.logical_or.reduceat(met, starts), lengths)
            else:
                in_dense = dense[neighbours[0]]
                both_ways = np.concatenate([neighbours[:, in_dense], neighbours[:, in_dense][[1, 0, 2]]], axis=1)
                kinds = [(neighbours[:, ~in_dense], None), (_closest(both_ways), _NEIGHBOUR), (_closest(hubs), _HUB)]
            for (left, right, differing), choice in kinds:
                yield _batch(doc[left], doc[right], differing, None if choice is None else np.full(len(left), choice, np.int32), None)
            yield _batch(doc[dense], None, None, None, bucket[dense])
            held, held_bits = rows[:, -FAR_REACH:], bits[-FAR_REACH:].tobytes()
    return run


def _closest(pairs: np.ndarray) -> np.ndarray:
    """Of the pairs (from, to, differing), the closest from each row."""
    pairs = pairs[:, np.lexsort((pairs[2], pairs[0]))]
    return pairs[:, np.r_[True, pairs[0, 1:] != pairs[0, :-1]]] if pairs.shape[1] else pairs


def _batch(a: np.ndarray, *others: np.ndarray | None) -> pa.RecordBatch:
    types = (pa.int64(), pa.int64(), pa.int32(), pa.int64())
    return pa.RecordBatch.from_arrays(
        [pa.array(a), *(pa.nulls(len(a), kind) if x is None else pa.array(x) for x, kind in zip(others, types, strict=True))],
        names=["a", "b", "differing", "choice", "bucket"])


def _confirm(size: int, percent: int):
    """Compare an anchor's shingle set with those of its group's members, which follow it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, anchor, anchor_id = None, None, None
        for batch in batches:
            left, right = [], []
            for to, part, doc, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                shingles = shingle_hashes(text, size)
                if (to, part) != group:
                    group, anchor, anchor_id = (to, part), shingles, doc
                elif doc != anchor_id:
                    common = _common(anchor, shingles)
                    if 100 * common >= percent * (len(anchor) + len(shingles) - common):
                        left.append(anchor_id)
                        right.append(doc)
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], names=["a", "b"])
    return run


def _common(a: np.ndarray, b: np.ndarray) -> int:
    both = np.sort(np.concatenate([a, b]), kind="stable")
    return int(np.count_nonzero(both[1:] == both[:-1]))


def _candidates(sketches: DataFrame, components: DataFrame | None = None,
                crowd: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Candidate pairs (a, b) of one forest, and the documents (a, bucket) of its dense regions.

    ``sketches`` has one row per different set. With ``components``, only pairs between these
    and regions with such pairs count. With ``crowd`` (doc_id, regions), only these buckets of each
    document are searched."""
    group, places = F.col("doc_id"), F.arrays_zip("buckets", "orders")
    if crowd is not None:
        sketches = sketches.join(crowd, "doc_id")
        places = F.filter(places, lambda place: F.array_contains("regions", place["buckets"]))
    if components is not None:
        sketches = sketches.join(components, F.col("doc_id") == F.col("node"), "left")
        group = F.coalesce("component", "doc_id")
    placed = sketches.select("doc_id", group.alias("group"), "bits", F.inline(places))
    if components is not None:
        placed = materialize(placed, "near-places")  # read twice: to find the ranges, and to sort
    ordered = (placed.select(F.col("buckets").alias("bucket"),
                             # the order key is unsigned: flip its sign bit to sort it as such
                             F.col("orders").bitwiseXOR(F.lit(-2**63)).alias("place"), "doc_id", "group", "bits")
               .repartitionByRange("bucket", "place", "doc_id").sortWithinPartitions("bucket", "place", "doc_id"))
    scanned = materialize(ordered.mapInArrow(_find_candidates(components is not None), _CANDIDATE_SCHEMA), "near-candidates")
    found = scanned.where("b IS NOT NULL")
    closest = found.where("choice IS NOT NULL").groupBy("a", "choice").agg(F.min(F.struct("differing", "b"))["b"].alias("b"))
    pairs = found.where("choice IS NULL").select("a", "b").unionByName(closest.select("a", "b"))
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return pairs, scanned.where("b IS NULL").select("a", "bucket")


def _links(docs: DataFrame, pairs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs (a, b) that are near duplicates by the texts of ``docs`` (doc_id, text)."""
    # An anchor with many partners is spread over groups, each with its own copy.
    spread = pairs.groupBy("a").agg(F.ceil(F.count("*") / GROUP_MEMBERS).alias("groups"))
    members = pairs.join(spread, "a").select(F.col("a").alias("to"), F.pmod(F.xxhash64("b"), F.col("groups")).alias("part"),
                                             F.col("b").alias("need"))
    anchors = spread.select(F.col("a").alias("to"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("part"),
                            F.col("a").alias("need"))
    needed = members.unionByName(anchors)
    # The texts needed grow with the corpus: plan the join as for a large one at every size.
    texts = (needed.hint("merge").join(docs.select(F.col("doc_id").alias("need"), "text"), "need")
             .select("to", "part", "need", "text")
             .repartition("to", "part").sortWithinPartitions("to", "part", F.col("need") != F.col("to"), "need"))
    return texts.mapInArrow(_confirm(shingle_words, percent), "a long, b long")


def _joined(components: DataFrame, links: DataFrame) -> DataFrame:
    """``components`` (node, component), further joined by links (a, b)."""
    known = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
    return connected_components(known.unionByName(links), "a", "b")


def _still_apart(dense: DataFrame, components: DataFrame) -> DataFrame:
    """Documents of dense regions (a, bucket) whose members are in several components: doc_id, regions."""
    grouped = dense.join(components, F.col("a") == F.col("node"), "left").select("a", "bucket", F.coalesce("component", "a").alias("in"))
    mixed = grouped.groupBy("bucket").agg(F.min("in").alias("low"), F.max("in").alias("high")).where("low != high")
    return dense.join(mixed, "bucket", "left_semi").groupBy(F.col("a").alias("doc_id")).agg(F.collect_set("bucket").alias("regions"))


def _search_again(docs: DataFrame, crowd: DataFrame, components: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``components``, joined by the links between them that are found among the documents of
    ``crowd`` (doc_id, regions): first in these regions of the same forest, then in fresh ones."""
    forest = quiet = 0
    while quiet < QUIET_FORESTS:
        crowd = materialize(crowd, "near-crowd-ids")
        docs = materialize(docs.join(crowd, "doc_id", "left_semi"), "near-crowd")
        if docs.isEmpty():
            break
        sketches = materialize(docs.mapInArrow(_sketches(shingle_words, forest, BETWEEN_BITS), _SKETCH_SCHEMA), "near-sketches")
        pairs, dense = _candidates(sketches, components, None if forest else crowd)
        links = materialize(_links(docs, materialize(pairs, "near-apart"), shingle_words, percent), "near-links")
        if not links.isEmpty():
            quiet = 0
            components = _joined(components, links)
        elif forest:
            quiet += 1
        crowd = _still_apart(dense, components)
        forest += 1
    return components


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest id reachable over
    links of at least ``percent`` similarity) and kept (it is that smallest id).

    Null and empty texts have no shingles and link to nothing. Documents with equal sets
    are one node of the search, however many they are. Rows that repeat an id stay
    together, as copies of one document. An empty table gives an empty result; other
    columns are ignored."""
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    sketches = materialize(docs.mapInArrow(_sketches(shingle_words), _SKETCH_SCHEMA), "near-sketches")
    firsts = (sketches.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first_id")))
    distinct_sets = sketches.join(firsts.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    pairs, dense = _candidates(distinct_sets)
    components = connected_components(_links(docs, pairs, shingle_words, percent), "a", "b")
    components = _search_again(docs, _still_apart(dense, components), components, shingle_words, percent)
    labels = (firsts.join(components, F.col("first_id") == F.col("node"), "left")
              .select("set_key", F.coalesce("component", "first_id").alias("component")))
    return (sketches.select("doc_id", "n_shingles", "set_key").join(labels, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
