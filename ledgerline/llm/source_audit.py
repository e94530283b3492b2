"""Compare the word use of a language's sources with one another and with the language as a whole.

The divergence of two sources is a sum over all terms of the language. Most terms are absent from
most sources, so the sum is taken in three steps: as if every term were absent from both, then
corrected for the terms of each source, then corrected for the terms that both use.

The last step needs every pair of sources that share a term. Each term is a row of its sources'
nonzero shares in the order of the sources. The rows form a tree in which rows that begin alike
share a path, and a node counts the rows through it. A correction is worked out once for a node and
each of its ancestors, times that count. In sorted rows, those through one node stand together,
and any stretch of rows can be summed up by itself, so no task needs a whole tree.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.words import LETTERS, word_blocks
from ledgerline.session import materialize

#: Shares are whole numbers of this size for the whole text.
WHOLE = 1_000_000_000
#: Different terms that a task counts before it passes them on.
HELD_TERMS = 400_000


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term of a (lang, source), and one row without a term, so
    that groups without words are known too."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def passed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, documents) in counts.items():
            terms = [None, *occurrences]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(terms)), pa.array([source] * len(terms)), pa.array(terms, pa.binary()),
                 pa.array([0, *occurrences.values()], pa.int64()), pa.array([0, *map(documents.__getitem__, occurrences)], pa.int64())],
                names=["lang", "source", "term", "n", "docs"])
        counts.clear()

    held = 0
    for batch in batches:
        for lang, source, text in zip(*(batch.column(i) for i in range(3)), strict=True):
            occurrences, documents = counts[lang.as_py(), source.as_py()]
            before = len(occurrences)
            found: set[bytes] = set()
            for words, _ in word_blocks(text.as_py(), LETTERS):
                occurrences.update(words)
                found.update(words)
            documents.update(found)
            held += len(occurrences) - before
            if held > HELD_TERMS:
                yield from passed_on()
                held = 0
    yield from passed_on()


def _correct_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum up the corrections of all pairs of sources that share a term, over sorted rows (lang, path).
    A path has the source, its share without the term, and its share."""
    sums: dict[tuple[str, str, str], int] = defaultdict(int)
    for batch in batches:
        edges = np.flatnonzero(np.diff(np.asarray(batch.column(0).dictionary_encode().indices))) + 1
        for start, end in pairwise([0, *edges.tolist(), batch.num_rows]):
            if start < end:
                lang = batch.column(0)[start].as_py()
                for source, item, value in _tree_corrections(batch.column(1)[start:end]):
                    sums[lang, source, item] += value
    yield pa.RecordBatch.from_arrays(
        [pa.array([key[i] for key in sums], pa.string()) for i in range(3)] + [pa.array(sums.values(), pa.int64())],
        names=["lang", "source", "item", "value"])


def _tree_corrections(paths: pa.ListArray) -> Iterator[tuple[str, str, int]]:
    """Corrections of one tree, worked out for all nodes of a depth and their ancestors at once."""
    nodes = paths.flatten()
    names = nodes.field("source").dictionary_encode()
    lengths = np.asarray(paths.value_lengths())
    filled = np.arange(lengths.max()) < lengths[:, None]
    source, zero, share = (np.zeros(filled.shape, np.int64) for _ in range(3))
    for table, column in ((source, names.indices), (zero, nodes.field("zero")), (share, nodes.field("share"))):
        table[filled] = np.asarray(column)
    # A row opens new nodes from the first place on where it differs from the row before.
    differs = np.ones(filled.shape, bool)
    differs[1:] = (source[1:] != source[:-1]) | (share[1:] != share[:-1]) | (filled[1:] != filled[:-1])
    opens = np.logical_or.accumulate(differs, axis=1)
    sums = np.zeros((len(names.dictionary),) * 2, np.int64)
    for depth in range(1, filled.shape[1]):
        first = np.flatnonzero(opens[:, depth])
        rows = np.diff(np.r_[first, len(lengths)])  # through each node
        first, rows = first[filled[first, depth]], rows[filled[first, depth]]
        p, p_zero = share[first, depth], zero[first, depth]
        for above in range(depth):
            q, q_zero = share[first, above], zero[first, above]
            corrections = _part(p, q) - _part(p, q_zero) - _part(p_zero, q) + _part(p_zero, q_zero)
            np.add.at(sums, (source[first, above], source[first, depth]), rows * corrections)
    labels = names.dictionary.to_pylist()
    for above, below in np.argwhere(sums).tolist():
        yield labels[above], labels[below], int(sums[above, below])


def _part(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _divergence(p: Column, q: Column) -> Column:
    """One term's part in the divergence of two shares, rounded down."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term with ``n`` of ``total`` occurrences, as a whole number."""
    scaled = F.lit(WHOLE).cast("decimal(10,0)") * (n + 2).cast("decimal(20,0)")
    return F.when(terms > 0, F.call_function("div", scaled, total + 2 * terms) + 1)


def _both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.unionByName(pairs.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))


def source_divergences(docs: DataFrame, min_docs: int = 10, top_terms: int = 10, lang_column: str = "lang",
                       source_column: str = "source", text_column: str = "text") -> DataFrame:
    """How each source's words differ from those of the other sources of its language.

    One row per (lang, source, part, item) with value and rank (from 1, highest value first, equal
    ones by item). Part ``pair`` has every other source of the language and the divergence from it,
    part ``term`` the ``top_terms`` terms that are more frequent in the source than in the language.

    Terms are runs of letters and characters beyond ASCII, with A-Z lower-cased, that are in at least
    ``min_docs`` documents of the language. A null lang, source or text counts as an empty one. A
    source without terms is compared like any other; if a language has no terms, its divergences are
    0. Repeated rows count repeatedly. An empty table gives an empty result; other columns are ignored."""
    def filled(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit(""))
    counted = (docs.select(filled(lang_column).alias("lang"), filled(source_column).alias("source"),
                           filled(text_column).cast("binary").alias("text"))
               .mapInArrow(_count_terms, "lang string, source string, term binary, n long, docs long")
               .withColumn("term", F.col("term").cast("string"))
               .repartition("lang", "term")  # serves the sums of a source and those of its language
               .groupBy("lang", "source", "term")
               .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    one_term = Window.partitionBy("lang", "term")  # a row per source
    kept = materialize(counted.withColumn("lang_docs", F.sum("docs").over(one_term)).withColumn("lang_n", F.sum("n").over(one_term))
                       .where(F.col("term").isNull() | (F.col("lang_docs") >= min_docs))
                       .select("lang", "source", "term", "n", "lang_n"), "audit-terms")
    langs = (kept.where("term IS NOT NULL").groupBy("lang")
             .agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_total")))
    groups = materialize(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(langs, "lang", "left")
                         .withColumn("terms", F.coalesce("terms", F.lit(0)))
                         .withColumn("zero", _share(F.lit(0), F.col("total"), F.col("terms"))), "audit-groups")
    shares = materialize(kept.where("term IS NOT NULL").join(groups, ["lang", "source"])
                         .select("lang", "source", "term", "zero", _share(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
                                 _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("lang_share")), "audit-shares")

    others = groups.select("lang", F.col("source").alias("item"), F.col("zero").alias("other_zero"))
    absent = _divergence(F.col("zero"), F.col("other_zero"))
    neither = (groups.join(others, "lang").where("source != item")
               .select("lang", "source", "item", F.coalesce(F.col("terms") * absent, F.lit(0)).alias("value")))
    one_of_two = (shares.groupBy("lang", "source", "zero", "share").agg(F.count("*").alias("rows"))
                  .join(others, "lang").where("source != item").groupBy("lang", "source", "item")
                  .agg(F.sum(F.col("rows") * (_divergence(F.col("share"), F.col("other_zero")) - absent)).alias("value")))
    paths = shares.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("source", "zero", "share"))).alias("path"))
    both = (paths.select("lang", "path").repartitionByRange("lang", "path").sortWithinPartitions("lang", "path")
            .mapInArrow(_correct_pairs, "lang string, source string, item string, value long"))
    pairs = (neither.unionByName(_both_ways(one_of_two.unionByName(both)))
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair")))

    terms = (shares.where("share > lang_share")
             .select("lang", "source", F.col("term").alias("item"), _divergence(F.col("share"), F.col("lang_share")).alias("value"),
                     F.lit("term").alias("part")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    columns = ["lang", "source", "part", "item", "value"]
    return pairs.select(*columns, rank).unionByName(terms.select(*columns, rank).where(F.col("rank") <= top_terms))
