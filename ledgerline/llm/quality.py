"""Quality rules by how far a text's make-up is from its language.

A document's histogram of character classes and its histogram of common words are compared
with those of all documents in its language, by Jensen-Shannon distance. Texts of marks,
numbers or word salad stand out. Short texts, and languages with little text, are too
noisy to be judged in this way. Fixed rules on length and repetition come first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.expressions import after, let
from ledgerline.session import materialize

_SPACE = r"[\x20\x09-\x0D]"

#: Common short words of English, German, French and Spanish.
COMMON_WORDS = ["the", "of", "and", "to", "in", "is", "that", "for", "it", "was",
                "der", "die", "und", "das", "ist", "nicht", "ein", "zu", "den", "mit",
                "le", "les", "et", "des", "est", "une", "que", "pour", "dans", "sur",
                "el", "los", "y", "del", "las", "por", "con", "no", "se", "su"]

#: Character classes, each counted in what the ones before have left.
CHARACTER_CLASSES = {"lower": "[a-z]+", "space": r"[\x20\x09-\x0D]+", "upper": "[A-Z]+", "beyond_ascii": r"[^\x00-\x7F]+",
                     "digit": "[0-9]+", "sentence": r"[.,;:!?'\"()-]+"}


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 20
    max_repeated_percent: int = 30
    repeat_window: int = 8
    #: Documents and references need this many words to be compared.
    min_judged_words: int = 50
    min_reference_words: int = 5000
    max_character_distance: float = 0.25
    max_word_distance: float = 0.33


def _repeated_words(words: Column, window: int) -> Column:
    """Words inside windows that occur at least twice. Windows are hashed by joining hashes
    of half their length, and equal ones meet by sorting, so long texts stay cheap."""
    def twice_as_wide(hashes: Column, width: int) -> Column:
        return let(hashes, lambda h: F.zip_with(h, after(h, width), lambda a, b: F.xxhash64(a, b)))

    hashes, width = F.transform(words, lambda w: F.xxhash64(w)), 1
    while width < window:
        hashes, width = twice_as_wide(hashes, width), 2 * width
    hashes = let(hashes, lambda h: F.slice(h, 1, F.greatest(F.size(h) - (window - 1), F.lit(0))))

    def covered(all_windows: Column) -> Column:
        placed = F.sort_array(F.zip_with(all_windows, F.sequence(F.lit(1), F.size(all_windows)),
                                         lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twins = let(placed, lambda p: F.flatten(F.zip_with(p, after(p, 1), lambda a, b: F.when(
            a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")))))
        starts = F.sort_array(F.array_distinct(twins))
        return let(starts, lambda s: F.aggregate(
            F.zip_with(s, after(s, 1), lambda a, b: F.least(F.lit(window), F.coalesce(b - a, F.lit(window)))),
            F.lit(0), lambda total, n: total + n))
    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0)))


def text_counts(docs: DataFrame, window: int = 8) -> DataFrame:
    """Per document: doc_id, lang, the counts that fixed rules use, and both histograms.

    The counts are n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines
    with a word that repeat an earlier one) and n_repeat_words. A null text has no words."""
    # A window of 2, 4, 8 ... words is hashed in as many doublings.
    assert window & (window - 1) == 0, "the window must be a power of two"
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), text.alias("text"))
    words = F.filter(F.split("text", _SPACE + "+"), lambda w: w != "")
    lines = F.filter(F.split("text", "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    docs = docs.select(
        "doc_id", "lang", "text",
        let(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w, window).cast("long").alias("n_repeat_words"),
            F.concat(F.lit(" "), F.array_join(F.filter(w, lambda x: x.isin(COMMON_WORDS)), "  "), F.lit(" ")).alias("common"),
        )).alias("w"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
    rest, classes = F.col("text"), []
    for pattern in CHARACTER_CLASSES.values():
        left = F.regexp_replace(rest, pattern, "")
        classes.append(F.char_length(rest) - F.char_length(left))
        rest = left
    common = F.col("w.common")
    hits = [(F.char_length(common) - F.char_length(F.replace(common, F.lit(f" {word} "), F.lit("")))) / (len(word) + 2) for word in COMMON_WORDS]
    return docs.select(
        "doc_id", "lang", "w.n_words", "w.word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words",
        F.array(*[c.cast("double") for c in [*classes, F.char_length(rest)]]).alias("characters"),
        F.array(*hits).alias("common"))


def _shares(counts: Column, total: Column) -> Column:
    return F.transform(counts, lambda n: F.when(total > 0, n / total).otherwise(F.lit(0.0)))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two arrays of shares."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(F.lit(0.0))
    terms = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda x, y: x + y) / 2, F.lit(0.0)))


def _histograms(characters: Column, common: Column, words: Column) -> list[Column]:
    """Shares of the character classes, and of the common words and all others."""
    total = F.aggregate(characters, F.lit(0.0), lambda a, b: a + b)
    others = words - F.aggregate(common, F.lit(0.0), lambda a, b: a + b)
    return [let(total, lambda t: _shares(characters, t)), _shares(F.array_append(common, others), words)]


def language_references(counts: DataFrame) -> DataFrame:
    """Both histograms over all documents of each language, and of all documents for those
    without one."""
    sizes = {"characters": len(CHARACTER_CLASSES) + 1, "common": len(COMMON_WORDS)}
    sums = [F.sum(F.col(c)[i]).alias(f"{c}{i}") for c, n in sizes.items() for i in range(n)]
    summed = (counts.rollup("lang").agg(F.grouping("lang").alias("all"), F.sum("n_words").alias("words"), *sums)
              .where("all = 1 OR lang IS NOT NULL"))
    characters, common = (F.array(*[F.col(f"{c}{i}") for i in range(n)]) for c, n in sizes.items())
    shares = _histograms(characters, common, F.col("words"))
    return summed.select("lang", F.col("words").alias("reference_words"), shares[0].alias("reference_characters"),
                         shares[1].alias("reference_common"))


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The counts of every document, base_failed (a fixed rule is broken), character_distance and
    word_distance to its language, and kept.

    ``docs`` has doc_id, text and lang; other columns are ignored. Distances are null where
    the document or its language has too few words; such documents pass unless a fixed rule
    fails them, as one with a null or empty text does."""
    counts = materialize(text_counts(docs, rules.repeat_window), "quality-counts")
    # Stored, so that Spark knows the size of this table and joins it accordingly.
    references = materialize(language_references(counts), "quality-references")
    joined = counts.join(references.withColumnRenamed("lang", "of"), F.col("lang").eqNullSafe(F.col("of")), "left")
    own = _histograms(F.col("characters"), F.col("common"), F.col("n_words"))
    judged = (F.col("n_words") >= rules.min_judged_words) & (F.col("reference_words") >= rules.min_reference_words)
    judged_docs = joined.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        ((F.col("n_words") < rules.min_words)
         | (100 * F.col("n_repeat_words") > rules.max_repeated_percent * F.col("n_words"))).alias("base_failed"),
        F.when(judged, js_distance(own[0], F.col("reference_characters"))).alias("character_distance"),
        F.when(judged, js_distance(own[1], F.col("reference_common"))).alias("word_distance"))
    near = ((F.coalesce("character_distance", F.lit(0.0)) <= rules.max_character_distance)
            & (F.coalesce("word_distance", F.lit(0.0)) <= rules.max_word_distance))
    return judged_docs.withColumn("kept", ~F.col("base_failed") & near)
