"""Language identification by rank-order n-gram profiles.

A language's profile is the list of its most frequent letter n-grams, in order. A
document is given the language whose profile is nearest to its own list, where the
distance sums how far each n-gram is out of place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Length of a profile, and the distance of an n-gram that is missing from it.
PROFILE = 400
#: Labelled documents per language that profiles are learned from.
SAMPLE_PER_LANGUAGE = 2000
UNDETERMINED = "und"

_BITS = np.uint64(21)
_NONE = np.uint64((1 << 21) - 1)


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of a text's letter n-grams of one to three places, where one place
    may be the edge of a word. Case is ignored, and so are digits and punctuation."""
    places = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    places = np.where(_letters()[places], places, 0).astype(np.uint64)
    places = np.concatenate([[np.uint64(0)], places, [np.uint64(0)]])
    places = places[np.r_[True, (places[1:] != 0) | (places[:-1] != 0)]]
    if len(places) < 3:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    one = places[places != 0] | (_NONE << _BITS) | (_NONE << (_BITS + _BITS))
    two = (places[:-1] << _BITS) | places[1:] | (_NONE << (_BITS + _BITS))
    three = ((places[:-2] << (_BITS + _BITS)) | (places[1:-1] << _BITS) | places[2:])[places[1:-1] != 0]
    return np.unique(np.concatenate([one, two, three]), return_counts=True)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text, lang in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            codes, counts = ngrams(text)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()), pa.array(codes.view(np.int64)),
                                              pa.array(counts, pa.int64())], names=["lang", "gram", "n"])


def learn_profiles(labelled: DataFrame, sample: int = SAMPLE_PER_LANGUAGE) -> dict[str, list[int]]:
    """Profile of each language, from at most ``sample`` documents of each.

    ``labelled`` has doc_id, text and lang. The sample is fixed by the ids, so the same
    table always gives the same profiles. Rows without a language, and languages without
    a letter in their sample, are left out."""
    labelled = labelled.where("lang IS NOT NULL")
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labelled.select("doc_id", "lang").withColumn("at", F.row_number().over(by_hash)).where(F.col("at") <= sample)
              .select("doc_id"))
    counts = (labelled.join(F.broadcast(chosen), "doc_id", "left_semi").select("text", "lang")
              .mapInArrow(_counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("at", F.row_number().over(by_count)).where(F.col("at") <= PROFILE)
    profiles: dict[str, list[int]] = {}
    for row in sorted(top.collect(), key=lambda r: (r["lang"], r["at"])):
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


class Ranks:
    """Place of every known n-gram in each profile, ready to be compared with texts."""

    def __init__(self, profiles: dict[str, list[int]]):
        self.languages = sorted(profiles)
        self.grams = np.array(sorted({g & (2**64 - 1) for p in profiles.values() for g in p}), np.uint64)
        self.places = np.full((len(self.languages), len(self.grams) + 1), -1, np.int64)
        for row, lang in enumerate(self.languages):
            codes = np.array(profiles[lang], np.int64).view(np.uint64)
            self.places[row, np.searchsorted(self.grams, codes)] = np.arange(len(codes))

    def nearest(self, text: str | None) -> tuple[str, float]:
        """Language of a text, and its closeness to that profile: 1 for the same order, 0 if
        no n-gram is shared. Equally near languages are taken in alphabetical order."""
        codes, counts = ngrams(text)
        if not len(codes) or not self.languages:
            return UNDETERMINED, 0.0
        own = codes[np.argsort(-counts, kind="stable")[:PROFILE]]
        at = np.searchsorted(self.grams, own)
        at[at < len(self.grams)] = np.where(self.grams[at[at < len(self.grams)]] == own[at < len(self.grams)],
                                            at[at < len(self.grams)], len(self.grams))
        theirs = self.places[:, at]
        apart = np.where(theirs < 0, PROFILE, np.abs(theirs - np.arange(len(own)))).sum(axis=1)
        best = int(apart.argmin())
        return self.languages[best], 1.0 - float(apart[best]) / (PROFILE * len(own))


def identify(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every document, from its whole text.

    Texts that are null or have no letter are ``und`` with score 0, and so is everything if
    no profile was learned. Only doc_id and text are read."""
    ranks = docs.sparkSession.sparkContext.broadcast(Ranks(profiles))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [ranks.value.nearest(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x[0] for x in found], pa.string()),
                                              pa.array([x[1] for x in found], pa.float64())], names=["doc_id", "lang_pred", "score"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, lang_pred string, score double")


def add_language(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """``docs`` with a column lang_pred, the language of its text as in ``identify``. An existing
    column of this name is replaced; rows need no id, and all of them stay."""
    ranks = docs.sparkSession.sparkContext.broadcast(Ranks(profiles))
    docs = docs.drop("lang_pred")
    schema = StructType([*docs.schema, StructField("lang_pred", StringType())])
    text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [ranks.value.nearest(each.as_py())[0] for each in batch.column(text)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], names=schema.names)
    return docs.mapInArrow(run, schema)
