"""Secret scan: fixed patterns, and character Markov models for what has no pattern.

One model knows how characters follow one another in random strings, the other how they do
in ordinary words and identifiers. A token is taken for a secret if the first explains it
better: its log-likelihood ratio per character is above a threshold. Both are trained from
labelled samples by counting character pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.expressions import after, let, running
from ledgerline.session import materialize

#: kind: (pattern, the group whose length counts, least length of that group)
PATTERNS = {
    "assign": (r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]"""
               r"""|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
#: Natural logarithm of the likelihood ratio per character above which a token is a secret.
THRESHOLD = 0.7
#: Documents whose words train the model of ordinary text, and secrets that train the other.
SAMPLE_DOCUMENTS = 2000
SAMPLE_SECRETS = 20_000

_FIRST, _COUNT = 32, 95  # printable ASCII


def _spans(text: Column, kind: str, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Leftmost non-overlapping matches as (start, kind, end, value), in code points.

    The gaps between matches come from splitting at the pattern; with the lengths of the
    matches they add up to each start."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    gaps = F.split(text, pattern, -1)

    def placed(m: Column) -> Column:
        lengths = F.zip_with(F.slice(gaps, 1, F.size(m)), m, lambda gap, match: F.char_length(gap) + F.char_length(match))
        pieces = F.arrays_zip(running(lengths, lambda total, n: total + n).alias("end"), m.alias("match"), values.alias("value"))
        spans = F.transform(pieces, lambda p: F.struct((p["end"] - F.char_length(p["match"])).alias("start"), F.lit(kind).alias("kind"),
                                                       p["end"].alias("end"), p["value"].alias("value")))
        return F.filter(spans, lambda span: F.char_length(span["value"]) >= least)
    none = F.array().cast("array<struct<start:int,kind:string,end:int,value:string>>")
    return let(matches, lambda m: F.when(F.size(m) > 0, placed(m)).otherwise(none))


def _pair_codes(value: Column) -> Column:
    """Each neighbouring pair of printable ASCII characters as one number."""
    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c) - _FIRST)
    return let(codes, lambda x: F.slice(F.zip_with(x, after(x, 1), lambda a, b: a * _COUNT + b), 1, F.greatest(F.size(x) - 1, F.lit(0))))


def train_ratio(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every character pair, from samples with text and is_secret.

    Both models are smoothed: half a count for each pair, spread by how common its second
    character is anywhere, so that unseen pairs say little. Samples of one kind only, or
    none, give ratios of 0."""
    pairs = samples.where("text IS NOT NULL").select("is_secret", F.explode(_pair_codes(F.regexp_replace("text", r"[^\x20-\x7E]", " "))).alias("pair"))
    counts = {True: {}, False: {}}
    for row in pairs.groupBy("is_secret", "pair").count().collect():  # at most 2 x 95 x 95 rows
        counts[row["is_secret"]][row["pair"]] = row["count"]
    if not all(counts.values()):
        return [0.0] * _COUNT**2
    logs = {}
    for kind, seen in counts.items():
        firsts, seconds = [0.0] * _COUNT, [1.0] * _COUNT
        for pair, n in seen.items():
            firsts[pair // _COUNT] += n
            seconds[pair % _COUNT] += n
        total, prior = sum(seconds), 20.0
        logs[kind] = [math.log((seen.get(p, 0) + prior * seconds[p % _COUNT] / total) / (firsts[p // _COUNT] + prior))
                      for p in range(_COUNT**2)]
    return [a - b for a, b in zip(logs[True], logs[False], strict=True)]


def _score(value: Column, ratios: list[float]) -> Column:
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")
    pairs = _pair_codes(value)
    return let(pairs, lambda p: F.aggregate(p, F.lit(0.0), lambda total, pair: total + F.get(table, pair)) / F.greatest(F.size(p), F.lit(1)))


def _labelled_samples(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Values that the patterns have caught, and words of documents without any."""
    secrets = (found.select("doc_id", F.explode("base.value").alias("text")).orderBy(F.xxhash64("doc_id", "text"), "text")
               .limit(SAMPLE_SECRETS).select("text", F.lit(True).alias("is_secret")))
    clean = found.where(F.size("base") == 0).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    words = (docs.join(F.broadcast(clean), "doc_id", "left_semi")
             .select(F.explode(F.regexp_extract_all("text", F.lit("[A-Za-z][A-Za-z0-9_-]{5,}"), F.lit(0))).alias("text")))
    return secrets.unionByName(words.select("text", F.lit(False).alias("is_secret")))


def find_secrets(docs: DataFrame, samples: DataFrame | None = None, threshold: float = THRESHOLD) -> DataFrame:
    """doc_id and secrets: (start, kind, end, value) of every secret in each text, in order.

    Places are code points, the end exclusive. Pattern matches keep their kind; tokens that
    only the models find are of kind ``markov`` and overlap no pattern match. ``samples``
    (text, is_secret) train the models; without them, a bounded sample of the matches and
    words of ``docs`` does. Null and empty texts have no secrets; rows that repeat a doc_id
    are scanned one by one."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    base = F.concat(*[_spans(F.col("text"), kind, *rule) for kind, rule in PATTERNS.items()])
    found = materialize(docs.select("doc_id", base.alias("base"), _spans(F.col("text"), "markov", CANDIDATE).alias("tokens")), "secret-spans")
    ratios = train_ratio(_labelled_samples(docs, found) if samples is None else samples)
    rank = {kind: i for i, kind in enumerate([*PATTERNS, "markov"])}

    def place(span: Column) -> Column:
        order = F.lit(len(rank))
        for kind, i in rank.items():
            order = F.when(span["kind"] == kind, i).otherwise(order)
        return F.struct(span["start"].alias("start"), order.alias("order"), span.alias("span"))

    def chosen(spans: Column) -> Column:
        """Pattern matches, and likely secrets between the end of all matches before and the next one."""
        def matched(s: Column) -> Column:
            return s["order"] < rank["markov"]
        ended = running(F.transform(spans, lambda s: F.when(matched(s), s["span"]["end"]).otherwise(0)), F.greatest)
        nexts = F.transform(F.reverse(spans), lambda s: F.when(matched(s), s["start"]).otherwise(2**31 - 1))
        return let(ended, lambda before: let(F.reverse(running(nexts, F.least)), lambda after: F.filter(
            spans, lambda s, i: matched(s) | ((F.get(before, i) <= s["start"]) & (F.get(after, i) >= s["span"]["end"])
                                              & (_score(s["span"]["value"], ratios) > threshold)))))
    in_order = let(F.sort_array(F.transform(F.concat("base", "tokens"), place)), chosen)
    return found.select("doc_id", F.transform(in_order, lambda s: s["span"]).alias("secrets"))
