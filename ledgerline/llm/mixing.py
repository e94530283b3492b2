"""Mixing a corpus to target shares of source, language and topic.

Iterative proportional fitting: the token weights of all (source, language, topic) cells
are scaled to the targets of one dimension after another, until all fit at once. Documents
are then drawn with their cell's calibrated probability.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import materialize, work_dir

#: Bytes of text per token, for weights that need no tokenizer.
BYTES_PER_TOKEN = 4
NONE = "(none)"
#: Share of the tokens from which a value can reach its tempered target; rarer ones are drawn whole.
RARE = 0.01


def estimated_tokens(text: Column) -> Column:
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / BYTES_PER_TOKEN).cast("double")


def topic_by_cues(text: Column, cues: dict[str, list[str]], other: str) -> Column:
    """The first topic of which a cue occurs in the text, or ``other``."""
    topic = F.lit(other)
    for name, words in reversed(cues.items()):
        topic = F.when(reduce(Column.__or__, [F.contains(text, F.lit(w)) for w in words]), name).otherwise(topic)
    return topic


def tempered_targets(cells: DataFrame, dimensions: list[str], power: float) -> dict[str, DataFrame]:
    """Targets that lift small values: each value's tokens to the given power, below 1."""
    return {d: cells.groupBy(F.col(d).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("share")) for d in dimensions}


def token_cells(docs: DataFrame, dimensions: dict[str, Column], tokens: Column) -> DataFrame:
    """Tokens of each combination of the dimensions' values; null values count as ``(none)``."""
    named = docs.select(*[F.coalesce(c.cast("string"), F.lit(NONE)).alias(d) for d, c in dimensions.items()], tokens.alias("tokens"))
    return named.groupBy(*dimensions).agg(F.sum("tokens").alias("tokens")).where("tokens > 0")


def _wanted(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """(dimension, value, own, wanted): each value's tokens, and those that its target gives it
    of all tokens. A value without a target wants its own tokens."""
    found = []
    for d, target in targets.items():
        own = cells.groupBy(F.col(d).alias("value")).agg(F.sum("tokens").alias("own"))
        known = target.groupBy("value").agg(F.sum("share").alias("share"))
        wanted = own.join(known, "value", "left").join(F.broadcast(  # one row
            own.join(known, "value").agg(F.sum("share").alias("shares"), F.sum("own").alias("owns"))))
        found.append(wanted.select(F.lit(d).alias("dimension"), "value", "own",
                                   F.coalesce(F.col("share") / F.col("shares") * F.col("owns"), "own").alias("wanted")))
    return reduce(DataFrame.unionByName, found).checkpoint()


def _within_supply(wanted: DataFrame, share: float) -> DataFrame:
    """``wanted`` for a sample of ``share`` of all tokens, in which no value gets more than its
    own: what a value is short of goes to the others of its dimension, in proportion."""
    scales = {r["dimension"]: share for r in wanted.select("dimension").distinct().collect()}
    while scales:
        scale = reduce(lambda found, d: F.when(F.col("dimension") == d, F.lit(scales[d])).otherwise(found), scales, F.lit(share))
        short = F.col("wanted") * scale >= F.col("own")
        sums = wanted.groupBy("dimension").agg(
            (F.sum("own") * share - F.sum(F.when(short, F.col("own")).otherwise(0.0))).alias("left"),
            F.sum(F.when(short, 0.0).otherwise(F.col("wanted"))).alias("open")).collect()
        grown = {r["dimension"]: max(scales[r["dimension"]], r["left"] / r["open"] if r["open"] else 0.0) for r in sums}
        if all(grown[d] <= scales[d] * (1 + 1e-9) for d in scales):
            return wanted.withColumn("wanted", F.least("own", F.col("wanted") * scale))
        scales = grown
    return wanted


def _fit(cells: DataFrame, wanted: DataFrame, dimensions: list[str], tolerance: float, sweeps: int) -> DataFrame:
    """Scale the weights of ``cells``, between their low and high, until every value has what it wants."""
    for d in dimensions:
        cells = cells.join(wanted.where(F.col("dimension") == d).select(F.col("value").alias(d), F.col("wanted").alias(f"_{d}")), d)
    cells = cells.checkpoint()
    for _ in range(sweeps):
        cells = cells.withColumn("_before", F.col("weight"))
        for d in dimensions:
            sums = cells.groupBy(d).agg(F.sum("weight").alias("_sum"), *[
                F.sum(F.when(at_end, F.col("weight")).otherwise(0.0)).alias(name)
                for name, at_end in (("_lows", F.col("weight") <= F.col("low")), ("_highs", F.col("weight") >= F.col("high")))])
            # Cells at the end of their range can't move further, so the others make up for them.
            fixed = F.when(F.col("_sum") < F.col(f"_{d}"), F.col("_highs")).otherwise(F.col("_lows"))
            factor = F.when(F.col("_sum") > fixed, (F.col(f"_{d}") - fixed) / (F.col("_sum") - fixed)).otherwise(F.lit(1.0))
            cells = (cells.join(sums, d).withColumn("weight", F.least("high", F.greatest("low", F.col("weight") * factor)))
                     .drop("_sum", "_lows", "_highs"))
        cells = cells.withColumn("_off", F.abs(F.col("weight") - F.col("_before")) / F.greatest("_before", F.lit(1e-9))).drop("_before").checkpoint()
        if (cells.agg(F.max("_off")).first()[0] or 0.0) <= tolerance:
            break
        cells = cells.drop("_off")
    return cells.select(*dimensions, "tokens", "weight")


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 0.001, sweeps: int = 50) -> DataFrame:
    """``cells`` with the weight that makes every dimension's sums match its targets.

    A target table has value and share; shares are relative to their sum over the values
    that occur. A value without a target keeps its own share of tokens. Fitting ends when a
    sweep changes no weight by more than ``tolerance`` of it, or after ``sweeps``."""
    work_dir(cells.sparkSession)  # checkpoints need the shared folder
    free = cells.withColumns({"weight": F.col("tokens"), "low": F.lit(0.0), "high": F.lit(float("inf"))})
    return _fit(free, _wanted(cells, targets), list(targets), tolerance, sweeps)


def sample_weights(cells: DataFrame, targets: dict[str, DataFrame], share: float | None = None,
                   tolerance: float = 0.001, sweeps: int = 50) -> DataFrame:
    """``cells`` with the tokens to draw from each: ``share`` of all, and never more than a cell has.

    Values that have fewer tokens than their targets ask for are drawn whole, and the other
    values share the rest. Where targets contradict each other, a cell is still drawn at half
    the rate of its least wanted value or more. Without ``share``, the sample is the largest
    in which no value is short of its target."""
    work_dir(cells.sparkSession)  # checkpoints need the shared folder
    wanted = _wanted(cells, targets)
    if share is None:
        share = 1 / (wanted.agg(F.max(F.col("wanted") / F.col("own"))).first()[0] or 1.0)
    wanted = _within_supply(wanted, min(share, 1.0)).checkpoint()
    rates = cells
    for d in targets:
        rates = rates.join(wanted.where(F.col("dimension") == d).select(F.col("value").alias(d), (F.col("wanted") / F.col("own")).alias(f"_{d}")), d)
    every = F.array(*[f"_{d}" for d in targets])
    low = F.when(F.array_max(every) >= 1 - 1e-9, F.col("tokens")).otherwise(F.col("tokens") * F.array_min(every) / 2)
    ranged = rates.withColumns({"low": low, "high": F.col("tokens"), "weight": F.greatest(low, F.col("tokens") * min(share, 1.0))})
    return _fit(ranged.drop(*[f"_{d}" for d in targets]), wanted, list(targets), tolerance, sweeps)


def mix(docs: DataFrame, dimensions: dict[str, Column], power: float = 0.9, targets: dict[str, DataFrame] | None = None,
        id_column: str = "doc_id", text_column: str = "text", seed: int = 0, share: float | None = None) -> DataFrame:
    """A sample of ``docs`` whose tokens fit the targets, with columns mix_tokens,
    mix_probability and one mix_<dimension> for each dimension.

    The sample holds ``share`` of all tokens. Values too rare for their targets keep all their
    documents, and the rest is fitted without them, so they don't shrink the sample.

    Without ``targets``, every dimension is tempered with ``power``, and ``share`` is by default
    0.01 ** (1 - power), 63% for 0.9: then every value with 1% of the tokens or more can reach
    its target. With ``targets``, the sample is by default the largest in which all values reach
    theirs. The draw is fixed by id and seed; rows that repeat an id stay or go together. Null
    and empty texts have no tokens and are left out."""
    tokens = estimated_tokens(F.col(text_column))
    cells = materialize(token_cells(docs, dimensions, tokens), "mix-cells")
    if share is None and not targets:
        share = RARE ** (1 - power)
    fitted = sample_weights(cells, targets or tempered_targets(cells, list(dimensions), power), share)
    # Stored, so that Spark knows the size of this table and joins it accordingly.
    chances = materialize(fitted.select(*[F.col(d).alias(f"mix_{d}") for d in dimensions],
                                        (F.col("weight") / F.col("tokens")).alias("mix_probability")), "mix-chances")
    keyed = docs.withColumns({f"mix_{d}": F.coalesce(c.cast("string"), F.lit(NONE)) for d, c in dimensions.items()}
                             | {"mix_tokens": tokens.cast("long")}).where("mix_tokens > 0")
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column).cast("string")), 11) / F.lit(float(1 << 53))
    joined = keyed.join(chances, [f"mix_{d}" for d in dimensions]).where(draw < F.col("mix_probability"))
    return joined.select(*[F.col(f"`{c}`") for c in docs.columns], *[f"mix_{d}" for d in dimensions], "mix_tokens", "mix_probability")
