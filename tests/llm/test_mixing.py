from collections import defaultdict

from pyspark.sql import functions as F

from ledgerline.llm.mixing import mix, rake, sample_weights, topic_by_cues


def _cells(spark):
    rows = [(s, lang, t, 100.0 * (1 + i) * (1 + j) + 37 * k) for i, s in enumerate("abc") for j, lang in enumerate(["en", "de"])
            for k, t in enumerate(["x", "y"])]
    return spark.createDataFrame(rows, "source string, lang string, topic string, tokens double")


def _table(spark, shares):
    return spark.createDataFrame(list(shares.items()), "value string, share double")


def test_sums_match_all_targets(spark):
    targets = {"source": {"a": 0.5, "b": 0.3, "c": 0.2}, "lang": {"en": 3.0, "de": 1.0}, "topic": {"x": 0.1, "y": 0.9, "absent": 5.0}}
    rows = rake(_cells(spark), {d: _table(spark, t) for d, t in targets.items()}, tolerance=1e-6).collect()
    total = sum(r["tokens"] for r in rows)
    for d, want in targets.items():
        present = {r[d] for r in rows}
        got = defaultdict(float)
        for r in rows:
            got[r[d]] += r["weight"] / total
        for value in present:
            assert abs(got[value] - want[value] / sum(v for k, v in want.items() if k in present)) < 1e-4


def test_values_without_target_keep_their_share(spark):
    rows = rake(_cells(spark), {"source": _table(spark, {"a": 1.0, "b": 1.0})}).collect()
    share = lambda c: sum(r[c] for r in rows if r["source"] == "c") / sum(r[c] for r in rows)
    assert abs(share("weight") - share("tokens")) < 1e-9


def test_sample_fits_the_targets(spark):
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.lit("some text of a few words").alias("text"),
                                      F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("source"),
                                      F.lit(1).alias("tokens"), F.lit(2).alias("weight"))
    sample = mix(docs, {"source": F.col("source")}, targets={"source": _table(spark, {"small": 1.0, "large": 1.0})})
    n = {r["source"]: r["count"] for r in sample.groupBy("source").count().collect()}
    assert n["small"] == 4000 and abs(n["large"] - 4000) < 300
    assert sample.columns[:5] == docs.columns


def test_a_rare_document_does_not_shrink_the_sample(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("some text of a few words").alias("text"),
                                      F.when(F.col("id") % 4 == 0, "de").otherwise("en").alias("lang"),
                                      F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("source"))
    rare = spark.createDataFrame([(-1, "one more text", None, "a")], "doc_id long, text string, lang string, source string")
    dims = {"language": F.col("lang"), "source": F.col("source")}
    before, after = mix(docs, dims), mix(docs.unionByName(rare), dims)
    assert abs(before.count() - 0.63 * 20_000) < 300 and abs(after.count() - before.count()) < 100
    assert after.where("doc_id = -1").first()["mix_probability"] == 1.0


def test_no_cell_is_emptied_where_targets_contradict_each_other(spark):
    rows = [("a", "rare", 90.0), ("a", "en", 10.0), ("b", "en", 9900.0)]
    targets = {"source": _table(spark, {"a": 0.005, "b": 0.995}), "lang": _table(spark, {"rare": 0.5, "en": 0.5})}
    got = {(r["source"], r["lang"]): r["weight"] for r in sample_weights(
        spark.createDataFrame(rows, "source string, lang string, tokens double"), targets, share=0.6).collect()}
    assert got["a", "rare"] == 90.0 and got["a", "en"] > 1 and abs(sum(got.values()) - 6000) < 60


def test_nulls_empty_texts_and_no_rows(spark):
    schema = "doc_id long, text string, source string"
    docs = spark.createDataFrame([(1, "a text", None), (None, "a text", "s"), (3, None, "s"), (4, "", "s")], schema)
    dims = {"source": F.col("source"), "topic": topic_by_cues(F.col("text"), {"t": ["text"]}, "other")}
    assert {r["doc_id"] for r in mix(docs, dims, power=1.0).collect()} == {1, None}
    assert mix(spark.createDataFrame([], schema), dims).count() == 0
