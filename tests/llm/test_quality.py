import math
import random
import re

from pyspark.sql import functions as F

from ledgerline.llm.quality import QualityRules, js_distance, judge_quality, text_counts


def _brute(text):
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    seen, again = {}, set()
    for i in range(len(words) - 7):
        seen.setdefault(tuple(words[i:i + 8]), []).append(i)
    for places in seen.values():
        if len(places) > 1:
            again.update(j for i in places for j in range(i, i + 8))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))


def test_counts_equal_a_plain_scan(spark):
    rng = random.Random(2)
    line = lambda n: " ".join(rng.choice(["a", "bé", "c#", "\U0001f600", "of"]) for _ in range(n))
    texts = [None, "", " \n\n\t", "one", "a b c d e f g h", "  x\x0by", *["x " * 5000, "p q r s t u v w x " * 3]]
    texts += ["\n".join(rng.choices([line(rng.randint(0, 12)) for _ in range(6)], k=rng.randint(1, 12))) for _ in range(120)]
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, n_words int")
    got = {r["doc_id"]: tuple(r)[2:7] for r in text_counts(docs).collect()}
    assert got == {i: _brute(t) for i, t in enumerate(texts)}


def test_distance(spark):
    p, q = [0.5, 0.5, 0.0], [0.25, 0.25, 0.5]
    m = [(a + b) / 2 for a, b in zip(p, q, strict=True)]
    kl = lambda x: sum(a * math.log2(a / b) for a, b in zip(x, m, strict=True) if a)
    arrays = spark.range(1).select(F.array(*map(F.lit, p)).alias("p"), F.array(*map(F.lit, q)).alias("q"))
    row = arrays.select(js_distance(F.col("p"), F.col("q")).alias("d"), js_distance(F.col("p"), F.col("p")).alias("same")).first()
    assert abs(row["d"] - math.sqrt((kl(p) + kl(q)) / 2)) < 1e-12 and row["same"] == 0


def test_prose_stays_and_junk_goes(spark):
    rng = random.Random(4)
    prose = lambda: " ".join(rng.choice(["the", "of", "and", "to"]) if rng.random() < 0.4 else "".join(
        rng.choices("etaoinsr", k=6)) for _ in range(80))
    rows = [(i, prose(), "en") for i in range(200)] + [(200, prose(), None), (201, prose(), "rare")]
    rows += [(300, " ".join(f"{rng.random():.9f}%%%" for _ in range(80)), "en"), (301, "too short", "en"), (302, None, "en"),
             (303, "the same eight words come again and again " * 10, "en")]
    got = {r["doc_id"]: r for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"),
                                                 QualityRules(min_reference_words=1000)).collect()}
    assert all(got[i]["kept"] for i in range(202))
    assert not any(got[i]["kept"] for i in range(300, 304))
    assert [got[i]["base_failed"] for i in range(300, 304)] == [False, True, True, True]
    assert judge_quality(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0
