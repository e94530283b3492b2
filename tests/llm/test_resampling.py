import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from ledgerline.llm import words
from ledgerline.llm.resampling import resample

SCHEMA = "doc_id long, text string, score int"
LOWER = str.maketrans({chr(b): chr(b + 32) for b in range(65, 91)})


def _runs(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return len(found), [zlib.crc32(" ".join(found[i:i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(found) - n + 1)]


def _brute(docs, target, percent=5):
    s, t = (Counter(b for text in texts for b in _runs(text)[1]) for texts in ([d for _, d in docs], target))
    total_s, total_t = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (total_s + 10000) / ((s[b] + 1) * (total_t + 10000)))) for b in range(10000)]
    rows = []
    for i, text in docs:
        n, buckets = _runs(text)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in buckets)
        rows.append((i, n, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    order = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: place for place, r in enumerate(order[:len(order) * percent // 100], 1)}
    return sorted((i, f, w, score, rank.get(i)) for i, _, f, w, score in rows)


@pytest.fixture
def corpus():
    rng = random.Random(5)
    vocabulary = ["Tax", "été", "日本", "roll", "x1", "of", "the", "İ", "K", "sum-mary", "a_b"] + [f"w{i}" for i in range(200)]
    docs = [(i, rng.choice([" ", "\n", ", "]).join(rng.choices(vocabulary, k=rng.randint(0, 80)))) for i in range(3000)]
    docs += [(5000, None), (5001, ""), (5002, "!? .."), (5003, "one"), (5004, "one two"), (-7, "the " * 40)]
    return docs, [" ".join(rng.choices(vocabulary[:40], k=30)) for _ in range(20)] + [None, ""]


def test_equals_a_plain_sort(spark, corpus):
    docs, target = corpus
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], SCHEMA).repartition(7)
    for percent in (5, 60):
        got = resample(table, spark.createDataFrame([(t,) for t in target], "text string"), percent)
        assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
        assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == _brute(docs, target, percent)


def test_long_texts_in_small_blocks(spark, corpus, monkeypatch):
    docs, target = corpus
    whole = [list(words.word_blocks(t.encode(), words.LETTERS_AND_DIGITS)) for _, t in docs if t]
    monkeypatch.setattr(words, "BLOCK_BYTES", 5)
    for (_, text), one in zip([d for d in docs if d[1]], whole, strict=True):
        parts = list(words.word_blocks(text.encode(), words.LETTERS_AND_DIGITS, carry=2))
        assert [w for block, carried in parts for w in block[carried:]] == [w for block, _ in one for w in block]


def test_ties_repeated_rows_and_empty_tables(spark):
    target = spark.createDataFrame([("a b",)], "text string")
    assert resample(spark.createDataFrame([], SCHEMA), target).count() == 0
    rows = [(1, "a b " * 10, 0)] * 5 + [(None, "a b " * 10, 0)] * 2 + [(None, None, None)]
    got = resample(spark.createDataFrame(rows, SCHEMA), target.limit(0), percent=50).collect()
    assert len(got) == 8 and sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3]
