import random
import re

from ledgerline.llm.decontaminate import benchmark_matches

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return _WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _brute(docs, items, window):
    out = {}
    for doc, text in docs:
        words, hit, found = _words(text), set(), set()
        for item, item_text in items:
            theirs = _words(item_text)
            size = min(window, len(theirs))
            if not size:
                continue
            windows = {tuple(theirs[i:i + size]) for i in range(len(theirs) - size + 1)}
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    found.add(item)
        out[doc] = (len(words), len(hit), sorted(x for x in found if x is not None))
    return out


def test_equals_a_scan_of_every_window(spark):
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choices(["the", "a", "Of", "ré", "x9", "und", "q-q", "to\tbe"], k=n))
    items = [(str(i), text(rng.choice([3, 8, 10, 25]))) for i in range(30)] + [(None, text(12)), ("30", None), ("31", "..."), ("3", text(11))]
    docs = [(i, text(rng.choice([0, 2, 9, 60, 400]))) for i in range(150)]
    docs += [(200 + i, f"{text(30)} {items[i][1]} {text(5)}") for i in range(30)] + [(300, None), (301, "")]
    got = benchmark_matches(spark.createDataFrame([(a, b, "clash") for a, b in docs], "doc_id long, text string, items string"),
                            spark.createDataFrame(items, "item_id string, text string"), window=10)
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in got.collect()} == _brute(docs, items, 10)


def test_passages_are_the_longest_matches(spark):
    item = "one two three four five six seven eight"
    docs = spark.createDataFrame([(1, "zero one two three four five nine six seven eight")], "doc_id long, text string")
    row = benchmark_matches(docs, spark.createDataFrame([(4, item)], "item_id long, text string"), window=3).first()
    assert [tuple(p) for p in row["passages"]] == [(1, 6), (7, 10)]
    assert (row["n_hit"], row["items"]) == (8, ["4"])


def test_empty_tables(spark):
    docs, items = "doc_id long, text string", "item_id long, text string"
    one = spark.createDataFrame([(1, "a b c")], docs)
    assert benchmark_matches(one, spark.createDataFrame([], items)).first()["n_hit"] == 0
    assert benchmark_matches(spark.createDataFrame([], docs), spark.createDataFrame([(1, "a b c")], items)).count() == 0
