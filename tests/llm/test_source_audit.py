import random
import re
from collections import Counter, defaultdict

from ledgerline.llm.source_audit import source_divergences

LOWER = str.maketrans({chr(b): chr(b + 32) for b in range(65, 91)})


def _brute(rows, min_docs=10, top=10):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        counts[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    out = []
    for lang in docs:
        terms = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(n):
            total = sum(n[t] for t in terms)
            return {t: 1 + 1_000_000_000 * (n[t] + 2) // (total + 2 * len(terms)) for t in terms}
        part = lambda p, q: (p - q) ** 2 // (p + q)
        sources = {s: shares(n) for (of, s), n in counts.items() if of == lang}
        whole = shares(sum((n for (of, _), n in counts.items() if of == lang), Counter()))
        for source, p in sources.items():
            pairs = [(other, sum(part(p[t], q[t]) for t in terms)) for other, q in sources.items() if other != source]
            own = [(t, part(p[t], whole[t])) for t in terms if counts[lang, source][t] and p[t] > whole[t]]
            for name, items, limit in (("pair", pairs, None), ("term", own, top)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:limit]
                out += [(lang, source, name, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)]
    return sorted(out)


def test_equals_plain_sums(spark):
    rng = random.Random(9)
    vocabulary = ["Été", "straße", "K", "日本", "e1f", "tax", "TAX", "ﬀ", "\U0001F600"] + [f"{a}{b}" for a in "abcdefgh" for b in "xyz"]
    rows = [(rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", "d", "B", None, "é"]),
             " ".join(rng.choices(vocabulary, weights=range(len(vocabulary), 0, -1), k=rng.randint(0, 30)))) for _ in range(400)]
    rows += [("en", "silent", None), ("en", "blank", "12 34"), ("xx", "one", "rare words"), ("xx", "two", ""), ("yy", "only", None)]
    rows += [("en", "a", "again and again")] * 12
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, source string, text string, term int, n int").repartition(5)
    got = source_divergences(docs)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == _brute(rows)


def test_empty_table(spark):
    assert source_divergences(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
