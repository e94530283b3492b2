import random

import numpy as np
import xxhash

from ledgerline.llm import words
from ledgerline.llm.simhash import fingerprint, fingerprint_links, simhash_duplicates


def _plain_fingerprint(text, size=4):
    found = (text or "").encode().lower().split()
    n = min(size, len(found))
    hashes = [xxhash.xxh64_intdigest(b" ".join(found[i:i + n]), 42) for i in range(len(found) - n + 1)] if found else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _components(prints, max_bits):
    """Smallest id reachable for each id, by comparing all pairs."""
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    ids = sorted(prints)
    for i in ids:
        for j in ids:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= max_bits:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in ids}


def test_equals_all_pairs(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    rows = [(-3, None), (-2, ""), (-1, " \n"), (0, "One two"), (1, "one\ttwo"), (2, "one two three")]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([60, 400]))]
        for _ in range(12):
            copy = list(base)
            for at in rng.sample(range(len(base)), rng.randint(0, 3)):
                copy[at] = word()
            rows.append((len(rows), " ".join(copy)))
    prints = {i: _plain_fingerprint(t) for i, t in rows}
    want = _components(prints, 4)
    assert 20 < len(set(want.values())) < 140
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, print string, list int")
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash_duplicates(docs, 4).collect()}
    assert got == {i: (f"{prints[i]:016x}", want[i]) for i in prints}


def test_links_across_parts_of_a_list(spark):
    rng = random.Random(6)  # all share their upper bytes, so lists are larger than a partition's share
    prints = {sum(1 << b for b in rng.sample(range(32), 6)) for _ in range(700)}
    prints |= {p ^ 1 << rng.randrange(64) for p in list(prints)[:100]}
    numbers = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    table = spark.createDataFrame([(n,) for n in numbers], "print long")
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keep small partitions apart
    try:
        links = fingerprint_links(table, 3).distinct().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    unsigned = {n: n % 2**64 for n in numbers}
    assert all((unsigned[a] ^ unsigned[b]).bit_count() <= 3 for a, b in links)
    root = {n: n for n in numbers}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    assert {n: find(n) for n in numbers} == _components({n: unsigned[n] for n in numbers}, 3)


def test_empty_table_repeated_rows_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert simhash_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(5, "a b c d e f")] * 2 + [(9, "a b c d e f"), (5, "another text altogether"), (None, "a b c d e f"), (None, "quite alone")]
    got = [r["component_id"] for r in simhash_duplicates(spark.createDataFrame(rows, schema)).collect()]
    assert sorted(got, key=str) == [5, 5, 5, 5, 5, None]


def test_long_texts_in_small_blocks(monkeypatch):
    texts = ["", "a", "a b c", "a b c d", " ".join(str(i * i) for i in range(500)), "x" * 50 + " y"]
    whole = [_plain_fingerprint(t) for t in texts]
    monkeypatch.setattr(words, "BLOCK_BYTES", 3)
    assert [fingerprint(t.encode(), 4) for t in texts] == whole
