import random

from ledgerline.llm import near_dedup
from ledgerline.llm.near_dedup import near_duplicates, shingle_hashes
from ledgerline.session import materialize


def _brute(rows, size, percent):
    """Component of each document by comparing all pairs of shingle sets."""
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        n = min(size, len(words))
        sets[i] = {tuple(words[j:j + n]) for j in range(len(words) - n + 1)} if words else set()
    parent = {i: i for i in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x
    ids = sorted(sets)
    for i in ids:
        for j in ids:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: (len(sets[i]), root(i)) for i in ids}


def test_equals_all_pairs_on_a_star_of_edited_copies(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    base = [word() for _ in range(150)]
    rows = [(1000, " ".join(base))]
    for i in range(150):  # copies near the original, mostly too far from one another
        copy = list(base)
        for at in rng.sample(range(150), rng.choice([1, 2, 3, 4])):
            copy[at] = word()
        rows.append((i, " ".join(copy)))
    shared = " ".join(word() for _ in range(60))
    rows += [(2000 + i, shared + " " + " ".join(word() for _ in range(60))) for i in range(60)]
    rows += [(3000, None), (3001, ""), (3002, " \n\t"), (3003, "One two"), (3004, "one  TWO"), (3005, "one two three")]
    rows += [(4000 + i, "the very same text in many documents here") for i in range(50)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, a string, bucket int")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs, 4).collect()}
    assert got == _brute(rows, 4, 80)


def test_finds_pairs_within_a_template_family(spark):
    rng = random.Random(8)
    words = lambda n: ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]
    template, rows = words(173), []
    for i in range(0, 400, 2):  # similarity 0.77 in the family, 0.81 in every other pair
        common = words(5) if i % 4 else []
        rows += [(i + j, " ".join(template + common + words(25 - len(common)))) for j in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs, 4).collect()}
    want = _brute(rows, 4, 80)
    assert len({c for _, c in want.values()}) == 300 and got == want


def test_compares_few_full_texts_of_documents_that_only_share_a_template(spark, monkeypatch):
    rng = random.Random(5)
    words = lambda n: ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]
    template = words(150)  # similarity 0.6 in the family
    docs = spark.createDataFrame([(i, " ".join(template + words(50))) for i in range(400)], "doc_id long, text string")
    compared, links = [], near_dedup._links

    def counted(docs, pairs, *limits):
        compared.append(pairs.count())
        return links(docs, pairs, *limits)
    monkeypatch.setattr(near_dedup, "_links", counted)
    assert near_duplicates(docs, 4).where("kept").count() == 400
    assert sum(compared) < 3 * 400


def test_searches_only_the_dense_regions_of_a_document_again(spark, monkeypatch):
    rng = random.Random(6)
    words = lambda n: ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]
    template = words(150)
    docs = spark.createDataFrame([(i, " ".join(template + words(50))) for i in range(200)], "doc_id long, text string")
    searched, find = [], near_dedup._candidates

    def counted(sketches, components=None, *crowd):
        stored = {}
        monkeypatch.setattr(near_dedup, "materialize", lambda df, job: stored.setdefault(job, materialize(df, job)))
        found = find(sketches, components, *crowd)
        monkeypatch.setattr(near_dedup, "materialize", materialize)
        if components is not None:
            searched.append((stored["near-places"].count(), sketches.count()))
        return found
    monkeypatch.setattr(near_dedup, "_candidates", counted)
    assert near_duplicates(docs, 4).where("kept").count() == 200
    places, documents = searched[0]
    assert documents > 100 and places < near_dedup.TREES * documents / 2


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    twice = near_duplicates(spark.createDataFrame([(5, "a b c d e f")] * 2 + [(9, "a b c d e f")], schema)).collect()
    assert sorted((r["doc_id"], r["component_id"], r["kept"]) for r in twice) == [(5, 5, True), (5, 5, True), (9, 5, False)]


def test_shingles_of_a_very_long_text():
    text = " ".join(str(i % 5000) for i in range(300_000))
    assert len(shingle_hashes(text, 5)) == 5000
