import random

import pytest

import corpus_pipeline
from ledgerline.llm import queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def folder(spark, scratch_dir):
    rng = random.Random(2)
    vocabulary = {lang: ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(300)]
                  for lang, letters in (("en", "abcdefgh"), ("de", "ijklmnop"))}
    prose = lambda lang, n=60: " ".join(rng.choices(vocabulary[lang], k=n))
    item = prose("en", 30)
    rows = [(i, prose(lang), lang, "web") for i, lang in enumerate(["en", "de"] * 40)]
    rows += [(100, rows[0][1], "en", "web"), (101, rows[1][1] + " more", "de", "web"),  # copies
             (102, prose("en") + " " + item, "en", "web"), (103, None, "en", "web"), (104, "12 !", "en", "web"),
             (105, prose("de"), None, "web"), (106, prose("de"), "en", "web"),
             (None, prose("en"), "en", "web"), (None, prose("de"), "de", "web"), (None, None, "en", "web"), (None, item, "en", "web")]
    (spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet"))
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    return scratch_dir


def test_stages_drop_what_they_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    known = corpus_pipeline.known_language(spark, docs, folder)
    assert known.columns == docs.columns
    lang = {r["doc_id"]: r["lang"] for r in known.collect() if r["doc_id"] is not None}
    assert set(lang) == {*range(80), 100, 101, 102, 105, 106} and lang[105] == lang[106] == "de"
    assert known.where("doc_id IS NULL").count() == 3
    single = corpus_pipeline.one_of_each_group(spark, known, folder)
    assert {r["doc_id"] for r in single.collect()} == {*range(80), 102, 105, 106, None} and single.count() == 86
    clean = corpus_pipeline.without_benchmark(spark, single, folder)
    assert {r["doc_id"] for r in clean.collect()} == {*range(80), 105, 106, None} and clean.count() == 84
    drawn = corpus_pipeline.mixed(spark, clean, folder)
    assert drawn.columns == docs.columns and 0 < drawn.count() <= 84
    placed = corpus_pipeline.sharded(spark, drawn, folder)
    assert placed.count() == drawn.count() and {"shard", "slot"} < set(placed.columns)


def test_a_failed_run_goes_on(spark, folder, monkeypatch):
    calls = []

    def counted(name, stage, fails=False):
        def run(*args):
            calls.append(name)
            if fails:
                raise RuntimeError("lost")
            return stage(*args)
        return name, run
    pass_on = lambda spark, docs, folder: docs.limit(10)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted("one", pass_on), counted("two", pass_on, fails=True)])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, folder, "again")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted("one", pass_on), counted("two", pass_on)])
    assert corpus_pipeline.run(spark, folder, "again").count() == 10
    assert calls == ["one", "two", "two"]


@pytest.mark.parametrize("query", [queries.shard_documents, queries.near_duplicate_documents, queries.contaminated_documents,
                                   queries.document_quality, queries.document_languages, queries.resampled_documents, queries.simhash_documents])
def test_queries_return_every_document(spark, folder, query):
    ids = lambda table: {r["doc_id"] for r in table.select("doc_id").collect()}
    assert ids(query(spark, folder)) == ids(spark.read.parquet(f"{folder}/documents.parquet"))
