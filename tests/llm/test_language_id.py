import pytest

from ledgerline.llm.language_id import Ranks, identify, learn_profiles

# Made-up training texts.
_TEXTS = {
    "en": "the thing that they thought was with the other one and this is what the king said to them",
    "de": "der mann und die frau sind nicht in das haus gegangen weil es schon sehr spät und dunkel war",
    "fr": "le chat est dans la maison avec les enfants qui ont une belle voiture pour aller à la mer",
}


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [(i * 10 + k, text, lang) for k, (lang, text) in enumerate(_TEXTS.items()) for i in range(20)]
    rows += [(900, None, "en"), (901, "123", "xx"), (902, "wholly unlabelled", None)]
    return learn_profiles(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample=10)


def test_unseen_texts(spark, profiles):
    assert sorted(profiles) == ["de", "en", "fr"]
    docs = [(1, "they said that the other thing is with them", "fr"), (2, "die frau und der mann sind spät", None),
            (3, "les enfants ont une voiture dans la mer", "en"), (4, None, "en"), (5, "12 !", "en"), (6, "", "en"), (7, "\U0001f600", "en")]
    got = {r["doc_id"]: r for r in identify(spark.createDataFrame(docs, "doc_id long, text string, score string"), profiles).collect()}
    assert [got[i]["lang_pred"] for i in range(1, 8)] == ["en", "de", "fr", "und", "und", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in got.values())


def test_distance_against_a_plain_count(profiles):
    ranks = Ranks(profiles)
    assert ranks.nearest(_TEXTS["de"])[1] > 0.99  # its profile was learned from this very text
    assert Ranks({}).nearest("some text") == ("und", 0.0)
    assert ranks.nearest("the " * 200_000)[0] == "en"


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert learn_profiles(empty) == {} and identify(empty, {}).count() == 0
