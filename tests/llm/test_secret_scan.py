import time
import random
import re

import pytest

from ledgerline.llm.secret_scan import find_secrets

# All keys and passwords below are made up for the tests.
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def _brute(text):
    text = text or ""
    found = [(m.start(), 0, m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


@pytest.fixture(scope="module")
def samples(spark):
    rng = random.Random(1)
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    words = "configuration manager connection pool timeout default value user account service handler request response index".split()
    words += "Versicherung Gesellschaft Bundesregierung schwierig Zeitung begrenzt Wirtschaft Geschichte gegenwart grenze".split()
    rows = [("".join(rng.choices(alphabet, k=30)), True) for _ in range(500)]
    rows += [("_".join(rng.sample(words, 3)), False) for _ in range(500)] + [(None, True)]
    return spark.createDataFrame(rows, "text string, is_secret boolean")


def test_pattern_spans_equal_a_plain_scan(spark, samples):
    rng = random.Random(7)
    bits = ["password", "PassWd", "secret", "token", "apikey", "API_KEY", "=", ":", " ", '"', "'", "abc", "x1Y2z3W4", "é\U0001f600", "AKIA", "AKIAABCDEF123456",
            "deadbeef" * 4, "0f", "\n", "-._/+="]
    texts = [None, "", "a" * 40, "password=" + "ab1" * 40_000] + ["".join(rng.choices(bits, k=rng.randint(1, 14))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, base string")
    got = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["secrets"] if s["kind"] != "markov"]
           for r in find_secrets(docs, samples).collect()}
    assert got == {i: _brute(t) for i, t in enumerate(texts)}


def test_models_tell_random_tokens_from_identifiers(spark, samples):
    texts = ["set it to Zk3vQ9xLw2TbN7RmYc5D now", "call default_connection_pool_handler now", "eine Geschwindigkeitsbegrenzung gilt"]
    got = find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), samples).orderBy("doc_id").collect()
    assert [[(s["kind"], s["value"]) for s in r["secrets"]] for r in got] == [[("markov", "Zk3vQ9xLw2TbN7RmYc5D")], [], []]


def test_trains_from_the_documents_and_takes_an_empty_table(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(i, f"password={i * 7919:08x}{i * 104729:08x}") for i in range(50)] + [(99, "ordinary words and little else here")], schema)
    assert {len(r["secrets"]) for r in find_secrets(docs).collect()} == {0, 1}
    assert find_secrets(spark.createDataFrame([], schema)).count() == 0


def test_many_secrets_in_one_text_take_time_in_proportion(spark, samples):
    # made-up credentials
    text = lambda n: " ".join(f"token=abc{i:08d} plain words " for i in range(n))
    docs = {n: spark.createDataFrame([(1, text(n))], "doc_id long, text string") for n in (10, 5_000, 20_000)}
    seconds = {}
    for n, table in docs.items():
        start = time.monotonic()
        spans = find_secrets(table, samples).first()["secrets"]
        seconds[n] = time.monotonic() - start
        assert len(spans) == n and all(text(n)[s["start"]:s["end"]].startswith("token=abc") for s in spans[::97])
    assert seconds[20_000] < 10 * seconds[5_000]
