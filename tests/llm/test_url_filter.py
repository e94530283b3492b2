from collections import defaultdict

from ledgerline.llm.url_filter import UrlRule, judge_urls, propagate

_RULES = [UrlRule("allow", "good.org"), UrlRule("block", "bad.com"), UrlRule("block", "good.org", "/spam/"), UrlRule("allow", "good.org", "/spam/not")]


def _judge(spark, rows):
    pages = spark.createDataFrame([(i, url, html, "clash") for i, (url, html) in enumerate(rows)], "page_id long, url string, html string, host string")
    return {r["page_id"]: r for r in judge_urls(pages, _RULES).collect()}


def test_rules_hosts_and_paths(spark):
    urls = ["http://good.org/a?b#c", "https://www.GOOD.org/spam/x", "http://good.org/spam/not/x", "http://notgood.org/", "http://good.org",
            None, "", "no scheme", "http://bad.com?x", "x://y://good.org/", "http://bad.com/\u00e9?"]
    got = _judge(spark, [(u, None) for u in urls])
    assert [(got[i]["host"], got[i]["path"], got[i]["rule"]) for i in range(len(urls))] == [
        ("good.org", "/a", "good.org/"), ("www.good.org", "/spam/x", "good.org/spam/"), ("good.org", "/spam/not/x", "good.org/spam/not"),
        ("notgood.org", "/", None), ("good.org", "", None), ("", "", None), ("", "", None), ("", "", None), ("bad.com", "", None),
        ("y:", "//good.org/", None), ("bad.com", "/\u00e9", "bad.com/")]
    assert [got[i]["verdict"] for i in (0, 1, 2, 5, 10)] == ["allow", "block", "allow", "allow", "block"]


def test_trust_follows_links_and_distrust_runs_against_them(spark):
    got = _judge(spark, [("http://good.org/", '<a href="http://friend.net/x">'), ("http://friend.net/", ""),
                         ("http://farm.net/", "<a href='//bad.com/'> <a HREF=https://bad.com/2>"), ("http://bad.com/", '<a href="http://victim.net/">'),
                         ("http://victim.net/", '<a href="/own">'), ("http://shop.farm.net/", None)])
    assert [got[i]["verdict"] for i in range(6)] == ["allow", "allow", "block", "block", "allow", "block"]


def test_allowed_pages_elsewhere_do_not_dilute_trust(spark):
    rules = [UrlRule("allow", "net", "/ok/"), UrlRule("block", "net", "/no/"), UrlRule("allow", "org")]
    urls = ["http://shop.net/else", "http://junk.net/else"]
    urls += ["http://shop.net/ok/"] * 3 + ["http://shop.net/no/"] + ["http://junk.net/no/"] * 3 + ["http://junk.net/ok/"] + ["http://far.org/"] * 50
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, html string")
    got = {r["page_id"]: r["verdict"] for r in judge_urls(pages, rules).collect()}
    assert (got[0], got[1]) == ("allow", "block")


def test_scores_equal_plain_iterations(spark):
    edges = [("a", "b", 2), ("a", "c", 1), ("b", "c", 1), ("c", "a", 5), ("d", "a", 1)]
    seeds = {"a": (3.0, 0.0), "d": (1.0, 1.0), "c": (0.0, 1.0)}

    def rank(links, seed):
        out, total = defaultdict(float), sum(seed.values())
        for s, _, n in links:
            out[s] += n
        score = dict(seed := {k: v / total for k, v in seed.items()})
        for _ in range(20):
            new = defaultdict(float, {k: v * (1 - 0.85) for k, v in seed.items()})
            for s, t, n in links:
                new[t] += 0.85 * score.get(s, 0.0) * n / out[s]
            score = new
        return score
    trust = rank(edges, {k: v[0] for k, v in seeds.items()})
    distrust = rank([(t, s, n) for s, t, n in edges], {k: v[1] for k, v in seeds.items()})
    got = propagate(spark.createDataFrame(edges, "source string, target string, links long"),
                    spark.createDataFrame([(k, *v) for k, v in seeds.items()], "host string, trust double, distrust double")).collect()
    assert len(got) == 4
    for r in got:
        assert abs(r["trust"] - trust.get(r["host"], 0)) < 1e-9 and abs(r["distrust"] - distrust.get(r["host"], 0)) < 1e-9


def test_no_pages(spark):
    assert _judge(spark, []) == {}
