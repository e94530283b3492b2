"""Time joins and the queries on corrections, releases and totals against plain loops."""

import datetime as dt
import random

import pytest

from ledgerline.functions.timejoin import as_of_join, interval_join
from ledgerline.operators import aggregates, customers, enrich, panel, revisions
from ledgerline.plans import questions as q_plans
from ledgerline.sources.tables import read_table

DAY = dt.timedelta(days=1)
START = dt.datetime(2025, 1, 1)
NET, GROSS = "Total Collection - Net of Tax Refund", "Total Gross Collection"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture
def tables(spark, sf_small):
    return read_table(spark, sf_small, "collection_records"), read_table(spark, sf_small, "collection_updates")


def test_as_of_join_equals_a_nested_loop(spark):
    rng = random.Random(1)
    key = lambda: rng.choice(["a", "b", None])
    left = [(i, key(), START + rng.randrange(20) * DAY) for i in range(150)] + [(900, "only left", START)]
    right = [(i, key(), START + rng.randrange(20) * DAY) for i in range(60)] + [(0, "a", START)]
    got = as_of_join(spark.createDataFrame(left, "id long, k string, t timestamp"), spark.createDataFrame(right, "id long, k string, at timestamp"),
                     ["k"], "t", "at", "id", "found")
    want = []
    for i, k, t in left:
        before = [(at, j) for j, other, at in right if other == k and at <= t]
        want.append((i, max(before)[1] if before else None))
    assert sorted((r["id"], r["found"]["id"] if r["found"] else None) for r in got.collect()) == sorted(want)


def test_interval_join_equals_a_nested_loop(spark):
    rng = random.Random(2)
    points = [(i, START + rng.random() * 60 * DAY) for i in range(200)] + [(900, None), (901, START + 5 * DAY)]
    spans = [(i, a := START + rng.random() * 60 * DAY, a + rng.random() ** 4 * 40 * DAY) for i in range(30)]
    spans += [(90, START + 5 * DAY, START + 5 * DAY), (91, START + 9 * DAY, START + 2 * DAY), (92, None, START)]
    joined = interval_join(spark.createDataFrame(points, "p long, t timestamp"), spark.createDataFrame(spans, "s long, a timestamp, b timestamp"),
                           "t", "a", "b", 86_400)
    want = sorted((p, s) for p, t in points for s, a, b in spans if t and a and b and a <= t <= b)
    assert sorted((r["p"], r["s"]) for r in joined.collect()) == want and (901, 90) in want
    assert "NestedLoop" not in joined._jdf.queryExecution().toString()


def test_release_changes_turn_the_old_panel_into_the_new_one(spark, tables):
    records, updates = tables
    values = ["particulars", "year", "region", "row_type", "amount_millions"]
    today = panel.upsert_panel(panel.load_panel(records), updates).select(values)
    for at in (START, dt.datetime(2025, 9, 1), dt.datetime(2026, 1, 20), dt.datetime(2030, 1, 1)):
        old = {(r[0], r[1]): tuple(r) for r in panel.upsert_panel(panel.load_panel(records.where(records.loaded_at < at)),
                                                                  updates.where(updates.received_at < at)).select(values).collect()}
        changes = revisions.release_changes(records, updates, at).collect()
        for r in changes:
            before = old.get((r["particulars"], r["year"]))
            assert r["change"] == ("changed" if before else "added") and r["old_amount"] == (before[4] if before else None)
            assert before != tuple(r[c] for c in values)
            old[r["particulars"], r["year"]] = tuple(r[c] for c in values)
        assert sorted(old.values(), key=repr) == _rows(today)
        assert bool(changes) == (at.year < 2030)


PANEL = "particulars string, region string, row_type string, year int, amount_millions double"


def test_release_holds_back_updates_of_another_scale(spark):
    loaded = spark.createDataFrame([("A", "R", "province_city", 2020, 10.0), ("B", "R", "province_city", 2020, 0.0), ("C", None, "province_city", 2020, None),
                                    ("D", "R", "province_city", 2020, -10.0), ("R", "R", "region", 2020, 99.0)], PANEL)
    loaded = loaded.selectExpr("1L AS record_id", "*", "timestamp'2025-01-01' AS loaded_at")
    updates = spark.createDataFrame([(1, " A ", "R", "province_city", 2020, 50.1), (2, "A", "R", "province_city", 2020, 50.0), (3, "B", "R", "province_city", 2020, 1e6),
                                     (4, "C", "R", "province_city", 2020, 7.0), (5, "D", "R", "province_city", 2020, 1.9), (6, "E", "S", "province_city", 2020, 3.0)],
                                    "update_id long, particulars string, region string, row_type string, year int, amount_millions double")
    screened = revisions.screen_updates(loaded, updates.selectExpr("*", "1L AS batch_id", "timestamp'2026-01-01' AS received_at"))
    assert sorted(r["update_id"] for r in screened.where("held").collect()) == [1, 5]
    merged = panel.upsert_panel(loaded, screened.where("NOT held"))
    assert _rows(revisions.region_movements(loaded, merged, screened.where("held"))) == sorted([
        ("R", 2020, 0.0, 1000047.0, 1000047.0, 3, 2), ("S", 2020, 0.0, 3.0, 3.0, 1, 0), (None, 2020, 0.0, 0.0, 0.0, 0, 0)], key=repr)


def test_totals_are_reconciled_with_their_parts(spark):
    rows = [("R", "R", "region", 2020, 10.0), ("a", "R", "province_city", 2020, 4.0), ("b", "R", "province_city", 2020, None), ("Q", "Q", "region", 2020, 0.0),
            ("Total Bureau Operations", "SUMMARY", "summary", 2020, 12.0), (GROSS, "SUMMARY", "summary", 2020, 12.5), (NET, "SUMMARY", "summary", 2020, None)]
    got = {r[:2]: r[2:] for r in _rows(revisions.reconcile_totals(spark.createDataFrame(rows, PANEL)))}
    assert got == {("region", "R"): (2020, 10.0, 2, 4.0, 6.0, 60.0), ("region", "Q"): (2020, 0.0, 0, None, None, None),
                   ("bureau", "Total Bureau Operations"): (2020, 12.0, 2, 10.0, 2.0, 16.6667), ("gross", GROSS): (2020, 12.5, 1, 12.0, 0.5, 4.0),
                   ("net", NET): (2020, None, 1, 12.5, None, None)}


def test_identity_groups_follow_chains_of_addresses(spark):
    # made-up customers and addresses
    rows = [(" C3", "A@x.example "), ("C1", "b@x.example"), ("C2", "a@x.example"), ("C2", "B@X.example"), ("C4", None), ("C5", " "), ("C6", "z@x.example"),
            ("C6", "z@x.example"), ("C7", ""), *((f"D{i}", f"chain{i}@x.example") for i in range(20)), *((f"D{i + 1}", f"chain{i}@x.example") for i in range(19))]
    got = _rows(customers.identity_groups(spark.createDataFrame(rows, "customer_id string, email string")))
    assert got == sorted([("C1", "C1", 3), ("C2", "C1", 3), ("C3", "C1", 3)] + [(f"D{i}", "D0", 20) for i in range(20)])


def test_kpis_follow_random_corrections(spark, sf_small, tables, scratch_dir):
    rng = random.Random(7)
    stored = panel.as_merged(panel.load_panel(tables[0]))
    kpis = aggregates.kpi_by_year(enrich.clean_measures(stored))
    names = [r[0] for r in stored.where("row_type != 'summary'").select("particulars").distinct().orderBy("particulars").limit(40).collect()]
    for step, labels in enumerate([names, [NET, GROSS], [*names, NET]]):
        rows = {(rng.choice(labels), rng.randrange(2005, 2025)): (rng.choice(["R", None]), rng.choice(["province_city", "region"]), rng.choice([None, 0.0, 9e5 * rng.random()]))
                for _ in range(3)}
        changed = spark.createDataFrame([(*key, *values, START, step) for key, values in rows.items()],
                                        "particulars string, year int, region string, row_type string, amount_millions double, received_at timestamp, update_id long")
        panel.merge_updates(stored, changed).write.parquet(f"{scratch_dir}/{step}")
        stored = spark.read.parquet(f"{scratch_dir}/{step}")
        aggregates.refresh_kpis(kpis, stored, changed).write.parquet(f"{scratch_dir}/kpis-{step}")
        kpis = spark.read.parquet(f"{scratch_dir}/kpis-{step}")
        assert _rows(kpis) == _rows(aggregates.kpi_by_year(enrich.clean_measures(stored)))


def test_amounts_out_of_scale(spark):
    rows = [("A", "R", "x", year, amount) for year, amount in enumerate([10.0, 51.0, None, 10.0, 0.0, -1.9, 10.0, 50.0], 2010)] + [("B", "R", "x", 2010, 1.0)]
    assert _rows(revisions.scale_suspects(spark.createDataFrame(rows, PANEL))) == [
        ("A", 2010, 10.0, None, 51.0, "low"), ("A", 2011, 51.0, 10.0, 10.0, "high"), ("A", 2015, -1.9, 10.0, 10.0, "low")]


def test_customer_rejects(spark):
    # made-up customers
    rows = [(" C1 ", "CMR", "sme ", "5", "1", "2020-01-01", "ACTIVE")] * 2 + [("X1", " ", "GOV", "-1,000", "-2", "2031-05-05", "pending")] * 2 + [("C2", None, None, "N/A", "", "soon", None)]
    raw = spark.createDataFrame(rows, "customer_id string, region string, segment string, revenue string, order_count string, signup_date string, status string")
    assert _rows(customers.rejects(raw, dt.date(2026, 1, 1))) == sorted([
        ("X1", "malformed id", "X1", 2), ("X1", "missing region", " ", 2), ("X1", "bad segment", "GOV", 2), ("X1", "negative revenue", "-1,000", 2),
        ("X1", "negative order_count", "-2", 2), ("X1", "future signup", "2031-05-05", 2), ("X1", "bad status", "pending", 2),
        ("C2", "missing region", None, 1), ("C2", "missing segment", None, 1), ("C2", "missing status", None, 1)], key=repr)


def test_unanswered_wordings(spark, sf_small):
    got = q_plans.unanswered_wordings(spark, sf_small).collect()
    assert [(-r["questions"], r["wording"]) for r in got] == sorted((-r["questions"], r["wording"]) for r in got)
    fallback = q_plans.question_intent_counts(spark, sf_small).where("intent = 'fallback'").first()["questions"]
    assert sum(r["questions"] for r in got) == fallback and all(r["sessions"] <= r["questions"] for r in got)
