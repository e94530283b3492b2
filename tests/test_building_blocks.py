"""Brute-force checks of the distributed building blocks on small built tables."""

import datetime as dt
import os
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.functions.order_stats import values_at_ranks
from ledgerline.functions.ranking import ranks_desc, top_k_per_group
from ledgerline.sources import writers


def _plain_rank(rows, group_idx, value_idx):
    """RANK() by value descending, NULLs last, within the group key, computed in Python."""
    out = {}
    for i, r in enumerate(rows):
        key = tuple(r[j] for j in group_idx)
        v = r[value_idx]
        peers = [q[value_idx] for q in rows if tuple(q[j] for j in group_idx) == key]
        if v is None:
            out[i] = 1 + sum(1 for x in peers if x is not None)
        else:
            out[i] = 1 + sum(1 for x in peers if x is not None and x > v)
    return out


def test_ranks_match_brute_force_with_hot_ties_and_nulls(spark):
    rng = random.Random(7)
    rows = []
    for i in range(600):
        year = rng.choice([2020, 2021, 2022])
        region = rng.choice(["A", "B", None])
        # A third of the rows share one hot value; some values are NULL.
        value = 5.0 if i % 3 == 0 else (None if i % 17 == 0 else float(rng.randint(0, 50)))
        rows.append((i, year, region, value))
    df = spark.createDataFrame(rows, "id long, year int, region string, amount double")
    got = ranks_desc(df, [(["year"], "r_year"), (["year", "region"], "r_region")], "amount")
    got = {r["id"]: (r["r_year"], r["r_region"]) for r in got.collect()}
    by_year = _plain_rank(rows, [1], 3)
    by_region = _plain_rank(rows, [1, 2], 3)
    assert len(got) == len(rows)
    assert all(got[i] == (by_year[i], by_region[i]) for i in range(len(rows)))


def test_values_at_ranks_match_sorted_lists(spark):
    rng = random.Random(3)
    rows = [("s" + str(i % 3), float(rng.choice([1, 2, 2, 2, 3, 10, 11, 12, 40]))) for i in range(301)]
    df = spark.createDataFrame(rows, "g string, v double")
    wanted = [(g, k) for g in ("s0", "s1", "s2") for k in (1, 2, 50, 100, 101)]
    pos = spark.createDataFrame(wanted, "g string, _k long")
    got = {(r["g"], r["_k"]): r["v"] for r in values_at_ranks(df, ["g"], "v", pos).collect()}
    for g, k in wanted:
        ordered = sorted(v for gg, v in rows if gg == g)
        if k <= len(ordered):
            assert got[(g, k)] == ordered[k - 1]
        else:
            assert (g, k) not in got


def test_top_k_per_group_keeps_first_rows(spark):
    df = spark.createDataFrame([(y, f"p{i}", float(i % 7)) for y in (1, 2) for i in range(40)],
                               "year int, particulars string, amount double")
    got = top_k_per_group(df, ["year"], [F.col("amount").desc(), F.col("particulars")], 3).collect()
    for y in (1, 2):
        mine = sorted(((r["position"], r["particulars"]) for r in got if r["year"] == y))
        ranked = sorted(((-float(i % 7), f"p{i}") for i in range(40)))[:3]
        assert [p for _, p in mine] == [p for _, p in ranked]


def _sheet(spark, body):
    rows = [(i + 1, "book.xlsx", i + 1, dt.datetime(2025, 1, 1), *r) for i, r in enumerate(body)]
    fields = ", ".join(f"field{i} string" for i in range(1, 22))
    return spark.createDataFrame(rows, f"sheet_row_id long, source_file string, row_no long, "
                                       f"received_at timestamp, {fields}")


def _cells(label, first=None):
    return [label, first] + [None] * 19


def test_versioned_commits_keep_old_versions_and_read_newest(spark, scratch_dir):
    table = os.path.join(scratch_dir, "t")
    assert writers.current_version(spark, table) is None
    first = writers.commit_version(spark.range(3), table)
    second = writers.commit_version(spark.range(5), table)
    assert writers.current_version(spark, table) == second
    assert writers.read_current(spark, table).count() == 5
    assert spark.read.parquet(first).count() == 3


def test_append_parts_read_only_committed(spark, scratch_dir):
    table = os.path.join(scratch_dir, "a")
    writers.append_part(spark.range(2), table, batch_id=0, keys=["x"])
    writers.append_part(spark.range(3), table, batch_id=1, keys=["y"])
    spark.range(100).write.parquet(os.path.join(table, "part=uncommitted"))
    assert writers.read_appended(spark, table).count() == 5
    assert sorted(r["batch_id"] for r in writers.append_log(spark, table).collect()) == [0, 1]


def test_window_rank_agrees_on_real_panel_rows(spark, sf_small):
    from ledgerline.plans import panel
    enriched = panel.enriched_panel(spark, sf_small)
    mine = panel.province_rank_view(spark, sf_small)
    w = Window.partitionBy("year").orderBy(F.col("amount_millions").desc_nulls_last())
    plain = enriched.where("row_type = 'province_city'").select(
        "particulars", "year", F.rank().over(w).cast("long").alias("r"))
    joined = mine.join(plain, ["particulars", "year"])
    assert joined.where("r <> national_rank").count() == 0
    assert joined.count() == mine.count()


def test_panel_load_with_one_key_holding_a_third_of_rows(spark):
    from ledgerline.operators.panel import load_panel
    t0 = dt.datetime(2025, 1, 1)
    rows = []
    # Made-up feed: a hot key delivered 300 times (copies and restatements, one NULL
    # amount, ties on amount broken by load time, then by record id), plus 600 plain rows.
    for i in range(300):
        amount = None if i == 0 else float(i % 7)
        rows.append((i % 150, " Hot Entity ", "R", "province_city", 2020, amount, t0 + dt.timedelta(days=i % 5)))
    for i in range(600):
        rows.append((1000 + i, f"E{i % 200}", "R", "province_city", 2005 + i // 200, float(i), t0))
    df = spark.createDataFrame(rows, "record_id long, particulars string, region string, row_type string, "
                                     "year int, amount_millions double, loaded_at timestamp")
    got = {(r["particulars"], r["year"]): r for r in load_panel(df).collect()}
    assert len(got) == 601
    hot = got[("Hot Entity", 2020)]
    candidates = [r for r in rows if r[1].strip() == "Hot Entity" and r[5] is not None]
    best = max(candidates, key=lambda r: (r[5], r[6], r[0]))
    assert (hot["amount_millions"], hot["loaded_at"], hot["record_id"]) == (best[5], best[6], best[0])
