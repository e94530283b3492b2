"""The streams reach the batch results after arriving in pieces, with restarts."""

import datetime as dt
import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.operators import panel as panel_ops
from ledgerline.plans import questions as q_plans
from ledgerline.plans import sheets as s_plans
from ledgerline.sources import writers
from ledgerline.sources.tables import SCHEMAS, SHEET_FIELDS, read_stream_table, read_table
from ledgerline.streaming import cases
from ledgerline.streaming import questions as q_stream
from ledgerline.streaming import sheets as s_stream
from ledgerline.streaming import updates as u_stream


def _land(df, landing, order, pieces, start, stop):
    numbered = df.withColumn("_pos", F.row_number().over(Window.orderBy(*order)))
    size = -(-df.count() // pieces)
    for i in range(start, stop):
        numbered.where((F.col("_pos") > i * size) & (F.col("_pos") <= (i + 1) * size)).drop("_pos") \
            .coalesce(1).write.parquet(f"{landing}/arrival={i:03d}")


def _stream(spark, name, landing):
    return read_stream_table(spark, f"{landing}/*", name, 1)


def _merge_updates(spark, base, loaded):
    return u_stream.start_update_merge(_stream(spark, "collection_updates", f"{base}/in"), loaded, f"{base}/panel", f"{base}/ck")


@pytest.mark.parametrize("stop_at", ["before the panel is written", "after it is committed"])
def test_update_stream_matches_batch_merge(spark, sf_small, scratch_dir, monkeypatch, stop_at):
    updates = read_table(spark, sf_small, "collection_updates")
    loaded = panel_ops.load_panel(read_table(spark, sf_small, "collection_records"))
    _land(updates, f"{scratch_dir}/in", [F.col("received_at").desc()], 4, 0, 2)
    commit, writes = writers.commit_version, []

    def stopping(df, table_dir):
        writes.append(table_dir)
        if len(writes) == 3 and stop_at.startswith("before"):
            raise RuntimeError("stopped")
        path = commit(df, table_dir)
        if len(writes) == 3:
            raise RuntimeError("stopped")
        return path
    monkeypatch.setattr(writers, "commit_version", stopping)
    with pytest.raises(StreamingQueryException):
        _merge_updates(spark, scratch_dir, loaded).awaitTermination()
    monkeypatch.setattr(writers, "commit_version", commit)
    _merge_updates(spark, scratch_dir, loaded).awaitTermination()
    _land(updates, f"{scratch_dir}/in", [F.col("received_at").desc()], 4, 2, 4)
    updates.limit(20).coalesce(1).write.parquet(f"{scratch_dir}/in/arrival=900")  # delivered again
    _merge_updates(spark, scratch_dir, loaded).awaitTermination()
    got = sorted(map(tuple, u_stream.merged_panel(spark, f"{scratch_dir}/panel").collect()), key=repr)
    assert got == sorted(map(tuple, panel_ops.upsert_panel(loaded, updates).collect()), key=repr)


def test_routing_stream_counts_each_question_once(spark, sf_small, scratch_dir):
    qs = read_table(spark, sf_small, "questions")
    catalog, faqs = read_table(spark, sf_small, "region_catalog"), read_table(spark, sf_small, "faq_entries")
    for start, stop in ((0, 2), (2, 3)):
        _land(qs, f"{scratch_dir}/in", [F.col("asked_at").desc()], 3, start, stop)
        for query in q_stream.start_routing(_stream(spark, "questions", f"{scratch_dir}/in"), catalog, faqs,
                                            f"{scratch_dir}/routed", f"{scratch_dir}/counts", f"{scratch_dir}/ck"):
            query.awaitTermination()
    got = {r["intent"]: r["questions"] for r in q_stream.running_counts(spark, f"{scratch_dir}/counts").collect()}
    want = {r["intent"]: r["questions"] for r in q_plans.question_intent_counts(spark, sf_small).collect()}
    assert got == want
    assert spark.read.parquet(f"{scratch_dir}/routed").count() == qs.count()


def test_sheet_stream_ingests_each_file_once(spark, sf_small, scratch_dir):
    rows = read_table(spark, sf_small, "sheet_rows")
    catalog = read_table(spark, sf_small, "region_catalog")
    out = f"{scratch_dir}/out"
    for start, stop in ((0, 2), (2, 3)):
        _land(rows, f"{scratch_dir}/in", ["received_at", "source_file", "row_no"], 3, start, stop)
        s_stream.start_sheet_ingest(_stream(spark, "sheet_rows", f"{scratch_dir}/in"), catalog, out,
                                    f"{scratch_dir}/ck").awaitTermination()
    s_stream.flush(spark, catalog, out)
    s_stream.flush(spark, catalog, out)
    got = s_stream.ingested_panel(spark, out).collect()
    want = s_plans.sheet_ingest(spark, sf_small).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == set(map(tuple, want))


def test_a_batch_of_one_file_is_staged_in_several(spark, scratch_dir):
    """Made-up cells of hash digits, so that the batch is large enough to be parted."""
    cells = [F.sha2(F.concat_ws("-", "id", F.lit(c)), 256).alias(c) for c in SHEET_FIELDS]
    rows = spark.range(0, 3000, 1, 1).select(F.col("id").alias("sheet_row_id"), F.lit("one.xlsx").alias("source_file"),
                                             F.col("id").alias("row_no"), F.lit(dt.datetime(2025, 1, 1)).alias("received_at"), *cells)
    rows.write.parquet(f"{scratch_dir}/in/arrival=0")
    catalog = spark.createDataFrame([], SCHEMAS["region_catalog"])
    s_stream.start_sheet_ingest(_stream(spark, "sheet_rows", f"{scratch_dir}/in"), catalog, f"{scratch_dir}/out",
                                f"{scratch_dir}/ck").awaitTermination()
    staged = writers.read_appended(spark, f"{scratch_dir}/out/{s_stream.STAGING}")
    assert staged.count() == 3000 and len(staged.inputFiles()) > 1


@pytest.mark.parametrize("step", ["ingest", "headerless_files", "ingest_report", "commit_part"])
def test_sheet_ingest_stopped_at_any_step_neither_loses_nor_repeats_rows(spark, sf_small, scratch_dir, monkeypatch, step):
    rows = read_table(spark, sf_small, "sheet_rows")
    files = [r[0] for r in rows.select("source_file").distinct().orderBy("source_file").limit(4).collect()]
    rows, catalog = rows.where(F.col("source_file").isin(files)), read_table(spark, sf_small, "region_catalog")
    writers.append_part(rows, f"{scratch_dir}/{s_stream.STAGING}", 0, files)

    def stop(*_):
        raise InterruptedError(step)
    with monkeypatch.context() as patched:
        patched.setattr(writers if step == "commit_part" else s_stream.sheets, step, stop)
        with pytest.raises(InterruptedError):
            s_stream.flush(spark, catalog, scratch_dir)
    assert s_stream.ingested_panel(spark, scratch_dir).count() == 0
    assert s_stream.flush(spark, catalog, scratch_dir) == len(files)
    assert s_stream.flush(spark, catalog, scratch_dir) == 0
    got = sorted(map(str, s_stream.ingested_panel(spark, scratch_dir).collect()))
    assert got == sorted(map(str, s_stream.sheets.ingest(rows, catalog).collect()))


QUESTIONS = "question_id long, session_id long, asked_at timestamp, text string"


def _cases(rows, gap, closed_before):
    """Cases of (question_id, session_id, asked_at, unanswered), one session after another."""
    found = []
    for question, session, at, unanswered in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        if not found or found[-1][0] != session or at - found[-1][2] >= gap:
            found.append([session, at, at, 0, 0, None])
        case = found[-1]
        case[2:] = [at, case[3] + 1, case[4] + unanswered, unanswered]
    return sorted(tuple(case) for case in found if case[2] <= closed_before)


def test_question_cases_close_once(spark, sf_small, scratch_dir):
    rng = random.Random(1)
    start, day = dt.datetime(2025, 1, 1), dt.timedelta(days=1)
    rows = [(i, i % 9, start + rng.randrange(400) * day, rng.random() < 0.4) for i in range(300)]
    rows += [(900, 50, start, True), (901, 50, start + 14 * day, False),  # exactly the gap: two cases
             (902, 51, start, False), (903, 51, start + 14 * day - dt.timedelta(microseconds=1), True)]
    arrivals = sorted(rows, key=lambda r: r[2] + rng.random() * 60 * day)
    catalog, faqs = read_table(spark, sf_small, "region_catalog"), read_table(spark, sf_small, "faq_entries")
    for i in range(4):  # one run for each arrival
        part = [(q, s, at, "zzz" if open_ else "national total") for q, s, at, open_ in arrivals[i * 76:(i + 1) * 76]]
        spark.createDataFrame(part, QUESTIONS).coalesce(1).write.parquet(f"{scratch_dir}/in/arrival={i}")
        found = cases.question_cases(_stream(spark, "questions", f"{scratch_dir}/in"), catalog, faqs)
        cases.start_append(found, f"{scratch_dir}/out", f"{scratch_dir}/ck").awaitTermination()
    got = sorted(map(tuple, cases.closed_rows(spark, f"{scratch_dir}/out", cases.CASE_SCHEMA).collect()))
    assert got == _cases(rows, 14 * day, max(r[2] for r in rows) - 74 * day)


def test_hourly_counts_take_late_questions_but_not_too_late_ones(spark, sf_small, scratch_dir):
    catalog, faqs = read_table(spark, sf_small, "region_catalog"), read_table(spark, sf_small, "faq_entries")
    at = lambda day, hour, minute=0: dt.datetime(2025, 3, day, hour, minute)
    arrivals = [[(1, at(10, 8)), (2, at(12, 9))], [(3, at(10, 8, 30))],  # late by two days
                [(4, at(20, 1))], [(5, at(10, 8, 59)), (6, at(30, 1))]]  # question 5 is too late
    for i, part in enumerate(arrivals):
        spark.createDataFrame([(q, 1, t, "national total") for q, t in part], QUESTIONS).coalesce(1).write.parquet(f"{scratch_dir}/in/arrival={i}")
        found = cases.hourly_intents(_stream(spark, "questions", f"{scratch_dir}/in"), catalog, faqs)
        cases.start_append(found, f"{scratch_dir}/out", f"{scratch_dir}/ck").awaitTermination()
    got = sorted(map(tuple, cases.closed_rows(spark, f"{scratch_dir}/out", cases.HOUR_SCHEMA).collect()))
    assert got == [(at(10, 8), "national", 2), (at(12, 9), "national", 1), (at(20, 1), "national", 1)]
