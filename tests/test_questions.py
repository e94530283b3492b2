import pytest

from ledgerline.operators import questions as qa
from ledgerline.operators.enrich import enrich_panel
from ledgerline.params import DEFAULT_PANEL
from ledgerline.plans import questions as plans
from ledgerline.plans import questions_sql as sql
from tests.compare import assert_same_rows, duck

CASES = [
    (plans.route_questions, sql.ROUTE_QUESTIONS_SQL),
    (plans.question_intent_counts, sql.INTENT_COUNTS_SQL),
    (plans.answer_top_region, sql.ANSWER_TOP_REGION_SQL),
    (plans.answer_national_total, sql.ANSWER_NATIONAL_SQL),
    (plans.answer_region_value, sql.ANSWER_REGION_VALUE_SQL),
    (plans.answer_top_provinces, sql.ANSWER_TOP_PROVINCES_SQL),
    (plans.answer_yoy, sql.ANSWER_YOY_SQL),
    (plans.answer_compare_years, sql.ANSWER_COMPARE_SQL),
    (plans.answer_fastest_growers, sql.ANSWER_FASTEST_SQL),
    (plans.answer_lowest_regions, sql.ANSWER_LOWEST_SQL),
]


@pytest.mark.parametrize("query,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_question_query_matches_sql(spark, data_root, query, statement):
    for name in ("sf0.01", "odd"):
        folder = f"{data_root}/{name}"
        assert_same_rows(query(spark, folder), duck(folder), statement)


def test_answer_questions_gives_one_answer_each(spark, data_root):
    folder = f"{data_root}/sf0.01"
    answers = plans.answer_questions(spark, folder)
    n_q = plans.route_questions(spark, folder).count()
    rows = answers.collect()
    assert len(rows) == n_q == len({r["question_id"] for r in rows})
    assert all(r["answer"] for r in rows)


def test_answer_coverage_counts_match_the_answers(spark, data_root):
    folder = f"{data_root}/sf0.01"
    answers = plans.answer_questions(spark, folder).collect()
    got = {r["intent"]: (r["questions"], r["with_data"], r["no_data"])
           for r in plans.question_answer_coverage(spark, folder).collect()}
    data = {"top_region", "national", "region_value", "top_provinces", "yoy", "compare", "fastest", "lowest"}
    want = {}
    for r in answers:
        q, w, n = want.get(r["intent"], (0, 0, 0))
        missing = r["intent"] in data and r["answer"] in ("No data for that year.", "Please name two years to compare.")
        want[r["intent"]] = (q + 1, w + (r["intent"] in data and not missing), n + missing)
    assert got == want


def test_answer_texts(spark):
    """The figures and questions are made up for the test."""
    net = DEFAULT_PANEL.net_label
    panel = enrich_panel(spark.createDataFrame(
        [(name, region, kind, year, amount * (1.0 if year == 2019 else 1.5)) for year in (2019, 2020)
         for name, region, kind, amount in [(net, "SUMMARY", "summary", 3000.0), ("Region A", "Region A", "region", 2000.0),
                                            ("Region B", "Region B", "region", 800.0),
                                            ("Prov X", "Region A", "province_city", 1200.0),
                                            ("Prov Y", "Region B", "province_city", 400.0)]],
        "particulars string, region string, row_type string, year int, amount_millions double"))
    catalog = spark.createDataFrame([(1, "Region A", "region a")], "region_id long, region_name string, keyword string")
    faqs = spark.createDataFrame([(1, "what is a panel", "A table.")], "faq_id long, phrase string, answer string")
    asked = {
        "Top region in 2019?": "Top region in 2019: Region A with 2.00 billion.",
        "Which was the best region in 2019": "Top region in 2019: Region A with 2.00 billion.",
        "national total in 2020": "Net national collection in 2020: 4.50 billion.",
        "national total in 2008": "No data for that year.",
        "How much did Region A make in 2020?": "Region A collected 3.00 billion in 2020 (50.0% YoY).",
        "top 2 provinces 2019": "1. Prov X 1.20 billion; 2. Prov Y 400.00 million",
        "compare 2020 and 2019": "2020 vs 2019: 1.50 billion (50.0%).",
        "compare 2020": "Please name two years to compare.",
        "What is a panel?": "A table.",
        None: "Sorry, I did not understand the question.",
    }
    questions = spark.createDataFrame(list(enumerate(asked)), "question_id long, text string")
    answers = qa.answer_questions(qa.route_questions(questions, catalog, faqs), panel, catalog, faqs)
    assert {r["question_id"]: r["answer"] for r in answers.collect()} == dict(enumerate(asked.values()))
    plan = answers._jdf.queryExecution().optimizedPlan().toString()
    assert "rightHint=(strategy=broadcast)" in plan.splitlines()[1]
