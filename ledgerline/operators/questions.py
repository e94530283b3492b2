"""Batch question answering: route plain-text questions to intents, fill slots, and
answer each from small per-year lookup tables of the panel.

Routing is a column expression (ordered ``when`` chain of regex rules); the region and
FAQ cue lists are one-row arrays broadcast to every task, so routing never shuffles the
question table. Answers join routed questions to per-year (or per-year-and-keyword)
answer tables, small lookups that adaptive execution broadcasts after measuring them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.ranking import join_lookup, top_k, top_k_per_group
from ledgerline.functions.text import first_match_in, strip_ws
from ledgerline.params import DEFAULT_PANEL, PanelParams
from ledgerline.session import materialize

# Intent rules in the order they are tried. Each pattern is searched anywhere in the
# trimmed text, case-insensitively, except where it is anchored with ^.
GREETING = r"^(hi|hello|hey|good\s+(morning|afternoon|evening))"
HELP = r"^(help|what can you|capabilities)"
TOP_REGION = r"top\s+region|best\s+region|highest\s+region|#1\s+region"
NATIONAL = r"national|total collection|net collection|overall|how much.*country"
REGION_VALUE = r"how much|collection|revenue|collected"
TOP_PROVINCES = r"top\s+\d*\s*(province|city|cities|provinces)"
YOY = r"yoy|growth|grew|decline|increase|dropped"
COMPARE = r"compare|vs|versus"
FASTEST = r"fastest|best growth|most improved"
LOWEST = r"lowest|worst|bottom|least"
LOWEST_TOPIC = r"region|collection"

DEFAULT_TOP_N = 5
MAX_TOP_N = 10
FASTEST_K = 5
LOWEST_K = 3

ROUTED_COLUMNS = ["question_id", "intent", "year", "region_keyword", "faq_id", "top_n"]


def _rx(col: Column, pattern: str) -> Column:
    return col.rlike("(?i)" + pattern)


def _cue_array(df: DataFrame, order: str, key: str, value: str, alias: str) -> DataFrame:
    """One row holding the cue list as an array of (key, value) structs in list order."""
    return df.agg(F.sort_array(F.collect_list(F.struct(F.col(order).alias("o"), F.col(key).alias("k"),
                                                       F.col(value).alias("v")))).alias(alias))


def route_questions(questions: DataFrame, catalog: DataFrame, faqs: DataFrame,
                    default_year: int = 2024, p: PanelParams = DEFAULT_PANEL, keep: tuple[str, ...] = ()) -> DataFrame:
    """One routed row per question: intent, year, region keyword, FAQ id and list size, and the
    columns of ``questions`` named by ``keep``."""
    regions = _cue_array(catalog.where(F.col("keyword").isNotNull()), "region_id", "keyword", "keyword", "_regions")
    phrases = _cue_array(faqs, "faq_id", "phrase", "faq_id", "_faqs")
    # Both cue lists are fixed-size dimension tables folded into one row each.
    q = questions.crossJoin(F.broadcast(regions)).crossJoin(F.broadcast(phrases))
    t = strip_ws(F.coalesce(F.col("text"), F.lit("")))
    q = q.select("question_id", *keep, t.alias("_t"), "_regions", "_faqs")
    t = F.col("_t")
    lower = F.lower(t)
    year_hit = F.regexp_extract(t, p.year_regex, 1)
    keyword = first_match_in(lower, F.col("_regions"), "k", "v")
    faq_id = first_match_in(lower, F.col("_faqs"), "k", "v")
    digits = F.regexp_extract(t, "[0-9]+", 0)
    significant = F.regexp_replace(digits, "^0+", "")
    top_n = (F.when(digits == "", F.lit(DEFAULT_TOP_N))
             .when(F.length(significant) > 2, F.lit(MAX_TOP_N))
             .otherwise(F.least(F.coalesce(significant.try_cast("int"), F.lit(0)), F.lit(MAX_TOP_N))))
    intent = (F.when(lower.rlike(GREETING), "greeting")
              .when(lower.rlike(HELP), "help")
              .when(faq_id.isNotNull(), "faq")
              .when(_rx(t, TOP_REGION), "top_region")
              .when(_rx(t, NATIONAL), "national")
              .when(keyword.isNotNull() & _rx(t, REGION_VALUE), "region_value")
              .when(_rx(t, TOP_PROVINCES), "top_provinces")
              .when(_rx(t, YOY), "yoy")
              .when(_rx(t, COMPARE), "compare")
              .when(_rx(t, FASTEST), "fastest")
              .when(_rx(t, LOWEST) & _rx(t, LOWEST_TOPIC), "lowest")
              .otherwise("fallback"))
    routed = q.select(
        "question_id", *keep, intent.alias("intent"),
        F.when(year_hit != "", year_hit.cast("int")).otherwise(F.lit(default_year)).alias("year"),
        keyword.alias("region_keyword"), faq_id.alias("_faq"), top_n.cast("int").alias("_top_n"), "_t")
    return routed.select(
        "question_id", *keep, "intent", "year", "region_keyword",
        F.when(F.col("intent") == "faq", F.col("_faq")).cast("long").alias("faq_id"),
        F.when(F.col("intent") == "top_provinces", F.col("_top_n")).alias("top_n"),
        F.col("_t").alias("text"))


def intent_counts(routed: DataFrame) -> DataFrame:
    """Questions per intent and their share of all questions (total as a one-row
    aggregate broadcast to the few intent rows)."""
    per = routed.groupBy("intent").agg(F.count(F.lit(1)).alias("questions"))
    total = routed.agg(F.count(F.lit(1)).alias("_all"))
    return per.crossJoin(F.broadcast(total)).select(
        "intent", "questions", F.round(F.col("questions") / F.col("_all") * F.lit(100.0), 2).alias("share_pct"))


# ---------------------------------------------------------------- answer lookups

def _of(routed: DataFrame, intent: str) -> DataFrame:
    return routed.where(F.col("intent") == intent)


def _region_rows(panel: DataFrame, p: PanelParams) -> DataFrame:
    return panel.where((F.col("row_type") == "region") & (F.col("particulars") != p.excluded_entity))


def _largest_key(amount: Column) -> Column:
    return F.struct(amount.isNull().alias("k0"), (-amount).alias("k1"), F.col("particulars").alias("k2"))


def answer_top_region(routed: DataFrame, panel: DataFrame, p: PanelParams = DEFAULT_PANEL) -> DataFrame:
    """Largest region of the asked year (excluded entity left out); NULLs when none."""
    amount = F.col("amount_millions")
    tops = (_region_rows(panel, p).groupBy("year")
            .agg(F.min(F.struct(_largest_key(amount).alias("k"), F.col("particulars"), amount)).alias("t"))
            .select("year", F.col("t.particulars").alias("region"), F.col("t.amount_millions").alias("amount")))
    return join_lookup(_of(routed, "top_region").select("question_id", "year"), tops, ["year"])


def _net_by_year(panel: DataFrame, p: PanelParams) -> DataFrame:
    return panel.where(F.col("particulars") == p.net_label).select("year", "amount_millions", "yoy_pct",
                                                                   "particulars")


def answer_national_total(routed: DataFrame, panel: DataFrame, p: PanelParams = DEFAULT_PANEL) -> DataFrame:
    """Net national total of the asked year."""
    net = _net_by_year(panel, p).select("year", F.col("amount_millions").alias("amount"))
    return join_lookup(_of(routed, "national").select("question_id", "year"), net, ["year"])


def _keyword_answers(panel: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per (year, keyword): the region row with the smallest particulars whose lower-cased
    label contains the keyword. Both sides are small dimension-sized tables."""
    kws = catalog.where(F.col("keyword").isNotNull()).select(F.col("keyword").alias("region_keyword")).distinct()
    regions = panel.where(F.col("row_type") == "region").select("year", "particulars", "amount_millions", "yoy_pct")
    pairs = regions.join(kws, F.instr(F.lower("particulars"), F.col("region_keyword")) > 0)
    best = F.min(F.struct("particulars", "amount_millions", "yoy_pct")).alias("b")
    return pairs.groupBy("year", "region_keyword").agg(best).select(
        "year", "region_keyword", F.col("b.particulars").alias("particulars"),
        F.col("b.amount_millions").alias("amount"), F.col("b.yoy_pct").alias("yoy_pct"))


def answer_region_value(routed: DataFrame, panel: DataFrame, catalog: DataFrame) -> DataFrame:
    """Amount and growth of the region named by the keyword in the asked year."""
    asked = _of(routed, "region_value").select("question_id", "year", "region_keyword")
    out = join_lookup(asked, _keyword_answers(panel, catalog), ["year", "region_keyword"])
    return out.select("question_id", "year", "region_keyword", "particulars", "amount", "yoy_pct")


def answer_top_provinces(routed: DataFrame, panel: DataFrame) -> DataFrame:
    """The top-N provinces of the asked year, one row per position (N from the text,
    at most 10). Per-year top-10 lists come from a bounded per-group top-k."""
    prov = panel.where(F.col("row_type") == "province_city").select("year", "particulars", "region",
                                                                     "amount_millions")
    order = [F.col("amount_millions").desc_nulls_last(), F.col("particulars")]
    lists = top_k_per_group(prov, ["year"], order, MAX_TOP_N)
    asked = _of(routed, "top_provinces").select("question_id", "year", "top_n")
    joined = join_lookup(asked, lists, ["year"], how="inner")
    return joined.where(F.col("position") <= F.col("top_n")).select(
        "question_id", F.col("position").cast("int").alias("position"), "particulars", "region",
        F.col("amount_millions").alias("amount"))


def answer_yoy(routed: DataFrame, panel: DataFrame, catalog: DataFrame, p: PanelParams = DEFAULT_PANEL) -> DataFrame:
    """Growth of the named region, or of the national net total when no region is named."""
    asked = _of(routed, "yoy").select("question_id", "year", "region_keyword")
    named = join_lookup(asked.where(F.col("region_keyword").isNotNull()), _keyword_answers(panel, catalog),
                        ["year", "region_keyword"]) \
        .select("question_id", "year", F.lit("region").alias("scope"), "particulars", "yoy_pct", "amount")
    net = _net_by_year(panel, p).select("year", "particulars", "yoy_pct", F.col("amount_millions").alias("amount"))
    national = join_lookup(asked.where(F.col("region_keyword").isNull()).select("question_id", "year"), net, ["year"]) \
        .select("question_id", "year", F.lit("national").alias("scope"), "particulars", "yoy_pct", "amount")
    return named.unionByName(national)


def answer_compare_years(routed: DataFrame, panel: DataFrame, p: PanelParams = DEFAULT_PANEL) -> DataFrame:
    """Net totals of the earliest and latest years named in the text, their difference
    and percent change (status need_two_years / no_data / ok)."""
    asked = _of(routed, "compare").select(
        "question_id", F.regexp_extract_all("text", F.lit(p.year_regex), 1).alias("_years"))
    years = asked.select("question_id", F.size("_years").alias("_n"),
                         F.array_min("_years").cast("int").alias("year_from"),
                         F.array_max("_years").cast("int").alias("year_to"))
    net = _net_by_year(panel, p)
    a = join_lookup(years, net.select(F.col("year").alias("year_from"), F.col("amount_millions").alias("_af"),
                                      F.lit(True).alias("_hf")), ["year_from"])
    b = join_lookup(a, net.select(F.col("year").alias("year_to"), F.col("amount_millions").alias("_at"),
                                  F.lit(True).alias("_ht")), ["year_to"])
    two = F.col("_n") >= 2
    ok = two & (F.col("year_from") != F.col("year_to")) & F.col("_hf").isNotNull() & F.col("_ht").isNotNull()
    diff = F.col("_at") - F.col("_af")
    return b.select(
        "question_id",
        F.when(~two, "need_two_years").when(~ok, "no_data").otherwise("ok").alias("status"),
        F.when(two, F.col("year_from")).alias("year_from"), F.when(two, F.col("year_to")).alias("year_to"),
        F.when(ok, F.col("_af")).alias("amount_from"), F.when(ok, F.col("_at")).alias("amount_to"),
        F.when(ok, diff).alias("diff"),
        F.when(ok, F.round(F.when(F.col("_af") != 0, diff / F.col("_af") * F.lit(100.0)), 1)).alias("pct_change"))


def fastest_growers(panel: DataFrame, p: PanelParams = DEFAULT_PANEL, k: int = FASTEST_K) -> DataFrame:
    """The k provinces with the highest last/first-year ratio (both positive)."""
    amount = F.col("amount_millions")
    per = (panel.where(F.col("row_type") == "province_city").groupBy("particulars", "region")
           .agg(F.max(F.when(F.col("year") == p.first_year, amount)).alias("_v0"),
                F.max(F.when(F.col("year") == p.last_year, amount)).alias("_v1"))
           .where((F.col("_v0") > 0) & (F.col("_v1") > 0))
           .withColumn("_ratio", F.col("_v1") / F.col("_v0")))
    best = top_k(per, [F.col("_ratio").desc(), F.col("particulars")], k)
    cagr = F.round((F.pow(F.col("_ratio"), F.lit(1.0 / p.n_periods)) - F.lit(1.0)) * F.lit(100.0), 1)
    return best.select(F.col("position").cast("int").alias("position"), "particulars", "region", cagr.alias("cagr_pct"))


def answer_fastest_growers(routed: DataFrame, panel: DataFrame, p: PanelParams = DEFAULT_PANEL) -> DataFrame:
    """Every fastest-growth question gets the same five-row list (at most k rows, so the
    list is broadcast to the questions)."""
    asked = _of(routed, "fastest").select("question_id")
    return asked.crossJoin(F.broadcast(fastest_growers(panel, p))).select(
        "question_id", "position", "particulars", "region", "cagr_pct")


def answer_lowest_regions(routed: DataFrame, panel: DataFrame, p: PanelParams = DEFAULT_PANEL) -> DataFrame:
    """The three smallest positive regions of the asked year."""
    rows = _region_rows(panel, p).where(F.col("amount_millions") > 0).select("year", "particulars", "amount_millions")
    lists = top_k_per_group(rows, ["year"], [F.col("amount_millions").asc(), F.col("particulars")], LOWEST_K)
    asked = _of(routed, "lowest").select("question_id", "year")
    return join_lookup(asked, lists, ["year"], how="inner").select(
        "question_id", F.col("position").cast("int").alias("position"), "particulars",
        F.col("amount_millions").alias("amount"))


def _fmt_money(col: Column) -> Column:
    """Amount in millions written with a magnitude word: trillion, billion or million."""
    a = F.abs(col)
    return (F.when(a >= 1e6, F.concat(F.format_number(col / 1e6, 2), F.lit(" trillion")))
            .when(a >= 1e3, F.concat(F.format_number(col / 1e3, 2), F.lit(" billion")))
            .otherwise(F.concat(F.format_number(col, 2), F.lit(" million"))))


def _with_answer_key(routed: DataFrame, p: PanelParams) -> tuple[DataFrame, DataFrame]:
    """The questions with an ``_asked`` key of all that their answer depends on, and one
    routed row for each key, which stands in it for the question's id."""
    years = F.regexp_extract_all("text", F.lit(p.year_regex), 1)
    compared = F.when(F.size(years) > 1, F.concat_ws(" ", F.array_min(years), F.array_max(years))).otherwise(F.concat_ws(" ", years))
    compare = F.col("intent") == "compare"
    slots = {"intent": F.col("intent"), "year": F.when(~compare, F.col("year")),
             "region_keyword": F.when(~compare, F.col("region_keyword")), "faq_id": F.col("faq_id"),
             "top_n": F.col("top_n"), "text": F.when(compare, compared)}
    key = F.to_json(F.struct(*[c.alias(name) for name, c in slots.items()]))
    asked = routed.select(key.alias("question_id"), *[c.alias(name) for name, c in slots.items()]).distinct()
    return routed.withColumn("_asked", key), materialize(asked, "asked")


def answer_questions(routed: DataFrame, panel: DataFrame, catalog: DataFrame, faqs: DataFrame,
                     p: PanelParams = DEFAULT_PANEL) -> DataFrame:
    """One templated answer per question: (question_id, intent, year, region_keyword, answer).

    Questions that ask the same share one answer, which is worked out once. There are at most
    as many as intents, years, region keywords and list sizes combine to, however many the
    questions, so the answers are broadcast and the questions stay where they are. Each
    intent's answers come from its own lookup; other intents get fixed replies.
    """
    questions, routed = _with_answer_key(routed, p)

    def with_text(df: DataFrame, text: Column) -> DataFrame:
        return df.select("question_id", text.alias("answer"))

    def listing(df: DataFrame, item: Column) -> DataFrame:
        return df.groupBy("question_id").agg(
            F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("position", item.alias("s")))),
                                     lambda x: F.concat(x["position"].cast("string"), F.lit(". "), x["s"])),
                         "; ").alias("answer"))

    no_data = F.lit(NO_DATA)
    parts = [
        with_text(answer_top_region(routed, panel, p),
                  F.when(F.col("region").isNull(), no_data).otherwise(
                      F.concat(F.lit("Top region in "), F.col("year").cast("string"), F.lit(": "), F.col("region"),
                               F.lit(" with "), _fmt_money(F.col("amount")), F.lit(".")))),
        with_text(answer_national_total(routed, panel, p),
                  F.when(F.col("amount").isNull(), no_data).otherwise(
                      F.concat(F.lit("Net national collection in "), F.col("year").cast("string"), F.lit(": "),
                               _fmt_money(F.col("amount")), F.lit(".")))),
        with_text(answer_region_value(routed, panel, catalog),
                  F.when(F.col("particulars").isNull(), no_data).otherwise(
                      F.concat(F.col("particulars"), F.lit(" collected "), _fmt_money(F.col("amount")),
                               F.lit(" in "), F.col("year").cast("string"),
                               F.coalesce(F.concat(F.lit(" ("), F.format_number("yoy_pct", 1), F.lit("% YoY)")),
                                          F.lit("")), F.lit(".")))),
        listing(answer_top_provinces(routed, panel),
                F.concat(F.col("particulars"), F.lit(" "), _fmt_money(F.col("amount")))),
        with_text(answer_yoy(routed, panel, catalog, p),
                  F.when(F.col("yoy_pct").isNull(), no_data).otherwise(
                      F.concat(F.col("particulars"), F.lit(" changed "), F.format_number("yoy_pct", 1),
                               F.lit("% in "), F.col("year").cast("string"), F.lit(".")))),
        with_text(answer_compare_years(routed, panel, p),
                  F.when(F.col("status") == "need_two_years", F.lit(NEED_TWO_YEARS))
                  .when(F.col("status") == "no_data", no_data)
                  .otherwise(F.concat(F.col("year_to").cast("string"), F.lit(" vs "), F.col("year_from").cast("string"),
                                      F.lit(": "), _fmt_money(F.col("diff")), F.lit(" ("),
                                      F.format_number("pct_change", 1), F.lit("%).")))),
        listing(answer_fastest_growers(routed, panel, p),
                F.concat(F.col("particulars"), F.lit(" "), F.format_number("cagr_pct", 1), F.lit("% a year"))),
        listing(answer_lowest_regions(routed, panel, p),
                F.concat(F.col("particulars"), F.lit(" "), _fmt_money(F.col("amount")))),
    ]
    answered = parts[0]
    for part in parts[1:]:
        answered = answered.unionByName(part)
    faq_text = faqs.select(F.col("faq_id").alias("_fid"), F.col("answer").alias("_faq_answer"))
    base = routed.join(faq_text, F.col("faq_id") == F.col("_fid"), "left")
    fixed = (F.when(F.col("intent") == "greeting", F.lit("Hello! Ask me about collections by year or region."))
             .when(F.col("intent") == "help", F.lit("Ask about national totals, regions, top provinces, growth, "
                                                    "comparisons between years or the fastest growers."))
             .when(F.col("intent") == "faq", F.col("_faq_answer"))
             .when(F.col("intent") == "fallback", F.lit("Sorry, I did not understand the question.")))
    answers = base.join(answered, "question_id", "left").select(
        F.col("question_id").alias("_asked"), F.coalesce(fixed, F.col("answer"), no_data).alias("answer"))
    return questions.join(F.broadcast(answers), "_asked", "left").select(
        "question_id", "intent", "year", "region_keyword", "answer")


DATA_INTENTS = ("top_region", "national", "region_value", "top_provinces", "yoy", "compare", "fastest", "lowest")
NO_DATA = "No data for that year."
NEED_TWO_YEARS = "Please name two years to compare."


def answer_coverage(answers: DataFrame) -> DataFrame:
    """Per intent: questions, how many got a data answer and how many got a reply without
    data (none for that year, or too few years named); data_share_pct = round(with_data / questions × 100, 2) for data intents (NULL
    for fixed replies such as greetings)."""
    is_data = F.col("intent").isin(list(DATA_INTENTS))
    no_data = is_data & F.col("answer").isin(NO_DATA, NEED_TWO_YEARS)
    agg = answers.groupBy("intent").agg(F.count(F.lit(1)).alias("questions"),
                                        F.count_if(is_data & ~no_data).alias("with_data"),
                                        F.count_if(no_data).alias("no_data"))
    return agg.withColumn("data_share_pct", F.when(F.col("intent").isin(list(DATA_INTENTS)),
                                                   F.round(F.col("with_data") / F.col("questions") * 100, 2)))


def unanswered_wordings(routed: DataFrame) -> DataFrame:
    """Wordings of questions that no rule catches, most frequent first, to find rules to add.

    ``routed`` also has each question's session_id, asked_at and original text as ``asked``."""
    wording = F.trim(F.regexp_replace(F.lower(F.coalesce("asked", F.lit(""))), " +", " "))
    return (_of(routed, "fallback").groupBy(wording.alias("wording"))
            .agg(F.count("*").alias("questions"), F.count_distinct("session_id").alias("sessions"),
                 F.min("asked_at").alias("first_asked"), F.max("asked_at").alias("last_asked"))
            .orderBy(F.desc("questions"), "wording"))
