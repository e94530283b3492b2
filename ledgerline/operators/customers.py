"""Customer table: audit of the raw rows, cleaning with imputation, and chart datasets.

The raw table has every column as text, as typed into CSV exports. Cleaning is one
keyed aggregate (most complete row per id) followed by one projection; audits are
single-pass global aggregates; chart figures use distributed top-k and exact order
statistics, so no step gathers the table on one task or on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.graph import connected_components
from ledgerline.functions.numbers import DECIMAL_NUMBER, is_clean_number
from ledgerline.functions.order_stats import values_at_ranks
from ledgerline.functions.ranking import top_k
from ledgerline.functions.text import is_missing, strip_ws, title_case
from ledgerline.params import DEFAULT_CUSTOMERS, CustomerParams
from ledgerline.sources.tables import CUSTOMER_COLUMNS

COMPLETENESS_FIELDS = ["email", "full_name", "signup_date", "order_count", "revenue"]
CLEAN_SCHEMA_DDL = ("customer_id string, full_name string, email string, region string, segment string, "
                    "revenue decimal(15,2), order_count int, signup_date date, status string")


# ---------------------------------------------------------------- audit of raw rows

def _stack(agg: DataFrame, names: list[str], label: str, value: str, keep: list[str] | None = None) -> DataFrame:
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return agg.selectExpr(f"stack({len(names)}, {pairs}) as ({label}, {value})", *(keep or []))


def missing_by_column(raw: DataFrame) -> DataFrame:
    """Rows per column that are null or empty after trimming spaces (one aggregate)."""
    agg = raw.agg(F.count(F.lit(1)).alias("total_rows"),
                  *[F.count_if(is_missing(F.col(c))).alias(c) for c in CUSTOMER_COLUMNS])
    return _stack(agg, CUSTOMER_COLUMNS, "column_name", "missing", ["total_rows"])


def distinct_by_column(raw: DataFrame) -> DataFrame:
    """Exact distinct non-null values per column, text compared as written."""
    agg = raw.agg(*[F.count_distinct(c).alias(c) for c in CUSTOMER_COLUMNS])
    return _stack(agg, CUSTOMER_COLUMNS, "column_name", "distinct_values")


def approx_distinct_by_column(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct values per column estimated with HyperLogLog++ sketches: fixed memory
    per column whatever the table size, merged across tasks."""
    agg = raw.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in CUSTOMER_COLUMNS])
    return _stack(agg, CUSTOMER_COLUMNS, "column_name", "distinct_values")


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Groups of two or more rows equal in all columns (NULL equal to NULL)."""
    return raw.groupBy(*CUSTOMER_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def duplicate_ids(raw: DataFrame) -> DataFrame:
    """customer_id values on two or more rows, with the number of distinct versions.
    Identical rows are collapsed first (partial aggregate), then counted per id."""
    versions = raw.groupBy(*CUSTOMER_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy("customer_id")
            .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("rows") >= 2))


def uncastable_revenue(raw: DataFrame) -> DataFrame:
    """Rows whose revenue is present but is not one plain decimal number."""
    text = strip_ws(F.col("revenue"))
    return raw.where(F.col("revenue").isNotNull() & (text != "") & ~is_clean_number(text)) \
        .select("customer_id", "revenue")


def value_frequency(raw: DataFrame, column: str = "segment") -> DataFrame:
    """Each raw spelling of a categorical column with its row count, most frequent first."""
    if column not in CUSTOMER_COLUMNS:
        raise ValueError(f"unknown customer column: {column}")
    return (raw.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.col("rows").desc(), F.col("value").asc_nulls_first()))


def row_distinctness(raw: DataFrame) -> DataFrame:
    """Total, distinct (over all columns) and surplus rows."""
    groups = raw.groupBy(*CUSTOMER_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.sum("_n").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows")) \
        .select(F.coalesce("total_rows", F.lit(0)).cast("long").alias("total_rows"), "distinct_rows",
                (F.coalesce("total_rows", F.lit(0)) - F.col("distinct_rows")).cast("long").alias("surplus_rows"))


# ---------------------------------------------------------------- cleaning

def _empty_to_null(df: DataFrame) -> DataFrame:
    return df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in CUSTOMER_COLUMNS])


def dedupe_most_complete(raw: DataFrame) -> DataFrame:
    """One row per customer_id: the row with the most non-null values among e-mail,
    name, signup date, order count and revenue. Among equally complete rows the
    greatest row is kept, which makes the choice repeatable. One hash aggregate."""
    df = _empty_to_null(raw)
    score = sum(F.col(c).isNotNull().cast("int") for c in COMPLETENESS_FIELDS)
    others = [c for c in CUSTOMER_COLUMNS if c != "customer_id"]
    best = F.max(F.struct(score.alias("_score"), *[F.col(c) for c in others])).alias("_best")
    return df.groupBy("customer_id").agg(best).select("customer_id", *[F.col(f"_best.{c}").alias(c) for c in others])


def standardise_region(col: Column, upper_labels: tuple[str, ...]) -> Column:
    """Upper-case acronym regions stay upper case; other labels are title-cased."""
    trimmed = strip_ws(col)
    return F.when(F.upper(trimmed).isin(list(upper_labels)), F.upper(trimmed)).otherwise(title_case(trimmed))


def to_money(col: Column) -> Column:
    """Commas and blanks removed, read as a number, rounded to decimal(15,2); else NULL."""
    text = F.regexp_replace(col, r"[,\s]", "")
    return F.when(is_clean_number(text), text).try_cast("double").try_cast("decimal(15,2)")


def to_count(col: Column) -> Column:
    """Trimmed integer text; a decimal is rounded half away from zero; else NULL."""
    text = strip_ws(col)
    return F.round(F.when(text.rlike("^" + DECIMAL_NUMBER + "$"), text).try_cast("double"), 0).try_cast("int")


def to_iso_date(col: Column) -> Column:
    """Trimmed yyyy-mm-dd text as a date; any other form or an impossible date is NULL."""
    text = strip_ws(col)
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), text).try_cast("date")


def clean_customers(raw: DataFrame, run_date: dt.date | None = None,
                    params: CustomerParams = DEFAULT_CUSTOMERS) -> DataFrame:
    """Most complete row per id, standardised text and categories, typed numbers and
    dates, then imputation: name 'Unknown', revenue 0.00, orders 0, signup date the run
    date (today when not given); e-mail stays NULL."""
    d = dedupe_most_complete(raw)
    email = F.lower(strip_ws(F.col("email")))
    run = F.lit(run_date) if run_date is not None else F.current_date()
    return d.select(
        strip_ws(F.col("customer_id")).alias("customer_id"),
        F.coalesce(title_case(strip_ws(F.col("full_name"))), F.lit("Unknown")).alias("full_name"),
        F.when(email != "", email).alias("email"),
        standardise_region(F.col("region"), params.upper_regions).alias("region"),
        F.upper(strip_ws(F.col("segment"))).alias("segment"),
        F.coalesce(to_money(F.col("revenue")), F.lit(0).cast("decimal(15,2)")).alias("revenue"),
        F.coalesce(to_count(F.col("order_count")), F.lit(0)).alias("order_count"),
        F.coalesce(to_iso_date(F.col("signup_date")), run).alias("signup_date"),
        F.lower(strip_ws(F.col("status"))).alias("status"),
    )


def post_clean_nulls(clean: DataFrame) -> DataFrame:
    """Nulls left per column after imputation, plus a TOTAL row."""
    agg = clean.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in CUSTOMER_COLUMNS])
    agg = agg.withColumn("TOTAL", sum(F.col(c) for c in CUSTOMER_COLUMNS))
    return _stack(agg, [*CUSTOMER_COLUMNS, "TOTAL"], "column_name", "nulls")


def customer_profile(clean: DataFrame) -> DataFrame:
    """One-row profile of the cleaned table."""
    agg = clean.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("region").alias("regions"),
        F.count_distinct("segment").alias("segments"),
        F.sum("revenue").alias("total_revenue"),
        F.sum("order_count").alias("total_orders"),
        F.min("signup_date").alias("first_signup"),
        F.max("signup_date").alias("last_signup"))
    return agg.select("rows", "customers", "regions", "segments",
                      F.col("total_revenue").cast("decimal(25,2)").alias("total_revenue"),
                      F.when(F.col("rows") > 0, F.col("total_revenue").cast("double") / F.col("rows"))
                      .alias("avg_revenue"),
                      F.col("total_orders").cast("long").alias("total_orders"), "first_signup", "last_signup")


# ---------------------------------------------------------------- chart datasets

def _by_revenue_desc() -> list[Column]:
    return [F.col("revenue").desc(), F.col("customer_id").asc()]


def top_customers(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k highest revenues (ties to the smaller id) with a money label and leader flag."""
    head = top_k(clean.select("customer_id", "full_name", "revenue"), _by_revenue_desc(), k, "rank")
    return head.select(
        F.col("rank").cast("int").alias("rank"), "customer_id", "full_name", "revenue",
        F.format_number(F.round("revenue", 0), 0).alias("label"),
        (F.col("rank") == 1).alias("is_top"))


def segment_mix(clean: DataFrame) -> DataFrame:
    """Revenue and customers per segment with the grand total on every row."""
    per = clean.groupBy("segment").agg(F.sum("revenue").cast("decimal(25,2)").alias("revenue"),
                                       F.count(F.lit(1)).alias("customers"))
    total = clean.agg(F.sum("revenue").cast("decimal(25,2)").alias("grand_total"))
    return per.crossJoin(F.broadcast(total))


def region_mix(clean: DataFrame) -> DataFrame:
    """Revenue, customers, mean revenue, share of total and a display label per region,
    largest revenue first. The total is a one-row aggregate broadcast to every group."""
    per = clean.groupBy("region").agg(F.sum("revenue").cast("decimal(25,2)").alias("revenue"),
                                      F.count(F.lit(1)).alias("customers"))
    total = clean.agg(F.sum("revenue").cast("double").alias("_total"))
    share = F.round(F.when(F.col("_total") != 0, F.col("revenue").cast("double") / F.col("_total") * F.lit(100.0)), 1)
    out = per.crossJoin(F.broadcast(total)).select(
        "region", "revenue", "customers",
        (F.col("revenue").cast("double") / F.col("customers")).alias("avg_revenue"),
        share.alias("share_pct"))
    label = F.when(F.col("share_pct").isNotNull(),
                   F.concat(F.col("region"), F.lit(" ("), F.format_string("%.1f", F.col("share_pct")), F.lit("%)")))
    return out.withColumn("label", label).orderBy(F.col("revenue").desc(), F.col("region").asc_nulls_last())


def segment_focus(clean: DataFrame, segment: str = "ENTERPRISE") -> DataFrame:
    """Customers of one segment with revenue, orders and a point weight."""
    return (clean.where(F.col("segment") == segment)
            .select("customer_id", "full_name", "region", "revenue", "order_count",
                    F.greatest(F.lit(10.0), F.col("order_count") / F.lit(2.0)).alias("weight"))
            .orderBy(*_by_revenue_desc()))


def upper_median(clean: DataFrame, segment: str = "ENTERPRISE") -> DataFrame:
    """Revenue at 0-based position floor(n/2) of one segment's ascending order (the
    higher middle value when n is even); NULL when the segment is empty."""
    rows = clean.where(F.col("segment") == segment).select(F.lit(segment).alias("segment"), "revenue")
    n = rows.agg(F.count(F.lit(1)).alias("n")).select(F.lit(segment).alias("segment"), "n")
    pos = n.select("segment", (F.floor(F.col("n") / 2) + 1).cast("long").alias("_k"))
    # At most one value per position row, and there is one position: safe to broadcast.
    val = values_at_ranks(rows, ["segment"], "revenue", pos) \
        .select("segment", F.col("revenue").cast("decimal(15,2)").alias("upper_median"))
    return n.join(F.broadcast(val), "segment", "left").select("segment", "n", "upper_median")


def median_by_segment(clean: DataFrame) -> DataFrame:
    """Ordinary median revenue per non-null segment (mean of the two middle values when
    the count is even), from exact order statistics."""
    rows = clean.where(F.col("segment").isNotNull()).select("segment", "revenue")
    n = rows.groupBy("segment").agg(F.count(F.lit(1)).alias("n"))
    lo = n.select("segment", F.floor((F.col("n") + 1) / 2).cast("long").alias("_k"))
    hi = n.select("segment", (F.floor(F.col("n") / 2) + 1).cast("long").alias("_k"))
    vals = values_at_ranks(rows, ["segment"], "revenue", lo.unionByName(hi).distinct())
    lo_v = lo.join(vals, ["segment", "_k"]).select("segment", F.col("revenue").alias("_lo"))
    hi_v = hi.join(vals, ["segment", "_k"]).select("segment", F.col("revenue").alias("_hi"))
    return n.join(lo_v, "segment").join(hi_v, "segment") \
        .select("segment", "n", ((F.col("_lo") + F.col("_hi")) / 2).alias("median"))


def approx_median_by_segment(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median revenue per non-null segment from a mergeable quantile sketch;
    the result is a value of the segment whose rank is within n/accuracy of the middle."""
    return (clean.where(F.col("segment").isNotNull())
            .groupBy("segment")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx(F.col("revenue").cast("double"), 0.5, accuracy).alias("approx_median")))


def revenue_concentration(clean: DataFrame, params: CustomerParams = DEFAULT_CUSTOMERS) -> DataFrame:
    """Portfolio concentration: totals, top-three share, flagship-region share,
    enterprise/SME ratio and top-three to bottom-five ratio, unrounded."""
    rev = F.col("revenue").cast("double")
    ent, sme = params.segments
    totals = clean.agg(
        F.sum(rev).alias("total_revenue"),
        F.sum(F.when(F.col("region") == params.flagship_region, rev)).alias("_flag"),
        F.sum(F.when(F.col("segment") == ent, rev)).alias("enterprise_revenue"),
        F.sum(F.when(F.col("segment") == sme, rev)).alias("sme_revenue"),
        F.count(F.lit(1)).alias("customers"),
        F.count_distinct("region").alias("regions"))
    top3 = top_k(clean, _by_revenue_desc(), 3).agg(F.sum(rev).alias("top3_revenue"))
    bottom5 = top_k(clean, [F.col("revenue").asc(), F.col("customer_id").desc()], 5) \
        .agg(F.sum(rev).alias("bottom5_revenue"))

    def ratio(a: str, b: str) -> Column:
        return F.when(F.col(b).isNotNull() & (F.col(b) != 0), F.col(a) / F.col(b))

    one = totals.crossJoin(F.broadcast(top3)).crossJoin(F.broadcast(bottom5))
    return one.select(
        "total_revenue", "top3_revenue",
        (ratio("top3_revenue", "total_revenue") * 100).alias("top3_share_pct"),
        (ratio("_flag", "total_revenue") * 100).alias("flagship_share_pct"),
        "enterprise_revenue", "sme_revenue",
        ratio("enterprise_revenue", "sme_revenue").alias("enterprise_sme_ratio"),
        "bottom5_revenue", ratio("top3_revenue", "bottom5_revenue").alias("top3_bottom5_ratio"),
        "customers", "regions")


def identity_groups(raw: DataFrame) -> DataFrame:
    """Customer ids that are linked by shared e-mail addresses, directly or through others: group_id
    is the smallest id of the group, group_size its number of ids. Ids without such a link are left out.

    An address links each of its ids with its smallest one, so a widely shared address makes no pairs."""
    email = F.lower(F.trim("email"))
    known = raw.select(F.trim("customer_id").alias("customer_id"), email.alias("email")).where(email != "").distinct()
    first = known.groupBy("email").agg(F.min("customer_id").alias("first_id"))
    links = connected_components(known.join(first, "email"), "customer_id", "first_id")
    members = links.select(F.col("node").alias("customer_id"), F.col("component").alias("group_id"))
    members = members.unionByName(links.select(F.col("component").alias("customer_id"), F.col("component").alias("group_id")).distinct())
    sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return members.join(sizes, "group_id").select("customer_id", "group_id", "group_size")


def rejects(raw: DataFrame, run_date: dt.date | None = None, params: CustomerParams = DEFAULT_CUSTOMERS) -> DataFrame:
    """Raw values that would block the export, per customer_id, rule and value, with their number of rows.
    Values are read as by the cleaning, but nothing is imputed: what can't be read breaks no rule."""
    run = F.lit(run_date) if run_date is not None else F.current_date()
    segment, status = F.upper(strip_ws(F.col("segment"))), F.lower(strip_ws(F.col("status")))

    def missing(column: str) -> Column:
        return F.coalesce(strip_ws(F.col(column)), F.lit("")) == ""
    rules = [("malformed id", "customer_id", ~F.coalesce(strip_ws(F.col("customer_id")), F.lit("")).rlike(r"^C[0-9]+$")),
             *[(f"missing {c}", c, missing(c)) for c in ("region", "segment", "status")],
             ("bad segment", "segment", ~missing("segment") & ~segment.isin(*params.segments)),
             ("bad status", "status", ~missing("status") & ~status.isin(*params.statuses)),
             ("negative revenue", "revenue", to_money(F.col("revenue")) < 0), ("negative order_count", "order_count", to_count(F.col("order_count")) < 0),
             ("future signup", "signup_date", to_iso_date(F.col("signup_date")) > run)]
    broken = F.array_compact(F.array(*[F.when(test, F.struct(F.lit(rule).alias("rule"), F.col(c).alias("value"))) for rule, c, test in rules]))
    return raw.select("customer_id", F.inline(broken)).groupBy("customer_id", "rule", "value").agg(F.count("*").alias("rows"))
