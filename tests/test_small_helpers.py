import json
import os

from ledgerline.functions.formatting import fmt_magnitude, fmt_pct, short_region
from ledgerline.functions.text import squish, strip_ws
from ledgerline.sources.catalog import describe, list_objects, read_panel_file


def test_formatting(spark):
    df = spark.createDataFrame([(2500000.0, 12.345, "Region IV-A (Lakeshore)"), (-1500.0, -4.0, "Others"),
                                (12.5, None, "Region X"), (1.0, 0.0, "")], "a double, p double, r string")
    got = df.select(fmt_magnitude(df.a).alias("m"), fmt_pct(df.p).alias("p"), short_region(df.r).alias("r")).collect()
    assert [tuple(r) for r in got] == [("2.50T", "+12.3%", "Lakeshore"), ("-1.50B", "-4.0%", "Others"),
                                       ("12.50M", None, "Region X"), ("1.00M", "+0.0%", "")]


def test_catalog_and_describe(spark):
    spark.range(3).createOrReplaceTempView("tmp_numbers")
    kinds = {r["name"]: r["kind"] for r in list_objects(spark).collect()}
    assert kinds["tmp_numbers"] == "view"
    assert [tuple(r) for r in describe(spark.range(1)).collect()] == [("id", "bigint", False)]


def test_read_panel_json_array(spark, scratch_dir):
    path = os.path.join(scratch_dir, "panel.json")
    rows = [{"particulars": "A", "region": "R", "row_type": "province_city", "year": 2005, "amount_millions": 1.5,
             "prev_amount": None, "national_total": 10, "yoy_pct": None, "share_of_national_pct": 15,
             "is_covid_year": False, "is_flagship": True}]
    with open(path, "w") as fh:
        json.dump(rows, fh)
    df = read_panel_file(spark, path, "json")
    assert df.count() == 1 and dict(df.dtypes)["year"] == "int"


def test_scale_conf_grows_with_input():
    from ledgerline.session import scale_conf
    small = scale_conf(10 * 1024 ** 2, 8)
    big = scale_conf(100 * 1024 ** 4, 8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == 409600


def test_stripped_white_space_is_what_the_pattern_calls_so(spark):
    chars = spark.createDataFrame([(i, f"{chr(i)}a{chr(i)}b{chr(i)}{chr(i)}") for i in range(1, 0x10000) if not 0xD800 <= i < 0xE000], "i int, s string")
    stripped = chars.where(strip_ws("s") != chars.s).select("i", strip_ws("s").alias("t")).collect()
    assert {r["i"] for r in stripped} == {r["i"] for r in chars.where((squish(chars.s) == "a b")).collect()}
    assert len(stripped) == 25 and all(r["t"] == f"a{chr(r['i'])}b" for r in stripped)
