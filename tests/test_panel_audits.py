"""Audits of the keyed panel and the CSV reader, on small hand-worked tables."""

import datetime as dt

from ledgerline.operators import panel
from ledgerline.plans.jobs import load_customer_exports
from ledgerline.sources.tables import CUSTOMER_COLUMNS

LOADED = "particulars string, region string, row_type string, year int"


def test_restatement_history(spark):
    def row(record, name, amount, day):
        return record, name, "R", "province_city", 2020, amount, dt.datetime(2025, 1, day)
    records = spark.createDataFrame([row(9, " A", 1.5, 1), row(9, " A", 1.5, 1), row(4, "A ", 2.0, 2), row(3, "A", None, 2), row(5, "A", 2.5, 3)],
                                    "record_id long, particulars string, region string, row_type string, year int, "
                                    "amount_millions double, loaded_at timestamp")
    got = [(r["delivery"], r["record_id"], r["amount_change"]) for r in panel.restatement_history(records).orderBy("delivery").collect()]
    assert got == [(1, 9, None), (2, 3, None), (3, 4, None), (4, 5, 0.5)]


def test_year_gaps(spark):
    loaded = spark.createDataFrame([("A", None, "x", y) for y in (2005, 2006, 2009, 2011)] + [("B", None, "x", 2010)], LOADED)
    assert sorted(map(tuple, panel.year_gaps(loaded).collect())) == [("A", 2007, 2008, 2), ("A", 2010, 2010, 1)]


def test_attribute_conflicts(spark):
    loaded = spark.createDataFrame([("A", "R", "x", 2005), ("A", None, "x", 2006), ("A", "R", "x", 2007), ("B", None, "x", 2005),
                                    ("B", None, "x", 2006)], LOADED)
    got = sorted(map(tuple, panel.attribute_conflicts(loaded).collect()), key=str)
    assert got == [("A", "R", "x", 2, 2005, 2007), ("A", None, "x", 1, 2006, 2006)]


def test_csv_exports_load_as_typed(spark, tmp_path):
    values = [" padded ", 'say "hi"', "back\\slash\\", "two\r\nlines\n", "a,b", "N/A", "null", "", "ÑÉ"]
    lines = [",".join(CUSTOMER_COLUMNS), ",".join('"' + v.replace('"', '""') + '"' for v in values), "C1,,x, y ,,,,,"]
    (tmp_path / "export.csv").write_bytes("\n".join(lines).encode())
    got = sorted(map(tuple, load_customer_exports(spark, str(tmp_path / "export.csv"), str(tmp_path / "out")).collect()))
    assert got == [tuple(v or None for v in values), ("C1", None, "x", " y ", *[None] * 5)]
