import os
import zipfile
from xml.sax.saxutils import escape

import pytest
from ledgerline.sources.workbook import read_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"


def _write_xlsx(path, rows):
    """Write a minimal workbook by hand: shared strings for text, numbers as values.
    The sheet content is made up for the test."""
    strings, cells_xml = [], []
    for r, values in enumerate(rows, start=1):
        cells = []
        for c, value in enumerate(values):
            if value is None:
                continue
            ref = f"{chr(ord('A') + c)}{r}"
            if isinstance(value, str):
                strings.append(value)
                cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{value}</v></c>')
        cells_xml.append(f'<row r="{r}">{"".join(cells)}</row>')
    sheet = f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(cells_xml)}</sheetData></worksheet>'
    shared = (f'<sst xmlns="{MAIN}">' + "".join(f"<si><t>{escape(s)}</t></si>" for s in strings) + "</sst>")
    with zipfile.ZipFile(path, "w") as book:
        book.writestr("xl/worksheets/sheet1.xml", sheet)
        book.writestr("xl/sharedStrings.xml", shared)


def test_each_workbook_is_one_partition(spark, scratch_dir):
    books = os.path.join(scratch_dir, "books")
    os.makedirs(os.path.join(books, "2024"))
    for i in range(5):
        _write_xlsx(os.path.join(books, "2024" if i % 2 else "", f"{i}.xlsx"), [[f"row {r} of {i}", r] for r in range(1, 40)])
    with open(os.path.join(books, "~$0.xlsx"), "w") as lock:
        lock.write("made-up lock file, not a workbook")
    got = read_workbooks(spark, books)
    assert got.rdd.getNumPartitions() == 5
    assert got.groupBy("source_file").count().where("count = 39").count() == 5
    assert got.where("field1 = concat('row ', row_no, ' of ', regexp_extract(source_file, '([0-9]).xlsx', 1))").count() == 195
    one = read_workbooks(spark, "file://" + os.path.join(books, "0.xlsx"))
    assert one.count() == 39 and one.where("received_at IS NULL").count() == 0


def test_a_folder_without_workbooks_has_no_rows_and_a_missing_one_fails(spark, scratch_dir):
    assert read_workbooks(spark, scratch_dir).count() == 0
    with pytest.raises(Exception, match="FileNotFoundError"):
        read_workbooks(spark, os.path.join(scratch_dir, "missing")).count()


def test_inline_strings_and_cells_without_reference(spark, scratch_dir):
    path = os.path.join(scratch_dir, "plain.xlsx")
    with zipfile.ZipFile(path, "w") as book:  # made up for the test
        book.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{MAIN}"><sheetData><row><c><v>1</v></c>'
                      '<c t="inlineStr"><is><t>two</t></is></c></row><row r="7"><c r="C7"><v>3</v></c><c><v>4</v></c>'
                      '<c r="AA7"><v>5</v></c></row></sheetData></worksheet>')
    rows = read_workbooks(spark, path, sheet=2).select("row_no", "field1", "field2", "field3", "field4").collect()
    assert [tuple(r) for r in rows] == [(1, "1", "two", None, None), (7, None, None, "3", "4")]
