"""Workbook (.xlsx) data source: every row of a sheet as text cells, one row per sheet row.

    spark.dataSource.register(WorkbookSource)
    spark.read.format("workbook").option("sheet", 1).load(path)

``path`` is a folder, searched with its subfolders, or one file, on any file system that
pyarrow can open. Each file is one partition, and its rows are decoded as they are read. The
output has the layout of ``sheet_rows`` (source_file, row_no, received_at, field1..field21),
so the sheet ingest reads either; received_at is the file's modification time.
"""

from __future__ import annotations

import os
import re
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from xml.etree import ElementTree

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

N_FIELDS = 21
_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_COLUMN = re.compile(r"^([A-Z]+)")
WORKBOOK_ROWS_SCHEMA = ("source_file string, row_no long, received_at timestamp, "
                        + ", ".join(f"field{i} string" for i in range(1, N_FIELDS + 1)))


def _column_index(ref: str) -> int:
    letters = _COLUMN.match(ref).group(1)
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - ord("A") + 1)
    return index


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_NS}t"))


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    with book.open("xl/sharedStrings.xml") as part:
        return [_text(item) for _, item in ElementTree.iterparse(part) if item.tag == f"{_NS}si"]


def sheet_rows_of(file, sheet: int = 1) -> Iterator[tuple[int, list[str | None]]]:
    """(row number, first 21 cells as text) for every row stored in one sheet of an open file.

    Rows and cells without a reference follow the one before."""
    with zipfile.ZipFile(file) as book:
        shared = _shared_strings(book)
        with book.open(f"xl/worksheets/sheet{sheet}.xml") as part:
            row_no = 0
            for _, row in ElementTree.iterparse(part):
                if row.tag != f"{_NS}row":
                    continue
                row_no = int(row.get("r", row_no + 1))
                yield row_no, _cells(row, shared)
                row.clear()  # a read row's cells are not needed again


def _cells(row, shared: list[str]) -> list[str | None]:
    cells: list[str | None] = [None] * N_FIELDS
    column = 0
    for cell in row.iter(f"{_NS}c"):
        column = _column_index(cell.get("r")) if cell.get("r") else column + 1
        if column > N_FIELDS:
            continue
        value = cell.findtext(f"{_NS}v")
        if cell.get("t") == "inlineStr":
            value = _text(cell)
        elif cell.get("t") == "s" and value is not None:
            value = shared[int(value)]
        cells[column - 1] = value
    return cells


@dataclass
class WorkbookFile(InputPartition):
    """One workbook, read by one task."""

    path: str
    modified: datetime | None


class WorkbookReader(DataSourceReader):
    """Lists the workbooks once when a query is planned, and reads each in a task of its own."""

    def __init__(self, path: str, sheet: int):
        self.path, self.sheet = path, sheet

    def _open(self) -> tuple[fs.FileSystem, str]:
        if "://" in self.path or self.path.startswith("file:"):
            return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", self.path))
        return fs.LocalFileSystem(), os.path.abspath(self.path)

    def partitions(self) -> list[WorkbookFile]:
        system, root = self._open()
        found = system.get_file_info(root)
        if found.type == fs.FileType.NotFound:
            raise FileNotFoundError(self.path)
        files = [found] if found.is_file else system.get_file_info(fs.FileSelector(root, recursive=True))
        # Names with a leading ~$ are lock files of workbooks that someone has open.
        return [WorkbookFile(f.path, f.mtime) for f in sorted(files, key=lambda f: f.path)
                if f.is_file and f.extension.lower() == "xlsx" and not f.base_name.startswith("~$")]

    def read(self, partition: WorkbookFile | None) -> Iterator[tuple]:
        if partition is None:  # Spark asks for one empty partition where there are no files
            return
        system, _ = self._open()
        with system.open_input_file(partition.path) as file:
            for row_no, cells in sheet_rows_of(file, self.sheet):
                yield (partition.path, row_no, partition.modified, *cells)


class WorkbookSource(DataSource):
    """Spark data source ``workbook``. Option ``sheet`` is the sheet's number, from 1."""

    @classmethod
    def name(cls) -> str:
        return "workbook"

    def schema(self) -> str:
        return WORKBOOK_ROWS_SCHEMA

    def reader(self, schema) -> WorkbookReader:
        return WorkbookReader(self.options["path"], int(self.options.get("sheet", 1)))


def read_workbooks(spark: SparkSession, path: str, sheet: int = 1) -> DataFrame:
    """Rows of one sheet of every ``.xlsx`` file under ``path``."""
    spark.dataSource.register(WorkbookSource)
    return spark.read.format(WorkbookSource.name()).option("sheet", sheet).load(path)
