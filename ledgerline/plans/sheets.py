"""Sheet ingest queries over a folder of input tables: each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import sheets
from ledgerline.sources.tables import read_table


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "sheet_rows"), read_table(spark, folder, "region_catalog")


def sheet_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The long yearly panel from the raw workbook rows."""
    return sheets.ingest(*_inputs(spark, folder))


def sheet_ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file quality report of the ingest."""
    return sheets.ingest_report(*_inputs(spark, folder))


def sheet_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of exactly repeated rows within each file."""
    return sheets.duplicate_groups(read_table(spark, folder, "sheet_rows"))


def sheet_orphan_provinces(spark: SparkSession, folder: str) -> DataFrame:
    """Kept province rows with no region row above them."""
    return sheets.orphan_provinces(sheets.kept_rows(*_inputs(spark, folder)))


def sheet_entity_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Entities, records, files and parents per row class of the ingested panel."""
    return sheets.entity_classes(sheets.ingest(*_inputs(spark, folder)))


def sheet_unparsed_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Year cells of kept rows that are not clean numbers."""
    return sheets.unparsed_cells(sheets.kept_rows(*_inputs(spark, folder)))
