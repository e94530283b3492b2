"""Catalog and schema helpers: list tables and views, describe a DataFrame as rows, and
read a panel file in JSON or Parquet with the typed panel projection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENRICHED_FILE_SCHEMA = ("particulars string, region string, row_type string, year int, amount_millions double, "
                        "prev_amount double, national_total double, yoy_pct double, share_of_national_pct double, "
                        "is_covid_year boolean, is_flagship boolean")


def list_objects(spark: SparkSession, database: str | None = None) -> DataFrame:
    """(name, kind) for every table and view of a database: kind is 'table' or 'view'
    (temporary views included)."""
    rows = [(t.name, "view" if t.tableType in ("VIEW", "TEMPORARY") or t.isTemporary else "table")
            for t in spark.catalog.listTables(database)]
    return spark.createDataFrame(rows, "name string, kind string")


def describe(df: DataFrame) -> DataFrame:
    """A DataFrame's schema as rows (column_name, type, nullable); metadata only."""
    rows = [(f.name, f.dataType.simpleString(), f.nullable) for f in df.schema.fields]
    return df.sparkSession.createDataFrame(rows, "column_name string, type string, nullable boolean")


def read_panel_file(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read an enriched panel file (a JSON array document or Parquet) and cast it to the
    panel's eleven typed columns."""
    if fmt == "json":
        df = spark.read.schema(ENRICHED_FILE_SCHEMA).option("multiLine", True).json(path)
    else:
        df = spark.read.parquet(path)
    typed = [c.split(" ") for c in ENRICHED_FILE_SCHEMA.split(", ")]
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in typed])
