"""Readers for the input tables, with their declared schemas.

Each table is one Parquet dataset named ``<folder>/<table>.parquet``. Schemas are declared,
not inferred, so a job fails early on a changed feed and never scans files to guess types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _L, _I, _D, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "collection_records": _schema(
        ("record_id", _L), ("particulars", _S), ("region", _S), ("row_type", _S),
        ("year", _I), ("amount_millions", _D), ("loaded_at", _TS)),
    "collection_updates": _schema(
        ("update_id", _L), ("batch_id", _L), ("particulars", _S), ("region", _S),
        ("row_type", _S), ("year", _I), ("amount_millions", _D), ("received_at", _TS)),
    "sheet_rows": _schema(
        ("sheet_row_id", _L), ("source_file", _S), ("row_no", _L), ("received_at", _TS),
        *[(f"field{i}", _S) for i in range(1, 22)]),
    "customer_rows": _schema(
        ("customer_id", _S), ("full_name", _S), ("email", _S), ("region", _S), ("segment", _S),
        ("revenue", _S), ("order_count", _S), ("signup_date", _S), ("status", _S)),
    "questions": _schema(
        ("question_id", _L), ("session_id", _L), ("asked_at", _TS), ("text", _S)),
    "region_catalog": _schema(
        ("region_id", _L), ("region_name", _S), ("keyword", _S), ("short_label", _S),
        ("lat", _D), ("lon", _D)),
    "faq_entries": _schema(("faq_id", _L), ("phrase", _S), ("answer", _S)),
}

CUSTOMER_COLUMNS = [f.name for f in SCHEMAS["customer_rows"].fields]
SHEET_FIELDS = [f"field{i}" for i in range(1, 22)]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table of ``folder`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def read_stream_table(spark: SparkSession, landing: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read arriving Parquet files of one table as a stream, with its declared schema.

    ``landing`` is a folder or glob of arrival folders; ``max_files`` bounds the files
    taken per micro-batch (the source takes files in arrival order)."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def read_csv_exports(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read CSV exports of a text table as they were typed: no value is trimmed or converted.

    Files are UTF-8 with a header line; quotes inside a value are doubled, and it may hold line
    breaks, so a file isn't split between tasks. Empty values are NULL."""
    raw = (spark.read.schema(SCHEMAS[name]).option("header", True).option("multiLine", True).option("escape", '"')
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return raw.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in raw.columns])
