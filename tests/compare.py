"""Result comparison of a Spark query with an SQL statement run by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["collection_records", "collection_updates", "sheet_rows", "customer_rows", "questions",
          "region_catalog", "faq_entries"]


def _title_case(text: str) -> str:
    return " ".join(word.capitalize() for word in text.split(" "))


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.create_function("title_case", _title_case, ["VARCHAR"], "VARCHAR")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    from decimal import Decimal
    if isinstance(v, Decimal):
        return float(v)
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, (int, float)) else (2, f"{float(v):.3f}")
                 for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        if math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol):
            return True
        # The engines round exact decimal halves differently (decimal half-up versus
        # binary); accept one unit of the shorter value's last decimal place.
        places = min(_decimals(a), _decimals(b))
        return places <= 6 and abs(float(a) - float(b)) <= 1.01 * 10.0 ** -places
    return a == b


def _decimals(x) -> int:
    text = repr(float(x))
    return 99 if "e" in text else len(text.split(".")[1])


def assert_same_rows(spark_df, con, sql: str, tol: float = 1e-6, ordered: bool = False) -> None:
    """Spark result and DuckDB result hold the same rows (as multisets unless ordered)."""
    got = [tuple(_norm(v) for v in row) for row in spark_df.collect()]
    want = [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    bad = [(g, w) for g, w in zip(got, want) if len(g) != len(w) or not all(_close(a, b, tol) for a, b in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ, e.g. spark {bad[0][0]} vs sql {bad[0][1]}"
