"""Number parsing and guarded arithmetic expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One plain decimal number: optional sign, digits with optional fraction, optional exponent.
DECIMAL_NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_LEADING_NUMBER = r"^[\s\u00A0]*(" + DECIMAL_NUMBER + ")"
_WHOLE_NUMBER = "^" + DECIMAL_NUMBER + "$"


def lenient_number(col: Column) -> Column:
    """Parse a sheet cell: drop commas, skip leading blanks, take the longest leading
    decimal number (sign, fraction, exponent); NULL when the cell has none.

    '63.9r' gives 63.9, ' 1,234.5 ' gives 1234.5, 'n.a.', '-' and '' give NULL.
    """
    digits = F.regexp_extract(F.regexp_replace(col, ",", ""), _LEADING_NUMBER, 1)
    return F.when(digits != "", digits).try_cast("double")


def is_clean_number(text: Column) -> Column:
    """True when ``text`` (already stripped) is exactly one plain decimal number."""
    return text.rlike(_WHOLE_NUMBER)


def safe_div(num: Column, den: Column) -> Column:
    """num / den, NULL when either side is NULL or den is 0 (no ANSI division error)."""
    return F.when(den.isNotNull() & (den != 0) & num.isNotNull(), num / den)


def pct_change(new: Column, old: Column, scale: int) -> Column:
    """round((new - old) / old * 100, scale); NULL when an operand is NULL or old is 0."""
    return F.round(safe_div(new - old, old) * F.lit(100.0), scale)


def compound_growth_pct(last: Column, first: Column, periods: Column, scale: int) -> Column:
    """round(((last / first) ^ (1 / periods) - 1) * 100, scale), exponent as a double.

    A negative ratio yields NaN, as the power function does; NULL operands give NULL.
    """
    ratio = safe_div(last, first)
    return F.round((F.pow(ratio, F.lit(1.0) / periods.cast("double")) - F.lit(1.0)) * F.lit(100.0), scale)
