"""Display formatting of amounts, percents and region labels as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amounts are in millions: a million millions is a trillion, a thousand millions a billion.
TRILLION_IN_MILLIONS = 1e6
BILLION_IN_MILLIONS = 1e3


def fmt_magnitude(col: Column, decimals: int = 2) -> Column:
    """'1.23T', '4.56B' or '7.89M' by the absolute size of an amount in millions."""
    a = F.abs(col)
    return (F.when(col.isNull(), F.lit(None))
            .when(a >= TRILLION_IN_MILLIONS, F.concat(F.format_number(col / TRILLION_IN_MILLIONS, decimals), F.lit("T")))
            .when(a >= BILLION_IN_MILLIONS, F.concat(F.format_number(col / BILLION_IN_MILLIONS, decimals), F.lit("B")))
            .otherwise(F.concat(F.format_number(col, decimals), F.lit("M"))))


def fmt_pct(col: Column, decimals: int = 1) -> Column:
    """Signed percent text: '+12.3%', '+0.0%', '-4.0%'; NULL stays NULL."""
    sign = F.when(col >= 0, F.lit("+")).otherwise(F.lit(""))
    return F.when(col.isNotNull(), F.concat(sign, F.format_string(f"%.{decimals}f", col), F.lit("%")))


def short_region(col: Column) -> Column:
    """The name in parentheses of a 'Region <numeral> (<name>)' label; other labels unchanged."""
    return F.regexp_replace(col, r"^Region\s+\S+\s+\((.+)\)$", "$1")
