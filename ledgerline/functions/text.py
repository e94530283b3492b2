"""Text column expressions used by the cleaning jobs (all JVM-side built-ins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware whitespace: Java's plain \s misses the no-break space.
_WS = r"(?U)\s"
#: The same characters. Trimming them is much faster than matching a pattern in every value.
WHITESPACE = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def squish(col: Column) -> Column:
    """Collapse every run of whitespace (no-break space included) to one space and trim."""
    return F.regexp_replace(F.regexp_replace(col, _WS + "+", " "), r"^ | $", "")



def is_missing(col: Column) -> Column:
    """True when the value is null or empty after trimming spaces."""
    return col.isNull() | (F.trim(col) == "")


def strip_ws(col: Column) -> Column:
    """Trim leading and trailing whitespace of any kind (no-break space included)."""
    return F.btrim(col, F.lit(WHITESPACE))


def title_case(col: Column) -> Column:
    """Lower-case, split on single spaces, upper-case each piece's first character, rejoin.

    Doubled spaces survive as empty pieces, and letters after a hyphen stay lower case
    ('iv-a' -> 'Iv-a').
    """
    pieces = F.split(F.lower(col), " ")
    cased = F.transform(pieces, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 1 << 30)))
    return F.array_join(cased, " ")


def first_match_in(text: Column, entries: Column, key_field: str, out_field: str) -> Column:
    """Field ``out_field`` of the first element of the ordered array ``entries`` whose
    ``key_field`` is a non-null substring of ``text``; NULL when none is."""
    hits = F.filter(entries, lambda e: e[key_field].isNotNull() & F.instr(text, e[key_field]).__gt__(0))
    return F.get(hits, 0)[out_field]
