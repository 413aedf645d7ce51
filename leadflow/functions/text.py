"""String helpers shared by every cleansing rule.

All helpers return Spark ``Column`` expressions, so they run inside whole-stage
codegen on the executors; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as outer white space: every code point Python's
# ``str.isspace`` accepts (ASCII white space, the separators 0x1C-0x1F, next-line,
# no-break space and the Unicode space separators), generated by that rule.
WHITESPACE_CHARS = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space, tabs and no-break spaces included.

    ``btrim`` with an explicit character set runs natively and is about three
    times faster than an anchored regular expression.
    """
    return F.btrim(col_of(c), F.lit(WHITESPACE_CHARS))


def digits(c: Column | str) -> Column:
    """Keep only the ASCII digits 0-9."""
    return F.regexp_replace(col_of(c), "[^0-9]", "")


def head(c: Column | str) -> Column:
    """Text before the first '.' (the whole text when there is none)."""
    return F.substring_index(col_of(c), ".", 1)


def zfill(c: Column | str, width: int) -> Column:
    """Left-pad with zeros up to ``width``; longer text is kept whole.

    ``lpad`` alone would truncate longer input, so it is guarded.
    """
    c = col_of(c)
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def blank_to_null(c: Column | str) -> Column:
    c = col_of(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def clean_text(c: Column | str, max_len: int) -> Column:
    """Strip, keep the first ``max_len`` characters, and turn blank into null."""
    return blank_to_null(F.substring(strip(c), 1, max_len))


def normalize_state(c: Column | str) -> Column:
    """Two-letter state: the first two ASCII letters, upper-cased; null if fewer."""
    letters = F.regexp_replace(col_of(c), "[^A-Za-z]", "")
    return F.when(F.length(letters) >= 2, F.upper(F.substring(letters, 1, 2)))
