"""Key normalisation for tax ids and installation numbers.

Two families exist because the lead loader and the answer reader disagree:

* lead keys (``normalize_tax_id``, ``normalize_unit``) cut the text at its first
  '.', which removes a spreadsheet's ``.0`` suffix but also turns a dotted tax id
  such as ``123.456.789-09`` into ``00000000123``;
* match keys (``match_key``) keep every digit and only pad.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadflow.functions.text import col_of, digits, head, zfill

TAX_ID_WIDTH = 11
UNIT_NO_WIDTH = 10


def lead_digits(c: Column | str) -> Column:
    """The digits a lead key is built from: those of the text before the first '.'."""
    return digits(head(col_of(c)))


def tax_id_from_digits(raw: Column | str, d: Column | str) -> Column:
    """Tax key from the raw cell and its ``lead_digits``."""
    d = col_of(d)
    return F.when(col_of(raw).isNotNull() & (F.length(d) <= TAX_ID_WIDTH), F.lpad(d, TAX_ID_WIDTH, "0"))


def unit_from_digits(d: Column | str) -> Column:
    """Installation key from ``lead_digits`` of the raw cell."""
    d = col_of(d)
    return F.when(F.length(d) > 0, zfill(d, UNIT_NO_WIDTH))


def normalize_tax_id(c: Column | str, strict: bool = False) -> Column:
    """Lead tax key: digits before the first '.', padded to 11.

    Null when the cell is null or holds more than 11 digits (company ids);
    text without digits becomes ``00000000000``. This keeps the stored data's
    behaviour, where a dotted ``123.456.789-09`` becomes ``00000000123``.
    ``strict=True`` instead removes only a trailing ``.0`` (a spreadsheet
    artefact), keeps every other digit and rejects text without digits.
    """
    if not strict:
        return tax_id_from_digits(c, lead_digits(c))
    raw = col_of(c)
    d = digits(F.regexp_replace(raw, r"\.0\s*$", ""))
    return F.when(raw.isNotNull() & (F.length(d) > 0) & (F.length(d) <= TAX_ID_WIDTH), F.lpad(d, TAX_ID_WIDTH, "0"))


def normalize_unit(c: Column | str) -> Column:
    """Lead installation key: digits before the first '.', padded to 10.

    Null when no digit remains; longer numbers are kept whole so that the
    validation step can reject them instead of silently truncating.
    """
    return unit_from_digits(lead_digits(c))


def match_key(c: Column | str, width: int) -> Column:
    """Answer and manifest key: every digit kept, padded to ``width``."""
    raw = col_of(c)
    return F.when(raw.isNotNull(), zfill(digits(raw), width))


def is_valid_lead(tax_key: Column | str, unit_key: Column | str) -> Column:
    """A lead line is valid when its tax key exists and its unit key has 10 digits."""
    t, u = col_of(tax_key), col_of(unit_key)
    return t.isNotNull() & u.isNotNull() & (F.length(u) == UNIT_NO_WIDTH)


def rejection_reason(tax_key: Column | str, unit_key: Column | str) -> Column:
    """Single reason for an invalid line, the tax id checked first."""
    t = col_of(tax_key)
    return (
        F.when(is_valid_lead(tax_key, unit_key), F.lit(None).cast("string"))
        .when(t.isNull(), F.lit("bad_tax_id"))
        .otherwise(F.lit("bad_unit_no"))
    )
