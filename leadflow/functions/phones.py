"""Phone slots of a lead line as stored phone numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadflow.functions.text import digits

PHONE_SLOTS = 7
MIN_PHONE_DIGITS = 8
MAX_PHONE_DIGITS = 13


def phone_text(area: Column, number: Column) -> Column:
    """Digits of the area code followed by digits of the number; nulls read as empty."""
    return F.concat(digits(F.coalesce(area, F.lit(""))), digits(F.coalesce(number, F.lit(""))))


def phone_kind(text: Column) -> Column:
    """Mobile when the 9th digit from the right is 9, otherwise landline.

    A 10-digit landline whose area code ends in 9 is classed as mobile, as the
    stored data always has been.
    """
    return F.when(
        (F.length(text) >= 9) & (F.substring(text, -9, 1) == "9"), F.lit("mobile")
    ).otherwise(F.lit("landline"))


def phone_slots(df_cols: set[str]) -> Column:
    """Array of (slot, text) structs for the seven area/number slots.

    Missing columns (files without area codes) read as null.
    """

    def cell(name: str) -> Column:
        return F.col(name) if name in df_cols else F.lit(None).cast("string")

    return F.array(
        *[
            F.struct(F.lit(i).alias("slot"), phone_text(cell(f"area{i}"), cell(f"phone{i}")).alias("text"))
            for i in range(1, PHONE_SLOTS + 1)
        ]
    )


def keep_phone(text: Column) -> Column:
    """8 to 13 digits and a non-zero value."""
    n = F.length(text)
    return (n >= MIN_PHONE_DIGITS) & (n <= MAX_PHONE_DIGITS) & (text.cast("bigint") != 0)
