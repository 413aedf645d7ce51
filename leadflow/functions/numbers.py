"""Exact integer arithmetic for shares, allocations and percentage labels.

Ratios are rounded on the exact fraction with integral division (Spark's
``div``), so the result never depends on floating point or on the scale of a
decimal division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadflow.functions.text import col_of


def idiv(num: Column, den: Column) -> Column:
    """Integral division of longs (truncates; exact for any magnitude)."""
    return F.call_function("div", num, den)


def div_half_up(num: Column | str, den: Column | str) -> Column:
    """round(num / den) half-up for non-negative integers; null when den is 0."""
    n, d = col_of(num).cast("bigint"), col_of(den).cast("bigint")
    safe = F.when(d != 0, d)
    return idiv(n * 2 + safe, safe * 2)


def div_half_even(num: Column | str, den: Column | str) -> Column:
    """round(num / den) half-to-even for non-negative integers; null when den is 0."""
    n, d = col_of(num).cast("bigint"), col_of(den).cast("bigint")
    safe = F.when(d != 0, d)
    q = idiv(n, safe)
    r2 = (n - q * safe) * 2
    return F.when(r2 > safe, q + 1).when((r2 == safe) & (q % 2 == 1), q + 1).otherwise(q)


def allocate(share: Column | str, total: Column | str, amount: Column | str) -> Column:
    """Pro-rata allocation round(share / total * amount) half-up; 0 when total is 0.

    The product of two counts may exceed a bigint, so it is a decimal.
    """
    wide = "decimal(19,0)"
    n = (col_of(share).cast(wide) * col_of(amount).cast(wide)).cast("decimal(38,0)")
    d = F.when(col_of(total) != 0, col_of(total).cast(wide))
    # Whole quotient and remainder apart: doubling the product could exceed the decimal.
    rest = n % d
    whole = ((n - rest) / d).cast("decimal(38,0)")
    return F.coalesce((whole + F.when(rest * 2 >= d, 1).otherwise(0)).cast("bigint"), F.lit(0).cast("bigint"))


def percent_label(num: Column | str, den: Column | str, empty: str) -> Column:
    """``100*num/den`` rounded half-even to one decimal, e.g. ``33.3%``.

    ``empty`` is returned when the denominator is 0 (``0%`` on a Total row,
    ``-`` in the file report).
    """
    tenths = div_half_even(col_of(num).cast("bigint") * 1000, den)
    label = F.concat(idiv(tenths, F.lit(10)).cast("string"), F.lit("."), (tenths % 10).cast("string"), F.lit("%"))
    return F.when(col_of(den) != 0, label).otherwise(F.lit(empty))


def percent_2dp(num: Column | str, den: Column | str) -> Column:
    """``100*num/den`` rounded half-up to 2 decimals as decimal(18,2); 0 when den is 0."""
    hundredths = div_half_up(col_of(num).cast("bigint") * 10000, den)
    as_decimal = (hundredths.cast("decimal(20,0)") / F.lit(100).cast("decimal(20,0)")).cast("decimal(18,2)")
    return F.coalesce(as_decimal, F.lit(0).cast("decimal(18,2)"))


def coerce_count(c: Column | str) -> Column:
    """Counter column read defensively: non-numeric, missing or null becomes 0."""
    value = F.expr(f"try_cast(`{c}` as bigint)") if isinstance(c, str) else c.cast("bigint")
    return F.coalesce(value, F.lit(0).cast("bigint"))
