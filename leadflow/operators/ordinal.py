"""Distributed, gap-free row numbering.

``row_number()`` over a window without ``partitionBy`` moves every row to one
task. ``with_ordinal`` instead range-sorts the frame across all partitions,
numbers rows inside each partition, and adds the running total of the earlier
partitions' sizes. The sorted rows are stored once: sizes and rows must come from
the same partitions, and a second evaluation of the sort may cut them elsewhere.
The only thing gathered in one place is one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.session import stored

_POS_BITS = 33  # monotonically_increasing_id = partition index << 33 | position


def with_ordinal(df: DataFrame, order_by: list[Column | str], name: str = "ordinal", start: int = 1) -> DataFrame:
    """Add ``name`` = 1-based (or ``start``-based) position of each row in ``order_by`` order.

    ``order_by`` must be a total order (unique keys); ties would be numbered in
    an arbitrary order.
    """
    tagged = stored(df.orderBy(*order_by).withColumn("_mid", F.monotonically_increasing_id()), "ordinal")
    tagged = tagged.withColumn("_part", F.shiftright(F.col("_mid"), _POS_BITS)).withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1)))
    sizes = tagged.groupBy("_part").agg((F.max("_pos") + 1).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_pos") + F.lit(start))
        .drop("_mid", "_part", "_pos", "_offset")
    )


def numbered_after(df: DataFrame, order_by: list[str], last: int, name: str = "id") -> DataFrame:
    """``df`` with fresh ids that follow ``last``, in ``order_by`` order."""
    return with_ordinal(df, [F.col(c) for c in order_by], name, start=last + 1)
