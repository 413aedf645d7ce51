"""Single-row results: combining aggregates without joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def single_row(*frames: DataFrame) -> DataFrame:
    """One row holding the columns of several single-row aggregates.

    The frames are stacked (each fills only its own columns) and collapsed with
    one aggregate, so no join of any kind is planned.
    """
    cols = [c for f in frames for c in f.columns]
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in cols])


def highest(df: DataFrame, column: str) -> int:
    """The largest id in ``column``, 0 when there is none."""
    return df.agg(F.max(column)).first()[0] or 0
