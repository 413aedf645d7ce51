"""The cycles in which the lookup robot works through the waiting tasks.

Every cycle claims the oldest waiting tasks. Answered tasks go to the back of the
queue, behind all that still wait, so a task's place in the queue tells its cycle.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.operators.ordinal import with_ordinal
from leadflow.operators.queue import DEFAULT_TTL, with_pair
from leadflow.operators.results import classify_screen_cells
from leadflow.session import stored, ts


def portal_answers(captures: DataFrame) -> DataFrame:
    """One classified answer per exact (tax_id, unit_no): that of its latest captured batch."""
    cls = classify_screen_cells(captures).where(F.col("tax_id").isNotNull() & F.col("unit_no").isNotNull())
    latest = cls.groupBy("tax_id", "unit_no").agg(F.max(F.struct("batch", "partner_no", "flag", "error")).alias("_a"))
    return latest.select("tax_id", "unit_no", *[F.col(f"_a.{c}").alias(c) for c in ("partner_no", "flag", "error")])


def verification_cycles(
    tasks: DataFrame, customers: DataFrame, units: DataFrame, captures: DataFrame, now: datetime, size: int, interval: timedelta
) -> DataFrame:
    """One row per cycle, until the captured answers are used up.

    Claims older than two hours wait again from ``now`` on. Each pair's answer is
    used once, by its first task. ``confirmed`` counts answers with a partner number.
    """
    stale = (F.col("status") == "processing") & (F.col("updated_at") < ts(now - DEFAULT_TTL))
    waiting = tasks.where((F.col("status") == "pending") | stale).withColumn(
        "updated_at", F.when(stale, ts(now)).otherwise(F.col("updated_at"))
    )
    queue = with_pair(waiting.select("id", "customer_id", "unit_id", "updated_at"), customers, units, "inner")
    placed = with_ordinal(queue, [F.col("updated_at"), F.col("id")], "place", start=0)
    placed = placed.withColumn("cycle", F.expr(f"place div {size}"))
    answered = placed.groupBy("tax_id", "unit_no").agg(F.min("cycle").alias("cycle")).join(portal_answers(captures), ["tax_id", "unit_no"])
    answered = answered.groupBy("cycle").agg(
        F.count(F.lit(1)).alias("answered"), F.count_if(F.col("flag") == "S").alias("confirmed")
    )
    claimed = placed.groupBy("cycle").agg(F.count(F.lit(1)).alias("claimed"))
    cycles = stored(claimed.join(answered, "cycle", "left"), "cycles")
    last = cycles.where("answered > 0").agg(F.max("cycle")).first()[0]
    return cycles.where(F.col("cycle") <= F.lit(-1 if last is None else last)).select(
        "cycle",
        (ts(now) + F.col("cycle") * F.expr(f"INTERVAL {int(interval.total_seconds())} SECONDS")).alias("started_at"),
        "claimed",
        F.coalesce("answered", F.lit(0)).alias("answered"),
        F.coalesce("confirmed", F.lit(0)).alias("confirmed"),
    )
