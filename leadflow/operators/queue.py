"""Verification queue: selecting, claiming and expiring tasks.

Top-N selections compile to ``TakeOrderedAndProject`` (each partition keeps
its own N best rows, then one merge of at most N rows per partition), so the
claim size, not the queue size, bounds the single-task work; a claim joins only
its top-k rows to customers and installations, never the whole queue.
Per-pair "newest row" uses a max-of-struct aggregation, which is partially
aggregated before the shuffle instead of sorting whole groups in a window.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CLAIM_SIZE = 2000
DEFAULT_TTL = timedelta(hours=2)
MOST_BROADCAST_TASKS = 100_000  # about 10 MB of task rows


def pending_tasks(tasks: DataFrame) -> DataFrame:
    return tasks.where(F.col("status") == "pending")


def with_pair(tasks: DataFrame, customers: DataFrame, units: DataFrame, unit_join: str) -> DataFrame:
    """Attach ``tax_id`` (inner on customers) and ``unit_no`` (``unit_join`` on units)."""
    cust = customers.select(F.col("id").alias("customer_id"), "tax_id")
    unit = units.select(F.col("id").alias("unit_id"), "unit_no")
    return tasks.join(cust, "customer_id").join(unit, "unit_id", unit_join)


def candidates(tasks: DataFrame, customers: DataFrame, units: DataFrame) -> DataFrame:
    """Pending tasks with a stored customer and a stored installation."""
    return with_pair(pending_tasks(tasks), customers, units, "inner")


def oldest_candidates(tasks: DataFrame, customers: DataFrame, units: DataFrame, n: int) -> DataFrame:
    """The ``n`` oldest candidates by (updated_at, id), without joining the whole queue.

    The k oldest pending tasks that have a unit are taken first (a top-k over
    the task scan, k starting at n), and only those k rows are joined to units
    and customers. The update time of the k-th is looked up in its column alone; as a filter
    it then skips all newer files of a queue stored in that order. While k is small they are broadcast, so that neither table is
    shuffled; a larger k is left to Spark. If fewer than n survive the joins
    and the queue holds more tasks, k grows fourfold and the step repeats.
    The result is exact: any candidate outside the first k is newer than all
    of them. Returns the candidate rows with ``tax_id`` and ``unit_no``.
    """
    pending = pending_tasks(tasks).where(F.col("unit_id").isNotNull())
    cust = customers.select(F.col("id").alias("customer_id"), "tax_id")
    unit = units.select(F.col("id").alias("unit_id"), "unit_no")
    k = max(n, 1)
    while True:
        oldest = pending.select("updated_at").orderBy("updated_at").limit(k)
        latest, taken = oldest.agg(F.max("updated_at"), F.count(F.lit(1))).first()
        head = pending.where(F.col("updated_at") <= F.lit(latest).cast("timestamp_ntz")).orderBy("updated_at", "id").limit(k)
        small = F.broadcast if k <= MOST_BROADCAST_TASKS else lambda rows: rows
        joined = cust.join(small(unit.join(small(head), "unit_id")), "customer_id")
        if taken < k or joined.count() >= n:
            return joined.orderBy("updated_at", "id").limit(n)
        k *= 4


def _ranked(df: DataFrame, n: int, order: list) -> DataFrame:
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank_no", F.row_number().over(Window.orderBy(*order)).cast("int"))


def next_batch(tasks: DataFrame, customers: DataFrame, units: DataFrame, n: int = 500) -> DataFrame:
    """Oldest ``n`` candidates by (updated_at, id); nothing is modified."""
    c = oldest_candidates(tasks, customers, units, n).select(
        F.col("id").alias("task_id"), "tax_id", "unit_no", "updated_at"
    )
    return _ranked(c, n, [F.col("updated_at"), F.col("task_id")])


def latest_pending(tasks: DataFrame, customers: DataFrame, units: DataFrame) -> DataFrame:
    """Newest pending task per (tax_id, unit_no or '') by (updated_at, id).

    Pending rows are filtered first, so a newer finished row never hides one.
    Tasks without a stored installation keep a null ``unit_no``.
    """
    p = with_pair(pending_tasks(tasks), customers, units, "left")
    newest = p.groupBy("tax_id", F.coalesce(F.col("unit_no"), F.lit("")).alias("_unit_key")).agg(
        F.max(F.struct("updated_at", "id", "unit_no")).alias("_m")
    )
    return newest.select(
        F.col("_m.id").alias("task_id"), "tax_id", F.col("_m.unit_no").alias("unit_no"), F.col("_m.updated_at").alias("updated_at")
    )


def next_batch_distinct(tasks: DataFrame, customers: DataFrame, units: DataFrame, n: int | None = DEFAULT_CLAIM_SIZE) -> DataFrame:
    """Oldest ``n`` rows of the de-duplicated pending view; null or n <= 0 means 2000."""
    size = DEFAULT_CLAIM_SIZE if n is None or n <= 0 else n
    return _ranked(latest_pending(tasks, customers, units), size, [F.col("updated_at"), F.col("task_id")])


def select_claim(tasks: DataFrame, customers: DataFrame, units: DataFrame, n: int, now) -> DataFrame:
    """The batch a claim takes: task id, keys, status before and claim time."""
    c = oldest_candidates(tasks, customers, units, n).select(
        F.col("id").alias("task_id"), "tax_id", "unit_no", "updated_at", "status"
    )
    top = c.orderBy("updated_at", "task_id").limit(n)
    return top.select(
        "task_id",
        "tax_id",
        "unit_no",
        F.col("status").alias("status_before"),
        now.cast("timestamp_ntz").alias("claimed_at"),
    )


def apply_claim(tasks: DataFrame, claimed: DataFrame, now) -> DataFrame:
    """Tasks after a claim: claimed rows still pending become processing at ``now``."""
    ids = claimed.select(F.col("task_id").alias("id"), F.lit(True).alias("_claimed"))
    hit = F.coalesce(F.col("_claimed"), F.lit(False)) & (F.col("status") == "pending")
    joined = tasks.join(ids, "id", "left")
    return joined.select(
        *[
            F.when(hit, F.lit("processing")).otherwise(F.col("status")).alias("status")
            if c == "status"
            else F.when(hit, now.cast("timestamp_ntz")).otherwise(F.col("updated_at")).alias("updated_at")
            if c == "updated_at"
            else F.col(c)
            for c in tasks.columns
        ]
    )


def status_counts(tasks: DataFrame) -> DataFrame:
    return tasks.groupBy("status").agg(F.count(F.lit(1)).alias("n"))


def expired_claims(tasks: DataFrame, now, ttl: timedelta = DEFAULT_TTL) -> DataFrame:
    """Processing tasks claimed strictly before ``now - ttl``, returned to pending at ``now``."""
    limit = now.cast("timestamp_ntz") - F.expr(f"INTERVAL {int(ttl.total_seconds())} SECONDS")
    return tasks.where((F.col("status") == "processing") & (F.col("updated_at") < limit)).select(
        F.col("id").alias("task_id"),
        F.col("updated_at").alias("old_updated_at"),
        F.lit("pending").alias("status"),
        now.cast("timestamp_ntz").alias("updated_at"),
    )
