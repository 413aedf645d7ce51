"""The task table after a batch was claimed, looked up and applied."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.answers import clean_partner_no, interpret
from leadflow.operators.queue import DEFAULT_TTL, apply_claim
from leadflow.operators.results import portal_answers


def answered_claims(claimed: DataFrame, portal: DataFrame) -> DataFrame:
    """Outcome of each claimed task whose pair the portal shows; of tasks with equal pairs the last one claimed."""
    last = claimed.groupBy("tax_id", "unit_no").agg(F.max(F.struct("updated_at", "id", "customer_id", "unit_id")).alias("task"))
    outcome = interpret("answer.flag", "answer.error")
    return last.join(portal_answers(portal), ["tax_id", "unit_no"]).select(
        "task.id", "task.customer_id", "task.unit_id", outcome["response_id"].alias("response_id"), outcome["status"].alias("status"),
        clean_partner_no("answer.partner_no").alias("partner_no"),
    )


def after_claim_and_answers(
    tasks: DataFrame, claimed: DataFrame, portal: DataFrame, claimed_at: Column, answered_at: Column, ttl: timedelta = DEFAULT_TTL
) -> DataFrame:
    """Every task after its transitions, and with ``appended`` a result row for each answered one.

    ``claimed`` has the rows of ``tasks`` to claim with ``tax_id`` and ``unit_no``. Answered tasks
    return to the queue, and so do claims older than ``ttl``. Finished rows never change.
    """
    answers = answered_claims(claimed, portal)
    state = apply_claim(tasks, claimed.select(F.col("id").alias("task_id")), claimed_at)
    state = state.join(answers.select("id", F.lit(True).alias("answered")), "id", "left")
    stale = (F.col("status") == "processing") & (F.col("updated_at") < answered_at - F.expr(f"INTERVAL {int(ttl.total_seconds())} SECONDS"))
    back = F.coalesce("answered", F.lit(False)) | stale
    changed = {"status": F.lit("pending"), "updated_at": answered_at}
    columns = ["customer_id", "unit_id", "response_id", "status", "partner_no", "created_at", "updated_at", "extracted_at"]
    after = [F.when(back, changed[c]).otherwise(F.col(c)).alias(c) if c in changed else F.col(c) for c in columns]
    times = [answered_at.alias(c) for c in ("created_at", "updated_at", "extracted_at")]
    new = answers.select(F.col("id").alias("task_id"), F.lit(True).alias("appended"), "customer_id", "unit_id", "response_id", "status", "partner_no", *times)
    return state.select(F.col("id").alias("task_id"), F.lit(False).alias("appended"), *after).unionByName(new)
