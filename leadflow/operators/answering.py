"""What a full run over new lead files answers: staged, queued, claimed, looked up and applied."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.answers import clean_partner_no, interpret
from leadflow.operators import load, queue
from leadflow.operators.results import portal_answers
from leadflow.operators.staging import lines_to_stage


def answered_leads(
    lines: DataFrame, imports: DataFrame, customers: DataFrame, units: DataFrame, tasks: DataFrame, portal: DataFrame, now: Column, ttl: timedelta = queue.DEFAULT_TTL
) -> DataFrame:
    """Every valid pair of the lead files not yet staged, with the answer it gets.

    A pair is looked up if the load queues a task for it, or if one of its open tasks is
    pending or an expired claim. ``queued`` tells which of them had to be added.
    """
    valid = load.valid_lines(lines_to_stage(lines, imports))
    pairs = valid.groupBy(F.col("tax_key").alias("tax_id"), F.col("unit_key").alias("unit_no")).agg(F.min("file").alias("file"))
    queued = load.enqueue(pairs.select("tax_id", "unit_no"), customers, units, tasks).select("tax_id", "unit_no", F.lit(True).alias("queued"))
    expired = tasks.join(queue.expired_claims(tasks, now, ttl).select(F.col("task_id").alias("id")), "id", "left_semi")
    waiting = load.open_pairs(customers, units, queue.pending_tasks(tasks).unionByName(expired)).distinct().withColumn("waiting", F.lit(True))
    outcome = interpret("answer.flag", "answer.error")
    shown = portal_answers(portal).select(
        "tax_id", "unit_no", F.struct(outcome["response_id"].alias("response_id"), outcome["status"].alias("status"), clean_partner_no("answer.partner_no").alias("partner_no")).alias("shown")
    )
    key = ["tax_id", "unit_no"]
    found = pairs.join(queued, key, "left").join(waiting, key, "left").join(shown, key, "left")
    answer = F.when(F.coalesce("queued", "waiting"), F.col("shown"))
    return found.select(
        F.col("tax_id").alias("tax_key"), F.col("unit_no").alias("unit_key"), "file", F.coalesce("queued", F.lit(False)).alias("queued"),
        *(answer[c].alias(c) for c in ("response_id", "status", "partner_no")),
    )
