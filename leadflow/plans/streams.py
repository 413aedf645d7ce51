"""Streaming forms of staging, answer application and the daily report.

Each function runs its stream over everything available in the table folder
(``trigger(availableNow=True)``), with checkpoint and outputs in a new folder
under the cluster's shared checkpoint folder, then returns the accumulated
output as a DataFrame.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from leadflow.plans.common import AS_OF
from leadflow.session import ts, work_dir
from leadflow.sources.tables import Tables
from leadflow.streaming import daily, leads, results
from leadflow.streaming.common import stream_table


def stream_stage_leads(spark: SparkSession, root: str, now: datetime = AS_OF, out: str | None = None) -> DataFrame:
    out = out or work_dir(spark, "stream-stage-leads")
    leads.stage_stream(spark, stream_table(spark, root, "lead_rows"), Tables(spark, root).imports, out, ts(now))
    return leads.staged_output(spark, out)


def stream_apply_results(spark: SparkSession, root: str, now: datetime = AS_OF, out: str | None = None) -> DataFrame:
    out = out or work_dir(spark, "stream-apply-results")
    t = Tables(spark, root)
    results.apply_stream(spark, stream_table(spark, root, "answers"), t.manifests, t.tasks, out, now)
    return results.appended_output(spark, out)


def stream_daily_agg(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or work_dir(spark, "stream-daily-agg")
    daily.daily_stream(spark, stream_table(spark, root, "tasks"), Tables(spark, root).responses, out)
    return daily.current_daily(spark, out).select("day", "status", "message", "response_status", "n")
