"""Streams that run the pipeline jobs against a table store, one micro-batch at a time.

The staging and apply jobs are idempotent: a replayed micro-batch finds its
files already in the ledger, or its tasks no longer ``processing``, and changes
nothing, so ``foreachBatch``'s at-least-once delivery is safe. ``now`` is a time or a function of the
micro-batch id, never the wall clock.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from leadflow.plans import jobs
from leadflow.schemas import ANSWERS
from leadflow.sources.files import with_line_index
from leadflow.sources.store import Store
from leadflow.streaming.common import run_available

Clock = datetime | Callable[[int], datetime]


def _at(now: Clock, batch_id: int) -> datetime:
    return now(batch_id) if callable(now) else now


def stage_into_store(spark: SparkSession, lines: DataFrame, store: Store, now: Clock, checkpoint: str) -> None:
    """Stage arriving lead lines (``lead_rows`` layout or a CSV lead stream) into the store."""

    def process(batch: DataFrame, batch_id: int) -> None:
        if "row_idx" not in batch.columns:
            batch = with_line_index(batch, "file", "_path", "_block").drop("_path", "_block")
        jobs.stage(spark, store, batch, _at(now, batch_id))

    run_available(lines.writeStream.foreachBatch(process), checkpoint)


def apply_into_store(spark: SparkSession, answers: DataFrame, store: Store, now: Clock, checkpoint: str) -> None:
    """Apply arriving answer lines (``answers`` layout) to the store's claimed tasks.

    Claims expire once all lines that have arrived are applied, at the ``now`` of the last
    micro-batch, so that none expires which a waiting line answers.
    """
    last = [0]

    def process(batch: DataFrame, batch_id: int) -> None:
        jobs.apply_results(spark, store, batch, _at(now, batch_id), ttl=None)
        last[0] = batch_id

    run_available(answers.writeStream.foreachBatch(process), checkpoint)
    jobs.apply_results(spark, store, spark.createDataFrame([], ANSWERS), _at(now, last[0]))
