"""Queue and answer reports over a folder of stored tables (read-only forms)."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from leadflow.operators import cycles, history, queue, results, transitions
from leadflow.plans.common import AS_OF, CLAIM_SIZE, CYCLE_CLAIM_SIZE
from leadflow.session import stored, ts
from leadflow.sources.tables import Tables


def latest_pending(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return queue.latest_pending(t.tasks, t.customers, t.units)


def next_batch(spark: SparkSession, root: str, n: int = CYCLE_CLAIM_SIZE) -> DataFrame:
    t = Tables(spark, root)
    return queue.next_batch(t.tasks, t.customers, t.units, n)


def next_batch_distinct(spark: SparkSession, root: str, n: int | None = CLAIM_SIZE) -> DataFrame:
    t = Tables(spark, root)
    return queue.next_batch_distinct(t.tasks, t.customers, t.units, n)


def queue_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return queue.status_counts(Tables(spark, root).tasks)


def expire_claims(spark: SparkSession, root: str, now: datetime = AS_OF) -> DataFrame:
    return queue.expired_claims(Tables(spark, root).tasks, ts(now))


def claim_batch(spark: SparkSession, root: str, n: int = CLAIM_SIZE, now: datetime = AS_OF) -> DataFrame:
    """The batch a claim of ``n`` tasks would take now (dry run: nothing is written)."""
    t = Tables(spark, root)
    return queue.select_claim(t.tasks, t.customers, t.units, n, ts(now))


def interpret_answers(spark: SparkSession, root: str) -> DataFrame:
    return results.interpret_answers(Tables(spark, root).answers)


def classify_screen_cells(spark: SparkSession, root: str) -> DataFrame:
    return results.classify_screen_cells(Tables(spark, root).screen_captures)


def manifest_index(spark: SparkSession, root: str) -> DataFrame:
    return results.manifest_index(Tables(spark, root).manifests)


def correlate_answers(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return results.correlate_answers(t.answers, t.manifests)


def apply_results(spark: SparkSession, root: str, now: datetime = AS_OF) -> DataFrame:
    """Result rows an apply run appends (dry run: nothing is written)."""
    t = Tables(spark, root)
    return results.appended_results(t.answers, t.manifests, t.tasks, ts(now))


def release_answered(spark: SparkSession, root: str, now: datetime = AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return results.released(t.answers, t.manifests, t.tasks, ts(now))


def apply_stats(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return results.apply_stats(t.answers, t.manifests, t.tasks)


def batch_progress(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return results.batch_progress(t.manifests, t.answers)


def remaining_batch_pairs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return results.remaining(t.manifests, t.answers)


def verify_batch(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return results.verify_batch(t.manifests, t.screen_captures)


def active_results(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return results.active_results(t.tasks, t.customers, t.units)


def archive_batches(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return results.archive_summary(t.manifests, t.answers)


def resume_batches(spark: SparkSession, root: str) -> DataFrame:
    """All result files after the remaining pairs of every batch were looked up."""
    t = Tables(spark, root)
    return t.answers.unionByName(results.resumed_answers(t.manifests, t.answers, t.portal_records))


def claim_then_apply_state(spark: SparkSession, root: str, n: int = CLAIM_SIZE, now: datetime = AS_OF, wait: timedelta = timedelta(hours=1)) -> DataFrame:
    """The task table after a batch of ``n`` is claimed now and its answers are applied after ``wait``."""
    t = Tables(spark, root)
    claimed = stored(queue.oldest_candidates(t.tasks, t.customers, t.units, n), "claim")
    return transitions.after_claim_and_answers(t.tasks, claimed, t.portal_records, ts(now), ts(now + wait))


def answer_periods(spark: SparkSession, root: str) -> DataFrame:
    return history.answer_periods(Tables(spark, root).tasks)


def verification_cycle(
    spark: SparkSession, root: str, n: int = CYCLE_CLAIM_SIZE, now: datetime = AS_OF, pause: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """What each cycle of ``n`` tasks claims and answers, until the captured answers are used up."""
    t = Tables(spark, root)
    return cycles.verification_cycles(t.tasks, t.customers, t.units, t.screen_captures, now, n, pause)
