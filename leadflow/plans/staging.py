"""Staging and loading reports over a folder of stored tables.

Every function takes ``(spark, root)``, reads the tables under ``root`` and
returns a lazy DataFrame. The jobs that also write live in ``leadflow.plans.jobs``;
the functions here are their read-only (dry-run) forms.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.operators import answering, load, rescue, staging
from leadflow.plans.common import AS_OF
from leadflow.session import stored, ts
from leadflow.sources.tables import Tables



def normalize_lead_keys(spark: SparkSession, root: str) -> DataFrame:
    return staging.normalize_lead_keys(Tables(spark, root).lead_rows)


def validate_lead_rows(spark: SparkSession, root: str) -> DataFrame:
    return staging.rejected_rows(Tables(spark, root).lead_rows)


def clean_lead_payload(spark: SparkSession, root: str) -> DataFrame:
    return staging.clean_payload(Tables(spark, root).lead_rows)


def lead_phones(spark: SparkSession, root: str) -> DataFrame:
    return staging.lead_phones(Tables(spark, root).lead_rows)


def offered_files(spark: SparkSession, root: str) -> DataFrame:
    return staging.offered_files(Tables(spark, root).lead_rows)


def new_lead_files(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return staging.new_files(staging.distinct_files(t.lead_rows), t.imports)


def recover_stuck_imports(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return staging.stuck_imports(staging.distinct_files(t.lead_rows), t.imports)


def stage_lead_files(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return staging.staged_rows(t.lead_rows, t.imports)


def import_ledger(spark: SparkSession, root: str) -> DataFrame:
    return staging.import_ledger(Tables(spark, root).lead_rows)


def dedupe_lead_pairs(spark: SparkSession, root: str) -> DataFrame:
    return load.dedupe_pairs(Tables(spark, root).lead_rows).select("file", "tax_key", "unit_key", "row_idx")


def new_customers(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return load.new_customers(load.kept_lines(t.lead_rows, load.NAME_COLUMNS), t.customers)


def new_units(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return load.new_units(load.incoming_pairs(load.valid_lines(t.lead_rows)), t.customers, t.units)


def enqueue_tasks(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return load.enqueue(load.incoming_pairs(load.valid_lines(t.lead_rows)), t.customers, t.units, t.tasks)


def new_phones(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return load.new_phones(load.kept_lines(t.lead_rows, load.PHONE_COLUMNS), t.customers, t.phones)


def new_addresses(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return load.new_addresses(load.kept_lines(t.lead_rows, load.ADDRESS_COLUMNS), t.customers, t.units, t.addresses)


def load_staged_leads(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    kept = stored(load.kept_lines(t.lead_rows), "kept-lines")
    deltas = load.load_counts(kept, t.customers, t.units, t.tasks, t.phones, t.addresses)
    return load.count_deltas(deltas)


def load_staged_leads_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every row that the load adds, with the id it receives and the ids it refers to."""
    t = Tables(spark, root)
    kept = stored(load.kept_lines(t.lead_rows), "kept-lines")
    return load.listed_rows(load.numbered_rows(kept, t.customers, t.units, t.tasks, t.phones, t.addresses))


def mark_processed(spark: SparkSession, root: str, now: datetime = AS_OF) -> DataFrame:
    return load.mark_processed(Tables(spark, root).lead_rows, ts(now))


def pending_imports(spark: SparkSession, root: str) -> DataFrame:
    """Completed imports whose lines are all still unprocessed in a fresh snapshot."""
    t = Tables(spark, root)
    staged = staging.with_lead_keys(t.lead_rows).withColumn("processed_at", F.lit(None).cast("timestamp_ntz"))
    return load.pending_imports(t.imports, staged)


def answer_new_leads(spark: SparkSession, root: str, now: datetime = AS_OF) -> DataFrame:
    """What ``jobs.answer_leads`` finds out about the new lead files (dry run: nothing is written)."""
    t = Tables(spark, root)
    return answering.answered_leads(t.lead_rows, t.imports, t.customers, t.units, t.tasks, t.portal_records, ts(now))


def rescue_rejected_leads(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rescue.rescued_leads(t.lead_rows, t.customers, t.units)
