"""Report, attribution and quality queries over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.operators import attribution, catalog, contacts, erasure, history, quality, reports
from leadflow.session import checkpointed, stored, ts
from leadflow.sources.tables import Tables

# Period selection offered by the report's filter in the shipped example.
EXAMPLE_DAYS = ["2024-03-04", "2024-03-05", "2024-06-30"]
EXAMPLE_MONTHS = ["2024-05"]
EXAMPLE_SUPPLIER = "Norte Cadastro"
OLD_IMPORTS_BEFORE = "2024-03-01 00:00:00"
INACTIVE_BEFORE = "2024-03-01 00:00:00"
LAST_REFRESH = "2024-06-30 17:00:00"


def finished_tasks(spark: SparkSession, root: str) -> DataFrame:
    return reports.finished_tasks(Tables(spark, root).tasks)


def daily_agg(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.daily_agg(t.tasks, t.responses)


def daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_summary(daily_agg(spark, root))


def message_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.message_distribution(daily_agg(spark, root))


def period_options(spark: SparkSession, root: str) -> DataFrame:
    return reports.period_options(daily_agg(spark, root))


def filter_period_summary(
    spark: SparkSession, root: str, days: list[str] | None = None, months: list[str] | None = None
) -> DataFrame:
    d = EXAMPLE_DAYS if days is None and months is None else days
    m = EXAMPLE_MONTHS if days is None and months is None else months
    return reports.daily_summary(reports.filter_period(daily_agg(spark, root), d, m))


def file_distincts(spark: SparkSession, root: str) -> DataFrame:
    return reports.file_distincts(Tables(spark, root).lead_rows)


def approx_file_distincts(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_file_distincts(Tables(spark, root).lead_rows)


def global_totals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.global_totals(t.imports, t.lead_rows, t.tasks)


def file_agg(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    stats = checkpointed(reports.import_stats(t.imports, t.lead_rows))
    return reports.file_agg(t.imports, t.lead_rows, t.tasks, stats)


def coverage_agg(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    stats = checkpointed(reports.import_stats(t.imports, t.lead_rows))
    return reports.coverage_agg(t.imports, t.lead_rows, t.tasks, stats)


def file_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.file_report(file_agg(spark, root))


def file_report_by_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.file_report_by_month(file_agg(spark, root))


def lead_file_yield(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return history.lead_file_yield(t.lead_rows, t.customers, t.units, t.tasks)


def delete_imports_cascade(spark: SparkSession, root: str, before: str = OLD_IMPORTS_BEFORE) -> DataFrame:
    """What deleting the imports created before a time removes (dry run: nothing is written)."""
    t = Tables(spark, root)
    return catalog.delete_imports(ts(before), t.imports, t.staged_rows)["deleted"]


def latest_file_per_customer(spark: SparkSession, root: str) -> DataFrame:
    return attribution.latest_file_per_customer(Tables(spark, root).lead_rows)


def attributed_agg(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return attribution.attributed_agg(t.tasks, t.responses, t.customers, t.customer_origin, t.lead_rows)


def supplier_filter(spark: SparkSession, root: str, supplier: str = EXAMPLE_SUPPLIER) -> DataFrame:
    return attribution.supplier_filter(attributed_agg(spark, root), supplier)


def top_origins(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return attribution.top_origins(attributed_agg(spark, root), k)


def check_summary(spark: SparkSession, root: str) -> DataFrame:
    daily = checkpointed(daily_agg(spark, root))
    return quality.check_summary(daily, reports.message_distribution(daily), reports.daily_summary(daily))


def reconcile_reports(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.reconcile(reports.daily_agg(t.tasks, t.responses), t.tasks)


def reconcile_messages(spark: SparkSession, root: str, refreshed_at: str = LAST_REFRESH) -> DataFrame:
    """Messages whose count has changed since the daily report was last refreshed."""
    t = Tables(spark, root)
    report = reports.daily_agg(t.tasks.where(F.col("updated_at") < ts(refreshed_at)), t.responses)
    return quality.reconcile_messages(report, t.tasks, t.responses)


def holder_contacts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return contacts.holder_contacts(t.tasks, t.customers, t.units, t.phones, t.addresses)


def erase_inactive_persons(spark: SparkSession, root: str, before: str = INACTIVE_BEFORE) -> DataFrame:
    """What erasing the persons without activity since a time removes from each table (dry run: nothing is written)."""
    tables = {name: Tables(spark, root).get(name) for name in (*erasure.OWNED, *erasure.NAMED, "manifests")}
    doomed = stored(erasure.inactive_customers(tables["customers"], tables["tasks"], ts(before)), "inactive-customers")
    return erasure.removed_rows(tables, doomed)


def invalid_task_states(spark: SparkSession, root: str) -> DataFrame:
    return quality.invalid_states(Tables(spark, root).tasks)


def repair_task_states(spark: SparkSession, root: str) -> DataFrame:
    repaired = quality.repair_states(Tables(spark, root).tasks)
    return repaired.selectExpr("id AS task_id", "status", "response_id")


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.check_constraints(t.customers, t.units, t.tasks, t.phones, t.addresses, t.imports, t.responses)


def upsert_responses(spark: SparkSession, root: str) -> DataFrame:
    return catalog.upsert_responses(Tables(spark, root).responses, catalog.seed_responses(spark))


def delete_customers_cascade(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.cascade_counts(t.customers, t.units, t.tasks, t.phones, t.addresses)


def refresh_reports(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the three rebuilt report tables (dry run: nothing is written)."""
    t = Tables(spark, root)
    stats = checkpointed(reports.import_stats(t.imports, t.lead_rows))
    totals = reports.totals_from_stats(stats, t.tasks).first().asDict()
    built = {
        "daily_agg": reports.daily_agg(t.tasks, t.responses),
        "file_agg": reports.file_agg(t.imports, t.lead_rows, t.tasks, stats, totals),
        "coverage_agg": reports.coverage_agg(t.imports, t.lead_rows, t.tasks, stats, totals),
    }
    return report_counts(built)


def report_counts(built: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("report"), "n_rows") for name, df in built.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
