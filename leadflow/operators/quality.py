"""Data-quality jobs. Each returns a DataFrame of violations or counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.text import strip
from leadflow.operators.reports import TOTAL_LABEL, filter_period, finished

TASK_STATUSES = ("pending", "processing", "active", "inactive")
IMPORT_STATUSES = ("pending", "processing", "completed", "failed")
MAPPED_STATUSES = ("active", "inactive")


def _violation(df: DataFrame, check: str, subject, detail) -> DataFrame:
    return df.select(F.lit(check).alias("check_name"), subject.cast("string").alias("subject"), detail.alias("detail"))


def check_summary(daily: DataFrame, messages: DataFrame, summary: DataFrame) -> DataFrame:
    """Structural faults of the report tables; correct reports give no rows."""
    blank = _violation(
        messages.where(F.coalesce(strip("message"), F.lit("")) == ""),
        "blank_message",
        F.col("message"),
        F.concat(F.lit("blank message with n="), F.col("n").cast("string")),
    )
    days = summary.where(F.col("day") != TOTAL_LABEL)
    parts = _violation(
        days.where(F.col("active") + F.col("inactive") != F.col("total")),
        "parts",
        F.col("day"),
        F.format_string("active %d + inactive %d != total %d", "active", "inactive", "total"),
    )
    unmapped = _violation(
        daily.where(~F.coalesce(F.col("status"), F.lit("")).isin(*MAPPED_STATUSES))
        .groupBy("status")
        .agg(F.sum("n").alias("n")),
        "unmapped_status",
        F.col("status"),
        F.concat(F.lit("rows: "), F.col("n").cast("string")),
    )
    is_day = F.col("day") != TOTAL_LABEL

    def day_sum(c: str):
        return F.coalesce(F.sum(F.when(is_day, F.col(c))), F.lit(0))

    def total_of(c: str):
        return F.max(F.when(~is_day, F.col(c)))

    # the Total row and the sums over day rows, side by side in one aggregate
    total_rows = summary.agg(
        F.count_if(~is_day).alias("_n_total"),
        total_of("total").alias("total"),
        total_of("active").alias("active"),
        total_of("inactive").alias("inactive"),
        day_sum("total").alias("s_total"),
        day_sum("active").alias("s_active"),
        day_sum("inactive").alias("s_inactive"),
    ).where(F.col("_n_total") > 0)
    total = _violation(
        total_rows.where(
            (F.col("total") != F.col("s_total"))
            | (F.col("active") != F.col("s_active"))
            | (F.col("inactive") != F.col("s_inactive"))
        ),
        "total_row",
        F.lit(TOTAL_LABEL),
        F.format_string("Total %d/%d/%d, days sum to %d/%d/%d", "total", "active", "inactive", "s_total", "s_active", "s_inactive"),
    )
    return blank.unionByName(parts).unionByName(unmapped).unionByName(total)


def reconcile(
    daily: DataFrame, tasks: DataFrame, days: list[str] | None = None, months: list[str] | None = None
) -> DataFrame:
    """Report counts vs direct counts of finished rows, overall, by status and by day.

    Both sides are reduced to (day, status) counts first; the three grains are
    grouping sets over those small frames. ``days``/``months`` restrict both
    sides as the report's period filter does.
    """

    def grains(df: DataFrame, name: str) -> DataFrame:
        g = df.groupingSets([[], ["status"], ["day"]], "status", "day").agg(
            F.sum("n").cast("bigint").alias(name), F.grouping_id().alias("_gid")
        )
        # grouping_id bits: status is bit 1, day is bit 0 (1 = aggregated away)
        return g.select(
            F.when(F.col("_gid") == 3, F.lit("all")).when(F.col("_gid") == 1, F.lit("status")).otherwise(F.lit("day")).alias("grain"),
            F.when(F.col("_gid") == 3, F.lit("all"))
            .when(F.col("_gid") == 1, F.col("status"))
            .otherwise(F.date_format("day", "yyyy-MM-dd"))
            .alias("group_value"),
            name,
        )

    report_days = filter_period(daily.groupBy("day", "status").agg(F.sum("n").alias("n")), days, months)
    base_days = filter_period(
        finished(tasks).groupBy(F.to_date("updated_at").alias("day"), "status").agg(F.count(F.lit(1)).alias("n")),
        days,
        months,
    )
    report = grains(report_days, "report_n")
    base = grains(base_days, "base_n")
    both = report.join(base, ["grain", "group_value"], "full")
    out = both.select(
        "grain",
        "group_value",
        F.coalesce("report_n", F.lit(0)).cast("bigint").alias("report_n"),
        F.coalesce("base_n", F.lit(0)).cast("bigint").alias("base_n"),
    )
    return out.where(F.col("report_n") != F.col("base_n"))


def reconcile_messages(daily: DataFrame, tasks: DataFrame, responses: DataFrame) -> DataFrame:
    """Messages whose count in a stored daily report differs from the task table, over all days and per day.

    Over all days ``day`` is null. Finished rows without a known response have a null
    message. Outer white space of messages doesn't count.
    """
    report = daily.select("day", strip("message").alias("message"), F.col("n").alias("report_n"), F.lit(0).alias("base_n"))
    counted = finished(tasks).groupBy(F.to_date("updated_at").alias("day"), "response_id").agg(F.count(F.lit(1)).alias("base_n"))
    known = responses.select(F.col("id").alias("response_id"), strip("message").alias("message"))
    base = counted.join(known, "response_id", "left").select("day", "message", F.lit(0).alias("report_n"), "base_n")
    sums = [F.sum(c).cast("bigint").alias(c) for c in ("report_n", "base_n")]
    levels = report.unionByName(base).groupingSets([["message"], ["day", "message"]], "day", "message").agg(*sums)
    return levels.where("report_n != base_n").select("day", "message", "report_n", "base_n")


def invalid_states(tasks: DataFrame) -> DataFrame:
    """Non-pending rows without a response; they are invisible to the reports."""
    bad = F.col("response_id").isNull() & F.col("status").isNotNull() & (F.col("status") != "pending")
    return tasks.where(bad).select(F.col("id").alias("task_id"), "customer_id", "status", "updated_at")


def repair_states(tasks: DataFrame) -> DataFrame:
    """The whole table with non-pending rows lacking a response reset to pending."""
    bad = F.col("response_id").isNull() & F.col("status").isNotNull() & (F.col("status") != "pending")
    return tasks.withColumn("status", F.when(bad, F.lit("pending")).otherwise(F.col("status")))


def _count(df: DataFrame, check: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n_violations")).select(F.lit(check).alias("check_name"), "n_violations")


def _duplicates(df: DataFrame, keys: list[str], check: str) -> DataFrame:
    present = df.where(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)))
    groups = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_violations")).select(
        F.lit(check).alias("check_name"), "n_violations"
    )


def _orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str, check: str) -> DataFrame:
    ids = parent.select(F.col(pk).alias(fk)).where(F.col(fk).isNotNull()).distinct()
    return _count(child.where(F.col(fk).isNotNull()).join(ids, fk, "left_anti"), check)


def _outside(df: DataFrame, column: str, domain: tuple[str, ...], check: str) -> DataFrame:
    return _count(df.where(F.col(column).isNotNull() & ~F.col(column).isin(*domain)), check)


def check_constraints(
    customers: DataFrame,
    units: DataFrame,
    tasks: DataFrame,
    phones: DataFrame,
    addresses: DataFrame,
    imports: DataFrame,
    responses: DataFrame,
) -> DataFrame:
    """Unique keys, references, required columns and value domains, one count per check."""
    checks = [
        _duplicates(customers, ["tax_id"], "customers.tax_id_unique"),
        _duplicates(units, ["customer_id", "unit_no"], "units.pair_unique"),
        _orphans(units, "customer_id", customers, "id", "units.customer_fk"),
        _orphans(tasks, "customer_id", customers, "id", "tasks.customer_fk"),
        _orphans(tasks, "unit_id", units, "id", "tasks.unit_fk"),
        _orphans(tasks, "response_id", responses, "id", "tasks.response_fk"),
        _outside(tasks, "status", TASK_STATUSES, "tasks.status_domain"),
        _orphans(phones, "customer_id", customers, "id", "phones.customer_fk"),
        _orphans(addresses, "customer_id", customers, "id", "addresses.customer_fk"),
        _orphans(addresses, "unit_id", units, "id", "addresses.unit_fk"),
        _outside(imports, "status", IMPORT_STATUSES, "imports.status_domain"),
        _count(tasks.where(F.col("customer_id").isNull() | F.col("status").isNull()), "tasks.required"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out
