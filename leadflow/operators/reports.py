"""Report tables: daily counts, per-file allocations, coverage and summaries.

Task history is aggregated before it meets the response catalogue, so the join
only ever sees one row per (day, status, response id); distinct counts are
computed in stages (pair, then tax id, then file), each partially aggregated,
instead of two ``countDistinct`` that would duplicate every row through Expand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.numbers import allocate, coerce_count, percent_2dp, percent_label
from leadflow.functions.text import strip
from leadflow.operators.scalars import single_row
from leadflow.operators.staging import keyed

OPEN_STATUSES = ("pending", "processing")
TOTAL_LABEL = "Total"


def finished(tasks: DataFrame) -> DataFrame:
    """Finished lookups: status neither pending nor processing (null responses kept)."""
    return tasks.where(~F.col("status").isin(*OPEN_STATUSES))


def finished_tasks(tasks: DataFrame) -> DataFrame:
    return finished(tasks).select(
        F.col("id").alias("task_id"), "customer_id", "unit_id", "response_id", "status", "updated_at"
    )


def daily_agg(tasks: DataFrame, responses: DataFrame) -> DataFrame:
    """Finished rows per (day, status, message, response status); unknown responses drop out."""
    per_day = (
        finished(tasks)
        .where(F.col("response_id").isNotNull())
        .groupBy(F.to_date("updated_at").alias("day"), "status", "response_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    cat = responses.select(F.col("id").alias("response_id"), "message", F.col("status").alias("response_status"))
    joined = per_day.join(cat, "response_id")
    return joined.groupBy("day", "status", "message", "response_status").agg(F.sum("n").cast("bigint").alias("n"))


def _summary_rows(per_day: DataFrame) -> DataFrame:
    return per_day.select(
        "day",
        "total",
        "active",
        percent_label("active", "total", "0%").alias("pct_active"),
        "inactive",
        percent_label("inactive", "total", "0%").alias("pct_inactive"),
    )


def daily_summary(daily: DataFrame) -> DataFrame:
    """Per day total, active and inactive with shares; a Total row when there are 2+ days."""
    per_day = daily.groupBy(F.date_format("day", "yyyy-MM-dd").alias("day")).agg(
        F.sum("n").cast("bigint").alias("total"),
        F.coalesce(F.sum(F.when(F.col("status") == "active", F.col("n"))), F.lit(0)).cast("bigint").alias("active"),
        F.coalesce(F.sum(F.when(F.col("status") == "inactive", F.col("n"))), F.lit(0)).cast("bigint").alias("inactive"),
    )
    total = (
        per_day.agg(
            F.count(F.lit(1)).alias("_days"),
            F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("total"),
            F.coalesce(F.sum("active"), F.lit(0)).cast("bigint").alias("active"),
            F.coalesce(F.sum("inactive"), F.lit(0)).cast("bigint").alias("inactive"),
        )
        .where(F.col("_days") >= 2)
        .select(F.lit(TOTAL_LABEL).alias("day"), "total", "active", "inactive")
    )
    rows = _summary_rows(per_day.unionByName(total))
    return rows.orderBy((F.col("day") == TOTAL_LABEL).asc(), F.col("day").asc())


def message_distribution(daily: DataFrame) -> DataFrame:
    """Finished lookups per stripped message, largest first, ties by message."""
    kept = daily.where(
        F.col("message").isNotNull() & F.col("response_status").isNotNull() & (F.col("response_status") != "pending")
    )
    return (
        kept.groupBy(strip("message").alias("message"))
        .agg(F.sum("n").cast("bigint").alias("n"))
        .orderBy(F.col("n").desc(), F.col("message").asc())
    )


def _pairs_per_file(lines: DataFrame) -> DataFrame:
    """Per file: distinct tax ids and pairs over valid lines, plus the valid-line count.

    Invalid lines keep their file (with null keys) so files without a valid
    line still produce a row of zeros.
    """
    k = keyed(lines).select(
        "file",
        F.when(F.col("valid"), F.col("tax_key")).alias("tk"),
        F.when(F.col("valid"), F.col("unit_key")).alias("uk"),
        F.col("valid").cast("int").alias("v"),
    )
    pairs = k.groupBy("file", "tk", "uk").agg(F.sum("v").alias("v"))
    per_tax = pairs.groupBy("file", "tk").agg(F.count("uk").alias("n_pairs"), F.sum("v").alias("v"))
    return per_tax.groupBy("file").agg(
        F.count("tk").alias("tax_ids"),
        F.sum("n_pairs").cast("bigint").alias("pairs"),
        F.sum("v").cast("bigint").alias("rows_valid"),
    )


def file_distincts(lines: DataFrame) -> DataFrame:
    return _pairs_per_file(lines).select("file", F.col("tax_ids").cast("bigint").alias("tax_ids"), "pairs")


def approx_file_distincts(lines: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Estimates of distinct tax ids and pairs per file (one pass, no shuffle of keys).

    The sketches keep the hashes themselves while there are few, so small files
    are counted exactly; with 2^14 buckets larger counts are off by under 1% as a rule.
    """
    k = keyed(lines)
    tk = F.when(F.col("valid"), F.col("tax_key"))
    pair = F.when(F.col("valid"), F.concat_ws("|", "tax_key", "unit_key"))

    def estimate(key: Column) -> Column:
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(key, log_buckets)), F.lit(0)).cast("double")

    return k.groupBy("file").agg(estimate(tk).alias("tax_ids"), estimate(pair).alias("pairs"))


def _completed_imports(imports: DataFrame) -> DataFrame:
    return imports.where(F.col("status") == "completed").select(
        F.col("id").alias("import_id"), F.col("filename").alias("file"), F.to_date("created_at").alias("load_date")
    )


def import_stats(imports: DataFrame, lines: DataFrame) -> DataFrame:
    """Per completed import: valid lines, distinct tax ids and distinct pairs (0 without lines)."""
    return stats_from_counts(imports, _pairs_per_file(lines))


def new_imports(imports: DataFrame, counted: DataFrame) -> DataFrame:
    """Completed imports that ``counted`` does not know yet."""
    return _completed_imports(imports).select("import_id", "file").join(counted, "import_id", "left_anti")


def import_counts(new: DataFrame, lines: DataFrame) -> DataFrame:
    """What the reports need to know of the lines of ``new`` imports, one row each (0 without lines).

    Staged lines never change, so an import is counted once. ``lines`` has an ``import_id``.
    """
    keys = _pairs_per_file(lines.withColumn("file", F.col("import_id"))).withColumnRenamed("file", "import_id")
    return new.join(keys, "import_id", "left").na.fill(0, ["rows_valid", "tax_ids", "pairs"])


def stats_from_counts(imports: DataFrame, stats: DataFrame) -> DataFrame:
    """``import_stats`` from the counts of each file."""
    return _completed_imports(imports).join(stats, "file", "left").select(
        "import_id",
        "file",
        "load_date",
        F.coalesce("rows_valid", F.lit(0)).cast("bigint").alias("rows_in_file"),
        F.coalesce("tax_ids", F.lit(0)).cast("bigint").alias("tax_ids"),
        F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
    )


def task_totals(tasks: DataFrame) -> DataFrame:
    """One row: finished, active and inactive task rows, in one scan."""
    fin = ~F.col("status").isin(*OPEN_STATUSES)
    return tasks.agg(
        F.count_if(fin).alias("finished"),
        F.count_if(F.col("status") == "active").alias("active"),
        F.count_if(F.col("status") == "inactive").alias("inactive"),
    )


def totals_from_stats(stats: DataFrame, tasks: DataFrame) -> DataFrame:
    pairs = stats.agg(F.coalesce(F.sum("pairs"), F.lit(0)).cast("bigint").alias("total_pairs"))
    return single_row(pairs, task_totals(tasks)).select("total_pairs", "finished", "active", "inactive")


def _with_totals(stats: DataFrame, tasks: DataFrame, totals: dict | None) -> DataFrame:
    """Per-import statistics with the four global totals as constant columns.

    The totals are four numbers, fetched once (or passed in) and attached as
    literals: the allocation is then a plain projection of the statistics.
    """
    t = totals if totals is not None else totals_from_stats(stats, tasks).first().asDict()
    return stats.select(
        "*", *[F.lit(int(t[k] or 0)).cast("bigint").alias(k) for k in ("total_pairs", "finished", "active", "inactive")]
    )


def global_totals(imports: DataFrame, lines: DataFrame, tasks: DataFrame) -> DataFrame:
    """total_pairs over completed imports (a pair in two imports counts twice) and task counts."""
    return totals_from_stats(import_stats(imports, lines), tasks)


def file_agg(
    imports: DataFrame,
    lines: DataFrame,
    tasks: DataFrame,
    stats: DataFrame | None = None,
    totals: dict | None = None,
) -> DataFrame:
    """Per completed import: lines, distinct tax ids and pairs, and pro-rata lookups.

    ``stats`` (from ``import_stats``) feeds both the rows and the global total;
    pass it materialised to scan the lines once.
    """
    stats = import_stats(imports, lines) if stats is None else stats
    both = _with_totals(stats, tasks, totals)
    return both.select(
        "import_id",
        "file",
        "load_date",
        "rows_in_file",
        "tax_ids",
        "pairs",
        allocate("pairs", "total_pairs", "finished").alias("processed"),
        allocate("pairs", "total_pairs", "active").alias("active"),
        allocate("pairs", "total_pairs", "inactive").alias("inactive"),
    )


def coverage_agg(
    imports: DataFrame,
    lines: DataFrame,
    tasks: DataFrame,
    stats: DataFrame | None = None,
    totals: dict | None = None,
) -> DataFrame:
    """Per completed import: pairs, allocated processed count and coverage percentage."""
    stats = import_stats(imports, lines) if stats is None else stats
    both = _with_totals(stats, tasks, totals)
    return both.select(
        "import_id",
        "file",
        "load_date",
        "pairs",
        allocate("pairs", "total_pairs", "finished").alias("processed"),
        F.when(F.col("pairs") > 0, percent_2dp("finished", "total_pairs"))
        .otherwise(F.lit(0).cast("decimal(18,2)"))
        .alias("pct_coverage"),
    )


def file_report(file_rows: DataFrame) -> DataFrame:
    """Per-file report: pending pairs and active/inactive shares of the processed count."""
    cols = set(file_rows.columns)

    def cnt(name: str):
        return coerce_count(name) if name in cols else F.lit(0).cast("bigint")

    base = file_rows.select(
        "import_id",
        "file",
        "load_date",
        cnt("rows_in_file").alias("rows_in_file"),
        cnt("pairs").alias("pairs"),
        cnt("processed").alias("processed"),
        cnt("active").alias("active"),
        cnt("inactive").alias("inactive"),
    )
    return base.select(
        "import_id",
        "file",
        "load_date",
        "rows_in_file",
        "pairs",
        "processed",
        F.greatest(F.col("pairs") - F.col("processed"), F.lit(0)).cast("bigint").alias("pending"),
        "active",
        percent_label("active", "processed", "-").alias("pct_active"),
        "inactive",
        percent_label("inactive", "processed", "-").alias("pct_inactive"),
    )


def file_report_by_month(file_rows: DataFrame) -> DataFrame:
    """The per-file report summed by load month; shares are of the month's processed count."""
    counts = ("rows_in_file", "pairs", "processed", "active", "inactive")
    months = file_rows.groupBy(F.date_format("load_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("imports"), *[F.sum(c).cast("bigint").alias(c) for c in counts]
    )
    return months.select(
        "month",
        "imports",
        "rows_in_file",
        "pairs",
        "processed",
        F.greatest(F.col("pairs") - F.col("processed"), F.lit(0)).cast("bigint").alias("pending"),
        "active",
        percent_label("active", "processed", "-").alias("pct_active"),
        "inactive",
        percent_label("inactive", "processed", "-").alias("pct_inactive"),
    )


def period_options(daily: DataFrame) -> DataFrame:
    """Days and months the period filter offers, with labels."""
    days = daily.select(F.col("day")).where(F.col("day").isNotNull()).distinct()
    day_rows = days.select(
        F.lit("day").alias("kind"), F.date_format("day", "yyyy-MM-dd").alias("period"), F.date_format("day", "yyyy-MM-dd").alias("label")
    )
    month_rows = days.select(
        F.lit("month").alias("kind"), F.date_format("day", "yyyy-MM").alias("period"), F.date_format("day", "MM/yyyy").alias("label")
    ).distinct()
    return day_rows.unionByName(month_rows)


def period_counts(daily: DataFrame) -> DataFrame:
    """Size of the period filter's input: report rows (not lookups) and distinct days."""
    return daily.agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("day").alias("n_days"))


def filter_period(daily: DataFrame, days: list[str] | None = None, months: list[str] | None = None) -> DataFrame:
    """Keep rows on one of ``days`` or within one of ``months`` (``YYYY-MM``), the union.

    No selection at all means no filter; a selection matching nothing gives no rows.
    """
    days = list(days or [])
    months = list(months or [])
    if not days and not months:
        return daily
    cond = F.lit(False)
    if days:
        cond = cond | F.date_format("day", "yyyy-MM-dd").isin(*days)
    if months:
        cond = cond | F.date_format("day", "yyyy-MM").isin(*months)
    return daily.where(cond)


def report(
    daily: DataFrame,
    file_rows: DataFrame,
    days: list[str] | None = None,
    months: list[str] | None = None,
) -> dict[str, DataFrame]:
    """The three report tables for a period selection: summary, messages and files.

    The file table ignores the period filter, as the report always shows every file.
    """
    kept = filter_period(daily, days, months)
    return {"summary": daily_summary(kept), "messages": message_distribution(kept), "files": file_report(file_rows)}
