"""Robot answers: interpretation, correlation with batch manifests, application.

Answers meet tasks only through the manifest index (batch, pair) -> task id,
which is at most one row per claimed record, and through a single equi-join on
``task_id``; there is no per-row lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.answers import classify_cells, clean_partner_no, interpret
from leadflow.functions.keys import TAX_ID_WIDTH, UNIT_NO_WIDTH, match_key
from leadflow.functions.numbers import percent_2dp

RESULT_FILE = r"^results/(.+)\.csv$"
BATCH_STAMP = r"^batch_([0-9]{8}_[0-9]{6})_[0-9]+$"


def batch_of_file(file_col) -> F.Column:
    """``results/<batch>.csv`` -> ``<batch>``; null for any other name."""
    b = F.regexp_extract(file_col, RESULT_FILE, 1)
    return F.when(b != "", b)


def interpret_answers(answers: DataFrame) -> DataFrame:
    """Each answer line with match keys, response id, implied status and partner number."""
    outcome = interpret(F.col("flag"), F.col("error"))
    return answers.select(
        "file",
        "row_idx",
        match_key("tax_id", TAX_ID_WIDTH).alias("tax_key"),
        match_key("unit_no", UNIT_NO_WIDTH).alias("unit_key"),
        outcome["response_id"].alias("response_id"),
        outcome["status"].alias("status"),
        clean_partner_no("partner_no").alias("partner_no"),
    )


def manifest_records(manifests: DataFrame) -> DataFrame:
    """One row per manifest record with its 0-based position and match keys."""
    rec = manifests.select("batch", "dry_run", F.posexplode("records").alias("record_pos", "r"))
    return rec.select(
        "batch",
        "dry_run",
        F.col("record_pos").cast("int").alias("record_pos"),
        F.col("r.task_id").alias("task_id"),
        F.col("r.tax_id").alias("tax_id"),
        F.col("r.unit_no").alias("unit_no"),
        F.col("r.status").alias("status"),
        match_key("r.tax_id", TAX_ID_WIDTH).alias("tax_key"),
        match_key("r.unit_no", UNIT_NO_WIDTH).alias("unit_key"),
    )


def manifest_index(manifests: DataFrame) -> DataFrame:
    """(batch, tax_key, unit_key) -> task id of the last such record in the manifest."""
    # positions are unique within a manifest; max_by keeps a fixed-width buffer,
    # so this runs as a hash aggregate
    last = manifest_records(manifests).groupBy("batch", "tax_key", "unit_key").agg(
        F.max_by("task_id", "record_pos").alias("task_id")
    )
    return last.select("batch", "tax_key", "unit_key", "task_id")


def correlate(answers: DataFrame, manifests: DataFrame) -> DataFrame:
    """Every interpreted answer line with its batch and task id (null when unmatched)."""
    return correlate_to(answers, manifest_index(manifests))


def correlate_to(answers: DataFrame, index: DataFrame) -> DataFrame:
    """As ``correlate``, with the index of all manifests given."""
    lines = interpret_answers(answers).withColumn("batch", batch_of_file(F.col("file")))
    return lines.join(index, ["batch", "tax_key", "unit_key"], "left").withColumn("matched", F.col("task_id").isNotNull())


def correlate_answers(answers: DataFrame, manifests: DataFrame) -> DataFrame:
    return correlate(answers, manifests).select("file", "row_idx", "batch", "task_id", "matched")


def first_answers(correlated: DataFrame, tasks: DataFrame) -> DataFrame:
    """The winning line of every still-processing task: lowest row index, then file."""
    processing = tasks.where(F.col("status") == "processing").select(
        F.col("id").alias("task_id"), "customer_id", "unit_id"
    )
    matched = correlated.where("matched").join(processing, "task_id", "left_semi")
    first = matched.groupBy("task_id").agg(
        F.min(F.struct("row_idx", "file", "response_id", "status", "partner_no")).alias("_first")
    )
    return first.join(processing, "task_id").select(
        "task_id",
        "customer_id",
        "unit_id",
        F.col("_first.response_id").alias("response_id"),
        F.col("_first.status").alias("status"),
        F.col("_first.partner_no").alias("partner_no"),
        F.col("_first.file").alias("file"),
        F.col("_first.row_idx").alias("row_idx"),
    )


def appended_results(answers: DataFrame, manifests: DataFrame, tasks: DataFrame, now) -> DataFrame:
    """One classified result row per answered processing task, recorded at ``now``."""
    first = first_answers(correlate(answers, manifests), tasks)
    return first.select(
        "task_id", "customer_id", "unit_id", "response_id", "status", "partner_no", now.cast("timestamp_ntz").alias("recorded_at")
    )


def released(answers: DataFrame, manifests: DataFrame, tasks: DataFrame, now) -> DataFrame:
    """Answered originals returned to the back of the pending queue."""
    first = first_answers(correlate(answers, manifests), tasks)
    return first.select("task_id", F.lit("pending").alias("status"), now.cast("timestamp_ntz").alias("updated_at"))


def apply_stats(answers: DataFrame, manifests: DataFrame, tasks: DataFrame) -> DataFrame:
    """Answer lines applied, ignored (repeats, late) and unmatched; they sum to all lines."""
    corr = correlate(answers, manifests)
    winners = first_answers(corr, tasks).select("file", "row_idx", F.lit(True).alias("_won"))
    flagged = corr.join(winners, ["file", "row_idx"], "left")
    won = F.coalesce(F.col("_won"), F.lit(False))
    return flagged.agg(
        F.count_if(won).alias("applied"),
        F.count_if(F.col("matched") & ~won).alias("ignored"),
        F.count_if(~F.col("matched")).alias("unmatched"),
    )


def answered_pairs(answers: DataFrame) -> DataFrame:
    """Distinct (batch, tax_key, unit_key) with at least one answer line."""
    return (
        answers.select(
            batch_of_file(F.col("file")).alias("batch"),
            match_key("tax_id", TAX_ID_WIDTH).alias("tax_key"),
            match_key("unit_no", UNIT_NO_WIDTH).alias("unit_key"),
        )
        .where(F.col("batch").isNotNull())
        .distinct()
    )


def batch_progress(manifests: DataFrame, answers: DataFrame) -> DataFrame:
    """Per batch: records, records answered at least once, and the percentage done."""
    rec = manifest_records(manifests)
    hit = answered_pairs(answers).withColumn("_hit", F.lit(True))
    flagged = rec.join(hit, ["batch", "tax_key", "unit_key"], "left")
    per_batch = flagged.groupBy("batch").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.coalesce(F.col("_hit"), F.lit(False))).alias("answered")
    )
    out = manifests.select("batch").join(per_batch, "batch", "left").select(
        "batch",
        F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.col("answered"), F.lit(0)).cast("bigint").alias("answered"),
    )
    return out.withColumn("pct", percent_2dp("answered", "total"))


def remaining(manifests: DataFrame, answers: DataFrame) -> DataFrame:
    """Manifest records still without an answer line, as written in the manifest."""
    return (
        manifest_records(manifests)
        .join(answered_pairs(answers), ["batch", "tax_key", "unit_key"], "left_anti")
        .select("batch", "record_pos", "task_id", "tax_id", "unit_no")
    )


def portal_answers(portal: DataFrame) -> DataFrame:
    """``answer`` (partner_no, flag, error) of each pair that the portal shows; the least of several, so that reruns agree."""
    shown = portal.select("tax_id", "unit_no", classify_cells("cell3", "cell4").alias("answer"))
    return shown.groupBy("tax_id", "unit_no").agg(F.min("answer").alias("answer"))


def resumed_answers(manifests: DataFrame, answers: DataFrame, portal: DataFrame) -> DataFrame:
    """New lines for the result files of unfinished batches, numbered on from each file's last line.

    Pairs that the portal does not show stay open.
    """
    found = remaining(manifests, answers).join(portal_answers(portal), ["tax_id", "unit_no"])
    last = answers.groupBy("file").agg(F.max("row_idx").alias("last"))
    lines = found.withColumn("file", F.concat(F.lit("results/"), "batch", F.lit(".csv"))).join(last, "file", "left")
    # A manifest holds one claim, so a file's new lines are few.
    place = F.row_number().over(Window.partitionBy("file").orderBy("record_pos"))
    row_idx = (F.coalesce("last", F.lit(-1)) + place).cast("bigint").alias("row_idx")
    return lines.select("file", row_idx, "tax_id", "unit_no", "answer.*")


def classify_screen_cells(captures: DataFrame) -> DataFrame:
    c = classify_cells(F.col("cell3"), F.col("cell4"))
    return captures.select(
        "batch", "tax_id", "unit_no", c["partner_no"].alias("partner_no"), c["flag"].alias("flag"), c["error"].alias("error")
    )


def verify_batch(manifests: DataFrame, captures: DataFrame) -> DataFrame:
    """Classified portal answers attached to claimed records by exact keys.

    Identical retries collapse to one row; records without a capture give none.
    """
    rec = manifest_records(manifests).select("batch", "record_pos", "task_id", "tax_id", "unit_no")
    cls = classify_screen_cells(captures)
    joined = rec.join(cls, ["batch", "tax_id", "unit_no"])
    return joined.select("batch", "record_pos", "task_id", "tax_id", "unit_no", "partner_no", "flag", "error").distinct()


def active_results(tasks: DataFrame, customers: DataFrame, units: DataFrame) -> DataFrame:
    """Every confirmed-holder row of the history (not only the latest per pair)."""
    act = tasks.where(F.col("status") == "active")
    cust = customers.select(F.col("id").alias("customer_id"), "tax_id")
    unit = units.select(F.col("id").alias("unit_id"), "unit_no")
    return act.join(cust, "customer_id").join(unit, "unit_id", "left").select(
        F.col("id").alias("task_id"), "tax_id", "unit_no", "partner_no", "created_at", "updated_at"
    )


def batch_stamp(batch_col) -> F.Column:
    s = F.regexp_extract(batch_col, BATCH_STAMP, 1)
    return F.when(s != "", s)


def archive_summary(manifests: DataFrame, answers: DataFrame) -> DataFrame:
    """Per manifest: its stamp, record count and answer-line count (repeats included)."""
    lines = answers.groupBy(batch_of_file(F.col("file")).alias("batch")).agg(F.count(F.lit(1)).alias("n_answer_lines"))
    n_records = F.when(F.col("records").isNotNull(), F.size("records").cast("bigint"))
    return manifests.select("batch", batch_stamp(F.col("batch")).alias("stamp"), F.coalesce(n_records, F.lit(0).cast("bigint")).alias("n_records")).join(
        lines, "batch", "left"
    ).select("batch", "stamp", "n_records", F.coalesce(F.col("n_answer_lines"), F.lit(0)).cast("bigint").alias("n_answer_lines"))
