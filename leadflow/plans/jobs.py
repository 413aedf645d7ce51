"""Pipeline jobs over the stored tables: stage, load, claim, apply and refresh.

Each job computes its changes as DataFrames from the tables as they are, then
writes them. With ``dry_run=True`` a job computes the same frames and statistics
and writes nothing. Reruns are safe: staging skips files already in the ledger,
loading only inserts unseen keys and skips loaded imports, and applying answers
twice adds nothing. What marks a job's work as done is written last, so a rerun
also completes a job that was interrupted between two tables.

Fresh ids are the current maximum plus a distributed ordinal over a unique key,
so they are deterministic for a given input.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.operators import catalog as catalog_ops
from leadflow.operators import erasure
from leadflow.operators import load as load_ops
from leadflow.operators import queue as queue_ops
from leadflow.operators import reports as report_ops
from leadflow.operators import results as result_ops
from leadflow.operators import staging as staging_ops
from leadflow.operators.ordinal import numbered_after, with_ordinal
from leadflow.operators.quality import repair_states
from leadflow.operators.scalars import highest
from leadflow.schemas import ANSWERS, STORE_PARTITIONS, STORE_TABLES, TASKS
from leadflow.session import checkpointed, stored, ts
from leadflow.sources import files
from leadflow.sources.store import Slicing, Store
from leadflow.sources.tables import read_table

OPEN = ("pending", "processing")
QUEUE = Slicing(1_000_000, ("updated_at", "id"))
COPIED_TABLES = ("customers", "units", "phones", "addresses", "responses", "manifests", "imports")


def open_store(spark: SparkSession, root: str) -> Store:
    return Store(spark, root, STORE_TABLES, STORE_PARTITIONS, {"tasks_open": QUEUE})


def is_open(status_col="status"):
    return F.coalesce(F.col(status_col).isin(*OPEN), F.lit(False))


def open_tasks(store: Store) -> DataFrame:
    """Pending and claimed tasks. Claims and answers restate these alone, never the history."""
    return store.read("tasks_open")


def tasks_of(store: Store) -> DataFrame:
    """The task table: open rows plus the finished history, which only grows."""
    return open_tasks(store).unionByName(store.read("tasks_done").select(*TASKS.names))


def live_staged(store: Store) -> DataFrame:
    """Staged rows whose import is in the ledger (rows of a dropped stuck import are ignored)."""
    ids = store.read("imports").select(F.col("id").alias("import_id"))
    return store.read("staged_rows").join(ids, "import_id", "left_semi")


def init_store(spark: SparkSession, snapshot_root: str, store_root: str) -> Store:
    """Create the stored tables from a folder of ``<table>.parquet`` snapshots."""
    store = open_store(spark, store_root)
    for name in COPIED_TABLES:
        store.restate(name, read_table(spark, snapshot_root, name))
    tasks = read_table(spark, snapshot_root, "tasks")
    store.restate("tasks_open", tasks.where(is_open()))
    store.restate("tasks_done", tasks.where(~is_open()))
    return store


def create_store(spark: SparkSession, store_root: str, responses: DataFrame) -> Store:
    """Create a store that holds only the answer catalogue."""
    store = open_store(spark, store_root)
    store.restate("responses", responses)
    return store


@dataclass
class JobResult:
    stats: dict
    frames: dict[str, DataFrame] = field(default_factory=dict)


def stage(
    spark: SparkSession,
    store: Store,
    lines: DataFrame,
    now: datetime,
    dry_run: bool = False,
    imported_by: str | None = None,
    target: str = "tasks",
    identity: str = "path",
) -> JobResult:
    """Stage every offered file not yet in the ledger (stuck files again).

    ``lines`` has the ``lead_rows`` layout (from ``read_lead_files`` or a table).
    With ``identity="content"`` a file is also skipped when a file with the same
    content was staged before under any name (and, within one run, only the
    first of several identical files by name is staged); only such runs record
    content keys in the ledger.
    """
    imports = store.read("imports")
    offered = stored(staging_ops.distinct_files(lines), "offered-files")
    stuck = staging_ops.stuck_imports(offered, imports)
    take = staging_ops.new_files(offered, imports)
    # fingerprints cost a pass over every line, so they are computed (and
    # recorded in the ledger) only when files are identified by content
    keys = staging_ops.file_fingerprints(lines).drop("n_lines") if identity == "content" else offered.select(
        "file", F.lit(None).cast("string").alias("content_key")
    )
    if identity == "content":
        done = imports.where(~F.col("status").eqNullSafe("processing") & F.col("content_key").isNotNull())
        fresh = take.join(keys, "file").join(done.select("content_key"), "content_key", "left_anti")
        first = fresh.groupBy("content_key").agg(F.min("file").alias("file"))
        take = take.join(first.select("file"), "file", "left_semi")
    elif identity != "path":
        raise ValueError(f"identity must be 'path' or 'content', not {identity!r}")
    # an interrupted run may have left staged rows whose import never reached the ledger
    last = max(highest(imports, "id"), highest(store.read("staged_rows"), "import_id"))
    ids = numbered_after(take, ["file"], last, "import_id")
    staged = staging_ops.staged_payload(lines).join(ids.select("file", "import_id"), "file")
    if not dry_run and not ids.isEmpty():
        store.append("staged_rows", staged)
        staged = store.read("staged_rows").join(ids.select("import_id"), "import_id", "left_semi")
    counts = staged.groupBy("import_id", "file").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("status") == "valid").alias("rows_valid"),
        F.count_if(F.col("status") == "invalid").alias("rows_failed"),
    )
    nowc = ts(now)
    entries = counts.select(
        F.col("import_id").alias("id"),
        F.col("file").alias("filename"),
        F.lit(target).alias("target"),
        F.lit("completed").alias("status"),
        F.lit(imported_by).cast("string").alias("imported_by"),
        nowc.alias("created_at"),
        nowc.alias("started_at"),
        nowc.alias("finished_at"),
        "total_rows",
        "rows_valid",
        "rows_failed",
        F.lit(None).cast("bigint").alias("rows_loaded"),
    ).join(keys, F.col("filename") == keys["file"], "left").drop("file")
    kept = imports.join(stuck.select(F.col("import_id").alias("id")), "id", "left_anti")
    ledger = kept.unionByName(entries)
    summary = counts.agg(
        F.count(F.lit(1)).alias("files_staged"),
        F.coalesce(F.sum("total_rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum("rows_valid"), F.lit(0)).alias("rows_valid"),
        F.coalesce(F.sum("rows_failed"), F.lit(0)).alias("rows_invalid"),
    ).first().asDict()
    summary["stuck_dropped"] = stuck.count()
    summary["files_offered"] = offered.count()
    summary["files_skipped"] = summary["files_offered"] - summary["files_staged"]
    if not dry_run and (summary["files_staged"] or summary["stuck_dropped"]):
        store.restate("imports", ledger)
    return JobResult(summary, {"staged": staged, "ledger": entries, "stuck": stuck})


def load(
    spark: SparkSession,
    store: Store,
    now: datetime,
    import_id: int | None = None,
    dry_run: bool = False,
) -> JobResult:
    """Load valid staged lines of completed, not yet loaded imports into the stored tables."""
    at = ts(now)
    imports, marks = store.read("imports"), store.read("load_marks")
    todo = imports.where(F.col("status") == "completed" if import_id is None else F.col("id") == import_id)
    todo = todo.select(F.col("id").alias("import_id")).join(marks, "import_id", "left_anti")
    rows = live_staged(store).join(todo, "import_id", "left_semi")
    kept = stored(load_ops.kept_lines(rows), "kept-lines")
    new = load_ops.numbered_rows(
        kept, store.read("customers"), store.read("units"), tasks_of(store), store.read("phones"), store.read("addresses")
    )
    new = {name: df.withColumn("created_at", at) for name, df in new.items()}
    new["customers"] = new["customers"].withColumn("updated_at", at)
    new["tasks"] = new["tasks"].withColumn("updated_at", at).withColumn("extracted", F.lit(False))
    loaded = kept.groupBy("file").agg(F.count(F.lit(1)).alias("rows_loaded"))
    new_marks = (
        rows.select("import_id", "file").distinct().join(loaded, "file", "left")
        .select("import_id", at.alias("processed_at"), F.coalesce("rows_loaded", F.lit(0)).alias("rows_loaded"))
    )
    stats = {"imports": new_marks.count()}
    if dry_run or not stats["imports"]:
        return JobResult({name: df.count() for name, df in new.items()} | stats, new | {"marks": new_marks})
    for name, df in new.items():
        written = Observation()  # counts the rows while they are written
        store.append("tasks_open" if name == "tasks" else name, df.observe(written, F.count(F.lit(1)).alias("rows")))
        stats[name] = written.get["rows"]
    store.append("load_marks", new_marks)
    return JobResult(stats, new | {"marks": new_marks})


def processed_stamps(store: Store) -> DataFrame:
    """Every staged line with ``processed_at`` (null until its import is loaded; invalid lines stay null)."""
    marks = store.read("load_marks").select("import_id", F.col("processed_at").alias("_loaded_at"))
    rows = live_staged(store).join(marks, "import_id", "left")
    return rows.select(
        "import_id", "file", "row_idx", F.when(F.col("status") == "valid", F.col("_loaded_at")).alias("processed_at")
    )


def batch_name(now: datetime, seq: int = 0) -> str:
    return f"batch_{now:%Y%m%d_%H%M%S}_{seq:02d}"


def claim(spark: SparkSession, store: Store, claimed: DataFrame, now: datetime) -> DataFrame:
    """Mark tasks ``processing`` and store their manifests, which are returned.

    ``claimed`` has ``task_id``, ``tax_id``, ``unit_no``, ``status_before``, ``batch`` and ``claim_pos``.
    """
    store.restate("tasks_open", queue_ops.apply_claim(open_tasks(store), claimed, ts(now)), claimed.select(F.col("task_id").alias("id")))
    manifests = stored(files.manifest_frame(claimed, now.isoformat(), False), "manifests")
    store.append("manifests", manifests)
    return manifests


def claim_batch(
    spark: SparkSession,
    store: Store,
    n: int,
    now: datetime,
    out_dir: str,
    dry_run: bool = False,
    seq: int = 0,
) -> JobResult:
    """Claim the oldest ``n`` pending tasks with a stored installation.

    Marks the tasks ``processing`` first, then stores the manifest and writes
    ``<out_dir>/<batch>/batch.csv`` (``CPF;UC``) and the manifest under
    ``<out_dir>/<batch>/manifest``: the robot never gets a task that isn't claimed, and a claim whose
    files were never written expires. An empty queue gives no files.
    """
    cand = queue_ops.oldest_candidates(open_tasks(store), store.read("customers"), store.read("units"), n).select(
        F.col("id").alias("task_id"), "tax_id", "unit_no", "updated_at", F.col("status").alias("status_before")
    )
    order = [F.col("updated_at"), F.col("task_id")]
    name = batch_name(now, seq)
    # the claim is at most n rows, so numbering it in one window is bounded
    claimed = cand.orderBy(*order).limit(n).withColumn("claim_pos", F.row_number().over(Window.orderBy(*order)))
    claimed = stored(claimed.withColumns({"claimed_at": ts(now), "batch": F.lit(name)}), "claim")
    counts = {r["status_before"]: r["n"] for r in claimed.groupBy("status_before").agg(F.count(F.lit(1)).alias("n")).collect()}
    stats = {"batch": name, "claimed": sum(counts.values())}
    if dry_run:
        return JobResult(stats, {"claimed": claimed, "manifest": files.manifest_frame(claimed, now.isoformat(), True)})
    folder = f"{out_dir.rstrip('/')}/{name}"
    if stats["claimed"]:
        files.write_manifests(claim(spark, store, claimed, now), f"{folder}/manifest")
        files.export_batch(claimed, f"{folder}/batch.csv")
    return JobResult(stats | {"by_status": counts, "folder": folder}, {"claimed": claimed})


def claim_queue(spark: SparkSession, store: Store, n: int, now: datetime, out_dir: str) -> JobResult:
    """Claim every pending task with a stored installation, oldest first, in batches of ``n``.

    All batches are numbered and written in one go, under ``<out_dir>/batches`` and
    ``<out_dir>/manifests``, however long the queue is.
    """
    cand = queue_ops.candidates(open_tasks(store), store.read("customers"), store.read("units"))
    placed = with_ordinal(cand.select("updated_at", F.col("id").alias("task_id"), "tax_id", "unit_no", F.col("status").alias("status_before")), ["updated_at", "task_id"], start=0)
    name = F.format_string(f"batch_{now:%Y%m%d_%H%M%S}_%02d", F.floor(F.col("ordinal") / n))
    claimed = stored(placed.withColumns({"batch": name, "claim_pos": F.col("ordinal") % n + 1}), "claim")
    stats = {"claimed": claimed.count()}
    if stats["claimed"]:
        files.write_manifests(claim(spark, store, claimed, now), f"{out_dir.rstrip('/')}/manifests")
        files.by_batch(claimed, "claim_pos", {"CPF": "tax_id", "UC": "unit_no"}, f"{out_dir.rstrip('/')}/batches")
    return JobResult(stats, {"claimed": claimed})


def answer_leads(spark: SparkSession, store: Store, lines: DataFrame, portal: DataFrame, now: datetime, out_dir: str, n: int = queue_ops.DEFAULT_CLAIM_SIZE) -> JobResult:
    """Take new lead files the whole way: stage, load, claim, look up in ``portal``, apply and report.

    Batches, manifests and answers are exchanged as files under ``out_dir``, as with a
    lookup robot. ``answers`` has every valid pair of the new files with its answer. A
    second run finds no new files.
    """
    nothing = spark.createDataFrame([], ANSWERS)
    staged, loaded = stage(spark, store, lines, now), load(spark, store, now)
    apply_results(spark, store, nothing, now)  # old claims return to the queue
    claimed = claim_queue(spark, store, n, now, out_dir)
    answers = nothing
    if claimed.stats["claimed"]:
        shown = result_ops.portal_answers(portal).select("tax_id", "unit_no", "answer.*")
        found = claimed.frames["claimed"].join(shown, ["tax_id", "unit_no"])
        files.by_batch(found, "claim_pos", files.RESULT_COLUMNS, f"{out_dir.rstrip('/')}/results")
        answers = files.read_result_files(spark, f"{out_dir.rstrip('/')}/results")
    applied = apply_results(spark, store, answers, now)
    refresh_reports(spark, store)

    key = ["tax_id", "unit_no"]
    pairs = staged.frames["staged"].where("status = 'valid'").groupBy(F.col("tax_key").alias("tax_id"), F.col("unit_key").alias("unit_no")).agg(F.min("file").alias("file"))
    tasks = claimed.frames["claimed"].select("task_id", *key)
    outcomes = applied.frames["answered"].join(tasks, F.col("answered_task") == F.col("task_id")).groupBy(*key).agg(F.min(F.struct("response_id", "status", "partner_no")).alias("answer"))
    queued = loaded.frames["tasks"].select(F.col("id").alias("task_id")).join(tasks, "task_id").select(*key, F.lit(True).alias("queued")).distinct()
    result = pairs.join(outcomes, key, "left").join(queued, key, "left").select(
        F.col("tax_id").alias("tax_key"), F.col("unit_no").alias("unit_key"), "file", F.coalesce("queued", F.lit(False)).alias("queued"), "answer.response_id", "answer.status", "answer.partner_no"
    )
    return JobResult(staged.stats | {"tasks": loaded.stats["tasks"]} | claimed.stats | {"applied": applied.stats["applied"]}, {"answers": result})


def apply_results(
    spark: SparkSession,
    store: Store,
    answers: DataFrame,
    now: datetime,
    dry_run: bool = False,
    ttl: timedelta | None = queue_ops.DEFAULT_TTL,
    requeue: bool = True,
) -> JobResult:
    """Apply answer lines (``answers`` layout) to claimed tasks.

    Appends one classified row per answered processing task, returns answered
    originals to the back of the queue (or, with ``requeue=False``, drops them,
    so that a pair is looked up once), expires claims older than ``ttl`` (none with
    ``ttl=None``, while more answers are to come), and archives the answer lines and manifests under their batch stamp. The history
    names the claim that each row answers: a rerun after an interruption releases
    such claims instead of answering them again.
    """
    at = ts(now)
    manifests, tasks, waiting = store.read("manifests"), tasks_of(store), open_tasks(store)
    claims = waiting.where(F.col("status") == "processing").select(F.col("id").alias("answered_task"), F.col("updated_at").alias("claimed_at"))
    recorded = claims.join(store.read("tasks_done").select(*claims.columns), claims.columns, "left_semi")
    live = waiting.join(recorded.select(F.col("answered_task").alias("id")), "id", "left_anti")
    first = result_ops.first_answers(result_ops.correlate(answers, manifests), live)
    first = first.withColumnRenamed("task_id", "answered_task").join(claims, "answered_task")
    appended = numbered_after(first, ["answered_task"], highest(tasks, "id")).withColumn("extracted", F.lit(False))
    for column in ("created_at", "updated_at", "extracted_at"):
        appended = appended.withColumn(column, at)
    answered = appended.select("answered_task").unionByName(recorded.select("answered_task")).distinct()
    marked = waiting.join(answered.select(F.col("answered_task").alias("id"), F.lit(True).alias("_answered")), "id", "left")
    is_answered = F.coalesce("_answered", F.lit(False))
    too_old = F.lit(None).cast("timestamp_ntz") if ttl is None else at - F.expr(f"INTERVAL {int(ttl.total_seconds())} SECONDS")
    is_expired = ~is_answered & (F.col("status") == "processing") & F.coalesce(F.col("updated_at") < too_old, F.lit(False))
    back = is_answered | is_expired
    queue = (marked if requeue else marked.where(~is_answered)).withColumns(
        {"status": F.when(back, F.lit("pending")).otherwise(F.col("status")), "updated_at": F.when(back, at).otherwise(F.col("updated_at"))}
    )
    rows = appended.select(*TASKS.names)
    frames = {"appended": rows, "answered": appended}
    stats = result_ops.apply_stats(answers, manifests, tasks).first().asDict()
    stats |= {"expired": marked.where(is_expired).count(), "appended": appended.count()}
    if dry_run:
        return JobResult(stats, frames | {"queue": queue.select(*TASKS.names)})
    if stats["appended"]:
        store.append("tasks_done", appended.where(~is_open()))
    if stats["expired"] or not answered.isEmpty():
        changed = marked.where(back).select("id").unionByName(rows.where(is_open()).select("id"))
        store.restate("tasks_open", queue.select(*TASKS.names).unionByName(rows.where(is_open())), changed)
    archive(store, answers, manifests)
    return JobResult(stats, frames)


def archive(store: Store, answers: DataFrame, manifests: DataFrame) -> None:
    """Add answer lines and their batches' manifests to the archive, each line once.

    A batch may be applied in parts: lines archived before stay, and lines that a
    rerun brings again are not added twice. Lines without a stamp are kept too.
    """
    lines = answers.withColumn("batch", result_ops.batch_of_file(F.col("file"))).withColumn(
        "stamp", result_ops.batch_stamp(F.col("batch"))
    )
    store.append("archived_answers", lines.join(store.read("archived_answers"), ["file", "row_idx"], "left_anti"))
    new = manifests.join(lines, "batch", "left_semi").join(store.read("archived_manifests"), "batch", "left_anti")
    store.append("archived_manifests", new.withColumn("stamp", result_ops.batch_stamp(F.col("batch"))))


def new_import_counts(store: Store) -> DataFrame:
    """Counts of the imports that no refresh has counted yet; only their partitions of the staged rows are read."""
    new = stored(report_ops.new_imports(store.read("imports"), store.read("import_counts")), "new-imports")
    first, last = new.agg(F.min("import_id"), F.max("import_id")).first()
    lines = store.read("staged_rows").where(F.col("import_id").between(first, last) if first is not None else F.lit(False))
    return stored(report_ops.import_counts(new, lines.join(new.select("import_id"), "import_id", "left_semi")), "import-counts")


def refresh_reports(
    spark: SparkSession, store: Store, export_dir: str | None = None, dry_run: bool = False
) -> JobResult:
    """Rebuild the daily, per-file and coverage reports; optionally export them as JSON.

    The lines of an import are read by the first refresh after it; later ones use the stored counts.
    """
    tasks, staged, ledger = tasks_of(store), live_staged(store), store.read("imports")
    new = new_import_counts(store)
    counts = store.read("import_counts").unionByName(new)
    per_file = counts.groupBy("file").agg(*[F.sum(c).alias(c) for c in ("rows_valid", "tax_ids", "pairs")])
    stats = checkpointed(report_ops.stats_from_counts(ledger, per_file))
    if not dry_run:
        store.append("import_counts", new)
    totals = report_ops.totals_from_stats(stats, tasks).first().asDict()
    built = {
        "daily_agg": report_ops.daily_agg(tasks, store.read("responses")),
        "file_agg": report_ops.file_agg(ledger, staged, tasks, stats, totals),
        "coverage_agg": report_ops.coverage_agg(ledger, staged, tasks, stats, totals),
    }
    if not dry_run:
        for name, df in built.items():
            store.restate(name, df)
        built = {name: store.read(name) for name in built}
        if export_dir:
            for name, df in built.items():
                df.write.mode("errorifexists").json(f"{export_dir.rstrip('/')}/{name}")
    return JobResult({k: v.count() for k, v in built.items()}, built)


def delete_customers_cascade(spark: SparkSession, store: Store, tax_id: str, dry_run: bool = False) -> JobResult:
    """Delete the customers with ``tax_id`` and everything that depends on them."""
    customers = store.read("customers")
    doomed = customers.where(F.col("tax_id") == tax_id)
    units, phones, addresses = store.read("units"), store.read("phones"), store.read("addresses")
    after = catalog_ops.delete_customers(doomed, units, open_tasks(store), phones, addresses)
    done = catalog_ops.delete_customers(doomed, units, store.read("tasks_done"), phones, addresses)
    tables = {
        "tasks_open": after["tasks"],
        "tasks_done": done["tasks"],
        "phones": after["phones"],
        "addresses": after["addresses"],
        "units": after["units"],
        "customers": customers.join(doomed.select("id"), "id", "left_anti"),
    }
    if not dry_run:
        for name, df in tables.items():
            store.restate(name, df)
    return JobResult({}, tables)


def erase_inactive_persons(spark: SparkSession, root: str, out_dir: str, before: datetime) -> JobResult:
    """Write the twelve tables that hold persons to ``out_dir``, without those who were not active since ``before``.

    ``root`` has one ``<table>.parquet`` per table, and so has ``out_dir`` afterwards.
    """
    tables = {name: read_table(spark, root, name) for name in (*erasure.OWNED, *erasure.NAMED, "manifests")}
    doomed = stored(erasure.inactive_customers(tables["customers"], tables["tasks"], ts(before)), "inactive-customers")
    for name, rows in erasure.without_persons(tables, doomed).items():
        rows.write.mode("errorifexists").parquet(f"{out_dir.rstrip('/')}/{name}.parquet")
    return JobResult({"customers": doomed.count()}, {"removed": erasure.removed_rows(tables, doomed)})


def delete_imports(spark: SparkSession, store: Store, before: datetime, dry_run: bool = False) -> JobResult:
    """Delete the imports created before a time together with their staged rows and load marks."""
    marks = store.read("load_marks")
    staged = store.read("staged_rows").join(marks.select("import_id", "processed_at"), "import_id", "left")
    left = catalog_ops.delete_imports(ts(before), store.read("imports"), staged)
    deleted = checkpointed(left["deleted"])
    if not dry_run:
        store.restate("staged_rows", left["staged_rows"])
        store.restate("load_marks", marks.join(deleted, "import_id", "left_anti"))
        store.restate("import_counts", store.read("import_counts").join(deleted, "import_id", "left_anti"))
        store.restate("imports", left["imports"])
    return JobResult({"imports": deleted.count()}, {"deleted": deleted})


def repair_task_states(spark: SparkSession, store: Store, dry_run: bool = False) -> JobResult:
    """Reset non-pending rows without a response to pending (they move to the open rows)."""
    waiting, done = open_tasks(store), repair_states(store.read("tasks_done"))
    if not dry_run:
        moved = done.where(is_open()).select(*TASKS.names).join(waiting.select("id"), "id", "left_anti")
        store.restate("tasks_open", repair_states(waiting).unionByName(moved))
        store.restate("tasks_done", done.where(~is_open()))
    return JobResult({}, {"tasks": repair_states(waiting).unionByName(done.select(*TASKS.names))})


def upsert_responses(spark: SparkSession, store: Store, seed: DataFrame | None = None, dry_run: bool = False) -> JobResult:
    """Insert or overwrite answer-catalogue rows by id (the seed catalogue by default)."""
    merged = catalog_ops.upsert_responses(store.read("responses"), seed if seed is not None else catalog_ops.seed_responses(spark))
    if not dry_run:
        store.restate("responses", merged)
    return JobResult({"rows": merged.count()}, {"responses": merged})
