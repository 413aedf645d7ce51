"""Streams resume after a stop and end equal to their batch forms."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from leadflow.operators import queue, reports, results, staging
from leadflow.schemas import ANSWERS, LEAD_ROWS, MANIFESTS, TASKS
from leadflow.session import ts
from leadflow.sources.tables import Tables
from leadflow.streaming import daily, leads
from leadflow.streaming import results as stream_results
from leadflow.streaming.common import stream_folder
from leadflow.testing import spark_rows

NOW = datetime(2024, 7, 1)


def split_by(df, column, folder, values):
    """Write one parquet file per value of ``column`` into ``folder`` (arrival units)."""
    for i, v in enumerate(values):
        df.where(F.col(column) == v).coalesce(1).write.parquet(f"{folder}/part{i:03d}")


def test_stage_stream_resumes_without_restaging(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    lines = t.lead_rows
    names = sorted(r.file for r in lines.select("file").distinct().collect())
    inbox, out = str(tmp_path / "inbox"), str(tmp_path / "out")
    split_by(lines, "file", inbox, names[:1])
    leads.stage_stream(spark, stream_folder(spark, inbox, LEAD_ROWS, 1), t.imports, out, ts(NOW))
    split_by(lines, "file", f"{inbox}/later", names[1:])
    # the first file arrives a second time; it must not be staged again
    lines.where(F.col("file") == names[0]).coalesce(1).write.parquet(f"{inbox}/again")
    leads.stage_stream(spark, stream_folder(spark, inbox, LEAD_ROWS, 1), t.imports, out, ts(NOW))
    got = spark_rows(leads.staged_output(spark, out))
    want = spark_rows(staging.staged_rows(lines, t.imports))
    assert got == want


def test_daily_stream_counts_late_rows_after_restart(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    tasks = t.tasks.withColumn("_part", (F.col("id") % 4))
    inbox, out = str(tmp_path / "inbox"), str(tmp_path / "out")
    for p in range(2):
        tasks.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{inbox}/p{p}")
    daily.daily_stream(spark, stream_folder(spark, inbox, TASKS, 1), t.responses, out)
    for p in range(2, 4):
        tasks.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{inbox}/p{p}")
    daily.daily_stream(spark, stream_folder(spark, inbox, TASKS, 1), t.responses, out)
    assert spark_rows(daily.current_daily(spark, out)) == spark_rows(reports.daily_agg(t.tasks, t.responses))


def test_apply_stream_matches_batch_apply(spark, sf001, tmp_path):
    """Lines arrive in an order and in parts that have nothing to do with their files."""
    t = Tables(spark, sf001)
    answers = t.answers.withColumn("_part", F.pmod(F.xxhash64("file", "row_idx"), F.lit(5)))
    inbox, out = str(tmp_path / "inbox"), str(tmp_path / "out")
    for part in range(5):
        answers.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(f"{inbox}/part{part}")
    for _ in range(2):  # the second run finds nothing new
        stream_results.apply_stream(spark, stream_folder(spark, inbox, ANSWERS, 2), t.manifests, t.tasks, out, NOW)
    assert spark_rows(stream_results.appended_output(spark, out)) == spark_rows(results.appended_results(t.answers, t.manifests, t.tasks, ts(NOW)))
    answered = stream_results.appended_output(spark, out).selectExpr("task_id AS id")
    unanswered = t.tasks.join(answered, "id", "left_anti")
    assert spark_rows(stream_results.expired_output(spark, out)) == spark_rows(queue.expired_claims(unanswered, ts(NOW)))
    assert stream_results.archived_answers(spark, out).count() == t.answers.count()


def test_claims_settle_once_and_expire_when_their_time_is_up(spark, tmp_path):
    """Made-up claims: one answered twice, one answered after the first run, one never."""
    first, out, inbox = datetime(2024, 1, 1, 10), str(tmp_path / "out"), str(tmp_path / "inbox")
    name = "batch_20240101_100000_00"
    tasks = spark.createDataFrame([(i, i, None, None, None, "processing", False, first, first, None) for i in (1, 2, 3)], TASKS)
    manifests = spark.createDataFrame([(name, "", 3, False, [(i, f"{i}", f"{i}", "pending") for i in (1, 2, 3)])], MANIFESTS)

    def run(lines, minutes):
        rows = [(f"results/{name}.csv", row_idx, f"{i}", f"{i}", partner, "S", "") for row_idx, i, partner in lines]
        for row in rows:
            spark.createDataFrame([row], ANSWERS).coalesce(1).write.mode("append").parquet(inbox)
        stream_results.apply_stream(spark, stream_folder(spark, inbox, ANSWERS, 1), manifests, tasks, out, first + timedelta(minutes=minutes))
        appended = sorted((r.task_id, r.partner_no, r.recorded_at.minute) for r in stream_results.appended_output(spark, out).collect())
        return appended, [r.task_id for r in stream_results.expired_output(spark, out).collect()]

    assert run([(5, 1, "late"), (2, 1, "early")], 10) == ([(1, "early", 10)], [])
    assert run([(0, 1, "again"), (7, 2, "two")], 20) == ([(1, "early", 10), (2, "two", 20)], [])
    assert run([], 121) == ([(1, "early", 10), (2, "two", 20)], [3])
    with pytest.raises(ValueError, match="before an earlier run"):
        run([], 30)


def test_many_claims_share_a_state(spark, tmp_path):
    """Made-up claims with long ids, every other one answered and some without an installation."""
    claimed, out, name, far = datetime(2024, 1, 1, 10), str(tmp_path / "out"), "batch_20240101_100000_00", 2**60 + 1
    ids = [far + i for i in range(3000)]
    tasks = spark.createDataFrame([(i, i + 1, None if i % 3 else i + 2, None, None, "processing", False, claimed, claimed, None) for i in ids], TASKS)
    manifests = spark.createDataFrame([(name, "", len(ids), False, [(i, f"{i - far}", "1", "pending") for i in ids])], MANIFESTS)
    lines = [(f"results/{name}.csv", i - far, f"{i - far}", "1", f"{i - far}", "S", "") for i in ids[::2]]
    spark.createDataFrame(lines, ANSWERS).write.parquet(str(tmp_path / "inbox"))
    stream_results.apply_stream(spark, stream_folder(spark, str(tmp_path / "inbox"), ANSWERS), manifests, tasks, out, claimed + timedelta(minutes=5))
    found = sorted((r.task_id, r.customer_id, r.unit_id, r.partner_no) for r in stream_results.appended_output(spark, out).collect())
    assert found == [(i, i + 1, None if i % 3 else i + 2, f"{i - far}") for i in ids[::2]]
    assert 0 < spark.read.format("statestore").load(f"{out}/checkpoint").count() <= 1024


def test_replayed_micro_batch_replaces_its_output(spark, tmp_path):
    from leadflow.streaming.common import all_output, earlier_output, write_batch_output

    folder = str(tmp_path / "out")
    schema = "k long"
    write_batch_output(spark.createDataFrame([(1,), (2,)], schema), folder, 0)
    write_batch_output(spark.createDataFrame([(3,)], schema), folder, 1)
    # micro-batch 1 runs again after a crash, with a different result
    write_batch_output(spark.createDataFrame([(4,), (5,)], schema), folder, 1)
    from pyspark.sql.types import LongType, StructField, StructType

    st = StructType([StructField("k", LongType())])
    assert sorted(r.k for r in all_output(spark, folder, st).collect()) == [1, 2, 4, 5]
    assert sorted(r.k for r in earlier_output(spark, folder, st, 1).collect()) == [1, 2]


def test_csv_lead_stream_stages_each_file_once(spark, tmp_path):
    from leadflow.sources import files

    # made-up lead lines for the test
    header = "Nome;CPF/CNPJ;Unidade (consumidora);Estado;DDD1;Telefone 1"
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "leads_a.csv").write_text(f"{header}\nAna;123;4001;sp;11;98765-4321\nBia;abc;;RS;;\n", encoding="utf-8")
    (inbox / "leads_b.csv").write_text(f"{header}\nCai;456.0;40-02.0;S.P.;;3234-5678\n", encoding="utf-8")
    empty = spark.createDataFrame([], "id long, filename string, status string")
    out = str(tmp_path / "out")
    cols = header.split(";")
    leads.stage_stream(spark, leads.lead_csv_stream(spark, str(inbox), cols, 1), empty, out, ts(NOW))
    (inbox / "leads_c.csv").write_text(f"{header}\nDan;789;4003;MG;21;99999-0000\nNA;1;4004;;;\n", encoding="utf-8")
    leads.stage_stream(spark, leads.lead_csv_stream(spark, str(inbox), cols, 1), empty, out, ts(NOW))
    got = spark_rows(leads.staged_output(spark, out))
    want = spark_rows(staging.staged_rows(files.read_lead_files(spark, str(inbox)), empty))
    assert got == want and sum(got.values()) == 5


def test_streams_into_store_match_batch_jobs(spark, tmp_path):
    from datetime import datetime as dt

    from leadflow.plans import jobs
    from leadflow.streaming import store_jobs

    from .test_jobs import LEAD_FILE, TAX_A, UNIT_A, answers_frame, new_store, write_leads

    store = new_store(spark, tmp_path)
    inbox = write_leads(tmp_path / "leads", "leads_a.csv", LEAD_FILE)
    header = LEAD_FILE.splitlines()[0].split(";")
    stream = leads.lead_csv_stream(spark, inbox, header, 1)
    store_jobs.stage_into_store(spark, stream, store, dt(2024, 1, 1, 9), str(tmp_path / "ck1"))
    # the same file again under the same name is not staged twice
    store_jobs.stage_into_store(spark, leads.lead_csv_stream(spark, inbox, header, 1), store, dt(2024, 1, 1, 9), str(tmp_path / "ck2"))
    assert store.read("imports").count() == 1 and store.read("staged_rows").count() == 5
    jobs.load(spark, store, dt(2024, 1, 1, 9, 30))
    claim = jobs.claim_batch(spark, store, 10, dt(2024, 1, 1, 10), str(tmp_path / "batches"))
    answers = answers_frame(spark, claim.stats["batch"], [(TAX_A, UNIT_A, "700123", "S", "")])
    answers.coalesce(1).write.parquet(str(tmp_path / "answers" / "a"))
    store_jobs.apply_into_store(
        spark, stream_folder(spark, str(tmp_path / "answers"), ANSWERS, 1), store, dt(2024, 1, 1, 10, 5), str(tmp_path / "ck3")
    )
    statuses = sorted(r.status for r in jobs.tasks_of(store).collect())
    assert statuses == ["active", "pending", "processing"]


def test_stream_into_store_answers_old_claims(spark, tmp_path):
    """Made-up answers to tasks claimed three hours earlier arrive one by one; none may expire before."""
    from leadflow.plans import jobs
    from leadflow.streaming import store_jobs

    from .test_jobs import TAX_A, TAX_B, UNIT_A, UNIT_B, answers_frame, staged_and_loaded

    store = staged_and_loaded(spark, tmp_path)
    claim = jobs.claim_batch(spark, store, 10, datetime(2024, 1, 1, 10), str(tmp_path / "batches"))
    answers = answers_frame(spark, claim.stats["batch"], [(TAX_A, UNIT_A, "1", "S", ""), (TAX_B, UNIT_B, "2", "S", "")])
    split_by(answers, "row_idx", str(tmp_path / "answers"), [0, 1])
    stream = stream_folder(spark, str(tmp_path / "answers"), ANSWERS, 1)
    store_jobs.apply_into_store(spark, stream, store, datetime(2024, 1, 1, 13), str(tmp_path / "checkpoint"))
    assert sorted(r.partner_no for r in store.read("tasks_done").collect()) == ["1", "2"]
