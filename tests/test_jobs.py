"""Pipeline jobs on small inputs built here.

All names, tax ids, installation numbers, phones and answers are made up for
the tests.
"""

from datetime import datetime

from pyspark.sql import functions as F

from leadflow.operators import reports
from leadflow.operators.catalog import seed_responses
from leadflow.plans import jobs
from leadflow.schemas import ANSWERS, TASKS
from leadflow.sources import files
from leadflow.sources.store import Slicing

LEAD_FILE = """Nome;CPF/CNPJ;Cidade;Estado;End Logradouro;CEP;Unidade (consumidora);DDD1;Telefone 1
Pessoa A;1234567890;Cidade X;sp;Rua Um 10;13000-000;4001;11;98765-4321
Pessoa A bis;01234567890;Cidade X;SP;Rua Dois 5;13000-001;4001;11;3234-5678
Pessoa B;222.0;Cidade Y;RS;;;4002;;
Empresa C;12345678000199;Cidade Y;RS;Rua Tres;;4003;;
Pessoa D;333;Cidade Y;RS;Rua Quatro;;;;
"""

TAX_A, UNIT_A = "01234567890", "0000004001"
TAX_B, UNIT_B = "00000000222", "0000004002"


def write_leads(folder, name="leads_20240101.csv", text=LEAD_FILE):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text(text, encoding="utf-8")
    return str(folder)


def new_store(spark, tmp_path):
    return jobs.create_store(spark, str(tmp_path / "store"), seed_responses(spark))


def staged_and_loaded(spark, tmp_path):
    store = new_store(spark, tmp_path)
    lines = files.read_lead_files(spark, write_leads(tmp_path / "leads"))
    jobs.stage(spark, store, lines, datetime(2024, 1, 1, 9, 0))
    jobs.load(spark, store, datetime(2024, 1, 1, 9, 30))
    return store


def test_lead_file_reads_with_line_positions(spark, tmp_path):
    lines = files.read_lead_files(spark, write_leads(tmp_path / "leads"))
    rows = sorted(lines.select("file", "row_idx", "raw_tax_id", "area1", "phone5").collect())
    assert [r.row_idx for r in rows] == [0, 1, 2, 3, 4]
    assert rows[0].file == "leads_20240101.csv" and rows[0].raw_tax_id == "1234567890"
    assert rows[0].area1 == "11" and rows[0].phone5 is None


def test_stage_then_load_sample(spark, tmp_path):
    store = new_store(spark, tmp_path)
    lines = files.read_lead_files(spark, write_leads(tmp_path / "leads"))
    staged = jobs.stage(spark, store, lines, datetime(2024, 1, 1, 9, 0))
    assert (staged.stats["rows"], staged.stats["rows_valid"], staged.stats["rows_invalid"]) == (5, 3, 2)
    loaded = jobs.load(spark, store, datetime(2024, 1, 1, 9, 30))
    assert {k: loaded.stats[k] for k in ("customers", "units", "tasks", "phones", "addresses")} == {
        "customers": 2, "units": 2, "tasks": 2, "phones": 1, "addresses": 1,
    }
    assert sorted(r.tax_id for r in store.read("customers").collect()) == [TAX_B, TAX_A]
    phone = store.read("phones").collect()[0]
    assert (phone.number, phone.kind) == (11987654321, "mobile")
    assert {r.status for r in jobs.open_tasks(store).collect()} == {"pending"}


def stored_files(store):
    return {name: sorted(store.read(name).inputFiles()) for name in store.schemas}


def test_rerun_and_dry_run_change_nothing(spark, tmp_path):
    store = staged_and_loaded(spark, tmp_path)
    before = stored_files(store)
    lines = files.read_lead_files(spark, str(tmp_path / "leads"))
    again = jobs.stage(spark, store, lines, datetime(2024, 1, 2))
    assert again.stats["files_staged"] == 0
    reload = jobs.load(spark, store, datetime(2024, 1, 2))
    assert reload.stats["imports"] == 0
    assert stored_files(store) == before
    write_leads(tmp_path / "leads", "leads_20240102.csv", LEAD_FILE.replace("4002", "4009"))
    lines = files.read_lead_files(spark, str(tmp_path / "leads"))
    dry = jobs.stage(spark, store, lines, datetime(2024, 1, 2), dry_run=True)
    assert dry.stats["files_staged"] == 1 and stored_files(store) == before


def test_stuck_import_is_staged_again(spark, tmp_path):
    store = new_store(spark, tmp_path)
    stuck = spark.createDataFrame(
        [(7, "leads_20240101.csv", "tasks", "processing", None, datetime(2024, 1, 1), datetime(2024, 1, 1), None, None, None, None, None, None)],
        store.schemas["imports"],
    )
    store.restate("imports", stuck)
    lines = files.read_lead_files(spark, write_leads(tmp_path / "leads"))
    res = jobs.stage(spark, store, lines, datetime(2024, 1, 1, 9, 0))
    assert res.stats["stuck_dropped"] == 1 and res.stats["files_staged"] == 1
    ledger = store.read("imports").collect()
    assert [(r.id, r.status) for r in ledger] == [(8, "completed")]


def answers_frame(spark, batch, rows):
    data = [(f"results/{batch}.csv", i, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, ANSWERS)


def test_two_cycle_scenario(spark, tmp_path):
    store = staged_and_loaded(spark, tmp_path)
    claim = jobs.claim_batch(spark, store, 2000, datetime(2024, 1, 1, 10, 0), str(tmp_path / "batches"))
    assert claim.stats["claimed"] == 2
    batch = claim.stats["batch"]
    exported = spark.read.option("sep", ";").option("header", "true").csv(f"{tmp_path}/batches/{batch}/batch.csv")
    assert exported.columns == ["CPF", "UC"] and exported.count() == 2
    answers = answers_frame(
        spark,
        batch,
        [
            (TAX_A, UNIT_A, "700123", "S", ""),
            (TAX_A, UNIT_A, "", "N", "Installation inactive"),
            ("99999999999", "0000009999", "", "N", ""),
        ],
    )
    applied = jobs.apply_results(spark, store, answers, datetime(2024, 1, 1, 10, 5))
    assert (applied.stats["applied"], applied.stats["ignored"], applied.stats["unmatched"]) == (1, 1, 1)
    tasks = jobs.tasks_of(store)
    rows = sorted((r.status, str(r.updated_at)) for r in tasks.collect())
    assert rows == [
        ("active", "2024-01-01 10:05:00"),
        ("pending", "2024-01-01 10:05:00"),
        ("processing", "2024-01-01 10:00:00"),
    ]
    again = jobs.apply_results(spark, store, answers, datetime(2024, 1, 1, 10, 6))
    assert again.stats["applied"] == 0 and jobs.tasks_of(store).count() == 3
    empty = spark.createDataFrame([], ANSWERS)
    late = jobs.apply_results(spark, store, empty, datetime(2024, 1, 1, 12, 1))
    assert late.stats["expired"] == 1
    assert {r.status for r in jobs.open_tasks(store).collect()} == {"pending"}
    nxt = jobs.claim_batch(spark, store, 1, datetime(2024, 1, 1, 12, 2), str(tmp_path / "batches"), dry_run=True)
    picked = nxt.frames["claimed"].collect()
    assert [(r.tax_id, r.unit_no) for r in picked] == [(TAX_A, UNIT_A)]


def test_a_claim_rewrites_only_its_slices(spark, tmp_path, monkeypatch):
    """A made-up queue of 40 tasks in slices of 10 ids; the oldest lie in the third slice."""
    monkeypatch.setattr(jobs, "QUEUE", Slicing(10, ("updated_at", "id")))
    store = new_store(spark, tmp_path)
    day = datetime(2024, 1, 1)
    store.restate("customers", spark.range(1).selectExpr("id", f"'{TAX_A}' AS tax_id"))
    store.restate("units", spark.range(1).selectExpr("id", "0L AS customer_id", f"'{UNIT_A}' AS unit_no"))
    rows = [(i, 0, 0, None, None, "pending", False, day, day.replace(day=1 if 20 <= i < 25 else 2), None) for i in range(40)]
    store.restate("tasks_open", spark.createDataFrame(rows, TASKS))
    before = set(store.read("tasks_open").inputFiles())
    jobs.claim_batch(spark, store, 4, datetime(2024, 1, 3, 10), str(tmp_path / "batches"))
    after = set(store.read("tasks_open").inputFiles())
    assert {name.split("slice=")[1][:6] for name in before ^ after} == {"000002"}
    assert sorted(r.id for r in store.read("tasks_open").where("status = 'processing'").collect()) == [20, 21, 22, 23]
    assert store.read("tasks_open").count() == 40
    jobs.apply_results(spark, store, spark.createDataFrame([], ANSWERS), datetime(2024, 1, 3, 12, 1))
    assert set(store.read("tasks_open").inputFiles()) & before == before & after
    assert {r.status for r in store.read("tasks_open").collect()} == {"pending"}


def test_claim_exactly_two_hours_old_stays(spark, tmp_path):
    store = staged_and_loaded(spark, tmp_path)
    jobs.claim_batch(spark, store, 1, datetime(2024, 1, 1, 10, 0), str(tmp_path / "batches"))
    res = jobs.apply_results(spark, store, spark.createDataFrame([], ANSWERS), datetime(2024, 1, 1, 12, 0), dry_run=True)
    assert res.stats["expired"] == 0
    res = jobs.apply_results(spark, store, spark.createDataFrame([], ANSWERS), datetime(2024, 1, 1, 12, 0, 1), dry_run=True)
    assert res.stats["expired"] == 1


def test_result_file_round_trip(spark, tmp_path):
    rows = [(0, TAX_A, UNIT_A, "700123", "S", ""), (1, TAX_B, UNIT_B, "", "N", "Timeout; retry"), (2, TAX_B, UNIT_B, None, None, None)]
    df = spark.createDataFrame(rows, "row_idx long, tax_id string, unit_no string, partner_no string, flag string, error string")
    files.write_results(df, f"{tmp_path}/results/batch_20240101_100000_00.csv")
    back = files.read_result_files(spark, f"{tmp_path}/results")
    got = sorted(tuple(r) for r in back.collect())
    assert got == [
        ("results/batch_20240101_100000_00.csv", 0, TAX_A, UNIT_A, "700123", "S", ""),
        ("results/batch_20240101_100000_00.csv", 1, TAX_B, UNIT_B, "", "N", "Timeout; retry"),
        ("results/batch_20240101_100000_00.csv", 2, TAX_B, UNIT_B, "", "", ""),
    ]


def test_appended_lines_keep_their_order(spark, tmp_path):
    """Made-up answers: the robot's own file, then twenty runs that each add a line."""
    folder, name = tmp_path / "results", "batch_20240101_100000_00.csv"
    folder.mkdir()
    (folder / name).write_text(f"CPF;UC;PN;ATIVO;ERRO\n{TAX_A};{UNIT_A};0;S;\n", encoding="utf-8-sig")
    columns = "row_idx long, tax_id string, unit_no string, partner_no string, flag string, error string"
    for i in range(1, 21):
        files.write_results(spark.createDataFrame([(i, TAX_A, UNIT_A, str(i), "S", "")], columns), f"{folder}/{name}", append=True)
        files.write_results(spark.createDataFrame([(i, TAX_B, UNIT_B, str(i), "S", "")], columns), f"{folder}/other.csv", append=True)
    back = files.read_result_files(spark, str(folder)).orderBy("file", "row_idx").collect()
    assert [(r.file, r.row_idx, r.partner_no) for r in back] == [(f"results/{name}", i, str(i)) for i in range(21)] + [
        ("results/other.csv", i - 1, str(i)) for i in range(1, 21)
    ]


def test_result_file_with_byte_order_mark(spark, tmp_path):
    folder = tmp_path / "results"
    folder.mkdir()
    (folder / "batch_20240101_100000_00.csv").write_text(
        "﻿CPF;UC;PN;ATIVO;ERRO\n123;4001;;N;Installation inactive\n", encoding="utf-8"
    )
    back = files.read_result_files(spark, str(folder)).collect()
    assert [(r.tax_id, r.unit_no, r.flag, r.row_idx) for r in back] == [("123", "4001", "N", 0)]


def test_refresh_and_export(spark, tmp_path):
    store = staged_and_loaded(spark, tmp_path)
    res = jobs.refresh_reports(spark, store, export_dir=str(tmp_path / "export"))
    assert res.stats == {"daily_agg": 0, "file_agg": 1, "coverage_agg": 1}
    row = store.read("file_agg").collect()[0]
    assert (row.rows_in_file, row.tax_ids, row.pairs) == (3, 2, 2)
    assert spark.read.json(str(tmp_path / "export" / "file_agg")).count() == 1


def test_refresh_counts_only_new_imports(spark, tmp_path):
    store = staged_and_loaded(spark, tmp_path)
    jobs.refresh_reports(spark, store)
    assert jobs.new_import_counts(store).count() == 0
    more = write_leads(tmp_path / "leads", "leads_20240102.csv", LEAD_FILE + "Pessoa E;444;Cidade Z;SP;Rua Um;;4009;;\n")
    write_leads(tmp_path / "leads", "leads_20240103.csv", "\n".join(LEAD_FILE.splitlines()[:1] + ["Pessoa F;x;;;;;;;"]) + "\n")
    jobs.stage(spark, store, files.read_lead_files(spark, more), datetime(2024, 1, 2))
    assert sorted((r.file, r.rows_valid, r.tax_ids, r.pairs) for r in jobs.new_import_counts(store).collect()) == [
        ("leads_20240102.csv", 4, 3, 3), ("leads_20240103.csv", 0, 0, 0)
    ]
    for _ in range(2):
        jobs.refresh_reports(spark, store)
        rebuilt = reports.file_agg(store.read("imports"), jobs.live_staged(store), jobs.tasks_of(store))
        assert sorted(store.read("file_agg").collect()) == sorted(rebuilt.collect())
        assert store.read("import_counts").count() == 3
    jobs.delete_imports(spark, store, datetime(2024, 1, 2))
    assert sorted(r.file for r in store.read("import_counts").collect()) == ["leads_20240102.csv", "leads_20240103.csv"]


def test_load_reports_the_rows_it_wrote(spark, tmp_path):
    store = new_store(spark, tmp_path)
    jobs.stage(spark, store, files.read_lead_files(spark, write_leads(tmp_path / "leads")), datetime(2024, 1, 1))
    planned = jobs.load(spark, store, datetime(2024, 1, 1), dry_run=True).stats
    loaded = jobs.load(spark, store, datetime(2024, 1, 1)).stats
    assert loaded == planned and loaded["customers"] == store.read("customers").count() == 2
    write_leads(tmp_path / "leads", "again.csv")
    jobs.stage(spark, store, files.read_lead_files(spark, str(tmp_path / "leads")), datetime(2024, 1, 2))
    assert jobs.load(spark, store, datetime(2024, 1, 2)).stats == dict.fromkeys(loaded, 0) | {"imports": 1}


def test_cascade_and_repair(spark, tmp_path):
    store = staged_and_loaded(spark, tmp_path)
    jobs.delete_customers_cascade(spark, store, TAX_B)
    assert [r.tax_id for r in store.read("customers").collect()] == [TAX_A]
    assert store.read("units").count() == 1 and jobs.tasks_of(store).count() == 1
    broken = store.read("tasks_open").withColumn("status", F.lit("active")).withColumn("response_id", F.lit(None).cast("int"))
    store.restate("tasks_open", store.read("tasks_open").limit(0))
    store.append("tasks_done", broken)
    jobs.repair_task_states(spark, store)
    assert [r.status for r in jobs.open_tasks(store).collect()] == ["pending"] and store.read("tasks_done").count() == 0


def test_interrupted_apply_is_completed_by_a_rerun(spark, tmp_path):
    """The answers were stored, but the claims not yet released."""
    store = staged_and_loaded(spark, tmp_path)
    claim = jobs.claim_batch(spark, store, 2, datetime(2024, 1, 1, 10, 0), str(tmp_path / "batches"))
    claimed = jobs.open_tasks(store)
    answers = answers_frame(spark, claim.stats["batch"], [(TAX_A, UNIT_A, "77", "S", "")])
    jobs.apply_results(spark, store, answers, datetime(2024, 1, 1, 10, 5))
    store.restate("tasks_open", claimed)
    again = jobs.apply_results(spark, store, answers, datetime(2024, 1, 1, 10, 6))
    assert again.stats["appended"] == 0 and store.read("tasks_done").count() == 1
    assert sorted(r.status for r in jobs.open_tasks(store).collect()) == ["pending", "processing"]


def test_unfinished_folder_is_ignored(spark, tmp_path):
    store = staged_and_loaded(spark, tmp_path)
    before = sorted(store.read("customers").collect())
    (tmp_path / "store" / "customers" / "since=00000009").mkdir()
    assert sorted(store.read("customers").collect()) == before


def test_upsert_responses_job(spark, tmp_path):
    from leadflow.schemas import RESPONSES

    # a made-up catalogue with a stale message and an extra code
    old = spark.createDataFrame([(1, "old text", "active"), (9, "Extra code", "inactive")], RESPONSES)
    store = jobs.create_store(spark, str(tmp_path / "store"), old)
    res = jobs.upsert_responses(spark, store)
    rows = {r.id: (r.message, r.status) for r in store.read("responses").collect()}
    assert res.stats["rows"] == 5 and rows[1] == ("Installation active", "active") and rows[9] == ("Extra code", "inactive")


def test_content_identity_skips_a_renamed_copy(spark, tmp_path):
    store = new_store(spark, tmp_path)
    folder = tmp_path / "leads"
    write_leads(folder, "leads_20240101.csv")
    jobs.stage(spark, store, files.read_lead_files(spark, str(folder)), datetime(2024, 1, 1), identity="content")
    # the same content arrives again under another name, next to a changed file
    write_leads(folder, "leads_copy.csv")
    write_leads(folder, "leads_changed.csv", LEAD_FILE.replace("Rua Um 10", "Rua Um 11"))
    lines = files.read_lead_files(spark, str(folder))
    by_content = jobs.stage(spark, store, lines, datetime(2024, 1, 2), dry_run=True, identity="content")
    assert by_content.stats["files_staged"] == 1
    assert [r.filename for r in by_content.frames["ledger"].collect()] == ["leads_changed.csv"]
    by_path = jobs.stage(spark, store, lines, datetime(2024, 1, 2), dry_run=True)
    assert by_path.stats["files_staged"] == 2
    keys = {r.filename: r.content_key for r in store.read("imports").collect()}
    assert len(keys["leads_20240101.csv"]) == 64
