"""Options and helpers around the main jobs, on small frames built here.

All tax ids, installation numbers and names are made up for the tests.
"""

from datetime import date, datetime

from pyspark.sql import functions as F

from leadflow.functions.keys import normalize_tax_id
from leadflow.operators import attribution, catalog, reports
from leadflow.plans import jobs
from leadflow.schemas import DAILY_AGG, TASKS
from leadflow.sources import files

from .test_jobs import TAX_A, UNIT_A, answers_frame, staged_and_loaded, write_leads


def test_strict_tax_ids(spark):
    df = spark.createDataFrame([("123.456.789-09",), ("222.0",), ("abc",), ("12345678000199",), (None,)], "v string")
    got = [r[0] for r in df.select(normalize_tax_id(F.col("v"), strict=True)).collect()]
    assert got == ["12345678909", "00000000222", None, None, None]


def test_null_tokens_and_short_lines(spark, tmp_path):
    text = "Nome;CPF/CNPJ;Unidade (consumidora);Cidade\nNA;1;4001;X\nPessoa;2;4002\n"
    lines = files.read_lead_files(spark, write_leads(tmp_path / "leads", text=text))
    rows = sorted(lines.select("row_idx", "name", "city", "raw_unit_no").collect())
    assert [(r.name, r.city, r.raw_unit_no) for r in rows] == [(None, "X", "4001"), ("Pessoa", None, "4002")]


def test_file_without_key_columns_is_skipped(spark, tmp_path):
    write_leads(tmp_path / "leads", "a.csv", "Nome;Cidade\nPessoa;X\n")
    write_leads(tmp_path / "leads", "b.csv", "CPF/CNPJ;Unidade (consumidora)\n1;4001\n")
    lines = files.read_lead_files(spark, str(tmp_path / "leads"))
    assert [r.file for r in lines.select("file").collect()] == ["b.csv"]


def test_batch_file_in_latin1(spark, tmp_path):
    path = tmp_path / "batch.csv"
    path.write_bytes("CPF;UC\n00000000123;0000004001\nJoão;0000004002\n".encode("latin-1"))
    rows = files.read_batch_file(spark, str(path)).orderBy("row_idx").collect()
    assert [(r.row_idx, r.tax_id, r.unit_no) for r in rows] == [(0, "00000000123", "0000004001"), (1, "João", "0000004002")]


def test_lower_case_result_header(spark, tmp_path):
    folder = tmp_path / "results"
    folder.mkdir()
    (folder / "batch_20240101_100000_00.csv").write_text("cpf;uc;ativo\n1;4001;S\n", encoding="utf-8")
    row = files.read_result_files(spark, str(folder)).collect()[0]
    assert (row.tax_id, row.unit_no, row.flag, row.partner_no, row.error) == ("1", "4001", "S", "", "")


def test_dimension_filter_and_period_counts(spark):
    rows = [
        (date(2024, 5, 1), "active", "m", "active", "Norte", "f1.csv", 2),
        (date(2024, 5, 2), "inactive", "m", "inactive", "Sul", "historical", 3),
        (date(2024, 6, 1), "active", "m", "active", "Norte", "historical", 4),
    ]
    att = spark.createDataFrame(rows, "day date, status string, message string, response_status string, supplier string, origin string, n long")
    assert attribution.filter_dimensions(att, supplier="Norte", origins="historical").count() == 1
    assert attribution.filter_dimensions(att, origins=["historical", "f1.csv"]).count() == 3
    daily = spark.createDataFrame([(r[0], r[1], r[2], r[3], r[6]) for r in rows], DAILY_AGG)
    assert tuple(reports.period_counts(daily).first()) == (3, 3)
    out = reports.report(daily, spark.createDataFrame([], "import_id long, file string, load_date date"), months=["2024-05"])
    summary = out["summary"].collect()
    assert [r.day for r in summary] == ["2024-05-01", "2024-05-02", "Total"]
    assert out["messages"].first().n == 5 and out["files"].count() == 0
    assert reports.filter_period(daily, months=["2023-01"]).count() == 0


def test_unit_and_response_deletion_null_references(spark):
    units = spark.createDataFrame([(10, 1, "0000004001", None, datetime(2024, 1, 1))], "id long, customer_id long, unit_no string, enabled boolean, created_at timestamp_ntz")
    t = datetime(2024, 1, 1)
    tasks = spark.createDataFrame([(1, 1, 10, 2, None, "inactive", False, t, t, None)], TASKS)
    addresses = spark.createDataFrame([(5, 1, 10, "Rua", None, None, None, t)], "id long, customer_id long, unit_id long, street string, city string, state string, postcode string, created_at timestamp_ntz")
    out = catalog.delete_units(units.select("id"), units, tasks, addresses)
    assert out["units"].count() == 0 and out["tasks"].first().unit_id is None and out["addresses"].first().unit_id is None
    cat = catalog.seed_responses(spark)
    gone = catalog.delete_responses(cat.where("id = 2"), cat, tasks)
    assert gone["responses"].count() == 3 and gone["tasks"].first().response_id is None


def test_apply_without_requeue_drops_the_answered_task(spark, tmp_path):
    store = staged_and_loaded(spark, tmp_path)
    claim = jobs.claim_batch(spark, store, 10, datetime(2024, 1, 1, 10, 0), str(tmp_path / "batches"))
    answers = answers_frame(spark, claim.stats["batch"], [(TAX_A, UNIT_A, "700123", "S", "")])
    jobs.apply_results(spark, store, answers, datetime(2024, 1, 1, 10, 5), requeue=False)
    rows = sorted(r.status for r in jobs.tasks_of(store).collect())
    assert rows == ["active", "processing"]
    assert jobs.open_tasks(store).first().status == "processing"


def test_reconcile_under_a_period_filter(spark, sf001):
    from leadflow.operators.quality import reconcile
    from leadflow.sources.tables import Tables

    t = Tables(spark, sf001)
    daily = reports.daily_agg(t.tasks, t.responses)
    whole = {(r.grain, r.group_value) for r in reconcile(daily, t.tasks).collect()}
    may = reconcile(daily, t.tasks, months=["2024-05"]).collect()
    assert all(r.grain != "day" or r.group_value.startswith("2024-05") for r in may)
    assert {(r.grain, r.group_value) for r in may if r.grain == "day"} <= whole


def test_quoted_line_breaks_and_latin1_lead_files(spark, tmp_path):
    folder = tmp_path / "leads"
    folder.mkdir()
    # made-up lines: a quoted street with a line break, in a Latin-1 file
    text = 'Nome;CPF/CNPJ;Unidade (consumidora);End Logradouro\nJoão;1;4001;"Rua A;\nbloco 2"\nLuís;2;4002;Rua B\n'
    (folder / "leads.csv").write_bytes(text.encode("latin-1"))
    lines = files.read_lead_files(spark, str(folder), encoding="ISO-8859-1", multi_line=True)
    rows = sorted((r.row_idx, r.name, r.street) for r in lines.collect())
    assert rows == [(0, "João", "Rua A;\nbloco 2"), (1, "Luís", "Rua B")]


def test_line_positions_across_many_splits(spark, tmp_path):
    folder = tmp_path / "leads"
    folder.mkdir()
    # made-up lines; the name cell carries the expected position
    body = "".join(f"P{i};{i};4001;Rua {i}\n" for i in range(20000))
    (folder / "big.csv").write_text("Nome;CPF/CNPJ;Unidade (consumidora);End Logradouro\n" + body, encoding="utf-8")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        lines = files.read_lead_files(spark, str(folder))
        assert lines.rdd.getNumPartitions() > 4
        bad = lines.where(F.concat(F.lit("P"), F.col("row_idx").cast("string")) != F.col("name")).count()
        assert bad == 0 and lines.count() == 20000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
