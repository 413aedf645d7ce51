"""Behaviour that shows only over many partitions, large numbers or repeated runs."""

import json

from pyspark.sql import functions as F

from leadflow.functions.numbers import allocate
from leadflow.operators.ordinal import with_ordinal
from leadflow.plans.jobs import archive, open_store
from leadflow.schemas import ANSWERS, MANIFESTS
from leadflow.session import is_local
from leadflow.sources.files import read_lead_files, read_manifests, write_manifests


def test_ordinal_with_further_columns(spark):
    rows = spark.range(0, 400_000, 1, 16).select(F.xxhash64("id").alias("key"), F.concat(F.lit("payload "), "id").alias("payload"))
    numbered = with_ordinal(rows, ["key"])
    found = numbered.agg(F.count("*"), F.countDistinct("ordinal"), F.min("ordinal"), F.max("ordinal"), F.countDistinct("payload")).first()
    assert tuple(found) == (400_000, 400_000, 1, 400_000, 400_000)
    sample = numbered.where("ordinal <= 3").orderBy("ordinal").collect()
    assert [r.payload for r in sample] == [r.payload for r in rows.orderBy("key").limit(3).collect()]


def test_allocation_beyond_a_bigint(spark):
    row = spark.range(1).select(*(F.lit(v).cast("long").alias(n) for n, v in (("a", 10**7), ("b", 2 * 10**7 + 1), ("c", 10**12 + 3), ("zero", 0))))
    found = row.select(allocate("a", "b", "c"), allocate("a", "zero", "c"), allocate("a", "a", "c")).first()
    assert tuple(found) == ((2 * 10**7 * (10**12 + 3) + 2 * 10**7 + 1) // (2 * (2 * 10**7 + 1)), 0, 10**12 + 3)


def test_archive_keeps_a_batch_applied_in_parts(spark, tmp_path):
    """The lines are made up; one has no stamp."""
    store = open_store(spark, str(tmp_path))
    name = "results/batch_20240101_000000_01.csv"
    lines = [(name if i < 7 else "results/other.csv", i, "1", "2", None, "S", None) for i in range(8)]
    manifests = spark.createDataFrame([("batch_20240101_000000_01", "2024-01-01T00:00:00", 0, False, [])], MANIFESTS)
    for some in (lines[:4], lines[4:], lines[4:]):
        archive(store, spark.createDataFrame(some, ANSWERS), manifests)
    assert sorted(r.row_idx for r in store.read("archived_answers").collect()) == list(range(8))
    assert store.read("archived_manifests").count() == 1


def test_indented_manifest(spark, tmp_path):
    manifest = {"batch": "b", "generated_at": "x", "total": 1, "dry_run": False, "records": [{"task_id": 5, "tax_id": "1", "unit_no": "2", "status": "pending"}]}
    (tmp_path / "manifest.json").write_text(json.dumps(manifest, indent=2))
    row = read_manifests(spark, f"{tmp_path}/manifest.json").first()
    assert row.total == 1 and row.records[0].task_id == 5


def test_manifest_of_a_lookup_robot(spark, tmp_path):
    """Made-up records under the robots' own keys; what is written reads back equal."""
    record = {"macro_id": 5, "cpf": "00000000001", "uc": "0000000002", "status_atual": "pending"}
    folder = tmp_path / "batch_20240101_100000_00"
    folder.mkdir()
    (folder / "meta.json").write_text(json.dumps({"gerado_em": "2024-01-01T10:00:00", "total": 1, "dry_run": False, "registros": [record]}, indent=2))
    read = read_manifests(spark, f"{folder}/meta.json")
    row = read.first()
    assert (row.batch, row.generated_at, row.total, row.dry_run) == (folder.name, "2024-01-01T10:00:00", 1, False)
    assert [tuple(r) for r in row.records] == [(5, "00000000001", "0000000002", "pending")]
    write_manifests(read, f"{tmp_path}/written")
    assert read_manifests(spark, f"{tmp_path}/written").collect() == [row]
    written = "".join(r.value + "\n" for r in spark.read.text(f"{tmp_path}/written").orderBy(F.monotonically_increasing_id()).collect())
    assert json.loads(written)["registros"] == [record] and written.count("\n") > 8


def test_many_files_with_mixed_headers(spark, tmp_path):
    """Made-up lead files: each has its columns in an order of its own, some lack the name or a key."""
    columns = ["CPF/CNPJ", "Unidade (consumidora)", "Nome", "Anything"]
    expected = {}
    for i in range(1500):
        header = columns[i % 4 :] + columns[: i % 4] if i % 5 else columns[i % 2 : 3]
        values = {"CPF/CNPJ": f"t{i}", "Unidade (consumidora)": f"u{i}", "Nome": f"n{i}", "Anything": "x"}
        (tmp_path / f"{i}.csv").write_text(f"{';'.join(header)}\n" + f"{';'.join(values[c] for c in header)}\n" * 2)
        if "CPF/CNPJ" in header:
            expected[f"{i}.csv"] = (f"t{i}", f"u{i}", f"n{i}")
    found = read_lead_files(spark, str(tmp_path)).collect()
    assert {r.file: (r.raw_tax_id, r.raw_unit_no, r.name) for r in found} == expected
    assert sorted((r.file, r.row_idx) for r in found) == sorted((file, i) for file in expected for i in (0, 1))


def test_only_one_process_may_use_a_local_folder():
    assert is_local("local") and is_local("local[8]")
    assert not any(map(is_local, ("local-cluster[2,1,1024]", "yarn", "spark://host:7077", "k8s://x")))
