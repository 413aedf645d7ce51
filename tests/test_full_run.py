"""Jobs that change many tables at once, over the stored tables."""

from datetime import datetime

from pyspark.sql import functions as F

from leadflow.operators import catalog, erasure
from leadflow.operators.references import delete_cascade
from leadflow.plans import jobs, staging
from leadflow.session import ts
from leadflow.sources.tables import Tables
from leadflow.testing import diff, spark_rows

NOW = datetime(2024, 7, 1)


def test_new_leads_are_answered_through_files(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    store = jobs.init_store(spark, sf001, str(tmp_path / "store"))
    done = jobs.answer_leads(spark, store, t.lead_rows, t.portal_records, NOW, str(tmp_path / "exchange"))
    got, want = spark_rows(done.frames["answers"]), spark_rows(staging.answer_new_leads(spark, sf001))
    assert got == want, diff(got, want)
    again = jobs.answer_leads(spark, store, t.lead_rows, t.portal_records, datetime(2024, 7, 1, 1), str(tmp_path / "again"))
    assert (again.stats["files_staged"], again.stats["tasks"]) == (0, 0)


def test_erasure_is_complete(spark, odd):
    tables = {name: Tables(spark, odd).get(name) for name in (*erasure.OWNED, *erasure.NAMED, "manifests")}
    before = ts("2024-03-01 00:00:00")
    doomed = erasure.inactive_customers(tables["customers"], tables["tasks"], before)
    removed = {r.table_name: r.n for r in erasure.removed_rows(tables, doomed).groupBy("table_name").agg(F.sum("n_removed").alias("n")).collect()}
    left = erasure.without_persons(tables, doomed)
    again = erasure.inactive_customers(left["customers"], left["tasks"], before)
    assert again.count() == 0 < doomed.count()
    assert {name for name in erasure.OWNED if tables[name].count() - left[name].count() != removed.get(name, 0)} == set()
    assert left["manifests"].count() == tables["manifests"].count()
    units = left["units"].select(F.col("id").alias("unit_id"))
    erased = tables["units"].select(F.col("id").alias("unit_id")).join(units, "unit_id", "left_anti")
    assert left["tasks"].join(erased, "unit_id").count() == left["addresses"].join(erased, "unit_id").count() == 0


def test_nothing_is_left_to_erase(spark, sf001, tmp_path):
    first = jobs.erase_inactive_persons(spark, sf001, str(tmp_path / "left"), datetime(2024, 3, 1))
    second = jobs.erase_inactive_persons(spark, str(tmp_path / "left"), str(tmp_path / "again"), datetime(2024, 3, 1))
    assert first.stats["customers"] > 0 == second.stats["customers"]
    assert first.frames["removed"].select("table_name").distinct().count() > 6
    assert second.frames["removed"].count() == 0


def test_declared_references_delete_as_written_out(spark, odd):
    t = Tables(spark, odd)
    tables = {name: t.get(name) for name in ("customers", "units", "tasks", "phones", "addresses", "responses")}
    doomed = t.customers.where(F.col("tax_id") == catalog.PLACEHOLDER_TAX_ID)
    written_out = catalog.delete_customers(doomed, t.units, t.tasks, t.phones, t.addresses)
    left = delete_cascade(tables, "customers", doomed)
    for name in ("units", "tasks", "phones", "addresses"):
        assert spark_rows(left[name]) == spark_rows(written_out[name].select(*tables[name].columns)), name
    some = t.units.where("id % 3 = 0")
    written_out = catalog.delete_units(some, t.units, t.tasks, t.addresses)
    left = delete_cascade(tables, "units", some)
    assert all(spark_rows(left[name]) == spark_rows(rows.select(*tables[name].columns)) for name, rows in written_out.items())
    assert spark_rows(left["customers"]) == spark_rows(t.customers)
