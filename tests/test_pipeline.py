"""A full pipeline pass over the sf0.01 tables through the table store."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from leadflow.operators import load as load_ops
from leadflow.operators import reports, staging
from leadflow.operators.quality import check_constraints, check_summary
from leadflow.plans import jobs
from leadflow.schemas import ANSWERS
from leadflow.sources.tables import Tables

NOW = datetime(2024, 7, 1)


def violations(store):
    checks = check_constraints(
        store.read("customers"), store.read("units"), jobs.tasks_of(store), store.read("phones"),
        store.read("addresses"), store.read("imports"), store.read("responses"),
    )
    return {r.check_name: r.n_violations for r in checks.collect()}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_stage_load_claim_apply_refresh(spark, sf001, tables, tmp_path):
    root = sf001.replace("sf0.01", tables)
    t = Tables(spark, root)
    store = jobs.init_store(spark, root, str(tmp_path / "store"))
    before = violations(store)

    staged = jobs.stage(spark, store, t.lead_rows, NOW)
    expected_rows = staging.staged_rows(t.lead_rows, t.imports).count()
    assert staged.stats["rows"] == expected_rows
    assert staged.stats["stuck_dropped"] == staging.stuck_imports(staging.distinct_files(t.lead_rows), t.imports).count()

    taken = staging.lines_to_stage(t.lead_rows, t.imports)
    want = {
        r.entity: r.n_new
        for r in load_ops.count_deltas(
            load_ops.load_counts(load_ops.kept_lines(taken), t.customers, t.units, t.tasks, t.phones, t.addresses)
        ).collect()
    }
    loaded = jobs.load(spark, store, NOW)
    assert {k: loaded.stats[k] for k in want} == want
    stored = store.read("customers").inputFiles()
    again = jobs.load(spark, store, NOW)
    assert again.stats["imports"] == 0 and store.read("customers").inputFiles() == stored

    claim = jobs.claim_batch(spark, store, 500, NOW, str(tmp_path / "batches"))
    assert claim.stats["claimed"] == 500
    claimed = claim.frames["claimed"].orderBy("claim_pos").limit(100)
    answers = claimed.select(
        F.lit(f"results/{claim.stats['batch']}.csv").alias("file"),
        (F.col("claim_pos") - 1).cast("bigint").alias("row_idx"),
        "tax_id",
        "unit_no",
        F.concat(F.lit("7"), F.col("task_id").cast("string")).alias("partner_no"),
        F.when(F.col("claim_pos") % 2 == 0, F.lit("S")).otherwise(F.lit("N")).alias("flag"),
        F.lit("").alias("error"),
    ).select(*ANSWERS.names)
    applied = jobs.apply_results(spark, store, answers, datetime(2024, 7, 1, 0, 5))
    assert applied.stats["applied"] + applied.stats["ignored"] == 100 and applied.stats["unmatched"] == 0

    refreshed = jobs.refresh_reports(spark, store)
    direct = reports.daily_agg(jobs.tasks_of(store), store.read("responses"))
    assert sorted(store.read("daily_agg").collect()) == sorted(direct.collect())
    assert refreshed.stats["file_agg"] == store.read("imports").where("status = 'completed'").count()

    daily = store.read("daily_agg")
    assert check_summary(daily, reports.message_distribution(daily), reports.daily_summary(daily)).count() == 0

    after = violations(store)
    assert after == before
