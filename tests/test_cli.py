"""The command line drives the jobs end to end (made-up lead and result files)."""

from leadflow.__main__ import run

from .test_jobs import LEAD_FILE, write_leads


def test_command_line_pipeline(spark, sf001, tmp_path):
    tables = sf001.replace("sf0.01", "sf0.001")
    store = str(tmp_path / "store")
    assert run(["init", "--tables", tables, "--store", store]) == {"store": store}
    leads = write_leads(tmp_path / "leads", "leads_29990101.csv", LEAD_FILE)
    staged = run(["stage", "--store", store, "--leads", leads, "--now", "2024-07-01T00:00:00"])
    assert staged["files_staged"] == 1 and staged["rows"] == 5
    loaded = run(["load", "--store", store, "--now", "2024-07-01T00:10:00"])
    assert loaded["imports"] == 1 and loaded["units"] >= 1
    claimed = run(["claim", "--store", store, "--out", str(tmp_path / "batches"), "--size", "3", "--now", "2024-07-01T01:00:00"])
    assert claimed["claimed"] == 3
    results = tmp_path / "results"
    results.mkdir()
    (results / f"{claimed['batch']}.csv").write_text("CPF;UC;PN;ATIVO;ERRO\n", encoding="utf-8")
    applied = run(["apply", "--store", store, "--results", str(results), "--now", "2024-07-01T01:05:00"])
    assert applied["applied"] == 0 and applied["unmatched"] == 0
    refreshed = run(["refresh", "--store", store])
    assert refreshed["daily_agg"] > 0
    q = run(["query", "daily_summary", "--tables", tables, "--show", "2"])
    assert q["columns"][0] == "day" and len(q["rows"]) == 2
