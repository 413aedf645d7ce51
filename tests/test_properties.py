"""Properties: key rules against a plain statement of them, numbering and partitioning."""

import inspect
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from leadflow.functions.keys import match_key, normalize_tax_id, normalize_unit
from leadflow.operators import reports
from leadflow.operators.ordinal import with_ordinal
from leadflow.plans import queue, staging
from leadflow.plans import reports as report_plans
from leadflow.sources.tables import Tables

CELLS = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list("0123456789.- abcSP\t ٣")), max_size=20),
)


def tax_rule(raw):
    if raw is None:
        return None
    d = re.sub(r"[^0-9]", "", raw.split(".")[0])
    return d.zfill(11) if len(d) <= 11 else None


def unit_rule(raw):
    if raw is None:
        return None
    d = re.sub(r"[^0-9]", "", raw.split(".")[0])
    return d.zfill(10) if d else None


def match_rule(raw, width):
    return None if raw is None else re.sub(r"[^0-9]", "", raw).zfill(width)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(CELLS, min_size=1, max_size=40))
def test_keys_follow_the_rules(spark, cells):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string")
    out = df.select("i", normalize_tax_id("c").alias("t"), normalize_unit("c").alias("u"), match_key("c", 11).alias("m"))
    got = {r.i: (r.t, r.u, r.m) for r in out.collect()}
    for i, c in enumerate(cells):
        assert got[i] == (tax_rule(c), unit_rule(c), match_rule(c, 11)), repr(c)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.sets(st.integers(min_value=-10**9, max_value=10**9), min_size=0, max_size=60), st.integers(1, 8))
def test_ordinal_is_gap_free_in_key_order(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(parts)
    got = sorted((r.k, r.n) for r in with_ordinal(df, [F.col("k")], "n").collect())
    assert got == [(k, i + 1) for i, k in enumerate(sorted(keys))]


def test_reports_do_not_depend_on_partitioning(spark, sf001):
    t = Tables(spark, sf001)
    a = reports.daily_agg(t.tasks.repartition(1), t.responses)
    b = reports.daily_agg(t.tasks.repartition(7, "customer_id"), t.responses)
    assert sorted(a.collect()) == sorted(b.collect())
    fa = reports.file_distincts(t.lead_rows.repartition(5))
    fb = reports.file_distincts(t.lead_rows.coalesce(1))
    assert sorted(fa.collect()) == sorted(fb.collect())


def test_no_plan_uses_a_python_udf(spark, sf001):
    fns = [
        fn
        for module in (staging, queue, report_plans)
        for _, fn in inspect.getmembers(module, inspect.isfunction)
        if fn.__module__ == module.__name__ and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
    ]
    assert len(fns) > 50
    for fn in fns:
        plan = fn(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "EvalPython" not in plan, fn.__name__


def test_approx_distincts_within_five_percent(spark, sf001):
    t = Tables(spark, sf001)
    exact = {r.file: (r.tax_ids, r.pairs) for r in reports.file_distincts(t.lead_rows).collect()}
    approx = {r.file: (r.tax_ids, r.pairs) for r in reports.approx_file_distincts(t.lead_rows).collect()}
    assert exact.keys() == approx.keys()
    for f, (tx, pr) in exact.items():
        assert abs(approx[f][0] - tx) <= 0.05 * tx and abs(approx[f][1] - pr) <= 0.05 * pr


def test_pending_imports_against_brute_force(spark, sf001):
    import pyarrow.parquet as pq

    from leadflow.plans.staging import pending_imports

    lines = pq.read_table(f"{sf001}/lead_rows.parquet", columns=["file", "raw_tax_id", "raw_unit_no"]).to_pylist()
    imports = pq.read_table(f"{sf001}/imports.parquet").to_pylist()
    valid = {}
    for r in lines:
        t, u = tax_rule(r["raw_tax_id"]), unit_rule(r["raw_unit_no"])
        if t is not None and u is not None and len(u) == 10:
            valid[r["file"]] = valid.get(r["file"], 0) + 1
    want = sorted(
        (i["id"], i["filename"], valid[i["filename"]])
        for i in imports
        if i["status"] == "completed" and valid.get(i["filename"], 0) > 0
    )
    got = sorted((r.import_id, r.filename, r.n_unprocessed) for r in pending_imports(spark, sf001).collect())
    assert got == want


FLAGS = st.one_of(st.none(), st.sampled_from(["S", "s", " S ", "N", "n", " n\t", "", "X", "SN", "sim"]))
ERRORS = st.one_of(
    st.none(),
    st.sampled_from(
        [
            "",
            "Installation inactive",
            "ENTERED DATA DOES NOT BELONG TO THE CURRENT HOLDER of the installation",
            "entered data does not belong to the current holder",
            "does not belong to the holder",
            "Timeout waiting for the portal",
        ]
    ),
)


def interpret_rule(flag, error):
    f = (flag or "").strip().upper()
    e = (error or "").lower()
    if f == "S":
        return 1, "active"
    if f == "N":
        return (3, "inactive") if "does not belong to the current holder" in e else (2, "inactive")
    return 4, "pending"


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(FLAGS, ERRORS), min_size=1, max_size=30))
def test_answer_rules(spark, pairs):
    from leadflow.functions.answers import interpret

    df = spark.createDataFrame([(i, f, e) for i, (f, e) in enumerate(pairs)], "i int, flag string, error string")
    got = {r.i: tuple(r.o) for r in df.select("i", interpret(F.col("flag"), F.col("error")).alias("o")).collect()}
    for i, (f, e) in enumerate(pairs):
        assert got[i] == interpret_rule(f, e), (f, e)


def test_ledger_counts_add_up(spark, odd):
    ledger = staging.import_ledger(spark, odd).collect()
    assert ledger and all(r.rows_valid + r.rows_invalid == r.total_rows for r in ledger)
    assert sum(r.total_rows for r in ledger) == Tables(spark, odd).lead_rows.count()


def test_load_and_queue_views_do_not_depend_on_partitioning(spark, sf001):
    from leadflow.operators import load, queue

    t = Tables(spark, sf001)

    def counts(lines, tasks):
        kept = load.kept_lines(lines)
        deltas = load.load_counts(kept, t.customers, t.units, tasks, t.phones, t.addresses)
        return sorted(load.count_deltas(deltas).collect())

    assert counts(t.lead_rows.repartition(1), t.tasks) == counts(t.lead_rows.repartition(6, "file"), t.tasks.repartition(5))
    a = queue.latest_pending(t.tasks.repartition(1), t.customers, t.units)
    b = queue.latest_pending(t.tasks.repartition(7, "customer_id"), t.customers.repartition(3), t.units)
    assert sorted(a.collect()) == sorted(b.collect())


def test_ordinal_on_many_partitions(spark):
    n = 200_000
    df = spark.range(n).select(F.xxhash64("id").alias("k")).repartition(16)
    out = with_ordinal(df, [F.col("k")], "pos")
    stats = out.agg(F.min("pos"), F.max("pos"), F.countDistinct("pos"), F.count(F.lit(1))).first()
    assert tuple(stats) == (1, n, n, n)
    # a check on the test's own output: one window over the numbered rows
    ordered = out.withColumn("_prev", F.lag("k").over(Window.orderBy("pos")))
    assert ordered.where(F.col("_prev") >= F.col("k")).count() == 0
