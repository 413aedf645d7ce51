"""Every query with reference SQL gives the same rows as DuckDB over the same tables."""

import inspect

import pytest

from leadflow.plans import queue, reports, staging, streams
from leadflow.plans.oracle_sql import ORACLE_SQL
from leadflow.testing import diff, duckdb_rows, spark_rows

TABLES = [
    "lead_rows", "imports", "customers", "units", "tasks", "phones", "addresses",
    "manifests", "answers", "screen_captures", "customer_origin", "responses", "portal_records", "staged_rows",
]

PLANS = {
    name: fn
    for module in (staging, queue, reports, streams)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if fn.__module__ == module.__name__
}


def check(spark, root, name):
    df = PLANS[name](spark, root)
    got = spark_rows(df)
    want, cols = duckdb_rows(ORACLE_SQL[name], root, TABLES)
    assert df.columns == cols
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_sql(spark, sf001, name):
    check(spark, sf001, name)


ODD_CASES = sorted(n for n in ORACLE_SQL if not n.startswith("stream_"))


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_sql_on_odd_rows(spark, odd, name):
    check(spark, odd, name)
