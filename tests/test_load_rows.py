"""Ids and references of loaded rows; lead files with equal content."""

import pytest
from pyspark.sql import functions as F

from leadflow.operators.staging import duplicate_files
from leadflow.plans import staging
from leadflow.sources.tables import Tables


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_new_rows_have_unique_ids_and_valid_references(spark, sf001, tables):
    root = sf001.replace("sf0.01", tables)
    t = Tables(spark, root)
    rows = staging.load_staged_leads_rows(spark, root).toPandas()
    expected = {r.entity: r.n_new for r in staging.load_staged_leads(spark, root).collect()}
    assert {e: int((rows.entity == e).sum()) for e in expected} == expected
    for name in expected:
        ids = rows[rows.entity == name].id
        assert ids.is_unique and (ids > (t.get(name).agg(F.max("id")).first()[0] or 0)).all()
    customers = t.customers.toPandas()
    new = rows[rows.entity == "customers"]
    owner = dict(zip(new.tax_id, new.id)) | customers.groupby("tax_id").id.min().to_dict()
    others = rows[rows.entity != "customers"]
    of_owner = others.customer_id == others.tax_id.map(owner)
    assert of_owner.all() or not customers.tax_id.is_unique
    known = set(t.units.toPandas().id) | set(rows[rows.entity == "units"].id)
    assert set(rows[rows.entity.isin(["tasks", "addresses"])].unit_id) <= known
    firsts = staging.dedupe_lead_pairs(spark, root).toPandas().sort_values(["file", "row_idx"])
    firsts = firsts.drop_duplicates(["tax_key", "unit_key"]).reset_index(drop=True)
    place = {(r.tax_key, r.unit_key): i for i, r in firsts.iterrows()}
    tasks = rows[rows.entity == "tasks"].sort_values("id")
    places = [place[pair] for pair in zip(tasks.tax_id, tasks.unit_no)]
    assert places == sorted(places)


def test_files_with_equal_content(spark):
    """Made-up lines: a blank isn't null, and equal cells in other columns or lines differ."""
    content = {
        "b": [(0, "x", None), (1, "y", "z")],
        "a": [(1, "y", "z"), (0, "x", None)],
        "c": [(0, None, "x"), (1, "y", "z")],
        "d": [(0, "x", ""), (1, "y", "z")],
        "e": [(0, "x", None)],
        "f": [(0, "y", "z"), (1, "x", None)],
        "B": [(0, "x", None)],
    }
    lines = [(file, *line) for file, some in content.items() for line in some]
    found = duplicate_files(spark.createDataFrame(lines, "file string, row_idx long, name string, city string"))
    assert {r.file: (r.n_lines, r.duplicate_of) for r in found.collect()} == {
        "a": (2, None), "b": (2, "a"), "c": (2, None), "d": (2, None), "e": (1, "B"), "f": (2, None), "B": (1, None),
    }
