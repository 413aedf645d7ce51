"""Deleting rows with everything that depends on them, by rules that are data.

Each reference names a column that holds ids of another table, and whether rows go
with what they refer to or stay with a null in its place.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.operators.catalog import null_references


class Reference(NamedTuple):
    table: str
    column: str
    target: str
    cascades: bool


REFERENCES = [
    Reference("units", "customer_id", "customers", True),
    Reference("phones", "customer_id", "customers", True),
    Reference("customer_origin", "customer_id", "customers", True),
    Reference("addresses", "customer_id", "customers", True),
    Reference("addresses", "unit_id", "units", False),
    Reference("tasks", "customer_id", "customers", True),
    Reference("tasks", "unit_id", "units", False),
    Reference("tasks", "response_id", "responses", False),
    Reference("staged_rows", "import_id", "imports", True),
]


def delete_cascade(tables: dict[str, DataFrame], table: str, doomed: DataFrame, references: list[Reference] = REFERENCES) -> dict[str, DataFrame]:
    """What is left of ``tables`` when the rows of ``table`` whose ids are in ``doomed`` (column ``id``) are deleted.

    Tables that are not given are neither changed nor followed. References may not
    form a circle. Each step is a semi- or anti-join; no id is collected.
    """
    known = [r for r in references if r.table in tables and r.target in tables]

    def deleted_ids(name: str) -> DataFrame | None:
        """Ids of the rows of ``name`` that go, or None if none can."""
        found = [doomed.select("id")] if name == table else []
        for r in known:
            if r.table == name and r.cascades and (gone := deleted_ids(r.target)) is not None:
                found.append(tables[name].join(gone.select(F.col("id").alias(r.column)), r.column, "left_semi").select("id"))
        return reduce(DataFrame.unionByName, found).distinct() if found else None

    left = {}
    for name, rows in tables.items():
        columns = rows.columns
        if name == table:
            rows = rows.join(doomed.select("id"), "id", "left_anti")
        mine = [(r, gone) for r in known if r.table == name and (gone := deleted_ids(r.target)) is not None]
        for r, gone in mine:
            if r.cascades:
                rows = rows.join(gone.select(F.col("id").alias(r.column)), r.column, "left_anti")
        for r, gone in mine:
            if not r.cascades:
                rows = null_references(rows, r.column, gone)
        left[name] = rows.select(*columns)
    return left
