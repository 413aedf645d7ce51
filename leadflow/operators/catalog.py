"""Catalogue upsert and cascading deletes over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.operators.scalars import single_row
from leadflow.schemas import RESPONSES

# Seed answer catalogue: id, message, implied task status.
SEED_RESPONSES = [
    (1, "Installation active", "active"),
    (2, "Installation inactive", "inactive"),
    (3, "Entered data does not belong to the current holder of the installation", "inactive"),
    (4, "Awaiting processing", "pending"),
]

PLACEHOLDER_TAX_ID = "00000000000"


def seed_responses(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(SEED_RESPONSES, RESPONSES)


def upsert_responses(current: DataFrame, seed: DataFrame) -> DataFrame:
    """Catalogue after an upsert by id: seed values win, other rows are kept."""
    s = seed.select("id", F.col("message").alias("_sm"), F.col("status").alias("_ss"), F.lit(True).alias("_seed"))
    both = current.join(s, "id", "full")
    seeded = F.coalesce(F.col("_seed"), F.lit(False))
    return both.select(
        "id",
        F.when(seeded, F.col("_sm")).otherwise(F.col("message")).alias("message"),
        F.when(seeded, F.col("_ss")).otherwise(F.col("status")).alias("status"),
    )


def delete_customers(
    doomed: DataFrame,
    units: DataFrame,
    tasks: DataFrame,
    phones: DataFrame,
    addresses: DataFrame,
) -> dict[str, DataFrame]:
    """Remaining tables after deleting the ``doomed`` customer ids (column ``id``).

    Units, tasks, phones and addresses of a deleted customer are deleted; tasks
    and addresses that survive but point at a deleted unit get a null unit.
    Every step is an anti- or semi-join against the doomed ids or the deleted
    unit ids; nothing is collected.
    """
    gone = doomed.select(F.col("id").alias("customer_id")).distinct()
    units_left = units.join(gone, "customer_id", "left_anti")
    gone_units = units.join(gone, "customer_id", "left_semi").select(F.col("id").alias("_gone_unit")).distinct()

    def null_gone_units(df: DataFrame) -> DataFrame:
        flagged = df.join(gone_units, F.col("unit_id") == F.col("_gone_unit"), "left")
        return flagged.withColumn("_nulled", F.col("_gone_unit").isNotNull()).withColumn(
            "unit_id", F.when(F.col("_nulled"), F.lit(None).cast("bigint")).otherwise(F.col("unit_id"))
        ).drop("_gone_unit")

    def keep(df: DataFrame) -> DataFrame:
        # rows with a null customer id are not owned by any customer and survive
        return df.join(gone, "customer_id", "left_anti")

    return {
        "units": units_left,
        "tasks": null_gone_units(keep(tasks)),
        "phones": keep(phones),
        "addresses": null_gone_units(keep(addresses)),
        "_gone": gone,
    }


def null_references(df: DataFrame, column: str, gone_ids: DataFrame) -> DataFrame:
    """``df`` with ``column`` set to null where it points at one of ``gone_ids`` (column ``id``)."""
    gone = gone_ids.select(F.col("id").alias("_gone")).distinct()
    flagged = df.join(gone, F.col(column) == F.col("_gone"), "left")
    value = F.when(F.col("_gone").isNotNull(), F.lit(None).cast(df.schema[column].dataType)).otherwise(F.col(column))
    return flagged.select(*[value.alias(c) if c == column else F.col(c) for c in df.columns])


def delete_units(doomed: DataFrame, units: DataFrame, tasks: DataFrame, addresses: DataFrame) -> dict[str, DataFrame]:
    """Delete the ``doomed`` unit ids; tasks and addresses keep their rows with a null unit."""
    return {
        "units": units.join(doomed.select("id"), "id", "left_anti"),
        "tasks": null_references(tasks, "unit_id", doomed),
        "addresses": null_references(addresses, "unit_id", doomed),
    }


def delete_responses(doomed: DataFrame, responses: DataFrame, tasks: DataFrame) -> dict[str, DataFrame]:
    """Delete catalogue rows; tasks that used them keep their rows with a null response."""
    return {
        "responses": responses.join(doomed.select("id"), "id", "left_anti"),
        "tasks": null_references(tasks, "response_id", doomed),
    }


def delete_imports(before, imports: DataFrame, staged: DataFrame) -> dict[str, DataFrame]:
    """Delete the imports created before a time, with their staged rows.

    ``imports`` and ``staged_rows`` are what is left; ``deleted`` has a row for each
    deleted import with its staged rows and those of them that were never loaded.
    """
    old = F.col("created_at") < before
    doomed = imports.where(old).select(F.col("id").alias("import_id"), "filename", "status")
    waiting = (F.col("status") == "valid") & F.col("processed_at").isNull()
    rows = staged.groupBy("import_id").agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(waiting).alias("n_unprocessed"))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_rows", "n_unprocessed")]
    return {
        "imports": imports.where(~F.coalesce(old, F.lit(False))),
        "staged_rows": staged.join(doomed.select("import_id"), "import_id", "left_anti").select(*staged.columns),
        "deleted": doomed.join(rows, "import_id", "left").select("import_id", "filename", "status", *counts),
    }


def cascade_counts(
    customers: DataFrame,
    units: DataFrame,
    tasks: DataFrame,
    phones: DataFrame,
    addresses: DataFrame,
    tax_id: str = PLACEHOLDER_TAX_ID,
) -> DataFrame:
    """Rows deleted and references nulled per table when deleting customers with ``tax_id``.

    Each count is one semi- or anti-join against the (small) set of deleted
    customer or unit ids; no table is counted twice.
    """
    doomed = customers.where(F.col("tax_id") == tax_id)
    gone = doomed.select(F.col("id").alias("customer_id")).distinct()
    gone_units = units.join(gone, "customer_id", "left_semi").select(F.col("id").alias("unit_id")).distinct()

    def owned(df: DataFrame) -> DataFrame:
        return df.join(gone, "customer_id", "left_semi")

    def orphaned(df: DataFrame) -> DataFrame:
        # survivors (null customer ids included) that point at a deleted unit
        return df.join(gone, "customer_id", "left_anti").join(gone_units, "unit_id", "left_semi")

    def row(name: str, deleted: DataFrame, nulled: DataFrame | None) -> DataFrame:
        d = deleted.agg(F.count(F.lit(1)).cast("bigint").alias("deleted"))
        n = (
            nulled.agg(F.count(F.lit(1)).cast("bigint").alias("nulled"))
            if nulled is not None
            else d.select(F.lit(0).cast("bigint").alias("nulled"))
        )
        return single_row(d, n).select(F.lit(name).alias("table_name"), "deleted", "nulled")

    parts = [
        row("customers", doomed, None),
        row("units", owned(units), None),
        row("tasks", owned(tasks), orphaned(tasks)),
        row("phones", owned(phones), None),
        row("addresses", owned(addresses), orphaned(addresses)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
