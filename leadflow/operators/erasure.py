"""Erasing persons who have not been active for long, from every table that holds them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.keys import TAX_ID_WIDTH, match_key, normalize_tax_id
from leadflow.operators.references import delete_cascade

OWNED = {"customers": "id", "units": "customer_id", "tasks": "customer_id", "phones": "customer_id", "addresses": "customer_id", "customer_origin": "customer_id"}
"""Tables whose rows belong to a customer, and the column that says to which."""

NAMED = ["lead_rows", "staged_rows", "answers", "screen_captures", "portal_records"]
"""Tables whose rows name a person by tax id. Manifests do so in their records."""


def named_tax_id(table: str) -> Column:
    if table == "lead_rows":
        return normalize_tax_id("raw_tax_id")
    if table == "answers":
        return match_key("tax_id", TAX_ID_WIDTH)
    return F.col("tax_key" if table == "staged_rows" else "tax_id")


def inactive_customers(customers: DataFrame, tasks: DataFrame, before: Column) -> DataFrame:
    """``id`` and ``tax_id`` of the customers who, like all their tasks, last changed before a time."""
    active = tasks.where(F.col("updated_at") >= before).select(F.col("customer_id").alias("id")).distinct()
    return customers.where(F.col("updated_at") < before).select("id", "tax_id").join(active, "id", "left_anti")


def tax_ids_to_erase(customers: DataFrame, doomed: DataFrame) -> DataFrame:
    """The tax ids of ``doomed`` customers that no remaining customer has."""
    remaining = customers.join(doomed.select("id"), "id", "left_anti").select("tax_id")
    return doomed.select("tax_id").distinct().join(remaining, "tax_id", "left_anti")


def removed_rows(tables: dict[str, DataFrame], doomed: DataFrame) -> DataFrame:
    """How many rows each table holds of each ``doomed`` customer: ``customer_id``, ``table_name``, ``n_removed``.

    Customers who share a tax id each count its rows.
    """
    names = tax_ids_to_erase(tables["customers"], doomed)
    owners = doomed.select(F.col("id").alias("customer_id"))
    count = F.count(F.lit(1)).alias("n_removed")
    counts = [
        tables[table].select(F.col(column).alias("customer_id")).join(owners, "customer_id", "left_semi").groupBy("customer_id").agg(count).withColumn("table_name", F.lit(table))
        for table, column in OWNED.items()
    ]
    by_name = {table: tables[table].select(named_tax_id(table).alias("tax_id")) for table in NAMED}
    by_name["manifests"] = tables["manifests"].select(F.explode("records.tax_id").alias("tax_id"))
    for table, rows in by_name.items():
        found = rows.join(names, "tax_id", "left_semi").groupBy("tax_id").agg(count)
        counts.append(found.join(doomed, "tax_id").select(F.col("id").alias("customer_id"), "n_removed", F.lit(table).alias("table_name")))
    return reduce(DataFrame.unionByName, counts).select("customer_id", "table_name", "n_removed")


def without_persons(tables: dict[str, DataFrame], doomed: DataFrame) -> dict[str, DataFrame]:
    """All ``tables`` without the ``doomed`` customers; manifests stay, without their records."""
    names = tax_ids_to_erase(tables["customers"], doomed)
    left = delete_cascade({table: tables[table] for table in OWNED}, "customers", doomed)
    for table in NAMED:
        rows = tables[table]
        left[table] = rows.withColumn("_named", named_tax_id(table)).join(names.withColumnRenamed("tax_id", "_named"), "_named", "left_anti").select(*rows.columns)
    manifests = tables["manifests"]
    # a manifest holds one claim, so its erased tax ids are few
    erased = manifests.select("batch", F.explode("records.tax_id").alias("tax_id")).join(names, "tax_id", "left_semi")
    erased = erased.groupBy("batch").agg(F.collect_set("tax_id").alias("_erased"))
    kept = F.filter("records", lambda r: ~F.coalesce(F.array_contains("_erased", r["tax_id"]), F.lit(False)))
    left["manifests"] = manifests.join(erased, "batch", "left").withColumn("records", kept).select(*manifests.columns)
    return left
