"""Whom to contact at each installation whose holder is confirmed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.operators.reports import finished


def confirmed_holders(tasks: DataFrame) -> DataFrame:
    """The latest lookup of each customer's installation, where it confirmed the holder."""
    latest = F.max(F.struct("updated_at", "id", "status", "partner_no")).alias("latest")
    found = finished(tasks).where(F.col("unit_id").isNotNull()).groupBy("customer_id", "unit_id").agg(latest)
    return found.where(F.col("latest.status") == "active").select(
        "customer_id", "unit_id", "latest.partner_no", F.col("latest.updated_at").alias("confirmed_at")
    )


def holder_contacts(tasks: DataFrame, customers: DataFrame, units: DataFrame, phones: DataFrame, addresses: DataFrame) -> DataFrame:
    """Every confirmed holder with partner number, phone numbers by kind and the newest address of the installation."""
    holders = confirmed_holders(tasks)
    holders = holders.join(customers.select(F.col("id").alias("customer_id"), "tax_id", "name"), "customer_id")
    holders = holders.join(units.select(F.col("id").alias("unit_id"), "unit_no"), "unit_id")
    wanted = phones.where(F.col("number").isNotNull()).join(holders.select("customer_id"), "customer_id", "left_semi")
    kinds = {"mobiles": "mobile", "landlines": "landline"}
    lists = [F.sort_array(F.collect_set(F.when(F.col("kind") == kind, F.col("number")))).alias(name) for name, kind in kinds.items()]
    numbers = wanted.groupBy("customer_id").agg(*lists)
    place = ["street", "city", "state", "postcode"]
    newest = addresses.where(F.col("unit_id").isNotNull()).groupBy("unit_id").agg(F.max(F.struct("created_at", "id", *place)).alias("address"))
    found = holders.join(numbers, "customer_id", "left").join(newest, "unit_id", "left")
    none = F.array().cast("array<bigint>")
    return found.select(
        "customer_id", "unit_id", "tax_id", "name", "unit_no", "partner_no", "confirmed_at",
        *(F.coalesce(name, none).alias(name) for name in kinds), *(F.col(f"address.{c}").alias(c) for c in place),
    )
