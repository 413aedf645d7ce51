"""Lead lines with one bad key: which stored installation do the other key and the name point to?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.keys import UNIT_NO_WIDTH, rejection_reason
from leadflow.functions.text import WHITESPACE_CHARS, blank_to_null
from leadflow.operators.staging import keyed

INSTALLATION = ["customer_id", "unit_id", "tax_id", "unit_no"]


def plain_name(name: str) -> Column:
    """A name in lower case without any white space; null if nothing is left."""
    return blank_to_null(F.lower(F.translate(F.col(name), WHITESPACE_CHARS, "")))


def fitting_installations(lines: DataFrame, customers: DataFrame, units: DataFrame) -> DataFrame:
    """Every rejected line (raw or staged) with ``n_fits``, and the installation if exactly one fits.

    Installations are first counted by tax id and name, and by number and name. So a
    line meets at most one row, however often its key occurs.
    """
    rejected = keyed(lines).where(~F.col("valid"))
    unit_key = F.when(F.length("unit_key") == UNIT_NO_WIDTH, F.col("unit_key"))
    kind = F.when(F.col("tax_key").isNotNull(), F.lit("tax_id")).otherwise(F.lit("unit_no"))
    rejected = rejected.withColumns({"_kind": kind, "_key": F.coalesce("tax_key", unit_key), "_name": plain_name("name")})
    # lines that can't match get names of their own, so that they don't meet in one task
    alone = F.concat(F.lit(" "), F.xxhash64("file", "row_idx"))
    rejected = rejected.withColumn("_name", F.when(F.col("_key").isNotNull() & F.col("_name").isNotNull(), F.col("_name")).otherwise(alone))

    owners = customers.select(F.col("id").alias("customer_id"), "tax_id", plain_name("name").alias("_name")).where("_name IS NOT NULL")
    stored = units.select(F.col("id").alias("unit_id"), "customer_id", "unit_no").join(owners, "customer_id")
    sides = [stored.select(F.lit(c).alias("_kind"), F.col(c).alias("_key"), "_name", F.struct(*INSTALLATION).alias("_fit")) for c in ("tax_id", "unit_no")]
    fits = sides[0].unionByName(sides[1]).groupBy("_kind", "_key", "_name").agg(F.count(F.lit(1)).alias("_n"), F.min("_fit").alias("_fit"))
    found = rejected.join(fits, ["_kind", "_key", "_name"], "left")
    return found.withColumn("n_fits", F.coalesce("_n", F.lit(0))).withColumn("fit", F.when(F.col("_n") == 1, F.col("_fit"))).drop("_kind", "_key", "_name", "_n", "_fit")


def rescued_leads(lines: DataFrame, customers: DataFrame, units: DataFrame) -> DataFrame:
    """One row per rejected raw line with its reason and what it points to."""
    found = fitting_installations(lines, customers, units)
    return found.select("file", "row_idx", rejection_reason("tax_key", "unit_key").alias("reason"), "n_fits", *(F.col(f"fit.{c}").alias(c) for c in INSTALLATION))
