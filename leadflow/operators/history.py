"""What the lookup history says about installations and about the files that led to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.operators.load import stored_pairs
from leadflow.operators.reports import finished
from leadflow.operators.staging import keyed
from leadflow.session import stored


def answer_periods(tasks: DataFrame) -> DataFrame:
    """The lookup history as periods of unchanged answer, numbered per installation.

    The last period of each installation has no end. Lookups without an
    installation or a response say nothing about a holder and are left out.
    """
    pair = Window.partitionBy("customer_id", "unit_id")
    in_order = pair.orderBy("updated_at", "id")
    lookups = finished(tasks).where("unit_id IS NOT NULL AND response_id IS NOT NULL")
    changed = F.coalesce(F.col("response_id") != F.lag("response_id").over(in_order), F.lit(True))
    numbered = lookups.withColumn("changed", changed.cast("bigint")).withColumn(
        "period_no", F.sum("changed").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    # Grouped within the pairs' partitions, so nothing is shuffled again.
    periods = numbered.groupBy("customer_id", "unit_id", "period_no").agg(
        F.max("response_id").alias("response_id"),
        F.min("updated_at").alias("valid_from"),
        F.max("updated_at").alias("last_seen"),
        F.count(F.lit(1)).alias("n_lookups"),
        F.max_by("partner_no", F.struct("updated_at", "id")).alias("partner_no"),
    )
    valid_to = F.lead("valid_from").over(pair.orderBy("period_no"))
    return periods.select(
        "customer_id", "unit_id", "period_no", "response_id", "valid_from", valid_to.alias("valid_to"), "last_seen", "n_lookups", "partner_no"
    )


def latest_outcomes(tasks: DataFrame, customers: DataFrame, units: DataFrame) -> DataFrame:
    """Status of the newest finished lookup of each stored (tax_id, unit_no)."""
    newest = F.max(F.struct("updated_at", "id", "status")).alias("newest")
    per_unit = finished(tasks).where("unit_id IS NOT NULL").groupBy("customer_id", "unit_id").agg(newest)
    per_pair = per_unit.join(stored_pairs(customers, units), ["customer_id", "unit_id"]).groupBy("tax_id", "unit_no").agg(F.max("newest").alias("newest"))
    return per_pair.select("tax_id", "unit_no", F.col("newest.status").alias("outcome"))


def lead_file_yield(lines: DataFrame, customers: DataFrame, units: DataFrame, tasks: DataFrame) -> DataFrame:
    """What each lead file brought: its pairs, those no earlier file had, and their latest outcomes.

    Files are in name order. Invalid lines count as one pair of nulls per file,
    which keeps files without a valid line in the result, with zeros.
    """
    keys = [F.when(F.col("valid"), F.col(key)).alias(name) for key, name in (("tax_key", "tax_id"), ("unit_key", "unit_no"))]
    pairs = stored(keyed(lines).select("file", *keys).distinct(), "file-pairs")
    first = pairs.where("tax_id IS NOT NULL").groupBy("tax_id", "unit_no").agg(F.min("file").alias("file"))
    new = first.groupBy("file").agg(F.count(F.lit(1)).alias("new_pairs"))
    per_file = pairs.join(latest_outcomes(tasks, customers, units), ["tax_id", "unit_no"], "left").groupBy("file").agg(
        F.count("tax_id").alias("pairs"),
        F.count("outcome").alias("processed"),
        F.count_if(F.col("outcome") == "active").alias("active"),
        F.count_if(F.col("outcome") == "inactive").alias("inactive"),
    )
    return per_file.join(new, "file", "left").select(
        "file",
        "pairs",
        F.coalesce("new_pairs", F.lit(0)).cast("bigint").alias("new_pairs"),
        "processed",
        (F.col("pairs") - F.col("processed")).alias("pending"),
        "active",
        "inactive",
    )
