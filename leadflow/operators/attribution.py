"""Attribution of finished lookups to supplier and source file.

Task history is first collapsed to (customer, day, status, response, extracted)
counts, so the placeholder customer that owns a large share of all tasks
becomes a handful of rows before the joins on ``customer_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.operators.reports import finished
from leadflow.operators.staging import keyed

DEFAULT_SUPPLIER = "fornecedor2"  # label of lookups whose customer has no supplier
HISTORICAL = "historical"  # never extracted: imported by hand
OPERATIONAL = "operational"  # extracted, but no staged file is known for the customer


def latest_file_per_customer(lines: DataFrame) -> DataFrame:
    """File and row of each tax id's last valid line in staging order (file, row_idx)."""
    k = keyed(lines).where("valid")
    last = k.groupBy("tax_key").agg(F.max(F.struct("file", "row_idx")).alias("_last"))
    return last.select(F.col("tax_key").alias("tax_id"), F.col("_last.file").alias("file"), F.col("_last.row_idx").alias("row_idx"))


def attributed_agg(
    tasks: DataFrame,
    responses: DataFrame,
    customers: DataFrame,
    customer_origin: DataFrame,
    lines: DataFrame,
    default_supplier: str = DEFAULT_SUPPLIER,
) -> DataFrame:
    """Finished lookups with a known response by day, status, message, supplier and origin.

    A customer with k origin rows counts each lookup k times; a null supplier or
    no origin row gives ``default_supplier``.
    """
    per_customer = (
        finished(tasks)
        .where(F.col("response_id").isNotNull())
        .groupBy(
            "customer_id",
            F.to_date("updated_at").alias("day"),
            "status",
            "response_id",
            F.col("extracted_at").isNotNull().alias("extracted"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )
    cat = responses.select(F.col("id").alias("response_id"), "message", F.col("status").alias("response_status"))
    cust_file = customers.select(F.col("id").alias("customer_id"), "tax_id").join(
        latest_file_per_customer(lines).select("tax_id", F.col("file").alias("latest_file")), "tax_id"
    )
    origin = customer_origin.select("customer_id", "supplier")
    rows = (
        per_customer.join(cat, "response_id")
        .join(cust_file.select("customer_id", "latest_file"), "customer_id", "left")
        .join(origin, "customer_id", "left")
    )
    labelled = rows.select(
        "day",
        "status",
        "message",
        "response_status",
        F.coalesce(F.col("supplier"), F.lit(default_supplier)).alias("supplier"),
        F.when(~F.col("extracted"), F.lit(HISTORICAL))
        .otherwise(F.coalesce(F.col("latest_file"), F.lit(OPERATIONAL)))
        .alias("origin"),
        "n",
    )
    return labelled.groupBy("day", "status", "message", "response_status", "supplier", "origin").agg(
        F.sum("n").cast("bigint").alias("n")
    )


def supplier_filter(attributed: DataFrame, supplier: str) -> DataFrame:
    """Rows of one supplier, compared exactly (case and trailing spaces matter)."""
    return attributed.where(F.col("supplier") == F.lit(supplier))


def filter_dimensions(
    attributed: DataFrame,
    supplier: str | None = None,
    origins: str | list[str] | None = None,
) -> DataFrame:
    """The report's dimension filters, ANDed: one supplier (exact), one or several origins."""
    out = attributed
    if supplier is not None:
        out = out.where(F.col("supplier") == F.lit(supplier))
    if origins is not None:
        values = [origins] if isinstance(origins, str) else list(origins)
        out = out.where(F.col("origin").isin(*values))
    return out


def top_origins(attributed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` origins with the most lookups, ties by origin name."""
    per_origin = attributed.groupBy("origin").agg(F.sum("n").cast("bigint").alias("n"))
    order = [F.col("n").desc(), F.col("origin").asc()]
    top = per_origin.orderBy(*order).limit(k)
    return top.withColumn("rank_no", F.row_number().over(Window.orderBy(*order)).cast("int"))
