"""Keep the daily finished-lookup counts current as task rows arrive.

The stream keeps one running count per (day, status, response id) in the state
store; that state is bounded by the calendar, not by the number of rows, so no
watermark is needed and late rows are never dropped. Each micro-batch joins
the small complete state with the response catalogue and writes the daily
report for that point in the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.operators.reports import finished
from leadflow.schemas import DAILY_AGG
from leadflow.streaming.common import latest_output, run_available, write_batch_output


def daily_stream(spark: SparkSession, tasks: DataFrame, responses: DataFrame, out: str) -> None:
    """Run the daily-count stream over everything available, writing under ``out``."""
    counts = (
        finished(tasks)
        .where(F.col("response_id").isNotNull())
        .groupBy(F.to_date("updated_at").alias("day"), "status", "response_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    cat = responses.select(F.col("id").alias("response_id"), "message", F.col("status").alias("response_status"))
    daily_dir = f"{out}/daily"

    def process(state: DataFrame, batch_id: int) -> None:
        report = state.join(cat, "response_id").groupBy("day", "status", "message", "response_status").agg(
            F.sum("n").cast("bigint").alias("n")
        )
        write_batch_output(report, daily_dir, batch_id)

    run_available(counts.writeStream.outputMode("complete").foreachBatch(process), f"{out}/checkpoint")


def current_daily(spark: SparkSession, out: str) -> DataFrame:
    """The daily report as of the last completed micro-batch."""
    last = latest_output(spark, f"{out}/daily")
    if last is None:
        return spark.createDataFrame([], DAILY_AGG)
    return spark.read.schema(DAILY_AGG).parquet(last)
