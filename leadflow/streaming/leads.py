"""Stage lead files as they arrive, each file exactly once.

The ledger that decides whether a file is new is the stored import ledger plus
the ledger rows this stream wrote in earlier micro-batches. A micro-batch that
is replayed after a crash rewrites its own folders, and a file seen in an
earlier micro-batch is skipped, so restarts never stage a file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadflow.operators import staging
from leadflow.sources import files
from leadflow.schemas import STAGED_ROWS, B, L, S, TS, schema_of
from leadflow.streaming.common import all_output, earlier_output, run_available, write_batch_output

STAGED_COLUMNS = ["file", "row_idx", "raw_tax_id", "tax_key", "unit_key", "status", "reason"]

# staged rows as the batch job writes them, without the import id
STAGED_SCHEMA: StructType = StructType([f for f in STAGED_ROWS.fields if f.name != "import_id"])

STREAM_LEDGER_SCHEMA: StructType = schema_of(
    ("filename", S), ("status", S), ("total_rows", L), ("rows_valid", L), ("rows_failed", L),
    ("restaged", B), ("started_at", TS), ("finished_at", TS),
)


def lead_csv_stream(
    spark: SparkSession,
    folder: str,
    header: list[str],
    max_files: int | None = None,
    null_tokens: tuple[str, ...] = files.NULL_TOKENS,
) -> DataFrame:
    """Stream ``;``-separated lead files with one header layout as they arrive.

    Each file is read whole within one micro-batch, so every line's position
    in its file is computed inside the micro-batch (see ``stage_stream``).
    """
    schema = files.delimited_schema(header, files.LEAD_HEADER_ALIASES)
    reader = (
        spark.readStream.schema(schema)
        .option("sep", ";")
        .option("header", "true")
        .option("mode", "PERMISSIVE")
        .option("nullValue", "")
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    raw = reader.csv(folder).where(F.col(files.OVERFLOW).isNull())
    conformed = raw.withColumn("file", files.relative_file(F.col("_metadata.file_path"), folder))
    # row_idx is not known yet: lead_layout gives a null placeholder, dropped here
    return conformed.select(
        *files.lead_layout(conformed, null_tokens),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
    ).drop("row_idx")


def stage_stream(spark: SparkSession, lines: DataFrame, imports: DataFrame, out: str, now) -> None:
    """Run the staging stream over everything available, writing under ``out``."""
    staged_dir, ledger_dir = f"{out}/staged", f"{out}/ledger"

    def process(batch: DataFrame, batch_id: int) -> None:
        # the micro-batch feeds the file check and the staged rows; read it once
        batch = batch.persist()
        try:
            stage_batch(batch, batch_id)
        finally:
            batch.unpersist()

    def stage_batch(batch: DataFrame, batch_id: int) -> None:
        if "row_idx" not in batch.columns:
            batch = files.with_line_index(batch, "file", "_path", "_block").drop("_path", "_block")
        seen = earlier_output(spark, ledger_dir, STREAM_LEDGER_SCHEMA, batch_id).select("filename", "status")
        ledger = imports.select("filename", "status").unionByName(seen)
        offered = staging.distinct_files(batch)
        take = staging.new_files(offered, ledger)
        staged = staging.staged_payload(batch.join(take.select("file"), "file", "left_semi"))
        written = spark.read.schema(STAGED_SCHEMA).parquet(write_batch_output(staged, staged_dir, batch_id))
        counts = written.groupBy(F.col("file").alias("filename")).agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(F.col("status") == "valid").alias("rows_valid"),
            F.count_if(F.col("status") == "invalid").alias("rows_failed"),
        )
        entries = counts.join(take.select(F.col("file").alias("filename"), F.col("stuck").alias("restaged")), "filename")
        write_batch_output(
            entries.select(
                "filename",
                F.lit("completed").alias("status"),
                "total_rows",
                "rows_valid",
                "rows_failed",
                "restaged",
                now.cast("timestamp_ntz").alias("started_at"),
                now.cast("timestamp_ntz").alias("finished_at"),
            ),
            ledger_dir,
            batch_id,
        )

    run_available(lines.writeStream.foreachBatch(process), f"{out}/checkpoint")


def staged_output(spark: SparkSession, out: str) -> DataFrame:
    return all_output(spark, f"{out}/staged", STAGED_SCHEMA).select(*STAGED_COLUMNS)


def ledger_output(spark: SparkSession, out: str) -> DataFrame:
    return all_output(spark, f"{out}/ledger", STREAM_LEDGER_SCHEMA)
