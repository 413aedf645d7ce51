"""Shared pieces of the streaming jobs.

Every stream writes through ``foreachBatch`` into folders keyed by the
micro-batch id. ``foreachBatch`` is at-least-once, so a micro-batch may run
again after a crash: each attempt writes a new attempt folder and then a
commit marker, and readers take the latest committed attempt of every
micro-batch. A replay therefore replaces its earlier output instead of adding a
second copy, and no file is ever deleted. Progress is kept in the checkpoint
folder, so a restarted stream resumes after the last committed micro-batch.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leadflow.schemas import TABLES
from leadflow.sources import fs
from leadflow.sources.tables import table_path

BATCH_COL = "micro_batch"


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the files of a stored table: its folder, or the single file by name."""
    path = table_path(root, name)
    reader = spark.readStream.schema(TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))


def stream_folder(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Stream every Parquet file that appears anywhere under ``path``."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def write_batch_output(df: DataFrame, folder: str, batch_id: int, partition_by: list[str] | None = None) -> str:
    """Write one attempt of a micro-batch's output and mark it committed."""
    spark = df.sparkSession
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = f"{folder}/{BATCH_COL}={batch_id}/attempt={attempt}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    fs.write_text(spark, f"{folder}/{BATCH_COL}={batch_id}/_committed-{attempt}", attempt)
    return path


def committed_outputs(spark: SparkSession, folder: str) -> dict[int, str]:
    """Micro-batch id -> folder of its latest committed attempt."""
    out = {}
    for name in fs.list_names(spark, folder):
        if not name.startswith(f"{BATCH_COL}="):
            continue
        markers = [m for m in fs.list_names(spark, f"{folder}/{name}") if m.startswith("_committed-")]
        if markers:
            attempt = max(markers).removeprefix("_committed-")
            out[int(name.split("=", 1)[1])] = f"{folder}/{name}/attempt={attempt}"
    return out


def earlier_output(spark: SparkSession, folder: str, schema: StructType, batch_id: int) -> DataFrame:
    """Outputs of the micro-batches before ``batch_id`` (empty before the first)."""
    paths = [p for i, p in sorted(committed_outputs(spark, folder).items()) if i < batch_id]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def all_output(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Every micro-batch's committed output."""
    paths = [p for _, p in sorted(committed_outputs(spark, folder).items())]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths).select(*schema.names)


def run_available(query_builder, checkpoint: str) -> None:
    """Process everything available now, then stop (resumable from ``checkpoint``)."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def sink_output(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """What a stream has written to ``folder`` through Spark's file sink so far."""
    if not fs.exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


def latest_output(spark: SparkSession, folder: str) -> str | None:
    """Folder of the last committed micro-batch's output."""
    done = committed_outputs(spark, folder)
    return done[max(done)] if done else None
