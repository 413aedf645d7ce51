"""Spark session and shared-folder helpers.

On a cluster the session comes from the platform; ``build_session`` is for
local runs and tests. Jobs never pick a machine-local folder themselves: any
intermediate output goes under ``spark.checkpoint.dir``, the shared folder the
cluster names. Only when that setting is absent (a local run) is a fresh
temporary folder created and registered; on a cluster that is an error.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LOCAL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app: str = "leadflow", master: str = "local[*]", shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    b = SparkSession.builder.master(master).appName(app).config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in {**LOCAL_CONF, **(extra or {})}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    shared_dir(spark)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Only a local run may leave the setting out: it gets a fresh local folder. On a
    cluster such a folder would be another one on every machine.
    """
    named = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not named and not sc.getCheckpointDir() and not is_local(sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(named or tempfile.mkdtemp(prefix="leadflow-checkpoint-"))
    return (named or sc.getCheckpointDir()).rstrip("/")


def is_local(master: str) -> bool:
    """Whether driver and executors are one process."""
    return master == "local" or master.startswith("local[")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run."""
    base = shared_dir(spark)
    path = f"{base}/leadflow/{purpose}-{datetime.now():%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"
    if base.startswith("/") or base.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder once and read it back.

    Several branches then read only their own columns, nothing is computed
    twice, and a lost executor costs no more than its running tasks.
    """
    path = f"{work_dir(df.sparkSession, purpose)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where one intermediate feeds several branches of a plan and column
    pruning would otherwise keep Spark from reusing it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def ts(value: datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal (wall-clock time, no zone)."""
    text = value.strftime("%Y-%m-%d %H:%M:%S") if isinstance(value, datetime) else value
    return F.lit(text).cast("timestamp_ntz")
