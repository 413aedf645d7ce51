"""Scans of the stored tables.

A table lives at ``<root>/<name>.parquet`` (one file or a folder of part
files). Reads always use the explicit schema, so Catalyst can prune columns and
push filters into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from leadflow.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class Tables:
    """Lazy accessor for the tables under one root folder."""

    spark: SparkSession
    root: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
