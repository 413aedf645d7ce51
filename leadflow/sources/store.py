"""The stored tables as plain Parquet folders.

    <root>/<table>/since=<n>/part-*.parquet

Appending adds files to the table's newest ``since`` folder. Restating a table
writes all of its rows to a new one, as a job cannot overwrite what it reads;
earlier folders stay. A restated folder counts once Spark has marked it complete.

A large table that changes in few places can be cut into slices of ids. Each slice
is stored like a table of its own, so that a change restates only the slices it touches:

    <root>/<table>/slice=<k>/since=<n>/part-*.parquet

Slices are written in a given order, so that a filter on its first column skips
most of their files by their statistics.

Each table changes by itself. Jobs therefore write in an order in which a rerun
completes an interrupted run, and only one job may write at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadflow.sources import fs


@dataclass(frozen=True)
class Slicing:
    """Slices of ``size`` consecutive ``id`` values, each written in ``order``."""

    size: int
    order: tuple[str, ...]


class Store:
    def __init__(
        self, spark: SparkSession, root: str, schemas: dict[str, StructType], partitions: dict[str, list[str]], sliced: dict[str, Slicing] | None = None
    ):
        self.spark, self.root, self.schemas, self.partitions, self.sliced = spark, root.rstrip("/"), schemas, partitions, sliced or {}

    def folders(self, name: str) -> list[str]:
        """The table's ``since`` folders, oldest first."""
        found = [n for n in fs.list_names(self.spark, f"{self.root}/{name}") if n.startswith("since=")]
        return [f"{self.root}/{name}/{n}" for n in sorted(found)]

    def newest(self, name: str) -> str | None:
        done = [f for f in self.folders(name) if fs.exists(self.spark, f"{f}/_SUCCESS")]
        return done[-1] if done else None

    def slices(self, name: str) -> list[str]:
        return [f"{name}/{n}" for n in fs.list_names(self.spark, f"{self.root}/{name}") if n.startswith("slice=")]

    def read(self, name: str) -> DataFrame:
        """The table as it is now; later changes don't alter the frame."""
        parts = self.slices(name) if name in self.sliced else [name]
        folders = [folder for folder in map(self.newest, parts) if folder]
        if not folders:
            return self.spark.createDataFrame([], self.schemas[name]).where("false")  # lets Spark plan an empty relation
        return self.spark.read.schema(self.schemas[name]).parquet(*folders)

    def append(self, name: str, rows: DataFrame) -> None:
        for part, some in self._parts(name, rows, rows):
            folder = self.newest(part)
            if folder is None:
                self._restate(part, some)
            else:
                self._write(name, some, folder, "append")

    def restate(self, name: str, rows: DataFrame, changed: DataFrame | None = None) -> None:
        """Replace the table by ``rows``. Of a sliced table only the slices with a ``changed`` id are written, if these are given."""
        parts = self._parts(name, rows, rows if changed is None else changed)
        for part, some in parts:
            self._restate(part, some)
        if changed is None:
            for part in set(self.slices(name)) - {part for part, _ in parts}:
                self._restate(part, rows.where("false"))

    def _parts(self, name: str, rows: DataFrame, changed: DataFrame) -> list[tuple[str, DataFrame]]:
        """What to write to each slice that holds a changed id; the whole table if it isn't sliced."""
        if name not in self.sliced:
            return [(name, rows)]
        size = self.sliced[name].size
        touched = sorted(r[0] for r in changed.select(F.floor(F.col("id") / size)).distinct().collect())
        return [(f"{name}/slice={k:06d}", rows.where(F.col("id").between(k * size, (k + 1) * size - 1))) for k in touched]

    def _restate(self, part: str, rows: DataFrame) -> None:
        name = part.split("/")[0]
        rows = rows.orderBy(*self.sliced[name].order) if name in self.sliced else rows
        self._write(name, rows, f"{self.root}/{part}/since={len(self.folders(part)):08d}", "errorifexists")

    def _write(self, name: str, rows: DataFrame, folder: str, mode: str) -> None:
        """Columns that ``rows`` lacks are stored as null."""
        columns = [
            F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in self.schemas[name].fields
        ]
        rows.select(*columns).write.mode(mode).partitionBy(*self.partitions.get(name, [])).parquet(folder)
