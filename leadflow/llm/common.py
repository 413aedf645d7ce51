"""Pieces that several text operators share."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.session import stored as saved

__all__ = ["WHITE", "by_batch", "fold", "saved", "table", "tokenizer_file"]

WHITE = "\x20\x09-\x0d"
"""ASCII white space, as the inside of a regular expression's character class."""


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document; a missing id falls in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def by_batch(function: Callable[[pa.RecordBatch], dict | None], schema: pa.Schema) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For ``mapInArrow``: ``function`` gives the output columns of each batch."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and (columns := function(batch)) is not None:
                yield pa.RecordBatch.from_pydict(columns, schema=schema)

    return run
