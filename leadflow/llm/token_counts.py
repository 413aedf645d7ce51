"""Token counts of whole texts, for budgets and context limits."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.common import by_batch, table, tokenizer_file
from leadflow.llm.pieces import LONE_SPACE, PieceTable, byte_batches

COUNTED = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64())])


@lru_cache(maxsize=2)
def _lengths(model: str) -> PieceTable:
    """Token counts by piece, kept for the life of the worker process."""
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_file=model)
    return PieceTable(lambda pieces: map(len, processor.encode(pieces, num_threads=1)) if pieces else ())


def lengths(texts: list[str | None], model: str) -> np.ndarray:
    """Tokens of each text, null and empty texts having none."""
    totals, known = np.zeros(len(texts), "int64"), _lengths(model)
    for batch in byte_batches(texts, LONE_SPACE):
        parts = [LONE_SPACE.split(part) for _, _, part in batch]
        for (row, _, _), counts in zip(batch, known.look_up(parts), strict=True):
            totals[row] += sum(counts)
    return totals


def count_tokens(docs: DataFrame, model: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds ``limit`` tokens.

    ``model`` is a SentencePiece BPE file. Only the counts leave the workers.
    Texts are handled in batches of about equal bytes, longer ones cut at lone
    spaces, which no token of such a model spans. Null texts count as empty;
    repeated rows, null ids and further columns change nothing for other rows.
    """

    def count(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"], "n_tokens": lengths(batch["text"].to_pylist(), model)}

    sized = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    counted = sized.mapInArrow(by_batch(count, COUNTED), "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents with a 32k-piece vocabulary."""
    return count_tokens(table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))
