"""From crawled documents to training data, stage by stage.

Each stage is a function of the session, the documents that are left and the folder
of the tables. Its result is stored before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.llm.common import saved, table, tokenizer_file
from leadflow.llm.decontamination import decontaminated
from leadflow.llm.mixing import mix
from leadflow.llm.simhash import without_near_duplicates
from leadflow.llm.token_store import stored_checksums
from leadflow.llm.toxicity import without_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model rejects go."""
    return without_toxic(docs, table(spark, root, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return without_near_duplicates(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold much benchmark text go."""
    return decontaminated(docs, table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents stay, go or are repeated, so that each source has its weight."""
    return mix(docs)


def store_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents are stored as token ids; the result tells where each lies."""
    return stored_checksums(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_text),
    ("source mix", mix_sources),
    ("token ids", store_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over all documents."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
