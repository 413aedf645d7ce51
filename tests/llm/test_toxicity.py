import os

import pytest
from pyspark.sql import functions as F

from leadflow.llm.toxicity import document_toxicity, with_toxicity, without_toxic


def test_held_out_accuracy(spark):
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels = spark.read.parquet(f"{root}/labels.parquet")
    found = document_toxicity(spark, root)
    assert found.count() == spark.read.parquet(f"{root}/documents.parquet").count()
    held = found.join(labels, "doc_id").where("held_out AND toxic IS NOT NULL").select("score", "predicted", "toxic").toPandas()
    right = held[(held.predicted == 1) & (held.toxic == 1)]
    assert len(right) >= 0.8 * (held.toxic == 1).sum()
    assert len(right) >= 0.9 * (held.predicted == 1).sum()
    assert held.score.between(0, 1).all()


def test_odd_texts(spark, odd_docs):
    labels = spark.createDataFrame([(5, 1, 0), (6, 1, None), (7, None, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    for some in (labels, labels.limit(0)):
        scored = with_toxicity(odd_docs.drop("score"), some).collect()
        assert len(scored) == odd_docs.count() and all(0 <= r.score <= 1 for r in scored)
        assert without_toxic(odd_docs, some).columns == odd_docs.columns
        assert without_toxic(odd_docs.limit(0), some).count() == 0
    assert not without_toxic(odd_docs, labels).where(F.col("text").isNull()).isEmpty()


@pytest.mark.parametrize("bad", ["rude"])
def test_learns_from_few_examples(spark, bad):
    """Made-up texts: the toxic ones contain one word that others lack."""
    docs = spark.range(900).select(F.col("id").alias("doc_id"), F.concat(F.lit("some plain words "), F.col("id") % 50, F.when(F.col("id") % 9 == 0, F.lit(f" {bad}")).otherwise(F.lit(""))).alias("text"))
    labels = docs.where("doc_id < 450").select("doc_id", (F.col("doc_id") % 9 == 0).cast("int").alias("toxic"))
    kept = {r.doc_id for r in without_toxic(docs, labels).collect()}
    assert kept == {i for i in range(900) if i % 9}
