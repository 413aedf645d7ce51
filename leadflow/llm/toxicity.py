"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Labels confirm some toxic documents; most text has none, and some of it is toxic
too. Non-negative positive-unlabelled learning (Kiryo et al., 2017) estimates the
risk on clean text as that on all text less the toxic share of it, and stops
lowering this estimate once it falls below zero, where only noise is left to fit.

The classifier is a logistic model over the words that toxic examples use far more
often than text in general.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.common import by_batch, fold, saved, table
from leadflow.llm.hashing import LOWER_LETTERS, HashIndex, hashed_words

HELD_OUT = 1
FOLDS = 3
"""Documents in fold HELD_OUT of FOLDS give no labels and no text to learn from."""

MOST_TOXIC = 4000
MOST_UNLABELLED = 8000
"""Bounds of the sample that the driver learns from, spread evenly by a hash of the ids."""

REJECT = 0.7


def word_counts(texts: list[str | None], index: HashIndex | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, word and count of the different words of each text; with ``index`` only its words, by their place in it."""
    rows, words = [np.zeros(0, "int64")], [np.zeros(0, "int64")]
    for batch in hashed_words(texts, LOWER_LETTERS):
        values = batch.hash if index is None else index.find(batch.hash)
        known = slice(None) if index is None else values >= 0
        rows.append(batch.row[known])
        words.append(values[known])
    row, word = np.concatenate(rows), np.concatenate(words)
    order = np.lexsort((word, row))
    row, word = row[order], word[order]
    first = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (word[1:] != word[:-1]))) if len(row) else np.zeros(0, "int64")
    return row[first], word[first], np.diff(np.append(first, len(row)))


@dataclass
class Classifier:
    words: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        row, word, count = word_counts(texts, HashIndex(self.words))
        sums = np.bincount(row, self.weights[word] * np.log1p(count), len(texts))
        return 1 / (1 + np.exp(-np.clip(sums + self.bias, -30, 30)))


def telling_words(word: np.ndarray, toxic: np.ndarray, n_toxic: int, n_unlabelled: int) -> np.ndarray:
    """Words that several toxic texts have, at over three times the rate of unlabelled ones."""
    words, place = np.unique(word, return_inverse=True)
    in_toxic, in_all = np.bincount(place, toxic, len(words)), np.bincount(place, ~toxic, len(words))
    ratio = (in_toxic + 0.5) / (n_toxic + 1) / ((in_all + 0.5) / (n_unlabelled + 1))
    return words[(in_toxic >= min(3, max(1, n_toxic // 8))) & (ratio > 3)]


def learn(row: np.ndarray, word: np.ndarray, count: np.ndarray, toxic: np.ndarray, prior: float, steps: int = 400) -> Classifier:
    """Fit the model. ``toxic`` marks the confirmed texts by row; all others are unlabelled, a share ``prior`` of them toxic."""
    n_toxic, n_all = int(toxic.sum()), int((~toxic).sum())
    if not n_toxic or not n_all:
        return Classifier(np.zeros(0, "int64"), np.zeros(0), float(np.log(max(prior, 1e-3) / (1 - min(prior, 0.5)))))
    words = telling_words(word, toxic[row], n_toxic, n_all)
    place = HashIndex(words).find(word)
    row, value, place = row[place >= 0], np.log1p(count[place >= 0]), place[place >= 0]
    parameters = np.append(np.zeros(len(words)), np.log(prior / (1 - prior)))
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        z = np.bincount(row, parameters[place] * value, len(toxic)) + parameters[-1]
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        as_clean = np.logaddexp(0, z)
        clean_risk = as_clean[~toxic].mean() - prior * as_clean[toxic].mean()
        of_clean = np.where(toxic, -prior * p / n_toxic, p / n_all)
        slope = np.where(toxic, prior * (p - 1) / n_toxic, 0) + of_clean if clean_risk >= 0 else -of_clean
        gradient = np.append(np.bincount(place, slope[row] * value, len(words)) + 2e-5 * parameters[:-1], slope.sum())
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        parameters -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        # A text without telling words is no likelier toxic than texts in general.
        parameters[-1] = min(parameters[-1], np.log(prior / (1 - prior)))
    return Classifier(words, parameters[:-1], float(parameters[-1]))


def train(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Learn from at most MOST_TOXIC confirmed and MOST_UNLABELLED other documents outside the held-out fold."""
    spread = F.xxhash64("doc_id", F.lit("toxicity"))
    learnable = F.col("doc_id").isNotNull() & (fold(F.col("doc_id"), FOLDS) != HELD_OUT)
    labelled = labels.where(learnable & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    confirmed = labelled.where("toxic = 1").select("doc_id").distinct().orderBy(spread).limit(MOST_TOXIC)
    others = docs.where(learnable).select("doc_id").distinct().orderBy(spread).limit(MOST_UNLABELLED)
    chosen = saved(confirmed.withColumn("confirmed", F.lit(True)).unionByName(others.withColumn("confirmed", F.lit(False))), "toxicity-sample")
    share = labelled.agg(F.avg("toxic")).first()[0]
    prior = min(0.5, max(0.01, share if share is not None else 0.01))

    schema = pa.schema([("confirmed", pa.bool_()), ("words", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))])

    def count(batch: pa.RecordBatch) -> dict:
        row, word, counts = word_counts(batch["text"].to_pylist())
        ends = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype("int32")
        lists = {name: pa.ListArray.from_arrays(ends, pa.array(values, pa.int64())) for name, values in (("words", word), ("counts", counts))}
        return {"confirmed": batch["confirmed"]} | lists

    # The sample's size is bounded above.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("confirmed", "text")
    sample = texts.mapInArrow(by_batch(count, schema), "confirmed boolean, words array<long>, counts array<long>").toArrow().combine_chunks()
    toxic = np.array(sample["confirmed"].to_pylist(), bool)
    lengths = np.array([len(words) for words in sample["words"]], "int64")
    flat = {name: np.concatenate([np.zeros(0, "int64"), *(c.flatten().to_numpy() for c in sample[name].chunks)]) for name in ("words", "counts")}
    return learn(np.repeat(np.arange(len(toxic)), lengths), flat["words"], flat["counts"], toxic, prior)


def with_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``score`` to rows with a ``text``: from 0 to 1, how likely it is toxic.

    Null and empty texts have the score of a text without telling words. Only
    ``text`` decides a score; equal texts have equal scores.
    """
    model = train(docs.select("doc_id", "text"), labels)
    score = F.pandas_udf(lambda texts: pd.Series(model.scores(texts.tolist())), "double")
    return docs.withColumn("score", score("text"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, and whether it is to be rejected."""
    scored = with_toxicity(table(spark, root, "documents").select("doc_id", "text"), table(spark, root, "labels"))
    held_out = (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out")
    return scored.select("doc_id", held_out, "score", (F.col("score") >= REJECT).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not rejected, with the columns they had."""
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return with_toxicity(rows, labels).where(F.col("score") < REJECT).select("row.*")
