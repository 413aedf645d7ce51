"""How likely a neural language model finds each document.

The model is log-bilinear (Mnih and Kavukcuoglu, 2013): the vectors of the words
before a position, weighted by their distance, and the mean of a longer stretch
before it predict the next word's vector. It is trained by noise-contrastive
estimation, which needs no sum over the vocabulary, and scores with true,
normalised probabilities.

Its vocabulary is open. The most frequent words are units of their own; all others
share a unit with the words of like ending, and the word's smoothed frequency
within that unit completes its probability. Frequencies are counted over the whole
corpus. The many rare words never reach the driver: they meet their counts in a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.common import fold, saved, table
from leadflow.llm.hashing import HashIndex, hashed_words

OWN_UNITS = 192
SHARED_UNITS = 64
UNITS = OWN_UNITS + SHARED_UNITS
SIZE = 16
NEAR = 3
"""Words before a position that have weights of their own."""
FAR = 32
"""Words before a position whose mean is used."""
NOISE = 64
"""Noise words for each true word; a mini-batch shares them."""

FREQUENT = 1 << 19
"""Words whose counts are broadcast; the bound keeps that at some megabytes."""
WARM_UP = 500
"""Documents from which the driver trains the common starting point."""

END = -7046029254386353131
"""Stands for the end of a document among word hashes."""


def shared_unit(ending: np.ndarray) -> np.ndarray:
    return OWN_UNITS + ((ending * 40503 >> 7) % SHARED_UNITS)


def token_stream(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text, hash and ending of all tokens in order, each text closed by END, in batches of some hundred texts."""
    for start in range(0, len(texts), 512):
        some = texts[start : start + 512]
        batches = list(hashed_words(some))
        rows = np.concatenate([np.arange(len(some)), *(batch.row for batch in batches)])
        order = np.argsort(np.concatenate([np.full(len(some), 1), *(np.zeros(len(b.row), int) for b in batches)]) + 2 * rows, kind="stable")
        hashes = np.concatenate([np.full(len(some), END), *(batch.hash for batch in batches)])
        endings = np.concatenate([np.zeros(len(some), "int32"), *(batch.ending for batch in batches)])
        yield start + rows[order], hashes[order], endings[order]


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (its hash), its count ``n`` and the ``unit`` it would share, over all texts."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, hashes, endings in token_stream(batch["text"].to_pylist()):
                words, first, n = np.unique(hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_pydict({"word": words, "unit": shared_unit(endings[first]).astype("int32"), "n": n})

    counted = docs.select("text").mapInArrow(count, "word long, unit int, n long")
    return saved(counted.groupBy("word").agg(F.sum("n").alias("n"), F.first("unit").alias("unit")), "word-counts")


@dataclass
class Vocabulary:
    """The frequent words with their counts and units, and the totals over all words."""

    words: np.ndarray
    counts: np.ndarray
    units: np.ndarray
    tokens: int
    distinct: int
    unit_counts: np.ndarray
    unit_totals: np.ndarray
    """Smoothed size of each shared unit: its tokens and half a token for each word and for unseen ones; 1 for own units."""

    @classmethod
    def of(cls, counts: DataFrame) -> Vocabulary:
        top = counts.orderBy(F.col("n").desc(), "word").limit(FREQUENT).toArrow()
        words, n, units = (top[name].to_numpy().copy() for name in ("word", "n", "unit"))
        own = min(OWN_UNITS, len(words))
        totals = {row.unit: row for row in counts.groupBy("unit").agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).collect()}
        tokens, distinct = np.zeros(UNITS), np.zeros(UNITS)
        for unit, row in totals.items():
            tokens[unit], distinct[unit] = row.n, row.distinct
        np.subtract.at(tokens, units[:own], n[:own])
        np.subtract.at(distinct, units[:own], 1)
        smoothed = np.where(np.arange(UNITS) < OWN_UNITS, 1.0, tokens + 0.5 * (distinct + 1))
        units[:own] = np.arange(own)
        tokens[:own] = n[:own]
        return cls(words, n, units, sum(r.n for r in totals.values()), sum(r.distinct for r in totals.values()), tokens, smoothed)


class Model:
    """Vectors of units as context and as prediction, weights of the positions, and biases."""

    def __init__(self, unit_counts: np.ndarray, seed: int = 0):
        random = np.random.default_rng(seed)
        self.noise = ((unit_counts + 1) / (unit_counts + 1).sum()).astype("float32")
        self.context = (random.normal(size=(UNITS, SIZE)) * 0.3).astype("float32")
        self.target = (random.normal(size=(UNITS, SIZE)) * 0.1).astype("float32")
        self.places = np.full((NEAR + 1, SIZE), 0.5, "float32")
        self.bias = np.log(self.noise)
        self.squares = {name: np.full(getattr(self, name).shape, 1e-8, "float32") for name in self.names}

    names = ("context", "target", "places", "bias")

    def summary(self, units: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The context of each position: the units near before it, and the mean vector of those before. ``starts``: where its text begins."""
        at = np.arange(len(units))
        vectors = self.context[units]
        sums = np.vstack([np.zeros((1, SIZE)), np.cumsum(vectors, axis=0, dtype="float64")])
        opening = np.maximum(starts, at - FAR)
        mean = ((sums[at] - sums[opening]) / np.maximum(1, at - opening)[:, None]).astype("float32")
        near = np.stack([np.where(at - i >= starts, np.take(units, at - i, mode="clip"), -1) for i in range(1, NEAR + 1)])
        return near, mean, at - opening

    def predicted(self, near: np.ndarray, mean: np.ndarray) -> np.ndarray:
        padded = np.vstack([self.context, np.zeros((1, SIZE), "float32")])
        return mean * self.places[NEAR] + sum(padded[near[i]] * self.places[i] for i in range(NEAR))

    def log_probabilities(self, units: np.ndarray, starts: np.ndarray, step: int = 8192) -> np.ndarray:
        """The normalised log-probability of each unit."""
        near, mean, _ = self.summary(units, starts)
        out = np.empty(len(units))
        for i in range(0, len(units), step):
            part = slice(i, i + step)
            logits = self.predicted(near[:, part], mean[part]) @ self.target.T + self.bias
            top = logits.max(axis=1)
            out[part] = logits[np.arange(len(logits)), units[part]] - top - np.log(np.exp(logits - top[:, None]).sum(axis=1))
        return out

    def train(self, units: np.ndarray, starts: np.ndarray, rate: float, random: np.random.Generator, step: int = 4096) -> None:
        """One pass by noise-contrastive estimation, with steps that shrink for what has moved much (Adagrad)."""
        near, mean, lengths = self.summary(units, starts)
        offset = np.log(NOISE * self.noise)
        for i in range(0, len(units), step):
            part = slice(i, i + step)
            true, before, far = units[part], near[:, part], mean[part]
            context = self.predicted(before, far)
            noise = random.choice(UNITS, NOISE, p=self.noise / self.noise.sum(dtype="float64"))
            own = (context * self.target[true]).sum(axis=1) + self.bias[true] - offset[true]
            others = context @ self.target[noise].T + self.bias[noise] - offset[noise]
            up = 1 / (1 + np.exp(np.clip(own, -30, 30)))
            down = -1 / (1 + np.exp(-np.clip(others, -30, 30)))
            back = up[:, None] * self.target[true] + down @ self.target[noise]
            target = _summed(true, up[:, None] * context)
            np.add.at(target, noise, down.T @ context)
            bias = np.bincount(true, up, UNITS)
            np.add.at(bias, noise, down.sum(axis=0))
            context_step = np.zeros((UNITS, SIZE), "float32")
            places = np.empty_like(self.places)
            for k in range(NEAR):
                held = before[k] >= 0
                context_step += _summed(before[k][held], back[held] * self.places[k])
                places[k] = (back[held] * self.context[before[k][held]]).sum(axis=0)
            places[NEAR] = (back * far).sum(axis=0)
            # The mean's share of the slope goes to the units just before, which stand for the stretch.
            held = before[0] >= 0
            context_step += _summed(before[0][held], back[held] * self.places[NEAR])
            for name, slope in (("target", target), ("bias", bias), ("context", context_step), ("places", places)):
                slope = (slope / len(true)).astype("float32")
                self.squares[name] += slope**2
                setattr(self, name, getattr(self, name) + np.float32(rate) * slope / np.sqrt(self.squares[name]))


def _summed(units: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of the rows of ``values`` by unit."""
    return np.stack([np.bincount(units, values[:, i], UNITS) for i in range(SIZE)], axis=1).astype("float32")


def unit_stream(texts: list[str | None], vocabulary: Vocabulary, index: HashIndex) -> Iterator[tuple[np.ndarray, ...]]:
    """Row, hash, place among the frequent words (or -1), unit and start of its text for all tokens."""
    for rows, hashes, endings in token_stream(texts):
        places = index.find(hashes)
        units = np.where(places >= 0, vocabulary.units[places], shared_unit(endings)).astype("int64")
        starts = np.searchsorted(rows, rows)
        yield rows, hashes, places, units, starts


def trained(docs: DataFrame, vocabulary: Vocabulary) -> Model:
    """Train on all texts: from a common start each task passes over its own, and the results are averaged by their tokens."""
    model, random = Model(vocabulary.unit_counts), np.random.default_rng(1)
    index = HashIndex(vocabulary.words)
    some = docs.select("text", F.xxhash64("doc_id", F.lit("model")).alias("order")).where("text IS NOT NULL")
    share = min(1.0, WARM_UP / max(1, docs.count()))
    chosen = some.where(F.pmod("order", F.lit(1 << 30)) < int(share * (1 << 30)) + 1)

    def units(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared, places = shared_vocabulary.value
        for batch in batches:
            for _, _, _, found, starts in unit_stream(batch["text"].to_pylist(), shared, places):
                part = slice(0, 1 << 16)  # a bound on what the driver gets, of some hundred texts
                yield pa.RecordBatch.from_pydict({"units": [found[part].astype("int32")], "starts": [starts[part]]})

    shared_vocabulary = docs.sparkSession.sparkContext.broadcast((vocabulary, index))
    sample = chosen.select("text").mapInArrow(units, "units array<int>, starts array<long>").toArrow()
    for _ in range(8):
        for found, starts in zip(sample["units"], sample["starts"], strict=True):
            model.train(found.values.to_numpy().astype("int64"), starts.values.to_numpy(), 0.1, random)

    def train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, tokens, noise = shared_model.value, 0, np.random.default_rng(2)
        shared, places = shared_vocabulary.value
        for batch in batches:
            for _, _, _, found, starts in unit_stream(batch["text"].to_pylist(), shared, places):
                own.train(found, starts, 0.05, noise)
                tokens += len(found)
        if tokens:
            flat = np.concatenate([getattr(own, name).ravel() for name in Model.names]).astype("float64").reshape(-1, SIZE)
            weights = pa.ListArray.from_arrays(np.arange(len(flat) + 1, dtype="int32") * SIZE, pa.array((flat * tokens).ravel()))
            yield pa.RecordBatch.from_pydict({"row": np.arange(len(flat)), "tokens": np.full(len(flat), tokens), "weights": weights})

    shared_model = docs.sparkSession.sparkContext.broadcast(model)
    parts = docs.select("text").mapInArrow(train, "row long, tokens long, weights array<double>")
    means = [(F.sum(F.col("weights")[i]) / F.sum("tokens")).alias(f"w{i}") for i in range(SIZE)]
    rows = parts.groupBy("row").agg(*means).orderBy("row").drop("row").collect()
    if rows:
        flat, start = np.array(rows, "float32").ravel(), 0
        for name in Model.names:
            shape = getattr(model, name).shape
            setattr(model, name, flat[start : start + int(np.prod(shape))].reshape(shape))
            start += int(np.prod(shape))
    return model


def score_documents(docs: DataFrame, held_out: int = 1, folds: int = 5) -> DataFrame:
    """Score every whole text with a model of the texts outside fold ``held_out``.

    ``base_score`` is the log10-probability by word frequency alone, ``score`` that by
    the model. Each text ends with one further token, also null and empty ones.
    Repeated rows are scored alike.
    """
    learned = docs.where(fold(F.col("doc_id"), folds) != held_out).select("doc_id", "text")
    counts = count_words(learned)
    vocabulary = Vocabulary.of(counts)
    model = trained(learned, vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast((model, vocabulary, HashIndex(vocabulary.words)))
    per_token = float(np.log(vocabulary.tokens + 0.5 * (vocabulary.distinct + 1)))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, vocabulary, index = shared.value
        log_counts, log_totals = np.log(np.append(vocabulary.counts, 0) + 0.5), np.log(vocabulary.unit_totals)
        for batch in batches:
            ids, done = batch["doc_id"], 0
            for rows, hashes, places, units, starts in unit_stream(batch["text"].to_pylist(), vocabulary, index):
                texts = int(rows[-1]) + 1 - done
                rows, rare = rows - done, places < 0
                total = lambda values: np.bincount(rows, values, texts)
                frequency = np.where(rare, 0, log_counts[places])
                within = np.where(units < OWN_UNITS, 0, frequency) - log_totals[units]
                keys = np.flatnonzero(rare)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": ids.slice(done, texts),
                        "n_tokens": total(None),
                        "frequent": total(~rare).astype("int64"),
                        "base": total(frequency) - per_token * total(None),
                        "model": total(model.log_probabilities(units, starts) + within),
                        "rare": pa.ListArray.from_arrays(np.searchsorted(rows[keys], np.arange(texts + 1)).astype("int32"), pa.array(hashes[keys])),
                    }
                )
                done += texts

    columns = "doc_id long, n_tokens long, frequent long, base double, model double, rare array<long>"
    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, columns)
    scored = saved(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = scored.select("row", F.explode("rare").alias("word")).groupBy("word", "row").agg(F.count("*").alias("times"))
    met = rare.join(counts.select("word", "n"), "word", "left")
    more = met.groupBy("row").agg(
        F.sum(F.col("times") * F.log(F.coalesce("n", F.lit(0)) + 0.5)).alias("more"),
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("known"),
    )
    more_log, ten = F.coalesce("more", F.lit(0.0)), float(np.log(10))
    return scored.drop("rare").join(more, "row", "left").select(
        "doc_id",
        (fold(F.col("doc_id"), folds) == held_out).alias("held_out"),
        "n_tokens",
        (F.col("frequent") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        ((F.col("base") + more_log) / ten).alias("base_score"),
        ((F.col("model") + more_log) / ten).alias("score"),
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """The log-probability of every document, four fifths of which the model has learned from."""
    return score_documents(table(spark, root, "documents"))
