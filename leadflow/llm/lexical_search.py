"""The documents that match each query best by their words.

A query's score for a document adds, over the query's terms, the term's weight times its
impact in the document, as BM25 does. Each document's impacts are folded into a short
sketch: a term's hash names a coordinate, and each coordinate keeps the largest impact.
Looking up a query's terms in the sketch bounds its score from above. Each task scores
documents in the order of falling bounds, and stops once the next bound can't reach
the best documents it already has.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from math import ceil, floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.llm.common import table
from leadflow.llm.hashing import LOWER_LETTERS, HashIndex, hashed_words

MOST = 50
COORDINATES = 1024
"""Length of a sketch."""
CHARACTERS = 1 << 20
"""About how much text is searched at once."""
QUERY_BYTES = 8 << 20
"""Queries are sent to the tasks in blocks of about so much text; each block reads the documents once more."""

NO_ID = -(1 << 63)
"""Stands for a missing document id inside a search."""


@dataclass
class Terms:
    """How often each term occurs in each document, ordered by document and term hash."""

    row: np.ndarray = field(default_factory=lambda: np.zeros(0, "int64"))
    hash: np.ndarray = field(default_factory=lambda: np.zeros(0, "int64"))
    count: np.ndarray = field(default_factory=lambda: np.zeros(0, "int64"))

    def take(self, which: np.ndarray) -> Terms:
        return Terms(self.row[which], self.hash[which], self.count[which])

    def plus(self, row: np.ndarray, hashes: np.ndarray) -> Terms:
        """Add words one by one."""
        row, hashes = np.append(self.row, row), np.append(self.hash, hashes)
        count = np.append(self.count, np.ones(len(row) - len(self.count), "int64"))
        order = np.lexsort((hashes, row))
        row, hashes = row[order], hashes[order]
        new = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])))
        return Terms(row[new], hashes[new], np.add.reduceat(count[order], new))


def document_terms(texts: list[str | None]) -> Iterator[Terms]:
    """The terms of whole texts, several at a time. Texts without terms do not appear."""
    held = Terms()
    for words in hashed_words(texts, LOWER_LETTERS, CHARACTERS):
        if len(words.row):
            terms = held.plus(words.row, words.hash)
            unfinished = terms.row == terms.row[-1]
            held = terms.take(unfinished)
            if not unfinished.all():
                yield terms.take(~unfinished)
    if len(held.row):
        yield held


@dataclass
class Corpus:
    """What scores need to know about all documents: how many have terms, and their terms with repeats."""

    documents: int
    length: int

    def weights(self, holding: np.ndarray) -> np.ndarray:
        """The weight of terms that so many documents hold."""
        return np.array([floor(1000 * log((2 * self.documents + 2) / (2 * n + 1))) for n in holding.tolist()], "int64")

    def impacts(self, count: np.ndarray, length: np.ndarray) -> np.ndarray:
        """The impact of terms that occur ``count`` times in documents of ``length`` terms."""
        evened = 50 + (50 * length * self.documents) // self.length
        return (1_000_000_000 * count) // (1000 * count + 20 * evened)


@dataclass
class Queries:
    """A block of queries: their ids, and for each the places of its terms among all ``terms``."""

    ids: list
    terms: np.ndarray
    places: list[np.ndarray]

    @classmethod
    def from_texts(cls, ids: list, texts: list[list[str]]) -> Queries:
        """Each query has one or several texts, whose terms count once together."""
        owner = np.repeat(np.arange(len(texts)), [len(some) for some in texts])
        found = [(owner[terms.row], terms.hash) for terms in document_terms([text for some in texts for text in some])]
        row, hashes = (np.concatenate([np.zeros(0, "int64"), *column]) for column in (zip(*found, strict=True) if found else ((), ())))
        terms, place = np.unique(hashes, return_inverse=True)
        return cls(ids, terms, [np.unique(place[row == i]) for i in range(len(ids))])


@dataclass
class Best:
    """The best documents found so far for one query."""

    scores: np.ndarray = field(default_factory=lambda: np.zeros(0, "int64"))
    documents: np.ndarray = field(default_factory=lambda: np.zeros(0, "int64"))
    least: int = 1
    """No document below this score is of use."""

    def add(self, scores: np.ndarray, documents: np.ndarray, most: int) -> None:
        scores, documents = np.append(self.scores, scores), np.append(self.documents, documents)
        order = np.lexsort((documents, -scores))[:most]
        order = order[scores[order] > 0]
        self.scores, self.documents = scores[order], documents[order]
        if len(order) == most:
            self.least = int(self.scores[-1])


def search_batch(terms: Terms, ids: np.ndarray, queries: Queries, index: HashIndex, weights: np.ndarray, corpus: Corpus, best: list[Best], most: int) -> None:
    """Improve ``best`` by the documents of one batch."""
    rows, starts = np.unique(terms.row, return_index=True)
    document = np.repeat(np.arange(len(rows)), np.diff(np.append(starts, len(terms.row))))
    impacts = corpus.impacts(terms.count, np.add.reduceat(terms.count, starts)[document])
    sketch = np.zeros(COORDINATES * len(rows), "int64")
    np.maximum.at(sketch, (terms.hash % COORDINATES) * len(rows) + document, impacts)
    sketch = sketch.reshape(COORDINATES, len(rows))
    asked = index.find(terms.hash)
    known = asked >= 0
    # Ordered by document and, as the queries' terms are sorted by hash, by term.
    posting, impacts = document[known] * len(queries.terms) + asked[known], np.append(impacts[known], 0)
    for places, top in zip(queries.places, best, strict=True):
        bounds = weights[places] @ sketch[queries.terms[places] % COORDINATES]
        order = np.flatnonzero(bounds >= top.least)
        order = order[np.argsort(-bounds[order], kind="stable")]
        while len(order) and bounds[order[0]] >= top.least:
            some, order = order[:most], order[most:]
            wanted = some[:, None] * len(queries.terms) + places
            at = np.searchsorted(posting, wanted)
            held = np.append(posting, -1)[at] == wanted
            top.add(np.where(held, impacts[at], 0) @ weights[places], ids[rows[some]], most)


def corpus_counts(docs: DataFrame, queries: Queries) -> tuple[Corpus, np.ndarray]:
    """The corpus's size, and how many documents hold each of the queries' terms."""
    index, n_terms = HashIndex(queries.terms), len(queries.terms)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_terms + 2, "int64")
        for batch in batches:
            for terms in document_terms(batch["text"].to_pylist()):
                asked = index.find(terms.hash)
                totals[:n_terms] += np.bincount(asked[asked >= 0], minlength=n_terms)
                totals[n_terms:] += len(np.unique(terms.row)), terms.count.sum()
        place = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"place": place, "total": totals[place]})

    found = docs.select("text").mapInArrow(count, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    totals = np.zeros(n_terms + 2, "int64")
    totals[found["place"].to_numpy()] = found["total"].to_numpy()
    return Corpus(*totals[n_terms:].tolist()), totals[:n_terms]


def search_block(docs: DataFrame, queries: Queries, most: int) -> DataFrame:
    """Each task's best documents for each query of a block."""
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    corpus, holding = corpus_counts(docs, queries)
    weights, index = corpus.weights(holding), HashIndex(queries.terms)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best() for _ in queries.ids]
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for terms in document_terms(batch["text"].to_pylist()):
                search_batch(terms, ids, queries, index, weights, corpus, best, most)
        for query, top in enumerate(best):
            yield pa.RecordBatch.from_pydict({"query": np.full(len(top.scores), query), "doc_id": top.documents, "score": top.scores})

    names = docs.sparkSession.createDataFrame([(i, str(name), name is None) for i, name in enumerate(queries.ids)], "query long, item_id string, missing boolean")
    names = names.select("query", F.when(~F.col("missing"), F.col("item_id")).alias("item_id"))
    found = docs.mapInArrow(search, "query long, doc_id long, score long").join(names, "query")
    return found.select("item_id", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def best_documents(docs: DataFrame, queries: DataFrame, most: int = MOST) -> DataFrame:
    """The ``most`` documents with the highest ``score`` above 0 for each query, with ``rank`` from 1.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``; further
    columns are ignored. Equal scores rank by ascending ``doc_id``. Null and empty texts have no terms. Rows
    of ``queries`` with the same id are one query with the terms of all. A missing
    ``doc_id`` comes before all others, and repeated documents each count. Terms are told apart by 64-bit hashes.
    """
    id_type = queries.schema["item_id"].dataType
    grouped = queries.groupBy("item_id").agg(F.collect_set("text").alias("texts"), F.sum(F.octet_length("text")).alias("size"))
    blocks = max(1, ceil((grouped.agg(F.sum("size")).first()[0] or 0) / QUERY_BYTES))
    found = None
    for block in range(blocks):
        some = grouped.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id").toArrow()
        part = search_block(docs, Queries.from_texts(some["item_id"].to_pylist(), some["texts"].to_pylist()), most)
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select(F.col("item_id").cast(id_type).alias("item_id"), "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The documents nearest in words to each benchmark item."""
    return best_documents(table(spark, root, "documents"), table(spark, root, "benchmark"))
