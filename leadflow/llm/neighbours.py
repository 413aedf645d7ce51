"""Approximate nearest neighbours by largest inner product.

NN-descent (Dong et al., 2011) builds a graph in which every vector points to its
nearest neighbours: neighbours of a vector are likely neighbours of each other, so
each round compares them and keeps the best, until hardly any edge changes. The
graph starts from comparisons among vectors that random projections sort close
together. Queries then walk the
graph greedily: they look at the neighbours of the best vectors found so far until
these have all been looked at.

Vectors travel as half-precision codes of equal length: a further component makes
up for what they lack to the longest one, so that the nearest by angle is the one
with the largest inner product. Final scores come from the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.llm.common import saved, table

DEGREE = 20
"""Neighbours that each vector keeps in the graph."""
BLOCK = 4096
"""Vectors compared with each other at the start."""
PROJECTIONS = 10
SETTLED = 0.001
"""The graph is done when a round changes no larger share of its edges."""
BEAM = 120
"""Best vectors that a query keeps."""
STEP = 30
"""Of these, how many it looks at in one step."""

EDGE = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("s", pa.float32())])


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of those that take part: not null or zero, all components finite, of the most common length."""
    found = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector")).where("vec_id IS NOT NULL")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = found.where(finite & F.exists("vector", lambda x: x != 0))
    common = found.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return found.where(F.size("vector") == (common.length if common else 0)).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def product(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def codes(vectors: DataFrame, longest: float) -> DataFrame:
    """``id`` and ``code``: the vector over ``longest``, completed to length 1, in half precision."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                unit = batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1) / longest
                rest = np.sqrt(np.maximum(0, 1 - (unit**2).sum(axis=1)))
                full = np.column_stack([unit, rest]).astype("float16")
                yield pa.RecordBatch.from_pydict({"id": batch["id"], "code": [row.tobytes() for row in full]})

    return vectors.select("id", "vector").mapInArrow(encode, "id long, code binary")


def matrix(column: pa.Array) -> np.ndarray:
    """Codes as the rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), "float16").reshape(len(column), -1).astype("float32")


def nearest(edges: DataFrame, most: int) -> DataFrame:
    """The ``most`` best different ``b`` of each ``a``; ``new`` if all rows of the pair are."""
    order = Window.partitionBy("a").orderBy(F.col("s").desc(), "b")
    best = edges.groupBy("a", "b").agg(F.max("s").alias("s"), F.min("new").alias("new")).withColumn("place", F.row_number().over(order))
    return best.where(F.col("place") <= most).drop("place")


def first_edges(nodes: DataFrame) -> DataFrame:
    """Neighbours among vectors that are close in the order of some random projections' signs."""

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = matrix(batch["code"])
            planes = np.random.default_rng(0).normal(size=(vectors.shape[1], PROJECTIONS, 20))
            planes[-1] = 0  # what completes the length tells nothing about direction
            cells = (np.einsum("nd,dtb->ntb", vectors, planes) > 0) @ (1 << np.arange(20))
            for number in range(PROJECTIONS):
                yield pa.RecordBatch.from_pydict({"projection": np.full(batch.num_rows, number, "int32"), "cell": cells[:, number], "id": batch["id"], "code": batch["code"]})

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(ids: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
            most = min(DEGREE, len(ids) - 1)
            scores = vectors @ vectors.T
            np.fill_diagonal(scores, -np.inf)
            best = np.argpartition(-scores, most - 1, axis=1)[:, :most]
            return pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, most)), pa.array(ids[best].ravel()), pa.array(np.take_along_axis(scores, best, axis=1).ravel())], schema=EDGE)

        ids, vectors = np.zeros(0, "int64"), None
        for batch in batches:
            if batch.num_rows:
                more = matrix(batch["code"])
                ids, vectors = np.append(ids, batch["id"].to_numpy()), more if vectors is None else np.vstack([vectors, more])
            # What is left at the end fills at least half a block.
            while len(ids) >= 1.5 * BLOCK:
                yield block(ids[:BLOCK], vectors[:BLOCK])
                ids, vectors = ids[BLOCK:], vectors[BLOCK:]
        if len(ids) > 1:
            yield block(ids, vectors)

    placed = nodes.mapInArrow(project, "projection int, cell long, id long, code binary")
    # By range, so that vectors that crowd one cell are shared out too.
    ordered = placed.repartitionByRange("projection", "cell", "id").sortWithinPartitions("projection", "cell", "id")
    # Ids of one projection's end may meet the next one's start, and so themselves.
    return ordered.mapInArrow(compare, "a long, b long, s float").where("a <> b")


def around(edges: DataFrame) -> DataFrame:
    """For each vector ``x`` its neighbours ``m`` and up to DEGREE of those that have it as a neighbour."""
    order = Window.partitionBy("b").orderBy(F.xxhash64("a", "b"))
    back = edges.withColumn("place", F.row_number().over(order)).where(F.col("place") <= DEGREE)
    return edges.select(F.col("a").alias("x"), F.col("b").alias("m")).union(back.select("b", "a")).distinct()


def brief(ids: np.ndarray) -> np.ndarray:
    """Ids in 32 bits; only those beyond can coincide. Spark's ``%`` gives the same."""
    return np.fmod(ids, 2**31 - 1).astype("int32")


def improved(edges: DataFrame, nodes: DataFrame, members: DataFrame, compared: DataFrame | None) -> DataFrame:
    """One round: compare the ``members`` around each vector with each other. ``new`` tells which edges it has found.

    Where all members were there in the last round, ``compared``, nothing is left to compare.
    """
    # Each vector brings its neighbours, so that no known pair is reported again.
    state = edges.groupBy("a").agg(F.min("s").alias("worst"), F.collect_list((F.col("b") % (2**31 - 1)).cast("int")).alias("known"))
    if compared is not None:
        members = members.join(members.join(compared, ["x", "m"], "left_anti").select("x").distinct(), "x", "left_semi")
    known = nodes.join(state, nodes["id"] == state["a"]).drop("a")
    met = members.join(known, members["m"] == known["id"]).drop("id").repartition("x").sortWithinPartitions("x")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def whole(rows: pa.Table) -> Iterator[pa.RecordBatch]:
            x, ids = rows["x"].to_numpy(), rows["m"].to_numpy()
            vectors, worst = matrix(rows["code"].combine_chunks()), rows["worst"].to_numpy()
            lists, short = rows["known"].combine_chunks(), brief(ids)
            filled = np.arange(DEGREE) < lists.value_lengths().to_numpy()[:, None]
            known = np.repeat(short[:, None], DEGREE, axis=1)
            known[filled] = lists.flatten().to_numpy()
            starts = np.flatnonzero(np.append(True, x[1:] != x[:-1]))
            sizes = np.diff(np.append(starts, len(x)))
            for i in range(0, len(starts), 256):
                begin, size = starts[i : i + 256], sizes[i : i + 256]
                at = np.arange(size.max())
                there = at < size[:, None]
                row = np.where(there, begin[:, None] + at, begin[:, None])
                some = vectors[row]
                scores = some @ some.transpose(0, 2, 1)
                better = (scores > worst[row][:, :, None]) & there[:, :, None] & there[:, None, :]
                group, a, b = np.nonzero(better)
                left, right = row[group, a], row[group, b]
                new = (known[left] != short[right][:, None]).all(axis=1) & (left != right)
                left, right, score = left[new], right[new], scores[group, a, b][new]
                yield pa.RecordBatch.from_arrays([pa.array(ids[left]), pa.array(ids[right]), pa.array(score)], schema=EDGE)

        held: list[pa.RecordBatch] = []
        for batch in batches:
            x = batch["x"].to_numpy()
            if not len(x):
                continue
            cut = int(np.searchsorted(x == x[-1], True)) if held or x[0] != x[-1] else 0
            if cut:  # the last vector's rows may go on in the next batch
                yield from whole(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield from whole(pa.Table.from_batches(held))

    found = met.mapInArrow(compare, "a long, b long, s float").withColumn("new", F.lit(True))
    return saved(nearest(edges.withColumn("new", F.lit(False)).unionByName(found), DEGREE), "neighbour-graph")


def build_graph(nodes: DataFrame) -> DataFrame:
    """The edges ``a``, ``b`` with their similarity ``s``, at most DEGREE from each vector."""
    edges, compared = saved(nearest(first_edges(nodes).withColumn("new", F.lit(True)), DEGREE), "neighbour-graph"), None
    while True:
        members = saved(around(edges).union(edges.select("a", "a").distinct()), "neighbour-members")
        edges = improved(edges, nodes, members, compared)
        changed = edges.agg(F.count_if("new").alias("new"), F.count("*").alias("all")).first()
        if changed["new"] <= SETTLED * changed["all"]:
            return edges
        compared = members


def search(queries: DataFrame, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``q``, ``node`` and ``s`` of the BEAM best vectors that each query (the ``id`` of a node) reaches."""
    near = around(edges).join(nodes, F.col("m") == F.col("id")).groupBy("x").agg(F.collect_list(F.struct("m", "code")).alias("near"))
    near = saved(near.select("x", F.col("near.m").alias("ids"), F.col("near.code").alias("codes")), "neighbour-codes")
    asked = saved(queries.join(nodes, "id").select(F.col("id").alias("q"), F.col("code").alias("asked")), "neighbour-queries")

    def look(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sizes = np.diff(batch["ids"].offsets.to_numpy())
            scores = (matrix(batch["codes"].flatten())[:, :-1] * np.repeat(matrix(batch["asked"])[:, :-1], sizes, axis=0)).sum(axis=1)
            better = scores > np.repeat(batch["worst"].to_numpy(), sizes)
            columns = (np.repeat(batch["q"].to_numpy(), sizes)[better], batch["ids"].flatten().to_numpy()[better], scores[better])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["q", "node", "s"])

    # Every query starts at its own vector.
    beam = asked.select("q", F.col("q").alias("node"), F.lit(2.0).cast("float").alias("s"), F.lit(False).alias("seen"))
    by_score = Window.partitionBy("q").orderBy(F.col("s").desc(), "node")
    while True:
        full = F.when(F.count("*").over(Window.partitionBy("q")) >= BEAM, F.min("s").over(Window.partitionBy("q"))).otherwise(F.lit(-9.0)).cast("float")
        unseen = beam.withColumn("worst", full).where("NOT seen").withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= STEP)
        unseen = saved(unseen.select("q", "node", "worst"), "neighbour-step")
        if unseen.isEmpty():
            return beam.select("q", "node", "s")
        found = unseen.join(asked, "q").join(near, F.col("node") == F.col("x")).select("q", "worst", "asked", "ids", "codes").mapInArrow(look, "q long, node long, s float")
        looked_at = unseen.select("q", "node", F.lit(-9.0).cast("float").alias("s"), F.lit(True).alias("seen"))
        merged = beam.unionByName(looked_at).unionByName(found.withColumn("seen", F.lit(False)))
        merged = merged.groupBy("q", "node").agg(F.max("s").alias("s"), F.max("seen").alias("seen"))
        beam = saved(merged.withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= BEAM).drop("place"), "neighbour-beam")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, most: int = 20) -> DataFrame:
    """The ``most`` vectors with the largest inner product for each ``vec_id`` of ``queries``, itself left out.

    ``vectors`` has ``vec_id`` and ``embedding``. Null and zero vectors, those with
    null or non-finite components, and those of an uncommon length take no part. Of
    rows that repeat an id one counts. Equal vectors are one node of the graph, so
    that ties among them go to the smallest ids however many there are.
    """
    own = saved(usable(vectors), "vectors")
    order = Window.partitionBy("vector").orderBy("vec_id")
    placed = own.withColumn("id", F.first("vec_id").over(order)).withColumn("place", F.row_number().over(order))
    placed = saved(placed, "vector-copies")
    distinct = placed.where("place = 1")
    longest = distinct.agg(F.sqrt(F.max(product(F.col("vector"), F.col("vector"))))).first()[0] or 1.0
    nodes = saved(codes(distinct, longest), "vector-codes")
    asked = placed.join(queries.select("vec_id").distinct(), "vec_id").select(F.col("vec_id").alias("query_id"), F.col("id").alias("q"), F.col("vector").alias("asked"))
    found = search(asked.select(F.col("q").alias("id")).distinct(), nodes, build_graph(nodes))
    copies = placed.where(F.col("place") <= most + 1).select(F.col("id").alias("node"), "vec_id", "vector")
    scored = asked.join(found, "q").join(copies, "node").where("vec_id <> query_id").select("query_id", "vec_id", product(F.col("asked"), F.col("vector")).alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")).alias("rank")
    return scored.select("query_id", rank, "vec_id", "score").where(F.col("rank") <= most)


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest of all vectors for every twentieth."""
    vectors = table(spark, root, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
