import os

import numpy as np

from leadflow.llm import neighbours
from leadflow.llm.neighbours import nearest_vectors


def plain_neighbours(rows, most=20):
    """Every vector is compared with every query."""
    rows = {i: v for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and np.any(v)}
    ids = np.array(sorted(rows))
    vectors = np.array([rows[i] for i in ids], "float64")
    for i in ids[ids % 20 == 0]:
        scores = vectors @ np.array(rows[i], "float64")
        order = [j for j in np.lexsort((ids, -scores.round(12))) if ids[j] != i][:most]
        yield int(i), ids[order].tolist(), scores[order]


def recall(vectors):
    found = {}
    for r in nearest_vectors(vectors, vectors.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r)
    right = total = 0
    for query, ids, scores in plain_neighbours([(r.vec_id, r.embedding) for r in vectors.collect()]):
        mine = found.pop(query, [])
        assert [r.rank for r in mine] == list(range(1, len(ids) + 1))
        assert all(a.score > b.score or (a.score == b.score and a.vec_id < b.vec_id) for a, b in zip(mine, mine[1:], strict=False))
        right += len({r.vec_id for r in mine} & set(ids))
        total += len(ids)
    assert not found
    return right / max(1, total)


def test_recall(spark):
    vectors = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.1/embeddings.parquet")
    assert recall(vectors) >= 0.95


def test_graph_from_a_poor_start(spark, monkeypatch):
    """In a large table the first blocks hold few true neighbours; the rounds must find the others."""
    monkeypatch.setattr(neighbours, "BLOCK", 32)
    monkeypatch.setattr(neighbours, "PROJECTIONS", 3)
    vectors = np.random.default_rng(6).normal(size=(8000, 12))
    longest = float(np.sqrt((vectors**2).sum(axis=1).max()))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
    edges = neighbours.build_graph(neighbours.codes(rows, longest)).toPandas()
    unit = vectors / longest
    full = np.column_stack([unit, np.sqrt(np.maximum(0, 1 - (unit**2).sum(axis=1)))])
    scores = full @ full.T
    np.fill_diagonal(scores, -1)
    nearest = np.argpartition(-scores, 19, axis=1)[:, :20]
    found = set(zip(edges["a"], edges["b"], strict=True))
    assert np.mean([(a, b) in found for a, row in enumerate(nearest) for b in row]) >= 0.97


def test_copies_and_odd_vectors(spark):
    """Made-up vectors of unequal length, a third of them equal, and some that can't take part."""
    random = np.random.default_rng(5)
    rows = [(i, (random.normal(size=8) * random.uniform(0.5, 3)).tolist()) for i in range(600)]
    rows += [(i, [1.0, 2.0, 0.5, 0.0, 0.0, 0.0, 0.0, 1.0]) for i in range(600, 900)]
    rows += [(900, None), (920, [0.0] * 8), (940, [float("nan")] * 8), (960, [None] * 8), (980, [float("inf")] * 8), (None, [1.0] * 8), (20, rows[20][1])]
    vectors = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, embedding array<double>, score string")
    assert recall(vectors) >= 0.95
    assert nearest_vectors(vectors.limit(0), vectors).count() == 0
    few = vectors.where("vec_id IN (0, 1, 2)")
    assert recall(few) == 1
    assert nearest_vectors(vectors.where("vec_id = 0"), vectors).count() == 0
