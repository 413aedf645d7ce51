import hashlib
from math import floor, inf, nan

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from leadflow.llm.vector_codes import codebooks_sha256, compress_vectors, embedding_codes, nearest, walsh, with_label_error


def plain_codes(rows, rounds=6):
    """Every part is compared with every entry, in Python's own integers."""
    kept = {i: [floor(4096 * x) for x in v] for i, v in rows if v is not None and all(x is not None and abs(x) < inf for x in v)}
    length = len(next(iter(kept.values()))) // 8
    parts = {i: [v[p * length : (p + 1) * length] for p in range(8)] for i, v in kept.items()}
    books = [[parts[i][p] for i in sorted(kept)[:16]] for p in range(8)]

    def assign(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), e) for e, entry in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(8):
            chosen = {}
            for part in parts.values():
                chosen.setdefault(assign(p, part[p])[1], []).append(part[p])
            books[p] = [[sum(c) // len(c) for c in zip(*chosen[e], strict=True)] if e in chosen else entry for e, entry in enumerate(books[p])]
    found = {i: [assign(p, part[p]) for p in range(8)] for i, part in parts.items()}
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    return {i: ("".join(f"{e:02x}" for _, e in v), sum(d for d, _ in v)) for i, v in found.items()}, hashlib.sha256(text.encode()).hexdigest()


def test_transform_is_ordered_by_sign_changes():
    basis = walsh(np.eye(16, dtype="int64"))
    assert (basis.T @ basis == 16 * np.eye(16)).all()
    assert ((basis[1:] != basis[:-1]).sum(axis=0) == np.arange(16)).all()


@given(arrays("int64", (7, 5), elements=st.integers(-3, 3)), arrays("int64", (4, 5), elements=st.integers(-3, 3)))
def test_nearest_entry(parts, entries):
    distances = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    found, errors = nearest(parts, entries)
    assert (found == distances.argmin(axis=1)).all()
    assert (errors == distances.min(axis=1)).all()


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_codes_of_all_embeddings(spark, request, name):
    root = request.getfixturevalue({"sf0.01": "sf001", "odd": "odd"}[name])
    rows = spark.read.parquet(f"{root}/embeddings.parquet").collect()
    expected, sha = plain_codes([(r.vec_id, r.embedding) for r in rows])
    by_label = {}
    for r in rows:
        by_label[r.label] = by_label.get(r.label, 0) + expected.get(r.vec_id, ("", 0))[1]
    labels = {r.vec_id: r.label for r in rows}
    found = embedding_codes(spark, root).collect()
    assert {r.vec_id: (r.code, r.error) for r in found} == expected
    assert all(r.label_error == by_label[labels[r.vec_id]] and r.codebooks_sha256 == sha for r in found)


def test_few_odd_vectors(spark):
    """Made-up vectors: copies, unequal lengths, huge components, and some that take no part."""
    rows = [(1, [1.0] * 8, None, "a"), (1, [1.0] * 8, None, "a"), (2, [0.5, 0.25], 3, "a"), (3, [1e30] * 8, 3, "a"), (None, [], None, "a")]
    rows += [(4, None, 1, "a"), (5, [nan] * 8, 1, "a"), (6, [None] * 8, 1, "a"), (7, [-inf] * 8, 1, "a")]
    codes, books = compress_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, code string"))
    found = with_label_error(codes).collect()
    assert sorted((r.vec_id or 0, r.error, r.label_error) for r in found) == [(0, 0, 0), (1, 0, 0), (1, 0, 0), (2, 0, 0), (3, 0, 0)]
    assert books.shape == (8, 5, 1)
    assert codebooks_sha256(books)


def test_no_vectors(spark):
    codes, books = compress_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"))
    assert with_label_error(codes).count() == 0
    assert books.size == 0
