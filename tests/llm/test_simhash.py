import os
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from leadflow.llm.components import smallest_reachable
from leadflow.llm.simhash import connecting_links, fingerprint, near_duplicates, plan_groups, with_components, without_near_duplicates


def plain_fingerprint(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode()
    words = [w for w in lower.replace(b"\t", b" ").replace(b"\n", b" ").replace(b"\r", b" ").replace(b"\v", b" ").replace(b"\f", b" ").split(b" ") if w]
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, distance):
    """prints: (id, fingerprint) pairs; by comparing all of them."""
    distinct = np.unique(np.array([p for _, p in prints], "uint64"))
    root = list(range(len(distinct)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, value in enumerate(distinct):
        for j in np.flatnonzero(np.bitwise_count(distinct[i + 1 :] ^ value) <= distance) + i + 1:
            root[find(int(j))] = find(i)
    members = defaultdict(list)
    place = {int(v): i for i, v in enumerate(distinct)}
    for doc_id, value in prints:
        if doc_id is not None:
            members[find(place[value])].append(doc_id)
    return {(doc_id, value, min(members[find(place[value])], default=None)) for doc_id, value in prints}


def check(docs):
    rows = [(r.doc_id, plain_fingerprint(r.text)) for r in docs.collect()]
    found = near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in found} == plain_components(rows, 4)
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect())
    assert ids == sorted({(r.component_id is None, r.component_id or 0) for r in found})


def test_documents(spark, odd_docs):
    check(spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet").drop("n_chars"))
    check(odd_docs)
    assert near_duplicates(odd_docs.limit(0)).count() == 0
    assert without_near_duplicates(odd_docs.limit(0)).count() == 0


@pytest.mark.parametrize("distance", [2, 4])
def test_links_of_close_fingerprints(spark, distance):
    """Fingerprints made up at random, some few bits from others, with bits of unequal frequency."""
    random = np.random.default_rng(distance)
    base = (random.random((600, 64)) < np.linspace(0.1, 0.9, 64)).astype("u1")
    near = base[random.integers(0, 60, 3000)] ^ (random.random((3000, 64)) < 0.03)
    values = np.packbits(np.vstack([base, near.astype("u1")]), axis=1, bitorder="little").view("<i8")[:, 0]
    prints = [(i, int(v)) for i, v in enumerate(values)]
    marks = spark.createDataFrame(prints, "doc_id long, fingerprint long")
    found = {(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in with_components(marks, distance).collect()}
    assert found == plain_components([(i, v % 2**64) for i, v in prints], distance)


def test_long_text_by_parts():
    text = " ".join(map(str, np.random.default_rng(1).integers(0, 999, 5000)))
    assert fingerprint(text, piece=700) == fingerprint(text) == plain_fingerprint(text)


def test_plan_adds_up():
    bits = np.random.default_rng(0).random((5000, 64)) < 0.5
    both = bits.T.astype(float) @ bits
    for n in (5000, 10**7, 10**10):
        plan = plan_groups(n, both * (n / 5000), 4)
        assert sum(t + 1 for _, t in plan) == 5 and len({b for bits, _ in plan for b in bits}) == sum(len(bits) for bits, _ in plan)


def test_links_connect_without_all_pairs():
    values = np.array([0, 1, 3, 7, 15, 31, 2**40 - 1, 2**40 - 2])
    starts, ends = connecting_links(values, 1)
    assert len(starts) == 6 and np.all(np.bitwise_count(starts ^ ends) == 1)


def test_components_of_chains(spark):
    chain = spark.range(300).select(((F.col("id") * 10) % 301).alias("a"), (((F.col("id") + 1) * 10) % 301).alias("b"))
    assert {tuple(r) for r in smallest_reachable(chain).collect()} == {(i, 0) for i in range(1, 301)}
