import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from leadflow.llm.mixing import mix, mix_sizes


def expected_targets(sizes):
    """Reshare what exceeds three times a source's size, again and again."""
    names = sorted((n for n in sizes if n is not None), key=str.encode) + [None] * (None in sizes)
    weight = {n: (5, 2, 1)[i % 3] for i, n in enumerate(names)}
    full = set()
    while True:
        rest, weights = sum(sizes.values()) - sum(3 * sizes[n] for n in full), sum(weight[n] for n in names if n not in full)
        target = {n: 3 * sizes[n] if n in full else rest * weight[n] / weights for n in names}
        above = {n for n in names if n not in full and target[n] > 3 * sizes[n]}
        if not above:
            return target
        full |= above


def check(docs):
    texts = [(r.doc_id, r.source, len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))) for r in docs.collect()]
    sizes, largest, taken = defaultdict(int), defaultdict(int), defaultdict(int)
    for _, source, size in texts:
        sizes[source] += size
        largest[source] = max(largest[source], size)
    source_of = {doc_id: source for doc_id, source, _ in texts}
    target = expected_targets(sizes)
    rows = mix_sizes(docs).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.size) for r in rows) == sorted((i is None, i or 0, n) for i, _, n in texts)
    for r in rows:
        source = source_of[r.doc_id]
        assert r.source_size == sizes[source] and r.target == pytest.approx(target[source])
        assert r.taken <= 3 * r.size and (r.size == 0 or r.taken % r.size == 0)
        assert r.taken >= r.target // max(1, r.source_size) * r.size
        taken[source] += r.taken
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in sizes)
    return rows


def test_mix_meets_targets(spark, odd_docs):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")
    rows = check(docs)
    assert {tuple(r) for r in rows} == {tuple(r) for r in mix_sizes(docs.repartition(7)).collect()}
    mixed = mix(docs)
    assert mixed.columns == docs.columns
    copies = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert copies == {r.doc_id: r.copies for r in rows if r.copies}


def test_odd_sources(spark, odd_docs):
    made_up = [(i, "word " * (i % 5), (None, "é", "z", "\U0001f600", "")[i % 5 if i % 3 else 0]) for i in range(300)]
    check(spark.createDataFrame(made_up, "doc_id long, text string, source string"))
    assert mix(odd_docs).columns == odd_docs.columns
    assert mix(odd_docs).count() > 0
    assert mix(odd_docs.limit(0)).count() == 0
    assert mix_sizes(odd_docs.select("doc_id", "source", "text").where("text is null")).first().taken == 0


def test_long_document_and_missing_ids(spark):
    """A document far longer than its source's target stays out; documents without an id are chosen one by one."""
    rows = [(None, "a", f"a{i} " * 50) for i in range(100)] + [(None, "b", f"b{i} " * 10) for i in range(100)] + [(7, "b", "long " * 10000)]
    found = mix_sizes(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert [r.copies for r in found if r.doc_id == 7] == [0]
    assert len({r.copies for r in found if r.size == 50}) == 2


def test_equal_rows_are_used_unequally_to_meet_the_target(spark):
    """Made-up sources: ``a`` and ``null`` hold one row many times."""
    rows = [(1, "w " * 50, "a")] * 100 + [(n, "v " * 10, "b") for n in range(2, 502)] + [(None, "u " * 20, None)] * 150
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(7)
    found = mix_sizes(docs).groupBy("source_size", "target").agg(F.sum("taken").alias("taken"), F.count("*").alias("n")).collect()
    assert sum(r.n for r in found) == len(rows) and sum(r.taken for r in found) == pytest.approx(13000, abs=60)
    assert all(abs(r.taken - r.target) <= 25 for r in found)
    assert mix(docs).count() == mix_sizes(docs).agg(F.sum("copies")).first()[0]
