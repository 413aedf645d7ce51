import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest

from leadflow.llm import lexical_search
from leadflow.llm.lexical_search import benchmark_matches, best_documents, document_terms

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return Counter(word.translate(LOWER) for word in TERM.findall(text or ""))


def plain_search(docs, items, most=50):
    """Every document is scored for every item."""
    counted = [(doc_id, found) for doc_id, text in docs if (found := terms(text))]
    n, total = len(counted), sum(sum(found.values()) for _, found in counted)
    holding = Counter(term for _, found in counted for term in found)
    for item_id in dict.fromkeys(item_id for item_id, _ in items):
        asked = {term for other, text in items if other == item_id for term in terms(text)}
        scores = []
        for doc_id, found in counted:
            evened = 50 + (50 * sum(found.values()) * n) // total
            score = sum(floor(1000 * log((2 * n + 2) / (2 * holding[t] + 1))) * ((10**9 * found[t]) // (1000 * found[t] + 20 * evened)) for t in asked if t in found)
            if score > 0:
                scores.append((-score, doc_id is not None, doc_id or 0, doc_id))
        yield from ((item_id, rank, doc_id, -score) for rank, (score, _, _, doc_id) in enumerate(sorted(scores)[:most], 1))


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_all_benchmark_items(spark, request, name):
    root = request.getfixturevalue(name)
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{root}/benchmark.parquet").collect()]
    assert sorted(map(tuple, benchmark_matches(spark, root).collect())) == sorted(plain_search(docs, items))


def test_odd_texts_in_small_blocks(spark, odd_docs, monkeypatch):
    """Invented queries: repeated and missing ids, no text, no terms, copies of a document."""
    monkeypatch.setattr(lexical_search, "CHARACTERS", 64)
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 40)
    monkeypatch.setattr(lexical_search, "COORDINATES", 4)
    items = [("a", "The same WORDS again"), ("a", "five it"), (None, "été one"), ("b", None), ("c", "-- ?"), ("d", "日本語 s"), ("e", "words words two x1")]
    queries = spark.createDataFrame([(*item, 1) for item in items], "item_id string, text string, score int")
    docs = [(r.doc_id, r.text) for r in odd_docs.collect()]
    for most in (50, 2):
        found = [tuple(r) for r in best_documents(odd_docs, queries, most).collect()]
        assert sorted(found, key=str) == sorted(plain_search(docs, items, most), key=str)


def test_long_texts_stay_whole(monkeypatch):
    monkeypatch.setattr(lexical_search, "CHARACTERS", 50)
    found = list(document_terms(["a b " * 100, None, "a", "", "b b"]))
    assert np.concatenate([t.row for t in found]).tolist() == [0, 0, 2, 4]
    assert np.concatenate([t.count for t in found]).tolist() == [100, 100, 1, 2]


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "one two")], nothing.schema)
    assert [best_documents(docs, queries).count() for docs, queries in [(nothing, some), (some, nothing), (nothing, nothing), (some, some)]] == [0, 0, 0, 1]
