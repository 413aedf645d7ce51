import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from leadflow.llm.language_model import UNITS, Model, score_documents


def tokens(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def check(docs):
    rows = [(r.doc_id, tokens(r.text)) for r in docs.select("doc_id", "text").collect()]
    held_out = lambda i: i is not None and zlib.crc32(str(i).encode()) % 5 == 1
    counts = Counter(t for i, words in rows if not held_out(i) for t in words)
    total = sum(counts.values())
    base = lambda t: math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1)))
    expected = sorted((i is None, i or 0, held_out(i), len(words), sum(t in counts for t in words), total, sum(map(base, words))) for i, words in rows)
    found = score_documents(docs).collect()
    got = sorted((r.doc_id is None, r.doc_id or 0, r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in found)
    assert [row[:-1] for row in got] == [row[:-1] for row in expected]
    assert [row[-1] for row in got] == pytest.approx([row[-1] for row in expected])
    assert all(r.score < 0 for r in found)
    return found


def test_better_than_frequencies_on_held_out_texts(spark):
    found = check(spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet").repartition(4))
    held = [r for r in found if r.held_out]
    gain = (sum(r.score for r in held) - sum(r.base_score for r in held)) / sum(r.n_tokens for r in held)
    print("log10 gain per token", gain)
    assert gain > 0.03


def test_odd_texts(spark, odd_docs):
    check(odd_docs)
    assert score_documents(odd_docs.limit(0)).count() == 0


def test_probabilities_add_up():
    model = Model(np.arange(UNITS))
    history = np.arange(5)
    sums = [np.exp(model.log_probabilities(np.append(history, unit), np.zeros(6, int))[-1]) for unit in range(UNITS)]
    assert sum(sums) == pytest.approx(1, abs=1e-4)
