import hashlib
import os
import random
import re

from leadflow.llm.decontamination import benchmark_overlap, decontaminated, find_benchmark


def plain_words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_overlap(docs, items, size=13):
    """Every window of every item is looked for at every word of every document."""
    owners = {}
    for item_id, text in items:
        words = plain_words(text)
        for i in range(max(1, len(words) - size + 1)) if words else ():
            owners.setdefault(tuple(words[i : i + size]), set()).add(item_id)
    lengths = {len(window) for window in owners}
    for doc_id, text in docs:
        words, hit, found = plain_words(text), set(), set()
        for i in range(len(words)):
            for n in lengths:
                if (window := tuple(words[i : i + n])) in owners and len(window) == n:
                    hit.update(range(i, i + n))
                    found |= owners[window]
        names = sorted(str(i) for i in found if i is not None)
        digest = hashlib.sha256(",".join(names).encode()).hexdigest()
        yield doc_id, len(words), len(hit), len(names), digest, len(hit) > 0 and 20 * len(hit) >= len(words)


def key(row):
    return tuple((value is not None, value) for value in row)


def check(docs, benchmark):
    expected = sorted(plain_overlap(docs.select("doc_id", "text").collect(), benchmark.select("item_id", "text").collect()), key=key)
    assert sorted(map(tuple, benchmark_overlap(docs, benchmark).collect()), key=key) == expected
    kept = decontaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect()) == sorted((r[0] is None, r[0] or 0) for r in expected if not r[-1])
    return expected


def test_documents(spark, odd_docs):
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    found = check(spark.read.parquet(f"{root}/documents.parquet"), benchmark)
    assert any(row[-1] for row in found)
    check(odd_docs, benchmark)
    check(odd_docs, benchmark.limit(0))
    assert benchmark_overlap(odd_docs.limit(0), benchmark).count() == 0


def test_short_repeated_and_overlapping_items(spark):
    """Few made-up words, so that windows of all lengths overlap, repeat and nearly match."""
    pick = random.Random(3)

    def text(n):
        return pick.choice([" ", ", ", "\n"]).join(pick.choice(["a", "b", "Ab", "é", "7"]) for _ in range(n))

    items = [(i if i % 7 else None, text(pick.choice([0, 1, 2, 3, 5, 12, 13, 14, 40]))) for i in range(1, 25)] + [(3, None), (3, "é 7")]
    docs = [(i, text(pick.choice([0, 1, 4, 60, 3000]))) for i in range(60)]
    docs += [(100 + i, f"x{items[i][1]} {items[i][1]}. {items[i][1]}" * 30) for i in range(24)]
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    check(docs, items)
    one = find_benchmark(docs, items).collect()
    assert sorted(map(str, one)) == sorted(map(str, find_benchmark(docs, items, most_bytes=60).collect()))
