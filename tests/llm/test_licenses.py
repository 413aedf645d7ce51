import random
import re
from collections import Counter
from math import sqrt

import pytest

from leadflow.llm import licenses
from leadflow.llm.licenses import known_wordings, likely_wordings, scan_licenses, spelled, to_search

WORD = re.compile("[a-z0-9]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def best_cosine(wording, content):
    """Every stretch of the content is compared."""
    wanted, n = Counter(wording), len(wording)
    held = Counter(content[:n])
    product, length2 = sum(c * held[w] for w, c in wanted.items()), sum(c * c for c in held.values())
    best = product / sqrt(length2) if length2 else 0
    for left, entered in zip(content, content[n:]):
        product += wanted[entered] - wanted[left]
        length2 -= 2 * held[left] - 1
        held[left] -= 1
        length2 += 2 * held[entered] + 1
        held[entered] += 1
        best = max(best, product / sqrt(length2))
    return best / sqrt(sum(c * c for c in wanted.values()))


def plain_scan(files, wordings, least=0.91):
    names = {name.lower(): name for name, _ in wordings}
    known = [(name, words(text)) for name, text in dict.fromkeys(wordings) if words(text)]
    own = {}
    for path, content in files:
        held, found = words(content), {}
        for name, wording in known:
            if set(wording) & set(held) and (cosine := best_cosine(wording, held)) >= least:
                found[name] = max(found.get(name, 0), cosine)
        for line in re.findall(r"(?i)SPDX-License-Identifier:([^\n]*)", content or ""):
            found |= {names[tag.lower()]: 1.0 for tag in re.split(r"[\s()\[\]{}<>]+", line) if tag.lower() in names}
        own[path] = found
    licensed = {}
    for path in sorted(own):
        if own[path] and re.fullmatch(r"(?i)(licen[sc]e|copying)(\..*)?", path.split("/")[-1]):
            for name, cosine in own[path].items():
                licensed.setdefault("/".join(path.split("/")[:-1]), {}).setdefault(name, (cosine, path))
    for path, found in own.items():
        parts = path.split("/")[:-1]
        above = next((folder for n in range(len(parts), -1, -1) if (folder := "/".join(parts[:n])) in licensed), None)
        if found:
            yield from ((path, name, cosine, None) for name, cosine in found.items())
        elif above is not None:
            yield from ((path, name, *source) for name, source in licensed[above].items())
        else:
            yield path, None, None, None


def rounded(rows):
    return sorted(((a, b, c and round(c, 9), d) for a, b, c, d in rows), key=str)


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_all_source_files(spark, request, name):
    root = request.getfixturevalue(name)
    files, wordings = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("source_files", "license_texts"))
    assert rounded(scan_licenses(files, wordings).collect()) == rounded(plain_scan(files.collect(), wordings.collect()))


def test_odd_files_in_small_segments(spark, monkeypatch):
    """Made-up licences and files: repeated words, stretches across segments, tags, nulls, nested folders."""
    monkeypatch.setattr(licenses, "SEGMENT", 4)
    wordings = [("One-1", "take it and use it as it is"), ("One-1", "one"), ("Two", "use it, share it, keep this note with it"), ("Two", None), ("None", "--")]
    files = [
        ("r/a.c", "x y z take it and use it as it is x " * 3), ("r/b.c", "it it it it it it it it it it"), ("r/c.c", "SPDX-License-Identifier: (two OR One-1) Other\n"),
        ("r/LICENSE.txt", "Use it - share it - keep this NOTE with it"), ("r/copying", "use it share it keep a note with it"), ("r/s/t/d.c", None), ("r/s/e.c", ""), ("q/f.c", "x"),
        ("r/s/t/licence", "nothing"), ("g.c", "spdx-license-identifier:Two*/ none"), ("r/s/u/License", "one"), ("r/s/u/v/h.c", "a b c d e f"), ("r/t.c", "take it and use"),
    ]
    found = scan_licenses(spark.createDataFrame([(*file, 1) for file in files], "path string, content string, license int"), spark.createDataFrame(wordings, "license string, wording string"))
    assert rounded(found.collect()) == rounded(plain_scan(files, wordings))


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "path string, content string, license string, wording string")
    some = spark.createDataFrame([("a", "one two", "One", "one two")], nothing.schema)
    assert [scan_licenses(files, wordings).count() for files, wordings in [(nothing, some), (some, nothing)]] == [0, 1]
    assert scan_licenses(some, some).first().license == "One"


def test_words_are_not_shuffled(spark, sf001, monkeypatch, capsys):
    """Only whole texts move between tasks; their single words would take many times the room."""
    saved = licenses.saved
    monkeypatch.setattr(licenses, "saved", lambda rows, purpose: rows.explain() or saved(rows, purpose))
    scan_licenses(*(spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("source_files", "license_texts")))
    keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+L?", "", capsys.readouterr().out))
    assert "path" in keys and not [key for key in keys if "path" in key and ("word" in key or "segment" in key or "pair" in key)]


def test_only_reworded_texts_are_searched(spark):
    """A text that holds a wording word for word has the highest cosine already."""
    texts = spark.createDataFrame([(["x", "b", "c"], ["b", "c"], 2), (["ab", "c", "x"], ["b", "c"], 2), (["b", "x", "c"], ["b", "c"], 2)], "words array<string>, wanted array<string>, n int")
    searched = texts.withColumn("text", spelled(texts.words)).withColumn("wording", spelled(texts.wanted)).select(to_search())
    assert [row[0] for row in searched.collect()] == [None, ["ab", "c", "x"], ["b", "x", "c"]]


def test_texts_with_too_few_copies_are_not_searched(spark):
    """The made-up text holds all words of the wording, but no stretch of it is closer than 0.84."""
    wording, text = "the the the the of of of and and to use", "the the of of and to use x y z w"
    known = known_wordings(spark.createDataFrame([("One", wording)], "license string, wording string"))
    segments = spark.createDataFrame([("a", 0, text.split()), ("b", 0, wording.split()[::-1])], "path string, segment int, words array<string>")
    assert 0.83 < best_cosine(wording.split(), text.split()) < 0.84
    assert [row.path for row in likely_wordings(segments, known, 11, 0.91).collect()] == ["b"]


@pytest.mark.parametrize("least", [0.6, 0.91])
def test_no_close_text_is_missed(spark, least):
    """Made-up texts of few different words, some many times, so that lengths of stretches differ widely."""
    chance = random.Random(5)
    text = lambda longest: " ".join(chance.choices("abcdefghijkl", [chance.random() ** 4 for _ in range(12)], k=chance.randint(1, longest)))
    wordings, files = [(f"L{i}", text(40)) for i in range(30)], [(f"{i}/a", text(90)) for i in range(200)]
    found = scan_licenses(spark.createDataFrame(files, "path string, content string"), spark.createDataFrame(wordings, "license string, wording string"), least)
    assert rounded(found.collect()) == rounded(plain_scan(files, wordings, least))
