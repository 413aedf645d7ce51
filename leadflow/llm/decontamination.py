"""Benchmark passages in documents, by multi-pattern search.

A benchmark item is cut into windows of 13 words. Documents are searched for all
windows at once in the manner of Wu and Manber: the block of bytes at the end of
the current position either occurs in no window, or tells how far the nearest
window can end from here, so most of a text is skipped. Where the shift is zero,
the block's bucket lists the windows that end so, and comparing them decides.

Many stretches of text advance together, one numpy step for all of them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.common import table

#: Keeps digits, lower-case letters and everything beyond ASCII, lowers A-Z, and turns the rest into spaces.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
WINDOW = 13
LANE = 2048
"""Bytes of text that one lane searches."""
_MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split(b" ") if text else []


def normal(text: str | None) -> bytes:
    """The words of a text, each between single spaces; empty without words."""
    words = [word for word in words_of(text) if word]
    return b" " + b" ".join(words) + b" " if words else b""


def windows(text: str | None, size: int = WINDOW) -> set[bytes]:
    """All windows of ``size`` words, or the whole text if it is shorter."""
    words = normal(text).split()
    return {b" " + b" ".join(words[i : i + size]) + b" " for i in range(max(1, len(words) - size + 1))} if words else set()


@dataclass
class Searcher:
    """Shift and bucket tables for patterns of similar length."""

    patterns: list[bytes]
    shortest: int = field(init=False)
    block: int = field(init=False)

    def __post_init__(self) -> None:
        self.shortest = min(map(len, self.patterns))
        self.block = min(8, self.shortest)
        self.bits = max(12, min(22, (len(self.patterns) * self.shortest).bit_length() + 4))
        self.keep = np.uint64((1 << 8 * self.block) - 1)
        self.shift = np.full(1 << self.bits, self.shortest - self.block + 1, "int32")
        starts = np.frombuffer(b"".join(p[: self.shortest] for p in self.patterns) + bytes(8), "u1")
        slots = self.slots(starts, np.arange(len(starts) - 8))
        place = np.arange(len(slots)) % self.shortest
        inside = place <= self.shortest - self.block
        np.minimum.at(self.shift, slots[inside], (self.shortest - self.block - place[inside]).astype("int32"))
        self.buckets: dict[int, dict[int, dict[bytes, int]]] = {}
        for number, slot in enumerate(slots[place == self.shortest - self.block].tolist()):
            pattern = self.patterns[number]
            self.buckets.setdefault(slot, {}).setdefault(len(pattern), {})[pattern] = number

    def slots(self, text: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The table slot of the block that begins at each position; ``text`` has 8 bytes to spare."""
        blocks = np.lib.stride_tricks.as_strided(text, (len(text) - 7, 8), (1, 1))[at].copy().view("<u8")[:, 0]
        return ((blocks & self.keep) * _MIX >> np.uint64(64 - self.bits)).astype("int64")

    def search(self, text: bytes) -> Iterator[tuple[int, int]]:
        """Every occurrence: its first byte and the pattern's number."""
        padded = np.frombuffer(text + bytes(8), "u1")
        # A lane begins its search at each of these positions and ends where the next begins.
        at = np.arange(0, len(text), LANE) + self.shortest - self.block
        ends = np.minimum(at + LANE, len(text) - self.block + 1)
        while len(at):
            open_lanes = at < ends
            at, ends = at[open_lanes], ends[open_lanes]
            slots = self.slots(padded, at)
            shifts = self.shift[slots]
            for i in np.flatnonzero(shifts == 0).tolist():
                start = int(at[i]) - self.shortest + self.block
                for length, patterns in self.buckets.get(int(slots[i]), {}).items():
                    if (number := patterns.get(text[start : start + length])) is not None:
                        yield start, number
            at = at + np.maximum(shifts, 1)


def searchers(patterns: Iterable[bytes]) -> list[Searcher]:
    """Patterns of similar length share tables: a short one would make the shifts of all others short."""
    by_length = defaultdict(list)
    for pattern in sorted(patterns):
        by_length[len(pattern).bit_length() if len(pattern) < 64 else 7].append(pattern)
    return [Searcher(some) for some in by_length.values()]


def benchmark_blocks(benchmark: DataFrame, most_bytes: int) -> Iterator[list[tuple[str | None, str]]]:
    """The items in blocks of about ``most_bytes`` of text, one at a time on the driver; an empty block if there are none."""
    block, held, yielded = [], 0, False
    for row in benchmark.select(F.col("item_id").cast("string"), "text").where("text IS NOT NULL").toLocalIterator():
        block.append(tuple(row))
        held += len(row.text)
        if held >= most_bytes:
            yield block
            block, held, yielded = [], 0, True
    if block or not yielded:
        yield block


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same words in as few spans as possible."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def _search_block(docs: DataFrame, items: list[tuple[str | None, str]], size: int) -> DataFrame:
    """Search all texts for one block of items, and add what is found to the columns ``n_words``, ``spans`` and ``items``."""
    owners = defaultdict(set)
    for item_id, text in items:
        for window in windows(text, size):
            owners[window].add(item_id)
    shared = docs.sparkSession.sparkContext.broadcast([(s, [sorted(owners[p] - {None}) for p in s.patterns]) for s in searchers(owners)])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                some = batch.slice(start, 1024)
                columns = found_in([text.as_py() for text in some["text"]], shared.value)
                earlier = [[(span["first"], span["last"]) for span in spans] for spans in some["spans"].to_pylist()]
                columns["spans"] = [[{"first": a, "last": b} for a, b in merged(old + new)] for old, new in zip(earlier, columns["spans"], strict=True)]
                columns["items"] = [sorted({*old, *new}) for old, new in zip(some["items"].to_pylist(), columns["items"], strict=True)]
                arrays = [pa.array(columns[f.name], f.type) if f.name in columns else some[f.name] for f in some.schema]
                yield pa.RecordBatch.from_arrays(arrays, schema=some.schema)

    return docs.mapInArrow(search, docs.schema)


def found_in(texts: list[str | None], tables: list[tuple[Searcher, list[list[str]]]]) -> dict[str, list]:
    """``n_words``, and the ``spans`` of words and the ``items`` that occur, for each text."""
    texts = [normal(text) for text in texts]
    ends = np.cumsum([len(text) for text in texts])
    whole = b"".join(texts)  # two spaces between texts: no window spans them
    spaces = np.flatnonzero(np.frombuffer(whole, "u1") == 32)
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    items: list[set[str]] = [set() for _ in texts]
    for searcher, owners in tables:
        for start, number in searcher.search(whole):
            row = int(np.searchsorted(ends, start, "right"))
            opening = int(ends[row]) - len(texts[row])
            first = int(np.searchsorted(spaces, start) - np.searchsorted(spaces, opening))
            spans[row].append((first, first + searcher.patterns[number].count(b" ") - 2))
            items[row].update(owners[number])
    return {"n_words": [max(0, text.count(b" ") - 1) for text in texts], "spans": spans, "items": items}


def find_benchmark(texts: DataFrame, benchmark: DataFrame, size: int = WINDOW, most_bytes: int = 8 << 20) -> DataFrame:
    """Where windows of benchmark items occur in each ``text``; ``texts`` must not have the columns added.

    Adds ``n_words``; ``spans``, the first and last of each run of words inside
    occurrences; and ``items``, the ids of the items found, as strings. Texts are
    read whole; null texts have no words. The benchmark is broadcast in blocks of
    ``most_bytes`` of text, each one more search of the same rows without a shuffle.
    Items without an id have spans but no name to list.
    """
    none = (F.lit(0).cast("long").alias("n_words"), F.array().cast("array<struct<first: bigint, last: bigint>>").alias("spans"), F.array().cast("array<string>").alias("items"))
    result = texts.select("*", *none)
    for block in benchmark_blocks(benchmark, most_bytes):
        result = _search_block(result, block, size)
    return result


def hit_words() -> Column:
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["last"] - span["first"] + 1)


def contaminated(n_words: Column, n_hit: Column) -> Column:
    """Whether at least a twentieth of the words lies in benchmark windows."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def decontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents of which less than a twentieth lies in benchmark windows, with the columns they had."""
    searched = find_benchmark(docs.select(F.struct("*").alias("row"), "text"), benchmark)
    return searched.where(~contaminated(F.col("n_words"), hit_words())).select("row.*")


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For each document how many words lie in benchmark windows and how many items they come from."""
    found = find_benchmark(docs.select(F.col("doc_id").cast("long"), "text"), benchmark).withColumn("n_hit", hit_words())
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"),
    )


def document_benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is benchmark text."""
    return benchmark_overlap(table(spark, root, "documents"), table(spark, root, "benchmark"))
