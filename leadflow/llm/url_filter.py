"""Allowing and blocking pages by lists of hosts and paths.

A list may hold millions of entries, so it is kept as a cascade of Bloom filters
(Larisch et al., 2017) instead of being joined. The first filter holds the listed
keys. The second holds those keys of the corpus that the first wrongly accepts,
the third the listed keys that the second wrongly accepts, and so on until no
error is left. Over the keys it was built for, the cascade is exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil, log2, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.common import saved, table

RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
"""Host (with its subdomains), start of the path, verdict. The longest rule that fits decides."""

OTHERWISE = "allow"
"""The verdict on pages that no rule lists."""

MOST_BITS = 1 << 30
"""A filter is broadcast; a list that needs a larger one is refused."""

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path; both empty for null and for urls without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


class Cascade:
    """Bloom filters as arrays of 64-bit words, each with its number of probes."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, int]] = []

    @staticmethod
    def bits(first: np.ndarray, second: np.ndarray, level: int, size: int, probes: int) -> np.ndarray:
        """The bits of each key, a row for each probe; ``first`` and ``second`` are independent hashes of it."""
        a = (first.astype("uint64") ^ np.uint64(level * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) * np.uint64(0xBF58476D1CE4E5B9)
        b = (second.astype("uint64") + np.uint64(level)) * np.uint64(0x94D049BB133111EB) | np.uint64(1)
        steps = np.arange(probes, dtype="uint64")[:, None]
        mixed = a + steps * b
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype("int64")

    def passes(self, level: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        words, probes = self.levels[level]
        at = self.bits(first, second, level, 64 * len(words), probes)
        return ((words[at >> 6] >> (at & 63).astype("uint64")) & np.uint64(1)).astype(bool).all(axis=0)

    def holds(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether each key is listed: the first filter that rejects it tells."""
        listed, open_keys = np.zeros(len(first), bool), np.arange(len(first))
        for level in range(len(self.levels)):
            passed = self.passes(level, first[open_keys], second[open_keys])
            listed[open_keys[~passed]] = level % 2 == 1
            open_keys = open_keys[passed]
        listed[open_keys] = len(self.levels) % 2 == 1
        return listed


def hashed(keys: DataFrame) -> DataFrame:
    return keys.select("key", F.xxhash64("key").alias("first"), F.xxhash64("key", F.lit("second")).alias("second"))


def build_cascade(listed: DataFrame, universe: DataFrame, universe_size: int) -> Cascade:
    """A cascade that is exact for every ``key`` of ``universe``; keys may repeat in both."""
    cascade = Cascade()
    listed = saved(hashed(listed.distinct()), "listed-keys")
    n = listed.count()
    if not n:
        return cascade
    inside, outside = listed, hashed(universe)
    error = min(0.5, n / (sqrt(2) * max(1, universe_size)))
    while n:
        level, probes = len(cascade.levels), max(1, ceil(log2(1 / error)))
        size = 64 * ceil(max(1, n * log2(1 / error) * 1.4427) / 64)
        if size > MOST_BITS:
            raise ValueError(f"{n} listed keys need a filter of {size} bits, and it may have {MOST_BITS}: give the list in parts")

        def mark(batches: Iterable[pa.RecordBatch], level: int = level, size: int = size, probes: int = probes) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = np.unique(Cascade.bits(batch["first"].to_numpy(), batch["second"].to_numpy(), level, size, probes))
                yield pa.RecordBatch.from_pydict({"word": at >> 6, "bit": (np.uint64(1) << (at & 63).astype("uint64")).view("int64")})

        marks = inside.mapInArrow(mark, "word long, bit long").groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
        words = np.zeros(size // 64, "uint64")
        words[marks["word"].to_numpy()] = marks["bits"].to_numpy().view("uint64")
        cascade.levels.append((words, probes))

        passed = F.pandas_udf(lambda a, b, level=level, cascade=cascade: pd.Series(cascade.passes(level, a.to_numpy(), b.to_numpy())), "boolean")
        wrong = outside.where(passed("first", "second")).distinct()
        if level == 0:  # the corpus's keys still hold the listed ones
            wrong = wrong.join(listed.select("key"), "key", "left_anti")
        inside, outside = saved(wrong, "wrongly-accepted"), inside
        n, error = inside.count(), 0.5
    return cascade


def judge(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, otherwise: str = OTHERWISE) -> DataFrame:
    """For each page its ``host`` and ``path``, the ``rule`` that decides (or null) and the ``verdict``.

    A page's keys are the ends of its host and the starts of its path of the lengths
    that rules have. Of the listed ones the longest decides.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    shapes = sorted({(host.count(".") + 1, len(path)) for host, path, _ in rules})
    keys = F.array(*(F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, length)) for labels, length in shapes)).cast("array<string>")
    keyed = parts.withColumn("keys", F.array_distinct(keys))
    spark = pages.sparkSession
    listed = spark.createDataFrame([(host + path,) for host, path, _ in rules], "key string")
    cascade = build_cascade(listed, keyed.select(F.explode("keys").alias("key")), pages.count() * len(shapes))

    def listed_keys(first: pd.Series, second: pd.Series) -> pd.Series:
        lengths = first.map(len).to_numpy()
        held = cascade.holds(np.concatenate([np.zeros(0, "int64"), *first]), np.concatenate([np.zeros(0, "int64"), *second]))
        return pd.Series(np.split(held, np.cumsum(lengths)[:-1]))

    holds = F.pandas_udf(listed_keys, "array<boolean>")
    hashes = [F.transform("keys", lambda key: F.xxhash64(key)), F.transform("keys", lambda key: F.xxhash64(key, F.lit("second")))]
    matches = F.zip_with("keys", holds(*hashes), lambda key, held: F.when(held, F.struct(F.length(key), key.alias("key"))))
    verdicts = F.create_map(*(F.lit(value) for host, path, verdict in rules for value in (host + path, verdict))) if rules else None
    decided = keyed.withColumn("rule", F.array_max(matches)["key"])
    verdict = F.coalesce(verdicts[F.col("rule")], F.lit(otherwise)) if rules else F.lit(otherwise)
    return decided.select("page_id", "host", "path", "rule", verdict.alias("verdict"))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """The verdict of the rules on every page."""
    return judge(table(spark, root, "pages").select("page_id", "url"))
