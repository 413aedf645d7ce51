"""Near-duplicate documents by SimHash fingerprints.

Two documents are linked if their 64-bit fingerprints differ in few bits. By the
generalised pigeonhole principle, fingerprints within ``distance`` bits agree
closely in at least one of several bit groups: with thresholds that add up to
``distance - groups + 1``, some group differs in no more bits than its threshold.
Bits that vary together share a group, so that the groups themselves stay
selective. Dynamic programming gives each group the threshold (-1: unused) that
keeps the expected number of comparisons lowest.

Fingerprints that may be linked meet in a bucket. Inside it only as many links
are kept as connect its members, so groups of copies of any size stay small.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat
from math import comb, inf, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.common import by_batch, saved, table
from leadflow.llm.components import smallest_reachable

BITS = 64
BLOCK = 1 << 14
"""Fingerprints of one bucket that a task compares at once; larger buckets are compared block by block."""

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprint(text: str | None, words: int = 4, piece: int = 1 << 16) -> int:
    """The SimHash of a text's word shingles: each bit is set if it is set in over half of their XXH64 values."""
    parts = (text or "").encode().translate(_LOWER).split()
    if not parts:
        return 0
    ones, shingles = np.zeros(BITS, "int64"), max(1, len(parts) - words + 1)
    for start in range(0, shingles, piece):  # long texts by parts
        some = parts[start : start + piece + words - 1]
        ends = np.cumsum([len(part) + 1 for part in some]) - 1
        joined, begins = b" ".join(some), [0, *(ends[:-1] + 1).tolist()]
        slices = map(slice, begins[: min(piece, shingles - start)], ends[min(words, len(some)) - 1 :].tolist())
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, slices), repeat(42)), "<u8")
        ones += np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="int64")
    return int(sum(1 << int(bit) for bit in np.flatnonzero(2 * ones > shingles)))


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text) and the ``fingerprint`` of each document as a long. Texts without words have 0."""
    schema = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("fingerprint", pa.int64())])

    def mark(batch: pa.RecordBatch) -> dict:
        found = np.array([fingerprint(text.as_py(), words) for text in batch["text"]], "uint64")
        return {"doc_id": batch["doc_id"], "text_key": batch["text_key"], "fingerprint": found.view("int64")}

    keyed = docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), "text")
    return keyed.mapInArrow(by_batch(mark, schema), "doc_id long, text_key long, fingerprint long")


def text_key() -> Column:
    return F.xxhash64("text")


def _bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.astype("<i8").view("u1").reshape(-1, 8), axis=1, bitorder="little")


def bits_together(marks: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how many have each pair of bits set, over all of them."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            bits = _bits(batch["fingerprint"].to_numpy()).astype("float32")
            n, both = n + len(bits), both + bits.T @ bits
        rows = np.vstack([both, np.full(BITS, n)]).astype("int64")
        yield pa.RecordBatch.from_pydict({"bit": pa.array(range(BITS + 1), pa.int32()), "counts": pa.array(rows.tolist(), pa.list_(pa.int64()))})

    counted = marks.select("fingerprint").mapInArrow(count, "bit int, counts array<long>")
    sums = counted.groupBy("bit").agg(F.array(*(F.sum(F.col("counts")[i]) for i in range(BITS))).alias("counts")).orderBy("bit").collect()
    if not sums:
        return 0, np.zeros((BITS, BITS))
    return sums[BITS].counts[0], np.array([row.counts for row in sums[:BITS]], float)


def grouped_bits(n: int, both: np.ndarray, groups: int) -> list[list[int]]:
    """Share the bits out over ``groups``, correlated bits together."""
    share = both.diagonal() / n
    spread = np.sqrt(share * (1 - share)) + 1e-9
    alike = np.abs(both / n - np.outer(share, share)) / np.outer(spread, spread)
    left, out = set(range(BITS)), []
    for group in range(groups):
        chosen = [min(left, key=lambda bit: (abs(share[bit] - 0.5), bit))]
        left.remove(chosen[0])
        while len(chosen) < (BITS + group) // groups:
            chosen.append(max(left, key=lambda bit: (alike[bit, chosen].sum(), -bit)))
            left.remove(chosen[-1])
        out.append(sorted(chosen))
    return out


def thresholds(n: int, both: np.ndarray, groups: list[list[int]], distance: int) -> tuple[float, list[int]]:
    """The expected work for ``n`` fingerprints and each group's threshold, by dynamic programming.

    Work is the number of probes plus, at less cost, that of compared pairs. Pairs
    within a threshold are estimated from how often each bit of the group is set.
    """
    share = both.diagonal() / n
    costs = []
    for bits in groups:
        apart = np.array([1.0])  # chance of each number of differing bits
        for bit in bits:
            differs = 2 * share[bit] * (1 - share[bit])
            apart = np.convolve(apart, [1 - differs, differs])
        within = apart.cumsum()
        costs.append({-1: 0.0} | {t: n * sum(comb(len(bits), k) for k in range(t + 1)) + 0.02 * n * n * within[t] for t in range(min(distance, len(bits)) + 1)})
    best = {0: (0.0, [])}
    for cost in costs:
        following: dict[int, tuple[float, list[int]]] = {}
        for total, (spent, chosen) in best.items():
            for t, more in cost.items():
                if spent + more < following.get(total + t, (inf,))[0]:
                    following[total + t] = (spent + more, [*chosen, t])
        best = following
    return best[distance - len(groups) + 1]


def plan_groups(n: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """The bit groups to probe, each with its threshold, for the number of groups that costs least."""
    most = min(distance + 1, max(2, round(2 * BITS / log2(n + 2))))
    plans = []
    for count in range(1, most + 1):
        groups = grouped_bits(n, both, count)
        work, chosen = thresholds(n, both, groups, distance)
        plans.append((work, count, [(bits, t) for bits, t in zip(groups, chosen, strict=True) if t >= 0]))
    return min(plans)[2]


def probes(marks: DataFrame, plan: list[tuple[list[int], int]]) -> DataFrame:
    """A row for each bucket in which a fingerprint meets others: its own value of a group, and those up to the threshold away."""

    def signed(bits: Iterable[int]) -> int:
        mask = sum(1 << bit for bit in bits)
        return mask - (1 << 64) if mask >> 63 else mask

    def buckets(number: int, bits: list[int], threshold: int) -> list[Column]:
        own = F.col("fingerprint").bitwiseAND(F.lit(signed(bits)))
        flips = [some for k in range(threshold + 1) for some in combinations(bits, k)]
        return [F.struct(F.lit(number).alias("group"), own.bitwiseXOR(F.lit(signed(some))).alias("value")) for some in flips]

    met = [bucket for number, (bits, threshold) in enumerate(plan) for bucket in buckets(number, bits, threshold)]
    return marks.select("fingerprint", F.explode(F.array(*met)).alias("bucket")).select("fingerprint", "bucket.*")


def connecting_links(values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within ``distance`` bits that connect all ``values`` that such links connect, at most one per value.

    A value that has been reached is compared only with those not yet reached.
    """
    left, starts, ends = np.unique(values), [], []
    while len(left):
        waiting, left = left[:1], left[1:]
        while len(waiting) and len(left):
            apart = np.bitwise_count((waiting[:256, None] ^ left[None, :]).view("uint64"))
            near = apart <= distance
            reached = near.any(axis=0)
            starts.append(waiting[:256][near[:, reached].argmax(axis=0)])
            ends.append(left[reached])
            waiting, left = np.concatenate([waiting[256:], left[reached]]), left[~reached]
    none = np.zeros(0, values.dtype)
    return np.concatenate([none, *starts]), np.concatenate([none, *ends])


def links(marks: DataFrame, distance: int) -> DataFrame:
    """Pairs ``a``, ``b`` of different fingerprints that connect all fingerprints linked within ``distance`` bits."""
    n, both = bits_together(marks)
    empty = marks.sparkSession.createDataFrame([], "a long, b long")
    if n < 2:
        return empty
    met = probes(marks, plan_groups(n, both, distance))
    # A bucket larger than a block is dealt out: each pair of its blocks meets once.
    sizes = met.groupBy("group", "value").count().where("count > 1")
    sizes = sizes.withColumn("blocks", F.ceil(F.col("count") / BLOCK).cast("int"))
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    dealt = met.join(sizes, ["group", "value"]).select("fingerprint", "group", "value", block.alias("block"), other)
    dealt = dealt.select("fingerprint", F.xxhash64("group", "value", F.least("block", "other"), F.greatest("block", "other")).alias("bucket"))

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by bucket; a bucket may span batches."""
        held_bucket, held = None, []
        schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

        def found(groups: list[np.ndarray]) -> pa.RecordBatch:
            pairs = [connecting_links(group, distance) for group in groups if len(group) > 1]
            none = [np.zeros(0, "int64")]
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(none + [pair[i] for pair in pairs])) for i in (0, 1)], schema=schema)

        for batch in batches:
            buckets, values = batch["bucket"].to_numpy(), batch["fingerprint"].to_numpy()
            if not len(buckets):
                continue
            cuts = np.flatnonzero(np.diff(buckets)) + 1
            groups = np.split(values, cuts)
            if held_bucket == buckets[0]:
                groups[0] = np.concatenate([*held, groups[0]])
            elif held:
                groups.insert(0, np.concatenate(held))
            held_bucket, held = buckets[-1], [groups.pop()]
            yield found(groups)
        if held:
            yield found([np.concatenate(held)])

    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(link, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """Each document's ``fingerprint`` and ``component_id``, the smallest id among all documents its links lead to.

    Documents are linked if the SimHash fingerprints of their ``words``-word
    shingles differ in at most ``distance`` bits. Texts without words share the
    fingerprint zero. Repeated rows are kept. A missing id is never the smallest,
    unless its whole component has none.
    """
    marks = saved(fingerprints(docs, words), "simhash")
    return with_components(marks, distance)


def with_components(marks: DataFrame, distance: int) -> DataFrame:
    """Add ``component_id``. Documents with equal fingerprints are one node, so copies cost nothing further."""
    distinct = saved(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    roots = smallest_reachable(links(distinct, distance))
    joined = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").withColumn("root", F.coalesce("root", "fingerprint"))
    joined = saved(joined.select("fingerprint", "root", "first_id"), "simhash-roots")
    smallest = joined.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marks.join(joined.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint")


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate component of every document."""
    found = near_duplicates(table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """The documents with one left of each near-duplicate component: that with the smallest id.

    Of rows that share this id one stays. Documents without an id stay only where
    no other document of the component has one.
    """
    marks = saved(fingerprints(docs, words), "simhash")
    best = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("best")
    kept = with_components(marks, distance).groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint"))).agg(best)
    kept = kept.select(F.col("best.doc_id").alias("kept_id"), F.col("best.text_key").alias("kept_text"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), text_key().alias("key"))
    chosen = rows.join(kept, F.col("key").eqNullSafe(F.col("kept_text")) & F.col("id").eqNullSafe(F.col("kept_id")), "left_semi")
    return chosen.groupBy("id", "key").agg(F.first("row").alias("row")).select("row.*")
