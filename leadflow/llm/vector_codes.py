"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Vectors are turned into integers and cut into equal parts, and every part position has
a codebook that is refined from round to round. Distances are compared after a
Walsh-Hadamard transform, which gathers most of a smooth part's energy in its first
coefficients. So most entries are ruled out after a few of them. All arithmetic is on
integers, so results do not depend on how rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.common import saved, table

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
STEP = 1 << 14
"""Vectors that are compared at once."""


def walsh(parts: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of the last axis, whose length is a power of two, by rising number of sign changes."""
    size = parts.shape[-1]

    def transform(values: np.ndarray) -> np.ndarray:
        step = 1
        while step < size:
            pairs = values.reshape(*values.shape[:-1], size // (2 * step), 2, step)
            values = np.stack([pairs[..., 0, :] + pairs[..., 1, :], pairs[..., 0, :] - pairs[..., 1, :]], axis=-2).reshape(values.shape)
            step *= 2
        return values

    changes = (np.diff(transform(np.eye(size, dtype="int64")), axis=0) != 0).sum(axis=0)
    return transform(parts)[..., np.argsort(changes)]


def padded(parts: np.ndarray) -> np.ndarray:
    """Zeros fill the last axis up to a power of two."""
    missing = (1 << max(0, parts.shape[-1] - 1).bit_length()) - parts.shape[-1]
    return np.pad(parts, [(0, 0)] * (parts.ndim - 1) + [(0, missing)])


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each part's nearest entry and its squared distance; ties go to the lower number.

    The transform multiplies squared distances by its size. Their sums grow from
    coefficient to coefficient, and a pair leaves once its sum exceeds the whole
    distance to the entry that is nearest by the first coefficient.
    """
    ours, theirs = walsh(padded(parts)), walsh(padded(entries))
    size = ours.shape[-1]
    so_far = (ours[:, :1] - theirs[None, :, 0]) ** 2
    guess = so_far.argmin(axis=1)
    bound = ((ours - theirs[guess]) ** 2).sum(axis=1)
    part, entry = np.nonzero(so_far <= bound[:, None])
    so_far = so_far[part, entry]
    for k in range(1, size):
        so_far += (ours[part, k] - theirs[entry, k]) ** 2
        left = so_far <= bound[part]
        part, entry, so_far = part[left], entry[left], so_far[left]
    distances = np.full((len(parts), len(entries)), np.iinfo("int64").max)
    distances[part, entry] = so_far
    best = distances.argmin(axis=1)
    return best, distances[np.arange(len(parts)), best] // size


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and the integer ``vector`` of all rows whose components are all finite numbers.

    Shorter vectors are filled up with zeros to the longest length, and that to a
    multiple of ``PARTS``. Components so large that distances would exceed 64 bits
    count as the largest allowed (about 8,000 for parts of 8 components).
    """

    def number(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    kept = vectors.where(F.col("embedding").isNotNull() & F.forall("embedding", number))
    longest = kept.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = PARTS * max(1, -(-longest // PARTS))
    most = isqrt((2**63 - 1) // (4 * padded(np.zeros((1, width // PARTS))).shape[1] ** 3))

    def whole(x: Column) -> Column:
        return F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(most))), F.lit(float(-most))))

    filled = F.concat(F.transform("embedding", whole), F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("embedding")))
    return kept.select("vec_id", "label", filled.alias("vector"))


def as_parts(column: pa.Array) -> np.ndarray:
    """A batch of vectors by row, part and component."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), PARTS, -1)


def refined(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Replace each entry by the mean, rounded down, of the parts nearest to it; unused entries stay."""
    n_parts, n_entries, length = codebooks.shape

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_parts * n_entries, length + 1), "int64")
        for batch in batches:
            for start in range(0, batch.num_rows, STEP):
                parts = as_parts(batch["vector"].slice(start, STEP))
                for p in range(n_parts):
                    slot = p * n_entries + nearest(parts[:, p], codebooks[p])[0]
                    np.add.at(sums, slot, np.pad(parts[:, p], [(0, 0), (0, 1)], constant_values=1))
        slot, place = np.nonzero(sums)
        yield pa.RecordBatch.from_pydict({"slot": slot, "place": place, "total": sums[slot, place]})

    totals = vectors.select("vector").mapInArrow(add_up, "slot long, place long, total long").groupBy("slot", "place").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros((n_parts * n_entries, length + 1), "int64")
    sums[totals["slot"].to_numpy(), totals["place"].to_numpy()] = totals["total"].to_numpy()
    sums = sums.reshape(n_parts, n_entries, length + 1)
    counts = sums[..., -1:]
    return np.where(counts > 0, sums[..., :-1] // np.maximum(counts, 1), codebooks)


def compress_vectors(vectors: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """The ``code`` and squared ``error`` of each vector, and the codebooks by part, entry and component.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``, which is passed on; further
    columns are ignored. Null vectors and those with a null or non-finite component are left
    out; see ``whole_vectors`` for unequal lengths. The first codebooks are the
    parts of the vectors with the ``ENTRIES`` smallest ids (null ids last, repeated
    ids by vector), or fewer if there are no more. Codes have two hexadecimal digits a part.
    """
    vectors = saved(whole_vectors(vectors), "whole-vectors")
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(ENTRIES).select("vector").toArrow()["vector"].combine_chunks()
    codebooks = as_parts(first).transpose(1, 0, 2) if len(first) else np.zeros((PARTS, 0, 1), "int64")
    for _ in range(rounds if len(first) else 0):
        codebooks = refined(vectors, codebooks)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in (batch.slice(start, STEP) for start in range(0, batch.num_rows, STEP)):
                parts = as_parts(some["vector"])
                entries, errors = zip(*(nearest(parts[:, p], codebooks[p]) for p in range(PARTS)), strict=True)
                codes = [row.tobytes().hex() for row in np.stack(entries, axis=1).astype("u1")]
                yield pa.RecordBatch.from_pydict({"vec_id": some["vec_id"], "label": some["label"], "code": codes, "error": sum(errors)})

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.mapInArrow(encode, f"vec_id long, label {label}, code string, error long"), codebooks


def codebooks_sha256(codebooks: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def with_label_error(codes: DataFrame) -> DataFrame:
    """Add the total error of all vectors with the same label, null being one of them; null if it exceeds 64 bits."""
    codes = saved(codes, "vector-codes")
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of"))).drop("of")


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """The code of every embedding, with its error and that of its label."""
    codes, codebooks = compress_vectors(table(spark, root, "embeddings").select("vec_id", "embedding", "label"))
    return with_label_error(codes).select("vec_id", "code", "error", "label_error", F.lit(codebooks_sha256(codebooks)).alias("codebooks_sha256"))
