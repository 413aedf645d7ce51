"""Mixing sources to target weights.

Each source is to fill a share of the mix, measured in words. A source smaller
than its share is repeated: whole passes over all its documents first, then one
more pass over a weighted random part (Efraimidis and Spirakis: the smallest of
``-ln(u) / weight``, so that better documents are likelier to be in it).

Documents are never sorted in one place. The keys of a source fall into slices
whose sizes are summed first; only the order inside a slice needs a sort, and
the result is one cut-off key per source, which the documents are held against.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.llm.common import WHITE, saved, table
from leadflow.operators.ordinal import with_ordinal

SLICES = 4096
"""Slices of a source's keys; the sort inside a slice is one task's work."""

SOURCE_WEIGHTS = (5, 2, 1)
"""Given to the sources in turn, in order of their names."""

MOST_PASSES = 3
"""No document is used more often than this."""


def word_count(text: Column) -> Column:
    """Number of words between white space; every word becomes one character first, so no array of words is built."""
    marks = F.regexp_replace(F.ltrim(text, F.lit("\t\n\x0b\f\r ")), f"[^{WHITE}]++[{WHITE}]*+", "x")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def text_quality(text: Column, words: Column) -> Column:
    """2 for texts whose words have a usual mean length, 3 to 10 characters with a space between words, else 1."""
    return F.when(F.length(text).between(4 * words - 1, 11 * words - 1), 2.0).otherwise(1.0)


def sized_documents(docs: DataFrame) -> DataFrame:
    """Add ``size`` in words and ``key``, the document's exponential key, which is the same in every run."""
    hashed = F.xxhash64("doc_id", "text", F.lit("mix"))
    uniform = (F.pmod(hashed, F.lit(1 << 52)) + 0.5) / float(1 << 52)
    sized = docs.withColumn("size", word_count(F.col("text")))
    return sized.withColumn("key", -F.log(uniform) / text_quality(F.col("text"), F.col("size")))


def source_targets(sources: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, most: int = MOST_PASSES) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    Together the targets equal all sizes. Each is ``level * weight``, but at most
    ``most`` times the source's size. Ordered by the level at which they reach that
    limit, the limited sources come first, so running sums give the level at which
    all the others share the rest.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).cast("double"))
    limit = F.col("source_size") * float(most)
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    earlier, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        weighted.withColumn("full_at", limit / F.col("weight"))
        .withColumn("rest", F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0)))
        .withColumn("shared", F.col("rest") / F.sum("weight").over(onward))
        .withColumn("level", F.min(F.when(F.col("full_at") >= F.col("shared"), F.struct("full_at", "source", "shared"))).over(everything)["shared"])
        .withColumn("target", F.when(F.col("full_at") <= F.col("level"), limit).otherwise(F.col("level") * F.col("weight")))
        .select("source", "source_size", "target")
    )


def source_cuts(sized: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, most: int = MOST_PASSES) -> DataFrame:
    """What each source gives: ``passes`` over all its documents, and once more those with a key below ``last_key``.

    Of the ``equal`` rows with that key itself, ``fit`` are used once more: repeated rows
    share a key. ``sized`` has ``source``, ``size`` and ``key``. The extra part ends where
    its words come nearest to what the whole passes leave of the target.
    """
    # Keys are about exponential, so this spreads them evenly.
    sliced = sized.withColumn("slice", F.floor((1 - F.exp(-F.col("key"))) * SLICES))
    slices = saved(sliced.groupBy("source", "slice").agg(F.sum("size").alias("held")), "mix-slices")
    targets = source_targets(slices.groupBy("source").agg(F.sum("held").alias("source_size")), weights, most)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0)).cast("int")
    targets = targets.withColumn("passes", passes).withColumn("extra", F.col("target") - F.col("passes") * F.col("source_size"))

    before = F.sum("held").over(Window.partitionBy("source").orderBy("slice")) - F.col("held")
    placed = slices.withColumn("before", before).withColumnRenamed("source", "of")
    crossed = targets.join(placed, F.col("source").eqNullSafe(F.col("of")), "left").where("extra > 0 AND before < extra AND before + held >= extra")
    crossed = saved(crossed.select("of", F.col("slice").alias("at"), "before", "extra"), "mix-crossed")

    inside = sliced.where("size > 0").join(crossed, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("at")))
    groups = inside.groupBy("of", "before", "extra", "key", "size").agg(F.count("*").alias("equal"))
    held = F.col("equal") * F.col("size")
    short = F.col("extra") - F.col("before") - F.sum(held).over(Window.partitionBy("of").orderBy("key")) + held
    fit = F.greatest(F.lit(0), F.least("equal", F.round(F.col("short") / F.col("size")).cast("long")))
    last = groups.withColumn("short", short).withColumn("fit", fit)
    last = last.groupBy("of").agg(F.min(F.struct(F.abs(F.col("short") - F.col("fit") * F.col("size")), F.col("key").alias("last_key"), "fit", "equal")).alias("best"))
    cuts = targets.join(last, F.col("source").eqNullSafe(F.col("of")), "left")
    return saved(cuts.select(F.col("source").alias("of"), "source_size", "target", "passes", "best.last_key", "best.fit", "best.equal"), "mix-cuts")


def with_copies(sized: DataFrame, cuts: DataFrame) -> DataFrame:
    """Add ``copies``, how often the mix uses each document. The cuts are stored, so Spark knows whether they are small enough to broadcast."""
    used = sized.join(cuts, F.col("source").eqNullSafe(F.col("of")))
    at_cut = F.coalesce(F.col("key") == F.col("last_key"), F.lit(False))
    again = F.coalesce(F.col("key") < F.col("last_key"), F.lit(False)) | (at_cut & (F.col("fit") == F.col("equal")))
    parted = (F.col("fit") > 0) & (F.col("fit") < F.col("equal"))
    if cuts.where(parted).isEmpty():
        used = used.withColumn("again", again)
    else:
        # Only these equal rows need numbers, so that some of them are used once more and the others not.
        split = at_cut & parted
        numbered = with_ordinal(used.where(split).withColumn("place", F.monotonically_increasing_id()), ["of", "place"], "nth").drop("place")
        first = numbered.groupBy(F.col("of").alias("counted")).agg(F.min("nth").alias("first"))
        numbered = numbered.join(first, F.col("of").eqNullSafe(F.col("counted"))).withColumn("again", F.col("nth") - F.col("first") < F.col("fit"))
        used = used.where(~split | split.isNull()).withColumn("again", again).unionByName(numbered.drop("nth", "counted", "first"))
    return used.withColumn("copies", F.when(F.col("size") > 0, F.col("passes") + F.col("again").cast("int")).otherwise(F.lit(0)))


def mix(docs: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, most: int = MOST_PASSES) -> DataFrame:
    """The mixed documents, each as often as the mix uses it, with the columns they had.

    Documents without words are left out. A null source is a source of its own.
    Of equal rows some may be used once more than others. Only keys and sizes are
    shuffled, and texts only of equal rows that are used unequally.
    """
    rows = docs.select("doc_id", "source", "text", F.struct("*").alias("row"))
    cuts = source_cuts(saved(sized_documents(docs.select("doc_id", "source", "text")).drop("text"), "mix-sizes"), weights, most)
    used = with_copies(sized_documents(rows), cuts).where("copies > 0")
    return used.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def mix_sizes(docs: DataFrame) -> DataFrame:
    """For each document its size, its source's size and target, and the words that the mix takes from it."""
    sized = saved(sized_documents(docs.select("doc_id", "source", "text")).drop("text"), "mix-sizes")
    mixed = with_copies(sized, source_cuts(sized))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How a mix of all documents uses each of them."""
    return mix_sizes(table(spark, root, "documents"))
