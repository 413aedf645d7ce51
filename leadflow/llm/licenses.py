"""The licences of every source file: its own, or those of the nearest folder above it.

A file's own licences are those whose known wordings it holds, and those that its
SPDX tags name. A wording may stand anywhere in a file, wrapped and reworded in places. So it is
compared with every stretch of as many words, by the cosine of sparse word
counts. Long files are cut into overlapping segments that are searched apart. A segment
is only searched for wordings whose words it holds often enough, and not for those that it
holds word for word.

As a stretch moves on by one word, one word leaves it and one enters. Each changes the
scalar product and the squared length by an amount that follows from the places of
that word alone, so running sums give the cosine at every place.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.llm.common import saved, table

LEAST_COSINE = 0.91
SEGMENT = 8192
"""First words of stretches that are searched together."""
SALTS = 16
"""Files of one folder are dealt to so many tasks."""

TAG = r"(?i)SPDX-License-Identifier:([^\n]*)"
TAG_BOUNDS = r"[\s()\[\]{}<>]+"
LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying)(\.[^/]*)?$"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Runs of ASCII letters and digits, in lower case."""
    return F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit("([a-z0-9]+)"), 1)


def spelled(words: Column) -> Column:
    """The words with one space around each, so that one text holds another's words in a row exactly if it holds its spelling."""
    return F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))


def wording_id() -> Column:
    return F.xxhash64("license", "wording").alias("id")


def known_wordings(wordings: DataFrame) -> DataFrame:
    """For each word of each wording its ``times``, with the wording's ``n`` words and squared ``length2``."""
    rows = wordings.where("license IS NOT NULL").select("license", "wording").distinct()
    counts = rows.select("license", wording_id(), F.explode(words(F.col("wording"))).alias("word"))
    counts = counts.groupBy("license", "id", "word").agg(F.count(F.lit(1)).alias("times"))
    whole = Window.partitionBy("id")
    counts = counts.select("*", F.sum("times").over(whole).alias("n"), F.sum(F.col("times") * F.col("times")).over(whole).alias("length2"))
    return saved(counts, "license-wordings")


def cut(files: DataFrame, longest: int) -> DataFrame:
    """Segments of the files' ``words``, in place of ``content``. Each begins ``SEGMENT`` words after the last one, and holds all stretches that begin in it."""
    worded = files.withColumn("words", words(F.col("content"))).drop("content")
    last = F.greatest(F.floor((F.size("words") - 1) / SEGMENT), F.lit(0)).cast("int")
    segments = worded.withColumn("segment", F.explode(F.sequence(F.lit(0), last)))
    return segments.withColumn("words", F.slice("words", F.col("segment") * SEGMENT + 1, F.lit(SEGMENT - 1 + longest)))


def length_ranges(longest: int) -> list[tuple[float, float]]:
    """Ranges that hold the length of every stretch of up to ``longest`` words, divided by its wording's length."""
    ends = [0.0, *(2 ** (k / 2) for k in range(-2, math.ceil(math.log2(longest)) + 1))]
    return list(zip(ends, ends[1:]))


def likely_wordings(segments: DataFrame, known: DataFrame, longest: int, least: float) -> DataFrame:
    """For each ``path`` a map from its segments to the ids of wordings that a stretch in them could reach the ``least`` cosine with.

    A stretch is taken to hold each of a wording's words as often as suits it best, though
    no more often than its segment, and to be filled up with different other words. Its
    length is a square root, which lies above its chord in each range of lengths. With the chord in its
    place every word counts by itself, and the best number of copies is the whole number next to a parabola's top.
    """
    key = ["path", "segment", "size", "id", "n", "length2"]
    held = segments.select("path", "segment", F.size("words").alias("size"), F.explode("words").alias("word"))
    # Most words of a text are in no wording, so they are dropped before any are counted.
    held = held.join(F.broadcast(known.select("word").distinct()), "word").groupBy("path", "segment", "size", "word").agg(F.count(F.lit(1)).alias("found"))
    # A single common word gives more than this.
    least = max(least, 1e-6)
    gains, enough = [], F.lit(False)
    for k, (low, high) in enumerate(length_ranges(longest)):
        copies = F.least("found", F.floor((low + high) / (2 * least) * F.col("times")) + 1)
        gains.append(F.sum((low + high) * F.col("times") * copies - least * copies * (copies - 1)).alias(f"gain{k}"))
        enough |= F.col(f"gain{k}") >= least * (F.least("n", "size") + low * high * F.col("length2")) - 1e-6
    likely = held.join(F.broadcast(known), "word").groupBy(*key).agg(*gains).where(enough)
    likely = likely.groupBy("path", "segment").agg(F.collect_set("id").alias("ids"))
    return likely.groupBy("path").agg(F.map_from_entries(F.collect_list(F.struct("segment", "ids"))).alias("likely"))


def to_search() -> Column:
    """The ``words`` to compare with a ``wording``; null where ``text`` holds that very wording, as no stretch is closer."""
    return F.when(~F.contains("text", "wording"), F.slice("words", F.lit(1), (F.lit(SEGMENT - 1) + F.col("n")).cast("int")))


def best_cosines(files: DataFrame, wordings: DataFrame, least: float) -> DataFrame:
    """``path``, ``license`` and highest ``cosine`` wherever it reaches ``least``; ``files`` has ``path`` and ``content``."""
    known = known_wordings(wordings)
    longest = known.agg(F.max("n")).first()[0] or 1
    # All later steps go by path, so that only the texts are shuffled, and only once.
    files = files.repartition("path")
    likely = files.join(likely_wordings(cut(files, longest), known, longest, least), "path")
    lengths = known.select("license", "id", "n", F.col("length2").alias("wording2")).distinct()
    spellings = wordings.select(wording_id(), spelled(words(F.col("wording"))).alias("wording")).distinct()
    pairs = cut(likely, longest).withColumn("text", spelled(F.col("words"))).withColumn("id", F.explode(F.col("likely")[F.col("segment")])).drop("likely")
    pairs = pairs.join(F.broadcast(lengths.join(spellings, "id")), "id")
    # What is left at the end of a long file is no stretch.
    pairs = pairs.where((F.col("segment") == 0) | (F.size("words") >= F.col("n"))).withColumn("pair", F.monotonically_increasing_id())
    last = F.greatest(F.least(F.size("words") - F.col("n"), F.lit(SEGMENT - 1)), F.lit(0)).alias("last")
    # A pair without words to search gives one row without a word.
    placed = pairs.select("pair", "path", "id", "n", "wording2", last, F.posexplode_outer(to_search()).alias("at", "word"))
    placed = placed.join(F.broadcast(known.select("id", "word", "times")), ["id", "word"], "left")

    # Each word enters with the stretch that it ends and, if another stretch follows, leaves n words later; a running sum counts its copies in between.
    enters, leaves = (F.struct((F.col("at") + after).alias("moment"), F.lit(step).alias("step")) for after, step in ((F.lit(0), 1), (F.col("n").cast("int"), -1)))
    changes = placed.select("*", F.inline(F.when(F.col("at") < F.col("last"), F.array(enters, leaves)).otherwise(F.array(enters))))
    # The number of the pair comes first, as it tells most rows apart when they are sorted.
    copies = F.sum("step").over(Window.partitionBy("pair", "word", "path").orderBy("moment", "step").rowsBetween(Window.unboundedPreceding, 0))
    changes = changes.select(
        "pair", "path", "id", "wording2", F.col("word").isNull().alias("verbatim"), F.greatest(F.col("moment") - F.col("n") + 1, F.lit(0)).cast("int").alias("start"),
        (F.col("step") * F.coalesce("times", F.lit(0))).alias("product"), (2 * F.col("step") * copies - 1).alias("length2"),
    )
    # All changes of one start count together.
    so_far = Window.partitionBy("pair", "path").orderBy("start").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    cosine = F.when(F.col("verbatim"), 1.0).otherwise(F.sum("product").over(so_far) / F.sqrt(F.col("wording2") * F.sum("length2").over(so_far)))
    found = changes.select("path", "id", cosine.alias("cosine")).where(F.col("cosine") >= least).join(F.broadcast(lengths.select("id", "license")), "id")
    return found.groupBy("path", "license").agg(F.max("cosine").alias("cosine"))


def tagged_licenses(files: DataFrame, wordings: DataFrame) -> DataFrame:
    """The known licences that a file's SPDX tags name, with cosine 1."""
    names = F.flatten(F.transform(F.regexp_extract_all("content", F.lit(TAG), 1), lambda line: F.split(line, TAG_BOUNDS)))
    tags = files.where(F.col("content").rlike(TAG)).select("path", F.explode(names).alias("name"))
    licenses = wordings.select("license").distinct().withColumn("name", F.lower("license"))
    return tags.withColumn("name", F.lower("name")).join(licenses, "name").select("path", "license", F.lit(1.0).alias("cosine"))


def folder(path: Column) -> Column:
    """The path up to its last slash, without it; empty at the top."""
    return F.regexp_extract(path, r"(?s)^(.*)/[^/]*$", 1)


def inherited(without: DataFrame, own: DataFrame) -> DataFrame:
    """The licences of the nearest folder above each path of ``without`` whose licence files have any."""
    first = F.min(F.struct("path", "cosine")).alias("first")
    licensed = saved(own.where(F.col("path").rlike(LICENSE_FILE)).groupBy(folder(F.col("path")).alias("above"), "license").agg(first), "licensed-folders")
    # Folders are resolved once each, however many files they hold.
    folders = without.select(folder(F.col("path")).alias("folder")).distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    upward = folders.select("folder", F.posexplode(above).alias("depth", "above")).join(licensed.select("above").distinct(), "above")
    nearest = upward.groupBy("folder").agg(F.max_by("above", "depth").alias("above")).join(licensed, "above")
    salted = nearest.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    rows = without.select("path", folder(F.col("path")).alias("folder"), F.pmod(F.xxhash64("path"), F.lit(SALTS)).cast("int").alias("salt"))
    return rows.join(salted, ["folder", "salt"]).select("path", "license", "first.cosine", F.col("first.path").alias("inherited_from"))


def scan_licenses(files: DataFrame, wordings: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """One row for each ``path`` of ``files`` (``path``, ``content``) and ``license`` of ``wordings`` (``license``, ``wording``).

    ``cosine`` is that of the closest wording, or 1 for a tag. A file without licences of
    its own takes those of the nearest folder whose licence files have some, named in
    ``inherited_from`` (the first by path for each licence), and has nulls if there is none. Null and empty texts have no licence of
    their own. Rows with equal paths are one file with the licences of all; rows without a
    path are left out, as are further columns.
    """
    files = files.where("path IS NOT NULL").select("path", "content")
    found = best_cosines(files.where("content IS NOT NULL"), wordings, least).unionByName(tagged_licenses(files, wordings))
    own = saved(found.groupBy("path", "license").agg(F.max("cosine").alias("cosine")), "own-licenses")
    without = files.select("path").distinct().join(own, "path", "left_anti")
    taken = saved(inherited(without, own), "inherited-licenses")
    left = without.join(taken, "path", "left_anti")
    return own.unionByName(taken, allowMissingColumns=True).unionByName(left, allowMissingColumns=True)


def source_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licences of all source files."""
    return scan_licenses(table(spark, root, "source_files"), table(spark, root, "license_texts"))
