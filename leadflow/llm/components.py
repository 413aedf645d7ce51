"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.common import saved


def smallest_reachable(edges: DataFrame, rounds: int = 100) -> DataFrame:
    """For each ``node`` of the undirected edges ``a``, ``b`` the smallest node that can be reached: ``root``.

    Each round first hangs every node's larger neighbours on its smallest one, then
    does so with the smaller neighbours, until all nodes hang on their root directly.
    The number of rounds grows with the logarithm of the longest chain of links.
    """
    trees = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "components")
    state = None
    for _ in range(rounds):
        both = trees.unionByName(trees.select(F.col("root").alias("node"), F.col("node").alias("root")))
        smallest = both.groupBy("node").agg(F.min("root").alias("least"))
        smallest = smallest.withColumn("least", F.least("least", "node"))
        larger = both.join(smallest, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        smallest = larger.groupBy("node").agg(F.min("root").alias("least"))
        onward = larger.join(smallest, "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        trees = saved(smallest.withColumnRenamed("least", "root").unionByName(onward).distinct(), "components")
        now = trees.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state:
            return trees
        state = now
    raise RuntimeError(f"components were not complete after {rounds} rounds")
