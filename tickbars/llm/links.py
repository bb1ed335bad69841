"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.session import checkpoint_root


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, root) for every node that has a link; root is the smallest node reachable.

    Alternates two steps until nothing changes: every node points its larger neighbours,
    then its smaller ones, to the smallest of its neighbourhood.  Each round is a few
    aggregates and joins over the links; the number of rounds grows with the logarithm of
    the longest chain.  Links with a NULL end and links of a node to itself are ignored.
    """
    checkpoint_root(links.sparkSession)
    pairs = links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("root")) \
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right))) \
        .distinct().checkpoint()
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs
        before = state
        pairs = _small_star(_large_star(pairs)).distinct().checkpoint()


def _large_star(pairs: DataFrame) -> DataFrame:
    both = pairs.select("node", F.col("root").alias("other")) \
        .union(pairs.select(F.col("root"), F.col("node")))
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return both.join(least, "node").where("other > node").select(F.col("other").alias("node"), F.col("least").alias("root"))


def _small_star(pairs: DataFrame) -> DataFrame:
    least = pairs.groupBy("node").agg(F.min("root").alias("least"))
    moved = pairs.join(least, "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return least.select("node", F.col("least").alias("root")).union(moved)
