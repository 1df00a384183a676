"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.session import checkpoint_root


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every linked node; a component is named by its smallest node.

    A distributed union-find: every node points to a smaller one, and each round
    hangs the neighbours of a node onto the smallest of them, which at least
    halves the longest path. Rounds use grouped minima and joins only, so a node
    with very many links is summed up before the shuffle. The links are saved to
    the shared checkpoint folder after each round. Self-links and nulls are
    ignored; no links give no rows.
    """
    checkpoint_root(links.sparkSession)
    high, low = F.greatest(a, b).alias("high"), F.least(a, b).alias("low")
    tree = links.where(F.col(a) != F.col(b)).select(high, low).distinct().checkpoint()
    before = None
    while True:
        state = tree.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return tree.select(F.col("high").alias("node"), F.col("low").alias("component")).union(tree.select("low", "low").distinct())
        before = state
        # Larger neighbours move to the smallest neighbour, then smaller ones do.
        both = tree.union(tree.select("low", "high")).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        moved = both.where("other > node").join(smallest, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        smallest = moved.groupBy("high").agg(F.min("low").alias("least"))
        joined = moved.join(smallest, "high")
        hung = joined.where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        tree = hung.union(smallest.select("high", F.col("least").alias("low"))).distinct().checkpoint()
