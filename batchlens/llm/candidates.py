"""Comparing the nodes of a similarity graph that share a band but no component yet."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.session import stored

PAIRED_SETS = 32  # nodes of a band; in larger ones, blocks of nodes are compared instead of pairs
BLOCK = 512  # nodes
ELEMENTS_AT_ONCE = 1 << 12


def open_bands(members: DataFrame, components: DataFrame) -> DataFrame:
    """``node, component, band, size`` of the ``members`` (``node, band``) of bands that still hold several components.

    Two nodes alone in a band have been compared by any pivot.
    """
    labels = members.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    bands = labels.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size"))
    found = labels.join(bands.where("low < high and size > 2").select("band", "size"), "band")
    return stored(found.select("node", "component", "band", "size"), "open-bands")


def pairs_in_small_bands(bands: DataFrame) -> DataFrame:
    """``a, b`` (a < b): all nodes of different components that are together in a band of at most ``PAIRED_SETS``."""
    small = bands.where(F.col("size") <= PAIRED_SETS)
    a, b = (small.select("band", F.col("node").alias(side), F.col("component").alias(f"group_{side}")) for side in "ab")
    return a.join(b, "band").where("a < b and group_a != group_b").select("a", "b").distinct()


def nodes_of_large_bands(bands: DataFrame) -> DataFrame:
    """``node, component`` of the nodes in larger bands."""
    return bands.where(F.col("size") > PAIRED_SETS).select("node", "component").distinct()


def links_in_large_bands(bands: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """``a, b`` (a < b): nodes that join the components of each band of more than ``PAIRED_SETS`` nodes.

    ``sets`` has ``node, elements, n``: hashes, of which the first ``n`` are the
    distinct elements and the others their further occurrences. Two nodes are
    linked if the Jaccard similarity with or without these is at least
    ``threshold``.

    All nodes are compared with all that are outside of the band's largest
    component, so no link between components is missed. Both sides are cut into
    blocks, and a task compares two blocks at a time; of the links that it finds
    between the same two components it returns one.
    """
    large = bands.where(F.col("size") > PAIRED_SETS)
    sizes = large.groupBy("band", "component").agg(F.count("*").alias("n"))
    main = sizes.groupBy("band").agg(F.max(F.struct("n", "component"))["component"].alias("main"), F.sum("n").alias("all"), F.max("n").alias("most"))
    rows, columns = (F.ceil(n / BLOCK).cast("int").alias(name) for n, name in ((F.col("all"), "rows"), (F.col("all") - F.col("most"), "columns")))
    placed = large.join(main, "band").select("band", "node", "component", (F.col("component") != F.col("main")).alias("outside"), rows, columns)
    own = [F.pmod(F.xxhash64("node"), F.col(c)).cast("int") for c in ("rows", "columns")]
    every = [F.sequence(F.lit(0), F.col(c) - 1) for c in ("rows", "columns")]
    left = placed.select("band", "node", "component", F.lit(False).alias("outside"), own[0].alias("row"), F.explode(every[1]).alias("column"))
    right = placed.where("outside").select("band", "node", "component", "outside", F.explode(every[0]).alias("row"), own[1].alias("column"))
    pairs = left.union(right).join(sets, "node").groupBy("band", "row", "column")
    return pairs.applyInPandas(lambda block: joining_links(block, threshold), "a long, b long").distinct()


def joining_links(block: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """One link ``a, b`` for each two components with similar nodes, one of them ``outside`` and the other not."""
    sides = [block[~block["outside"]], block[block["outside"]]]
    shared = common_elements(*[[x[:n] for x, n in zip(side["elements"], side["n"])] for side in sides])
    repeated = common_elements(*[[x[n:] for x, n in zip(side["elements"], side["n"])] for side in sides])
    distinct = np.add.outer(*[side["n"].to_numpy() for side in sides])
    whole = np.add.outer(*[side["elements"].map(len).to_numpy() for side in sides])
    similar = np.maximum(shared / (distinct - shared), (shared + repeated) / (whole - shared - repeated)) >= threshold
    groups = [side["component"].to_numpy() for side in sides]
    i, j = np.nonzero(similar & (groups[0][:, None] != groups[1]))
    found = pd.DataFrame({"low": np.minimum(groups[0][i], groups[1][j]), "high": np.maximum(groups[0][i], groups[1][j])})
    x, y = sides[0]["node"].to_numpy()[i], sides[1]["node"].to_numpy()[j]
    found = found.assign(a=np.minimum(x, y), b=np.maximum(x, y))
    return found.sort_values(["a", "b"]).drop_duplicates(["low", "high"])[["a", "b"]]


def common_elements(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many elements each set on the left has in common with each on the right."""
    common = np.zeros((len(left), len(right)))
    if not left or not right:
        return common
    flat = [np.concatenate(side) for side in (left, right)]
    owner = [np.repeat(np.arange(len(side)), [len(x) for x in side]) for side in (left, right)]
    both = np.intersect1d(*flat)
    for start in range(0, len(both), ELEMENTS_AT_ONCE):
        some = both[start : start + ELEMENTS_AT_ONCE]
        holds = []
        for elements, row, side in zip(flat, owner, (left, right)):
            place = np.minimum(np.searchsorted(some, elements), len(some) - 1)
            found = some[place] == elements
            holds.append(np.zeros((len(side), len(some)), np.float32))
            holds[-1][row[found], place[found]] = 1
        common += holds[0] @ holds[1].T
    return common
