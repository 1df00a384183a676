"""Nearest neighbours by cosine with an inverted multi-index.

Every vector is cut in two halves and each half is quantised by its own
codebook, so k centroids a half give k x k cells. A query ranks its centroids in
both halves and visits the cells in order of summed distance, taken from a heap,
until they hold enough entries. All entries of the visited cells are compared
exactly.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchlens.llm.batches import add_columns
from batchlens.session import stored

NEAREST = 5
CENTROIDS = 32  # of each half
SAMPLE_ROWS = 10_000  # at most about so many vectors fit the codebooks
VISITED_SHARE = 0.65  # of all entries; vectors without clusters need as much for a recall above 0.9
BLOCK_ROWS = 8_192  # about so many entries, and so many queries, meet in one task


def usable_vectors(df: DataFrame, key: str, vector: str, is_query: Column) -> DataFrame:
    """``key, vector, is_query`` of rows whose vector is not null, empty or zero and has only finite components.

    Vectors are scaled by a power of two, which leaves every cosine as it is, so
    that squares of very small or very large components can be added up.
    """
    given = F.transform(F.col(vector), lambda x: x.cast("double"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = df.select(F.col(key).alias("key"), given.alias("vector"), is_query.alias("is_query"))
    usable = usable.where(finite & F.exists("vector", lambda x: x != 0) & F.col("key").isNotNull())
    scale = F.pow(F.lit(2.0), F.floor(F.log2(F.array_max(F.transform("vector", F.abs)))))
    return usable.withColumn("scale", scale).select("key", F.transform("vector", lambda x: x / F.col("scale")).alias("vector"), "is_query")


def fit_codebooks(vectors: DataFrame, rows: int, centroids: int, seed: int = 7) -> list[np.ndarray]:
    """Centroids of both halves of the unit vectors, fitted on a sample picked by hash."""
    share = min(1.0, SAMPLE_ROWS / max(rows, 1))
    sample = vectors.where(F.pmod(F.xxhash64("vector"), F.lit(1_000_000)) < int(1_000_000 * share))
    half = F.floor(F.size("vector") / 2).cast("int")
    halves = [F.slice("unit", 1, half), F.slice("unit", half + 1, F.size("vector") - half)]
    sample = sample.select(*[array_to_vector(h).alias(f"half_{i}") for i, h in enumerate(halves)]).persist()
    try:
        distinct = max(1, min(centroids, sample.count()))
        models = [KMeans(k=max(2, distinct), seed=seed, maxIter=10, featuresCol=f"half_{i}").fit(sample) for i in range(2)]
        return [np.array(m.clusterCenters()) for m in models]
    finally:
        sample.unpersist()


def _distances(unit: np.ndarray, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Squared distances of each half to its centroids (less a term that is equal for all)."""
    half = codebooks[0].shape[1]
    return [(c * c).sum(axis=1) - 2 * part @ c.T for part, c in zip((unit[:, :half], unit[:, half:]), codebooks)]


def visited_cells(first: np.ndarray, second: np.ndarray, population: np.ndarray, enough: float) -> list[int]:
    """Cells in order of summed centroid distance until they hold ``enough`` entries.

    ``population`` counts the entries of each pair of centroids. The heap holds
    the frontier of the sorted grid, so only cells near the query are looked at.
    """
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, seen, cells, held = [(first[a[0]] + second[b[0]], 0, 0)], {(0, 0)}, [], 0
    while heap and held < enough:
        _, i, j = heapq.heappop(heap)
        count = population[a[i], b[j]]
        if count:
            cells.append(int(a[i]) * len(second) + int(b[j]))
            held += count
        for x, y in ((i + 1, j), (i, j + 1)):
            if x < len(a) and y < len(b) and (x, y) not in seen:
                seen.add((x, y))
                heapq.heappush(heap, (first[a[x]] + second[b[y]], x, y))
    return cells


def nearest_neighbours(
    df: DataFrame,
    is_query: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    nearest: int = NEAREST,
    centroids: int = CENTROIDS,
    visited_share: float = VISITED_SHARE,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``nearest`` entries of every query row.

    ``is_query`` is a column that marks the queries among the rows of ``df``;
    every other row is a candidate, the query's own is not. The score is the
    cosine in double precision, ties go to the smaller key. Rows whose vector
    is null, zero or has a null or non-finite component take no part, nor do
    those whose length is not the most common one. Equal vectors are searched
    for once, by the smallest keys that hold them.
    """
    spark = df.sparkSession
    rows = usable_vectors(df, key, vector, is_query)
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    empty = spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    if length is None or length["n"] < 2:
        return empty
    rows = rows.where(F.size("vector") == length["n"])
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    # The few smallest keys of each distinct vector answer for all of its copies.
    order = Window.partitionBy("vector").orderBy("key")
    few = rows.select("key", "vector").distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= nearest + 1)
    entries = few.groupBy("vector").agg(F.array_sort(F.collect_list("key")).alias("keys")).withColumn("norm", norm)
    entries = stored(entries.withColumn("unit", F.transform("vector", lambda x: x / F.col("norm"))), "index-vectors")
    total = entries.count()
    codebooks = fit_codebooks(entries, total, centroids)
    shape = tuple(len(c) for c in codebooks)

    def unit_rows(column) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)

    def cell_of(units):
        a, b = (d.argmin(axis=1) for d in _distances(unit_rows(units), codebooks))
        return [pa.array((a * shape[1] + b).astype(np.int32))]

    indexed = stored(add_columns(entries, ["keys", "unit"], ["unit"], "cell int", cell_of), "multi-index")
    population = np.zeros(shape[0] * shape[1], dtype=np.int64)
    for r in indexed.groupBy("cell").count().collect():
        population[r["cell"]] = r["count"]
    # Cells lie in blocks in the order of their numbers; one larger than a block is spread over several.
    first_block = (np.cumsum(population) - population) // BLOCK_ROWS
    n_blocks = np.maximum(1, -(-population // BLOCK_ROWS))

    def cells_of(units):
        first, second = _distances(unit_rows(units), codebooks)
        grid = population.reshape(shape)
        cells = [visited_cells(a, b, grid, max(visited_share * total, nearest + 1)) for a, b in zip(first, second)]
        blocks = [sorted({int(b) for c in row for b in range(first_block[c], first_block[c] + n_blocks[c])}) for row in cells]
        return [pa.array(rows, pa.list_(pa.int32())) for rows in (cells, blocks)]

    # Queries with equal vectors share one search.
    asked = rows.where("is_query").distinct().withColumn("norm", norm).select("key", F.transform("vector", lambda x: x / F.col("norm")).alias("unit"))
    asked = stored(asked.withColumn("query", F.xxhash64("unit")), "queries")
    searches = asked.groupBy("query").agg(F.first("unit").alias("unit"))
    query_parts = max(1, -(-searches.count() // BLOCK_ROWS))
    searches = add_columns(searches, ["query", "unit"], ["unit"], "cells array<int>, blocks array<int>", cells_of)
    part = F.pmod("query", F.lit(query_parts)).cast("int").alias("part")
    searches = searches.select("query", "unit", "cells", F.explode("blocks").alias("block"), part)

    def block_of(cells, spread):
        c = cells.to_numpy()
        return [pa.array((first_block[c] + spread.to_numpy() % n_blocks[c]).astype(np.int32))]

    spread = indexed.withColumn("spread", F.pmod(F.xxhash64("unit"), F.lit(1 << 30)))
    placed = add_columns(spread, ["keys", "unit", "cell"], ["cell", "spread"], "block int", block_of)
    placed = placed.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1))))

    def compare(entries: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(entries) and len(queries):
            units, cells = np.stack(entries["unit"]), entries["cell"].to_numpy()
            asked_units = np.stack(queries["unit"])
            visits = np.zeros((len(queries), len(population)), dtype=bool)
            for i, visited in enumerate(queries["cells"]):
                visits[i, visited] = True
            for i, unit in enumerate(asked_units):
                chosen = np.flatnonzero(visits[i, cells])
                scores = units[chosen] @ unit
                if len(chosen) > nearest + 1:  # all that tie with the last one stay
                    last = np.partition(scores, -(nearest + 1))[-(nearest + 1)]
                    chosen, scores = chosen[scores >= last], scores[scores >= last]
                out += [(queries["query"].iat[i], entries["keys"].iat[c], s) for c, s in zip(chosen, scores)]
        return pd.DataFrame(out, columns=["query", "keys", "score"])

    pairs = placed.groupBy("block", "part").cogroup(searches.groupBy("block", "part"))
    best = pairs.applyInPandas(compare, "query long, keys array<long>, score double")
    best = best.select("query", "score", F.explode("keys").alias("vec_id"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    best = best.withColumn("n", F.row_number().over(order)).where(F.col("n") <= nearest + 1)
    answers = asked.select("query", F.col("key").alias("query_id")).join(best, "query").where("query_id != vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return answers.withColumn("rank", rank).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, F.col("vec_id") % 50 == 0)
