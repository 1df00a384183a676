"""Exact top-k search by inner product, with distributed histogram selection.

Every query is scored against every vector, but scores never leave their task.
Each pass counts them in a histogram of the range that still holds a query's
k-th best score, and sums up the histograms of all tasks; the range shrinks to
one bin, until that is a single score. A last pass keeps what scores above it,
and the smallest keys of those that tie with it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchlens.llm.batches import quoted
from batchlens.operators.ordering import top_k_per_group
from batchlens.session import fresh_dir, stored

NEAREST = 5
SCALE = 256
BINS = 1024
QUERY_VALUES = 1 << 18  # components in a block of queries, which every task gets whole
SCORES_AT_ONCE = 1 << 21
HIGHEST = (1 << 62) - 1  # of a score, so that the width of its range is a 64-bit integer too


def whole_vectors(df: DataFrame, key: str, vector: str, is_query: Column, scale: int = SCALE) -> DataFrame:
    """``key, vector, is_query`` with components rounded down after scaling, as 64-bit integers.

    Rows with a null key or vector or with a null or non-finite component are left out.
    """
    doubles = F.transform(F.col(quoted(vector)), lambda x: x.cast("double"))
    rows = df.select(F.col(quoted(key)).alias("key"), doubles.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return rows.where(finite & F.col("key").isNotNull()).withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale)))


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """The first ``width`` components of each vector, filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(vectors), width), dtype=np.int64)
    column = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    kept = column < width
    out[np.repeat(np.arange(len(vectors)), lengths)[kept], column[kept]] = values[kept]
    return out


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows; those beyond ``HIGHEST`` in size are cut to it.

    Floating-point products are exact, and fast, as long as no sum can reach 2**53.
    """
    largest = [float(np.abs(m.astype(np.float64)).max(initial=0)) for m in (queries, vectors)]
    if largest[0] * largest[1] * queries.shape[1] < 2.0**53:
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(np.int64)
    products = queries.astype(object) @ vectors.astype(object).T
    return np.clip(products, -HIGHEST, HIGHEST).astype(np.int64)


def scores_of(batch: pa.RecordBatch, keys: np.ndarray, queries: np.ndarray):
    """Parts of a batch of ``key, vector``: its keys, the scores of all queries, and which of them count.

    A query is not compared with rows that have its own key.
    """
    rows = max(1, SCORES_AT_ONCE // max(len(keys), 1))
    for start in range(0, batch.num_rows, rows):
        part = batch.slice(start, rows)
        found = part.column(0).to_numpy()
        yield found, inner_products(queries, matrix(part.column(1), queries.shape[1])), keys[:, None] != found


def histogram(vectors: DataFrame, keys: np.ndarray, queries: np.ndarray, low: np.ndarray, width: np.ndarray, needed: np.ndarray) -> DataFrame:
    """``query, needed, bin, n``: how many of a query's scores lie in each part of its range, which is cut in ``BINS`` at most.

    A range begins at ``low`` and is ``width`` long. A task leaves out the bins
    below that of its own ``needed``-th best score, as the best ones of all
    tasks can't lie there.
    """
    step = -(-width // BINS)

    def count(batches):
        counts = np.zeros((len(keys), BINS), dtype=np.int64)
        for batch in batches:
            for _, scores, counted in scores_of(batch, keys, queries):
                scores -= low[:, None]
                query, row = np.nonzero(counted & (scores >= 0) & (scores < width[:, None]))
                bins = query * BINS + scores[query, row] // step[query]
                counts += np.bincount(bins, minlength=counts.size).reshape(counts.shape)
        above = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
        query, bins = np.nonzero((counts > 0) & (above < needed[:, None]))
        columns = [query, needed[query], bins, counts[query, bins]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query", "needed", "bin", "n"])

    found = vectors.mapInArrow(count, "query long, needed long, bin long, n long")
    return found.groupBy("query", "needed", "bin").agg(F.sum("n").alias("n"))


def kth_scores(vectors: DataFrame, keys: np.ndarray, queries: np.ndarray, k: int, reach: np.ndarray) -> np.ndarray:
    """The k-th best score of each query, or the lowest possible one if it has fewer candidates.

    No score of a query exceeds its ``reach`` in size. A pass returns one row
    for each query of the block: the bin that holds the k-th best score.
    """
    low, width, needed = -reach, 2 * reach + 1, np.full(len(keys), k)
    downwards = Window.partitionBy("query").orderBy(F.desc("bin"))
    while (width > 1).any():
        bins = histogram(vectors, keys, queries, low, width, needed).withColumn("reached", F.sum("n").over(downwards))
        above = F.col("reached") - F.col("n")
        places = bins.where((F.col("reached") >= F.col("needed")) & (above < F.col("needed"))).select("query", "bin", above.alias("above")).toArrow()
        query, chosen, above = (places[c].to_numpy() for c in places.column_names)
        step = -(-width // BINS)
        low[query] += chosen * step[query]
        needed[query] -= above
        width = np.ones_like(width)
        width[query] = step[query]
    return low


def best_of_block(vectors: DataFrame, keys: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> DataFrame:
    """``query_id, vec_id, score``: all scores above a query's ``least``, and from each task its ``k`` smallest keys that tie with it."""

    def keep(batches):
        ties: list[np.ndarray] = [np.empty(0, dtype=np.int64)] * len(keys)
        for batch in batches:
            for found, scores, counted in scores_of(batch, keys, queries):
                query, row = np.nonzero(counted & (scores > least[:, None]))
                yield pa.RecordBatch.from_arrays([pa.array(keys[query]), pa.array(found[row]), pa.array(scores[query, row])], names=names)
                tied = counted & (scores == least[:, None])
                for i in np.flatnonzero(tied.any(axis=1)):
                    ties[i] = np.sort(np.concatenate([ties[i], found[tied[i]]]))[:k]
        size = [len(t) for t in ties]
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(keys, size)), pa.array(np.concatenate(ties)), pa.array(np.repeat(least, size))], names=names)

    names = ["query_id", "vec_id", "score"]
    return vectors.mapInArrow(keep, "query_id long, vec_id long, score long")


def highest_products(
    df: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", k: int = NEAREST, scale: int = SCALE
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows with the highest inner product for each query row.

    ``is_query`` is a column that marks the queries among the rows of ``df``;
    every row with another key is a candidate. Components are multiplied by
    ``scale`` and rounded down; scores are exact, and ties go to the smaller
    key. Rows whose vector is null or has a null or non-finite component take
    no part. A shorter vector counts as filled up with zeros. Each copy of a
    repeated row is a candidate, but a repeated query is asked once (with its
    smallest vector if they differ).

    Queries are taken in blocks of bounded size. Each block passes over all
    vectors, where they lie, and its answers are added to a table.
    """
    spark = df.sparkSession
    rows = stored(whole_vectors(df, key, vector, is_query, scale).repartition("key"), "whole-vectors")
    queries = rows.where("is_query").groupBy("key").agg(F.min("vector").alias("vector"))
    size = rows.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + F.abs(x.cast("double")))).alias("sum"), F.max(F.size("vector")).alias("width")).first()
    per_block = max(1, QUERY_VALUES // max(size["width"] or 1, 1))
    blocks = max(1, -(-queries.count() // per_block))
    queries = stored(queries.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(blocks))), "product-queries")
    folder, answers = fresh_dir(spark, "top-products"), "query_id long, vec_id long, score long"
    spark.createDataFrame([], answers).write.parquet(folder)
    for block in range(blocks):
        asked = queries.where(F.col("block") == block).select("key", "vector").toArrow().combine_chunks()
        if asked.num_rows:
            keys = asked["key"].to_numpy()
            vectors = asked["vector"].combine_chunks()
            values = matrix(vectors, int(np.diff(vectors.offsets.to_numpy()).max()))
            reach = np.abs(values.astype(np.float64)).max(axis=1, initial=0) * size["sum"]
            reach = np.minimum(np.minimum(reach, HIGHEST).astype(np.int64), HIGHEST)
            candidates = rows.select("key", "vector")
            least = kth_scores(candidates, keys, values, k, reach)
            best_of_block(candidates, keys, values, least, k).write.mode("append").parquet(folder)
    best = top_k_per_group(spark.read.schema(answers).parquet(folder), ["query_id"], [F.desc("score"), "vec_id"], k)
    return best.select("query_id", "rank", "vec_id", "score")


def embedding_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest integer inner products of every fiftieth embedding."""
    return highest_products(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
