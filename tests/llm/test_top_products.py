"""Top-k search by inner product against sorting all scores."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from batchlens.llm import top_products


def best_by_sorting(vectors: dict, k: int, is_query) -> set:
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items()}
    rows = set()
    for q in filter(is_query, whole):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        rows |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return rows


@pytest.mark.parametrize("values_per_block", [top_products.QUERY_VALUES, 40])
def test_equals_sorting_all_scores(spark, monkeypatch, values_per_block):
    monkeypatch.setattr(top_products, "QUERY_VALUES", values_per_block)
    pick = np.random.default_rng(3)
    vectors = {int(i): pick.normal(size=6).tolist() for i in range(300)}
    vectors |= {i: vectors[7] for i in range(300, 340)}  # ties for a place among the best
    vectors |= {400: [0.0] * 6, 401: [1e4] * 6, 402: [1.0], 403: []}
    odd = {500: None, 501: [float("nan")] * 6, 502: [1.0, None], 503: [float("inf")] * 6}
    df = spark.createDataFrame([*vectors.items(), *odd.items(), (None, [1.0] * 6)], "vec_id long, embedding array<double>").withColumn("score", F.lit("x"))
    found = top_products.highest_products(df, F.col("vec_id") % 20 == 0)
    assert {tuple(r) for r in found.collect()} == best_by_sorting(vectors, 5, lambda i: i % 20 == 0)


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [0.5, -1.0]), (2, [0.5, -1.0])], "vec_id long, embedding array<float>")
    found = top_products.highest_products(df, F.lit(True)).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 2, -98304), (1, 2, 2, -98304), (2, 1, 1, -98304)]
    assert top_products.highest_products(df.limit(0), F.lit(True)).count() == 0


def test_scores_beyond_the_exact_range_of_doubles():
    a, b = np.array([[2**40 + 1, 3]]), np.array([[2**20 + 1, 1], [2**50, 0]])
    assert top_products.inner_products(a, b).tolist() == [[(2**40 + 1) * (2**20 + 1) + 3, top_products.HIGHEST]]
