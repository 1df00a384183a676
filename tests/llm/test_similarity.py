"""Near-duplicate lines and documents, components and nearest neighbours."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from batchlens.llm import candidates, multi_index, near_duplicates


def words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefgh", k=6)) for _ in range(n)]


def test_darts_agree_as_often_as_the_weighted_sets():
    pick = np.random.default_rng(1)
    elements = pick.integers(0, 2**62, 60).astype(np.uint64)
    a, b = pick.uniform(0.5, 3, 60), pick.uniform(0.5, 3, 60)
    agree = [np.mean(near_duplicates.dart_minhash(elements ^ np.uint64(s), a, 100) == near_duplicates.dart_minhash(elements ^ np.uint64(s), b, 100)) for s in range(60)]
    assert abs(np.mean(agree) - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


def test_document_groups_with_missing_and_repeated_rows(spark):
    text = words(1, 100)
    near = [*text[:50], "new", *text[51:]]
    rows = [(5, " ".join(text)), (3, " ".join(near)), (8, " ".join(text)), (9, " ".join(words(2, 100))), (10, None), (11, None), (12, ""), (13, "!!"), (14, "!!"), (None, " ".join(text))]
    df = spark.createDataFrame([*rows, rows[3]], "doc_id long, text string").withColumn("group", F.lit("x")).withColumn("keep", F.lit(0))
    found = {r["key"]: (r["group"], r["keep"]) for r in near_duplicates.near_duplicate_groups(df).collect()}
    assert found == {5: (3, False), 3: (3, True), 8: (3, False), 9: (9, True), 10: (10, True), 11: (11, True), 12: (12, True), 13: (13, True), 14: (13, False), None: (3, False)}
    kept = near_duplicates.drop_near_duplicates(df)
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 9, 10, 11, 12, 13]
    assert kept.columns == df.columns


def test_copies_with_a_passage_repeated_many_times_are_found(spark):
    texts = [words(2000 + i, 100) for i in range(10)]
    rows = [(2 * i + j, " ".join(t + t[-10:] * 30 * j)) for i, t in enumerate(texts) for j in (0, 1)]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["key"]: r["group"] for r in found} == {k: k - k % 2 for k, _ in rows}


def test_near_copies_among_many_texts_with_shared_passages_are_found(spark):
    shared, own = words(6, 80), [words(1000 + i, 15) for i in range(600)]
    rows = [(2 * i + j, " ".join([*shared, *own[i], *["more"][:j]])) for i in range(600) for j in (0, 1)]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), threshold=0.9).collect()
    assert {r["key"]: r["group"] for r in found} == {k: k - k % 2 for k, _ in rows}


def links_of_one_band(spark, sets: list, threshold: float) -> set:
    df = spark.createDataFrame(sets, "node long, component long, elements array<long>")
    bands = df.select("node", "component", F.lit(1).alias("band"), F.lit(len(sets)).alias("size"))
    found = candidates.links_in_large_bands(bands, df.select("node", "elements", F.size("elements").alias("n")), threshold)
    return {tuple(r) for r in found.collect()}


def test_similar_sets_of_frequent_elements_only_are_linked(spark, monkeypatch):
    monkeypatch.setattr(candidates, "BLOCK", 30)
    pick = random.Random(7)
    sets = [(i, i, sorted(pick.sample(range(100), 60))) for i in range(100)]
    sets += [(i, i, [*range(100), *range(1000 * i, 1000 * i + 5)]) for i in (100, 101)]
    assert links_of_one_band(spark, sets, 0.8) == {(100, 101)}


def test_pairs_of_a_large_group_grow_with_its_size(spark):
    # All sets share 80 elements and have 20 of their own, but for pairs that also share 10 of these.
    sets = [(i, i, [*range(80), *range(1000 * (i // 2) + 1000, 1000 * (i // 2) + 1010), *range(10**7 + 10 * i, 10**7 + 10 * i + 10)]) for i in range(400)]
    pairs = links_of_one_band(spark, sets, 0.8)
    assert pairs >= {(i, i + 1) for i in range(0, 400, 2)}
    assert len(pairs) <= 2 * len(sets)


def test_few_vectors_have_all_neighbours(spark):
    vectors = [(i, [float(i == j) + 0.01 * i for j in range(6)]) for i in range(6)]
    found = multi_index.nearest_neighbours(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"), F.lit(True)).collect()
    assert {(r["query_id"], r["vec_id"]) for r in found} == {(i, j) for i in range(6) for j in range(6) if i != j}


def test_neighbours_of_very_small_and_very_large_vectors(spark):
    vectors = [(0, [1e-200, 0.0]), (1, [1e200, 1e200]), (2, [0.0, 5e-324]), (3, [-1.7e308, 0.0])]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = [(r["vec_id"], round(r["score"], 9)) for r in multi_index.nearest_neighbours(df, F.col("vec_id") == 0).orderBy("rank").collect()]
    assert found == [(1, 0.707106781), (2, 0.0), (3, -1.0)]


def test_neighbours_of_odd_vectors(spark):
    pick = np.random.default_rng(2)
    centres = pick.normal(size=(10, 8))
    vectors = {i: (centres[i % 10] + 0.1 * pick.normal(size=8)).tolist() for i in range(400)}
    vectors |= {i: vectors[0] for i in range(400, 420)}
    odd = {500: None, 501: [0.0] * 8, 502: [float("nan")] * 8, 503: [None] * 8, 504: [1.0], 505: []}
    df = spark.createDataFrame([*vectors.items(), *odd.items()], "vec_id long, embedding array<double>")
    found = multi_index.nearest_neighbours(df, F.col("vec_id") % 50 == 0).collect()
    keys, unit = list(vectors), np.array(list(vectors.values()))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 420, 50):
        scores = (unit @ unit[q]).round(12)
        best = sorted((i for i in range(420) if i != q), key=lambda i: (-scores[i], i))[:5]
        hits += len({keys[i] for i in best} & {r["vec_id"] for r in found if r["query_id"] == q})
    assert len(found) == 45 and hits >= 0.9 * 45
    assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == 0] == [400, 401, 402, 403, 404]
    assert multi_index.nearest_neighbours(df.limit(0), F.lit(True)).count() == 0
