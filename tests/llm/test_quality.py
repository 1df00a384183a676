"""Quality grades learned from made-up ratings."""

from __future__ import annotations

import random

from batchlens.llm import quality


def rated_rows(n: int) -> list[tuple]:
    """Texts of three grades: the higher, the fewer words from the bad half of a small vocabulary."""
    pick, rows = random.Random(6), []
    for i in range(n):
        bad = [0.8, 0.5, 0.2][i % 3]
        rows.append((i, " ".join(pick.choice("abcde" if pick.random() < bad else "vwxyz") * 3 for _ in range(60)), i % 3))
    return rows


def test_held_out_texts_get_their_grade(spark):
    rows = rated_rows(900)
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, "")], "doc_id long, text string")
    ratings = spark.createDataFrame([(i, g if i % 9 else None) for i, _, g in rows if i < 600] + [(900, 1), (5000, 2)], "doc_id long, grade int")
    model = quality.fit_grades(quality.rated_sample(docs, ratings))
    assert model.grades.tolist() == [0, 1, 2] and (model.thresholds[1:] > model.thresholds[:-1]).all()
    found = {r["doc_id"]: r for r in quality.grade_texts(docs, model).collect()}
    held_out = [(found[i], g) for i, _, g in rows if i >= 600]
    assert sum(round(r["expected_grade"]) == g for r, g in held_out) >= 0.85 * len(held_out)
    assert sum(r["selected"] == (g == 2) for r, g in held_out) >= 0.85 * len(held_out)
    assert all((found[i]["expected_grade"], found[i]["selected"]) == (None, False) for i in (900, 901))


def test_without_ratings_nothing_is_selected(spark):
    docs = spark.createDataFrame([(1, "a text", "x")], "doc_id long, text string, selected string")
    none = spark.createDataFrame([(1, None)], "doc_id long, grade int")
    for ratings in (none, none.limit(0)):
        model = quality.fit_grades(quality.rated_sample(docs, ratings))
        assert model is None
        assert [tuple(r) for r in quality.grade_texts(docs, model).collect()] == [(1, "a text", None, None, False)]
    one = quality.fit_grades(quality.rated_sample(docs, spark.createDataFrame([(1, 2)], "doc_id long, grade int")))
    assert quality.grade_texts(docs, one).first()["expected_grade"] == 2.0
    assert quality.grade_texts(docs.limit(0), one).count() == 0
