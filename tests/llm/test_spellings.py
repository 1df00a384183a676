"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

from batchlens.llm import spellings


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def variants(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: sorted((-counts[v], v) for v in counts if one_edit_apart(w, v)) for w in counts}
    form = {w: found[0][1] if found and -found[0][0] >= 2 * counts[w] else None for w, found in near.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), counts[w], len(near[w]), counts[form[w]] if form[w] else None) for w in counts}


def test_equals_a_comparison_of_all_pairs(spark):
    # Made-up words of few letters, so that double letters and several neighbours are common.
    pick = random.Random(4)
    rows = [("".join(pick.choices("abé", k=pick.choice([1, 4, 5, 6, 7]))),) for _ in range(3000)]
    rows += [("a" * n,) for n in range(5, 12) for _ in range(3 * 2 ** (12 - n))] + [("",), (None,)]
    df = spark.createDataFrame(rows, "word string")
    counts = {w: n for w, n in Counter(w for (w,) in rows if w).items() if len(w) >= 5 and n >= 3}
    found = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in spellings.spelling_variants(df).collect()}
    assert found == variants(counts)
    assert found["a" * 11][1] == "a" * 5


def test_words_of_texts(spark):
    df = spark.createDataFrame([(1, "Élan, ÉLAN don't x2"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in spellings.text_words(df).collect()] == [(1, w) for w in ["Élan", "Élan", "don", "t", "x"]]
    assert spellings.spelling_variants(spellings.text_words(df)).count() == 0
