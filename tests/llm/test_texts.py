"""Tokens, personal data, languages, quality and benchmark passages of single texts."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from batchlens.llm import bpe, decontaminate, languages, personal_data, quality

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [None, "", " ", "a  b   c", " a \n\n b\t c ", "don't we'll", "x<|endoftext|>y", "日本語 ½ ٣ 🙂", "\x00\x1c a", "long" * 5000, "été à Noël"]


def test_tokens_are_those_of_the_tokenizers_library_and_decode_to_the_text(spark):
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id int, text string, token_ids int")
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for row in bpe.decode_tokens(bpe.encode_texts(df, TOKENIZER), TOKENIZER).collect():
        assert row["token_ids"] == tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["decoded_text"] == (row["text"] or "")


def plain_matches(text):
    """Whole-text regular expressions, then a filter."""
    luhn = lambda d: sum(int(x) if i % 2 == 0 else sum(map(int, str(2 * int(x)))) for i, x in enumerate(reversed(d))) % 10 == 0
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if max(map(int, m.group().split("."))) <= 255]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 12 <= len(digits(m)) <= 19 and luhn(digits(m))]
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]
    return sorted(found)


def test_plainly_written_identifiers_are_those_of_the_patterns():
    pick = random.Random(3)
    for _ in range(5000):
        text = "".join(pick.choice("ab12345678900.@+- %()") for _ in range(pick.randint(0, 60)))
        assert [s[:3] for s in personal_data.find_spans(text) if s[3]] == plain_matches(text)


# Made-up identifiers, disguised for the test.
@pytest.mark.parametrize(
    "text, kind, hidden",
    [
        ("mail jo (dot) doe [at] mail dot example dot com now", "email", "jo (dot) doe [at] mail dot example dot com"),
        ("write jо@exаmple.com today", "email", "jо@exаmple.com"),
        ("call plus four nine one five one two three four five six", "phone", "plus four nine one five one two three four five six"),
        ("pay ４１１１ １１１１ １１１１ １１１１ now", "card", "４１１１ １１１１ １１１１ １１１１"),
        ("host 10[.]0[.]0[.]1 up", "ip", "10[.]0[.]0[.]1"),
        ("call +1 four 1 five 555 2671 now", "phone", "+1 four 1 five 555 2671"),
        ("host 10.zero.zero.1 up", "ip", "10.zero.zero.1"),
        ("write 𝐣𝐨𝐞@example.com today", "email", "𝐣𝐨𝐞@example.com"),
    ],
)
def test_disguised_identifiers_map_back_to_the_source(text, kind, hidden):
    assert [(personal_data.KINDS[k], text[a:b], p) for a, k, b, p in personal_data.find_spans(text)] == [(kind, hidden, False)]


def test_a_disguised_address_is_found_whole_beside_its_plain_part():
    # A made-up address.
    text = "mail jane (dot) doe@example.com or call +1 415 555 2671 five times"
    found = [(text[a:b], plain) for a, _, b, plain in personal_data.find_spans(text)]
    assert found == [("jane (dot) doe@example.com", False), ("doe@example.com", True), ("+1 415 555 2671", True)]


def test_the_quick_check_passes_every_text_with_a_disguised_identifier(monkeypatch):
    # Made-up identifiers from random pieces.
    pick = random.Random(4)
    pieces = ["one", "Two", "zéro", "fünf", "neuf", "1", "10", "555", "4111", ".", ".", " ", " ", "-", "(", ") ", "+", "@", "a", "plus ", " dot ", ","]
    texts = ["".join(pick.choices(pieces, k=pick.randint(3, 30))) for _ in range(60_000)]
    quick = [personal_data.find_spans(t) for t in texts]
    monkeypatch.setattr(personal_data, "may_hide_something", lambda text: True)
    assert [t for t, spans in zip(texts, quick) if personal_data.find_spans(t) != spans] == []


def test_ordinary_words_are_no_disguise():
    assert personal_data.find_spans("meet at the dot, one at a time; two or three dots at most") == []


def test_spans_of_missing_texts_are_empty(spark):
    df = spark.createDataFrame([(1, None), (2, "")], "doc_id int, text string")
    assert [r["spans"] for r in personal_data.personal_data_spans(df).collect()] == [[], []]


def test_languages_of_held_out_texts(spark, data_root):
    found = languages.document_languages(spark, f"{data_root}/sf0.01")
    truth = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    rows = found.join(truth, "doc_id").where("held_out and lang is not null and lang_pred != 'und'").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_languages_without_labels_or_letters(spark):
    df = spark.createDataFrame([(1, "some words", None), (2, None, "en"), (3, "12 !?", "en")], "doc_id int, text string, lang string")
    model = languages.fit_languages(df)
    assert {r["lang_pred"] for r in languages.predict_languages(df, model).collect()} == {"und"}


def test_grades_rise_with_the_text_and_thresholds_stay_in_order():
    pick = random.Random(5)
    texts = [(g, " ".join(["good"] * (5 * g) + ["bad"] * (10 - 5 * g) + pick.choices("abcdef", k=5))) for g in (0, 1, 2) for _ in range(40)]
    model = quality.fit_ordinal([quality.text_features(t) for _, t in texts], np.array([g for g, _ in texts]))
    assert (np.diff(model.thresholds) > 0).all()
    means = [np.mean([model.grade(t)[0] for g, t in texts if g == grade]) for grade in (0, 1, 2)]
    assert means[0] < 0.5 < means[1] < 1.5 < means[2]


def test_a_seed_fits_every_overlap():
    # An overlap with twice the words needed has a half that is one too, so this covers longer ones.
    shortest, least = decontaminate.SHORTEST_OVERLAP, decontaminate.LEAST_AGREEMENT
    seeds, recent = [int(s, 2) for s in decontaminate.SEEDS], (1 << max(map(len, decontaminate.SEEDS))) - 1
    most = {0: 0}  # agreeing words among those read, by the last ones, as long as no seed fits
    for n in range(1, int(2 * shortest / least) + 1):
        longer: dict[int, int] = {}
        for last, agreeing in most.items():
            for equal in (0, 1):
                now = (last << 1 | equal) & recent
                if not any(now & s == s for s in seeds):
                    longer[now] = max(longer.get(now, 0), agreeing + equal)
        most = longer
        assert max(most.values()) < max(shortest, least * n)


@pytest.mark.parametrize("equal", ["1" * 10 + "0" + "1" + "0" + "1" * 10, "1" * 12 + "0001", "1" * 13, "1110" * 3 + "1111"])
def test_overlaps_with_any_replaced_words_are_found(equal):
    item = [f"w{i}" for i in range(len(equal))]
    index = decontaminate.BenchmarkIndex([(1, " ".join(item))])
    found = index.overlaps(decontaminate.word_hashes(" ".join(w if e == "1" else "other" for w, e in zip(item, equal))))
    assert [(o["matched"], o["words"]) for o in found] == [(equal.count("1"), len(equal))]


def test_passages_with_replaced_words_are_found(spark):
    words = [f"w{i}" for i in range(40)]
    replaced = [w if i % 9 else "other" for i, w in enumerate(words)]
    docs = [(1, "before " + " ".join(replaced) + " after"), (2, " ".join(reversed(words))), (3, None), (4, ""), (5, " ".join(words[:12])), (6, " ".join(words[:13]))]
    items = spark.createDataFrame([(7, " ".join(words)), (8, None), (9, "short item")], "item_id long, text string")
    df = spark.createDataFrame(docs, "doc_id int, text string")
    found = {r["doc_id"]: [o["item_id"] for o in r["overlaps"]] for r in decontaminate.find_overlaps(df, items).collect()}
    assert found == {1: [7], 2: [], 3: [], 4: [], 5: [], 6: [7]}
    assert all(r["overlaps"] == [] for r in decontaminate.find_overlaps(df, items.limit(0)).collect())
