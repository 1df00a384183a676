"""The stages from raw documents to tokens, over a few made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline
from batchlens.llm import decontaminate, languages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, overlaps string"


def prose(seed: int, n: int, letters: str = "aeiourstln") -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(letters, k=6)) for _ in range(n))


def write_corpus(spark, folder: str, lang) -> dict[int, str | None]:
    texts = {i: prose(i, 60) for i in range(1, 9)}
    texts |= {20: texts[1], 21: texts[2].replace(texts[2][:6], "nearly", 1), 22: None, 23: "12 ½ ²", 24: f"{texts[3]}\n{prose(24, 50)}"}
    texts[25] = f"{prose(25, 30)} {prose(99, 25)} {prose(26, 30)}"
    rows = [(i, t, lang(i), "web", None, "kept", "kept") for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, prose(99, 25))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return texts


def test_documents_that_stay_become_tokens(spark, scratch):
    texts = write_corpus(spark, scratch, lambda i: None if i == 5 else "xx")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    known = corpus_pipeline.identify_languages(spark, docs, scratch)
    assert known.columns == docs.columns
    assert {(r["doc_id"], r["lang"], r["score"]) for r in known.collect()} == {(i, "xx", "kept") for i in texts if i not in (22, 23)}
    clean = corpus_pipeline.decontaminate(spark, docs, scratch)
    assert clean.columns == docs.columns and {r["overlaps"] for r in clean.collect()} == {"kept"}
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(found) == {*range(1, 9), 24}
    assert all(r["decodes_to_text"] and r["n_tokens"] == len(r["token_ids"]) > 0 for r in found.values())


def test_texts_with_letters_stay_without_any_known_language(spark, scratch):
    write_corpus(spark, scratch, lambda i: None)
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    assert {r["doc_id"] for r in corpus_pipeline.identify_languages(spark, docs, scratch).collect()} == {*range(1, 9), 20, 21, 24, 25}


def test_fractions_and_powers_are_no_letters():
    model = languages.LanguageModel(languages.Vote(["xx"], [], None, None), {"xx": languages.Vote(["xx"], [], None, None)})
    assert [model.predict(t)[0] for t in ("½ ²", "½ é")] == ["und", "xx"]


def test_benchmark_blocks_find_what_one_block_finds(spark, scratch, monkeypatch):
    write_corpus(spark, scratch, lambda i: None)
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    items = spark.createDataFrame([(1, prose(99, 25)), (2, prose(3, 40)), (3, prose(7, 20))], "item_id long, text string")
    whole = decontaminate.find_overlaps(docs, items, keep=["doc_id"]).collect()
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", 20)
    parts = decontaminate.find_overlaps(docs, items, keep=["doc_id"]).collect()

    def hits(rows):
        return {(r["doc_id"], o["item_id"], o["matched"]) for r in rows for o in r["overlaps"]}

    assert hits(whole) == hits(parts) and {(d, i) for d, i, _ in hits(whole)} == {(25, 1), (3, 2), (24, 2), (7, 3)}
