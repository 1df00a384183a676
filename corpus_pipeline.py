"""Raw documents to training tokens.

Five stages in a row, each written as Parquet and read again by the next:
documents without a recognisable language go, repeated lines go, one document
stays of each group of near-duplicates, documents with benchmark passages go,
and what is left is turned into tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm.bpe import encode_and_decode
from batchlens.llm.decontaminate import find_overlaps
from batchlens.llm.languages import UNDETERMINED, fit_languages, predict_languages
from batchlens.llm.line_duplicates import drop_repeated_lines
from batchlens.llm.near_duplicates import drop_near_duplicates
from batchlens.session import stored


def whole_rows(docs: DataFrame) -> DataFrame:
    """``document, text``: each row as one value, so that columns added by a stage never clash with its own."""
    return docs.select(F.struct(*docs.columns).alias("document"), "text")


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a recognisable language; a missing ``lang`` is filled in with the predicted one.

    Where no document has a language to learn from, those with letters stay.
    """
    model = fit_languages(docs)
    if model.family is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = predict_languages(whole_rows(docs), model, keep=["document"]).where(F.col("lang_pred") != UNDETERMINED)
    lang = F.coalesce("document.lang", "lang_pred").alias("lang")
    return known.select(*[lang if c == "lang" else F.col("document")[c].alias(c) for c in docs.columns])


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of equal or similar lines; documents that held nothing else go."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def deduplicate_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that share no passage with the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return find_overlaps(whole_rows(docs), benchmark, keep=["document"]).where(F.size("overlaps") == 0).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text again."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    digest = docs.withColumn("text_digest", F.sha2("text", 256))
    decoded = encode_and_decode(digest, path, keep=["doc_id", "lang", "source", "text_digest"])
    same = F.sha2("decoded_text", 256) == F.col("text_digest")
    return decoded.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids", same.alias("decodes_to_text"))


STAGES = [
    ("language", identify_languages),
    ("lines", deduplicate_lines),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", decontaminate),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents below ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
