"""Language of whole texts, decided in two steps.

A first group of linear support vector machines finds the language family, a
second one tells the languages of that family apart. In each step one machine
separates every pair, and the class with the most votes wins. The features are
hashed letter trigrams of the whole text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm.batches import add_columns
from batchlens.llm.labelled import balanced_sample
from batchlens.session import stored

FEATURES = 2048
ROWS_PER_LANGUAGE = 1_000  # at most about so many labelled texts of each language are learned from
UNDETERMINED = "und"

# Families of some widely written languages; any other language is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af lb fy",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk bg sr hr sl mk bs",
}
FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages.split()}


def trigram_features(text: str) -> np.ndarray:
    """Shares of hashed letter trigrams, square-rooted, so that the vector has length 1.

    Everything but letters counts as a space. A text without letters gives zeros.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype=np.uint32)
    letters = np.where((codes >= 97) & (codes <= 122) | (codes >= 0xAA) & (codes != 0xD7) & (codes != 0xF7), codes, 32).astype(np.uint32)
    hashed = letters[:-2] * np.uint32(0x9E3779B1) + letters[1:-1] * np.uint32(0x85EBCA77) + letters[2:] * np.uint32(0xC2B2AE3D)
    counts = np.bincount((hashed ^ (hashed >> np.uint32(15))) % np.uint32(FEATURES), minlength=FEATURES).astype(np.float64)
    blank = np.uint32((32 * (0x9E3779B1 + 0x85EBCA77 + 0xC2B2AE3D)) & 0xFFFFFFFF)
    counts[(blank ^ (blank >> np.uint32(15))) % np.uint32(FEATURES)] = 0
    return np.sqrt(counts / max(counts.sum(), 1))


@dataclass
class Vote:
    """Machines that each separate two classes; ``sides`` are their class numbers."""

    classes: list[str]
    sides: list[tuple[int, int]]
    weights: np.ndarray
    offsets: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[str, float]:
        """The class that most machines vote for, and how sure they are (0 to 1)."""
        if not self.sides:
            return self.classes[0], 1.0
        sure = 1 / (1 + np.exp(-np.clip(2 * (self.weights @ features + self.offsets), -30, 30)))
        votes, support = np.zeros(len(self.classes)), np.zeros(len(self.classes))
        for (a, b), p in zip(self.sides, sure):
            votes[a if p >= 0.5 else b] += 1
            support[a] += p
            support[b] += 1 - p
        best = max(range(len(self.classes)), key=lambda i: (votes[i], support[i]))
        return self.classes[best], float(support[best] / (len(self.classes) - 1))


def fit_vote(sample: DataFrame, label: str, classes: list[str]) -> Vote:
    """One machine for every two of the ``classes`` in column ``label`` of the sample."""
    sides = list(combinations(range(len(classes)), 2))
    models = []
    for a, b in sides:
        pair = sample.where(F.col(label).isin(classes[a], classes[b]))
        pair = pair.select("vector", (F.col(label) == classes[a]).cast("double").alias("is_first"))
        models.append(LinearSVC(featuresCol="vector", labelCol="is_first", maxIter=25, regParam=1e-4, standardization=False).fit(pair))
    weights = np.array([m.coefficients.toArray() for m in models]).reshape(len(sides), FEATURES)
    return Vote(classes, sides, weights, np.array([m.intercept for m in models]))


@dataclass
class LanguageModel:
    """The vote on the family and, for each family, the vote on its languages."""

    family: Vote | None
    languages: dict[str, Vote]

    def predict(self, text: str | None) -> tuple[str, float]:
        """A learned language and a score, or ``und`` for a text without letters."""
        if self.family is None or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        features = trigram_features(text)
        family, sure = self.family.decide(features)
        language, surer = self.languages[family].decide(features)
        return language, sure * surer


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from a sample of the rows whose ``text`` and ``lang`` are not null.

    The sample holds about ``ROWS_PER_LANGUAGE`` rows of each language at most. Without any labelled row the
    model knows no language and answers ``und``.
    """
    known = labelled.where(F.col(text).rlike(r"\p{L}")).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    sample = balanced_sample(known, "lang", "text", ROWS_PER_LANGUAGE)

    def compute(texts):
        return [pa.array([trigram_features(t) for t in texts.to_pylist()], type=pa.list_(pa.float64()))]

    sample = stored(add_columns(sample, ["lang"], ["text"], "features array<double>", compute), "language-sample")
    languages = sorted(r["lang"] for r in sample.select("lang").distinct().collect())
    if not languages:
        return LanguageModel(None, {})
    family_of = {x: FAMILY_OF.get(x, x) for x in languages}
    names = F.create_map(*[F.lit(v) for pair in family_of.items() for v in pair])
    sample = sample.select("lang", names[F.col("lang")].alias("family"), array_to_vector("features").alias("vector")).persist()
    try:
        families = sorted(set(family_of.values()))
        votes = {f: fit_vote(sample, "lang", [x for x in languages if family_of[x] == f]) for f in families}
        return LanguageModel(fit_vote(sample, "family", families), votes)
    finally:
        sample.unpersist()


def predict_languages(df: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``df`` with ``lang_pred`` and ``score`` (0 to 1) for every whole text.

    A null text or one without letters is ``und`` with score 0. Existing
    columns of these names are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def compute(texts):
        found = [shared.value.predict(t) for t in texts.to_pylist()]
        return [pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())]

    return add_columns(df, df.columns if keep is None else keep, [text], "lang_pred string, score double", compute)


def held_out(key: str):
    """True for the fifth of the rows, picked by a checksum of their key, that no model learns from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model that learned from four fifths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang", held_out("doc_id").alias("held_out"))
    model = fit_languages(docs.where("not held_out"))
    return predict_languages(docs, model, keep=["doc_id", "held_out"])
