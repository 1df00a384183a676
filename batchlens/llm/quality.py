"""Quality grades of texts by ordinal regression.

A cumulative-link model has one weight per hashed feature, shared by all
grades, and ordered thresholds between the grades: the probability of a grade
above k is the logistic function of the text's value less threshold k. So it
gives an expected grade, and the probability of at least a wanted grade.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm.batches import add_columns, kept_table
from batchlens.llm.labelled import balanced_sample
from batchlens.session import stored

FEATURES = 1 << 14
ROWS_PER_GRADE = 3_000  # at most about so many rated texts of each grade are learned from
STEPS = 300
LETTERS_AND_DIGITS = re.compile(r"[^\W_]+")


class _Slots(dict):
    """Feature numbers of a token: its word and, if it holds other signs, their pattern."""

    def __missing__(self, token: str) -> tuple[int, ...]:
        if len(self) > 500_000:
            self.clear()
        word = "".join(LETTERS_AND_DIGITS.findall(token))
        signs = LETTERS_AND_DIGITS.sub("a", token)
        names = [f"word {word}"] * bool(word) + [f"signs {signs}"] * (signs != "a")
        value = self[token] = tuple(xxhash.xxh3_64_intdigest(n.encode("utf-8", "replace")) % (FEATURES - 1) + 1 for n in names)
        return value


_SLOTS = kept_table(_Slots())


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of a whole text and their values, which grow with the logarithm of the counts.

    Feature 0 is the share of words that repeat the one before them.
    """
    tokens = text.lower().split() if text else []
    slots = np.array([s for t in map(_SLOTS.__getitem__, tokens) for s in t], dtype=np.int64)
    numbers, counts = np.unique(slots, return_counts=True)
    repeated = sum(a == b for a, b in zip(tokens, tokens[1:])) / max(len(tokens), 1)
    return np.concatenate([[0], numbers]), np.concatenate([[5 * repeated], np.log1p(counts)])


@dataclass
class OrdinalModel:
    """Grades in ascending order, feature weights and the thresholds between the grades."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, value: np.ndarray) -> np.ndarray:
        """Probability of a grade above each threshold."""
        return 1 / (1 + np.exp(-np.clip(np.asarray(value)[..., None] - self.thresholds, -30, 30)))

    def grade(self, text: str | None) -> tuple[float, float]:
        """Expected grade, and the probability of the highest grade."""
        if not len(self.thresholds):
            return float(self.grades[0]), 1.0
        numbers, values = text_features(text)
        above = self.above(self.weights[numbers] @ values)
        return float(self.grades[0] + np.diff(self.grades) @ above), float(above[-1])


def fit_ordinal(rows: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, penalty: float = 1e-3) -> OrdinalModel:
    """Maximum likelihood of the cumulative-link model, by gradient steps of adaptive size.

    Thresholds are kept in order by learning the distances between them.
    """
    known, level = np.unique(grades, return_inverse=True)
    model = OrdinalModel(known, np.zeros(FEATURES), np.zeros(len(known) - 1))
    if len(known) < 2:
        return model
    row = np.repeat(np.arange(len(rows)), [len(n) for n, _ in rows])
    number, value = (np.concatenate([r[i] for r in rows]) for i in (0, 1))
    balance = (len(rows) / len(known) / np.bincount(level))[level] / len(rows)
    shares = np.cumsum(np.bincount(level))[:-1] / len(rows)
    thresholds = np.log(shares / (1 - shares))
    theta = np.concatenate([model.weights, thresholds[:1], np.log(np.diff(thresholds) + 1e-3)])
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, STEPS + 1):
        weights, first, gaps = theta[:FEATURES], theta[FEATURES : FEATURES + 1], np.exp(theta[FEATURES + 1 :])
        model = OrdinalModel(known, weights, np.concatenate([first, first + np.cumsum(gaps)]))
        above = np.hstack([np.ones((len(rows), 1)), model.above(np.bincount(row, value * weights[number], len(rows))), np.zeros((len(rows), 1))])
        at = np.arange(len(rows))
        high, low = above[at, level], above[at, level + 1]
        likely = np.maximum(high - low, 1e-12)
        by_high, by_low = high * (1 - high) / likely * balance, low * (1 - low) / likely * balance
        by_value = by_high - by_low
        by_threshold = np.array([by_low[level == k].sum() - by_high[level == k + 1].sum() for k in range(len(known) - 1)])
        later = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate([np.bincount(number, value * by_value[row], FEATURES) - penalty * weights, later[:1], later[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        theta = theta + 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return model


def rated_sample(docs: DataFrame, ratings: DataFrame, key: str = "doc_id", text: str = "text", grade: str = "grade") -> DataFrame:
    """``text, grade`` of a sample of the rated documents, about ``ROWS_PER_GRADE`` of each grade at most.

    Ratings are sampled first, so their number is bounded when they go to the
    documents, and no text is moved. Null grades and texts are left out.
    """
    chosen = balanced_sample(ratings.select(F.col(key).alias("key"), F.col(grade).cast("double").alias("grade")), "grade", "key", ROWS_PER_GRADE)
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text is not null")
    return texts.join(F.broadcast(chosen), "key").select("text", "grade")


def fit_grades(rated: DataFrame) -> OrdinalModel | None:
    """Learn from all rows of ``text, grade``, which reach the driver as features; None without any."""

    def compute(texts):
        found = [text_features(t) for t in texts.to_pylist()]
        return [pa.array([n for n, _ in found], pa.list_(pa.int32())), pa.array([v for _, v in found], pa.list_(pa.float32()))]

    table = stored(add_columns(rated, ["grade"], ["text"], "numbers array<int>, counts array<float>", compute), "rated-sample").toArrow()
    if not table.num_rows:
        return None
    rows = [(np.asarray(n.values), np.asarray(v.values)) for n, v in zip(table["numbers"], table["counts"])]
    return fit_ordinal(rows, table["grade"].to_numpy())


def grade_texts(df: DataFrame, model: OrdinalModel | None, text: str = "text", keep: list[str] | None = None, least: float = 0.5) -> DataFrame:
    """``df`` with ``expected_grade``, ``top_probability`` and ``selected``.

    A text is selected if its probability of the highest grade is at least
    ``least``. A null or empty text has no grade and isn't selected; without a
    model nothing is.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def compute(texts):
        found = [shared.value.grade(t) if t and shared.value else (None, None) for t in texts.to_pylist()]
        return [
            pa.array([g for g, _ in found], pa.float64()),
            pa.array([p for _, p in found], pa.float64()),
            pa.array([p is not None and p >= least for _, p in found], pa.bool_()),
        ]

    return add_columns(df, df.columns if keep is None else keep, [text], "expected_grade double, top_probability double, selected boolean", compute)


def graded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every document: 0 is toxic, 1 of low quality, 2 good; the good ones are selected."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("toxic").isNotNull() & F.col("quality").isNotNull(), 1 + F.col("quality"))
    rated = rated_sample(docs, labels.select("doc_id", grade.alias("grade")))
    return grade_texts(docs, fit_grades(rated), keep=["doc_id"])
