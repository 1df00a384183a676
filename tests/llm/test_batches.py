"""What a Python process holds while columns are computed."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from batchlens.llm import batches, words


def test_large_rows_are_computed_a_few_megabytes_at_a_time(spark):
    df = spark.range(0, 3000, 1, 1).select("id", F.repeat(F.lit("x"), 10_000).alias("text"))

    def compute(texts):
        return [pa.array([len(texts)] * len(texts), pa.int64())]

    found = batches.add_columns(df, ["id"], ["text"], "together bigint", compute).collect()
    assert [r["id"] for r in found] == list(range(3000))
    assert max(r["together"] for r in found) * 10_000 <= batches.BATCH_BYTES


def test_tables_of_a_step_go_when_another_one_begins():
    batches.begin_step("first")
    words.word_hashes("some words")
    batches.begin_step("first")
    assert len(words._HASHES) == 2
    batches.begin_step("second")
    assert not words._HASHES
