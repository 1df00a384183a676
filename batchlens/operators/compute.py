"""Evaluate costly per-row expressions once.

The optimizer substitutes a column's definition into every later filter and
projection that reads it. For text parsing (regular expressions and splits)
that would re-run the parse once per reference. Producing the values through
a one-row generator keeps them as real columns: later filters can no longer
be pushed beneath them, so they read the stored values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` with ``columns`` appended, each evaluated once per row."""
    packed = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline(F.array(packed)))
