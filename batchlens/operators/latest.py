"""Pick one record per key by position: last-wins and first-wins deduplication.

Both are plain aggregations (``max_by`` / ``min_by`` over a position struct),
so they combine partially on the map side and a hot key costs one row per map
task, not one row per record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], values: Sequence[str], fn, count_as: str | None) -> DataFrame:
    position = F.struct(*[F.col(c) for c in order_by])
    payload = F.struct(*[F.col(c) for c in values])
    aggs = [fn(payload, position).alias("_winner")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    extra = [count_as] if count_as else []
    return out.select(*keys, *[F.col("_winner")[c].alias(c) for c in values], *extra)


def latest_by(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Per key, the values of the row with the greatest ``order_by`` position."""
    return _pick(df, keys, order_by, values, F.max_by, count_as)


def earliest_by(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Per key, the values of the row with the smallest ``order_by`` position."""
    return _pick(df, keys, order_by, values, F.min_by, count_as)
