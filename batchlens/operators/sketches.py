"""Mergeable sketches for distinct counts and quantiles.

Distinct counts use Spark's HyperLogLog sketches (``hll_sketch_agg``). With
``lg_k = 14`` the relative standard error is about 0.8%, and small sets stay in
the sketch's exact coupon mode (exact below roughly a thousand values), so
small groups are counted exactly. Per-group sketches are merged with
``hll_union_agg`` for totals, so the data is scanned once.

Quantiles use ``percentile_approx``: each result is a value of the group and
its rank is within ``n / accuracy`` of the requested rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_LG_K = 14
DEFAULT_ACCURACY = 10_000


def distinct_estimate_per_group(
    df: DataFrame,
    group: str | Sequence[str],
    value: str,
    out: str,
    with_total: bool = False,
    lg_k: int = DEFAULT_LG_K,
) -> DataFrame:
    """Estimated distinct ``value`` per group; optionally a total row with null keys."""
    keys = [group] if isinstance(group, str) else list(group)
    sketches = df.groupBy(*keys).agg(F.hll_sketch_agg(F.col(value), lg_k).alias("_sketch"))
    per_group = sketches.select(*keys, F.hll_sketch_estimate("_sketch").cast("double").alias(out))
    if not with_total:
        return per_group
    total = sketches.agg(F.hll_sketch_estimate(F.hll_union_agg("_sketch")).cast("double").alias(out))
    total = total.select(*[F.lit(None).cast(df.schema[k].dataType).alias(k) for k in keys], out)
    return per_group.unionByName(total)


def quantiles(value: Column, probabilities: Sequence[float], accuracy: int = DEFAULT_ACCURACY) -> Column:
    """Approximate quantiles as an array column, one entry per probability."""
    return F.percentile_approx(value, list(probabilities), accuracy)
