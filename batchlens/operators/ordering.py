"""Orderings, top-k and secondary sort.

Ties that the input leaves open are always broken by an explicit key, so every
result is deterministic. Per-group top-k is a ranked window followed by a rank
filter; Spark then plans a partial group limit before the shuffle, so at most
k rows per group and map task cross the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cs: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """The first ``k`` rows of an ordering (all rows if fewer); ties are not expanded."""
    if k < 0:
        raise ValueError("k must be non-negative")
    return df.orderBy(*_cols(order_by)).limit(k)


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Ranks 1..k within each group (consecutive, ties broken by ``order_by``)."""
    w = Window.partitionBy(*group_by).orderBy(*_cols(order_by))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def dense_rank_within(df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], rank_col: str = "rank") -> DataFrame:
    """Dense rank within each group; equal values share a rank."""
    w = Window.partitionBy(*group_by).orderBy(*_cols(order_by))
    return df.withColumn(rank_col, F.dense_rank().over(w))


def secondary_sort(
    df: DataFrame,
    keys: Sequence[str],
    value: Column | str,
    descending: bool = True,
    items: str = "items",
) -> DataFrame:
    """Per key, the list of its values ordered by the value column's type.

    Integers sort as numbers and strings by code point. Duplicates are kept:
    equal values are counted first, so only distinct ones are gathered and
    sorted, and each is then repeated. The list lives in one row, so use
    :func:`cluster_and_sort` for groups too large for a single task's memory.
    """
    v = F.col(value) if isinstance(value, str) else value
    counted = df.select(*keys, v.alias("_value")).groupBy(*keys, "_value").agg(F.count(F.lit(1)).cast("int").alias("_copies"))
    entry = F.when(F.col("_value").isNotNull(), F.struct("_value", "_copies"))
    gathered = counted.groupBy(*keys).agg(F.sort_array(F.collect_list(entry), asc=not descending).alias("_entries"))
    repeated = F.transform("_entries", lambda e: F.array_repeat(e["_value"], e["_copies"]))
    return gathered.select(*keys, F.flatten(repeated).alias(items))


def cluster_and_sort(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Lay rows out so each key's rows are contiguous in one partition, in order.

    One hash exchange on the keys and one sort inside each partition; nothing is
    gathered into lists, so groups of any size spill to disk as needed.
    """
    key_cols = [F.col(k) for k in keys]
    parted = df.repartition(num_partitions, *key_cols) if num_partitions else df.repartition(*key_cols)
    return parted.sortWithinPartitions(*key_cols, *_cols(order_by))


def sort_by_measure(df: DataFrame, measure: str, keys: Sequence[str], descending: bool = True) -> DataFrame:
    """Global order by a computed value, ties broken by the keys ascending."""
    m = F.col(measure).desc() if descending else F.col(measure).asc()
    return df.orderBy(m, *[F.col(k).asc() for k in keys])


VALUE_RANGES = 64


def score_by_rank(df: DataFrame, value: str, groups: int = 5) -> Column:
    """A score from 1 to ``groups`` for the numeric column ``value``, by the share of rows with a smaller one.

    Equal values get equal scores. Rows are counted for each distinct value, in
    ranges of values that are summed up apart, so no task sorts the whole table.
    Only the edges of the ranges and the smallest value of each score reach the
    driver. ``df`` is read twice; store it if it is costly.
    """
    place = F.col(value).cast("double")
    shares = [i / VALUE_RANGES for i in range(1, VALUE_RANGES)]
    edges = df.agg(F.percentile_approx(place, shares).alias("edges")).first()["edges"]
    if edges is None:
        return F.lit(1)
    reached = F.filter(F.array(*[F.lit(e) for e in sorted(set(edges))]), lambda edge: edge <= place)
    counted = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n")).withColumn("_range", F.size(reached))
    ranges = counted.groupBy("_range").agg(F.sum("_n").alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_range")) - F.col("_rows")
    ranges = ranges.select("_range", before.alias("_before"), F.sum("_rows").over(Window.partitionBy()).alias("_total"))
    within = F.sum("_n").over(Window.partitionBy("_range").orderBy(value)) - F.col("_n")
    smaller = counted.withColumn("_within", within).join(ranges, "_range")
    score = F.expr(f"cast(1 + {groups} * (_before + _within) div _total as int)")
    lowest = smaller.groupBy(score.alias("score")).agg(F.min(value).alias("lowest")).collect()
    return F.array_max(F.array(F.lit(1), *[F.when(F.col(value) >= F.lit(r["lowest"]), F.lit(r["score"])) for r in lowest]))


DEFAULT_BUCKET_ROWS = 1 << 20


def _bucketed(df: DataFrame, order_by: Sequence[str], bucket_rows: int) -> tuple[DataFrame, list[str], str]:
    *prefix, last = order_by
    return df.withColumn("_bucket", F.floor(F.col(last) / F.lit(bucket_rows))), list(prefix), last


def row_number_in_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    out: str = "rank",
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
    total_as: str | None = None,
) -> DataFrame:
    """1-based position of each row within its key in ``order_by`` order, skew-safe.

    ``order_by`` ends in a numeric position (such as ``line_no``). Rows are
    cut into position buckets of ``bucket_rows``; each bucket is ranked on
    its own and shifted by the row count of the key's earlier buckets, which
    comes from a per-bucket count. No window holds more than one bucket of
    rows, so a key with a large share of all rows is spread over many tasks.
    ``total_as`` also names a column with the key's total row count.
    """
    b, prefix, last = _bucketed(df, order_by, bucket_rows)
    bucket_keys = [*keys, *prefix, "_bucket"]
    counts = b.groupBy(*bucket_keys).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy(*prefix, "_bucket")
    extra = [F.sum("_n").over(Window.partitionBy(*keys)).cast("int").alias(total_as)] if total_as else []
    offsets = counts.select(*bucket_keys, (F.sum("_n").over(earlier) - F.col("_n")).alias("_offset"), *extra)
    local = b.withColumn("_local", F.row_number().over(Window.partitionBy(*bucket_keys).orderBy(last)))
    ranked = local.join(offsets, bucket_keys)
    return ranked.withColumn(out, (F.col("_offset") + F.col("_local")).cast("int")).drop("_bucket", "_local", "_offset")


def previous_in_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: Sequence[str],
    out: str = "previous",
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """The ``values`` struct of the preceding row of the same key, skew-safe.

    Inside a position bucket this is a lag; the first row of a bucket takes
    the last row of the key's previous non-empty bucket, found from a
    per-bucket ``max_by``. Null for the first row of a key.
    """
    b, prefix, last = _bucketed(df, order_by, bucket_rows)
    bucket_keys = [*keys, *prefix, "_bucket"]
    v = F.struct(*[F.col(c) for c in values])
    within = b.withColumn("_lag", F.lag(v).over(Window.partitionBy(*bucket_keys).orderBy(last)))
    tails = b.groupBy(*bucket_keys).agg(F.max_by(v, F.col(last)).alias("_tail"))
    earlier = Window.partitionBy(*keys).orderBy(*prefix, "_bucket")
    carried = tails.select(*bucket_keys, F.lag("_tail").over(earlier).alias("_carry"))
    joined = within.join(carried, bucket_keys)
    return joined.withColumn(out, F.coalesce("_lag", "_carry")).drop("_bucket", "_lag", "_carry")


def highest_before(
    df: DataFrame, keys: Sequence[str], position: str, value: str, out: str = "highest", bucket_rows: int = DEFAULT_BUCKET_ROWS
) -> DataFrame:
    """The largest ``value`` at smaller positions of the same key, skew-safe; null where there is none.

    Inside a position bucket this is a running maximum; the maximum of all
    earlier buckets is carried over, from one row for each bucket.
    """
    b, _, _ = _bucketed(df, [position], bucket_rows)
    bucket_keys = [*keys, "_bucket"]
    smaller = Window.partitionBy(*bucket_keys).orderBy(position).rangeBetween(Window.unboundedPreceding, -1)
    within = b.withColumn("_within", F.max(value).over(smaller))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = b.groupBy(*bucket_keys).agg(F.max(value).alias("_top")).select(*bucket_keys, F.max("_top").over(earlier).alias("_carry"))
    joined = within.join(carried, bucket_keys)
    return joined.withColumn(out, F.greatest("_within", "_carry")).drop("_bucket", "_within", "_carry")
