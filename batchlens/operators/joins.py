"""Lookup joins against a dimension that is usually, but not always, small."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.session import checkpoint_root

# A dimension is shipped to every task only within both bounds.
DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024


def _row_bytes(df: DataFrame) -> F.Column:
    sizes = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + F.lit(8) for c in df.columns]
    total = sizes[0]
    for s in sizes[1:]:
        total = total + s
    return total


def fits_in_rows(df: DataFrame, max_rows: int, max_bytes: int | None = None) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (and ``max_bytes`` of values).

    Rows and bytes are summed where they lie, in one aggregation.
    """
    probe = df.agg(F.count(F.lit(1)).alias("n"), F.sum(_row_bytes(df)).alias("b")).first()
    if probe["n"] > max_rows:
        return False
    return max_bytes is None or (probe["b"] or 0) <= max_bytes


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
    max_broadcast_bytes: int | None = DEFAULT_BROADCAST_BYTES,
    materialize: bool = True,
) -> DataFrame:
    """Many-to-one equi-join of facts to a dimension.

    The dimension is broadcast only after its size is checked against
    ``max_broadcast_rows`` and ``max_broadcast_bytes`` (measured on the data,
    not estimated); a larger dimension falls back to a shuffle join,
    where adaptive execution splits skewed fact keys. ``None`` skips the check
    and leaves the choice to the optimizer.

    With ``materialize`` the dimension is computed once and written to the
    session's checkpoint folder (shared storage on a cluster) before the
    check, so the check and the join read that copy instead of computing the
    dimension twice, and a lost executor does not force a recomputation.
    """
    if max_broadcast_rows is None:
        return fact.join(dim, list(on), how)
    if materialize:
        checkpoint_root(dim.sparkSession)
        dim = dim.checkpoint(eager=True)
    if fits_in_rows(dim, max_broadcast_rows, max_broadcast_bytes):
        dim = F.broadcast(dim)
    return fact.join(dim, list(on), how)
