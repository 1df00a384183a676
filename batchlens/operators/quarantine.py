"""Split parsed records into a typed table and a quarantine of rejected lines.

A parser returns every input line with a ``reason`` column: null for a valid
line, else a short label saying why it was rejected, so every line lands in
exactly one of the outputs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.session import fresh_dir
from batchlens.sources.sinks import write_table


def first_failure(checks: Sequence[tuple[Column, str]]) -> Column:
    """The label of the first failing check, or null when all pass.

    ``checks`` are ``(passes, label)`` pairs evaluated in order, so later
    checks may assume earlier ones passed.
    """
    expr = None
    for passes, label in checks:
        cond = ~F.coalesce(passes, F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def valid_rows(parsed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows whose ``reason`` is null, projected to the typed columns."""
    return parsed.where(F.col("reason").isNull()).select(*columns)


def rejected_rows(parsed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with a ``reason``: their key columns, the raw line and the reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*columns, "line", "reason")


def write_with_quarantine(
    parsed: DataFrame,
    typed_columns: Sequence[str],
    key_columns: Sequence[str],
    table_path: str,
    quarantine_path: str,
    partition_by: Sequence[str] | None = None,
) -> None:
    """Write the typed table and the quarantine; reruns replace both.

    Lines are read and parsed once for each of them. That is cheaper than
    caching the whole parsed input, which would fill the executors' disks.
    """
    write_table(valid_rows(parsed, typed_columns), table_path, list(partition_by) if partition_by else None)
    write_table(rejected_rows(parsed, key_columns), quarantine_path)


def ingested(lines: DataFrame, write: Callable[..., None], typed: DataFrame, outputs: Sequence[str] = ("table", "quarantine")) -> DataFrame:
    """``lines`` written by ``write`` into a new shared folder; the first of its ``outputs`` read back.

    ``typed`` has the columns to return. Nothing of it is computed.
    """
    folder = fresh_dir(lines.sparkSession, "ingest")
    write(lines, *[f"{folder}/{name}" for name in outputs])
    return lines.sparkSession.read.schema(typed.schema).parquet(f"{folder}/{outputs[0]}").select(typed.columns)
