"""Writers for results and typed tables.

Text results are written unquoted, one record per line, in the DataFrame's
order (a globally sorted DataFrame yields part files in key order). Writing to
an existing folder fails, so a result is never silently mixed with an older
one. Typed tables are replaced on rerun, never appended twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _text_fields(df: DataFrame) -> list[Column]:
    return [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]


def write_tuple_text(df: DataFrame, path: str) -> None:
    """Write ``(a,b,...)`` lines."""
    line = F.concat(F.lit("("), F.concat_ws(",", *_text_fields(df)), F.lit(")"))
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


def write_delimited_text(df: DataFrame, path: str, sep: str = "\t") -> None:
    """Write lines of unquoted fields joined by ``sep``; nulls become empty."""
    df.select(F.concat_ws(sep, *_text_fields(df)).alias("value")).write.mode("errorifexists").text(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a Parquet table, replacing whatever an earlier run left there.

    Rows are brought together by the partition columns first, so that not every
    task writes a file for each value; adaptive execution splits large values.
    """
    if partition_by:
        df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)
