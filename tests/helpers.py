"""Comparison helpers: run a job and its DuckDB check SQL over the same tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import os
from collections import Counter

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for path in glob.glob(f"{data_dir}/*.parquet"):
        con.sql(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM '{path}'")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01"))
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def sql_rows(con, sql: str) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in con.sql(sql).fetchall())


def assert_same(actual: Counter, expected: Counter) -> None:
    if actual != expected:
        only_a = list((actual - expected).items())[:5]
        only_e = list((expected - actual).items())[:5]
        raise AssertionError(f"results differ\nonly in job: {only_a}\nonly in SQL: {only_e}")


def lines_frame(spark, lines, file="f.txt", extra=None):
    """A line table made from literal lines, positions counted from 0."""
    rows = [(file, i, line) + (tuple(extra[i]) if extra else ()) for i, line in enumerate(lines)]
    cols = ["file", "line_no", "line"]
    if extra:
        cols += [f"x{i}" for i in range(len(extra[0]))]
    return spark.createDataFrame(rows, cols)


def orders_frame(spark, lines, file="o.tsv", landed_at=None):
    """An order line table from literal lines, with an optional arrival time per line."""
    stamps = landed_at or [None] * len(lines)
    rows = [(file, i, line, ts) for i, (line, ts) in enumerate(zip(lines, stamps))]
    return spark.createDataFrame(rows, "file string, line_no bigint, line string, landed_at timestamp")
