"""Readers that turn raw text into line tables.

A line table has one row per input line: ``file`` (path of the source file),
a position within that file and ``line`` (the text without its newline). The
project's feeds are stored as such tables in Parquet; raw text directories are
read into the same shape, so every job runs on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.functions.text import java_split

SMALL_TABLE_SPLITS = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``data_dir``.

    A Parquet file splits only at row groups, so a small table may arrive as
    fewer than ``SMALL_TABLE_SPLITS`` splits. It is then spread over so many
    partitions that the text parsing that follows uses more cores. Larger
    tables are read as they are, on a cluster of any size.
    """
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df.repartition(SMALL_TABLE_SPLITS) if df.rdd.getNumPartitions() < SMALL_TABLE_SPLITS else df


def scan_text_lines(spark: SparkSession, path: str, position: str = "line_no", line_sep: str | None = None) -> DataFrame:
    """One row per line of every text file under ``path`` (file or directory).

    Large files stay splittable. ``position`` orders the lines of a file: the
    split's start offset, then the row's index within its task (the low 33
    bits of ``monotonically_increasing_id``), combined as a ``decimal(38,0)``
    so neither part can overflow. It is monotone within a file but not
    contiguous. ``line_sep`` fixes the line separator (by default any of
    ``\\n``, ``\\r\\n`` and ``\\r`` ends a line).
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    df = reader.text(path)
    row_in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    pos = F.col("_metadata.file_block_start").cast("decimal(38,0)") * F.lit(1 << 33) + row_in_task
    return df.select(
        F.col("_metadata.file_path").alias("file"),
        pos.cast("decimal(38,0)").alias(position),
        F.col("value").alias("line"),
    )


def table_from_records(spark: SparkSession, records, schema) -> DataFrame:
    """Distribute an in-memory collection as a table with declared names, types and nullability.

    ``records`` are tuples in schema order; ``schema`` is a ``StructType`` or a
    DDL string. Values that break a non-nullable field fail immediately.
    """
    return spark.createDataFrame(records, schema, verifySchema=True)


def scan_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file: ``file`` and its whole ``content``."""
    df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return df.select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("content"))


def explode_lines(files: DataFrame, content: str = "content") -> DataFrame:
    """Split whole-file content into records on CRLF or LF, keeping the file key.

    Gives ``file, line_no, line`` with zero-based line numbers; a final line
    terminator does not produce an extra empty record.
    """
    lines = java_split(F.col(content), "\\r?\\n")
    return files.select("file", F.posexplode(lines).alias("line_no", "line")).select(
        "file", F.col("line_no").cast("bigint"), "line"
    )


def read_lines(spark: SparkSession, path: str, fmt: str = "table", position: str = "line_no") -> DataFrame:
    """A line table from either a stored Parquet line table or raw text files."""
    if fmt == "table":
        return spark.read.parquet(path)
    if fmt == "text":
        return scan_text_lines(spark, path, position)
    if fmt == "wholetext":
        return explode_lines(scan_whole_files(spark, path))
    raise ValueError(f"unknown input format {fmt!r}")


def stream_lines(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming line table over Parquet files arriving under ``path``.

    ``path`` is a directory (or glob) that new files are added to; each file is
    read once. ``max_files_per_trigger`` bounds the size of a micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored table ``name`` under ``data_dir`` read as a stream.

    The file source watches directories, so the single table file is matched
    through a one-name glob of its folder.
    """
    schema = read_table(spark, data_dir, name).schema
    return stream_lines(spark, f"{data_dir.rstrip('/')}/{{{name}.parquet}}", schema, max_files_per_trigger)
