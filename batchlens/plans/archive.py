"""An archive of all raw feeds: their many small source files in few large ones, with a manifest of checksums.

The archive is a Parquet table of blocks (``feed, file, block, content``), laid
out in ranges of files; a block holds neighbouring lines of one file. The
manifest has a row for each source file.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.plans.feed_quality import VALID_LINES
from batchlens.session import fresh_dir
from batchlens.sources.lines import read_table
from batchlens.sources.sinks import write_table

BLOCK_LINES = 4096
BLOCK_BYTES = 1 << 20  # of feeds whose lines are placed by byte

MANIFEST = "feed string, file string, lines bigint, bytes bigint, sha256 string"

# DuckDB: number of lines, length and checksum of every source file, put together from its lines.
ARCHIVE_FEEDS_SQL = (
    "WITH l AS ("
    + " UNION ALL ".join(
        f"SELECT '{feed}' AS feed, file, {'byte_offset' if feed == 'fixed_readings' else 'line_no'} AS place, line FROM {feed}" for feed in VALID_LINES
    )
    + """),
f AS (SELECT feed, file, count(*) AS lines, string_agg(line || chr(10), '' ORDER BY place) AS content FROM l GROUP BY ALL)
SELECT feed, file, lines::BIGINT AS lines, strlen(content)::BIGINT AS bytes, sha256(content) AS sha256 FROM f
"""
)


def placed_lines(feeds: dict[str, DataFrame]) -> DataFrame:
    """``feed, file, block, place, line`` of all feeds; ``feeds`` maps feed names to line tables."""

    def placed(feed: str, lines: DataFrame) -> DataFrame:
        place, size = ("byte_offset", BLOCK_BYTES) if "byte_offset" in lines.columns else ("line_no", BLOCK_LINES)
        block = F.floor(F.col(place) / size).cast("bigint")
        return lines.select(F.lit(feed).alias("feed"), "file", block.alias("block"), F.col(place).cast("bigint").alias("place"), F.coalesce("line", F.lit("")).alias("line"))

    return reduce(DataFrame.union, [placed(feed, lines) for feed, lines in feeds.items()])


def file_checksums(lines: DataFrame) -> DataFrame:
    """The manifest of ``feed, file, block, place, line``: lines, bytes and SHA-256 of every file.

    A checksum follows the bytes of a file in order, so the lines of a file
    pass through one task. They are sorted on disk and read in batches; memory
    doesn't grow with the file.
    """

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_file, lines, size, digest = None, 0, 0, hashlib.sha256()
        for batch in batches:
            done = []
            for file, part in batch.groupby(["feed", "file"], sort=False)["line"]:
                if file != open_file:
                    if open_file:
                        done.append((*open_file, lines, size, digest.hexdigest()))
                    open_file, lines, size, digest = file, 0, 0, hashlib.sha256()
                content = ("\n".join(part) + "\n").encode()
                lines, size = lines + len(part), size + len(content)
                digest.update(content)
            yield pd.DataFrame(done, columns=["feed", "file", "lines", "bytes", "sha256"])
        if open_file:
            yield pd.DataFrame([(*open_file, lines, size, digest.hexdigest())], columns=["feed", "file", "lines", "bytes", "sha256"])

    in_order = lines.repartition("feed", "file").sortWithinPartitions("feed", "file", "block", "place")
    return in_order.select("feed", "file", "line").mapInPandas(summed, MANIFEST)


def write_archive(feeds: dict[str, DataFrame], archive_path: str) -> None:
    """Write the blocks of all files; a file of any size is spread over many blocks and tasks."""
    lines = F.sort_array(F.collect_list(F.struct("place", "line")))["line"]
    blocks = placed_lines(feeds).groupBy("feed", "file", "block").agg(F.array_join(lines, "\n").alias("content"))
    ranged = blocks.repartitionByRange("feed", "file", "block").sortWithinPartitions("feed", "file", "block")
    ranged.write.mode("overwrite").parquet(archive_path)


def archived_lines(archive: DataFrame) -> DataFrame:
    """``feed, file, block, place, line`` of an archive, to restore files: their lines by block and place, each ended by a newline.

    Filter the archive by feed and file first to read only what is needed.
    """
    return archive.select("feed", "file", "block", F.posexplode(F.split("content", "\n", -1)).alias("place", "line"))


def differing_files(archive: DataFrame, manifest: DataFrame) -> DataFrame:
    """``feed, file`` of every file that the archive doesn't give back as the manifest has it, or that only one of them has."""
    found = file_checksums(archived_lines(archive)).withColumnRenamed("sha256", "found").select("feed", "file", "found")
    return manifest.join(found, ["feed", "file"], "full").where(~F.col("sha256").eqNullSafe(F.col("found"))).select("feed", "file")


def archive_lines(feeds: dict[str, DataFrame], archive_path: str, manifest_path: str) -> DataFrame:
    """Write archive and manifest, check every file of the archive, and return the manifest.

    A :class:`ValueError` names some files that differ, if any do.
    """
    spark = next(iter(feeds.values())).sparkSession
    write_archive(feeds, archive_path)
    write_table(file_checksums(placed_lines(feeds)), manifest_path)
    manifest = spark.read.schema(MANIFEST).parquet(manifest_path)
    damaged = differing_files(spark.read.parquet(archive_path), manifest).limit(10).collect()
    if damaged:
        raise ValueError("the archive differs from its source in " + ", ".join(f"{r['feed']}: {r['file']}" for r in damaged))
    return manifest


def archive_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the source files of all nine feeds into few large files; returns the manifest."""
    folder = fresh_dir(spark, "feed-archive")
    return archive_lines({feed: read_table(spark, data_dir, feed) for feed in VALID_LINES}, f"{folder}/blocks", f"{folder}/manifest")
