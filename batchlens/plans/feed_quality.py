"""One quality report over all raw feeds: valid, invalid, empty and repeated lines of every source file."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.functions.text import strip_cr
from batchlens.plans import births, connections, corpus, customers, dated, fixed, rain, streets
from batchlens.sources.lines import read_table


def priced_orders(lines: DataFrame) -> DataFrame:
    """Order lines with an amount that fits the orders table, later copies of an order included."""
    return customers.parsed_orders(lines).where(customers.cents(F.col("amount")).isNotNull())


def worded_lines(lines: DataFrame) -> DataFrame:
    """Corpus lines that aren't empty."""
    return lines.where(strip_cr("line") != "")


#: The valid lines of each feed, by the rules of its own ingest job.
VALID_LINES = {
    customers.ORDERS: priced_orders,
    customers.CUSTOMERS: customers.valid_customers,
    dated.TABLE: dated.valid_readings,
    fixed.TABLE: fixed.valid_fixed_readings,
    rain.TABLE: rain.valid_rain_records,
    corpus.TABLE: worded_lines,
    connections.TABLE: connections.valid_connections,
    births.TABLE: births.valid_births,
    streets.TABLE: streets.valid_addresses,
}

# DuckDB: valid lines per feed and file by the SQL of the ingest jobs, beside the counts of all, empty and distinct lines.
FEED_QUALITY_REPORT_SQL = (
    "WITH v AS ("
    + " UNION ALL ".join(
        f"SELECT '{table}' AS feed, file, count(*) AS valid FROM ({sql}) GROUP BY file"
        for table, sql in {
            customers.ORDERS: customers._PARSE_SQL + "SELECT file FROM o WHERE numeric",
            customers.CUSTOMERS: customers.INGEST_CUSTOMERS_SQL,
            dated.TABLE: dated.INGEST_DATED_READINGS_SQL,
            fixed.TABLE: fixed.INGEST_FIXED_READINGS_SQL,
            rain.TABLE: rain.INGEST_RAIN_RECORDS_SQL,
            corpus.TABLE: r"SELECT file FROM corpus_lines WHERE line NOT IN ('', chr(13))",
            connections.TABLE: connections.INGEST_CONNECTIONS_SQL,
            births.TABLE: births.INGEST_BIRTH_RECORDS_SQL,
            streets.TABLE: streets._PARSE_SQL + "SELECT file FROM a",
        }.items()
    )
    + "), l AS ("
    + " UNION ALL ".join(f"SELECT '{table}' AS feed, file, regexp_replace(line, '\\r$', '') AS s FROM {table}" for table in VALID_LINES)
    + """),
t AS (SELECT feed, file, count(*) AS lines, count(*) FILTER (WHERE s = '') AS empty, count(DISTINCT s) FILTER (WHERE s <> '') AS texts FROM l GROUP BY ALL)
SELECT feed, file, lines::BIGINT AS lines, empty::BIGINT AS empty_lines, coalesce(valid, 0)::BIGINT AS valid_lines,
       (lines - empty - coalesce(valid, 0))::BIGINT AS invalid_lines, (lines - empty - texts)::BIGINT AS repeated_lines
FROM t LEFT JOIN v USING (feed, file)
"""
)


def feed_quality_of(feed: str, lines: DataFrame) -> DataFrame:
    """``feed, file`` with partial counts of one feed: a row from its texts and one from its valid lines.

    Texts are counted before they are compared, so a line repeated very often
    costs one row for each task. Valid lines are counted where they are parsed.
    """
    texts = lines.groupBy("file", strip_cr("line").alias("text")).agg(F.count(F.lit(1)).alias("copies"))
    empty = F.col("text") == ""
    counted = texts.groupBy("file").agg(
        F.sum("copies").alias("lines"),
        F.sum(F.when(empty, F.col("copies")).otherwise(0)).alias("empty"),
        F.sum(F.when(empty, 0).otherwise(F.col("copies") - 1)).alias("repeated"),
        F.lit(0).cast("bigint").alias("valid"),
    )
    none = F.lit(0).cast("bigint")
    valid = VALID_LINES[feed](lines).groupBy("file").agg(none.alias("lines"), none.alias("empty"), none.alias("repeated"), F.count(F.lit(1)).alias("valid"))
    return counted.union(valid).select(F.lit(feed).alias("feed"), "*")


def feed_quality_report_of(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed and file: all, empty, valid, invalid and repeated lines. ``feeds`` maps table names to line tables.

    A trailing carriage return doesn't count. Repeated lines are those beyond
    the first of each text in a file.
    """
    parts = reduce(DataFrame.union, [feed_quality_of(feed, lines) for feed, lines in feeds.items()])
    sums = parts.groupBy("feed", "file").agg(*[F.sum(c).alias(c) for c in ("lines", "empty", "valid", "repeated")])
    return sums.select(
        "feed",
        "file",
        "lines",
        F.col("empty").alias("empty_lines"),
        F.col("valid").alias("valid_lines"),
        (F.col("lines") - F.col("empty") - F.col("valid")).alias("invalid_lines"),
        F.col("repeated").alias("repeated_lines"),
    )


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all nine raw feeds in one run."""
    return feed_quality_report_of({feed: read_table(spark, data_dir, feed) for feed in VALID_LINES})
