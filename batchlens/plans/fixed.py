"""Fixed-width temperature readings.

Input: ``fixed_readings`` (``file, byte_offset, line``) with lines of
``yyyyMMdd`` followed by a signed integer reading that runs to the end of the
line (``1987030431`` is 31, ``19900214-3`` is -3). A line is valid when it is
at least nine characters long and its reading is an optionally signed decimal
integer; per-station jobs also need a real date. The station is the file name
without directory and extension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.functions.dates import compact_date
from batchlens.functions.text import INTEGER_PATTERN, file_stem, strip_cr
from batchlens.operators.compute import with_columns_once
from batchlens.operators.records import parse_fixed_width
from batchlens.operators.quarantine import first_failure, ingested, write_with_quarantine
from batchlens.sources.lines import read_table

TABLE = "fixed_readings"

_PARSE_SQL = r"""
WITH l AS (SELECT file, byte_offset, regexp_replace(line, '\r$', '') AS s FROM fixed_readings),
v AS (
  SELECT file, byte_offset, substr(s, 1, 4) AS year_text, TRY_CAST(substr(s, 9) AS INTEGER) AS reading,
         CASE WHEN regexp_matches(substr(s, 1, 8), '^[0-9]{8}$') THEN CAST(try_strptime(substr(s, 1, 8), '%Y%m%d') AS DATE) END AS obs_date,
         regexp_extract(file, '([^/]+?)(\.[^./]*)?$', 1) AS station
  FROM l
  WHERE length(s) >= 9 AND regexp_matches(substr(s, 9), '^[+-]?[0-9]+$'))
"""

# DuckDB: highest reading per year text.
YEARLY_MAX_TEMPERATURE_SQL = _PARSE_SQL + """
SELECT year_text AS year, max(reading) AS max_value FROM v WHERE reading IS NOT NULL GROUP BY 1
"""

# DuckDB: reading statistics per station and year over lines with a real date.
YEARLY_TEMPERATURE_STATS_SQL = _PARSE_SQL + """
SELECT station, year(obs_date)::INTEGER AS year, count(*)::BIGINT AS n, min(reading) AS min_reading,
       max(reading) AS max_reading, avg(reading) AS mean_reading
FROM v WHERE reading IS NOT NULL AND obs_date IS NOT NULL GROUP BY ALL
"""

# DuckDB: every valid line, typed.
INGEST_FIXED_READINGS_SQL = _PARSE_SQL + """
SELECT file, byte_offset, station, obs_date, reading FROM v WHERE reading IS NOT NULL AND obs_date IS NOT NULL
"""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def parse_fixed_readings(lines: DataFrame, position: str = "byte_offset") -> DataFrame:
    """Every line with ``year``, ``reading``, ``obs_date``, ``station`` and ``reason``."""
    lines = with_columns_once(lines, {"_s": strip_cr("line")})
    s = F.col("_s")
    reading_text = F.substring(s, 9, 1 << 30)
    lines = with_columns_once(
        lines,
        {
            "_reading": F.when(reading_text.rlike(INTEGER_PATTERN), reading_text.try_cast("int")),
            "_date": compact_date(F.substring(s, 1, 8)),
        },
    )
    reading = F.col("_reading")
    obs_date = F.col("_date")
    reason = first_failure(
        [
            (F.length(s) >= 9, "short"),
            (reading.isNotNull(), "reading"),
            (obs_date.isNotNull(), "date"),
        ]
    )
    return lines.select(
        "file",
        position,
        F.col("line"),
        F.substring(s, 1, 4).alias("year_text"),
        reading.alias("reading"),
        obs_date.alias("obs_date"),
        file_stem(F.col("file")).alias("station"),
        reason.alias("reason"),
    )


def yearly_max_temperature_of(lines: DataFrame) -> DataFrame:
    """Largest reading per year text, years ascending; the date itself is not checked."""
    p = parse_fixed_readings(lines)
    ok = F.col("reason").isNull() | (F.col("reason") == "date")
    return (
        p.where(ok)
        .groupBy(F.col("year_text").alias("year"))
        .agg(F.max("reading").alias("max_value"))
        .orderBy("year")
    )


def yearly_max_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest fixed-width temperature reading per year, years ascending."""
    return yearly_max_temperature_of(_lines(spark, data_dir))


def valid_fixed_readings(lines: DataFrame) -> DataFrame:
    """Lines with a reading and a real date: ``file, byte_offset, station, obs_date, reading``."""
    return parse_fixed_readings(lines).where(F.col("reason").isNull()).select(
        "file", "byte_offset", "station", "obs_date", "reading"
    )


def yearly_temperature_stats_of(lines: DataFrame) -> DataFrame:
    """Count, minimum, maximum and mean reading per station and year."""
    return valid_fixed_readings(lines).groupBy("station", F.year("obs_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("reading").alias("min_reading"),
        F.max("reading").alias("max_reading"),
        F.avg("reading").alias("mean_reading"),
    )


def yearly_temperature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum, mean and count of fixed-width readings per station and year."""
    return yearly_temperature_stats_of(_lines(spark, data_dir))


FIXED_COLUMNS = ["file", "byte_offset", "station", "obs_date", "reading"]


def ingest_fixed_readings_of(lines: DataFrame) -> DataFrame:
    """Typed readings: one row per valid line."""
    return valid_fixed_readings(lines)


def ingest_fixed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write fixed-width readings into a typed table and a quarantine; returns the table."""
    lines = _lines(spark, data_dir)
    return ingested(lines, write_fixed_readings, ingest_fixed_readings_of(lines))


def write_fixed_readings(lines: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Write typed readings and the rejected lines with a reason."""
    write_with_quarantine(parse_fixed_readings(lines), FIXED_COLUMNS, ["file", "byte_offset"], table_path, quarantine_path)


# DuckDB: year text and reading cut by offset from every line.
FIXED_WIDTH_FIELDS_SQL = r"""
WITH l AS (SELECT file, byte_offset, regexp_replace(line, '\r$', '') AS s FROM fixed_readings)
SELECT file, byte_offset, substr(s, 1, 4) AS year,
       CASE WHEN regexp_matches(substr(s, 9), '^[+-]?[0-9]+$') THEN TRY_CAST(substr(s, 9) AS INTEGER) END AS reading
FROM l
"""


def fixed_width_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year (characters 0-3) and reading (character 8 to the end) of every fixed-width line."""
    spec = {"year": (0, 4, "string"), "reading": (8, None, "int")}
    return parse_fixed_width(_lines(spark, data_dir), spec).select("file", "byte_offset", "year", "reading")
