"""The three weather feeds as one table of station days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.operators.latest import latest_by
from batchlens.plans import dated, fixed, rain
from batchlens.session import fresh_dir
from batchlens.sources.lines import read_table
from batchlens.sources.sinks import write_table

DAY_COLUMNS = ["source", "station", "obs_date", "tmin", "tmean", "tmax", "precipitation_mm", "readings"]

# DuckDB: one row for each day with readings of the two temperature feeds, and the last usable record of each rain day.
WEATHER_STATION_DAYS_SQL = f"""
WITH fr AS ({fixed.INGEST_FIXED_READINGS_SQL}), dr AS ({dated.INGEST_DATED_READINGS_SQL}), rr AS ({rain.INGEST_RAIN_RECORDS_SQL}),
r AS (SELECT 'fixed' AS source, station, obs_date, reading FROM fr UNION ALL SELECT 'dated', station, obs_date, reading FROM dr),
last AS (SELECT *, row_number() OVER (PARTITION BY station, obs_date ORDER BY file DESC, line_no DESC) AS rn FROM rr)
SELECT source, station, obs_date, min(reading)::DOUBLE AS tmin, avg(reading) AS tmean, max(reading)::DOUBLE AS tmax,
       NULL::DOUBLE AS precipitation_mm, count(*)::BIGINT AS readings
FROM r GROUP BY ALL
UNION ALL
SELECT 'rain', station, obs_date, tmin, tmean, tmax, amount_mm, 1 FROM last WHERE rn = 1 AND flag <> '9'
"""


def temperature_days(readings: DataFrame, source: str) -> DataFrame:
    """One row for each station and date of ``readings``."""
    days = readings.groupBy("station", "obs_date").agg(
        F.min("reading").cast("double").alias("tmin"),
        F.avg("reading").alias("tmean"),
        F.max("reading").cast("double").alias("tmax"),
        F.count(F.lit(1)).alias("readings"),
    )
    return days.select("*", F.lit(source).alias("source"), F.lit(None).cast("double").alias("precipitation_mm")).select(DAY_COLUMNS)


def rain_days(lines: DataFrame) -> DataFrame:
    """The last record of each station and date, if it isn't marked unusable."""
    values = ["flag", "tmin", "tmean", "tmax", "amount_mm"]
    last = latest_by(rain.valid_rain_records(lines), ["station", "obs_date"], ["file", "line_no"], values)
    days = last.where(F.col("flag") != rain.UNUSABLE_FLAG).withColumnRenamed("amount_mm", "precipitation_mm")
    return days.select("*", F.lit("rain").alias("source"), F.lit(1).cast("bigint").alias("readings")).select(DAY_COLUMNS)


def weather_station_days_of(rain_lines: DataFrame, fixed_lines: DataFrame, dated_lines: DataFrame) -> DataFrame:
    """Station days of the rain, fixed-width and dated feeds; stations of different feeds are never matched."""
    fixed_days = temperature_days(fixed.valid_fixed_readings(fixed_lines), "fixed")
    dated_days = temperature_days(dated.valid_readings(dated_lines), "dated")
    return rain_days(rain_lines).union(fixed_days).union(dated_days)


def weather_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the station days of all weather feeds, a folder for each source; returns the written table."""
    days = weather_station_days_of(*[read_table(spark, data_dir, m.TABLE) for m in (rain, fixed, dated)])
    path = fresh_dir(spark, "station-days")
    write_table(days, path, ["source"])
    return spark.read.schema(days.schema).parquet(path).select(DAY_COLUMNS)
