"""Dated station temperature readings.

Input: ``dated_readings`` (``file, line_no, line, landed_at``) with files
``dated/<station>/<name>.csv`` of ``year,month,day,reading`` lines. Some
stations pad month and day with zeros and some do not.

Two line rules exist. The *month-list* rule (monthly reading lists and the
clustered layout) needs at least four comma fields and keys months by the
text ``year-month`` as written, so ``2011-9`` and ``2011-09`` differ. The
*strict* rule of every other job needs exactly four fields, a real date and
a trimmed integer reading (a leading ``+`` allowed).

Per-station series are first reduced to one row per station and date, so a
window over a station holds at most one row per calendar day however many
lines the station sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchlens.functions.dates import calendar_date, epoch_day, seconds_after_midnight_utc
from batchlens.functions.text import field, path_segment_after, split_on, strip_cr, to_int
from batchlens.operators.compute import with_columns_once
from batchlens.operators.ordering import cluster_and_sort, secondary_sort, top_k_per_group
from batchlens.operators.records import parse_delimited
from batchlens.operators.quarantine import first_failure, ingested, write_with_quarantine
from batchlens.operators.sketches import quantiles
from batchlens.session import stored
from batchlens.sources.lines import read_table
from batchlens.sources.sinks import write_delimited_text

TABLE = "dated_readings"

_LOOSE_SQL = r"""
WITH l AS (SELECT file, line_no, landed_at, regexp_replace(line, '\r$', '') AS s FROM dated_readings),
f AS (
  SELECT *, CASE WHEN s = '' THEN ['']
                 WHEN regexp_replace(s, ',+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(s, ',+$', ''), ',') END AS p
  FROM l),
m AS (
  SELECT p[1] AS y, p[2] AS mo, p[1] || '-' || p[2] AS year_month, p[3] AS day, p[4] AS raw,
         CASE WHEN regexp_matches(regexp_replace(p[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+$')
              THEN TRY_CAST(regexp_replace(p[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS reading
  FROM f WHERE len(p) >= 4)
"""

_STRICT_SQL = _LOOSE_SQL + r"""
, v AS (
  SELECT file, line_no, landed_at, regexp_extract(file, '(^|/)dated/([^/]+)', 2) AS station,
         TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(p[1] AS INT), TRY_CAST(p[2] AS INT), TRY_CAST(p[3] AS INT)) AS DATE) AS obs_date,
         TRY_CAST(regexp_replace(p[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) AS reading
  FROM f
  WHERE len(p) = 4 AND regexp_matches(p[1], '^[0-9]{1,4}$') AND regexp_matches(p[2], '^[0-9]{1,2}$')
    AND regexp_matches(p[3], '^[0-9]{1,2}$')
    AND regexp_matches(regexp_replace(p[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+$')),
g AS (SELECT * FROM v WHERE obs_date IS NOT NULL AND reading IS NOT NULL),
daily AS (SELECT station, obs_date, avg(reading) AS daily_mean, max(reading) AS daily_max FROM g GROUP BY ALL)
"""

# DuckDB: readings per text year-month in descending numeric order.
MONTHLY_READINGS_NUMERIC_SQL = _LOOSE_SQL + """
SELECT year_month, string_agg(CAST(reading AS VARCHAR), ',' ORDER BY reading DESC) AS readings
FROM m WHERE reading IS NOT NULL GROUP BY year_month
"""

# DuckDB: raw reading texts per year-month in descending code-point order.
MONTHLY_READINGS_LEXICAL_SQL = _LOOSE_SQL + """
SELECT year_month, string_agg(raw, ',' ORDER BY raw DESC) AS readings FROM m GROUP BY y, mo, year_month
"""

# DuckDB: one row per line with an integer reading.
CLUSTER_AND_SORT_READINGS_SQL = _LOOSE_SQL + """
SELECT year_month, day, reading FROM m WHERE reading IS NOT NULL
"""

# DuckDB: reading statistics per station, year and month.
MONTHLY_READING_STATS_SQL = _STRICT_SQL + """
SELECT station, year(obs_date)::INTEGER AS year, month(obs_date)::INTEGER AS month, count(*)::BIGINT AS n,
       min(reading) AS min_reading, max(reading) AS max_reading, avg(reading) AS mean_reading
FROM g GROUP BY ALL
"""

# DuckDB: the three highest readings of each year and month.
MONTHLY_TOP3_READINGS_SQL = _STRICT_SQL + """
SELECT year, month, rank::INTEGER AS rank, reading FROM (
  SELECT year(obs_date)::INTEGER AS year, month(obs_date)::INTEGER AS month, reading,
         row_number() OVER (PARTITION BY year(obs_date), month(obs_date) ORDER BY reading DESC) AS rank FROM g)
WHERE rank <= 3
"""

# DuckDB: every valid line, typed.
INGEST_DATED_READINGS_SQL = _STRICT_SQL + """
SELECT file, line_no, station, obs_date, reading, landed_at FROM g
"""

# DuckDB: daily means with their trailing seven-day average.
STATION_DAILY_MOVING_AVERAGE_SQL = _STRICT_SQL + """
SELECT station, obs_date, daily_mean, avg(daily_mean) OVER w AS avg_7d, (count(*) OVER w)::INTEGER AS days_7d
FROM daily
WINDOW w AS (PARTITION BY station ORDER BY obs_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

# DuckDB: days departing from the station's calendar-month mean by ten or more.
TEMPERATURE_ANOMALIES_SQL = _STRICT_SQL + """
, b AS (SELECT station, month(obs_date) AS mo, avg(reading) AS baseline FROM g GROUP BY ALL)
SELECT d.station, d.obs_date, d.daily_mean, b.baseline, d.daily_mean - b.baseline AS anomaly
FROM daily d JOIN b ON d.station = b.station AND month(d.obs_date) = b.mo
WHERE abs(d.daily_mean - b.baseline) >= 10
"""

# DuckDB: days that set a new all-time station high.
RUNNING_RECORD_HIGHS_SQL = _STRICT_SQL + """
, r AS (SELECT station, obs_date, daily_max,
               max(daily_max) OVER (PARTITION BY station ORDER BY obs_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
        FROM daily)
SELECT station, obs_date, daily_max AS reading, prev AS previous_record FROM r WHERE prev IS NULL OR daily_max > prev
"""

# DuckDB: per station, late and unknown arrivals and the worst delay in days.
LATE_READING_REPORT_SQL = _STRICT_SQL + """
, dl AS (SELECT station, landed_at,
                (epoch_us(landed_at) / 1e6 - date_diff('day', DATE '1970-01-01', obs_date) * 86400.0) AS delay FROM g)
SELECT station, count(*)::BIGINT AS lines, count(*) FILTER (WHERE delay > 172800)::BIGINT AS late,
       count(*) FILTER (WHERE landed_at IS NULL)::BIGINT AS unknown, max(delay) / 86400.0 AS max_delay_days
FROM dl GROUP BY station
"""

# DuckDB: date span and days without readings per station and year.
STATION_COVERAGE_SQL = _STRICT_SQL + """
SELECT station, year(obs_date)::INTEGER AS year, min(obs_date) AS first_date, max(obs_date) AS last_date,
       count(DISTINCT obs_date)::INTEGER AS days,
       (date_diff('day', min(obs_date), max(obs_date)) + 1 - count(DISTINCT obs_date))::INTEGER AS missing_days
FROM g GROUP BY ALL
"""

# DuckDB: monthly maximum and count of readings that arrived within 31 days of their date.
MONTHLY_MAX_ON_TIME_SQL = _STRICT_SQL + """
SELECT station, year(obs_date)::INTEGER AS year, month(obs_date)::INTEGER AS month, max(reading) AS max_reading,
       count(*)::BIGINT AS n
FROM g WHERE landed_at IS NOT NULL AND landed_at < CAST(obs_date AS TIMESTAMPTZ) + INTERVAL 31 DAYS
GROUP BY ALL
"""

# DuckDB: repeated sensor lines collapsed per station, date and reading.
DISTINCT_DATED_READINGS_SQL = _STRICT_SQL + """
SELECT station, obs_date, reading, count(*)::BIGINT AS copies, min(landed_at) AS first_landed_at FROM g GROUP BY ALL
"""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def month_list_fields(lines: DataFrame) -> DataFrame:
    """Lines with four or more fields: ``year_text, month_text, year_month, day, raw, reading``.

    ``reading`` is the trimmed integer reading, null when field 3 is not one.
    """
    base = with_columns_once(lines.select("line"), {"f": split_on(strip_cr("line"), ",")}).where(F.size("f") >= 4)
    c = F.col("f")
    return base.select(
        field(c, 0).alias("year_text"),
        field(c, 1).alias("month_text"),
        F.concat_ws("-", field(c, 0), field(c, 1)).alias("year_month"),
        field(c, 2).alias("day"),
        field(c, 3).alias("raw"),
        to_int(field(c, 3)).alias("reading"),
    )


def monthly_readings_numeric_of(lines: DataFrame) -> DataFrame:
    """Per text year-month, integer readings joined in descending numeric order; months descending."""
    lists = secondary_sort(month_list_fields(lines).where(F.col("reading").isNotNull()), ["year_month"], "reading", True)
    return lists.select("year_month", F.array_join("items", ",").alias("readings")).orderBy(F.col("year_month").desc())


def monthly_readings_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year-month, all readings in descending numeric order, months descending."""
    return monthly_readings_numeric_of(_lines(spark, data_dir))


def monthly_readings_lexical_of(lines: DataFrame) -> DataFrame:
    """Per year-month, raw reading texts in descending code-point order; year then month descending."""
    lists = secondary_sort(month_list_fields(lines), ["year_text", "month_text"], "raw", True)
    return lists.orderBy(F.col("year_text").desc(), F.col("month_text").desc()).select(
        F.concat_ws("-", "year_text", "month_text").alias("year_month"), F.array_join("items", ",").alias("readings")
    )


def monthly_readings_lexical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year-month, all readings as unparsed text in descending string order."""
    return monthly_readings_lexical_of(_lines(spark, data_dir))


def cluster_and_sort_readings_of(lines: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """``year_month, day, reading`` laid out with each month contiguous in one partition.

    Rows are hash-partitioned on the month and sorted by reading descending
    inside each partition, so writing the frame puts every month in a single
    file; no per-month list is built.
    """
    rows = month_list_fields(lines).where(F.col("reading").isNotNull()).select("year_month", "day", "reading")
    return cluster_and_sort(rows, ["year_month"], [F.col("reading").desc()], num_partitions)


def cluster_and_sort_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated readings written with each year-month's rows together in one file, sorted by reading."""
    return stored(cluster_and_sort_readings_of(_lines(spark, data_dir)), "clustered-readings")


def write_clustered_readings(clustered: DataFrame, path: str) -> None:
    """Write the clustered layout as tab-separated part files, one month per file."""
    write_delimited_text(clustered, path, "\t")


def parse_dated_readings(lines: DataFrame) -> DataFrame:
    """Every line under the strict rule, typed, with ``reason`` null when valid."""
    base = with_columns_once(lines.select("file", "line_no", "line", "landed_at"), {"f": split_on(strip_cr("line"), ",")})
    c = F.col("f")
    base = with_columns_once(
        base, {"_date": calendar_date(field(c, 0), field(c, 1), field(c, 2)), "_reading": to_int(field(c, 3))}
    )
    obs_date = F.col("_date")
    reading = F.col("_reading")
    reason = first_failure([(F.size(c) == 4, "fields"), (obs_date.isNotNull(), "date"), (reading.isNotNull(), "reading")])
    return base.select(
        "file",
        "line_no",
        "line",
        path_segment_after(F.col("file"), "dated").alias("station"),
        obs_date.alias("obs_date"),
        reading.alias("reading"),
        "landed_at",
        reason.alias("reason"),
    )


DATED_COLUMNS = ["file", "line_no", "station", "obs_date", "reading", "landed_at"]


def valid_readings(lines: DataFrame) -> DataFrame:
    """Valid lines: ``file, line_no, station, obs_date, reading, landed_at``."""
    return parse_dated_readings(lines).where(F.col("reason").isNull()).select(*DATED_COLUMNS)


def daily_readings(lines: DataFrame) -> DataFrame:
    """One row per station and date: ``daily_mean``, ``daily_max``, reading sum and count."""
    return valid_readings(lines).groupBy("station", "obs_date").agg(
        F.avg("reading").alias("daily_mean"),
        F.max("reading").alias("daily_max"),
        F.sum("reading").alias("reading_sum"),
        F.count(F.lit(1)).alias("reading_count"),
    )


def monthly_reading_stats_of(lines: DataFrame) -> DataFrame:
    """Count, minimum, maximum and mean reading per station, year and month."""
    v = valid_readings(lines)
    return v.groupBy("station", F.year("obs_date").alias("year"), F.month("obs_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("reading").alias("min_reading"),
        F.max("reading").alias("max_reading"),
        F.avg("reading").alias("mean_reading"),
    )


def monthly_reading_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, minimum, maximum and mean of dated readings per station, year and month."""
    return monthly_reading_stats_of(_lines(spark, data_dir))


def monthly_top_readings_of(lines: DataFrame, k: int = 3) -> DataFrame:
    """Per year and month, the k highest readings over all stations (each line an entry)."""
    v = valid_readings(lines).select(F.year("obs_date").alias("year"), F.month("obs_date").alias("month"), "reading")
    ranked = top_k_per_group(v, ["year", "month"], [F.col("reading").desc()], k)
    return ranked.select("year", "month", F.col("rank").cast("int"), "reading")


def monthly_top3_readings(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The three highest dated readings of each calendar month over all stations."""
    return monthly_top_readings_of(_lines(spark, data_dir), k)


def ingest_dated_readings_of(lines: DataFrame) -> DataFrame:
    """Typed readings with arrival times."""
    return valid_readings(lines)


def ingest_dated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write dated readings into a typed table with arrival times and a quarantine; returns the table."""
    lines = _lines(spark, data_dir)
    return ingested(lines, write_dated_readings, ingest_dated_readings_of(lines))


def write_dated_readings(lines: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Write typed readings partitioned by year and the rejected lines with a reason."""
    parsed = parse_dated_readings(lines).withColumn("year", F.year("obs_date"))
    write_with_quarantine(parsed, DATED_COLUMNS + ["year"], ["file", "line_no"], table_path, quarantine_path, ["year"])


def station_daily_moving_average_of(lines: DataFrame, days: int = 7) -> DataFrame:
    """Daily mean per station with the plain mean of the daily means over the trailing ``days`` dates."""
    d = daily_readings(lines).withColumn("_d", epoch_day(F.col("obs_date")))
    w = Window.partitionBy("station").orderBy("_d").rangeBetween(-(days - 1), 0)
    return d.select(
        "station",
        "obs_date",
        "daily_mean",
        F.avg("daily_mean").over(w).alias(f"avg_{days}d"),
        F.count(F.lit(1)).over(w).cast("int").alias(f"days_{days}d"),
    )


def station_daily_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean temperature per station with its trailing seven-day average."""
    return station_daily_moving_average_of(_lines(spark, data_dir), 7)


def temperature_anomalies_of(lines: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Station days whose daily mean departs from the station's calendar-month mean by ``threshold``.

    The baseline is the mean of all readings of the station in that calendar
    month, computed from the daily sums and counts over a (station, month)
    window; a window holds at most 31 days per year of data.
    """
    d = daily_readings(lines).withColumn("_month", F.month("obs_date"))
    w = Window.partitionBy("station", "_month")
    baseline = F.sum("reading_sum").over(w) / F.sum("reading_count").over(w)
    scored = d.select("station", "obs_date", "daily_mean", baseline.alias("baseline"))
    return scored.withColumn("anomaly", F.col("daily_mean") - F.col("baseline")).where(
        F.abs(F.col("anomaly")) >= F.lit(float(threshold))
    )


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station days departing from the station's calendar-month norm by ten degrees or more."""
    return temperature_anomalies_of(_lines(spark, data_dir))


def running_record_highs_of(lines: DataFrame) -> DataFrame:
    """Dates whose daily maximum beats every earlier date of the station."""
    d = daily_readings(lines)
    w = Window.partitionBy("station").orderBy("obs_date").rowsBetween(Window.unboundedPreceding, -1)
    prev = F.max("daily_max").over(w)
    marked = d.select("station", "obs_date", F.col("daily_max").alias("reading"), prev.alias("previous_record"))
    return marked.where(F.col("previous_record").isNull() | (F.col("reading") > F.col("previous_record")))


def running_record_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a station set a new all-time high reading."""
    return running_record_highs_of(_lines(spark, data_dir))


def monthly_median_of(lines: DataFrame) -> DataFrame:
    """Per year and month: valid lines and an approximate median reading."""
    v = valid_readings(lines)
    out = v.groupBy(F.year("obs_date").alias("year"), F.month("obs_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), quantiles(F.col("reading"), [0.5]).alias("q")
    )
    return out.select("year", "month", "n", F.col("q")[0].cast("int").alias("median"))


def monthly_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median dated reading of each calendar month over all stations."""
    return monthly_median_of(_lines(spark, data_dir))


def late_reading_report_of(lines: DataFrame, late_hours: float = 48.0) -> DataFrame:
    """Per station: valid lines, lines later than ``late_hours``, unknown arrivals and the worst delay."""
    v = valid_readings(lines).withColumn("_delay", seconds_after_midnight_utc(F.col("landed_at"), F.col("obs_date")))
    return v.groupBy("station").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("_delay") > F.lit(late_hours * 3600.0), 1)).alias("late"),
        F.count(F.when(F.col("landed_at").isNull(), 1)).alias("unknown"),
        (F.max("_delay") / F.lit(86400.0)).alias("max_delay_days"),
    )


def late_reading_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, late and unknown arrivals and the worst delay in days."""
    return late_reading_report_of(_lines(spark, data_dir))


def station_coverage_of(lines: DataFrame) -> DataFrame:
    """Per station and year: first and last date, days with readings and days missing in between."""
    days = valid_readings(lines).select("station", "obs_date").distinct()
    out = days.groupBy("station", F.year("obs_date").alias("year")).agg(
        F.min("obs_date").alias("first_date"), F.max("obs_date").alias("last_date"), F.count(F.lit(1)).cast("int").alias("days")
    )
    return out.withColumn(
        "missing_days", (F.datediff("last_date", "first_date") + 1 - F.col("days")).cast("int")
    )


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and year, the span of dates with readings and the days inside it without any."""
    return station_coverage_of(_lines(spark, data_dir))


def distinct_dated_readings_of(lines: DataFrame) -> DataFrame:
    """One row per station, date and integer reading with copies and the first arrival."""
    return valid_readings(lines).groupBy("station", "obs_date", "reading").agg(
        F.count(F.lit(1)).alias("copies"), F.min("landed_at").alias("first_landed_at")
    )


def distinct_dated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse repeated sensor lines to one row per station, date and reading."""
    return distinct_dated_readings_of(_lines(spark, data_dir))


# DuckDB: coldest and warmest daily mean per station and year, earliest date on ties.
STATION_YEARLY_TEMPERATURE_RANGE_SQL = _STRICT_SQL + """
SELECT station, year(obs_date)::INTEGER AS year,
       arg_min(obs_date, (daily_mean, obs_date)) AS coldest_date, min(daily_mean) AS coldest_mean,
       arg_min(obs_date, (-daily_mean, obs_date)) AS warmest_date, max(daily_mean) AS warmest_mean,
       count(*)::INTEGER AS days
FROM daily GROUP BY ALL
"""


def station_yearly_temperature_range_of(lines: DataFrame) -> DataFrame:
    """Per station and year: the coldest and warmest daily mean with their dates, and days with readings.

    Ties go to the earliest date. Two aggregations: daily means, then
    ``min_by`` picks per station and year, both combined on the map side.
    """
    d = daily_readings(lines)
    return d.groupBy("station", F.year("obs_date").alias("year")).agg(
        F.min_by("obs_date", F.struct("daily_mean", "obs_date")).alias("coldest_date"),
        F.min("daily_mean").alias("coldest_mean"),
        F.min_by("obs_date", F.struct((-F.col("daily_mean")).alias("neg"), F.col("obs_date"))).alias("warmest_date"),
        F.max("daily_mean").alias("warmest_mean"),
        F.count(F.lit(1)).cast("int").alias("days"),
    )


def station_yearly_temperature_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coldest and warmest day of each station and year by daily mean temperature."""
    return station_yearly_temperature_range_of(_lines(spark, data_dir))


# DuckDB: least-squares trend of the yearly means of each station, over years with readings in all months.
STATION_TEMPERATURE_TREND_SQL = _STRICT_SQL + """
, mo AS (SELECT station, year(obs_date) AS year, month(obs_date) AS month, avg(reading) AS mean FROM g GROUP BY ALL),
y AS (SELECT station, year, CASE WHEN count(*) = 12 THEN avg(mean) END AS mean FROM mo GROUP BY ALL)
SELECT station, count(mean)::INTEGER AS years, (min(year) FILTER (WHERE mean IS NOT NULL))::INTEGER AS first_year,
       (max(year) FILTER (WHERE mean IS NOT NULL))::INTEGER AS last_year, avg(mean) AS mean_temperature,
       CASE WHEN count(mean) > 1 THEN 10 * regr_slope(mean, year) END AS trend_per_decade
FROM y GROUP BY station
"""


def station_temperature_trend_of(lines: DataFrame) -> DataFrame:
    """Per station: complete years, their mean temperature and its change in ten years.

    A year is complete when all 12 months have readings; its mean is the mean of
    the monthly means. Each complete year weighs the same in the least-squares
    line. A station without one keeps its row, with nulls.
    """
    readings = valid_readings(lines).select("station", F.year("obs_date").alias("year"), F.month("obs_date").alias("month"), "reading")
    monthly = readings.groupBy("station", "year", "month").agg(F.avg("reading").alias("mean"))
    yearly = monthly.groupBy("station", "year").agg(F.when(F.count(F.lit(1)) == 12, F.avg("mean")).alias("mean"))
    complete = F.when(F.col("mean").isNotNull(), F.col("year"))
    years = F.count("mean")
    return yearly.groupBy("station").agg(
        years.cast("int").alias("years"),
        F.min(complete).alias("first_year"),
        F.max(complete).alias("last_year"),
        F.avg("mean").alias("mean_temperature"),
        F.when(years > 1, 10 * F.regr_slope("mean", complete)).alias("trend_per_decade"),
    )


def station_temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast the yearly mean temperature of every station rises or falls."""
    return station_temperature_trend_of(_lines(spark, data_dir))


# DuckDB: the first four comma fields of every line, the reading as an integer when it is one.
DATED_FIELDS_SQL = r"""
WITH l AS (SELECT file, line_no, regexp_replace(line, '\r$', '') AS s FROM dated_readings),
f AS (
  SELECT *, CASE WHEN s = '' THEN ['']
                 WHEN regexp_replace(s, ',+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(s, ',+$', ''), ',') END AS p
  FROM l)
SELECT file, line_no, p[1] AS year, p[2] AS month, p[3] AS day,
       CASE WHEN regexp_matches(regexp_replace(p[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+$')
            THEN TRY_CAST(regexp_replace(p[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS reading,
       len(p)::INTEGER AS n_fields
FROM f
"""


def dated_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields 0-3 of every dated line picked by position: year, month, day text and integer reading."""
    spec = {"year": (0, "string"), "month": (1, "string"), "day": (2, "string"), "reading": (3, "int")}
    parsed = parse_delimited(_lines(spark, data_dir), ",", spec)
    return parsed.select("file", "line_no", "year", "month", "day", "reading", F.size("fields").cast("int").alias("n_fields"))
