"""Daily station precipitation records.

Input: ``rain_lines`` (``file, line_no, line``): 15 space-separated fields,
0 station, 1-3 year, month, day, 4-6 min/mean/max temperature, 11 the
precipitation amount in mm (``999.9`` when missing) and 13 a flag (``9``
marks an unusable day).

Two line rules exist. The *legacy* rule of the annualized mean trims the
line, turns each pair of spaces into one in a single pass and splits on
single spaces, so runs of three or more spaces leave empty fields and fail
the 15-field test. The *record* rule of every other job splits on runs of
spaces and tabs, validates the date and the amount, and keeps one record
per station and date: the one at the greatest ``(file, line_no)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchlens.functions.dates import calendar_date, epoch_day
from batchlens.functions.text import DECIMAL_PATTERN, field, java_split, to_double, trim_control
from batchlens.operators.compute import with_columns_once
from batchlens.operators.latest import latest_by
from batchlens.operators.ordering import top_k_per_group
from batchlens.operators.records import filter_field_count, filter_sentinels, parse_space_padded
from batchlens.operators.quarantine import first_failure, ingested, write_with_quarantine
from batchlens.operators.sketches import quantiles
from batchlens.sources.lines import read_table

TABLE = "rain_lines"
# Sentinel texts of the daily records: an amount of 999.9 means missing and a
# flag of 9 marks an unusable day.
MISSING_AMOUNT = "999.9"
UNUSABLE_FLAG = "9"

# DuckDB: clean 15-field records under the legacy rule, mean amount per year times 365.
ANNUALIZED_RAINFALL_SQL = r"""
WITH h AS (SELECT replace(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '  ', ' ') AS s FROM rain_lines),
f AS (
  SELECT CASE WHEN s = '' THEN ['']
              WHEN regexp_replace(s, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(s, ' +$', ''), ' ') END AS p
  FROM h)
SELECT p[2] AS year, avg(CAST(p[12] AS DOUBLE)) * 365 AS annualized
FROM f
WHERE len(p) = 15 AND p[14] <> '9' AND p[12] <> '999.9'
  AND regexp_matches(p[12], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
GROUP BY p[2]
"""

_RECORDS_SQL = r"""
WITH l AS (SELECT file, line_no, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM rain_lines),
f AS (
  SELECT file, line_no, CASE WHEN t = '' THEN ['']
              WHEN regexp_replace(t, '[ \t]+$', '') = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(t, '[ \t]+$', ''), '[ \t]+') END AS p
  FROM l),
r AS (
  SELECT file, line_no, p[1] AS station,
         TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(p[2] AS INT), TRY_CAST(p[3] AS INT), TRY_CAST(p[4] AS INT)) AS DATE) AS obs_date,
         CAST(p[12] AS DOUBLE) AS amount, p[12] = '999.9' AS missing, p[14] AS flag,
         TRY_CAST(p[5] AS DOUBLE) AS tmin, TRY_CAST(p[6] AS DOUBLE) AS tmean, TRY_CAST(p[7] AS DOUBLE) AS tmax
  FROM f
  WHERE len(p) = 15 AND regexp_matches(p[1], '^[0-9]+$')
    AND regexp_matches(p[2], '^[0-9]{1,4}$') AND regexp_matches(p[3], '^[0-9]{1,2}$') AND regexp_matches(p[4], '^[0-9]{1,2}$')
    AND regexp_matches(p[12], '^-?[0-9]+(\.[0-9]+)?$')),
rv AS (SELECT *, NOT (missing OR flag = '9') AS usable FROM r WHERE obs_date IS NOT NULL),
d AS (
  SELECT station, obs_date, amount FROM (
    SELECT *, row_number() OVER (PARTITION BY station, obs_date ORDER BY file DESC, line_no DESC) AS rn FROM rv)
  WHERE rn = 1 AND usable)
"""

# DuckDB: every valid record, typed.
INGEST_RAIN_RECORDS_SQL = _RECORDS_SQL + """
SELECT file, line_no, station, obs_date, CASE WHEN NOT missing THEN amount END AS amount_mm,
       flag, usable, tmin, tmean, tmax
FROM rv
"""

# DuckDB: total precipitation and usable days per station and year.
STATION_YEARLY_RAINFALL_SQL = _RECORDS_SQL + """
SELECT station, year(obs_date)::INTEGER AS year, sum(amount) AS total_mm, count(*)::INTEGER AS days FROM d GROUP BY ALL
"""

# DuckDB: mean daily precipitation per station and calendar month.
MONTHLY_RAINFALL_MEANS_SQL = _RECORDS_SQL + """
SELECT station, month(obs_date)::INTEGER AS month, avg(amount) AS mean_mm, count(*)::BIGINT AS days,
       count(*) FILTER (WHERE amount > 0)::BIGINT AS wet_days
FROM d GROUP BY ALL
"""

# DuckDB: the three wettest usable days of each station.
WETTEST_DAYS_PER_STATION_SQL = _RECORDS_SQL + """
SELECT station, rank::INTEGER AS rank, obs_date, amount AS amount_mm FROM (
  SELECT *, row_number() OVER (PARTITION BY station ORDER BY amount DESC, obs_date ASC) AS rank FROM d)
WHERE rank <= 3
"""

# DuckDB: longest run of consecutive dry dates per station, earliest first on ties.
LONGEST_DRY_SPELL_SQL = _RECORDS_SQL + """
, g AS (
  SELECT station, obs_date,
         date_diff('day', DATE '1970-01-01', obs_date) - row_number() OVER (PARTITION BY station ORDER BY obs_date) AS grp
  FROM d WHERE amount = 0),
s AS (SELECT station, min(obs_date) AS start_date, max(obs_date) AS end_date, count(*)::INTEGER AS days FROM g GROUP BY station, grp)
SELECT station, start_date, end_date, days FROM (
  SELECT *, row_number() OVER (PARTITION BY station ORDER BY days DESC, start_date ASC) AS rn FROM s)
WHERE rn = 1
"""

# DuckDB: trailing 30-day precipitation per station-day.
RAINFALL_ROLLING_30DAY_SQL = _RECORDS_SQL + """
SELECT station, obs_date, amount AS amount_mm,
       sum(amount) OVER w AS sum_30d, (count(*) OVER w)::INTEGER AS days_30d
FROM d
WINDOW w AS (PARTITION BY station ORDER BY obs_date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
"""

# DuckDB: mean daily amount of three months in a row, and the share of the station's same seasons that were drier.
DROUGHT_INDEX_SQL = _RECORDS_SQL + """,
m AS (SELECT station, year(obs_date) * 12 + month(obs_date) - 1 + later AS month, amount FROM d, (VALUES (0), (1), (2)) AS v(later)),
w AS (SELECT station, month, avg(amount) AS daily_mm FROM m GROUP BY station, month HAVING count(*) >= 75)
SELECT station, (month // 12)::INTEGER AS year, (month % 12 + 1)::INTEGER AS month, daily_mm,
       (count(*) OVER (PARTITION BY station, month % 12))::INTEGER AS years,
       (count(*) OVER (PARTITION BY station, month % 12 ORDER BY daily_mm RANGE BETWEEN UNBOUNDED PRECEDING AND 1e-9 PRECEDING))
         / (count(*) OVER (PARTITION BY station, month % 12)) AS drier_share
FROM w
"""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def clean_legacy_records(lines: DataFrame) -> DataFrame:
    """``year`` text and ``amount`` of 15-field records that pass the sentinel checks."""
    f = F.col("fields")
    records = filter_field_count(parse_space_padded(lines.select("line")), exactly=15).select(
        field(f, 1).alias("year"), field(f, 11).alias("amount_text"), field(f, 13).alias("flag")
    )
    clean = filter_sentinels(records, {"flag": [UNUSABLE_FLAG], "amount_text": [MISSING_AMOUNT]})
    return clean.select("year", to_double(F.col("amount_text")).alias("amount")).where(F.col("amount").isNotNull())


def annualized_rainfall_of(lines: DataFrame, days: int = 365) -> DataFrame:
    """Mean of field 11 per field-1 text over clean records, times ``days``, largest first."""
    out = clean_legacy_records(lines).groupBy("year").agg((F.avg("amount") * F.lit(float(days))).alias("annualized"))
    return out.orderBy(F.col("annualized").desc(), F.col("year").asc())


def annualized_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily precipitation per year over clean records, times 365, largest first."""
    return annualized_rainfall_of(_lines(spark, data_dir))


def parse_rain_records(lines: DataFrame) -> DataFrame:
    """Every line under the record rule with typed fields and ``reason`` (null when valid)."""
    fields = java_split(trim_control("line"), "[ \\t]+")
    base = with_columns_once(lines.select("file", "line_no", "line"), {"fields": fields})
    f = F.col("fields")
    amount_text = field(f, 11)
    base = with_columns_once(
        base,
        {
            "_date": calendar_date(field(f, 1), field(f, 2), field(f, 3)),
            "_amount": F.when(amount_text.rlike(DECIMAL_PATTERN), amount_text.try_cast("double")),
        },
    )
    obs_date = F.col("_date")
    amount = F.col("_amount")
    flag = field(f, 13)
    reason = first_failure(
        [
            (F.size(f) == 15, "fields"),
            (field(f, 0).rlike("^[0-9]+$"), "station"),
            (obs_date.isNotNull(), "date"),
            (amount.isNotNull(), "amount"),
        ]
    )
    missing = amount_text == MISSING_AMOUNT
    return base.select(
        "file",
        "line_no",
        "line",
        field(f, 0).alias("station"),
        obs_date.alias("obs_date"),
        F.when(~missing, amount).alias("amount_mm"),
        amount.alias("amount_raw"),
        flag.alias("flag"),
        (~(missing | (flag == UNUSABLE_FLAG))).alias("usable"),
        field(f, 4).try_cast("double").alias("tmin"),
        field(f, 5).try_cast("double").alias("tmean"),
        field(f, 6).try_cast("double").alias("tmax"),
        reason.alias("reason"),
    )


RAIN_COLUMNS = ["file", "line_no", "station", "obs_date", "amount_mm", "flag", "usable", "tmin", "tmean", "tmax"]


def valid_rain_records(lines: DataFrame) -> DataFrame:
    """Valid records, repeats kept."""
    return parse_rain_records(lines).where(F.col("reason").isNull())


def usable_days(lines: DataFrame) -> DataFrame:
    """One usable record per station and date: ``station, obs_date, amount_mm``.

    The record at the greatest ``(file, line_no)`` decides the date, usable or
    not; an aggregation picks it, so a repeated line is combined map-side.
    """
    winners = latest_by(valid_rain_records(lines), ["station", "obs_date"], ["file", "line_no"], ["amount_mm", "usable"])
    return winners.where("usable").select("station", "obs_date", "amount_mm")


def ingest_rain_records_of(lines: DataFrame) -> DataFrame:
    """Typed daily records with missing amounts as nulls."""
    return valid_rain_records(lines).select(*RAIN_COLUMNS)


def ingest_rain_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily station records into a typed table and a quarantine; returns the table."""
    lines = _lines(spark, data_dir)
    return ingested(lines, write_rain_records, ingest_rain_records_of(lines))


def write_rain_records(lines: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Write typed records partitioned by station, and invalid lines with a reason."""
    write_with_quarantine(parse_rain_records(lines), RAIN_COLUMNS, ["file", "line_no"], table_path, quarantine_path, ["station"])


def station_yearly_rainfall_of(lines: DataFrame) -> DataFrame:
    """Total precipitation and usable days per station and year."""
    return usable_days(lines).groupBy("station", F.year("obs_date").alias("year")).agg(
        F.sum("amount_mm").alias("total_mm"), F.count(F.lit(1)).cast("int").alias("days")
    )


def station_yearly_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total precipitation and usable day count per station and year."""
    return station_yearly_rainfall_of(_lines(spark, data_dir))


def monthly_rainfall_means_of(lines: DataFrame) -> DataFrame:
    """Per station and calendar month: mean amount, usable days and wet days."""
    return usable_days(lines).groupBy("station", F.month("obs_date").alias("month")).agg(
        F.avg("amount_mm").alias("mean_mm"),
        F.count(F.lit(1)).alias("days"),
        F.count(F.when(F.col("amount_mm") > 0, 1)).alias("wet_days"),
    )


def monthly_rainfall_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and calendar month, the mean daily precipitation over all years."""
    return monthly_rainfall_means_of(_lines(spark, data_dir))


def wettest_days_of(lines: DataFrame, k: int = 3) -> DataFrame:
    """Ranks 1..k of each station's usable days by amount, then date."""
    ranked = top_k_per_group(usable_days(lines), ["station"], [F.col("amount_mm").desc(), F.col("obs_date").asc()], k)
    return ranked.select("station", F.col("rank").cast("int"), "obs_date", "amount_mm")


def wettest_days_per_station(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The three wettest days of each station."""
    return wettest_days_of(_lines(spark, data_dir), k)


def longest_dry_spell_of(lines: DataFrame) -> DataFrame:
    """Longest run of consecutive dry dates per station; the earliest wins ties.

    Consecutive dates share ``epoch day - row number`` within a station, so
    runs are a grouping. A station holds at most one row per calendar date.
    """
    dry = usable_days(lines).where(F.col("amount_mm") == 0)
    w = Window.partitionBy("station").orderBy("obs_date")
    runs = dry.withColumn("_run", epoch_day(F.col("obs_date")) - F.row_number().over(w))
    spells = runs.groupBy("station", "_run").agg(
        F.min("obs_date").alias("start_date"), F.max("obs_date").alias("end_date"), F.count(F.lit(1)).cast("int").alias("days")
    )
    best = spells.groupBy("station").agg(
        F.min_by(F.struct("start_date", "end_date", "days"), F.struct((-F.col("days")).alias("neg"), F.col("start_date"))).alias("b")
    )
    return best.select("station", "b.start_date", "b.end_date", "b.days")


def longest_dry_spell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of consecutive dry days recorded at each station."""
    return longest_dry_spell_of(_lines(spark, data_dir))


def rainfall_rolling_of(lines: DataFrame, days: int = 30) -> DataFrame:
    """Trailing ``days``-day sum and record count for every usable station-day."""
    day = usable_days(lines).withColumn("_d", epoch_day(F.col("obs_date")))
    w = Window.partitionBy("station").orderBy("_d").rangeBetween(-(days - 1), 0)
    return day.select(
        "station",
        "obs_date",
        "amount_mm",
        F.sum("amount_mm").over(w).alias(f"sum_{days}d"),
        F.count(F.lit(1)).over(w).cast("int").alias(f"days_{days}d"),
    )


def rainfall_rolling_30day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 30-day precipitation sum for every station-day with a usable record."""
    return rainfall_rolling_of(_lines(spark, data_dir), 30)


def rainfall_quantiles_of(lines: DataFrame) -> DataFrame:
    """Per station: wet days and approximate 50th, 90th and 99th percentile amounts."""
    wet = usable_days(lines).where(F.col("amount_mm") > 0)
    out = wet.groupBy("station").agg(
        F.count(F.lit(1)).alias("wet_days"), quantiles(F.col("amount_mm"), [0.5, 0.9, 0.99]).alias("q")
    )
    return out.select("station", "wet_days", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def rainfall_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of wet-day precipitation per station."""
    return rainfall_quantiles_of(_lines(spark, data_dir))


_PADDED_SQL = r"""
WITH h AS (SELECT file, line_no, replace(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '  ', ' ') AS s FROM rain_lines),
f AS (
  SELECT file, line_no, CASE WHEN s = '' THEN ['']
              WHEN regexp_replace(s, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(s, ' +$', ''), ' ') END AS p
  FROM h)
"""

# DuckDB: field count, year, amount and flag text of every line under the legacy rule.
SPACE_PADDED_FIELDS_SQL = _PADDED_SQL + """
SELECT file, line_no, len(p)::INTEGER AS n_fields, p[2] AS year, p[12] AS amount, p[14] AS flag FROM f
"""

# DuckDB: lines with exactly 15 legacy fields.
FIFTEEN_FIELD_RECORDS_SQL = _PADDED_SQL + """
SELECT file, line_no, p[2] AS year, p[12] AS amount, p[14] AS flag FROM f WHERE len(p) = 15
"""

# DuckDB: 15-field lines whose flag is not 9 and amount not 999.9 (as text).
SENTINEL_FREE_RECORDS_SQL = _PADDED_SQL + """
SELECT file, line_no, p[2] AS year, p[12] AS amount, p[14] AS flag FROM f
WHERE len(p) = 15 AND p[14] <> '9' AND p[12] <> '999.9'
"""


def _padded(spark: SparkSession, data_dir: str) -> DataFrame:
    f = F.col("fields")
    return parse_space_padded(_lines(spark, data_dir).select("file", "line_no", "line")).select(
        "file", "line_no", "fields", field(f, 1).alias("year"), field(f, 11).alias("amount"), field(f, 13).alias("flag")
    )


def space_padded_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rain line split under the legacy rule: field count, year, amount and flag text."""
    return _padded(spark, data_dir).select("file", "line_no", F.size("fields").cast("int").alias("n_fields"), "year", "amount", "flag")


def fifteen_field_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with exactly 15 legacy fields."""
    return filter_field_count(_padded(spark, data_dir), exactly=15).drop("fields")


def sentinel_free_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """15-field lines without the unusable flag or the missing-amount text."""
    records = filter_field_count(_padded(spark, data_dir), exactly=15).drop("fields")
    return filter_sentinels(records, {"flag": [UNUSABLE_FLAG], "amount": [MISSING_AMOUNT]})


# DuckDB: runs of dates without any valid record between a station's records.
RAIN_STATION_READING_GAPS_SQL = _RECORDS_SQL + """
, dd AS (SELECT DISTINCT station, obs_date FROM rv),
nx AS (SELECT station, obs_date, lead(obs_date) OVER (PARTITION BY station ORDER BY obs_date) AS next_date FROM dd)
SELECT station, obs_date + 1 AS gap_start, next_date - 1 AS gap_end, (next_date - obs_date - 1)::INTEGER AS days
FROM nx WHERE next_date > obs_date + 1
"""


def rain_station_reading_gaps_of(lines: DataFrame) -> DataFrame:
    """Outages: each run of dates with no valid record between two recorded dates of a station.

    Dates are reduced to one row per station and date first, so the window
    over a station holds at most one row per calendar day.
    """
    days = valid_rain_records(lines).select("station", "obs_date").distinct()
    nxt = F.lead("obs_date").over(Window.partitionBy("station").orderBy("obs_date"))
    pairs = days.select("station", "obs_date", nxt.alias("next_date"))
    gaps = pairs.where(F.datediff("next_date", "obs_date") > 1)
    return gaps.select(
        "station",
        F.date_add("obs_date", 1).alias("gap_start"),
        F.date_sub("next_date", 1).alias("gap_end"),
        (F.datediff("next_date", "obs_date") - 1).cast("int").alias("days"),
    )


def rain_station_reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rain station, the runs of dates without any valid record, to find outages."""
    return rain_station_reading_gaps_of(_lines(spark, data_dir))


def drought_index_of(lines: DataFrame, fewest_days: int = 75) -> DataFrame:
    """``station, year, month, daily_mm, years, drier_share`` of every three months with enough usable days.

    ``year`` and ``month`` name the last of the three. ``drier_share`` compares
    their mean daily amount with the same season of all the station's ``years``:
    0 is the driest on record. Days are first summed by month, so what is
    compared is one row a month.
    """
    month = F.year("obs_date") * 12 + F.month("obs_date") - 1
    monthly = usable_days(lines).groupBy("station", month.alias("m")).agg(F.sum("amount_mm").alias("mm"), F.count(F.lit(1)).alias("days"))
    seasons = (
        monthly.select("station", F.explode(F.sequence("m", F.col("m") + 2)).alias("m"), "mm", "days")
        .groupBy("station", "m")
        .agg(F.sum("mm").alias("mm"), F.sum("days").alias("days"))
        .where(F.col("days") >= fewest_days)
        .select("station", F.floor(F.col("m") / 12).cast("int").alias("year"), (F.col("m") % 12 + 1).alias("month"), (F.col("mm") / F.col("days")).alias("daily_mm"))
    )
    # One value for each year of a station, so the list stays short.
    others = F.collect_list("daily_mm").over(Window.partitionBy("station", "month"))
    drier = F.size(F.filter("others", lambda x: x <= F.col("daily_mm") - 1e-9))
    compared = seasons.withColumn("others", others).withColumn("years", F.size("others"))
    return compared.select("station", "year", "month", "daily_mm", "years", (drier / F.col("years")).alias("drier_share"))


def drought_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """How dry every three months were at each station, compared with the same season of other years."""
    return drought_index_of(_lines(spark, data_dir))
