"""Birth statistics from per-year name files.

Input: ``birth_lines`` (``file, line_no, line``), one line table over files
named ``.../<region>/yob<year>.txt`` with ``name,sex,count`` records. The year
is the four characters before the four-character extension; the region is the
directory after ``names/``. CRLF and LF files are alike once the trailing
carriage return is removed; empty lines are skipped. An empty field counts as
a field, also at the end of a line.

Two line rules exist. The *loose* rule, for yearly totals, reads field 2 of
any line with at least three fields. The *strict* rule, for every other job,
needs exactly three fields, a non-empty name, sex F or M (trimmed, upper-cased)
and a non-negative integer count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchlens.functions.text import UNSIGNED_PATTERN, field, strip_cr, to_long, trim_control
from batchlens.operators.compute import with_columns_once
from batchlens.operators.ordering import dense_rank_within, top_k_per_group
from batchlens.operators.records import key_from_filename
from batchlens.operators.quarantine import first_failure, ingested, write_with_quarantine
from batchlens.operators.sketches import distinct_estimate_per_group
from batchlens.sources.lines import read_table

TABLE = "birth_lines"

_PARSE_SQL = r"""
WITH l AS (
  SELECT file, line_no, regexp_replace(line, '\r$', '') AS s,
         substr(file, length(file) - 7, 4) AS year_text,
         regexp_extract(file, '(^|/)names/([^/]+)', 2) AS region
  FROM birth_lines),
f AS (
  SELECT *, string_split(s, ',') AS p
  FROM l WHERE s <> ''),
v AS (
  SELECT file, line_no, region, CAST(year_text AS INTEGER) AS year, p[1] AS name,
         upper(regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS sex,
         CAST(regexp_replace(p[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) AS count
  FROM f
  WHERE len(p) = 3 AND p[1] <> ''
    AND upper(regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) IN ('F', 'M')
    AND regexp_matches(regexp_replace(p[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[0-9]+$'))
"""

# DuckDB: births per year from field 2 of every line with three or more fields.
YEARLY_BIRTH_TOTALS_SQL = _PARSE_SQL + r"""
SELECT year_text AS year, sum(CAST(regexp_replace(p[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT))::BIGINT AS total
FROM f
WHERE len(p) >= 3 AND regexp_matches(regexp_replace(p[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+$')
GROUP BY year_text
"""

# DuckDB: births and distinct names per year and sex.
YEARLY_BIRTH_TOTALS_BY_SEX_SQL = _PARSE_SQL + """
SELECT year, sex, sum(count)::BIGINT AS total, count(DISTINCT name)::BIGINT AS names FROM v GROUP BY year, sex
"""

# DuckDB: the five most given names per year and sex.
TOP_NAMES_PER_YEAR_SQL = _PARSE_SQL + """
, t AS (SELECT year, sex, name, sum(count)::BIGINT AS total FROM v GROUP BY year, sex, name)
SELECT year, sex, rank::INTEGER AS rank, name, total FROM (
  SELECT *, row_number() OVER (PARTITION BY year, sex ORDER BY total DESC, name ASC) AS rank FROM t)
WHERE rank <= 5
"""

# DuckDB: dense popularity rank of every name within its year and sex.
NAME_RANK_BY_YEAR_SQL = _PARSE_SQL + """
, t AS (SELECT year, sex, name, sum(count)::BIGINT AS total FROM v GROUP BY year, sex, name)
SELECT year, sex, name, total, (dense_rank() OVER (PARTITION BY year, sex ORDER BY total DESC))::INTEGER AS rank FROM t
"""

# DuckDB: each name's yearly total beside the previous calendar year's total.
NAME_YEAR_OVER_YEAR_CHANGE_SQL = _PARSE_SQL + """
, t AS (SELECT year, sex, name, sum(count)::BIGINT AS total FROM v GROUP BY year, sex, name)
SELECT a.name, a.sex, a.year, a.total, b.total AS prev_total, (a.total - b.total)::BIGINT AS change
FROM t a LEFT JOIN t b ON a.name = b.name AND a.sex = b.sex AND b.year = a.year - 1
"""

# DuckDB: first and last year, years present and lifetime total per name and sex.
NAME_FIRST_LAST_YEAR_SQL = _PARSE_SQL + """
SELECT name, sex, min(year) AS first_year, max(year) AS last_year, count(DISTINCT year)::INTEGER AS years,
       sum(count)::BIGINT AS total
FROM v GROUP BY name, sex
"""

# DuckDB: every valid line as a typed record.
INGEST_BIRTH_RECORDS_SQL = _PARSE_SQL + """
SELECT file, line_no, year, name, sex, count FROM v
"""

# DuckDB: births, distinct names and most given name per region, year and sex.
BIRTH_TOTALS_BY_REGION_SQL = _PARSE_SQL + """
, t AS (SELECT region, year, sex, name, sum(count) AS c FROM v GROUP BY ALL)
SELECT region, year, sex, sum(c)::BIGINT AS total, count(*)::BIGINT AS names, arg_min(name, (-c, name)) AS top_name
FROM t GROUP BY region, year, sex
"""


# DuckDB: how few names cover half of the births of each year and sex.
NAME_DIVERSITY_BY_YEAR_SQL = _PARSE_SQL + """
, t AS (SELECT year, sex, name, sum(count)::HUGEINT AS total FROM v GROUP BY ALL),
r AS (
  SELECT *, sum(total) OVER (PARTITION BY year, sex) AS births, row_number() OVER w AS place, sum(total) OVER w AS reached
  FROM t WINDOW w AS (PARTITION BY year, sex ORDER BY total DESC, name ROWS UNBOUNDED PRECEDING))
SELECT year, sex, max(births)::BIGINT AS births, count(*)::BIGINT AS names,
       CASE WHEN max(births) = 0 THEN 0 ELSE min(place) FILTER (WHERE 2 * reached >= births) END::BIGINT AS names_for_half,
       CASE WHEN max(births) > 0 THEN max(total) / max(births) END AS top_share
FROM r GROUP BY year, sex
"""


def year_of_file(file_col) -> F.Column:
    """The four characters before the last four of a path (``yob1990.txt`` gives ``1990``)."""
    return F.substring(file_col, -8, 4)


def birth_fields(lines: DataFrame) -> DataFrame:
    """Non-empty lines with their comma fields, year text and region."""
    text = lines.select("file", "line_no", strip_cr("line").alias("line"))
    parsed = with_columns_once(
        text,
        {
            "fields": F.split("line", ","),
            "year_text": year_of_file(F.col("file")),
            "region": F.regexp_extract(F.col("file"), "(?:^|/)names/([^/]+)", 1),
        },
    )
    return parsed.where(F.col("line") != "")


def loose_counts(lines: DataFrame) -> DataFrame:
    """``year_text, count`` from field 2 of lines with at least three fields."""
    f = birth_fields(lines)
    count = to_long(field(F.col("fields"), 2))
    return f.select("year_text", F.when(F.size("fields") >= 3, count).alias("count")).where(F.col("count").isNotNull())


def parse_births(lines: DataFrame) -> DataFrame:
    """Every non-empty line under the strict rule, with ``reason`` null when valid."""
    f = birth_fields(lines)
    fields = F.col("fields")
    sex = F.upper(trim_control(field(fields, 1)))
    count_text = trim_control(field(fields, 2))
    reason = first_failure(
        [
            (F.size(fields) == 3, "fields"),
            (field(fields, 0) != "", "fields"),
            (sex.isin("F", "M"), "sex"),
            (count_text.rlike(UNSIGNED_PATTERN) & count_text.try_cast("bigint").isNotNull(), "count"),
        ]
    )
    return f.select(
        "file",
        "line_no",
        "line",
        "region",
        F.col("year_text").try_cast("int").alias("year"),
        field(fields, 0).alias("name"),
        sex.alias("sex"),
        F.when(count_text.rlike(UNSIGNED_PATTERN), count_text.try_cast("bigint")).alias("count"),
        reason.alias("reason"),
    )


def valid_births(lines: DataFrame) -> DataFrame:
    """Typed births: ``file, line_no, region, year, name, sex, count``."""
    return parse_births(lines).where(F.col("reason").isNull()).drop("reason", "line")


def name_totals(lines: DataFrame) -> DataFrame:
    """``year, sex, name, total`` summed over all files of a year."""
    return valid_births(lines).groupBy("year", "sex", "name").agg(F.sum("count").cast("bigint").alias("total"))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def yearly_birth_totals_of(lines: DataFrame) -> DataFrame:
    """``year`` (text) and 64-bit ``total`` of field 2 counts; no order."""
    return loose_counts(lines).groupBy(F.col("year_text").alias("year")).agg(F.sum("count").cast("bigint").alias("total"))


def yearly_birth_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total recorded births per year, the year taken from each file's path."""
    return yearly_birth_totals_of(_lines(spark, data_dir))


def yearly_birth_totals_by_sex_of(lines: DataFrame) -> DataFrame:
    """Births and distinct names per year and sex.

    Names are first summed per (year, sex, name), so the distinct count is a
    plain count of the second aggregation, with no distinct-aggregate expand.
    """
    return (
        name_totals(lines)
        .groupBy("year", "sex")
        .agg(F.sum("total").cast("bigint").alias("total"), F.count(F.lit(1)).alias("names"))
    )


def yearly_birth_totals_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Births and distinct names per year and sex over all regions."""
    return yearly_birth_totals_by_sex_of(_lines(spark, data_dir))


def top_names_per_year_of(lines: DataFrame, k: int = 5) -> DataFrame:
    """Ranks 1..k of names per year and sex by total, then name."""
    ranked = top_k_per_group(name_totals(lines), ["year", "sex"], [F.col("total").desc(), F.col("name").asc()], k)
    return ranked.select("year", "sex", F.col("rank").cast("int"), "name", "total")


def top_names_per_year(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The five most given names per year and sex, summed over all regions."""
    return top_names_per_year_of(_lines(spark, data_dir), k)


def name_rank_by_year_of(lines: DataFrame) -> DataFrame:
    """Dense rank of each name's total within its year and sex, 1 for the largest."""
    ranked = dense_rank_within(name_totals(lines), ["year", "sex"], [F.col("total").desc()])
    return ranked.select("year", "sex", "name", "total", F.col("rank").cast("int"))


def name_rank_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity rank of every name within its year and sex."""
    return name_rank_by_year_of(_lines(spark, data_dir))


def name_year_over_year_change_of(lines: DataFrame) -> DataFrame:
    """Each (name, sex, year) total beside the total of the previous calendar year.

    One window per (name, sex), ordered by year: the previous row counts only
    when it is exactly one year earlier. A group holds one row per year.
    """
    w = Window.partitionBy("name", "sex").orderBy("year")
    t = name_totals(lines)
    prev_year = F.lag("year").over(w)
    prev_total = F.lag("total").over(w)
    out = t.select(
        "name",
        "sex",
        "year",
        "total",
        F.when(prev_year == F.col("year") - 1, prev_total).alias("prev_total"),
    )
    return out.withColumn("change", (F.col("total") - F.col("prev_total")).cast("bigint"))


def name_year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each name, sex and year, the total beside the previous year's total and the change."""
    return name_year_over_year_change_of(_lines(spark, data_dir))


def name_first_last_year_of(lines: DataFrame) -> DataFrame:
    """First and last year, distinct years and lifetime total per name and sex."""
    per_year = valid_births(lines).groupBy("name", "sex", "year").agg(F.sum("count").alias("total"))
    return per_year.groupBy("name", "sex").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).cast("int").alias("years"),
        F.sum("total").cast("bigint").alias("total"),
    )


def name_first_last_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each name and sex, the first and last year it was recorded and its lifetime total."""
    return name_first_last_year_of(_lines(spark, data_dir))


def name_diversity_by_year_of(lines: DataFrame) -> DataFrame:
    """Per year and sex: births, names, how few names cover half of the births, and the share of the first name.

    Names with equal totals are counted together, so the running sum goes over
    distinct totals, of which there are far fewer than names.
    """
    levels = name_totals(lines).groupBy("year", "sex", "total").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("year", "sex")
    down = group.orderBy(F.desc("total")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = F.col("total") * F.col("n")
    ranked = levels.select("*", F.sum(held).over(group).alias("births"), F.sum(held).over(down).alias("reached"), F.sum("n").over(down).alias("place"))
    # Half is reached within one level; names that fit into what exceeds it aren't needed.
    at_half = (2 * F.col("reached") >= F.col("births")) & (2 * (F.col("reached") - held) < F.col("births"))
    half = F.when(at_half, F.col("place") - F.expr("(2 * reached - births) div (2 * total)"))
    return ranked.groupBy("year", "sex", "births").agg(F.sum("n").alias("names"), F.min(half).alias("half"), F.max("total").alias("top")).select(
        "year",
        "sex",
        "births",
        "names",
        F.coalesce("half", F.lit(0)).alias("names_for_half"),
        F.when(F.col("births") > 0, F.col("top") / F.col("births")).alias("top_share"),
    )


def name_diversity_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """How few names cover half of each year's births, per sex."""
    return name_diversity_by_year_of(_lines(spark, data_dir))


BIRTH_COLUMNS = ["file", "line_no", "year", "name", "sex", "count"]


def ingest_birth_records_of(lines: DataFrame) -> DataFrame:
    """The typed births table: one row per valid line."""
    return valid_births(lines).select(*BIRTH_COLUMNS)


def ingest_birth_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write name-file lines into a typed births table and a quarantine; returns the table."""
    lines = _lines(spark, data_dir)
    return ingested(lines, write_birth_records, ingest_birth_records_of(lines))


def write_birth_records(lines: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Write the typed births partitioned by year and the rejected lines with a reason."""
    write_with_quarantine(parse_births(lines), BIRTH_COLUMNS, ["file", "line_no"], table_path, quarantine_path, ["year"])


def distinct_names_approx_of(lines: DataFrame) -> DataFrame:
    """Estimated distinct names per year (either sex; a name given to both counts once)."""
    est = distinct_estimate_per_group(valid_births(lines), "year", "name", "approx_names")
    return est.select("year", "approx_names")


def distinct_names_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct names recorded per year."""
    return distinct_names_approx_of(_lines(spark, data_dir))


def birth_totals_by_region_of(lines: DataFrame) -> DataFrame:
    """Births, distinct names and the most given name per region, year and sex.

    The top name has the largest total in its group; ties go to the name
    first by code point.
    """
    per_name = valid_births(lines).groupBy("region", "year", "sex", "name").agg(F.sum("count").alias("c"))
    return per_name.groupBy("region", "year", "sex").agg(
        F.sum("c").cast("bigint").alias("total"),
        F.count(F.lit(1)).alias("names"),
        F.min_by("name", F.struct((-F.col("c")).alias("neg"), F.col("name"))).alias("top_name"),
    )


def birth_totals_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Births per region, year and sex, the region taken from the file's directory."""
    return birth_totals_by_region_of(_lines(spark, data_dir))


# DuckDB: the year key of every name-file line, cut from its path.
YEAR_KEYS_SQL = """
SELECT file, line_no, substr(file, length(file) - 7, 4) AS year FROM birth_lines
"""


def year_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every name-file line with the year taken from its path."""
    return key_from_filename(_lines(spark, data_dir).select("file", "line_no"))
