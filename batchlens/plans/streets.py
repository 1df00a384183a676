"""Address lines to a typed table with a declared, non-nullable schema.

Input: ``street_lines`` (``file, line_no, line``) of ``id,street`` text. A
line needs two or more comma fields (extra fields are ignored) and an integer
id after trimming; the street is field 1 with characters up to U+0020 removed
from both ends. Repeated ids all stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchlens.functions.text import field, split_on, strip_cr, to_long, trim_control
from batchlens.operators.compute import with_columns_once
from batchlens.sources.lines import read_table

TABLE = "street_lines"

ADDRESS_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType(), nullable=False), T.StructField("street", T.StringType(), nullable=False)]
)

_PARSE_SQL = r"""
WITH l AS (SELECT file, regexp_replace(line, '\r$', '') AS s FROM street_lines),
f AS (
  SELECT file, CASE WHEN s = '' THEN ['']
                    WHEN regexp_replace(s, ',+$', '') = '' THEN []::VARCHAR[]
                    ELSE string_split(regexp_replace(s, ',+$', ''), ',') END AS p
  FROM l),
a AS (
  SELECT file, CAST(regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) AS id,
         regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS street
  FROM f
  WHERE len(p) >= 2 AND regexp_matches(regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]{1,18}$'))
"""

# DuckDB: id and trimmed street of every line with two fields and an integer id.
TYPED_ADDRESS_TABLE_SQL = _PARSE_SQL + "SELECT id, street FROM a"


def _placeholder(dtype: T.DataType):
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)):
        return F.lit(0).cast(dtype)
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    raise TypeError(f"no non-null placeholder for {dtype.simpleString()}")


def with_declared_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``, names, types and nullability included.

    Rows with a null in a non-nullable field are removed first. The surviving
    values are then wrapped in ``coalesce`` with a typed constant that can no
    longer apply, which makes the analyzer see the column as non-nullable, so
    the result's schema equals the declared one.
    """
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    projected = df.select(*cols)
    required = [f for f in schema.fields if not f.nullable]
    for f in required:
        projected = projected.where(F.col(f.name).isNotNull())
    projected = projected.select(
        *[
            F.col(f.name) if f.nullable else F.coalesce(F.col(f.name), _placeholder(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )
    out = projected.to(schema)
    if out.schema != schema:
        raise ValueError(f"schema mismatch: {out.schema.simpleString()} vs {schema.simpleString()}")
    return out


def valid_addresses(lines: DataFrame) -> DataFrame:
    """``file, id, street`` of every line that parses."""
    split = with_columns_once(lines.select("file", "line"), {"f": split_on(strip_cr("line"), ",")})
    id_, street = to_long(field(F.col("f"), 0)), trim_control(field(F.col("f"), 1))
    return split.where(F.size("f") >= 2).select("file", id_.alias("id"), street.alias("street")).where("id is not null")


def typed_address_table_of(lines: DataFrame) -> DataFrame:
    """``id bigint not null, street string not null`` for every line that parses."""
    return with_declared_schema(valid_addresses(lines), ADDRESS_SCHEMA)


def typed_address_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn ``id,street`` text lines into a typed table with a non-null schema."""
    return typed_address_table_of(read_table(spark, data_dir, TABLE))
