"""Generic record parsers and filters for delimited, fixed-width and padded text.

These are the reusable steps the feed jobs are built from: pick fields by
position and type them, cut fixed-width fields, take a key from a file name,
tokenize, and keep records by field count or drop sentinel values. All are
column expressions over a DataFrame, evaluated once per row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.functions.text import (
    field,
    halve_double_spaces,
    java_split,
    split_on,
    strip_cr,
    to_double,
    to_int,
    to_long,
    trim_control,
)
from batchlens.operators.compute import with_columns_once

_CASTS = {
    "string": lambda c: c,
    "int": lambda c: to_int(c),
    "bigint": lambda c: to_long(c),
    "long": lambda c: to_long(c),
    "double": lambda c: to_double(trim_control(c)),
}


def _typed(c: Column, type_name: str) -> Column:
    if type_name not in _CASTS:
        raise ValueError(f"unsupported field type {type_name!r}")
    return _CASTS[type_name](c)


def parse_delimited(
    df: DataFrame,
    sep: str,
    spec: Mapping[str, tuple[int, str]],
    line: str = "line",
    fields_as: str = "fields",
) -> DataFrame:
    """Split ``line`` on ``sep`` and pick typed fields by zero-based position.

    ``spec`` maps an output name to ``(index, type)`` with type ``string``,
    ``int``, ``bigint`` or ``double``. There is no quoting; extra fields are
    ignored; a missing field or text of the wrong type gives null. A trailing
    carriage return is removed first. The split fields stay in ``fields_as``
    for field-count checks.
    """
    split = with_columns_once(df, {fields_as: split_on(strip_cr(line), sep)})
    f = F.col(fields_as)
    return split.select("*", *[_typed(field(f, i), t).alias(name) for name, (i, t) in spec.items()])


def parse_fixed_width(df: DataFrame, spec: Mapping[str, tuple[int, int | None, str]], line: str = "line") -> DataFrame:
    """Cut fields by zero-based ``[start, end)`` offsets (``end`` None runs to the end)."""
    base = with_columns_once(df, {"_text": strip_cr(line)})
    t = F.col("_text")
    cols = []
    for name, (start, end, type_name) in spec.items():
        length = (end - start) if end is not None else (1 << 30)
        raw = F.substring(t, start + 1, length)
        typed = raw if type_name == "string" else _typed_untrimmed(raw, type_name)
        cols.append(typed.alias(name))
    return base.select("*", *cols).drop("_text")


def _typed_untrimmed(c: Column, type_name: str) -> Column:
    if type_name == "int":
        return to_int(c, trim=False)
    return _typed(c, type_name)


def parse_space_padded(df: DataFrame, line: str = "line", fields_as: str = "fields") -> DataFrame:
    """Trim, turn each pair of spaces into one in a single pass, split on single spaces.

    Runs of three or more spaces therefore leave empty fields.
    """
    return with_columns_once(df, {fields_as: java_split(halve_double_spaces(trim_control(line)), " ")})


def key_from_filename(df: DataFrame, path: str = "file", start: int = -8, length: int = 4, key: str = "year") -> DataFrame:
    """A key cut from the path: by default the four characters before a four-character extension."""
    return df.withColumn(key, F.substring(F.col(path), start, length))


def tokenize(df: DataFrame, col: str = "line", pattern: str = " ", word: str = "word", keep_empty: bool = True) -> DataFrame:
    """One row per token of ``col`` split on the regular expression ``pattern``."""
    toks = java_split(strip_cr(col), pattern)
    if not keep_empty:
        toks = F.filter(toks, lambda t: t != "")
    keep = [c for c in df.columns if c != col]
    return df.select(*keep, F.explode(toks).alias(word))


def filter_field_count(df: DataFrame, exactly: int | None = None, at_least: int | None = None, fields: str = "fields") -> DataFrame:
    """Keep records with exactly or at least the given number of fields."""
    n = F.size(F.col(fields))
    if exactly is not None:
        df = df.where(n == exactly)
    if at_least is not None:
        df = df.where(n >= at_least)
    return df


def filter_sentinels(df: DataFrame, sentinels: Mapping[str, Sequence[str]]) -> DataFrame:
    """Drop rows whose text column equals one of its sentinel strings (compared as text)."""
    for col, values in sentinels.items():
        df = df.where(~F.coalesce(F.col(col).isin(*values), F.lit(False)))
    return df


def labeled_features(df: DataFrame, fields: str = "fields", drop: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """``label`` (the last field) and ``features`` (the other fields but ``drop``, as doubles).

    No scaling. A feature that is not a number gives null inside the array.
    """
    f = F.col(fields)
    keep = F.filter(F.slice(f, 1, F.size(f) - 1), lambda x, i: ~i.isin(*drop))
    return df.select(
        "*",
        F.try_element_at(f, F.lit(-1)).alias("label"),
        F.transform(keep, lambda x: to_double(x)).alias("features"),
    )
