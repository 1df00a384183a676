"""Golden cases for the splitting, trimming and validation expressions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from batchlens.functions.dates import calendar_date, compact_date
from batchlens.functions.text import (
    halve_double_spaces,
    space_tokens,
    split_on,
    strip_cr,
    to_decimal,
    to_long,
    trim_control,
    whitespace_tokens,
)


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "s string").select(expr(F.col("s")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "line,expected",
    [("to be  to", ["to", "be", "", "to"]), (" be ", ["", "be"]), ("", [""]), ("   ", []), ("a\tb c", ["a\tb", "c"])],
)
def test_space_tokens_follow_jvm_split(spark, line, expected):
    assert one(spark, space_tokens, line) == expected


@pytest.mark.parametrize(
    "line,expected",
    [("to be  to", ["to", "be", "to"]), (" be ", ["", "be"]), ("", [""]), ("   ", []), ("a\t\x0bb\f c\r", ["a", "b", "c"])],
)
def test_whitespace_tokens_follow_jvm_split(spark, line, expected):
    assert one(spark, whitespace_tokens, line) == expected


@pytest.mark.parametrize(
    "line,expected",
    [("2\tNew\tOak\t", ["2", "New", "Oak"]), ("\t\t", []), ("a\t\tb", ["a", "", "b"]), ("", [""])],
)
def test_split_on_tab_drops_trailing_empty_fields(spark, line, expected):
    assert one(spark, lambda c: split_on(c, "\t"), line) == expected


def test_strip_cr_removes_one_final_carriage_return(spark):
    assert one(spark, strip_cr, "a\r\r") == "a\r"
    assert one(spark, strip_cr, "a\rb") == "a\rb"


def test_trim_control_strips_tabs_and_controls(spark):
    assert one(spark, trim_control, "\t Mill Lane \x01") == "Mill Lane"


def test_halve_double_spaces_is_single_pass(spark):
    assert one(spark, halve_double_spaces, "a  b   c    d") == "a b  c  d"


@pytest.mark.parametrize(
    "text,expected",
    [("02", 2), (" 12", 12), ("+5", 5), ("-7", -7), ("ord-1", None), ("1.0", None), ("99999999999999999999", None)],
)
def test_to_long(spark, text, expected):
    assert one(spark, to_long, text) == expected


def test_to_decimal_rounds_half_up(spark):
    assert str(one(spark, to_decimal, "12.345")) == "12.35"
    assert one(spark, to_decimal, "N/A") is None


def test_calendar_date_rejects_impossible_dates(spark):
    df = spark.createDataFrame([("2019", "3", "7"), ("2019", "02", "30"), ("2020", "2", "29"), ("x", "1", "1")], "y string, m string, d string")
    out = [r[0] for r in df.select(calendar_date(F.col("y"), F.col("m"), F.col("d"))).collect()]
    assert [str(x) if x else None for x in out] == ["2019-03-07", None, "2020-02-29", None]


def test_compact_date(spark):
    assert str(one(spark, compact_date, "20000101")) == "2000-01-01"
    assert one(spark, compact_date, "20001301") is None
