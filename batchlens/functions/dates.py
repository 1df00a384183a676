"""Date and time expressions for text-sliced calendar fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from batchlens.functions.text import UNSIGNED_PATTERN, trim_control


def calendar_date(year: Column, month: Column, day: Column) -> Column:
    """A real calendar date from integer text fields, else null.

    Each field must be digits; month and day may or may not be zero padded.
    Impossible dates such as February 30 give null instead of failing.
    """
    ok = year.rlike(UNSIGNED_PATTERN) & month.rlike(UNSIGNED_PATTERN) & day.rlike(UNSIGNED_PATTERN)
    y, m, d = year.try_cast("int"), month.try_cast("int"), day.try_cast("int")
    text = F.format_string("%04d-%02d-%02d", y, m, d)
    in_range = y.between(1, 9999) & m.between(1, 12) & d.between(1, 31)
    return F.when(ok & in_range, F.try_to_date(text, "yyyy-MM-dd"))


def compact_date(text: Column) -> Column:
    """A real date from ``yyyyMMdd`` text, else null."""
    t = trim_control(text)
    return F.when(t.rlike("^[0-9]{8}$"), F.try_to_date(t, "yyyyMMdd"))


def utc_wall_clock(ts: Column) -> Column:
    """A timestamp's UTC wall-clock time as ``timestamp_ntz``.

    Independent of the session time zone, so month and hour keys are UTC.
    """
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))


def utc_month(ts: Column) -> Column:
    """``yyyy-MM`` of a timestamp in UTC."""
    return F.date_format(utc_wall_clock(ts), "yyyy-MM")


def epoch_day(d: Column) -> Column:
    """Days since 1970-01-01, for range frames over dates."""
    return F.unix_date(d)


def seconds_after_midnight_utc(ts: Column, d: Column) -> Column:
    """Seconds from ``d`` at 00:00 UTC to the instant ``ts`` (fractional)."""
    return F.unix_micros(ts) / F.lit(1_000_000.0) - F.unix_date(d).cast("double") * F.lit(86400.0)
