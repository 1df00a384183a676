"""Column-level building blocks: splitting, trimming, validation and dates."""

from batchlens.functions.dates import calendar_date, compact_date, epoch_day, utc_month, utc_wall_clock
from batchlens.functions.text import (
    field,
    halve_double_spaces,
    java_split,
    matches,
    non_empty,
    space_tokens,
    split_on,
    strip_cr,
    to_decimal,
    to_double,
    to_int,
    to_long,
    trim_control,
    whitespace_tokens,
)

__all__ = [
    "calendar_date",
    "compact_date",
    "epoch_day",
    "field",
    "halve_double_spaces",
    "java_split",
    "matches",
    "non_empty",
    "space_tokens",
    "split_on",
    "strip_cr",
    "to_decimal",
    "to_double",
    "to_int",
    "to_long",
    "trim_control",
    "utc_month",
    "utc_wall_clock",
    "whitespace_tokens",
]
