"""Column expressions for raw text records.

Every helper takes and returns a ``Column`` and is built only from built-in
Spark SQL functions, so it stays inside whole-stage code generation.

The splitting rule follows ``java.lang.String.split``: trailing empty fields
are dropped, leading and inner empty fields are kept, an empty input gives one
empty field and an input made only of separators gives no field at all.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace as matched by the JVM's \s class: space, tab, newline,
# vertical tab, form feed and carriage return.
ASCII_WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"

# An optionally signed run of decimal digits.
INTEGER_PATTERN = "^[+-]?[0-9]+$"
# Digits only: a non-negative integer without a sign.
UNSIGNED_PATTERN = "^[0-9]+$"
# A decimal number with an optional minus sign: 12.30, 20, -5.5.
DECIMAL_PATTERN = "^-?[0-9]+(\\.[0-9]+)?$"
# A floating-point literal: optional sign, digits with an optional fraction,
# optional exponent.
NUMBER_PATTERN = "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(c: Column | str) -> Column:
    """Remove one carriage return at the very end of a line."""
    return F.regexp_replace(_col(c), "\\r\\z", "")


def trim_control(c: Column | str) -> Column:
    """Strip every character up to U+0020 (spaces, tabs, controls) from both ends."""
    return F.regexp_replace(_col(c), "^[\\x00-\\x20]+|[\\x00-\\x20]+\\z", "")


def java_split(c: Column | str, pattern: str) -> Column:
    """Split on a regular expression the way the JVM's ``String.split`` does.

    ``pattern`` is a Java regular expression. Trailing empty fields are
    removed; ``''`` gives ``['']`` and a string of separators gives ``[]``.
    """
    s = _col(c)
    stripped = F.regexp_replace(s, f"(?:{pattern})+\\z", "")
    return (
        F.when(s == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern))
    )


def split_on(c: Column | str, sep: str) -> Column:
    """``java_split`` on a literal separator such as ``','`` or ``'\\t'``."""
    return java_split(c, re.escape(sep) if sep not in ("\t",) else "\\t")


def space_tokens(c: Column | str) -> Column:
    """Tokens separated by the single character U+0020."""
    return java_split(c, " ")


def whitespace_tokens(c: Column | str) -> Column:
    """Tokens separated by runs of ASCII whitespace."""
    return java_split(c, ASCII_WHITESPACE + "+")


def non_empty(tokens: Column) -> Column:
    """Drop empty strings from an array of tokens."""
    return F.filter(tokens, lambda t: t != "")


def halve_double_spaces(c: Column | str) -> Column:
    """Replace each pair of spaces by one in a single left-to-right pass."""
    return F.replace(_col(c), F.lit("  "), F.lit(" "))


def field(fields: Column, index: int) -> Column:
    """Zero-based element of a split line, null when the line is too short."""
    return F.try_element_at(fields, F.lit(index + 1))


def matches(c: Column | str, pattern: str) -> Column:
    """True when the text matches ``pattern``; false (not null) for null text."""
    return F.coalesce(_col(c).rlike(pattern), F.lit(False))


def to_long(c: Column | str) -> Column:
    """Trimmed, optionally signed integer text as a 64-bit value, else null.

    Leading zeros are accepted (``02`` is 2); overflow gives null.
    """
    t = trim_control(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def to_int(c: Column | str, *, trim: bool = True) -> Column:
    """Optionally signed integer text as a 32-bit value, else null."""
    t = trim_control(c) if trim else _col(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def to_double(c: Column | str) -> Column:
    """Numeric text (``1``, ``-2.5``, ``1e3``) as a double, else null."""
    t = _col(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def to_decimal(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Trimmed decimal text rounded half up to ``scale`` places, else null."""
    t = trim_control(c)
    exact = t.try_cast("decimal(38,10)")
    return F.when(t.rlike(DECIMAL_PATTERN), F.round(exact, scale).try_cast(f"decimal({precision},{scale})"))


def path_segment_after(path: Column | str, prefix: str) -> Column:
    """The path segment that follows ``prefix/`` (``names/R01/x`` gives ``R01``)."""
    return F.regexp_extract(_col(path), f"(?:^|/){re.escape(prefix)}/([^/]+)", 1)


def file_stem(path: Column | str) -> Column:
    """Last path segment without its extension."""
    return F.regexp_extract(_col(path), "([^/]+?)(?:\\.[^./]*)?$", 1)
