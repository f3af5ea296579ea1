"""Parse scraped text into typed values. Invalid values become null instead of raising.

Spark's casts are more permissive than these rules (``1d`` as a number, ``2019`` as a date, ``yes``
as a boolean), so each cast is guarded by a format check. No rule depends on the session time zone
or ANSI mode.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
_YEAR = r"(?!0000)\d\d\d\d"

# Enumerate the case variants of "nan" to avoid lowercasing long text just for the comparison.
_ABSENT_MARKERS = ["", *map("".join, product("nN", "aA", "nN"))]


def _matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches, ignoring surrounding ASCII whitespace."""
    return text.rlike(rf"\A\s*(?:{pattern})\s*\z")


def is_absent(text: Column) -> Column:
    """Check whether the text is null, empty or ``nan`` (case-insensitive)."""
    return text.isNull() | text.isin(_ABSENT_MARKERS)


def clean_text(text: Column) -> Column:
    """Convert empty strings and ``nan`` to null, leaving other values unchanged and untrimmed."""
    return F.when(~text.isin(_ABSENT_MARKERS), text)


def clean_id(text: Column) -> Column:
    """Parse an ASCII-digit ID, keeping leading zeros and dropping a zero fraction like ``.0``."""
    return F.when(text.rlike(r"\A\d+(?:\.0+)?\z"), F.substring_index(text, ".", 1))


def parse_flag(text: Column) -> Column:
    """Parse exactly ``true`` or ``false`` (case-insensitive). Common spellings skip the regex."""
    fast_path = F.when(text == "False", False).when(text == "True", True)
    return fast_path.when(text.rlike(r"\A(?i:true|false)\z"), text.try_cast("boolean"))


def parse_double(text: Column) -> Column:
    """Parse decimal or scientific notation, infinity, or ``nan`` (as NaN rather than null)."""
    is_number = _matches_pattern(text, rf"{_DECIMAL}|[+-]?(?i:inf|infinity)")
    is_nan = _matches_pattern(text, r"[+-]?(?i:nan)")
    return F.when(is_number, text.try_cast("double")).when(is_nan, float("nan"))


def parse_integer(text: Column) -> Column:
    """Parse decimal or scientific notation as an exact bigint, rounding half away from zero."""
    # Check the magnitude first, since the decimal cast would expand arbitrarily large exponents.
    magnitude = F.abs(text.try_cast("double"))
    rounded = text.try_cast("decimal(38,0)").try_cast("bigint")
    nearest = F.when(magnitude < 0.1, 0).when(magnitude < 1e19, rounded)
    is_digits = text.rlike(r"\A\d{1,18}\z")
    return F.when(is_digits, text.try_cast("bigint")).when(
        _matches_pattern(text, _DECIMAL), nearest
    )


def parse_date_prefix(text: Column) -> Column:
    """Parse the first ten characters as a date, ignoring any trailing time and offset."""
    prefix = F.substring(text, 1, 10)
    is_date = _matches_pattern(prefix, rf"{_YEAR}([-/])\d\d?\1\d\d?")
    return F.when(is_date, F.replace(prefix, F.lit("/"), F.lit("-")).try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Parse a timestamp: a date, ``T`` or a space, a time in whole seconds and a signed offset."""
    is_instant = _matches_pattern(
        text, rf"{_YEAR}-\d\d?-\d\d?[T ]\d\d?:\d\d?:\d\d?[+-]\d\d(?::?\d\d)?"
    )
    return F.when(is_instant, text.try_cast("timestamp"))
