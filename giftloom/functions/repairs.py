"""Normalize nonstandard value formats where the conversion is unambiguous.

Timestamps without an offset and IDs that lost digits to scientific notation are not repaired.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder values that scraped pages use for a missing state.
STATE_PLACEHOLDERS = ("", "N/A", "NONE")


def respell_id(text: Column) -> Column:
    """Strip surrounding whitespace and a trailing decimal point or zero fraction from an ID."""
    return F.regexp_replace(text, r"\A\s*(\d+)(?:\.0*)?\s*\z", "$1")


def respell_amount(text: Column) -> Column:
    """Strip a currency symbol and thousands separators, and convert a decimal comma to a point."""
    stripped = F.regexp_replace(text, r"\A\s*([+-]?)[$€£]?([\d.,]+)\s*\z", "$1$2")
    has_thousands = stripped.rlike(r"\A[+-]?[1-9]\d{0,2}(?:,\d{3})++(?:\.\d*)?\z")
    has_decimal_comma = stripped.rlike(r"\A[+-]?\d+,\d\d?\z")
    return (
        F.when(has_thousands, F.translate(stripped, ",", ""))
        .when(has_decimal_comma, F.translate(stripped, ",", "."))
        .otherwise(stripped)
    )


def respell_instant(text: Column) -> Column:
    """Drop fractional seconds and replace ``Z`` with a numeric offset."""
    return F.regexp_replace(
        F.regexp_replace(text, r"(:\d\d?)\.\d+", "$1"), r"Z\s*\z", "+00"
    )


def normalize_state(state: Column) -> Column:
    """Trim and uppercase a state, returning null for placeholders."""
    code = F.upper(F.trim(state))
    return F.when(~code.isin(*STATE_PLACEHOLDERS), code)
