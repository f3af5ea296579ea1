"""Column expressions for validating and summing amounts and checking fundraising goals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tolerance for comparing sums of doubles, so that results do not depend on summation order.
HALF_CENT = 0.005


def is_finite(number: Column) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")


def is_finite_positive(number: Column) -> Column:
    """Check whether a number is finite and positive, as a valid goal or donation must be."""
    return (number > 0) & (number < float("inf"))


def finite_amount() -> Column:
    """Return the donation amount without currency conversion, or null if it is not finite."""
    return F.when(is_finite(F.col("amount")), F.col("amount"))


def usd_amount() -> Column:
    """Return the finite donation amount if its currency is exactly ``USD``, otherwise null."""
    return F.when(F.col("currencycode") == "USD", finite_amount())


def sum_or_zero(values: Column | str) -> Column:
    """Sum the values, returning 0 when there are no non-null values."""
    return F.coalesce(F.sum(values), F.lit(0))


def meets_goal(raised: Column, goal: Column) -> Column:
    """Check whether ``raised`` meets the goal; null unless the goal is finite and positive."""
    return F.when(is_finite_positive(goal), raised >= goal - HALF_CENT)
