"""Filters that avoid re-evaluating expensive computed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_computed(df: DataFrame, condition: Column) -> DataFrame:
    """Filter rows, evaluating the computed columns in the condition only once.

    Predicate pushdown copies a projection's expressions into the filter, so every text would be
    parsed twice. A generator that emits zero or one row filters without being pushed down.
    """
    return df.withColumn("_kept", F.explode(F.when(condition, F.lit([True])))).drop(
        "_kept"
    )


def drop_computed_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows where any of the given computed columns is null."""
    return filter_computed(df, F.least(F.lit(True), *map(F.isnotnull, columns)))
