"""Exact order statistics per group, without collecting a group's values on a single node."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftloom.operators.sequences import apply_group_windows
from giftloom.sources.workspace import materialize


def rank_values(df: DataFrame, key: Sequence[str], value: Column) -> DataFrame:
    """Return one row per key and distinct non-null ``value``, with its rank range in the group.

    ``copies`` is the value's frequency, ``below`` is the number of rows with a smaller value and
    ``size`` is the group's total count of non-null values.
    """
    value_counts = (
        df.withColumn("value", value)
        .groupBy(*key, "value")
        .agg(F.count("value").alias("copies"))
        .filter("copies > 0")
    )
    return rank_counts(materialize(value_counts), key)


def rank_counts(value_counts: DataFrame, key: Sequence[str]) -> DataFrame:
    """Like :func:`rank_values`, for a materialized table of ``copies`` per key and ``value``."""
    before = {"below": F.col("copies")}
    overall = {"size": F.col("copies")}
    return apply_group_windows(
        value_counts, key, ["value"], lambda groups: groups.sums(before, overall)
    )


def _contains_rank(rank: Column) -> Column:
    return (F.col("below") < rank) & (rank <= F.col("below") + F.col("copies"))


def median(ranked: DataFrame, key: Sequence[str], output_col: str) -> DataFrame:
    """Compute each group's median from :func:`rank_values`, averaging the middle two if needed."""
    is_middle = _contains_rank(F.expr("(size + 1) div 2")) | _contains_rank(
        F.expr("size div 2 + 1")
    )
    midpoint = F.min("value") / 2 + F.max("value") / 2
    return ranked.filter(is_middle).groupBy(*key).agg(midpoint.alias(output_col))


def permille(
    ranked: DataFrame, key: Sequence[str], thousandths: int, output_col: str
) -> DataFrame:
    """Return each group's ``thousandths / 1000`` quantile, using the nearest-rank method."""
    rank = F.expr(f"(size * {thousandths:d} + 999) div 1000")
    return ranked.filter(_contains_rank(rank)).select(
        *key, F.col("value").alias(output_col)
    )
