"""Top-N rows per group.

Spark rewrites a filter on ``row_number`` into a limit that each map task applies before the
shuffle, so even a heavily skewed group sends only a few rows per task to its reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, without filling its nulls from other rows."""
    return top_per_key(df, key, order, 1, "_rank").drop("_rank")
