"""Gap detection for integer sequences and gap filling for daily time series."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ranges are compared within blocks of 2**21 integers, then within groups of 2**21 blocks, etc.
_BLOCK_SHIFTS = (21, 42, 63)


def _find_present_ranges(df: DataFrame, column: str) -> DataFrame:
    """Return inclusive ranges (``low``, ``high``) covering the column's non-negative integers.

    Values are packed into 64-bit bitmaps before the shuffle, which reduces the shuffled data by
    about 64x for a dense column.
    """
    bitmaps = (
        df.select(F.col(column).alias("n"))
        .groupBy(F.expr("n & -64").alias("base"))
        .agg(F.expr("bit_or(IF(n >= 0, shiftleft(1L, int(n & 63)), 0))").alias("bits"))
    )
    range_starts = (
        bitmaps.withColumn("start", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .filter("getbit(bits & ~shiftleft(bits, 1), start) = 1")
        .selectExpr("base + start AS low", "shiftrightunsigned(bits, start) AS rest")
    )
    # Adding 1 clears exactly the trailing set bits. It overflows only for a run of length 63.
    length = F.expr("coalesce(bit_count(rest & ~try_add(rest, 1)), 63)")
    return range_starts.select("low", (F.col("low") + (length - 1)).alias("high"))


def find_missing_ranges(df: DataFrame, column: str) -> DataFrame:
    """Return the gaps (``gap_start``, ``gap_end``) between a column's non-negative integers.

    Each level finds the gaps within its blocks and passes only each block's min and max to the
    next, so the block size bounds every window partition.
    """
    ranges = _find_present_ranges(df, column)
    gaps_by_level = []
    for shift in _BLOCK_SHIFTS:
        ranges = ranges.withColumn("block", F.shiftright("low", shift)).repartition(
            "block"
        )
        previous_high = F.lag("high").over(Window.partitionBy("block").orderBy("low"))
        gaps_by_level.append(ranges.select(previous_high + 1, F.col("low") - 1))
        ranges = ranges.groupBy("block").agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    gaps = reduce(DataFrame.union, gaps_by_level).toDF("gap_start", "gap_end")
    return gaps.filter("gap_start <= gap_end")


def fill_missing_days(
    daily: DataFrame, key: Sequence[str], date_col: str, zero_fill_cols: Sequence[str]
) -> DataFrame:
    """Fill the date gaps between each key's rows, flagging added rows with ``is_quiet``.

    In added rows, ``zero_fill_cols`` are 0 and the other columns are forward-filled. ``daily`` must
    have at most one row per key and date, so the date range bounds each window partition.
    """
    day = F.col(date_col)
    next_day = F.lead(day).over(Window.partitionBy(*key).orderBy(day))
    filled = daily.withColumn(
        "_days", F.coalesce(F.datediff(next_day, day), F.lit(1))
    ).withColumn("_offset", F.explode(F.sequence(F.lit(0), F.col("_days") - 1)))
    is_gap_day = F.col("_offset") > 0
    zero_filled = {
        name: F.when(is_gap_day, 0).otherwise(F.col(name)) for name in zero_fill_cols
    }
    columns = {
        date_col: F.date_add(day, "_offset"),
        "is_quiet": is_gap_day,
        **zero_filled,
    }
    return filled.withColumns(columns).drop("_days", "_offset")
