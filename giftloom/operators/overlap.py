"""Pairwise set intersection sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SETS_PER_STRIPE = 64


def count_shared_members(
    memberships: DataFrame, set_col: str, member_col: str
) -> DataFrame:
    """Count the ``shared`` members of each overlapping pair of sets, with ``first`` < ``second``.

    Members are never paired with each other. Those that belong to exactly the same sets are
    aggregated into one weighted row, whose set list is no longer than about the square root of
    twice the output row count. Long lists are split into stripes and repartitioned before they are
    exploded.
    """
    set_lists = memberships.groupBy(member_col).agg(
        F.sort_array(F.collect_set(set_col)).alias("sets")
    )
    set_list_counts = set_lists.filter(F.size("sets") > 1).groupBy("sets").count()

    max_first_position = F.size("sets") - 1
    stripes = set_list_counts.withColumn(
        "stripe",
        F.explode(F.sequence(F.lit(1), max_first_position, F.lit(SETS_PER_STRIPE))),
    ).repartition("sets", "stripe")
    start, position = F.col("stripe"), F.col("place")
    positions = F.sequence(
        start, F.least(start + SETS_PER_STRIPE - 1, max_first_position)
    )
    overlaps = stripes.withColumn("place", F.explode(positions)).select(
        F.element_at("sets", position).alias("first"),
        F.explode(F.slice("sets", position + 1, F.size("sets"))).alias("second"),
        "count",
    )
    return overlaps.groupBy("first", "second").agg(F.sum("count").alias("shared"))
