"""Bounded-size sketches for approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_PRECISION = 14


def build_hll_sketch(values: Column) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch that can be stored and merged."""
    # Hash the values first, because the sketch ignores empty strings.
    return F.hll_sketch_agg(
        F.when(values.isNotNull(), F.xxhash64(values)), HLL_PRECISION
    )
