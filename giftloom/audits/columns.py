"""Column-level profiles of the raw tables. Each profile scans a table once."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftloom.functions.cleaning import is_absent, parse_double
from giftloom.functions.money import is_finite
from giftloom.functions.sketches import build_hll_sketch
from giftloom.operators.intervals import find_missing_ranges
from giftloom.plans.curated import CLEANING_RULES, cleaned
from giftloom.plans.dataset import Dataset
from giftloom.schemas import INDEX


def is_rejected(name: str) -> Column:
    """Check whether a raw value is present but is cleaned to null, NaN or infinity."""
    if name not in CLEANING_RULES:
        return F.lit(False)
    value = cleaned(name)
    is_usable = (
        is_finite(value) if CLEANING_RULES[name] is parse_double else value.isNotNull()
    )
    return ~is_absent(F.col(name)) & ~is_usable.eqNullSafe(True)


def _aggregate_per_column(
    raw: DataFrame, build_metrics: Callable[[str], Mapping[str, Column]]
) -> DataFrame:
    """Aggregate all columns in a single pass, returning one row of metrics per column."""
    metric_structs = [
        F.struct(
            F.lit(column).alias("column_name"),
            *(metric.alias(name) for name, metric in build_metrics(column).items()),
        )
        for column in raw.columns
    ]
    return raw.agg(F.array(*metric_structs).alias("columns")).select(
        F.inline("columns")
    )


def cleaning_losses(raw: DataFrame) -> DataFrame:
    """Count the values in each column that are absent, rejected by cleaning, or usable."""
    counts = _aggregate_per_column(
        raw,
        lambda name: {
            "row_count": F.count("*"),
            "absent": F.count_if(is_absent(F.col(name))),
            "rejected": F.count_if(is_rejected(name)),
        },
    )
    return counts.withColumn("usable", F.expr("row_count - absent - rejected"))


def rejected_shapes(raw: DataFrame) -> DataFrame:
    """Group rejected values by ``shape``, masking letter runs as ``a`` and digit runs as ``9``."""
    typed_columns = [name for name in raw.columns if name in CLEANING_RULES]
    rejected = raw.select(
        *(F.when(is_rejected(name), F.col(name)).alias(name) for name in typed_columns)
    )
    values = rejected.unpivot([], typed_columns, "column_name", "value").dropna()
    shape = F.regexp_replace(F.regexp_replace("value", "[A-Za-z]+", "a"), "[0-9]+", "9")
    return values.groupBy("column_name", shape.alias("shape")).agg(
        F.count("*").alias("value_count"),
        F.count_distinct("value").alias("distinct_values"),
        F.min("value").alias("example"),
    )


def index_gaps(raw: DataFrame) -> DataFrame:
    """Find ranges of missing row numbers between a table's minimum and maximum index."""
    gaps = find_missing_ranges(raw.select(cleaned(INDEX).alias("index")), "index")
    return gaps.withColumn("missing_rows", F.expr("gap_end - gap_start + 1"))


def estimated_cardinalities(raw: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count."""
    return _aggregate_per_column(
        raw,
        lambda name: {
            "value_count": F.count(name),
            "approx_distinct": F.hll_sketch_estimate(build_hll_sketch(F.col(name))),
        },
    )


def _profile_raw_tables(
    dataset: Dataset, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    profiles = [
        profile_fn(raw).select(F.lit(name).alias("table_name"), "*")
        for name, raw in dataset.raw_tables.items()
    ]
    return reduce(DataFrame.unionByName, profiles)


def cleaning_loss_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many values in each raw column remain usable after cleaning."""
    return _profile_raw_tables(Dataset(spark, data_dir), cleaning_losses)


def rejected_value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group rejected values by format to show which repair would recover the most."""
    return _profile_raw_tables(Dataset(spark, data_dir), rejected_shapes)


def source_index_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in export row numbers, which indicate dropped rows or missing files."""
    return _profile_raw_tables(Dataset(spark, data_dir), index_gaps)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each raw column's cardinality as a quick check of key and categorical columns."""
    return _profile_raw_tables(Dataset(spark, data_dir), estimated_cardinalities)
