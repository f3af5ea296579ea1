"""Crosswalks from raw values to cleaned values, one per cleaning rule."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftloom.functions import cleaning
from giftloom.functions.dates import date_in_zone
from giftloom.plans.checks import key_counts
from giftloom.plans.curated import get_cleaning_rule
from giftloom.plans.dataset import Dataset


def build_crosswalk(dataset: Dataset, rule: Callable[[Column], Column]) -> DataFrame:
    """Count and clean each distinct ``raw_value`` in the columns that use ``rule``."""
    value_dfs = []
    for table_name, raw_df in dataset.raw_tables.items():
        columns = [name for name in raw_df.columns if get_cleaning_rule(name) is rule]
        if columns:
            values = raw_df.unpivot([], columns, "column_name", "raw_value")
            value_dfs.append(values.select(F.lit(table_name).alias("table_name"), "*"))
    values = reduce(DataFrame.unionByName, value_dfs)
    return key_counts(values, values.columns).withColumn(
        "cleaned_value", rule(F.col("raw_value"))
    )


def clean_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crosswalk for text values; only empty strings and ``nan`` become null."""
    return build_crosswalk(Dataset(spark, data_dir), cleaning.clean_text)


def clean_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crosswalk for fund IDs."""
    return build_crosswalk(Dataset(spark, data_dir), cleaning.clean_id)


def parse_booleans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crosswalk for boolean flags."""
    return build_crosswalk(Dataset(spark, data_dir), cleaning.parse_flag)


def parse_doubles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crosswalk for monetary amounts."""
    return build_crosswalk(Dataset(spark, data_dir), cleaning.parse_double)


def parse_bigints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crosswalk for counts and row indexes."""
    return build_crosswalk(Dataset(spark, data_dir), cleaning.parse_integer)


def parse_date_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crosswalk for launch dates."""
    return build_crosswalk(Dataset(spark, data_dir), cleaning.parse_date_prefix)


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crosswalk for donation timestamps."""
    return build_crosswalk(Dataset(spark, data_dir), cleaning.parse_instant)


def timestamp_to_date(
    spark: SparkSession, data_dir: str, zone: str = "UTC"
) -> DataFrame:
    """Count donations by the date in the raw timestamp and the converted date in ``zone``."""
    created_at = F.col("created_at")
    dates = Dataset(spark, data_dir).raw_donations.select(
        cleaning.parse_date_prefix(created_at).alias("written_date"),
        date_in_zone(cleaning.parse_instant(created_at), zone).alias("donation_date"),
    )
    return key_counts(dates, dates.columns)
