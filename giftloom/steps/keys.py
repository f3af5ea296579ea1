"""Intermediate steps of fundraiser key deduplication and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftloom.operators.ranking import first_per_key
from giftloom.plans import checks, curated
from giftloom.plans.dataset import Dataset
from giftloom.schemas import INDEX, PAGE_COLUMNS


def numeric_index_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort scrapes by numeric export index (``9`` before ``10``), with unparseable indexes last."""
    scrapes = Dataset(spark, data_dir).raw_fundraisers.select(
        INDEX,
        curated.cleaned(INDEX).alias("source_index"),
        *curated.cleaned_columns(["fund_id"]),
    )
    return scrapes.orderBy(*curated.scrape_order([INDEX, "fund_id"]))


def first_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first raw row for each fundraiser, before its values are cleaned."""
    scrapes = curated.get_valid_scrapes(Dataset(spark, data_dir).raw_fundraisers)
    return first_per_key(
        scrapes, ["fund_id"], curated.scrape_order([*PAGE_COLUMNS, INDEX])
    )


def survivor_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained row index and the number of dropped duplicates per valid fund ID."""
    scrapes = curated.get_valid_scrapes(Dataset(spark, data_dir).raw_fundraisers)
    deduplicated = first_per_key(scrapes, ["fund_id"], curated.scrape_order([]))
    dropped_counts = scrapes.groupBy("fund_id").agg(
        (F.count("*") - 1).alias("dropped_rows")
    )
    kept_indexes = deduplicated.select(
        "fund_id", F.col("source_index").alias("kept_index")
    )
    return kept_indexes.join(dropped_counts, "fund_id")


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned fund IDs, including null, that occur in multiple raw fundraiser rows."""
    keys = Dataset(spark, data_dir).raw_fundraisers.select(
        *curated.cleaned_columns(["fund_id"])
    )
    return checks.key_counts(keys, ["fund_id"]).filter("row_count > 1")


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct non-null fund IDs that received a donation."""
    return Dataset(spark, data_dir).donations.select("fund_id").distinct().dropna()


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fund IDs that have donations but are missing from the fundraiser dimension."""
    dimension = Dataset(spark, data_dir).fundraisers
    return checks.find_orphan_funds(distinct_keys(spark, data_dir), dimension)


def null_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return donations whose ``fund_id`` join key is null after cleaning."""
    return Dataset(spark, data_dir).donations.filter(F.isnull("fund_id"))
