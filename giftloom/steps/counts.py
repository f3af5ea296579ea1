"""Individual data quality counts, for revalidating a build without running the full report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftloom.plans.checks import aggregate_checks, build_quality_report
from giftloom.plans.dataset import Dataset
from giftloom.schemas import CURATED_TABLES


def _run_checks(spark: SparkSession, data_dir: str, *check_names: str) -> DataFrame:
    """Run only the named checks from the validation report."""
    dataset = Dataset(spark, data_dir)
    return build_quality_report(
        dataset.donations,
        dataset.fundraisers,
        dataset.texts,
        dataset.links,
        only=check_names,
    )


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each curated table."""
    return _run_checks(spark, data_dir, *(f"{table}_rows" for table in CURATED_TABLES))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column of the fact table, not just the required ones."""
    donations_df = Dataset(spark, data_dir).donations
    count_exprs = {
        f"donations_missing_{name}": F.count_if(F.isnull(name))
        for name in donations_df.columns
    }
    return aggregate_checks(donations_df, count_exprs)


def fact_donations_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the donations fact table."""
    return _run_checks(spark, data_dir, "fact_donations_rows")


def dim_fundraisers_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the fundraiser dimension."""
    return _run_checks(spark, data_dir, "dim_fundraisers_rows")


def fundraiser_text_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the fundraiser text table."""
    return _run_checks(spark, data_dir, "fundraiser_text_rows")


def event_membership_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the membership rows linking events to fundraisers."""
    return _run_checks(spark, data_dir, "event_membership_rows")


def duplicate_event_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the event memberships that have duplicates."""
    return _run_checks(spark, data_dir, "duplicate_event_memberships")


def donations_missing_fund_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the donations with a missing fund ID."""
    return _run_checks(spark, data_dir, "donations_missing_fund_id")


def donations_missing_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the donations with a missing amount."""
    return _run_checks(spark, data_dir, "donations_missing_amount")


def donations_missing_created_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the donations with a missing creation timestamp."""
    return _run_checks(spark, data_dir, "donations_missing_created_at")


def fundraisers_missing_fund_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fundraiser dimension rows with a missing fund ID."""
    return _run_checks(spark, data_dir, "fundraisers_missing_fund_id")


def fundraiser_ids_with_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fund IDs that are duplicated in the fundraiser dimension."""
    return _run_checks(spark, data_dir, "fundraiser_ids_with_duplicates")


def donation_funds_without_fundraiser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fund IDs in donations that have no match in the fundraiser dimension."""
    return _run_checks(spark, data_dir, "donation_funds_without_fundraiser")
