"""Validation stage: compute data quality metrics for the stored curated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from giftloom.jobs.build import Build
from giftloom.jobs.curate import write_curated
from giftloom.plans.checks import build_quality_report
from giftloom.plans.curated import cleaned_columns
from giftloom.plans.dataset import Dataset
from giftloom.plans.membership import with_event_id
from giftloom.schemas import CURATED_TABLES, REPORT_SCHEMA
from giftloom.sources.filesystem import require_paths
from giftloom.sources.json_log import utc_now
from giftloom.sources.tables import create_small_dataframe


def validate(build: Build) -> dict[str, int]:
    """Log and return data quality metrics. Only a missing or incomplete layer raises an error."""
    require_paths(
        build.spark, "curated tables", *map(build.curated_path, CURATED_TABLES)
    )
    tables = build.tables()
    report_df = build_quality_report(
        tables.donations, tables.fundraisers, tables.texts, tables.links
    )
    with build.progress.stage("validate"):
        checks = dict(report_df.collect())
        build.write_log("validation_report", created_at=utc_now(), checks=checks)
    return checks


def checks_to_dataframe(spark: SparkSession, checks: dict[str, int]) -> DataFrame:
    """Convert the metrics returned by :func:`validate` to a DataFrame."""
    return create_small_dataframe(spark, sorted(checks.items()), REPORT_SCHEMA)


def validation_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the curated tables and count rows, missing values, duplicate keys and orphans."""
    build = Build(spark, out_dir)
    dataset = Dataset(spark, data_dir)
    write_curated(
        build, dataset.raw_donations, dataset.raw_fundraisers, dataset.listed_ids
    )
    return checks_to_dataframe(spark, validate(build))


def validation_before_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the checks on cleaned rows before deduplication to expose bad keys hidden by curation."""
    dataset = Dataset(spark, data_dir)
    fund_ids_df = dataset.raw_fundraisers.select(*cleaned_columns(["fund_id"]))
    return build_quality_report(
        dataset.donations, fund_ids_df, fund_ids_df, with_event_id(dataset.listed_ids)
    )
