"""Regression estimating how much more event fundraisers raise than other fundraisers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from giftloom.models.features import PAGE_FEATURES, log_raised, with_page_features
from giftloom.operators.least_squares import COEFFICIENT_SCHEMA, ordinary_least_squares
from giftloom.plans.dataset import Dataset
from giftloom.sources.tables import create_small_dataframe
from giftloom.sources.workspace import materialize


def regress_amount_raised(
    donations: DataFrame, pages: DataFrame, links: DataFrame
) -> DataFrame:
    """Regress log dollars raised on log goal, log story length and listing status."""
    fundraisers = with_page_features(pages, links).join(
        log_raised(donations), "fund_id", "left"
    )
    training_data = materialize(
        fundraisers.select("log_raised", *PAGE_FEATURES).fillna({"log_raised": 0})
    )
    coefficients = ordinary_least_squares(training_data, "log_raised", PAGE_FEATURES)
    return create_small_dataframe(
        donations.sparkSession, coefficients, COEFFICIENT_SCHEMA
    )


def amount_raised_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the event fundraiser premium, controlling for goal and story length."""
    dataset = Dataset(spark, data_dir)
    return regress_amount_raised(dataset.donations, dataset.pages, dataset.links)
