"""Estimate how much more event fundraisers raise than their matched controls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftloom.analysis.controls import match_nearest_controls
from giftloom.models.features import log_raised
from giftloom.plans.dataset import Dataset


def estimate_matched_premium(matches: DataFrame, donations: DataFrame) -> DataFrame:
    """Return the mean difference in log dollars per ``tag``, plus an overall row with a null tag.

    A control can match many fundraisers, so the standard error is clustered by control. Aggregating
    to one row per control before joining its outcome also avoids skew from heavily reused controls.
    """
    outcomes = log_raised(donations)
    match_count = F.col("matched")
    outcome = F.coalesce("log_raised", F.lit(0.0))
    controls = (
        matches.dropna(subset=["control_fund_id"])
        .join(outcomes, "fund_id", "left")
        .groupBy("tag", F.col("control_fund_id").alias("fund_id"))
        .agg(
            F.count("*").alias("matched"),
            F.sum(F.abs("day_gap")).alias("gaps"),
            F.sum(outcome).alias("treated"),
        )
        .join(outcomes, "fund_id", "left")
    )
    diff = F.col("treated") - match_count * outcome
    total_matches = F.sum(match_count)
    mean_diff = F.sum(diff) / F.sum(match_count)
    sum_squares = (
        F.sum(diff**2)
        - 2 * mean_diff * F.sum(diff * match_count)
        + mean_diff**2 * F.sum(match_count**2)
    )
    std_error = F.when(
        F.count("*") > 1, F.sqrt(F.greatest(sum_squares, F.lit(0.0))) / total_matches
    )
    return controls.rollup("tag").agg(
        total_matches.alias("matched_funds"),
        F.count("*").alias("control_funds"),
        (F.sum("gaps") / total_matches).alias("mean_day_gap"),
        mean_diff.alias("estimate"),
        std_error.alias("std_error"),
    )


def matched_event_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the event fundraiser premium by matching, to cross-check the regression estimate."""
    dataset = Dataset(spark, data_dir)
    return estimate_matched_premium(
        match_nearest_controls(dataset.fundraisers, dataset.links), dataset.donations
    )
