"""Time-to-goal and survival analysis for fundraisers."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from giftloom.functions.dates import date_in_zone
from giftloom.functions.money import finite_amount, is_finite_positive, meets_goal
from giftloom.operators.skew import join_skewed
from giftloom.plans.dataset import Dataset
from giftloom.plans.membership import with_in_event
from giftloom.sources.workspace import materialize

_FUND_DAY_KEY = ["fund_id", "donation_date"]


class PreparedDonations(NamedTuple):
    """Cleaned donation timestamps and amounts, and their daily totals, materialized for reuse."""

    gifts: DataFrame
    days: DataFrame

    @classmethod
    def of(cls, donations: DataFrame) -> PreparedDonations:
        amount = F.when(F.isnotnull("created_at"), finite_amount()).alias("amount")
        cleaned = materialize(donations.select(*_FUND_DAY_KEY, "created_at", amount))
        return cls(cleaned, materialize(_aggregate_donations(cleaned, *_FUND_DAY_KEY)))


def _aggregate_donations(gifts: DataFrame, *key: str) -> DataFrame:
    """Count valid donations per key and sum them with (``net``) and without (``gross``) refunds."""
    return gifts.groupBy(*key).agg(
        F.count("amount").alias("gifts"),
        F.sum("amount").alias("net"),
        F.sum(F.greatest("amount", F.lit(0.0))).alias("gross"),
    )


def _find_candidate_days(daily_totals: DataFrame, goals: DataFrame) -> DataFrame:
    """Find the days on which a goal may first have been met, with their opening totals.

    A day qualifies if its opening total plus gross donations meets the goal and no earlier day's
    closing total did.
    """
    goal = F.col("goal")
    fund_window = Window.partitionBy("fund_id").orderBy("donation_date")
    prior_window = fund_window.rowsBetween(Window.unboundedPreceding, -1)
    with_opening = (
        daily_totals.filter("gifts > 0")
        .join(goals, "fund_id")
        .withColumns(
            {
                "opening_total": F.coalesce(
                    F.sum("net").over(prior_window), F.lit(0.0)
                ),
                "opening_gifts": F.coalesce(
                    F.sum("gifts").over(prior_window), F.lit(0)
                ),
            }
        )
    )
    met_at_close = meets_goal(F.col("opening_total") + F.col("net"), goal)
    return (
        with_opening.withColumn(
            "met_earlier", F.count_if(met_at_close).over(prior_window) > 0
        )
        .filter(
            meets_goal(F.col("opening_total") + F.col("gross"), goal)
            & ~F.col("met_earlier")
        )
        .select(*_FUND_DAY_KEY, goal, "opening_total", "opening_gifts")
    )


def compute_goal_reached_times(
    prepared: PreparedDonations, fundraisers: DataFrame
) -> DataFrame:
    """For each fundraiser with a valid goal, find when its running total first reached it, if ever.

    Daily totals narrow the search, usually to one day per fundraiser. Only those days are sorted by
    timestamp, so each window partition has at most one row per second of the day.
    """
    goals = fundraisers.filter(is_finite_positive(F.col("goal")))
    candidate_days = materialize(_find_candidate_days(prepared.days, goals))
    counts = prepared.days.withColumnRenamed("gifts", "count")
    donations = join_skewed(
        prepared.gifts.dropna(), candidate_days, _FUND_DAY_KEY, key_counts=counts
    )
    timestamp_totals = _aggregate_donations(
        donations, *candidate_days.columns, "created_at"
    )
    intraday_window = Window.partitionBy(*_FUND_DAY_KEY).orderBy("created_at")
    running_totals = timestamp_totals.withColumns(
        {
            "total": F.col("opening_total") + F.sum("net").over(intraday_window),
            "gifts": F.col("opening_gifts") + F.sum("gifts").over(intraday_window),
        }
    )
    reached = (
        running_totals.filter(meets_goal(F.col("total"), F.col("goal")))
        .groupBy("fund_id")
        .agg(
            F.min("created_at").alias("reached_at"),
            F.min("gifts").alias("donations_needed"),
        )
    )
    days_to_goal = F.datediff(date_in_zone(F.col("reached_at")), "date_created")
    return goals.join(reached, "fund_id", "left").select(
        "fund_id",
        "goal",
        "date_created",
        "reached_at",
        "donations_needed",
        days_to_goal.alias("days_to_goal"),
    )


def compute_survival_curves(
    donations: DataFrame, fundraisers: DataFrame, links: DataFrame
) -> DataFrame:
    """Compute Kaplan-Meier curves of days to goal for event and non-event fundraisers.

    Fundraisers that have not reached their goal are right-censored at the latest date in the data.
    """
    prepared = PreparedDonations.of(donations)
    fundraisers = materialize(fundraisers.select("fund_id", "goal", "date_created"))
    dates = prepared.days.select("donation_date").union(
        fundraisers.select("date_created")
    )
    last_date = dates.select(F.max("donation_date")).scalar()
    duration = F.coalesce("days_to_goal", F.datediff(last_date, "date_created"))
    goal_times = compute_goal_reached_times(prepared, fundraisers).dropna(
        subset=["date_created"]
    )
    outcome_counts = (
        with_in_event(goal_times, links)
        .withColumn("day_no", F.greatest(duration, F.lit(0)))
        .groupBy("in_event", "day_no")
        .agg(
            F.count("reached_at").alias("reached"),
            F.count_if(F.isnull("reached_at")).alias("censored"),
        )
    )
    group_window = Window.partitionBy("in_event")
    reached = F.col("reached")
    at_risk = F.sum(reached + F.col("censored")).over(
        group_window.orderBy(F.desc("day_no"))
    )
    survival_prob = F.product(1 - reached / F.col("at_risk")).over(
        group_window.orderBy("day_no")
    )
    curves = outcome_counts.select(
        "in_event", "day_no", at_risk.alias("at_risk"), reached, "censored"
    )
    return curves.withColumn("still_short", survival_prob)


def time_to_goal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each fundraiser's donations first reached its goal, regardless of later refunds."""
    data = Dataset(spark, data_dir)
    return compute_goal_reached_times(
        PreparedDonations.of(data.donations), data.fundraisers
    ).drop("date_created")


def goal_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time to goal, censoring fundraisers whose goal is unmet when the data ends."""
    data = Dataset(spark, data_dir)
    return compute_survival_curves(data.donations, data.fundraisers, data.links)
