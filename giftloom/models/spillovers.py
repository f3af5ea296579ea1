"""Donation spillovers: disasters crowding out other causes, and peer effects between donors.

Both estimates are associations from fixed-effects regressions with clustered standard errors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from giftloom.analysis.panels import apply_over_ordered_donations, week_panel
from giftloom.functions.repairs import normalize_state
from giftloom.operators.least_squares import estimate_clustered_slope
from giftloom.plans.dataset import Dataset


def estimate_crowding_out(panel: DataFrame) -> DataFrame:
    """Regress log non-event donations on log event donations, with state and week fixed effects.

    States are normalized first, or each spelling would count as a separate, nearly inactive state.
    The panel is balanced, so demeaning by state and then by week removes both sets of effects
    exactly. Skew is limited: each state has one row per week, and all weeks have equal row counts.
    """
    normalized_panel = panel.groupBy(
        normalize_state(F.col("state")).alias("state"), "week_start"
    ).agg(*(F.sum(name).alias(name) for name in ("event_donations", "other_donations")))
    variables = {"x": F.log1p("event_donations"), "y": F.log1p("other_donations")}
    state_window = Window.partitionBy("state")
    demeaned = normalized_panel.dropna().withColumns(
        {
            name: value - F.avg(value).over(state_window)
            for name, value in variables.items()
        }
    )
    weekly_means = demeaned.groupBy("week_start").agg(
        F.avg("x").alias("week_x"), F.avg("y").alias("week_y")
    )
    x = F.col("x") - F.col("week_x")
    y = F.col("y") - F.col("week_y")
    state_stats = (
        demeaned.join(weekly_means, "week_start")
        .groupBy("state")
        .agg(
            F.count("*").alias("observations"),
            F.sum(variables["x"] ** 2).alias("variation"),
            F.sum(x * x).alias("xx"),
            F.sum(x * y).alias("xy"),
        )
    )
    return estimate_clustered_slope(state_stats, "log_event_donations", "state_count")


def _log_differences(window: WindowSpec) -> dict[str, Column]:
    current, lag1, lag2 = (
        F.lag(F.log("amount"), offset).over(window) for offset in range(3)
    )
    return {"step": current - lag1, "previous_step": lag1 - lag2}


def estimate_peer_effect(keyed_donations: DataFrame) -> DataFrame:
    """Estimate a donation amount's elasticity to the previous one, within fundraiser and currency.

    Demeaning by fundraiser would bias the estimate downwards, as most have few donations. First
    differences remove the fixed effect without that bias (Han and Phillips, "GMM Estimation for
    Dynamic Panels with Fixed Effects and Strong Instruments at Unity", Econometric Theory, 2010).
    """
    differences = apply_over_ordered_donations(
        keyed_donations, lambda ordered: ordered.look_back(2, _log_differences)
    )
    x = F.col("previous_step")
    y = 2 * F.col("step") + F.col("previous_step")
    fund_stats = (
        differences.filter(y.isNotNull())
        .groupBy("fund_id")
        .agg(
            F.count("*").alias("observations"),
            F.sum(F.log("amount") ** 2).alias("variation"),
            F.sum(x * x).alias("xx"),
            F.sum(x * y).alias("xy"),
        )
    )
    return estimate_clustered_slope(fund_stats, "log_previous_amount", "fund_count")


def crowding_out_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate whether a state's non-event donations fall in weeks with more disaster donations."""
    dataset = Dataset(spark, data_dir)
    return estimate_crowding_out(
        week_panel(dataset.donations, dataset.fundraisers, dataset.links)
    )


def peer_effect_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the association between a donation's amount and the one displayed just before it."""
    return estimate_peer_effect(Dataset(spark, data_dir).keyed_donations)
