"""Estimate whether donations slow after a goal is met, with fundraiser and age fixed effects.

Fundraiser effects are removed by demeaning within each fundraiser. The few age effects are then
solved directly from per-age aggregates, so no iteration or explicit dummy variables are needed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from giftloom.analysis.panels import day_panel
from giftloom.operators.least_squares import estimate_clustered_slope
from giftloom.plans.dataset import Dataset
from giftloom.sources.workspace import materialize

# Ages at or above this cap share one fixed effect.
MAX_AGE_DAYS = 30


def _fund_sum(value: Column) -> Column:
    return F.sum(value).over(Window.partitionBy("fund_id"))


def _demean(value: Column) -> Column:
    return value - _fund_sum(value * F.col("days")) / _fund_sum(F.col("days"))


def _aggregate_panel_cells(panel: DataFrame) -> DataFrame:
    """Aggregate each fundraiser's days by age and regressor into at most 32 weighted rows.

    ``x`` is the regressor and ``y`` is the cell's mean outcome, both demeaned by fundraiser.
    """
    cells = (
        panel.dropna(subset=["goal_met_before"])
        .groupBy(
            "fund_id",
            F.least("day_no", F.lit(MAX_AGE_DAYS)).alias("age"),
            F.col("goal_met_before").cast("double").alias("x"),
        )
        .agg(F.count("*").alias("days"), F.avg(F.log1p("donation_count")).alias("y"))
    )
    return cells.withColumns(
        {
            "x": _demean(F.col("x")),
            "y": _demean(F.col("y")),
            "fund_days": _fund_sum(F.col("days")),
        }
    )


def _collect_sums_by_age(cells: DataFrame) -> pd.DataFrame:
    days = F.col("days")
    fund_days = F.col("fund_days")
    days_at_age = F.when(F.col("age") < MAX_AGE_DAYS, 1).otherwise(
        fund_days - MAX_AGE_DAYS
    )
    age_sums = cells.groupBy("age").agg(
        F.sum(days).alias("days"),
        F.sum(days / fund_days).alias("with_younger"),
        F.sum(days * days_at_age / fund_days).alias("with_itself"),
        F.sum(days * F.col("x")).alias("x"),
        F.sum(days * F.col("y")).alias("y"),
    )
    return pd.DataFrame(
        sorted(age_sums.collect()), columns=age_sums.columns, dtype=float
    )


def _estimate_age_effects(age_sums: pd.DataFrame) -> np.ndarray:
    """Regress ``x`` and ``y`` on the demeaned age dummies, with age 0 as the reference level.

    The panel has no gaps, so a fundraiser observed at any age has exactly one day at each lower
    age. The cross product of two dummies therefore depends only on the higher age.
    """
    ages = np.arange(len(age_sums))
    gram_matrix = -age_sums["with_younger"].to_numpy()[np.maximum.outer(ages, ages)]
    np.fill_diagonal(gram_matrix, age_sums["days"] - age_sums["with_itself"])
    effects = np.zeros((len(age_sums), 2))
    effects[1:] = np.linalg.solve(
        gram_matrix[1:, 1:], age_sums[["x", "y"]].to_numpy()[1:]
    )
    return effects.T


def estimate_goal_met_effect(panel: DataFrame) -> DataFrame:
    """Regress log daily donation count on ``goal_met_before`` over a fundraiser-by-day panel."""
    cells = materialize(_aggregate_panel_cells(panel))
    fitted_values = [
        _demean(F.lit(effects.tolist()).cast("array<double>")[F.col("age")])
        for effects in _estimate_age_effects(_collect_sums_by_age(cells))
    ]
    residuals = cells.withColumns(
        {
            f"{name}_left": F.col(name) - fitted
            for name, fitted in zip("xy", fitted_values, strict=True)
        }
    )
    fund_stats = residuals.groupBy("fund_id").agg(
        F.sum("days").alias("observations"),
        F.expr("sum(days * x * x)").alias("variation"),
        F.expr("sum(days * x_left * x_left)").alias("xx"),
        F.expr("sum(days * x_left * y_left)").alias("xy"),
    )
    return estimate_clustered_slope(fund_stats, "goal_met_before", "fund_count")


def panel_fixed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of meeting a goal, controlling for fundraiser and age fixed effects."""
    dataset = Dataset(spark, data_dir)
    return estimate_goal_met_effect(day_panel(dataset.donations, dataset.fundraisers))
