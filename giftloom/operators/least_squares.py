"""Linear regression with robust standard errors, in two aggregation passes."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftloom.functions.money import sum_or_zero
from giftloom.sources.tables import observe_metrics, create_small_dataframe
from giftloom.sources.workspace import materialize

COEFFICIENT_SCHEMA = "term string, estimate double, std_error double, observations long"

# A regressor is absorbed by the fixed effects if at most this fraction of its variation remains.
UNEXPLAINED_TOLERANCE = 1e-10

# A relative standard deviation or correlation matrix eigenvalue below this is rounding error.
COLLINEARITY_TOLERANCE = 1e-11


class Coefficient(NamedTuple):
    """One fitted term. ``estimate`` and ``std_error`` are None if the model is not identified."""

    term: str
    estimate: float | None
    std_error: float | None
    observations: int


def ordinary_least_squares(
    df: DataFrame, outcome: str, regressors: Sequence[str]
) -> list[Coefficient]:
    """Fit OLS with an intercept and heteroskedasticity-robust (HC1) standard errors.

    Only moment matrices are collected to the driver. They are centred, which keeps them well
    conditioned at any row count.
    """
    terms = ["intercept", *regressors]
    variables = [*regressors, outcome]
    count, means, covariances = df.agg(
        F.count("*"),
        F.array(*map(F.avg, variables)),
        _aggregate_matrix(F.covar_pop, regressors, variables),
    ).first()
    if count <= len(terms) or _is_collinear(
        np.array(covariances)[:, :-1], np.array(means[:-1])
    ):
        return [Coefficient(term, None, None, count) for term in terms]

    covariances = np.array(covariances)
    x_means = np.array(means[:-1])
    slopes = np.linalg.solve(covariances[:, :-1], covariances[:, -1])
    estimates = [means[-1] - x_means @ slopes, *slopes]

    *x_centred, y_centred = (
        F.col(name) - mean for name, mean in zip(variables, means, strict=True)
    )
    residual = y_centred - sum(
        x * slope for x, slope in zip(x_centred, slopes.tolist(), strict=True)
    )
    scores = df.select(residual, *(residual * x for x in x_centred)).toDF(*terms)
    meat = np.array(
        scores.agg(_aggregate_matrix(_sum_of_products, terms, terms)).first()[0]
    )

    # Sandwich estimator: invert the centred X'X, then transform the intercept back to the origin.
    bread = np.eye(len(terms)) / count
    bread[1:, 1:] = np.linalg.inv(count * covariances[:, :-1])
    bread[0] -= x_means @ bread[1:]
    variances = np.diag(bread @ meat @ bread.T) * count / (count - len(terms))
    std_errors = np.sqrt(variances.clip(min=0))
    return [
        Coefficient(term, float(estimate), float(std_error), count)
        for term, estimate, std_error in zip(terms, estimates, std_errors, strict=True)
    ]


def estimate_clustered_slope(
    clusters: DataFrame, term: str, cluster_count_col: str
) -> DataFrame:
    """Return one row with a single regressor's coefficient and cluster-robust standard error.

    Each row of ``clusters`` holds its ``observations``, the cross-product sums ``xx`` and ``xy``
    after removing any fixed effects, and the regressor's ``variation`` before removing them. The
    estimate and standard error are null if the fixed effects absorb the regressor. No small-sample
    correction is applied.
    """
    sums = {
        name: sum_or_zero(name) for name in ("observations", "variation", "xx", "xy")
    }
    clusters, observation = observe_metrics(clusters, clusters=F.count("*"), **sums)
    materialized = materialize(clusters)
    totals = observation.get
    slope = std_error = None
    if totals["xx"] > UNEXPLAINED_TOLERANCE * totals["variation"]:
        slope = totals["xy"] / totals["xx"]
        squared_scores = materialized.agg(
            F.sum((F.col("xy") - slope * F.col("xx")) ** 2)
        ).first()[0]
        std_error = squared_scores**0.5 / totals["xx"]
    row = (term, slope, std_error, totals["observations"], totals["clusters"])
    return create_small_dataframe(
        materialized.sparkSession,
        [row],
        f"{COEFFICIENT_SCHEMA}, {cluster_count_col} long",
    )


def _sum_of_products(left: str, right: str) -> Column:
    return F.sum(F.col(left) * F.col(right))


def _aggregate_matrix(agg_func, rows: Sequence[str], columns: Sequence[str]) -> Column:
    return F.array(
        *(F.array(*(agg_func(row, column) for column in columns)) for row in rows)
    )


def _is_collinear(covariances: np.ndarray, means: np.ndarray) -> bool:
    std_devs = np.sqrt(np.diag(covariances).clip(min=0))
    if (std_devs <= COLLINEARITY_TOLERANCE * np.abs(means)).any():
        return True
    correlations = covariances / np.outer(std_devs, std_devs)
    return np.linalg.eigvalsh(correlations)[0] < COLLINEARITY_TOLERANCE
