"""K-means clustering that guarantees non-empty clusters."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftloom.sources.workspace import materialize_and_count

logger = logging.getLogger(__name__)

MAX_ITERATIONS = 100

Point = Sequence[float]


def squared_distances(point: Column, centres: Sequence[Point]) -> Column:
    """Return the array of squared Euclidean distances from an array column to each centre."""

    def squared_distance_to(centre: Column) -> Column:
        squared_diffs = F.zip_with(
            point, centre, lambda left, right: (left - right) * (left - right)
        )
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    centres_array = F.lit([list(centre) for centre in centres]).cast(
        "array<array<double>>"
    )
    return F.transform(centres_array, squared_distance_to)


def nearest_centre(point: Column, centres: Sequence[Point]) -> Column:
    """Return the zero-based index of the nearest centre."""
    distances = squared_distances(point, centres)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def fit_centres(df: DataFrame, features_col: str, k: int, seed: int = 0) -> list[Point]:
    """Fit the centres of ``k`` non-empty clusters, or fewer if there are fewer distinct points.

    Points are first deduplicated and weighted by their counts, since some are very common.
    """
    point = F.col(features_col)
    weighted_points, distinct_count = materialize_and_count(df.groupBy(point).count())
    if distinct_count <= k:
        return sorted(row[features_col] for row in weighted_points.collect())

    kmeans = KMeans(k=k, seed=seed, weightCol="count", maxIter=MAX_ITERATIONS, tol=1e-3)
    model = kmeans.fit(weighted_points.withColumn("features", array_to_vector(point)))
    if model.summary.numIter >= MAX_ITERATIONS:
        logger.warning(
            "The centres were still moving after %d iterations", MAX_ITERATIONS
        )
    centres = [centre.tolist() for centre in model.clusterCenters()]
    while True:
        non_empty_clusters, farthest_point = weighted_points.agg(
            F.collect_set(nearest_centre(point, centres)),
            F.max_by(point, F.array_min(squared_distances(point, centres))),
        ).first()
        if len(non_empty_clusters) == k:
            return centres
        centres = [
            *(centres[index] for index in sorted(non_empty_clusters)),
            farthest_point,
        ]
