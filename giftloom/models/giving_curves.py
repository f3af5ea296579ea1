"""Cluster fundraisers by the timing of their donations."""

from __future__ import annotations

from itertools import pairwise
from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftloom.analysis.panels import get_active_days
from giftloom.operators.clustering import fit_centres, nearest_centre
from giftloom.plans.dataset import Dataset
from giftloom.sources.tables import create_small_dataframe
from giftloom.sources.workspace import materialize, publish

# Start of each giving curve period, in days since launch.
PERIOD_STARTS = (0, 1, 3, 7, 14, 30)

CLUSTER_COUNT = 5


def compute_giving_curves(donations: DataFrame, fundraisers: DataFrame) -> DataFrame:
    """Compute ``shares``, the fraction of donations per period, for each fundraiser with donations."""
    age_days = F.datediff("panel_date", "date_created")
    donation_count = F.col("donation_count")
    shares = [
        F.sum(
            F.when((age_days >= start) & (age_days < end), donation_count).otherwise(0)
        )
        / F.sum(donation_count)
        for start, end in pairwise([*PERIOD_STARTS, inf])
    ]
    donation_days = get_active_days(donations, fundraisers).filter(donation_count > 0)
    return donation_days.groupBy("fund_id").agg(F.array(*shares).alias("shares"))


def giving_curve_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster the giving curves with k-means and save the cluster centres.

    The clusters separate patterns such as early spikes, gradual growth and second peaks.
    """
    dataset = Dataset(spark, data_dir)
    curves = materialize(compute_giving_curves(dataset.donations, dataset.fundraisers))
    centres = fit_centres(curves, "shares", CLUSTER_COUNT)
    centres_df = create_small_dataframe(
        spark, list(enumerate(centres)), "cluster_no int, shares array<double>"
    )
    publish(centres_df.coalesce(1), out_dir, "giving_curve_centres")
    return curves.withColumn("cluster_no", nearest_centre(F.col("shares"), centres))
