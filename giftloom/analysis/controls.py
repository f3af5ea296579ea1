"""Match event fundraisers with comparable non-event controls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from giftloom.operators.skew import join_skewed
from giftloom.plans.dataset import Dataset
from giftloom.plans.membership import with_in_event
from giftloom.sources.workspace import materialize

STRATUM = ["tag", "state"]


def match_nearest_controls(fundraisers: DataFrame, links: DataFrame) -> DataFrame:
    """Match each event fundraiser to a non-event control by tag, state and nearest launch date.

    Ties are broken by earlier date, then by smaller id. Fundraisers with the same stratum and date
    share a control, so the search runs over one row per date and never generates candidate pairs.
    """
    launch_date = F.col("date_created")
    join_keys = [*STRATUM, "date_created"]
    funds = materialize(with_in_event(fundraisers.select("fund_id", *join_keys), links))
    daily_controls = (
        funds.dropna()
        .groupBy(*join_keys)
        .agg(
            F.min(F.when(~F.col("in_event"), F.col("fund_id"))).alias("control_fund_id")
        )
    )
    control = F.when(
        F.isnotnull("control_fund_id"), F.struct(launch_date, "control_fund_id")
    )
    stratum_window = Window.partitionBy(*STRATUM)
    neighbours = daily_controls.select(
        *join_keys,
        F.max(control).over(stratum_window.orderBy(launch_date)).alias("earlier"),
        F.min(control).over(stratum_window.orderBy(launch_date.desc())).alias("later"),
    )
    later_is_nearer = F.datediff("later.date_created", launch_date) < F.datediff(
        launch_date, "earlier.date_created"
    )
    nearest = F.when(later_is_nearer, F.col("later")).otherwise(
        F.coalesce("earlier", "later")
    )
    matches = neighbours.select(
        *join_keys,
        nearest["control_fund_id"].alias("control_fund_id"),
        F.datediff(nearest["date_created"], launch_date).alias("day_gap"),
    )
    matched_funds = join_skewed(funds.filter("in_event"), matches, join_keys, "left")
    return matched_funds.select("fund_id", *STRATUM, "control_fund_id", "day_gap")


def matched_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each event fundraiser with the most comparable non-event fundraiser."""
    data = Dataset(spark, data_dir)
    return match_nearest_controls(data.fundraisers, data.links).drop(*STRATUM)
