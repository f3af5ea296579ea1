"""Event study of a state's non-event donations in the weeks around a local disaster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from giftloom.analysis.panels import week_panel
from giftloom.operators.ranking import first_per_key
from giftloom.plans.dataset import Dataset
from giftloom.plans.membership import join_events
from giftloom.sources.workspace import materialize, publish

HORIZON_WEEKS = 8
BASE_WEEK = -1


def event_onsets(fundraisers: DataFrame, links: DataFrame) -> DataFrame:
    """Return the ``state`` and ``week_start`` with the most fundraiser launches for each event."""
    launch_week = F.trunc("date_created", "week").alias("week_start")
    event_fundraisers = join_events(
        fundraisers.select("fund_id", "state", launch_week).dropna(), links
    )
    launch_counts = event_fundraisers.groupBy("event_id", "state", "week_start").count()
    return first_per_key(
        launch_counts, ["event_id"], [F.desc("count"), "week_start", "state"]
    )


def estimate_onset_effects(panel: DataFrame, onsets: DataFrame) -> DataFrame:
    """Estimate the mean difference-in-differences effect for each week relative to an onset.

    The affected state is compared with the mean of the other states, using the week before the
    onset as the baseline. The panel is balanced, so a state's adjacent rows are consecutive weeks.
    """
    log_donations = F.log1p("other_donations")
    weekly_totals = panel.groupBy("week_start").agg(
        F.sum(log_donations).alias("total"), F.count("*").alias("states")
    )
    gaps = panel.join(weekly_totals.filter("states > 1"), "week_start").withColumn(
        "gap", log_donations - (F.col("total") - log_donations) / (F.col("states") - 1)
    )
    state_window = Window.partitionBy("state").orderBy("week_start")
    week_offsets = range(-HORIZON_WEEKS, HORIZON_WEEKS + 1)
    gap_series = F.array(
        *(F.lead("gap", offset).over(state_window) for offset in week_offsets)
    )
    onset_gaps = gaps.withColumn("path", gap_series).join(
        onsets, ["state", "week_start"], "left_semi"
    )
    effects = onset_gaps.select(
        "path", F.posexplode("path").alias("place", "later")
    ).select(
        (F.col("place") - HORIZON_WEEKS).alias("relative_week"),
        (F.col("later") - F.col("path")[HORIZON_WEEKS + BASE_WEEK]).alias("effect"),
    )
    valid_effects = effects.dropna().filter(F.col("relative_week") != BASE_WEEK)
    return valid_effects.groupBy("relative_week").agg(
        F.count("*").alias("onset_count"),
        F.avg("effect").alias("estimate"),
        (F.stddev("effect") / F.sqrt(F.count("*"))).alias("std_error"),
    )


def disaster_event_study(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save each event's onset state and week, and estimate the effect on non-event donations."""
    dataset = Dataset(spark, data_dir)
    fundraisers = materialize(
        dataset.fundraisers.select("fund_id", "state", "date_created")
    )
    links = materialize(dataset.links.select("event_id", "fund_id"))
    onsets = publish(event_onsets(fundraisers, links), out_dir, "event_onsets")
    return estimate_onset_effects(
        week_panel(dataset.donations, fundraisers, links), onsets
    )
