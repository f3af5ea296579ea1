"""Regression panels at fundraiser-day, state-week and donation grain."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from giftloom.functions.money import is_finite, meets_goal, sum_or_zero
from giftloom.operators.intervals import fill_missing_days
from giftloom.operators.sequences import SlicedGroups, apply_group_windows
from giftloom.plans.daily import fund_days
from giftloom.plans.dataset import Dataset
from giftloom.plans.membership import with_in_event
from giftloom.sources.tables import observe_metrics
from giftloom.sources.workspace import materialize, publish

DONATION_PANEL_COLUMNS = (
    "donation_id",
    "fund_id",
    "currencycode",
    "created_at",
    "amount",
)
RECENT_DONATION_COUNT = 10


def get_active_days(donations: DataFrame, fundraisers: DataFrame) -> DataFrame:
    """Return daily totals for each fundraiser's launch day and days with donations.

    Pre-launch donations count towards the launch day. Fundraisers with no launch date are excluded.
    """
    launch_date = F.col("date_created")
    dated_funds = fundraisers.filter(launch_date.isNotNull()).select(
        "fund_id", launch_date, "goal"
    )
    donation_days = fund_days(donations).join(dated_funds, "fund_id")
    return (
        donation_days.unionByName(dated_funds, allowMissingColumns=True)
        .groupBy(
            "fund_id",
            launch_date,
            "goal",
            F.greatest(launch_date, "donation_date").alias("panel_date"),
        )
        .agg(
            sum_or_zero("gifts").alias("donation_count"),
            sum_or_zero("face_value").alias("amount_total"),
        )
    )


def day_panel(donations: DataFrame, fundraisers: DataFrame) -> DataFrame:
    """Build a panel with one row per fundraiser and day, from its launch to its last donation.

    Running totals are computed over active days only; the far more numerous days without donations
    are generated after the last shuffle.
    """
    measures = ["donation_count", "amount_total"]
    prior_window = (
        Window.partitionBy("fund_id")
        .orderBy("panel_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_total = F.coalesce(F.sum("amount_total").over(prior_window), F.lit(0.0))
    active_days = (
        get_active_days(donations, fundraisers)
        .withColumn("opening_total", opening_total)
        .withColumn("closing_total", F.col("opening_total") + F.col("amount_total"))
    )
    raised_before = F.when(F.col("is_quiet"), F.col("closing_total")).otherwise(
        F.col("opening_total")
    )
    return fill_missing_days(active_days, ["fund_id"], "panel_date", measures).select(
        "fund_id",
        "panel_date",
        F.datediff("panel_date", "date_created").alias("day_no"),
        *measures,
        raised_before.alias("raised_before"),
        meets_goal(raised_before, F.col("goal")).alias("goal_met_before"),
    )


def week_panel(
    donations: DataFrame, fundraisers: DataFrame, links: DataFrame
) -> DataFrame:
    """Aggregate event and non-event launches, donations and USD totals for every state and week."""
    funds = with_in_event(
        fundraisers.select("fund_id", "state", "date_created").dropna(), links
    )
    donation_days = fund_days(donations).withColumns(
        {"week_start": F.trunc("donation_date", "week"), "donations": F.col("gifts")}
    )
    launches = funds.withColumns(
        {"week_start": F.trunc("date_created", "week"), "launches": F.lit(1)}
    )
    measures = {
        f"{group}_{measure}": F.sum(F.when(is_member, F.col(measure)))
        for measure in ("launches", "donations", "usd")
        for group, is_member in (
            ("event", F.col("in_event")),
            ("other", ~F.col("in_event")),
        )
    }
    weekly_totals, week_bounds = observe_metrics(
        donation_days.join(funds, "fund_id")
        .unionByName(launches, allowMissingColumns=True)
        .groupBy("state", "week_start")
        .agg(*(total.alias(name) for name, total in measures.items())),
        first=F.coalesce(F.min(F.unix_date("week_start")), F.lit(0)),
        last=F.coalesce(F.max(F.unix_date("week_start")), F.lit(0)),
    )
    weekly_totals = materialize(weekly_totals)
    week_starts = F.sequence(
        F.lit(week_bounds.get["first"]), F.lit(week_bounds.get["last"]), F.lit(7)
    )
    grid = (
        weekly_totals.select("state")
        .distinct()
        .withColumn(
            "week_start", F.explode(F.transform(week_starts, F.date_from_unix_date))
        )
    )
    return grid.join(weekly_totals, ["state", "week_start"], "left").fillna(
        0, list(measures)
    )


def _build_lag_features(window: WindowSpec) -> dict[str, Column]:
    epoch_seconds = F.unix_seconds("created_at")
    return {
        "previous_amount": F.lag("amount").over(window),
        "seconds_since_previous": epoch_seconds - F.lag(epoch_seconds).over(window),
        "mean_previous_10": F.avg("amount").over(
            window.rowsBetween(-RECENT_DONATION_COUNT, -1)
        ),
    }


def apply_over_ordered_donations(
    keyed_donations: DataFrame, add_columns: Callable[[SlicedGroups], SlicedGroups]
) -> DataFrame:
    """Apply ``add_columns`` to donations partitioned by fundraiser and currency, in time order.

    Donations without a fundraiser id, a timestamp or a finite amount are dropped.
    """
    # Materialize first so that hot key detection doesn't recompute the deduplication and cleaning.
    valid_donations = materialize(
        keyed_donations.select(*DONATION_PANEL_COLUMNS)
    ).filter(
        F.isnotnull("fund_id") & F.isnotnull("created_at") & is_finite(F.col("amount"))
    )
    partition_cols = ["fund_id", "currencycode"]
    order_cols = ["created_at", "donation_id"]
    return apply_group_windows(valid_donations, partition_cols, order_cols, add_columns)


def add_prior_donation_features(keyed_donations: DataFrame) -> DataFrame:
    """Add lag features and prior totals, per fundraiser and currency, to each valid donation."""

    def add_features(groups: SlicedGroups) -> SlicedGroups:
        totals = {"gifts_before": F.lit(1), "raised_before": F.col("amount")}
        return groups.look_back(RECENT_DONATION_COUNT, _build_lag_features).sums(
            before=totals
        )

    return apply_over_ordered_donations(keyed_donations, add_features).select(
        *DONATION_PANEL_COLUMNS,
        (F.col("gifts_before") + 1).alias("gift_no"),
        "previous_amount",
        "seconds_since_previous",
        "mean_previous_10",
        "raised_before",
    )


def fundraiser_day_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the fundraiser-day panel, including days without donations."""
    data = Dataset(spark, data_dir)
    return publish(
        day_panel(data.donations, data.fundraisers), out_dir, "fundraiser_day_panel"
    )


def state_week_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the balanced state-week panel, to study whether disasters crowd out other giving."""
    data = Dataset(spark, data_dir)
    panel = week_panel(data.donations, data.fundraisers, data.links)
    return publish(panel, out_dir, "state_week_panel")


def prior_giving_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish donations with prior-donation features, for studies of peer effects."""
    panel = add_prior_donation_features(Dataset(spark, data_dir).keyed_donations)
    return publish(panel, out_dir, "prior_giving_panel")
