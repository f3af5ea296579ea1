"""Audit of late-arriving donations, measured against streaming watermark delays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftloom.functions.money import sum_or_zero, usd_amount
from giftloom.operators.sequences import SlicedGroups
from giftloom.plans.curated import cleaned_columns
from giftloom.plans.dataset import Dataset
from giftloom.schemas import INDEX

CANDIDATE_DELAY_HOURS = (0, 1, 24, 7 * 24, 30 * 24, 365 * 24)


def with_lateness(raw: DataFrame) -> DataFrame:
    """Return ``usd`` and ``hours_late`` for each donation with a valid timestamp and row index.

    Lateness is measured against the maximum event time of all previously exported rows.
    """
    donations = raw.select(
        *cleaned_columns([INDEX, "created_at", "amount", "currencycode"])
    ).select(
        INDEX,
        F.unix_seconds("created_at").alias("second"),
        usd_amount().alias("usd"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    # Break ties by event time so that rows with the same index cannot make each other late.
    ordered = SlicedGroups.of(
        donations.dropna(subset=[INDEX, "second"]), [], [INDEX, "second", "row_id"]
    )
    seconds_late = F.greatest(F.col("latest") - F.col("second"), F.lit(0))
    with_running_max = ordered.max_before("latest", F.col("second")).rows
    return with_running_max.select("usd", (seconds_late / 3600).alias("hours_late"))


def compute_losses_by_delay(
    raw: DataFrame, delays: Sequence[int] = CANDIDATE_DELAY_HOURS
) -> DataFrame:
    """Compute the count, share and USD total of late donations per watermark delay in hours."""

    def build_loss_metrics(delay: int) -> Column:
        is_late = F.col("hours_late") > delay
        return F.struct(
            F.lit(delay).alias("delay_hours"),
            F.count_if(is_late).alias("late_donations"),
            F.avg(is_late.cast("double")).alias("late_share"),
            sum_or_zero(F.when(is_late, F.col("usd"))).alias("late_usd"),
        )

    totals = with_lateness(raw).agg(
        F.array(*map(build_loss_metrics, delays)).alias("losses")
    )
    return totals.select(F.inline("losses"))


def watermark_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the donations a watermark would drop, to determine when daily totals are final."""
    return compute_losses_by_delay(Dataset(spark, data_dir).raw_donations)
