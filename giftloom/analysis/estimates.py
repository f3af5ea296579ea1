"""Single-pass approximate aggregations that shuffle bounded-size sketches instead of raw values."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftloom.functions.dates import month_label
from giftloom.functions.money import is_finite
from giftloom.functions.sketches import build_hll_sketch
from giftloom.operators.filters import filter_computed, drop_computed_nulls
from giftloom.operators.skew import join_skewed
from giftloom.plans.dataset import Dataset
from giftloom.plans.membership import join_events
from giftloom.sources.workspace import publish

REPORTED_PERCENTS = (1, 25, 50, 75, 90, 99)

# The reciprocal of the quantile sketch's rank error.
QUANTILE_ACCURACY = 10_000


def build_donor_sketches(donations: DataFrame, links: DataFrame) -> DataFrame:
    """Count donations with a profile and build an HLL sketch of donors per event and month."""
    event_donations = join_events(donations.dropna(subset=["profile_url"]), links)
    month = month_label(F.col("donation_date")).alias("donation_month")
    monthly_sketches = event_donations.groupBy("event_id", month).agg(
        F.count("donation_date").alias("donation_count"),
        build_hll_sketch(F.col("profile_url")).alias("donors"),
    )
    return monthly_sketches.filter("donation_count > 0")


def estimate_donors(sketches: DataFrame) -> DataFrame:
    """Estimate each event's distinct donors from sketches, per month and over ``all`` months."""
    event_sketches = sketches.groupBy(
        "event_id", F.lit("all").alias("donation_month")
    ).agg(
        F.sum("donation_count").alias("donation_count"),
        F.hll_union_agg("donors").alias("donors"),
    )
    all_sketches = sketches.unionByName(event_sketches)
    return all_sketches.withColumn(
        "approx_donors", F.hll_sketch_estimate("donors")
    ).drop("donors")


def compute_amount_quantiles(
    donations: DataFrame,
    fundraisers: DataFrame,
    percents: Sequence[int] = REPORTED_PERCENTS,
) -> DataFrame:
    """Compute approximate percentiles of finite donation amounts per tag and currency."""
    valid_donations = filter_computed(donations, is_finite(F.col("amount")))
    tagged = join_skewed(
        valid_donations, fundraisers.select("fund_id", "tag"), ["fund_id"], "left"
    )
    fractions = [percent / 100 for percent in percents]
    quantiles = tagged.groupBy("tag", "currencycode").agg(
        F.count("*").alias("donation_count"),
        F.percentile_approx("amount", fractions, QUANTILE_ACCURACY).alias("amounts"),
    )
    by_percent = F.map_from_arrays(F.lit(list(percents)), "amounts")
    return quantiles.select(
        "*", F.explode(by_percent).alias("percent", "approx_amount")
    ).select("tag", "currencycode", "percent", "donation_count", "approx_amount")


def find_heavy_hitter_funds(donations: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find fundraisers with at least ``min_share`` of a month's donations.

    The result includes every such fundraiser and none with less than half that share. A
    frequent-items sketch tracking ``20 / min_share`` items has an error below a quarter of
    ``min_share``, so a threshold of ``0.75 * min_share`` satisfies both guarantees.
    """
    top_k_expr = f"approx_top_k(fund_id, {ceil(2 / min_share)}, {ceil(20 / min_share)})"
    valid_donations = drop_computed_nulls(donations, "fund_id", "donation_date")
    monthly_top_k = valid_donations.groupBy(
        F.trunc("donation_date", "month").alias("donation_month")
    ).agg(
        F.count("*").alias("month_donations"),
        F.expr(top_k_expr).alias("leaders"),
    )
    return (
        monthly_top_k.select("donation_month", "month_donations", F.inline("leaders"))
        .filter(F.col("count") >= 0.75 * min_share * F.col("month_donations"))
        .select(
            "donation_month",
            F.col("item").alias("fund_id"),
            "month_donations",
            F.col("count").alias("approx_donations"),
        )
    )


def approx_event_donors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish monthly sketches, mergeable over any period, and estimate donors per event."""
    data = Dataset(spark, data_dir)
    sketches = publish(
        build_donor_sketches(data.donations, data.links),
        out_dir,
        "event_donor_sketches",
    )
    return estimate_donors(sketches)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of donation amounts for each category and currency."""
    data = Dataset(spark, data_dir)
    return compute_amount_quantiles(data.donations, data.fundraisers)


def approx_heavy_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fundraisers that receive a large share of a month's donations."""
    return find_heavy_hitter_funds(Dataset(spark, data_dir).donations)
