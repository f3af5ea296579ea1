"""Event-level metrics: daily totals, top fundraisers, donation concentration and overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from giftloom.functions.money import sum_or_zero, usd_amount
from giftloom.operators.intervals import fill_missing_days
from giftloom.operators.overlap import count_shared_members
from giftloom.operators.quantiles import rank_values
from giftloom.operators.ranking import top_per_key
from giftloom.operators.skew import join_skewed
from giftloom.plans.daily import fund_days
from giftloom.plans.dataset import Dataset
from giftloom.schemas import LINK_KEY
from giftloom.sources.workspace import materialize


def compute_daily_totals(donations: DataFrame, links: DataFrame) -> DataFrame:
    """Compute daily, running and 7-day totals from each event's first donation to its last."""
    event_fund_days = join_skewed(links, fund_days(donations), ["fund_id"])
    event_days = event_fund_days.groupBy("event_id", "donation_date").agg(
        F.sum("gifts").alias("donation_count"),
        F.count("*").alias("active_funds"),
        sum_or_zero("usd").alias("usd_total"),
    )
    measures = ["donation_count", "active_funds", "usd_total"]
    event_window = Window.partitionBy("event_id").orderBy("donation_date")
    return fill_missing_days(
        event_days, ["event_id"], "donation_date", measures
    ).select(
        "event_id",
        "donation_date",
        (F.row_number().over(event_window) - 1).alias("day_no"),
        *measures,
        F.sum("usd_total").over(event_window).alias("usd_to_date"),
        F.sum("donation_count")
        .over(event_window.rowsBetween(-6, 0))
        .alias("donations_7d"),
    )


def get_top_fundraisers(
    donations: DataFrame, texts: DataFrame, links: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each event's top fundraisers by positive USD total, with their share of the event."""
    totals = donations.groupBy("fund_id").agg(
        F.round(F.sum(usd_amount()), 2).alias("usd_total")
    )
    candidates = materialize(
        join_skewed(
            links.select(*LINK_KEY), totals.filter("usd_total > 0"), ["fund_id"]
        )
    )
    top_funds = top_per_key(
        candidates, ["event_id"], [F.desc("usd_total"), "fund_id"], top_n, "place"
    )
    event_totals = candidates.groupBy("event_id").agg(
        F.sum("usd_total").alias("event_total")
    )
    with_titles = join_skewed(
        top_funds, texts.select("fund_id", "title"), ["fund_id"], "left"
    )
    share = F.col("usd_total") / F.col("event_total")
    return with_titles.join(event_totals, "event_id").select(
        "event_id", "place", "fund_id", "title", "usd_total", share.alias("event_share")
    )


def compute_concentration(
    donations: DataFrame, fundraisers: DataFrame, links: DataFrame
) -> DataFrame:
    """Compute each event's Gini coefficient and top-decile share over its known fundraisers.

    A total's contribution to the sum of pairwise differences follows from how many totals rank
    below and above it, which avoids a self-join.
    """
    positive_usd = F.when(F.col("amount") > 0, usd_amount())
    raised = donations.groupBy("fund_id").agg(F.sum(positive_usd).alias("raised"))
    totals = (
        fundraisers.select("fund_id")
        .join(raised, "fund_id", "left")
        .fillna({"raised": 0})
    )
    members = join_skewed(links, materialize(totals), ["fund_id"])

    value = F.col("value")
    freq = F.col("copies")
    n_below = F.col("below")
    n_above = F.col("size") - n_below - freq
    n_top_decile = F.greatest(
        F.lit(0), F.least(freq, F.expr("(size + 9) div 10") - n_above)
    )
    member_count = F.sum(freq)
    total = F.sum(value * freq)
    return (
        rank_values(members, ["event_id"], F.col("raised"))
        .groupBy("event_id")
        .agg(
            member_count.alias("member_count"),
            sum_or_zero(F.when(value == 0, freq)).alias("unfunded_count"),
            total.alias("usd_total"),
            F.try_divide(
                F.sum(value * freq * (n_below - n_above)), member_count * total
            ).alias("gini"),
            F.try_divide(F.sum(value * n_top_decile), total).alias("top_decile_share"),
        )
    )


def find_overlapping_events(links: DataFrame) -> DataFrame:
    """Find pairs of events that share fundraisers and compute their Jaccard similarity."""
    links = materialize(links.select(*LINK_KEY))
    event_sizes = links.groupBy("event_id").count()
    overlaps = count_shared_members(links, "event_id", "fund_id")
    overlaps = overlaps.toDF("event_a", "event_b", "shared_funds")
    for event_col, size_col in (("event_a", "funds_a"), ("event_b", "funds_b")):
        overlaps = join_skewed(
            overlaps, event_sizes.toDF(event_col, size_col), [event_col]
        )
    jaccard = F.expr("shared_funds / (funds_a + funds_b - shared_funds)")
    return overlaps.select(
        "event_a",
        "event_b",
        "funds_a",
        "funds_b",
        "shared_funds",
        jaccard.alias("jaccard"),
    )


def event_daily_giving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a zero-filled daily donation series per event, to show how interest declines."""
    data = Dataset(spark, data_dir)
    return compute_daily_totals(data.donations, data.links)


def top_fundraisers_per_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten fundraisers by amount raised for each event."""
    data = Dataset(spark, data_dir)
    return get_top_fundraisers(data.donations, data.titles, data.links)


def event_giving_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure inequality in the amounts raised by each event's fundraisers."""
    data = Dataset(spark, data_dir)
    return compute_concentration(data.donations, data.fundraisers, data.links)


def event_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event pairs whose totals would double-count fundraisers if summed."""
    return find_overlapping_events(Dataset(spark, data_dir).links)
