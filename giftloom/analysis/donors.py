"""Donation summaries and cohort retention for donors with a profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from giftloom.functions.dates import month_number
from giftloom.functions.money import sum_or_zero, usd_amount
from giftloom.operators.filters import drop_computed_nulls
from giftloom.operators.skew import join_skewed
from giftloom.plans.dataset import Dataset
from giftloom.plans.membership import event_funds, join_events
from giftloom.schemas import LINK_KEY
from giftloom.sources.workspace import materialize, publish


def compute_cohort_retention(donations: DataFrame, links: DataFrame) -> DataFrame:
    """Compute the share of each monthly cohort that donates in each subsequent month.

    Cohorts are split by whether the donor gave to an event fundraiser on their first day. Donations
    are first aggregated per donor and month, so window sizes are bounded by the number of months.
    """
    valid_donations = drop_computed_nulls(
        donations.dropna(subset=["profile_url"]), "donation_date"
    )
    # Integer sort key that orders by date and, within a date, puts event donations (even) first.
    sort_key = F.unix_date("donation_date") * 2 + F.isnull("in_event").cast("int")
    donor_months = (
        join_skewed(valid_donations, event_funds(links), ["fund_id"], "left")
        .groupBy("profile_url", F.trunc("donation_date", "month").alias("month"))
        .agg(F.min(sort_key).alias("entry"))
    )
    donor_window = Window.partitionBy("profile_url")
    cohort_keys = ["cohort_month", "via_event"]
    with_cohort = donor_months.withColumns(
        {
            "cohort_month": F.min("month").over(donor_window),
            "via_event": F.min("entry").over(donor_window) % 2 == 0,
        }
    )
    months_since = month_number(F.col("month")) - month_number(F.col("cohort_month"))
    active_counts = with_cohort.groupBy(
        *cohort_keys, months_since.alias("months_since")
    ).agg(F.count("*").alias("active_donors"))
    # Every donor is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_donors").over(Window.partitionBy(*cohort_keys))
    with_size = active_counts.withColumn("cohort_size", cohort_size)
    return with_size.withColumn(
        "retention", F.col("active_donors") / F.col("cohort_size")
    )


def summarize_donors(keyed_donations: DataFrame, links: DataFrame) -> DataFrame:
    """Aggregate donation, fundraiser and event counts and USD totals per donor profile."""
    donor_funds = materialize(
        keyed_donations.dropna(subset=["profile_url"])
        .groupBy("profile_url", "fund_id")
        .agg(
            F.count("*").alias("gifts"),
            F.sum(usd_amount()).alias("usd"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
    )
    links = materialize(links.select(*LINK_KEY))
    with_event_flag = join_skewed(donor_funds, event_funds(links), ["fund_id"], "left")
    totals = with_event_flag.groupBy("profile_url").agg(
        F.sum("gifts").alias("donation_count"),
        F.count("fund_id").alias("fund_count"),
        sum_or_zero("usd").alias("usd_total"),
        F.min("first_at").alias("first_donation_at"),
        F.max("last_at").alias("last_donation_at"),
        sum_or_zero(F.when(F.col("in_event"), F.col("gifts"))).alias(
            "event_donation_count"
        ),
    )
    event_counts = (
        join_events(donor_funds, links)
        .groupBy("profile_url")
        .agg(F.count_distinct("event_id").alias("event_count"))
    )
    return totals.join(event_counts, "profile_url", "left").fillna({"event_count": 0})


def donor_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare retention between donors acquired through an event and other donors."""
    data = Dataset(spark, data_dir)
    return compute_cohort_retention(data.donations, data.links)


def donor_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the donor mart, used to distinguish one-time donors from repeat disaster donors."""
    data = Dataset(spark, data_dir)
    return publish(
        summarize_donors(data.keyed_donations, data.links), out_dir, "donor_mart"
    )
