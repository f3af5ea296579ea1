"""Data marts at donation, fundraiser and event grain, plus a state, category and month cube."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from giftloom.functions.money import sum_or_zero, usd_amount
from giftloom.operators.quantiles import median, rank_counts
from giftloom.operators.skew import join_skewed
from giftloom.plans.dataset import Dataset
from giftloom.plans.membership import join_events
from giftloom.sources.workspace import materialize, publish


def enrich_donations(
    donations: DataFrame, fundraisers: DataFrame, links: DataFrame
) -> DataFrame:
    """Add fundraiser attributes and event ids to donations, keeping one row per donation.

    Both are first combined into one row per fundraiser, so the fact table is joined only once.
    """
    attributes = ["tag", "city", "state", "goal", "date_created"]
    events = links.groupBy("fund_id").agg(
        F.sort_array(F.collect_list("event_id")).alias("events")
    )
    lookup = materialize(
        fundraisers.select("fund_id", *attributes).join(events, "fund_id", "full")
    )
    return join_skewed(donations, lookup, ["fund_id"], "left").select(
        "donation_id",
        "fund_id",
        "amount",
        "currencycode",
        "created_at",
        "is_anonymous",
        *attributes,
        F.datediff("donation_date", "date_created").alias("days_since_launch"),
        F.coalesce("events", F.array()).alias("event_ids"),
    )


def _preaggregate_donations(
    donations: DataFrame, **measures: Column
) -> tuple[DataFrame, DataFrame]:
    """Return each fundraiser's distinct donor profiles and USD amount frequencies from one scan.

    ``copies`` counts the donations with each ``value``, which is null for non-USD donations.
    ``measures`` are aggregated at the same grain as ``copies``.
    """
    fund = F.col("fund_id")
    profile = F.col("profile_url")
    value = F.col("value")
    aggregated = materialize(
        donations.withColumn("value", usd_amount())
        .groupingSets([[fund, profile], [fund, value]], fund, profile, value)
        .agg(
            F.grouping(profile).cast("boolean").alias("is_amount"),
            F.count("*").alias("copies"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
    )
    return aggregated.select(fund, profile).dropna(), aggregated.filter("is_amount")


def _compute_median_usd(amounts: DataFrame, key: str) -> DataFrame:
    value_counts = amounts.select(key, "value", "copies").dropna()
    return median(rank_counts(value_counts, [key]), [key], "usd_median")


def summarize_fundraisers(
    donations: DataFrame, fundraisers: DataFrame, links: DataFrame
) -> DataFrame:
    """Aggregate event, donation and donor counts and USD amounts per fundraiser."""
    donors, amounts = _preaggregate_donations(
        donations,
        anonymous=F.count_if("is_anonymous"),
        offline=F.count_if("is_offline"),
        first=F.min("created_at"),
        last=F.max("created_at"),
    )
    total_aggs = {
        "donation_count": F.sum("copies"),
        "donor_count": F.count("profile_url"),
        "anonymous_count": F.sum("anonymous"),
        "offline_count": F.sum("offline"),
        "usd_total": F.sum(F.col("value") * F.col("copies")),
    }
    time_aggs = {"first_donation_at": F.min("first"), "last_donation_at": F.max("last")}
    donation_stats = (
        amounts.unionByName(donors, allowMissingColumns=True)
        .groupBy("fund_id")
        .agg(
            *(measure.alias(name) for name, measure in (total_aggs | time_aggs).items())
        )
    )
    medians = _compute_median_usd(amounts, "fund_id")
    event_counts = links.groupBy("fund_id").agg(F.count("*").alias("event_count"))
    return (
        fundraisers.join(event_counts, "fund_id", "left")
        .join(donation_stats, "fund_id", "left")
        .join(medians, "fund_id", "left")
        .fillna(0, ["event_count", *total_aggs])
        .select(
            "fund_id",
            "tag",
            "state",
            "date_created",
            "goal",
            "event_count",
            *total_aggs,
            "usd_median",
            *time_aggs,
        )
    )


def summarize_events(
    donations: DataFrame, fundraisers: DataFrame, links: DataFrame
) -> DataFrame:
    """Aggregate metrics per event. A donation counts in every event linked to its fundraiser."""
    links = materialize(links.drop("source_files"))
    launch_dates = fundraisers.select("fund_id", "date_created")
    members = join_skewed(links, launch_dates, ["fund_id"], "left")
    events = members.groupBy("event_id", "event_name").agg(
        F.count("*").alias("fund_count"), F.min("date_created").alias("first_launch")
    )
    donors, amounts = _preaggregate_donations(donations)
    event_amounts = materialize(
        join_events(amounts, links)
        .groupBy("event_id", "value")
        .agg(F.sum("copies").alias("copies"))
    )
    event_donors = (
        join_events(donors, links).select("event_id", "profile_url").distinct()
    )
    combined = event_amounts.unionByName(event_donors, allowMissingColumns=True)
    donation_stats = combined.groupBy("event_id").agg(
        F.sum("copies").alias("donation_count"),
        F.count("profile_url").alias("donor_count"),
        F.sum(F.col("value") * F.col("copies")).alias("usd_total"),
    )
    return (
        events.join(donation_stats, "event_id", "left")
        .join(_compute_median_usd(event_amounts, "event_id"), "event_id", "left")
        .fillna(0, ["donation_count", "donor_count", "usd_total"])
    )


def build_donation_cube(donations: DataFrame, fundraisers: DataFrame) -> DataFrame:
    """Build a cube of totals by state, tag and month; ``rolled_up`` is the grouping id bitmask.

    A fundraiser has one state and one tag, so fundraiser counts are additive over those dimensions.
    When months are rolled up, each fundraiser is counted in only one of its months, so the cube
    needs no distinct aggregate.
    """
    month = F.trunc("donation_date", "month").alias("donation_month")
    fund_months = donations.groupBy("fund_id", month).agg(
        F.count("*").alias("gifts"), F.sum(usd_amount()).alias("usd")
    )
    month_no = F.row_number().over(
        Window.partitionBy("fund_id").orderBy("donation_month")
    )
    dimensions = ["state", "tag", "donation_month"]
    base_totals = (
        fund_months.withColumn("month_no", month_no)
        .join(fundraisers, "fund_id", "left")
        .groupBy(*dimensions)
        .agg(
            F.sum("gifts").alias("gifts"),
            F.sum("usd").alias("usd"),
            F.count("fund_id").alias("active_funds"),
            F.count_if(F.isnotnull("fund_id") & (F.col("month_no") == 1)).alias(
                "new_funds"
            ),
        )
    )
    is_month_rollup = F.grouping("donation_month") == 1
    fund_count = F.when(is_month_rollup, F.sum("new_funds")).otherwise(
        F.sum("active_funds")
    )
    cube = base_totals.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("gifts").alias("donation_count"),
        fund_count.alias("fund_count"),
        sum_or_zero("usd").alias("usd_total"),
    )
    return cube.select(
        "rolled_up", *dimensions, "donation_count", "fund_count", "usd_total"
    )


def donation_analysis_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish donations joined to fundraisers and events, without dropping or duplicating rows."""
    data = Dataset(spark, data_dir)
    table = enrich_donations(data.donations, data.fundraisers, data.links)
    return publish(table, out_dir, "donation_analysis_table")


def fundraiser_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the fundraiser mart, the base table for most analyses."""
    data = Dataset(spark, data_dir)
    mart = summarize_fundraisers(data.donations, data.fundraisers, data.links)
    return publish(mart, out_dir, "fundraiser_mart")


def event_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish fundraiser counts, donor counts and donation totals per event."""
    data = Dataset(spark, data_dir)
    mart = summarize_events(data.donations, data.fundraisers, data.links)
    return publish(mart, out_dir, "event_mart")


def state_tag_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate donations by state, category and month, including all subtotals."""
    data = Dataset(spark, data_dir)
    return build_donation_cube(data.donations, data.fundraisers)
