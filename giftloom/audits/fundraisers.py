"""Fundraiser audits: duplicate scrapes and mismatches between pages and donations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftloom.functions.money import HALF_CENT, finite_amount, is_finite
from giftloom.operators.changes import differing_fields
from giftloom.operators.sequences import SlicedGroups
from giftloom.operators.skew import join_skewed
from giftloom.plans.checks import key_counts
from giftloom.plans.curated import (
    cleaned,
    cleaned_columns,
    get_valid_scrapes,
    scrape_order,
)
from giftloom.plans.dataset import Dataset
from giftloom.schemas import DIMENSION_COLUMNS, INDEX, PAGE_COLUMNS

# Page metrics that change while a fundraiser is active.
TRACKED_COLUMNS = ("n_donors", "progress", "goal")


def _add_row_ids(raw: DataFrame) -> DataFrame:
    """Add a ``row_id`` to valid scrapes so that even exact duplicates can be split across tasks.

    The ids are assigned during the scan, before any shuffle, so they are stable across task retries.
    """
    return get_valid_scrapes(raw).withColumn("row_id", F.monotonically_increasing_id())


def _order_scrapes(scrapes: DataFrame, columns: tuple[str, ...]) -> SlicedGroups:
    projected = scrapes.select("fund_id", "source_index", *columns, "row_id")
    return SlicedGroups.of(projected, ["fund_id"], [*scrape_order(columns), "row_id"])


def find_dropped_scrapes(raw: DataFrame) -> DataFrame:
    """Return raw rows dropped by curation, with the columns that differ from the retained row."""
    duplicate_keys = key_counts(get_valid_scrapes(raw), ["fund_id"]).filter(
        "row_count > 1"
    )
    duplicate_scrapes = join_skewed(
        _add_row_ids(raw), duplicate_keys, ["fund_id"], "left_semi"
    )
    ordered = _order_scrapes(duplicate_scrapes, PAGE_COLUMNS).sums(
        before={"earlier": F.lit(1)}
    )
    numbered = ordered.rows.select(
        "fund_id",
        "source_index",
        (F.col("earlier") + 1).alias("copy_no"),
        F.struct(*cleaned_columns(PAGE_COLUMNS)).alias("values"),
    )
    retained = numbered.filter("copy_no = 1").select(
        "fund_id", F.col("values").alias("kept")
    )
    dropped_duplicates = join_skewed(
        numbered.filter("copy_no > 1"), retained, ["fund_id"]
    ).select(
        "fund_id",
        "source_index",
        F.lit("later_copy").alias("reason"),
        "copy_no",
        differing_fields(F.col("values"), F.col("kept"), PAGE_COLUMNS).alias(
            "differing_columns"
        ),
    )
    null_key_rows = raw.filter(cleaned("fund_id").isNull()).select(
        F.lit(None).cast("string").alias("fund_id"),
        cleaned(INDEX).alias("source_index"),
        F.lit("no_key").alias("reason"),
        raw["fund_id"].alias("rejected_id"),
    )
    return null_key_rows.unionByName(dropped_duplicates, allowMissingColumns=True)


def build_page_versions(raw: DataFrame) -> DataFrame:
    """Collapse consecutive scrapes with unchanged tracked metrics into one row per version."""
    metrics = F.struct(*cleaned_columns(TRACKED_COLUMNS))
    change_flag = F.col("is_new").cast("long")
    scrapes = (
        _order_scrapes(_add_row_ids(raw), DIMENSION_COLUMNS)
        .look_back(
            1,
            lambda window: {"is_new": ~metrics.eqNullSafe(F.lag(metrics).over(window))},
        )
        .sums(
            before={"earlier_versions": change_flag},
            overall={"version_count": change_flag},
        )
        .rows
    )
    version_no = (F.col("earlier_versions") + change_flag).alias("version_no")
    versions = scrapes.groupBy("fund_id", version_no).agg(
        F.min("source_index").alias("first_index"),
        F.count("*").alias("scrape_count"),
        *(F.max(cleaned(name)).alias(name) for name in TRACKED_COLUMNS),
        F.max("version_count").alias("version_count"),
    )
    is_latest = F.col("version_no") == F.col("version_count")
    return versions.withColumn("is_latest", is_latest).drop("version_count")


def reconcile(fundraisers: DataFrame, keyed_donations: DataFrame) -> DataFrame:
    """Compare each page's reported donation count and total with its scraped donations."""
    donation_totals = keyed_donations.groupBy("fund_id").agg(
        F.count("*").alias("donation_count"),
        F.sum(finite_amount()).alias("amount_total"),
    )
    progress = F.col("progress")
    difference = F.abs(progress - F.col("amount_total"))
    amount_matches = F.when(is_finite(progress), difference <= HALF_CENT)
    return (
        fundraisers.join(donation_totals, "fund_id", "left")
        .fillna(0, ["donation_count", "amount_total"])
        .select(
            "fund_id",
            "n_donors",
            "donation_count",
            progress,
            "amount_total",
            (F.col("n_donors") == F.col("donation_count")).alias("count_matches"),
            amount_matches.alias("amount_matches"),
        )
    )


def find_launch_date_conflicts(
    fundraisers: DataFrame, donations: DataFrame
) -> DataFrame:
    """Find fundraisers with donations that record a different launch date or predate the launch.

    Donations are pre-aggregated by each date column separately, so the join input per fundraiser
    is bounded by the number of distinct dates.
    """
    launch_date = F.col("date_created")
    donation_count = F.col("gifts")
    launches = fundraisers.select("fund_id", launch_date).dropna()
    date_columns = ["donation_date", "fundraiser_date_created"]
    daily_counts = donations.groupingSets(
        [["fund_id", name] for name in date_columns], "fund_id", *date_columns
    ).agg(
        F.count("*").alias("gifts"), F.grouping("donation_date").alias("is_by_launch")
    )
    mismatch_count = F.when(
        F.col("fundraiser_date_created") != launch_date, donation_count
    ).otherwise(0)
    early_count = F.when(
        F.col("donation_date") < launch_date, donation_count
    ).otherwise(0)
    return (
        daily_counts.join(launches, "fund_id")
        .groupBy("fund_id", launch_date)
        .agg(
            F.sum(donation_count * F.col("is_by_launch")).alias("donation_count"),
            F.sum(mismatch_count).alias("inherited_mismatches"),
            F.sum(early_count).alias("early_donations"),
            F.min("donation_date").alias("first_donation_date"),
        )
        .filter("inherited_mismatches > 0 OR early_donations > 0")
    )


def find_invalid_descriptions(texts: DataFrame) -> DataFrame:
    """Find descriptions with uppercase letters or an incorrect stated length in code points."""
    description = F.coalesce("description", F.lit(""))
    actual_length = F.length(description).cast("long")
    checked = texts.select(
        "fund_id",
        F.col("length").alias("stated_length"),
        actual_length.alias("actual_length"),
        F.coalesce(F.col("length") != actual_length, F.lit(False)).alias(
            "length_differs"
        ),
        description.rlike(r"\p{Lu}").alias("has_upper_case"),
    )
    return checked.filter("length_differs OR has_upper_case")


def discarded_fundraiser_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every raw fundraiser row excluded from the curated tables, with the reason."""
    return find_dropped_scrapes(Dataset(spark, data_dir).raw_fundraisers)


def fundraiser_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history of each page's donation count, progress and goal from repeated scrapes."""
    return build_page_versions(Dataset(spark, data_dir).raw_fundraisers)


def fundraiser_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile scraped donations against the totals reported on each fundraiser's page."""
    dataset = Dataset(spark, data_dir)
    return reconcile(dataset.fundraisers, dataset.keyed_donations)


def creation_date_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find launch dates that conflict with the fundraiser's donation records."""
    dataset = Dataset(spark, data_dir)
    return find_launch_date_conflicts(dataset.fundraisers, dataset.donations)


def description_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that descriptions are lowercase and of the stated length, as curation assumes."""
    return find_invalid_descriptions(Dataset(spark, data_dir).texts)
