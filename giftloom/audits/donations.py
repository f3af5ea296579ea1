"""Donation audits: orphan records, duplicate keys and payments, time zones and amount outliers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from giftloom.functions.dates import date_in_zone
from giftloom.functions.money import is_finite, is_finite_positive
from giftloom.operators.quantiles import permille, rank_values
from giftloom.operators.skew import MAX_SALTS, join_skewed
from giftloom.plans.checks import find_orphan_funds
from giftloom.plans.dataset import Dataset
from giftloom.plans.membership import with_in_event
from giftloom.session import held_setting, small_tasks
from giftloom.sources.workspace import materialize

COMPARED_ZONES = ("UTC", "America/New_York", "America/Chicago", "America/Los_Angeles")

# Fractions of one task's rows above which a key value is treated as frequent or hot.
_FREQUENT_KEY_SHARE = 1 / 32
_HOT_KEY_SHARE = 1 / 2


def find_unscraped_funds(
    donations: DataFrame, fundraisers: DataFrame, links: DataFrame
) -> DataFrame:
    """Return donation activity and event membership for fund ids missing from the dimension."""
    activity = donations.groupBy("fund_id").agg(
        F.count("*").alias("donation_count"),
        F.min("donation_date").alias("first_donation_date"),
        F.max("donation_date").alias("last_donation_date"),
    )
    return with_in_event(find_orphan_funds(activity, fundraisers), links)


def _estimate_key_frequencies(
    donations: DataFrame, keys: Sequence[str]
) -> tuple[int, dict[str, list[dict]]]:
    """Return the row count and each key's top hashes as ``item`` and approximate ``count``."""
    top_k_exprs = [
        F.call_function(
            "approx_top_k", F.xxhash64(key), F.lit(MAX_SALTS), F.lit(MAX_SALTS)
        )
        for key in keys
    ]
    totals = donations.agg(F.count("*"), *top_k_exprs).toDF("row_count", *keys)
    (stats,) = totals.toArrow().to_pylist()
    return stats.pop("row_count"), stats


def _get_hashes_above_count(frequencies: Iterable[dict], threshold: float) -> list[int]:
    return [
        entry["item"] for entry in frequencies if entry["count"] > max(threshold, 1)
    ]


def _count_versions(
    donations: DataFrame, key: str, frequent_hashes: list[int], hot_hashes: list[int]
) -> DataFrame:
    """Add ``copies`` and ``versions``, which sum to the total and distinct row counts.

    Exact duplicates share a key, so one shuffle on that key finds them and also flags rows with a
    unique key as ``is_alone``. Frequent keys are salted with a row hash. Hot keys may consist
    mostly of exact duplicates, so they are scanned separately and pre-aggregated before shuffling.
    """
    is_frequent = F.xxhash64(key).isin(frequent_hashes)
    is_hot = F.xxhash64(key).isin(hot_hashes)
    salt = F.when(is_frequent, F.xxhash64(*donations.columns))
    content_window = Window.partitionBy(key, salt).orderBy(*donations.columns)
    full_window = content_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_first_copy = F.rank().over(content_window) == F.row_number().over(content_window)
    non_hot_rows = donations.filter(~is_hot).withColumns(
        {
            "copies": F.lit(1),
            "versions": is_first_copy.cast("int"),
            "is_alone": ~is_frequent & (F.count("*").over(full_window) == 1),
        }
    )
    if not hot_hashes:
        return non_hot_rows
    hot_counts = (
        donations.filter(is_hot)
        .groupBy(*donations.columns)
        .agg(F.count("*").alias("copies"))
    )
    hot_defaults = {"versions": F.lit(1), "is_alone": F.lit(False)}
    return non_hot_rows.unionByName(hot_counts.withColumns(hot_defaults))


def _aggregate_duplicate_keys(
    key_rows: DataFrame, frequent_hashes: list[int]
) -> DataFrame:
    """Aggregate counts for each duplicate key.

    Only frequent keys are split by fund, so unique keys can be dropped after the first aggregation.
    """
    key_columns = ["key_name", "key_value"]
    is_frequent = F.xxhash64("key_value").isin(frequent_hashes)
    partial_counts = key_rows.groupBy(
        *key_columns, F.when(is_frequent, F.col("fund_id")).alias("part")
    ).agg(
        F.sum("copies").alias("row_count"),
        F.sum("versions").alias("version_count"),
        F.size(F.collect_set("fund_id")).alias("fund_count"),
    )
    is_duplicate = F.col("row_count") > 1
    totals = [
        F.sum(name).alias(name) for name in ("row_count", "version_count", "fund_count")
    ]
    return (
        partial_counts.filter(is_frequent | is_duplicate)
        .groupBy(*key_columns)
        .agg(*totals)
        .filter(is_duplicate)
    )


def find_duplicate_keys(
    donations: DataFrame, keys: Sequence[str] = ("donation_id", "checkout_id")
) -> DataFrame:
    """Find key values shared by multiple rows. A ``version_count`` of 1 means exact duplicates.

    Frequent and hot keys are estimated. The estimates only affect partitioning; counts are exact.
    """
    spark = donations.sparkSession
    partition_key = keys[0]
    row_count, frequencies = _estimate_key_frequencies(donations, keys)
    # With nearly one set per row, hash aggregation falls back to a sort that uses twice the memory.
    force_sort_agg = held_setting(
        spark, "spark.sql.execution.useObjectHashAggregateExec", "false"
    )
    with small_tasks(spark, row_count * len(keys)), force_sort_agg:
        rows_per_task = row_count / int(spark.conf.get("spark.sql.shuffle.partitions"))
        frequent_hashes = _get_hashes_above_count(
            chain(*frequencies.values()), _FREQUENT_KEY_SHARE * rows_per_task
        )
        hot_hashes = _get_hashes_above_count(
            frequencies[partition_key], _HOT_KEY_SHARE * rows_per_task
        )
        key_rows = _count_versions(
            donations, partition_key, frequent_hashes, hot_hashes
        ).unpivot(
            ["fund_id", "copies", "versions", "is_alone"],
            list(keys),
            "key_name",
            "key_value",
        )
        candidates = key_rows.filter(
            ~F.col("is_alone") | (F.col("key_name") != partition_key)
        )
        return materialize(_aggregate_duplicate_keys(candidates, frequent_hashes))


def find_double_submissions(keyed_donations: DataFrame) -> DataFrame:
    """Find donations with the same checkout, fundraiser, amount and currency as an earlier one.

    A checkout id of zero is a placeholder shared by unrelated donations, so it is excluded. A
    donation without a valid timestamp sorts last, and its ``seconds_later`` is null.
    """
    columns = ["donation_id", "checkout_id", "fund_id", "amount", "currencycode"]
    # A struct join key matches even when the currency is null.
    candidates = (
        materialize(keyed_donations.select(*columns, "created_at"))
        .dropna(subset=["fund_id"])
        .filter(F.col("checkout_id").rlike("[^0.]") & is_finite(F.col("amount")))
        .withColumn("payment", F.struct(*columns[1:]))
    )
    earliest = F.min(F.struct(F.isnull("created_at"), "created_at", "donation_id"))
    payments = candidates.groupBy("payment").agg(
        earliest.alias("original"), F.count("*").alias("copies")
    )
    duplicates = join_skewed(
        candidates, materialize(payments.filter("copies > 1")), ["payment"]
    )
    delay = F.unix_seconds("created_at") - F.unix_seconds("original.created_at")
    return duplicates.filter("donation_id != original.donation_id").select(
        *columns,
        F.col("original.donation_id").alias("original_donation_id"),
        delay.alias("seconds_later"),
    )


def count_daily_by_zone(
    donations: DataFrame, zones: Sequence[str] = COMPARED_ZONES
) -> DataFrame:
    """Count donations per time zone and local date, and how many fall on a different UTC date."""
    timestamp = F.col("created_at")
    local_dates = [
        F.struct(
            F.lit(zone).alias("time_zone"),
            date_in_zone(timestamp, zone).alias("local_date"),
        )
        for zone in zones
    ]
    return (
        donations.select(
            date_in_zone(timestamp).alias("utc_date"), F.inline(F.array(*local_dates))
        )
        .dropna(subset=["local_date"])
        .groupBy("time_zone", "local_date")
        .agg(
            F.count("*").alias("donation_count"),
            F.count_if(F.col("local_date") != F.col("utc_date")).alias("shifted_count"),
        )
    )


def flag_amount_outliers(donations: DataFrame, cutoff_permille: int = 999) -> DataFrame:
    """Find amounts that are non-finite, non-positive or above their currency's exact quantile."""
    amount = F.col("amount")
    # Wrap the currency in a struct to make the join null-safe.
    with_currency = donations.withColumn("currency", F.struct("currencycode"))
    ranked = rank_values(
        with_currency, ["currency"], F.when(is_finite_positive(amount), amount)
    )
    cutoffs = materialize(permille(ranked, ["currency"], cutoff_permille, "cutoff"))
    reason = (
        F.when(~is_finite(amount), "not_finite")
        .when(amount <= 0, "not_positive")
        .when(amount > F.col("cutoff"), "extreme")
    )
    return (
        join_skewed(with_currency, cutoffs, ["currency"], "left")
        .select(
            "donation_id",
            "fund_id",
            "currencycode",
            amount,
            "cutoff",
            reason.alias("reason"),
        )
        .dropna(subset=["reason"])
    )


def orphan_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List fundraisers that have donations but no scraped page, as a backlog for the scraper."""
    dataset = Dataset(spark, data_dir)
    return find_unscraped_funds(dataset.donations, dataset.fundraisers, dataset.links)


def duplicate_donation_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate donation and checkout ids, distinguishing exact duplicates from conflicts."""
    return find_duplicate_keys(Dataset(spark, data_dir).donations)


def double_submitted_donations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments recorded twice under different ids, which deduplication by id misses."""
    return find_double_submissions(Dataset(spark, data_dir).keyed_donations)


def donation_dates_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily donation counts across time zones."""
    return count_daily_by_zone(Dataset(spark, data_dir).donations)


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the amounts that would distort totals and regressions."""
    return flag_amount_outliers(Dataset(spark, data_dir).donations)
