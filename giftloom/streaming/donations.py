"""Streaming deduplication and daily aggregation of raw donations.

Scraped donations arrive months late, so neither job uses a watermark or drops late rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from giftloom.functions.dates import date_in_zone
from giftloom.functions.money import finite_amount, sum_or_zero
from giftloom.operators.filters import drop_computed_nulls
from giftloom.plans.curated import clean_donations, cleaned_columns
from giftloom.plans.dataset import Dataset
from giftloom.schemas import FACT_SCHEMA
from giftloom.sources.versioned import AppendTable, KeyedTable
from giftloom.sources.workspace import resolve_output_folder
from giftloom.streaming.replay import replay

DAILY_INPUT_COLUMNS = ("fund_id", "created_at", "amount", "currencycode")
DAILY_KEY = ("fund_id", "donation_date", "currencycode")
DAILY_SCHEMA = (
    "fund_id string, donation_date date, currencycode string, "
    "donation_count long, amount_total double, largest_amount double"
)


class DistinctDonations:
    """Maintains a table of cleaned, deduplicated donations."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = AppendTable(spark, f"{folder}/distinct_donations", FACT_SCHEMA)

    def follow(self, raw_df: DataFrame) -> DataStreamWriter:
        """Append each cleaned donation only in the batch where it first appears.

        Streaming ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an
        aggregation combines duplicates before the shuffle. In a stream, ``current_timestamp`` is
        the batch's logged timestamp, so a row is new exactly when its minimum and maximum
        ``seen_at`` are equal, even on a retry.
        """
        new_donations = (
            clean_donations(raw_df)
            .withColumn("seen_at", F.current_timestamp())
            .groupBy(*self.table.columns)
            .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
            .filter("is_new")
        )
        return new_donations.writeStream.outputMode("update").foreachBatch(
            self.table.append
        )


class DailyTotals:
    """Maintains donation counts and amounts per fundraiser, date and currency."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = KeyedTable(
            spark, f"{folder}/daily_fund_totals", DAILY_SCHEMA, DAILY_KEY
        )

    def follow(self, raw_df: DataFrame) -> DataStreamWriter:
        """Upsert the totals affected by each batch, however old the donation date is."""
        donations = raw_df.select(*cleaned_columns(DAILY_INPUT_COLUMNS))
        dated_df = donations.withColumn(
            "donation_date", date_in_zone(F.col("created_at"))
        )
        totals = (
            drop_computed_nulls(dated_df, "fund_id", "donation_date")
            .groupBy(*DAILY_KEY)
            .agg(
                F.count("*").alias("donation_count"),
                sum_or_zero(finite_amount()).alias("amount_total"),
                F.max(finite_amount()).alias("largest_amount"),
            )
        )
        return totals.writeStream.outputMode("update").foreachBatch(self.table.upsert)


def stream_distinct_donations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay and deduplicate donations, no matter how often or how late duplicates arrive."""
    folder = resolve_output_folder(spark, out_dir)
    job = DistinctDonations(spark, folder)
    replay(job.follow, folder, Dataset(spark, data_dir).raw_donations)
    return job.table.read()


def stream_daily_fund_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay donations into daily totals per fundraiser, updating past dates for late arrivals."""
    dataset = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    job = DailyTotals(spark, folder)
    replay(job.follow, folder, dataset.raw_donations.select(*DAILY_INPUT_COLUMNS))
    return job.table.read(missing_ok=True)
