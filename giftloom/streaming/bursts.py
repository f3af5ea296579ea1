"""Streaming sessionization of each fundraiser's donations into bursts.

Spark's session windows either need a watermark, which would drop late donations, or rewrite every
session in every batch. Instead, each batch is merged into only the affected fundraisers' bursts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from giftloom.functions.money import sum_or_zero, usd_amount
from giftloom.operators.filters import drop_computed_nulls
from giftloom.plans.curated import cleaned_columns
from giftloom.plans.dataset import Dataset
from giftloom.sources.versioned import KeyedTable
from giftloom.sources.workspace import resolve_output_folder
from giftloom.streaming.replay import replay

BURST_GAP_SECONDS = 30 * 60
BURST_SCHEMA = (
    "fund_id string, started_at timestamp, ended_at timestamp, donation_count long, "
    "usd_total double"
)
INPUT_COLUMNS = ("fund_id", "created_at", "amount", "currencycode")


def build_partial_bursts(donations: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate donations into time buckets of ``gap_seconds``, which never span two bursts.

    This bounds the rows per fundraiser by the time range, regardless of donation volume.
    """
    bucket = F.floor(F.unix_seconds("created_at") / gap_seconds).alias("cell")
    bursts = (
        drop_computed_nulls(donations, "fund_id", "created_at")
        .groupBy("fund_id", bucket)
        .agg(
            F.min("created_at").alias("started_at"),
            F.max("created_at").alias("ended_at"),
            F.count("*").alias("donation_count"),
            sum_or_zero(usd_amount()).alias("usd_total"),
        )
    )
    return bursts.drop("cell")


def compute_burst_changes(
    stored_df: DataFrame, new_df: DataFrame, gap_seconds: int
) -> DataFrame:
    """Merge new partial bursts with stored bursts and return the rows to upsert or delete.

    The first row of each changed burst carries the merged totals. Its later rows that were already
    stored are flagged ``is_absorbed`` for deletion.
    """
    combined = stored_df.withColumn("is_new", F.lit(False)).unionByName(
        new_df.withColumn("is_new", F.lit(True))
    )
    fund_window = Window.partitionBy("fund_id").orderBy("started_at", "is_new")
    max_prior_end = F.max("ended_at").over(
        fund_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = (
        F.unix_seconds("started_at") - F.unix_seconds(max_prior_end) <= gap_seconds
    )
    burst_window = Window.partitionBy("fund_id", "burst_no")
    return (
        combined.withColumn("is_absorbed", is_within_gap.eqNullSafe(True))
        .withColumn("burst_no", F.count_if(~F.col("is_absorbed")).over(fund_window))
        .withColumns(
            {
                "ended_at": F.max("ended_at").over(burst_window),
                "donation_count": F.sum("donation_count").over(burst_window),
                "usd_total": F.sum("usd_total").over(burst_window),
                "is_changed": F.max("is_new").over(burst_window),
            }
        )
        .filter("is_changed AND NOT (is_new AND is_absorbed)")
    )


class BurstTracker:
    """Maintains a table of bursts: runs of a fund's donations at most ``gap_seconds`` apart."""

    def __init__(
        self, spark: SparkSession, folder: str, gap_seconds: int = BURST_GAP_SECONDS
    ) -> None:
        key_columns = ["fund_id", "started_at"]
        self.table = KeyedTable(
            spark, f"{folder}/donation_bursts", BURST_SCHEMA, key_columns
        )
        self._gap_seconds = gap_seconds

    def follow(self, raw_df: DataFrame) -> DataStreamWriter:
        """Update the stored bursts on each batch. A late donation may merge two bursts."""
        return raw_df.select(*cleaned_columns(INPUT_COLUMNS)).writeStream.foreachBatch(
            self._merge
        )

    def _merge(self, donations: DataFrame, batch_id: int) -> None:
        fund_ids = donations.select("fund_id").distinct()
        stored_bursts = self.table.read_before(batch_id).join(
            fund_ids, "fund_id", "left_semi"
        )
        partial_bursts = build_partial_bursts(donations, self._gap_seconds)
        changes = compute_burst_changes(
            stored_bursts, partial_bursts, self._gap_seconds
        )
        self.table.upsert(changes, batch_id, delete_if=F.col("is_absorbed"))


def stream_donation_bursts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay donations and group them into activity bursts, e.g. after a share or an update."""
    folder = resolve_output_folder(spark, out_dir)
    tracker = BurstTracker(spark, folder)
    replay(
        tracker.follow,
        folder,
        Dataset(spark, data_dir).raw_donations.select(*INPUT_COLUMNS),
    )
    return tracker.table.read(missing_ok=True)
