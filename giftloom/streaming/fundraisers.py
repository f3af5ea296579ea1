"""Streaming updates to the fundraiser dimension and the event bridge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from giftloom.jobs.bridge import BridgeStore
from giftloom.plans.curated import cleaned_columns, get_valid_scrapes
from giftloom.plans.dataset import Dataset
from giftloom.plans.membership import get_latest_lists
from giftloom.schemas import DIMENSION_COLUMNS, DIMENSION_SCHEMA, LANDED_LIST_SCHEMA
from giftloom.sources.versioned import KeyedTable
from giftloom.sources.workspace import resolve_output_folder
from giftloom.streaming.replay import replay


class StreamingFundraiserDimension:
    """Maintains the fundraiser dimension so that it matches a full rebuild after each batch."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = KeyedTable(
            spark, f"{folder}/dim_fundraisers", DIMENSION_SCHEMA, ["fund_id"]
        )

    def follow(self, raw_df: DataFrame) -> DataStreamWriter:
        """Upsert each fundraiser's first scrape by export order, regardless of arrival order.

        The first raw row is tracked as a running minimum. Struct comparison sorts nulls first, so
        each field is preceded by an is-null flag to sort nulls last.
        """
        sort_key = F.struct(
            *(
                field
                for name in ("source_index", *DIMENSION_COLUMNS)
                for field in (F.isnull(name).alias(f"lacks_{name}"), F.col(name))
            )
        )
        first_scrapes = (
            get_valid_scrapes(raw_df)
            .groupBy("fund_id")
            .agg(F.min(sort_key).alias("first"))
            .select("fund_id", "first.*")
            .select("fund_id", *cleaned_columns(DIMENSION_COLUMNS))
        )
        return first_scrapes.writeStream.outputMode("update").foreachBatch(
            self.table.upsert
        )


class StreamingEventBridge:
    """Maintains the event bridge table and the current version of each ID list."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.lists = KeyedTable(
            spark, f"{folder}/event_lists", LANDED_LIST_SCHEMA, ["source_file"]
        )
        self.bridge = BridgeStore(spark, folder)

    def follow(self, delivered_lists: DataFrame) -> DataStreamWriter:
        """Upsert lists newer than the stored version of the same file, then update the bridge."""
        return delivered_lists.writeStream.foreachBatch(self._apply_batch)

    def _apply_batch(self, delivered_lists: DataFrame, batch_id: int) -> None:
        incoming = get_latest_lists(delivered_lists)
        stored = self.lists.read_before(batch_id)
        is_outdated = [
            incoming["source_file"] == stored["source_file"],
            incoming["delivery_id"] <= stored["delivery_id"],
        ]
        updated_lists = self.lists.upsert(
            incoming.join(stored, is_outdated, "left_anti"), batch_id
        )
        self.bridge.apply(updated_lists, batch_id)


def stream_dim_fundraisers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay scraped pages out of order to build the same dimension as the batch job."""
    folder = resolve_output_folder(spark, out_dir)
    job = StreamingFundraiserDimension(spark, folder)
    replay(job.follow, folder, Dataset(spark, data_dir).raw_fundraisers)
    return job.table.read(missing_ok=True)


def stream_event_membership(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the delivered lists out of order, adding and removing links as versions arrive."""
    folder = resolve_output_folder(spark, out_dir)
    job = StreamingEventBridge(spark, folder)
    replay(job.follow, folder, Dataset(spark, data_dir).delivered_lists)
    return job.bridge.read()
