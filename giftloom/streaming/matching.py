"""Buffer donations until the matching fundraiser has been scraped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from giftloom.operators.skew import join_skewed
from giftloom.plans.curated import cleaned_columns
from giftloom.plans.dataset import Dataset
from giftloom.sources.tables import read_table, create_small_dataframe, write_table
from giftloom.sources.versioned import AppendTable, KeyedTable
from giftloom.sources.workspace import materialize, resolve_output_folder
from giftloom.streaming.replay import replay

DONATION_COLUMNS = ("donation_id", "fund_id", "amount", "created_at")
LEDGER_SCHEMA = "donation_id string, fund_id string, amount double, created_at timestamp, status string"


class DonationMatcher:
    """Joins the donation and fundraiser streams using persisted tables as state.

    A stream-stream join without a time bound would keep every donation in state indefinitely, with
    all rows for the hottest key in one task. Instead, ``funds`` stores the distinct scraped IDs,
    and resolved donations are appended to ``ledger``, which no batch reads. Pending donations are
    carried between batches in two alternating folders, so a retried batch's input has not been
    overwritten.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        path = f"{folder}/scraped_funds"
        self.funds = KeyedTable(
            spark, path, "fund_id string", ["fund_id"], bucketed=True
        )
        self.ledger = AppendTable(spark, f"{folder}/donation_ledger", LEDGER_SCHEMA)
        self._spark = spark
        self._waiting_paths = [
            f"{folder}/waiting_donations/{parity}" for parity in ("even", "odd")
        ]

    def follow(
        self, raw_donations: DataFrame, raw_fundraisers: DataFrame
    ) -> DataStreamWriter:
        """Emit each donation once, in the first batch where its fundraiser is available."""
        donations = raw_donations.select(*cleaned_columns(DONATION_COLUMNS))
        is_scrape = F.lit(True).alias("is_scrape")
        scrapes = raw_fundraisers.select(*cleaned_columns(["fund_id"]), is_scrape)
        combined = donations.unionByName(scrapes, allowMissingColumns=True)
        return combined.writeStream.foreachBatch(self._match_batch)

    def statuses(self) -> DataFrame:
        """Return one row per donation received so far, with its current ``status``."""
        last_batch_id = max(self.ledger.versions(), default=-1)
        return self.ledger.read().unionByName(self.waiting_after(last_batch_id))

    def waiting_after(self, batch_id: int) -> DataFrame:
        """Return donations pending after ``batch_id``; valid only for the last two batches."""
        if batch_id < 0:
            return create_small_dataframe(self._spark, [], LEDGER_SCHEMA)
        return read_table(self._spark, self._waiting_paths[batch_id % 2], LEDGER_SCHEMA)

    def _match_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        keys = materialize(
            batch_df.groupBy("fund_id").agg(F.max("is_scrape").alias("is_scrape"))
        )
        stored_ids = self.funds.read_before(batch_id).join(keys, "fund_id", "left_semi")
        scraped_ids = keys.filter("is_scrape").select("fund_id").dropna()
        known_ids = materialize(
            stored_ids.withColumn("is_familiar", F.lit(True)).join(
                scraped_ids, "fund_id", "full"
            )
        )
        self.funds.upsert(known_ids.filter(F.isnull("is_familiar")), batch_id)

        donations = batch_df.filter(F.isnull("is_scrape")).select(*DONATION_COLUMNS)
        pending_df = donations.union(
            self.waiting_after(batch_id - 1).select(*DONATION_COLUMNS)
        )
        status_lookup = known_ids.select("fund_id", F.lit("released").alias("status"))
        unmatched_status = F.when(F.isnull("fund_id"), "no_key").otherwise("waiting")
        status_df = join_skewed(pending_df, status_lookup, ["fund_id"], "left").select(
            *DONATION_COLUMNS, F.coalesce("status", unmatched_status).alias("status")
        )
        write_table(
            status_df.filter("status = 'waiting'"), self._waiting_paths[batch_id % 2]
        )
        self.ledger.append(status_df.filter("status != 'waiting'"), batch_id)


def stream_donation_matching(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay donations and fundraisers together and return each donation's match status."""
    dataset = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    matcher = DonationMatcher(spark, folder)
    donations = dataset.raw_donations.select(*DONATION_COLUMNS)
    replay(matcher.follow, folder, donations, dataset.raw_fundraisers.select("fund_id"))
    return matcher.statuses()
