"""Jobs that incrementally merge a newer export into stored tables, writing only changed rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from giftloom.functions.cleaning import is_absent
from giftloom.functions.dates import month_label
from giftloom.jobs.build import Build
from giftloom.jobs.raw import load_export
from giftloom.operators.changes import classify_incoming
from giftloom.operators.skew import fits_broadcast, join_skewed
from giftloom.plans import curated
from giftloom.plans.checks import key_counts
from giftloom.plans.dataset import Dataset
from giftloom.schemas import DIMENSION_SCHEMA, FACT_SCHEMA, TEXT_SCHEMA
from giftloom.sources.tables import observe_metrics, write_table
from giftloom.sources.versioned import KeyedTable
from giftloom.sources.workspace import materialize, release

_IS_CHANGE = "change_type != 'unchanged'"


def _prefilter_stored_rows(
    stored_df: DataFrame, raw_df: DataFrame, key: str, is_compact: bool = False
) -> DataFrame:
    """Return at least the stored rows whose key is in the export.

    Bucketing avoids shuffling the stored table. A compacted table already joins without a shuffle,
    so prefiltering it is only worth the scan when the keys can be broadcast.
    """
    keys_df = raw_df.select(*curated.cleaned_columns([key])).distinct()
    if is_compact and not fits_broadcast(keys_df):
        return stored_df
    return stored_df.join(keys_df, key, "left_semi")


def _fingerprint_export(raw_df: DataFrame) -> tuple[str, DataFrame]:
    """Return an order-independent fingerprint and a temporary table of the rows without an ID.

    Both are computed in one pass. The stage ends in a write rather than a shuffle, so task retries
    do not double-count the observed metrics.
    """
    row_hash = F.xxhash64(*(F.coalesce(name, F.lit("")) for name in raw_df.columns))
    observed_df, metrics = observe_metrics(
        raw_df, count=F.count("*"), total=F.sum(row_hash.cast("decimal(38,0)"))
    )
    keyless_df = materialize(observed_df.filter(is_absent(F.col("donation_id"))))
    return (
        f"{metrics.get['count']}-{int(metrics.get['total'] or 0) % 2**64:016x}",
        keyless_df,
    )


class DonationStore:
    """Storage for donations, deduplicated by ID.

    Rows without an ID are counted in the ``keyless`` side table under their export's ``load_id``.
    Merging an export again replaces only that export's keyless rows.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        path = f"{folder}/unique_donations"
        self.table = KeyedTable(
            spark, path, FACT_SCHEMA, ["donation_id"], bucketed=True
        )
        self.keyless = KeyedTable(
            spark,
            f"{folder}/keyless_donations",
            f"{FACT_SCHEMA}, load_id string, row_count long",
            [*StructType.fromDDL(FACT_SCHEMA).names, "load_id"],
        )

    def rebuild(self, raw_df: DataFrame) -> DataFrame:
        """Overwrite the table with each donation's first scrape and return the stored rows."""
        version = self.table.next_version()
        self.keyless.replace(self._set_aside(raw_df, "rebuild"), version)
        return self.table.replace(curated.keyed_donations(raw_df), version)

    def merge(self, raw_df: DataFrame, load_id: str | None = None) -> DataFrame:
        """Upsert donations from a newer export and return each with its ``change_type``.

        The main table is written last, so an interrupted merge is retried under the same version.
        ``load_id`` defaults to a fingerprint of all rows in the export.
        """
        version = self.table.next_version()
        self._merge_keyless(raw_df, load_id, version)
        incoming_df = curated.keyed_donations(raw_df)
        is_compact = self.table.is_compact_before(version)
        stored_df = _prefilter_stored_rows(
            self.table.read_before(version), raw_df, "donation_id", is_compact
        )
        classified_df = materialize(
            classify_incoming(stored_df, incoming_df, self.table.key).drop(
                "changed_columns"
            )
        )
        self.table.upsert(classified_df.filter(_IS_CHANGE), version)
        return classified_df

    def _merge_keyless(
        self, raw_df: DataFrame, load_id: str | None, version: int
    ) -> None:
        if load_id:
            self.keyless.upsert(self._set_aside(raw_df, load_id), version)
            return
        fingerprint, keyless_df = _fingerprint_export(raw_df)
        try:
            self.keyless.upsert(self._set_aside(keyless_df, fingerprint), version)
        finally:
            release(keyless_df)

    def _set_aside(self, raw_df: DataFrame, load_id: str) -> DataFrame:
        keyless_df = curated.keyless_donations(raw_df).withColumn(
            "load_id", F.lit(load_id)
        )
        return key_counts(keyless_df, self.keyless.key)


class FundraiserStore:
    """Storage for the fundraiser dimension and text tables, keeping their keys in sync."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        make_table = partial(KeyedTable, spark, key=["fund_id"], bucketed=True)
        self.dimension = make_table(f"{folder}/dim_fundraisers", DIMENSION_SCHEMA)
        self.texts = make_table(f"{folder}/fundraiser_text", TEXT_SCHEMA)

    def read(self) -> DataFrame:
        """Join the two tables at the latest version committed to both."""
        version = self.texts.next_version()
        return self.dimension.read_before(version).join(
            self.texts.read_before(version), "fund_id"
        )

    def rebuild(self, raw_df: DataFrame) -> None:
        """Overwrite both tables with the first scrape of each fundraiser."""
        version = self.texts.next_version()
        self.dimension.replace(curated.build_fundraiser_dimension(raw_df), version)
        self.texts.replace(curated.build_fundraiser_texts(raw_df), version)

    def merge(self, raw_df: DataFrame) -> DataFrame:
        """Upsert fundraisers from a newer export and return the changes for each.

        The text table is written last and determines the version, so a merge interrupted between
        the two writes is retried for both tables.
        """
        version = self.texts.next_version()
        incoming_df = curated.fundraiser_pages(raw_df)
        dimension_df, texts_df = (
            _prefilter_stored_rows(table.read_before(version), raw_df, "fund_id")
            for table in (self.dimension, self.texts)
        )
        stored_df = dimension_df.join(texts_df, "fund_id")
        classified_df = materialize(
            classify_incoming(stored_df, incoming_df, ["fund_id"])
        )
        changed_df = classified_df.filter(_IS_CHANGE)
        self.dimension.upsert(changed_df, version)
        self.texts.upsert(changed_df, version)
        return classified_df.select("fund_id", "change_type", "changed_columns")


def write_by_month(
    donations: DataFrame, path: str, mode: str = "overwrite"
) -> DataFrame:
    """Write fact rows partitioned by ``donation_month`` and return the stored table.

    The rebalance hint produces one file for a small month and splits a large month across tasks.
    """
    month = F.coalesce(month_label(F.col("donation_date")), F.lit("unknown"))
    rebalanced_df = donations.withColumn("donation_month", month).hint(
        "rebalance", "donation_month"
    )
    return write_table(rebalanced_df, path, ["donation_month"], mode)


def find_new_donations(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return incoming fact rows with a non-null ID that is not yet stored, keeping duplicates."""
    stored_ids_df = stored_df.select("donation_id").distinct()
    keyed_df = incoming_df.filter(F.isnotnull("donation_id"))
    return join_skewed(keyed_df, stored_ids_df, ["donation_id"], "left_anti")


def unique_donations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate donations by ID, keeping the first scrape of each."""
    store = DonationStore(spark, Build(spark, out_dir).folder)
    return store.rebuild(Dataset(spark, data_dir).raw_donations)


def upsert_donations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the newer donation export and return the full table with each row's change type."""
    build = Build(spark, out_dir)
    dataset = Dataset(spark, data_dir)
    store = DonationStore(spark, build.folder)
    results = build.run(
        {
            "stored": partial(store.rebuild, dataset.raw_donations),
            "incoming": partial(
                load_export, build, "donations", dataset.export("donations")
            ),
        }
    )
    classified_df = store.merge(results["incoming"].rows)
    unmatched_df = store.table.read().join(classified_df, store.table.key, "left_anti")
    return unmatched_df.withColumn("change_type", F.lit("kept")).unionByName(
        classified_df
    )


def upsert_fundraisers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the newer fundraiser export into both tables; return all rows with their changes."""
    build = Build(spark, out_dir)
    dataset = Dataset(spark, data_dir)
    store = FundraiserStore(spark, build.folder)
    results = build.run(
        {
            "stored": partial(store.rebuild, dataset.raw_fundraisers),
            "incoming": partial(
                load_export, build, "fundraisers", dataset.export("fundraisers")
            ),
        }
    )
    classified_df = store.merge(results["incoming"].rows)
    return (
        store.read()
        .join(classified_df, "fund_id", "left")
        .withColumns(
            {
                "change_type": F.coalesce("change_type", F.lit("kept")),
                "changed_columns": F.coalesce("changed_columns", F.array()),
            }
        )
    )


def backfill_donation_months(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Partition donations by month, append the export's new ones and return monthly row counts."""
    build = Build(spark, out_dir)
    dataset = Dataset(spark, data_dir)
    path = build.curated_path("donations_by_month")
    results = build.run(
        {
            "stored": partial(write_by_month, dataset.donations, path),
            "incoming": partial(
                load_export, build, "donations", dataset.export("donations")
            ),
        }
    )
    stored_df = results["stored"]
    counts_before_df = materialize(
        stored_df.groupBy("donation_month").agg(F.count("*").alias("rows_before"))
    )
    new_df = find_new_donations(
        curated.clean_donations(results["incoming"].rows), stored_df
    )
    counts_after_df = (
        write_by_month(new_df, path, mode="append").groupBy("donation_month").count()
    )
    return (
        counts_after_df.join(counts_before_df, "donation_month", "left")
        .fillna({"rows_before": 0})
        .select(
            "donation_month",
            "rows_before",
            (F.col("count") - F.col("rows_before")).alias("rows_added"),
            F.col("count").alias("rows_after"),
        )
    )
