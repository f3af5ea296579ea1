"""Incrementally update the event bridge table when ID lists are redelivered."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftloom.operators.changes import join_snapshots
from giftloom.operators.skew import join_skewed
from giftloom.plans import membership
from giftloom.plans.dataset import Dataset
from giftloom.schemas import BRIDGE_SCHEMA, LINK_KEY
from giftloom.session import run_concurrently
from giftloom.sources.versioned import KeyedTable
from giftloom.sources.workspace import materialize, resolve_output_folder


class BridgeStore:
    """The event bridge table. Each link tracks its ``sources`` so that any can be retracted."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = f"{BRIDGE_SCHEMA}, sources array<string>"
        self.table = KeyedTable(spark, f"{folder}/event_membership", schema, LINK_KEY)

    def read(self) -> DataFrame:
        """Return the current links."""
        return self.table.read(missing_ok=True).drop("sources")

    def rebuild(self, listed_ids: DataFrame) -> DataFrame:
        """Overwrite the bridge table and return the written links."""
        links = membership.with_bridge_columns(
            membership.aggregate_link_sources(listed_ids)
        )
        return self.table.replace(links, self.table.next_version()).drop("sources")

    def apply(self, lists: DataFrame, version: int) -> None:
        """Replace earlier lists that have the same file name, upserting only the changed links.

        This is a single write, so rerun an interrupted update with ``table.next_version()``.
        """
        replaced = (
            membership.with_event_id(lists)
            .groupBy("event_id")
            .agg(membership.collect_sorted_sources().alias("replaced"))
        )
        existing = join_skewed(
            self.table.read_before(version), replaced, ["event_id"]
        ).select(
            *LINK_KEY,
            F.col("sources").alias("before"),
            F.array_except("sources", "replaced").alias("kept"),
        )
        incoming = membership.aggregate_link_sources(
            membership.listed_ids(membership.list_lines(lists))
        )
        sources = F.concat(
            F.coalesce("kept", F.array()), F.coalesce("sources", F.array())
        )
        changed = (
            existing.join(incoming, list(LINK_KEY), "full")
            .withColumn("sources", F.sort_array(sources))
            .filter(~F.col("sources").eqNullSafe(F.col("before")))
        )
        is_deleted = F.size("sources") == 0
        self.table.upsert(
            membership.with_bridge_columns(changed), version, delete_if=is_deleted
        )


def diff_links(old_links: DataFrame, new_links: DataFrame) -> DataFrame:
    """Return every link in either snapshot with its old and new files and its ``change_type``."""
    old = F.col("old.source_files")
    new = F.col("new.source_files")
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old != new, "sources_changed")
        .otherwise("unchanged")
    )
    return join_snapshots(old_links, new_links, LINK_KEY).select(
        *LINK_KEY,
        old.alias("old_source_files"),
        new.alias("new_source_files"),
        change_type.alias("change_type"),
    )


def refresh_event_membership(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the delivered lists to the bridge table and return a diff of its links."""
    data = Dataset(spark, data_dir)
    store = BridgeStore(spark, resolve_output_folder(spark, out_dir))
    loaded = run_concurrently(
        spark,
        {
            "links": partial(store.rebuild, data.listed_ids),
            "lists": partial(
                materialize, membership.get_latest_lists(data.delivered_lists)
            ),
        },
    )
    store.apply(loaded["lists"], store.table.next_version())
    return diff_links(loaded["links"], store.read())
