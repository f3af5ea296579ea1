"""Access to the source, raw and curated tables in a data folder."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from giftloom.plans import curated, membership
from giftloom.schemas import (
    CURATED_TABLES,
    LIST_LINE_SCHEMA,
    LISTED_ID_SCHEMA,
    RAW_COLUMNS,
    build_string_schema,
)
from giftloom.sources.buckets import SourcePartitionedTable
from giftloom.sources.exports import Export, read_export
from giftloom.sources.filesystem import Location
from giftloom.sources.folders import read_deliveries
from giftloom.sources.progress import StageTracker
from giftloom.sources.tables import read_table

EXPORT_TABLES = {"donations": "donation_exports", "fundraisers": "fundraiser_exports"}
STAGE_FOLDERS = {"raw": "raw_parquet", "curated": "curated"}


def stage_table_path(folder: str, stage: str, table_name: str) -> str:
    """Return a table's output path for the given build stage."""
    return f"{folder}/{STAGE_FOLDERS[stage]}/{table_name}.parquet"


def raw_id_table(spark: SparkSession, folder: str) -> SourcePartitionedTable:
    """Return the raw-stage table that stores the ID parsed from each ID list line."""
    return SourcePartitionedTable(
        spark, stage_table_path(folder, "raw", "event_fund_ids"), LISTED_ID_SCHEMA
    )


class Dataset:
    """Lazy access to a folder of ``<table>.parquet`` tables or the output of a completed build.

    Curated tables are read from storage if present and derived from the raw tables otherwise.
    Every query therefore works on freshly loaded data and skips cleaning when run on a build.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def export(self, kind: str) -> Export:
        """Open the source CSV export for ``donations`` or ``fundraisers``."""
        return read_export(self.spark, self.path(EXPORT_TABLES[kind]))

    def raw(self, kind: str) -> DataFrame:
        """Read the raw, all-string table for ``donations`` or ``fundraisers``."""
        path = self._find("raw", kind) or self.path(f"raw_{kind}")
        return read_table(self.spark, path, build_string_schema(RAW_COLUMNS[kind]))

    @cached_property
    def delivered_lists(self) -> DataFrame:
        return read_deliveries(self.spark, self.path("event_list_files"))

    @cached_property
    def raw_donations(self) -> DataFrame:
        return self.raw("donations")

    @cached_property
    def raw_fundraisers(self) -> DataFrame:
        return self.raw("fundraisers")

    @property
    def raw_tables(self) -> dict[str, DataFrame]:
        return {
            "raw_donations": self.raw_donations,
            "raw_fundraisers": self.raw_fundraisers,
        }

    @cached_property
    def list_lines(self) -> DataFrame:
        return read_table(self.spark, self.path("event_list_lines"), LIST_LINE_SCHEMA)

    @cached_property
    def listed_ids(self) -> DataFrame:
        """The ID parsed from each ID list line, including duplicates."""
        id_table = raw_id_table(self.spark, self.folder)
        if self._is_stored("raw", id_table.path):
            return id_table.read()
        return membership.listed_ids(self.list_lines)

    @cached_property
    def donations(self) -> DataFrame:
        """The fact table of all scraped donations after cleaning."""
        return self._curated(
            "fact_donations", lambda: curated.clean_donations(self.raw_donations)
        )

    @cached_property
    def keyed_donations(self) -> DataFrame:
        """Donations deduplicated by ``donation_id``, keeping the first scrape of each ID."""
        return curated.keyed_donations(self.raw_donations)

    @cached_property
    def fundraisers(self) -> DataFrame:
        """The dimension table with each fundraiser's analytic columns."""
        return self._curated(
            "dim_fundraisers",
            lambda: curated.build_fundraiser_dimension(self.raw_fundraisers),
        )

    @cached_property
    def texts(self) -> DataFrame:
        """The long text and sensitive columns of each fundraiser."""
        return self._curated(
            "fundraiser_text",
            lambda: curated.build_fundraiser_texts(self.raw_fundraisers),
        )

    @cached_property
    def titles(self) -> DataFrame:
        """Each fundraiser's title, selected without reading the description column."""
        if self._find("curated", "fundraiser_text"):
            return self.texts.select("fund_id", "title")
        return curated.build_fundraiser_titles(self.raw_fundraisers)

    @cached_property
    def pages(self) -> DataFrame:
        """The combined dimension and text columns of each fundraiser."""
        if self._find("curated", "fundraiser_text"):
            return self.fundraisers.join(self.texts, "fund_id")
        return curated.fundraiser_pages(self.raw_fundraisers)

    @cached_property
    def links(self) -> DataFrame:
        """The bridge table between events and fundraisers."""
        return self._curated(
            "event_membership", lambda: membership.build_event_bridge(self.listed_ids)
        )

    def _curated(
        self, table_name: str, build_table: Callable[[], DataFrame]
    ) -> DataFrame:
        path = self._find("curated", table_name)
        return (
            read_table(self.spark, path, CURATED_TABLES[table_name])
            if path
            else build_table()
        )

    def _find(self, stage: str, table_name: str) -> str | None:
        path = stage_table_path(self.folder, stage, table_name)
        return path if self._is_stored(stage, path) else None

    def _is_stored(self, stage: str, path: str) -> bool:
        """Return whether a table exists at ``path``. Raise if its build stage was interrupted."""
        StageTracker(self.spark, self.folder).require_not_interrupted(stage)
        return Location(self.spark, path).exists()
