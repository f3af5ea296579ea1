"""Input paths and output directory layout for a build."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import SparkSession

from giftloom.plans.dataset import (
    EXPORT_TABLES,
    Dataset,
    raw_id_table,
    stage_table_path,
)
from giftloom.schemas import LANDED_LIST_SCHEMA
from giftloom.session import run_concurrently
from giftloom.sources.exports import Export, read_export
from giftloom.sources.filesystem import Location, require_paths
from giftloom.sources.json_log import write_json_log
from giftloom.sources.progress import StageTracker
from giftloom.sources.versioned import KeyedTable
from giftloom.sources.workspace import resolve_output_folder

T = TypeVar("T")


@dataclass(frozen=True)
class Inputs:
    """Paths to the read-only inputs: the two CSV exports and the delivered ID lists.

    With ``lists_in_place``, the lists skip landing and are read directly from the source using the
    lenient naming rule, which also accepts manually added lists.
    """

    donations: str
    fundraisers: str
    lists: str
    lists_in_place: bool = False

    @classmethod
    def of(cls, data: Dataset) -> Inputs:
        """Create inputs from a dataset's file tables."""
        exports = {kind: data.path(table) for kind, table in EXPORT_TABLES.items()}
        return cls(lists=data.path("event_list_files"), **exports)

    def exports(self, spark: SparkSession) -> dict[str, Export]:
        """Return both exports keyed by kind, raising an error if either is missing."""
        paths = {"donations": self.donations, "fundraisers": self.fundraisers}
        require_paths(spark, "export", *paths.values())
        return {kind: read_export(spark, path) for kind, path in paths.items()}


class Build:
    """A build folder: landed lists, raw and curated tables, logs and each stage's progress.

    A stage writes its tables concurrently, or sequentially if ``concurrent`` is false.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, concurrent: bool = True
    ) -> None:
        self.spark = spark
        self.folder = resolve_output_folder(spark, folder)
        self.progress = StageTracker(spark, self.folder)
        self.landed_lists = KeyedTable(
            spark,
            f"{self.folder}/landing/event_lists",
            LANDED_LIST_SCHEMA,
            ["source_file"],
        )
        self.raw_ids = raw_id_table(spark, self.folder)
        self._concurrent = concurrent

    def run(self, writes: Mapping[str, Callable[[], T]]) -> dict[str, T]:
        """Run independent writes and return their results keyed by name."""
        if self._concurrent:
            return run_concurrently(self.spark, writes)
        return {name: write() for name, write in writes.items()}

    def tables(self) -> Dataset:
        """Return the current tables. Reading a table from an interrupted stage raises an error."""
        return Dataset(self.spark, self.folder)

    def raw_path(self, table: str) -> str:
        return stage_table_path(self.folder, "raw", table)

    def curated_path(self, table: str) -> str:
        return stage_table_path(self.folder, "curated", table)

    def audit_path(self, table: str) -> str:
        return f"{self.folder}/audit/{table}.parquet"

    def verdicts_path(self, kind: str) -> str:
        return self.audit_path(f"{kind}_files")

    def log_path(self, name: str) -> str:
        return f"{self.folder}/logs/{name}.json"

    def write_log(self, name: str, **document: object) -> None:
        write_json_log(self.spark, self.log_path(name), document)

    def read_log(self, name: str) -> dict:
        return json.loads(Location(self.spark, self.log_path(name)).read_text())
