"""Versioned Parquet tables. Each update adds a numbered folder instead of rewriting the table.

A version becomes visible once its commit marker is written after the data, so readers never see a
partial update. Writing the same version again overwrites it, which makes job and micro-batch
retries idempotent. Each table supports only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from giftloom.operators.changes import anti_join_null_safe
from giftloom.operators.ranking import first_per_key
from giftloom.sources.buckets import read_bucketed, write_bucketed
from giftloom.sources.filesystem import Location
from giftloom.sources.rewrites import Transform, StagedRewrite
from giftloom.sources.tables import create_small_dataframe, write_table

_COMMIT_MARKER = "_COMMITTED"
_VERSION = "_version"
_DELETED = "_deleted"


class AppendTable:
    """A table that is the union of all batches appended to it. It is initially empty."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, prefix: str = "batch"
    ) -> None:
        self.path = path
        self.columns = StructType.fromDDL(schema).names
        self._spark = spark
        self._schema = schema
        self._prefix = prefix
        self._location = Location(spark, path)

    def folder(self, version: int) -> str:
        return f"{self.path}/{self._prefix}-{version:08d}"

    def versions(self, before: int | None = None) -> list[int]:
        """Return the committed versions, oldest first."""
        committed = self._versions_with(f"/{_COMMIT_MARKER}")
        return sorted(
            version for version in committed if before is None or version < before
        )

    def append(self, df: DataFrame, version: int) -> DataFrame:
        """Write a batch, keeping only the schema's columns, and return the stored batch."""
        self._commit(df.select(self.columns), self.folder(version))
        return self.read_versions([version])

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those before the given version."""
        return self.read_versions(self.versions(before))

    def read_versions(self, versions: Sequence[int]) -> DataFrame:
        if not versions:
            return create_small_dataframe(self._spark, [], self._schema)
        return self._spark.read.load(
            list(map(self.folder, versions)), "parquet", self._schema
        )

    def rewrite(self, transform: Transform) -> None:
        """Transform every committed version in place and truncate any uncommitted versions."""
        for version in self._versions_with(""):
            folder = self.folder(version)
            rewrite = StagedRewrite(self._spark, folder, self._schema, self._commit)
            rewrite.finish()
            if self._marker(folder).exists():
                rewrite.apply(transform)
            else:
                write_table(self.read_versions([]), folder)

    def _versions_with(self, suffix: str) -> set[int]:
        paths = self._location.paths(f"{self._prefix}-*{suffix}")
        return {int(re.findall(r"-(\d+)", path)[-1]) for path in paths}

    def _commit(self, df: DataFrame, folder: str) -> None:
        write_table(df, folder)
        self._marker(folder).write_text("")

    def _marker(self, folder: str) -> Location:
        return Location(self._spark, f"{folder}/{_COMMIT_MARKER}")


class _BucketedSnapshots(AppendTable):
    """Snapshots bucketed by key, with one bucket per shuffle partition of the writing session."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str]
    ) -> None:
        super().__init__(spark, path, schema, "snapshot")
        self._key = key

    def read_versions(self, versions: Sequence[int]) -> DataFrame:
        if len(versions) != 1:
            return super().read_versions(versions)
        folder = self.folder(versions[0])
        num_buckets = int(self._bucket_count(folder).read_text())
        return read_bucketed(self._spark, folder, self._schema, self._key, num_buckets)

    def _commit(self, df: DataFrame, folder: str) -> None:
        num_buckets = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        write_bucketed(df, folder, self._key, num_buckets)
        self._bucket_count(folder).write_text(str(num_buckets))
        self._marker(folder).write_text("")

    def _bucket_count(self, folder: str) -> Location:
        return Location(self._spark, f"{folder}/_BUCKETS")


class KeyedTable:
    """A merge-on-read table with one row per key: the latest snapshot plus later change sets.

    Every ``compact_after`` change sets are compacted into a new snapshot, which bounds read cost.
    Cleanup of folders older than the latest snapshot is left to the owner's retention policy.

    A ``bucketed`` table requires non-null keys. Reads and key lookups then avoid shuffling the
    snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        compact_after: int = 16,
        bucketed: bool = False,
    ) -> None:
        self.path = path
        self.key = list(key)
        self._compact_after = compact_after
        self._is_bucketed = bucketed
        if bucketed:
            self._snapshots = _BucketedSnapshots(spark, path, schema, key)
        else:
            self._snapshots = AppendTable(spark, path, schema, "snapshot")
        change_schema = f"{schema}, {_DELETED} boolean, {_VERSION} long"
        self._changes = AppendTable(spark, path, change_schema, "changes")

    def next_version(self) -> int:
        return max([-1, *self._snapshots.versions(), *self._changes.versions()]) + 1

    def read(self, missing_ok: bool = False) -> DataFrame:
        """Read the current rows. A missing table raises, or reads as empty if ``missing_ok``."""
        snapshot_versions, change_versions = self._live_versions()
        if not (snapshot_versions or change_versions or missing_ok):
            raise FileNotFoundError(f"Missing table: {self.path}")
        return self._overlay(snapshot_versions, change_versions)

    def read_before(self, version: int) -> DataFrame:
        """Read the table as it was before ``version``, ignoring attempts to write that version."""
        return self._overlay(*self._live_versions(before=version))

    def is_compact_before(self, version: int) -> bool:
        """Return whether the table state before ``version`` has no change sets left to merge."""
        _, change_versions = self._live_versions(before=version)
        return not change_versions

    def replace(self, df: DataFrame, version: int) -> DataFrame:
        """Replace the table contents with a new snapshot and return the stored rows."""
        return self._snapshots.append(df, version)

    def upsert(
        self, df: DataFrame, version: int, delete_if: Column | bool = False
    ) -> DataFrame:
        """Upsert rows by key and return the stored change set.

        Rows matching ``delete_if`` are written as tombstones that delete their key.
        """
        metadata_columns = {
            _DELETED: F.lit(delete_if),
            _VERSION: F.lit(version).cast("long"),
        }
        stored_df = self._changes.append(df.withColumns(metadata_columns), version)
        snapshot_versions, change_versions = self._live_versions(before=version)
        if len(change_versions) + 1 >= self._compact_after:
            self._snapshots.append(
                self._overlay(snapshot_versions, [*change_versions, version]), version
            )
        return stored_df.drop(*metadata_columns)

    def rewrite(self, transform: Transform) -> None:
        """Transform every version in place, including superseded versions."""
        self._snapshots.rewrite(transform)
        self._changes.rewrite(transform)

    def _live_versions(self, before: int | None = None) -> tuple[list[int], list[int]]:
        """Return the latest snapshot version, if any, and the change set versions after it."""
        snapshot_versions = self._snapshots.versions(before)[-1:]
        base_version = max(snapshot_versions, default=-1)
        return snapshot_versions, [
            version
            for version in self._changes.versions(before)
            if version > base_version
        ]

    def _overlay(
        self, snapshot_versions: list[int], change_versions: list[int]
    ) -> DataFrame:
        if not change_versions:
            return self._snapshots.read_versions(snapshot_versions)
        latest_df = changes_df = self._changes.read_versions(change_versions)
        if len(change_versions) > 1:
            latest_df = first_per_key(changes_df, self.key, [F.desc(_VERSION)])
        upserts_df = latest_df.filter(~F.col(_DELETED)).drop(_DELETED, _VERSION)
        if not snapshot_versions:
            return upserts_df
        snapshot_df = self._snapshots.read_versions(snapshot_versions)
        if self._is_bucketed:
            return snapshot_df.join(changes_df, self.key, "left_anti").unionByName(
                upserts_df
            )
        return anti_join_null_safe(snapshot_df, changes_df, self.key).unionByName(
            upserts_df
        )
