"""The first two stages: land the delivered ID lists and record the build's input manifest."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftloom.functions.dates import utc_iso_text
from giftloom.functions.id_lists import looks_like_list
from giftloom.jobs.build import Build, Inputs
from giftloom.plans.dataset import Dataset
from giftloom.plans.membership import list_lines, get_latest_lists
from giftloom.sources import folders
from giftloom.sources.exports import Export
from giftloom.sources.filesystem import require_paths
from giftloom.sources.json_log import StreamedJsonArray, utc_now
from giftloom.sources.large_csv import SplitFiles
from giftloom.sources.workspace import materialize


class ListFiles(NamedTuple):
    """A build's ID lists, with columns ``source_file``, ``path``, ``size_bytes`` and ``content``.

    Lists too large to fit in a row have null content and are read through ``split_files``.
    """

    files: DataFrame
    split_files: SplitFiles | None = None

    @classmethod
    def of(cls, build: Build, inputs: Inputs) -> ListFiles:
        if inputs.lists_in_place:
            return cls.in_place(build.spark, inputs.lists)
        return cls(build.landed_lists.read().withColumn("path", landed_path(build)))

    @classmethod
    def in_place(
        cls,
        spark: SparkSession,
        folder: str,
        whole_file_bytes: int = folders.WHOLE_FILE_BYTES,
    ) -> ListFiles:
        """Read the lists in a folder, or each list's latest delivery from a ``.parquet`` table."""
        require_paths(spark, "source of ID lists", folder)
        if folders.is_file_table(folder):
            lists = get_latest_lists(
                folders.read_deliveries(spark, folder), looks_like_list
            )
            return cls(lists.withColumn("path", _source_file_path(folder)))
        files = folders.read_files(spark, folder, folders.LIST_NAME_GLOB)
        renamed = files.withColumnRenamed("file_name", "source_file")
        lists = renamed.withColumn("path", _source_file_path(folder))
        is_large = F.col("size_bytes") > whole_file_bytes
        large_lists = lists.filter(is_large).drop("content")
        if large_lists.isEmpty():
            return cls(lists)
        split_files = SplitFiles.scan(
            spark, folder, whole_file_bytes, folders.LIST_NAME_GLOB
        )
        all_lists = lists.filter(~is_large).unionByName(
            large_lists, allowMissingColumns=True
        )
        return cls(all_lists, split_files)

    def lines(self) -> DataFrame:
        lines = list_lines(self.files)
        return (
            lines.union(self.split_files.numbered_lines())
            if self.split_files
            else lines
        )


def _source_file_path(folder: str) -> Column:
    return F.concat(F.lit(posixpath.join(folder, "")), "source_file")


def landed_path(build: Build) -> Column:
    """Return a landed list's location as ``<landing table path>#<source_file>``."""
    return F.concat(F.lit(f"{build.landed_lists.path}#"), "source_file")


def land_lists(build: Build, source: str) -> DataFrame:
    """Upsert exact copies of validly named lists by file name, then log and return the copies.

    A list already landed with the same modification time and content is not written again.
    """
    version = build.landed_lists.next_version()
    updates = lists = get_latest_lists(
        folders.read_deliveries(build.spark, source, delivery_id=version)
    )
    if version:
        # Folder sources get a new delivery ID on every run, so only compare IDs for table sources.
        id_columns = ["delivery_id"] if folders.is_file_table(source) else []
        checksum = F.sha2("content", 256)
        dedup_key = F.struct(
            "source_file", "modified_time", *id_columns, checksum
        ).alias("copy")
        landed_keys = build.landed_lists.read().select(dedup_key)
        updates = lists.select("*", dedup_key).join(landed_keys, "copy", "left_anti")
    with build.progress.stage("land"):
        stored = build.landed_lists.upsert(updates, version)
        copied = (lists if version else stored).select(
            _source_file_path(source).alias("source"),
            landed_path(build).alias("target"),
            "size_bytes",
        )
        build.write_log(
            "copy_events",
            copied_at=utc_now(),
            files=StreamedJsonArray(copied, ("source",)),
        )
    return copied


def build_export_manifest(exports: Mapping[str, Export]) -> DataFrame:
    """Build a manifest row for each export file. Headers are recorded without validation."""
    manifests = [
        export.headers().select(
            F.lit(kind).alias("kind"),
            F.col("file_name").alias("name"),
            export.file_path().alias("path"),
            "size_bytes",
            utc_iso_text(F.col("modified_time")).alias("modified_time"),
            "header",
        )
        for kind, export in exports.items()
    ]
    return reduce(DataFrame.unionByName, manifests)


def record_manifest(build: Build, inputs: Inputs) -> DataFrame:
    """Log and return each input file's name and size, plus the timestamp and header of exports."""
    export_manifest = build_export_manifest(inputs.exports(build.spark))
    name = F.col("source_file").alias("name")
    lists = ListFiles.of(build, inputs).files.select(name, "path", "size_bytes")
    with build.progress.stage("manifest"):
        files = materialize(export_manifest)
        build.write_log(
            "input_manifest",
            created_at=utc_now(),
            files=StreamedJsonArray(files, ("kind", "name")),
            event_files=StreamedJsonArray(lists, ("name",)),
        )
    list_manifest = lists.withColumn("kind", F.lit("event_list"))
    return files.unionByName(list_manifest, allowMissingColumns=True)


def land_event_lists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land the delivered ID lists and return the metadata and checksums of all landed files."""
    build = Build(spark, out_dir)
    land_lists(build, Inputs.of(Dataset(spark, data_dir)).lists)
    return (
        build.landed_lists.read()
        .withColumn("sha256", F.sha2("content", 256))
        .drop("content")
    )


def input_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Record every input file in a manifest to track the build's lineage."""
    build = Build(spark, out_dir)
    inputs = Inputs.of(Dataset(spark, data_dir))
    land_lists(build, inputs.lists)
    return record_manifest(build, inputs)
