"""Read CSV exports from the file system or from a table with one file per row."""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftloom.functions import csv_text
from giftloom.operators.skew import explode_files, join_skewed
from giftloom.schemas import EXPORT_FILE_SCHEMA
from giftloom.sources.filesystem import Location, require_paths
from giftloom.sources.folders import WHOLE_FILE_BYTES, is_file_table, read_files
from giftloom.sources.large_csv import BOM_BYTES, SplitFiles
from giftloom.sources.tables import read_table

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Export:
    """The files that make up a CSV export.

    ``files`` holds each file's ``file_name``, ``size_bytes``, ``modified_time`` and text
    ``content``. The content is null for files too large to fit in a row. Those are read through
    ``split_files``, and the ``split_steps`` transforms are applied to their records.
    """

    folder: str
    files: DataFrame
    split_files: SplitFiles | None = None
    split_steps: tuple[Transform, ...] = ()

    @classmethod
    def from_table(cls, folder: str, files_df: DataFrame) -> Export:
        """Create an export from rows of ``file_name``, ``modified_time`` and ``content``."""
        return cls(
            folder,
            files_df.withColumn("size_bytes", F.octet_length("content").cast("long")),
        )

    @classmethod
    def from_batch(cls, batch_df: DataFrame) -> Export:
        """Create an export from a streaming micro-batch of a file table or watched folder."""
        if "split_path" not in batch_df.columns:
            return cls.from_table("", batch_df)
        glob_escaped = F.regexp_replace("split_path", r"[\\*?\[\]{}]", r"\\$0").alias(
            "path"
        )
        # The batch's byte limit bounds the number of large-file paths collected to the driver.
        paths = [path for (path,) in batch_df.select(glob_escaped).dropna().collect()]
        split_files = SplitFiles.scan(batch_df.sparkSession, paths) if paths else None
        return cls("", batch_df.drop("split_path"), split_files)

    def file_path(self) -> Column:
        """Return each file's source path, built from the export folder and ``file_name``."""
        return F.concat(F.lit(posixpath.join(self.folder, "")), "file_name")

    def with_files(self, files_df: DataFrame) -> Export:
        """Return a copy with ``files`` replaced by a filtered or extended DataFrame."""
        return replace(self, files=files_df)

    def with_split_records(self, transform: Transform) -> Export:
        """Return a copy that also applies ``transform`` to the records of any split files."""
        return replace(self, split_steps=(*self.split_steps, transform))

    def without_byte_order_marks(self) -> Export:
        """Return a copy with the leading byte-order mark stripped from each file."""
        content = csv_text.drop_byte_order_mark(F.col("content"))
        split_files = self.split_files and replace(self.split_files, keep_marks=False)
        files_df = self.files.withColumn("content", content)
        return replace(self, files=files_df, split_files=split_files)

    def with_layout(self, build_layout: Callable[[Column], Column]) -> Export:
        """Add a ``layout`` column to each record, computed once per file from its header names."""

        def add_layout(df: DataFrame, header: Column) -> DataFrame:
            parsed_df = df.withColumn("layout", csv_text.header_names(header))
            return parsed_df.withColumn("layout", build_layout(F.col("layout")))

        def join_layouts(records_df: DataFrame) -> DataFrame:
            layouts_df = add_layout(records_df.filter("record_no = 0"), F.col("record"))
            return join_skewed(
                records_df, layouts_df.select("file_name", "layout"), ["file_name"]
            )

        header = csv_text.first_record(F.col("content"), skip_empty_lines=True)
        return self.with_files(add_layout(self.files, header)).with_split_records(
            join_layouts
        )

    def headers(self) -> DataFrame:
        """Return each file's name, size, modification time and first line parsed as ``header``."""
        files_df = self.files.withColumn(
            "first", csv_text.first_record(F.col("content"))
        )
        first_record = F.col("first")
        if self.split_files:
            files_df = files_df.join(
                self.split_files.opening_records(), "file_name", "left"
            )
            first_record = F.coalesce(first_record, "record")
        header = csv_text.header_names(first_record)
        return files_df.select(
            "file_name", "size_bytes", "modified_time", header.alias("header")
        )

    def records(self, spread: bool = True) -> DataFrame:
        """Return each file's raw ``record`` strings, numbered by ``record_no`` (0 is the header).

        A file with no records yields one row with both columns null. If ``spread`` is false, the
        records of an unsplit file stay in the task that read it.
        """
        return self.add_split_records(self.whole_file_records(spread))

    def whole_file_records(self, spread: bool) -> DataFrame:
        """Return the :meth:`records` of unsplit files only."""
        record_array = csv_text.split_records(F.col("content"))
        return explode_files(
            self.files, "file_name", record_array, spread
        ).withColumnsRenamed({"position": "record_no", "item": "record"})

    def add_split_records(self, records_df: DataFrame) -> DataFrame:
        """Union the output of :meth:`whole_file_records` with the records of any split files."""
        if not self.split_files:
            return records_df
        split_records_df = reduce(
            DataFrame.transform, self.split_steps, self.split_files.records
        )
        return records_df.unionByName(split_records_df, allowMissingColumns=True)


def read_export(
    spark: SparkSession, path: str, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> Export:
    """Open a CSV file, a folder of CSV files or a ``.parquet`` table of files."""
    require_paths(spark, "export", path)
    if is_file_table(path):
        return Export.from_table(path, read_table(spark, path, EXPORT_FILE_SCHEMA))

    folder = posixpath.dirname(path) if Location(spark, path).is_file() else path
    files_df = read_files(spark, path)
    # Always read BOM-only files whole, because a line-based scan returns no rows for them.
    whole_file_bytes = max(whole_file_bytes, BOM_BYTES)
    is_large = F.col("size_bytes") > whole_file_bytes
    small_files_df = files_df.filter(~is_large).withColumn(
        "content", csv_text.decode_utf8(F.col("content"))
    )
    large_files_df = files_df.filter(is_large).drop("content")
    if large_files_df.isEmpty():
        return Export(folder, small_files_df)
    all_files_df = small_files_df.unionByName(large_files_df, allowMissingColumns=True)
    return Export(folder, all_files_df, SplitFiles.scan(spark, path, whole_file_bytes))
