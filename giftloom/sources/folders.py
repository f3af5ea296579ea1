"""Read the files in a folder as DataFrame rows."""

from __future__ import annotations

import posixpath
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftloom.functions.csv_text import decode_utf8
from giftloom.schemas import LIST_FILE_SCHEMA
from giftloom.sources.filesystem import Location, require_paths
from giftloom.sources.tables import Schema, read_table, create_small_dataframe

LIST_NAME_GLOB = "all_*fund_ids*"

# On-disk CSV files up to this size are read by a single task. Larger files are read in splits.
WHOLE_FILE_BYTES = 32 * 1024 * 1024

WATCH_OPTIONS = {
    # Limit the micro-batch size when processing a backlog of files.
    "maxBytesPerTrigger": 256 * 1024**3,
    # Copied files keep their modification times, and by default Spark silently skips files that
    # are more than a week older than the newest one.
    "maxFileAge": "36500d",
}


def is_file_table(path: str) -> bool:
    """Return whether the path is a Parquet table with one row per file, rather than raw files."""
    return path.rstrip("/").endswith(".parquet")


def scanned_file_name() -> Column:
    """Return the decoded source file name of a scanned row. Spark reports it URL-encoded."""
    return F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )


def read_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Read files as rows of ``file_name``, ``size_bytes``, ``modified_time`` and ``content``.

    Subfolders and hidden files are excluded. File contents are read only if ``content`` is used.
    Spark skips empty files when scanning, so they are added back from the file listing.
    """
    scan_df = spark.read.load(path, "binaryFile", pathGlobFilter=pattern)
    files_df = scan_df.select(
        scanned_file_name().alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_time"),
        "content",
    )
    empty_files = [
        (posixpath.basename(file_path), Location(spark, file_path).modified_millis())
        for file_path in _list_skipped_files(scan_df)
    ]
    return files_df.unionByName(
        create_small_dataframe(
            spark, empty_files, "file_name string, millis long"
        ).select(
            "file_name",
            F.lit(0).alias("size_bytes"),
            F.timestamp_millis("millis").alias("modified_time"),
            F.lit(b"").alias("content"),
        )
    )


def _list_skipped_files(scan_df: DataFrame) -> list[str]:
    """Return the scan's input files that produced no rows, using an anti join."""
    spark = scan_df.sparkSession
    # Fetch the whole listing in one Py4J call; inputFiles() would make one call per file.
    listing = spark._jvm.scala.Predef.genericWrapArray(
        scan_df._jdf.inputFiles()
    ).mkString(" ")
    listed_df = create_small_dataframe(
        spark, [[uri] for uri in listing.split(" ") if uri], "uri string"
    )
    scanned_df = scan_df.select(F.col("_metadata.file_path").alias("uri"))
    # The listing includes an empty URI host (scheme:///), while the scan omits it (scheme:/).
    normalized_uri = F.regexp_replace("uri", r"\A(\w+):///", "$1:/")
    skipped_df = listed_df.select(normalized_uri).subtract(
        scanned_df.select(normalized_uri)
    )
    return [unquote(uri) for (uri,) in skipped_df.collect()]


def watch_csv_folder(
    spark: SparkSession, folder: str, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Stream the files that arrive in a folder, with their ``file_name`` and ``size_bytes``.

    Each row has the text ``content``, or a ``split_path`` if the file exceeds ``whole_file_bytes``.
    """
    schema = "path string, modificationTime timestamp, length long, content binary"
    files_df = spark.readStream.load(
        folder, "binaryFile", schema, **WATCH_OPTIONS
    ).select(
        scanned_file_name().alias("file_name"),
        F.col("length").alias("size_bytes"),
        decode_utf8(F.col("content")).alias("content"),
        F.col("path").alias("split_path"),
    )
    is_large = F.col("size_bytes") > whole_file_bytes
    small_df = files_df.filter(~is_large).drop("split_path")
    return small_df.unionByName(
        files_df.filter(is_large).drop("content"), allowMissingColumns=True
    )


def watch_parquet_folder(spark: SparkSession, folder: str, schema: Schema) -> DataFrame:
    """Stream rows from the Parquet files that arrive in a folder or its subfolders."""
    return spark.readStream.load(
        folder, "parquet", schema, recursiveFileLookup=True, **WATCH_OPTIONS
    )


def read_deliveries(spark: SparkSession, path: str, delivery_id: int = 0) -> DataFrame:
    """Read delivered ID lists as ``path``, ``delivery_id``, ``modified_time`` and ``content``.

    ``path`` is either a Parquet table with these columns or a folder containing a single delivery,
    identified by ``delivery_id``. In a folder, only files matching ``LIST_NAME_GLOB`` are read.
    """
    require_paths(spark, "source of ID lists", path)
    if is_file_table(path):
        return read_table(spark, path, LIST_FILE_SCHEMA)
    return read_files(spark, path, LIST_NAME_GLOB).select(
        F.col("file_name").alias("path"),
        F.lit(delivery_id).cast("long").alias("delivery_id"),
        "modified_time",
        "content",
    )
