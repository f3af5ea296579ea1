"""Individual steps for reading input files and writing tables and logs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftloom.functions.dates import utc_iso_text
from giftloom.functions.id_lists import looks_like_list
from giftloom.jobs.build import Build, Inputs
from giftloom.jobs.landing import build_export_manifest, land_lists
from giftloom.jobs.raw import (
    load_exports,
    read_by_header,
    replace_list_ids,
    validate_build_export,
)
from giftloom.plans.checks import key_counts
from giftloom.plans.dataset import Dataset
from giftloom.plans.membership import list_sizes, get_latest_lists
from giftloom.sources.json_log import StreamedJsonArray, utc_now
from giftloom.sources.workspace import materialize, publish


def csv_scan_declared(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the donation records that pass validation, with source file and record number."""
    export = Dataset(spark, data_dir).export("donations")
    return validate_build_export(Build(spark, out_dir), "donations", export).rows


def csv_scan_header(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the fundraiser records, mapping fields to columns using each file's header."""
    export = Dataset(spark, data_dir).export("fundraisers")
    return read_by_header(Build(spark, out_dir), "fundraisers", export)


def csv_header_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct headers in each export with their file counts."""
    exports = Inputs.of(Dataset(spark, data_dir)).exports(spark)
    return key_counts(build_export_manifest(exports), ["kind", "header"])


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the path, size and modification time of each export file."""
    return build_export_manifest(
        Inputs.of(Dataset(spark, data_dir)).exports(spark)
    ).drop("header")


def file_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID lists selected for landing, sorted by file name as in the logs."""
    lists_df = get_latest_lists(Dataset(spark, data_dir).delivered_lists)
    return lists_df.select("source_file", "size_bytes").orderBy("source_file")


def utc_iso_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered file's modification time in the logs' ISO 8601 UTC format."""
    iso_timestamp = utc_iso_text(F.col("modified_time")).alias("modified_time")
    return Dataset(spark, data_dir).delivered_lists.select(
        "path", "delivery_id", iso_timestamp
    )


def file_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land the delivered ID lists and return the source, target and size of each copy."""
    return land_lists(Build(spark, out_dir), Inputs.of(Dataset(spark, data_dir)).lists)


def raw_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load both exports, skipping the ID lists, and return each raw table's row count."""
    tables_by_kind = load_exports(
        Build(spark, out_dir), Inputs.of(Dataset(spark, data_dir))
    )
    count_dfs = [
        df.select(F.lit(kind).alias("table_name"), F.count("*").alias("row_count"))
        for kind, df in tables_by_kind.items()
    ]
    return reduce(DataFrame.unionByName, count_dfs)


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw donations exactly as the curation stage reads them."""
    return Dataset(spark, data_dir).raw_donations


def parquet_sink(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a ZSTD-compressed Parquet copy of the raw fundraisers and read it back."""
    return publish(Dataset(spark, data_dir).raw_fundraisers, out_dir, "raw_fundraisers")


def parquet_sink_per_source(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the IDs from the loaded lists, then overwrite the IDs of any redelivered lists."""
    build = Build(spark, out_dir)
    dataset = Dataset(spark, data_dir)
    build.raw_ids.replace_all(dataset.listed_ids)
    replace_list_ids(build, get_latest_lists(dataset.delivered_lists))
    return build.raw_ids.read()


def audit_json_sink(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Log the number of ids in each loaded list to ``list_sizes.json``, and return those rows."""
    dataset = Dataset(spark, data_dir)
    list_lines_df = dataset.list_lines.filter(looks_like_list(F.col("source_file")))
    sizes_df = materialize(list_sizes(list_lines_df, dataset.listed_ids))
    json_array = StreamedJsonArray(sizes_df, ("source_file",))
    Build(spark, out_dir).write_log(
        "list_sizes", created_at=utc_now(), lists=json_array
    )
    return sizes_df
