"""Intermediate steps that transform ID list lines into bridge table links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftloom.functions import id_lists
from giftloom.plans import membership
from giftloom.plans.checks import key_counts
from giftloom.plans.dataset import Dataset
from giftloom.schemas import LINK_KEY


def file_glob_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loaded files that match the ID list naming pattern, with their line counts."""
    files = key_counts(Dataset(spark, data_dir).list_lines, ["source_file"])
    return files.filter(id_lists.looks_like_list(F.col("source_file")))


def event_id_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each list's event ID from its file name."""
    return membership.with_event_id(
        file_glob_scan(spark, data_dir).select("source_file")
    )


def event_display_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display name of each event that has a list, even an empty one."""
    events = event_id_from_name(spark, data_dir).select("event_id").distinct()
    return events.withColumn(
        "event_name", id_lists.format_event_name(F.col("event_id"))
    )


def join_sorted_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the sorted source file names for each event."""
    sources = id_lists.join_file_names(membership.collect_sorted_sources()).alias(
        "source_files"
    )
    return event_id_from_name(spark, data_dir).groupBy("event_id").agg(sources)


def last_nonblank_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the candidate ID cell from each line; blank lines yield an empty cell."""
    return membership.extract_candidate_cells(Dataset(spark, data_dir).list_lines)


def header_row_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate ID cells, excluding headers and blank lines."""
    return membership.extract_data_cells(Dataset(spark, data_dir).list_lines)


def valid_id_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid IDs in the loaded lists, with their source file and line number."""
    return Dataset(spark, data_dir).listed_ids


def id_list_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract IDs from the latest delivered lists, with their source file and line number."""
    latest_lists = membership.get_latest_lists(Dataset(spark, data_dir).delivered_lists)
    return membership.listed_ids(membership.list_lines(latest_lists))


def union_id_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all ID occurrences from the loaded and delivered lists, tagged by origin."""
    loaded = valid_id_filter(spark, data_dir).withColumn("origin", F.lit("loaded"))
    delivered = id_list_scan(spark, data_dir).withColumn("origin", F.lit("delivered"))
    return loaded.unionByName(delivered)


def source_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first line number and occurrence count per fund ID and source file."""
    return (
        Dataset(spark, data_dir)
        .listed_ids.groupBy("fund_id", "source_file")
        .agg(F.min("line_no").alias("first_line_no"), F.count("*").alias("mentions"))
    )


def provenance_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each link's source files as an array, which is safe for names with semicolons."""
    links = membership.aggregate_link_sources(Dataset(spark, data_dir).listed_ids)
    return links.withColumnRenamed("sources", "source_files")


def membership_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return links in storage order, which is lexicographic (``10`` before ``9``)."""
    return Dataset(spark, data_dir).links.orderBy(*LINK_KEY)
