"""Build the bridge table between events and fundraisers from delivered ID lists."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftloom.functions import id_lists
from giftloom.operators.filters import filter_computed
from giftloom.operators.skew import explode_files, join_skewed
from giftloom.schemas import LINK_KEY


def get_latest_lists(
    deliveries_df: DataFrame, is_list: Callable[[Column], Column] = id_lists.is_landable
) -> DataFrame:
    """Return the latest delivery of each validly named list, ignoring file modification times.

    Selection uses only the path and ``delivery_id``, so file contents are not shuffled as long as
    those keys are small enough to broadcast.
    """
    lists_df = deliveries_df.filter(is_list(F.col("path"))).select(
        F.col("path").alias("source_file"),
        "delivery_id",
        "modified_time",
        F.octet_length("content").cast("long").alias("size_bytes"),
        "content",
    )
    latest_df = lists_df.groupBy("source_file").agg(
        F.max("delivery_id").alias("delivery_id")
    )
    return lists_df.join(latest_df, latest_df.columns, "left_semi")


def list_lines(lists_df: DataFrame) -> DataFrame:
    """Explode list files (``source_file``, ``size_bytes``, ``content``) into numbered lines."""
    lines_df = explode_files(
        lists_df, "source_file", id_lists.split_lines(F.col("content"))
    )
    line_no = F.col("position") + 1
    return lines_df.select(
        "source_file", line_no.alias("line_no"), F.col("item").alias("line")
    )


def extract_candidate_cells(lines_df: DataFrame) -> DataFrame:
    """Extract each line's candidate ID ``cell``, skipping files that are not ID lists."""
    cell = id_lists.last_filled_cell(F.col("line"))
    list_lines_df = lines_df.filter(id_lists.looks_like_list(F.col("source_file")))
    return list_lines_df.select("source_file", "line_no", cell.alias("cell"))


def extract_data_cells(lines_df: DataFrame) -> DataFrame:
    """Extract candidate cells, skipping blank lines and headers."""
    cell = F.col("cell")
    is_data = (cell != "") & ~id_lists.is_header(F.col("line_no"), cell)
    return filter_computed(extract_candidate_cells(lines_df), is_data)


def listed_ids(lines_df: DataFrame) -> DataFrame:
    """Return each parsed ``fund_id`` with its file and line number, keeping duplicates."""
    # Explode an array of at most one ID so a downstream join's null check won't rerun the regexes.
    parsed_ids = F.array_remove(F.array(id_lists.parse_listed_id(F.col("cell"))), "")
    return extract_data_cells(lines_df).select(
        "source_file", "line_no", F.explode(parsed_ids).alias("fund_id")
    )


def list_sizes(lists_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Count IDs per ``source_file`` as ``row_count``, reporting zero for lists with no IDs."""
    combined_df = ids_df.unionByName(
        lists_df.select("source_file"), allowMissingColumns=True
    )
    return combined_df.groupBy("source_file").agg(F.count("line_no").alias("row_count"))


def with_event_id(df: DataFrame) -> DataFrame:
    """Add an ``event_id`` derived from each row's ``source_file`` name."""
    return df.withColumn("event_id", id_lists.event_id_of(F.col("source_file")))


def collect_sorted_sources() -> Column:
    """Collect sorted, distinct ``source_file`` names. At most four names map to the same event."""
    return F.sort_array(F.collect_set("source_file"))


def aggregate_link_sources(ids_df: DataFrame) -> DataFrame:
    """Return one row per event and fundraiser, with a sorted ``sources`` array of file names."""
    return (
        with_event_id(ids_df)
        .groupBy(*LINK_KEY)
        .agg(collect_sorted_sources().alias("sources"))
    )


def with_bridge_columns(links_df: DataFrame) -> DataFrame:
    """Add the bridge table's ``event_name`` and ``source_files`` columns, keeping ``sources``."""
    return links_df.select(
        "event_id",
        id_lists.format_event_name(F.col("event_id")).alias("event_name"),
        "fund_id",
        id_lists.join_file_names(F.col("sources")).alias("source_files"),
        "sources",
    )


def build_event_bridge(ids_df: DataFrame) -> DataFrame:
    """Build the bridge table: one row per event and fundraiser, with its source files."""
    return with_bridge_columns(aggregate_link_sources(ids_df)).drop("sources")


def join_events(df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Join on ``fund_id`` to add ``event_id``, repeating each row once per matching event."""
    return join_skewed(df, links_df.select(*LINK_KEY), ["fund_id"])


def event_funds(links_df: DataFrame) -> DataFrame:
    """Return the distinct linked ``fund_id`` values with ``in_event`` set to true."""
    return links_df.select("fund_id").distinct().withColumn("in_event", F.lit(True))


def with_in_event(fundraisers_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Add an ``in_event`` membership flag to a table with one row per fundraiser."""
    return fundraisers_df.join(event_funds(links_df), "fund_id", "left").fillna(
        {"in_event": False}
    )
