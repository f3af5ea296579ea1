"""Curated stage: rebuild the fact, dimension, text and bridge tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from giftloom.jobs.build import Build
from giftloom.plans import curated
from giftloom.plans.dataset import Dataset
from giftloom.plans.membership import build_event_bridge
from giftloom.schemas import LINK_KEY, RAW_COLUMNS
from giftloom.sources.filesystem import require_paths
from giftloom.sources.json_log import utc_now
from giftloom.sources.tables import create_small_dataframe, write_and_count, write_table

# Callback invoked with the name of each stage or table as soon as it is written.
ProgressListener = Callable[[str], None]


def write_curated(
    build: Build,
    raw_donations: DataFrame,
    raw_fundraisers: DataFrame,
    listed_ids: DataFrame,
    zone: str = "UTC",
    on_progress: ProgressListener | None = None,
) -> dict[str, int]:
    """Overwrite the four curated tables, log the outputs and return their row counts."""

    def write_output(table: str, df: DataFrame) -> int:
        row_count = write_and_count(df, build.curated_path(table))
        if on_progress:
            on_progress(table)
        return row_count

    tables = {
        "fact_donations": curated.clean_donations(raw_donations, zone),
        "dim_fundraisers": curated.build_fundraiser_dimension(raw_fundraisers),
        "fundraiser_text": curated.build_fundraiser_texts(raw_fundraisers),
        "event_membership": build_event_bridge(listed_ids).orderBy(*LINK_KEY),
    }
    with build.progress.stage("curated"):
        counts = build.run(
            {table: partial(write_output, table, df) for table, df in tables.items()}
        )
        outputs = {
            table: {"path": build.curated_path(table), "rows": row_count}
            for table, row_count in counts.items()
        }
        build.write_log("curated", created_at=utc_now(), outputs=outputs)
    return counts


def curate(
    build: Build, zone: str = "UTC", on_progress: ProgressListener | None = None
) -> dict[str, int]:
    """Run the curated stage on the build's own raw tables, which must be complete."""
    require_paths(
        build.spark, "raw tables", *map(build.raw_path, RAW_COLUMNS), build.raw_ids.path
    )
    data = build.tables()
    return write_curated(
        build,
        data.raw_donations,
        data.raw_fundraisers,
        build.raw_ids.read(),
        zone,
        on_progress,
    )


def _overwrite_curated_table(
    table: str, df: DataFrame, out_dir: str | None
) -> DataFrame:
    return write_table(df, Build(df.sparkSession, out_dir).curated_path(table))


def fact_donations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean and cast every raw donation, without filtering or deduplicating."""
    raw = Dataset(spark, data_dir).raw_donations
    return _overwrite_curated_table(
        "fact_donations", curated.clean_donations(raw), out_dir
    )


def dim_fundraisers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate to each fundraiser's first scraped row, regardless of row order, and cast it."""
    raw = Dataset(spark, data_dir).raw_fundraisers
    return _overwrite_curated_table(
        "dim_fundraisers", curated.build_fundraiser_dimension(raw), out_dir
    )


def fundraiser_text(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write long and sensitive fundraiser text separately, from the same rows as the dimension."""
    raw = Dataset(spark, data_dir).raw_fundraisers
    return _overwrite_curated_table(
        "fundraiser_text", curated.build_fundraiser_texts(raw), out_dir
    )


def event_membership(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Link events to the fundraisers on their ID lists, and write the links sorted by key."""
    links = build_event_bridge(Dataset(spark, data_dir).listed_ids)
    return _overwrite_curated_table(
        "event_membership", links.orderBy(*LINK_KEY), out_dir
    )


def curated_layer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild all four curated tables and return their row counts and paths."""
    build = Build(spark, out_dir)
    data = Dataset(spark, data_dir)
    counts = write_curated(
        build, data.raw_donations, data.raw_fundraisers, data.listed_ids
    )
    rows = [
        (table, row_count, build.curated_path(table))
        for table, row_count in counts.items()
    ]
    return create_small_dataframe(
        spark, rows, "table_name string, row_count long, path string"
    )
