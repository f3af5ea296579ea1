"""Analysis stage: build the analysis table, marts, keyword features and panels after curation."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftloom.analysis import keywords, marts, panels
from giftloom.functions.money import sum_or_zero
from giftloom.jobs.build import Build
from giftloom.jobs.curate import write_curated
from giftloom.plans.dataset import Dataset
from giftloom.schemas import CURATED_TABLES
from giftloom.sources.filesystem import require_paths
from giftloom.sources.json_log import utc_now
from giftloom.sources.tables import create_small_dataframe, write_table

# SQL expression for the number of donations represented by one row of each table.
DONATIONS_PER_ROW = {
    "donation_analysis_table": "1",
    "fundraiser_mart": "donation_count",
    "event_mart": "donation_count",
    "fundraiser_day_panel": "donation_count",
    "state_week_panel": "event_donations + other_donations",
}


class Output(NamedTuple):
    table_name: str
    row_count: int
    donations_covered: int | None
    path: str


def analyse(build: Build) -> list[Output]:
    """Overwrite the six tables in the build's ``analysis`` folder using only its curated tables."""

    def write_output(table: str, build_df: Callable[[], DataFrame]) -> Output:
        path = f"{build.folder}/analysis/{table}.parquet"
        count_expr = DONATIONS_PER_ROW.get(table)
        coverage = sum_or_zero(F.expr(count_expr)) if count_expr else F.lit(None)
        return Output(
            table,
            *write_table(build_df(), path).agg(F.count("*"), coverage).first(),
            path,
        )

    require_paths(
        build.spark, "curated tables", *map(build.curated_path, CURATED_TABLES)
    )
    data = build.tables()
    curated = data.donations, data.fundraisers, data.links
    builders = {
        "donation_analysis_table": partial(marts.enrich_donations, *curated),
        "fundraiser_mart": partial(marts.summarize_fundraisers, *curated),
        "event_mart": partial(marts.summarize_events, *curated),
        "keyword_features": partial(keywords.count_keywords, data.texts),
        "fundraiser_day_panel": partial(
            panels.day_panel, data.donations, data.fundraisers
        ),
        "state_week_panel": partial(panels.week_panel, *curated),
    }
    outputs = build.run(
        {table: partial(write_output, table, fn) for table, fn in builders.items()}
    )
    summary = {
        table: {"path": out.path, "rows": out.row_count}
        for table, out in outputs.items()
    }
    build.write_log("analysis", created_at=utc_now(), outputs=summary)
    return list(outputs.values())


def analysis_layer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run curation once, build every analysis table, and count the donations each covers."""
    build = Build(spark, out_dir)
    data = Dataset(spark, data_dir)
    write_curated(build, data.raw_donations, data.raw_fundraisers, data.listed_ids)
    schema = "table_name string, row_count long, donations_covered long, path string"
    return create_small_dataframe(spark, analyse(build), schema)
