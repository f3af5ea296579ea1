"""Run build stages in order and resume interrupted builds."""

from __future__ import annotations

from collections.abc import Collection
from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftloom.jobs.build import Build, Inputs
from giftloom.jobs.curate import ProgressListener, curate
from giftloom.jobs.landing import ListFiles, land_lists, record_manifest
from giftloom.jobs.raw import load_raw
from giftloom.jobs.validate import checks_to_dataframe, validate
from giftloom.plans.dataset import Dataset
from giftloom.plans.membership import list_sizes
from giftloom.schemas import CURATED_TABLES, RAW_COLUMNS
from giftloom.sources.progress import FINISHED, STAGES, IncompleteStageError
from giftloom.sources.tables import read_table


def refresh(
    build: Build,
    inputs: Inputs,
    stages: Collection[str] = STAGES,
    *,
    resume: bool = False,
    zone: str = "UTC",
    on_progress: ProgressListener | None = None,
) -> list[str]:
    """Run the selected stages in order, stopping at the first error, and return those that ran.

    Each stage reads only the stored output of earlier stages. With ``resume``, finished stages are
    skipped. ``zone`` is the time zone used to derive donation dates.
    """
    unknown_stages = set(stages) - set(STAGES)
    if unknown_stages:
        raise ValueError(
            f"Unknown stages {sorted(unknown_stages)}; choose from {STAGES}"
        )
    actions = {
        "land": lambda: land_lists(build, inputs.lists),
        "manifest": lambda: record_manifest(build, inputs),
        "raw": lambda: load_raw(build, inputs),
        "curated": lambda: curate(build, zone, on_progress),
        "validate": lambda: validate(build),
    }
    if inputs.lists_in_place:
        stages = set(stages) - {"land"}
    executed_stages = []
    for stage in STAGES:
        if stage not in stages or (resume and build.progress.status(stage) == FINISHED):
            continue
        actions[stage]()
        executed_stages.append(stage)
        if on_progress:
            on_progress(stage)
    return executed_stages


def logged_checks(build: Build) -> DataFrame:
    """Return the data quality metrics logged by the build's latest validation."""
    return checks_to_dataframe(
        build.spark, build.read_log("validation_report")["checks"]
    )


def build_summary(build: Build) -> DataFrame:
    """Return a finished build's data quality metrics and the row count of each stored table."""
    paths = {
        **{("raw", kind): build.raw_path(kind) for kind in RAW_COLUMNS},
        **{("curated", table): build.curated_path(table) for table in CURATED_TABLES},
    }
    # Every table has fund_id, and an explicit schema avoids a schema inference job per table.
    tables = {
        key: read_table(build.spark, path, "fund_id string")
        for key, path in paths.items()
    }
    tables["raw", "event_fund_ids"] = build.raw_ids.read()
    summary_df = logged_checks(build).select(
        F.lit("validate"), "check_name", "check_value"
    )
    for (stage, table_name), df in tables.items():
        summary_df = summary_df.union(
            df.select(F.lit(stage), F.lit(table_name), F.count("*"))
        )
    return summary_df.toDF("stage", "item", "item_count")


def full_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild all tables from the source files and return the data quality metrics."""
    build = Build(spark, out_dir)
    refresh(build, Inputs.of(Dataset(spark, data_dir)))
    return logged_checks(build)


def build_from_list_folder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild all tables, reading the ID lists in place instead of landing them.

    Return ID counts per list, link counts per event and the data quality metrics.
    """
    build = Build(spark, out_dir)
    inputs = replace(Inputs.of(Dataset(spark, data_dir)), lists_in_place=True)
    refresh(build, inputs)
    list_sizes_df = list_sizes(ListFiles.of(build, inputs).files, build.raw_ids.read())
    link_counts_df = build.tables().links.groupBy("event_id").count()
    return (
        list_sizes_df.select(F.lit("lists"), "*")
        .union(link_counts_df.select(F.lit("events"), "*"))
        .union(logged_checks(build).select(F.lit("validate"), "*"))
        .toDF("stage", "item", "item_count")
    )


class _SimulatedFailure(Exception):
    """Failure injected to test recovery from an interrupted build."""


def _stop_after_fact_table(step: str) -> None:
    if step == "fact_donations":
        raise _SimulatedFailure


def resume_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate a failure in the curated stage, resume the refresh and return the build summary."""
    build = Build(spark, out_dir)
    inputs = Inputs.of(Dataset(spark, data_dir))
    sequential_build = Build(spark, build.folder, concurrent=False)
    with suppress(_SimulatedFailure):
        refresh(sequential_build, inputs, on_progress=_stop_after_fact_table)
    with suppress(FileNotFoundError, IncompleteStageError):
        validate(build)
        raise AssertionError("Validation accepted a half-built curated layer")
    refresh(build, inputs, resume=True)
    return build_summary(build)
