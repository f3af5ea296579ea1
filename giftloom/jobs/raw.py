"""Raw stage: load CSV exports and landed ID lists as-is into all-string Parquet tables."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftloom.jobs.build import Build, Inputs
from giftloom.jobs.landing import ListFiles, land_lists
from giftloom.plans.dataset import Dataset
from giftloom.plans.loading import ExportReader
from giftloom.plans.membership import list_lines, listed_ids
from giftloom.schemas import RAW_COLUMNS
from giftloom.sources.exports import Export
from giftloom.sources.json_log import StreamedJsonArray, utc_now
from giftloom.sources.tables import observe_metrics, write_table

logger = logging.getLogger(__name__)


class ValidatedExport(NamedTuple):
    """An export's stored per-file validation results and the rows from its valid files."""

    verdicts: DataFrame
    rows: DataFrame


def validate_export(
    reader: ExportReader, write_results: Callable[[DataFrame], DataFrame]
) -> ValidatedExport:
    """Validate each file, save the results and log an error if any files are rejected."""
    rejected_file_name = F.when(F.col("status") == "refused", F.col("file_name"))
    validation_df, metrics = observe_metrics(
        reader.verdicts(),
        refused=F.count(rejected_file_name),
        example=F.min(rejected_file_name),
    )
    validation_df = write_results(validation_df)
    if metrics.get["refused"]:
        message = "Refused %(refused)d damaged file(s), such as %(example)r; the verdicts say why"
        logger.error(message, metrics.get)
    return ValidatedExport(validation_df, reader.rows(validation_df))


def validate_build_export(
    build: Build, kind: str, export: Export, by_header: bool = False
) -> ValidatedExport:
    """Validate an export and write the results to the build's ``audit`` folder."""
    reader = ExportReader(export, RAW_COLUMNS[kind], by_header)
    return validate_export(reader, partial(write_table, path=build.verdicts_path(kind)))


def load_export(build: Build, kind: str, export: Export) -> ValidatedExport:
    """Overwrite a raw table with the export's rows, mapping columns by position.

    Return the validation results and the stored rows.
    """
    reader = ExportReader(export, RAW_COLUMNS[kind])
    validation_df, valid_df = validate_export(
        reader, partial(write_table, path=build.verdicts_path(kind))
    )
    stored_df = write_table(valid_df.select(*RAW_COLUMNS[kind]), build.raw_path(kind))
    reader.release()
    return ValidatedExport(validation_df, stored_df)


def load_exports(build: Build, inputs: Inputs) -> dict[str, DataFrame]:
    """Overwrite the raw tables for both exports and return them keyed by kind."""
    load_tasks = {
        kind: partial(load_export, build, kind, export)
        for kind, export in inputs.exports(build.spark).items()
    }
    return {kind: result.rows for kind, result in build.run(load_tasks).items()}


def read_by_header(build: Build, kind: str, export: Export) -> DataFrame:
    """Read the export's rows with their ``file_name``, mapping columns by each file's header."""
    return validate_build_export(build, kind, export, by_header=True).rows.drop(
        "record_no"
    )


def replace_list_ids(build: Build, lists: DataFrame) -> None:
    """Replace stored IDs for the given lists only. An empty list deletes its previous IDs."""
    build.progress.require_not_interrupted("raw")
    with build.progress.stage("raw"):
        build.raw_ids.replace(lists, listed_ids(list_lines(lists)))


def _load_export_with_log(build: Build, kind: str, export: Export) -> DataFrame:
    return load_export(build, kind, export).verdicts.select(
        F.lit(kind).alias("table"),
        F.col("file_name").alias("name"),
        export.file_path().alias("source"),
        F.lit(build.raw_path(kind)).alias("target"),
        "status",
        F.col("row_count").alias("rows"),
    )


def _load_lists_with_log(build: Build, lists: ListFiles) -> DataFrame:
    ids_df = build.raw_ids.replace_all(listed_ids(lists.lines()))
    ids_and_files_df = ids_df.unionByName(
        lists.files.select("source_file", "path"), allowMissingColumns=True
    )
    agg_exprs = F.max("path").alias("path"), F.count("line_no").alias("rows")
    return (
        ids_and_files_df.groupBy("source_file")
        .agg(*agg_exprs)
        .select(
            F.lit("event_fund_ids_raw").alias("table"),
            F.col("source_file").alias("name"),
            F.col("path").alias("source"),
            F.lit(build.raw_ids.path).alias("target"),
            F.lit("loaded").alias("status"),
            "rows",
        )
    )


def _write_log(build: Build, outputs_df: DataFrame) -> None:
    log_entries = StreamedJsonArray(outputs_df, ("table", "name"))
    build.write_log("raw_parquet", created_at=utc_now(), outputs=log_entries)


def load_raw(build: Build, inputs: Inputs) -> DataFrame:
    """Overwrite the three raw tables, then log and return the row count for each input file."""
    load_tasks = {
        kind: partial(_load_export_with_log, build, kind, export)
        for kind, export in inputs.exports(build.spark).items()
    }
    load_tasks["lists"] = partial(
        _load_lists_with_log, build, ListFiles.of(build, inputs)
    )
    with build.progress.stage("raw"):
        outputs_df = reduce(DataFrame.unionByName, build.run(load_tasks).values())
        _write_log(build, outputs_df)
    return outputs_df


def load_raw_donations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the donation export as strings. Corrupt files are rejected in full and reported."""
    export = Dataset(spark, data_dir).export("donations")
    return load_export(Build(spark, out_dir), "donations", export).rows


def load_raw_fundraisers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the fundraiser export, preserving multiline text. Corrupt files are rejected in full."""
    export = Dataset(spark, data_dir).export("fundraisers")
    return load_export(Build(spark, out_dir), "fundraisers", export).rows


def raw_event_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land the ID lists and store each ID with its source file.

    The table is plain Parquet; :func:`replace_list_ids` can later replace individual lists.
    """
    build = Build(spark, out_dir)
    inputs = Inputs.of(Dataset(spark, data_dir))
    land_lists(build, inputs.lists)
    _write_log(build, _load_lists_with_log(build, ListFiles.of(build, inputs)))
    return build.raw_ids.read().select("source_file", "fund_id")


def raw_layer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build all three raw tables and return each input file's load status and row count."""
    build = Build(spark, out_dir)
    inputs = Inputs.of(Dataset(spark, data_dir))
    land_lists(build, inputs.lists)
    outputs_df = load_raw(build, inputs).select("table", "name", "status", "rows")
    return outputs_df.toDF("table_name", "source_file", "status", "row_count")


def read_exports_by_header(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read each donation file using its own header to tolerate reordered or added columns."""
    export = Dataset(spark, data_dir).export("donations")
    return read_by_header(Build(spark, out_dir), "donations", export)


def export_record_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load valid records, even from corrupt files, and quarantine and return the malformed ones."""
    build = Build(spark, out_dir)
    write_tasks, malformed_dfs = {}, []
    for kind, export in Inputs.of(Dataset(spark, data_dir)).exports(spark).items():
        reader = ExportReader(export, RAW_COLUMNS[kind])
        write_tasks[kind] = partial(
            write_table, reader.salvaged_rows(), build.raw_path(kind)
        )
        malformed_dfs.append(
            reader.malformed_records().select(F.lit(kind).alias("kind"), "*")
        )
    quarantine_df = reduce(DataFrame.unionByName, malformed_dfs)
    write_tasks["quarantine"] = partial(
        write_table, quarantine_df, build.audit_path("malformed_records")
    )
    return build.run(write_tasks)["quarantine"]
