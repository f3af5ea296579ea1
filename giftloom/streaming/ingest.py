"""Streaming ingestion of donation CSV files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from giftloom.jobs.raw import validate_export
from giftloom.plans.curated import fact_columns
from giftloom.plans.dataset import Dataset
from giftloom.plans.loading import FILE_STATUS_SCHEMA, ExportReader
from giftloom.schemas import FACT_SCHEMA, RAW_DONATION_COLUMNS
from giftloom.sources.exports import Export
from giftloom.sources.versioned import AppendTable
from giftloom.sources.workspace import resolve_output_folder
from giftloom.streaming.replay import replay


class ExportIngest:
    """Appends incoming files to the fact table and records each file's validation status."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = f"file_name string, {FACT_SCHEMA}"
        self.facts = AppendTable(spark, f"{folder}/fact_donations", schema)
        self.verdicts = AppendTable(
            spark, f"{folder}/donations_files", FILE_STATUS_SCHEMA
        )

    def follow(self, files: DataFrame) -> DataStreamWriter:
        """Append the cleaned records of a stream of files, given as ``file_name`` and ``content``.

        A malformed file is rejected entirely and reported without stopping the stream.
        """
        return files.writeStream.foreachBatch(self._load_batch)

    def _load_batch(self, files: DataFrame, batch_id: int) -> None:
        reader = ExportReader(Export.from_batch(files), RAW_DONATION_COLUMNS)
        raw_df = validate_export(
            reader, partial(self.verdicts.append, version=batch_id)
        ).rows
        self.facts.append(raw_df.select("file_name", *fact_columns()), batch_id)


def stream_export_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the donation export file by file, loading each exactly once across a restart."""
    folder = resolve_output_folder(spark, out_dir)
    job = ExportIngest(spark, folder)
    files = Dataset(spark, data_dir).export("donations").files
    replay(job.follow, folder, files.select("file_name", "content"))
    return job.facts.read()
