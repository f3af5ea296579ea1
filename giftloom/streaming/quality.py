"""Streaming version of the validation report's donation quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from giftloom.functions.money import sum_or_zero
from giftloom.plans import checks
from giftloom.plans.curated import cleaned_columns
from giftloom.plans.dataset import Dataset
from giftloom.schemas import REPORT_SCHEMA
from giftloom.sources.tables import create_small_dataframe
from giftloom.sources.versioned import AppendTable, KeyedTable
from giftloom.sources.workspace import materialize, resolve_output_folder
from giftloom.streaming.replay import replay


class QualityMonitor:
    """Maintains a cumulative quality report, tracking orphan fund IDs to count each only once."""

    def __init__(self, folder: str, dimension: DataFrame) -> None:
        self._spark = dimension.sparkSession
        self._dimension = dimension
        self._orphans = AppendTable(
            self._spark, f"{folder}/orphan_funds", "fund_id string"
        )
        self._reports = KeyedTable(
            self._spark, f"{folder}/quality_counts", REPORT_SCHEMA, ["check_name"]
        )

    def report(self) -> DataFrame:
        """Return the cumulative check counts, which are all 0 before the first batch."""
        names = (*checks.donation_count_checks(), checks.ORPHAN_COUNT)
        zeros = create_small_dataframe(
            self._spark, [(name, 0) for name in names], REPORT_SCHEMA
        )
        return _merge_reports(zeros, self._reports.read(missing_ok=True))

    def follow(self, raw_df: DataFrame) -> DataStreamWriter:
        """Rewrite the report after each donation batch. Failed checks never stop the stream."""
        donations = raw_df.select(*cleaned_columns(checks.REQUIRED_DONATION_COLUMNS))
        return donations.writeStream.foreachBatch(self._count_batch)

    def _count_batch(self, donations: DataFrame, batch_id: int) -> None:
        known_ids = self._dimension.select("fund_id").union(
            self._orphans.read(before=batch_id)
        )
        unknown_ids = checks.find_orphan_funds(
            donations.select("fund_id").distinct(), known_ids
        )
        new_orphans = self._orphans.append(unknown_ids, batch_id)
        increments = checks.aggregate_checks(
            donations, checks.donation_count_checks()
        ).unionByName(
            checks.aggregate_checks(new_orphans, {checks.ORPHAN_COUNT: F.count("*")})
        )
        previous_report = self._reports.read_before(batch_id)
        self._reports.replace(_merge_reports(previous_report, increments), batch_id)


def _merge_reports(left: DataFrame, right: DataFrame) -> DataFrame:
    combined = left.unionByName(right)
    return combined.groupBy("check_name").agg(
        sum_or_zero("check_value").alias("check_value")
    )


def stream_quality_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay donations against the static dimension and return the final quality counts."""
    dataset = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    monitor = QualityMonitor(folder, materialize(dataset.fundraisers.select("fund_id")))
    replay(
        monitor.follow,
        folder,
        dataset.raw_donations.select(*checks.REQUIRED_DONATION_COLUMNS),
    )
    return monitor.report()
