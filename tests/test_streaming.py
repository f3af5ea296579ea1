"""Tests for streaming jobs with controlled arrival order and retries of uncommitted batches."""

from __future__ import annotations

import os
from datetime import datetime
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import DataStreamWriter

from giftloom.schemas import DONATION_HEADER, INDEX
from giftloom.sources.folders import watch_csv_folder
from giftloom.sources.tables import create_small_dataframe
from giftloom.streaming.bursts import BurstTracker
from giftloom.streaming.donations import (
    DailyTotals,
    DistinctDonations,
    stream_daily_fund_totals,
)
from giftloom.streaming.fundraisers import (
    StreamingEventBridge,
    StreamingFundraiserDimension,
)
from giftloom.streaming.ingest import ExportIngest
from giftloom.streaming.matching import DonationMatcher
from giftloom.streaming.quality import QualityMonitor
from giftloom.streaming.replay import start
from tests.helpers import assert_same_rows, recorded_plans
from tests.made_up import TABLE_SCHEMAS, csv_text, list_file


class RetryHarness:
    """Run a streaming job, failing each micro-batch between write and commit, then retrying it."""

    def __init__(self, spark, folder, job, *tables):
        self.spark = spark
        self.folder = folder
        self.job = job
        self.tables = tables
        for table in tables:
            (folder / table).mkdir()

    def feed(self, **rows_by_table):
        for table, rows in rows_by_table.items():
            input_dir = self.folder / table
            file_name = f"{len(list(input_dir.iterdir()))}.parquet"
            pq.write_table(
                pa.Table.from_pylist(rows, TABLE_SCHEMAS[table]), input_dir / file_name
            )
        with pytest.MonkeyPatch.context() as patch:
            failing_foreach_batch = self._failing(DataStreamWriter.foreachBatch)
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            with pytest.raises(StreamingQueryException, match="lost before the commit"):
                self._run()
        self._run()

    def _run(self):
        streams = [
            self.spark.readStream.schema(
                from_arrow_schema(TABLE_SCHEMAS[table])
            ).parquet(str(self.folder / table))
            for table in self.tables
        ]
        writer = self.job(*streams).trigger(availableNow=True)
        start(self.spark, writer, str(self.folder / "progress")).awaitTermination()

    @staticmethod
    def _failing(foreach_batch):
        def write_then_fail(write_fn, batch_df, batch_id):
            write_fn(batch_df, batch_id)
            raise InterruptedError("lost before the commit")

        return lambda writer, write_fn: foreach_batch(
            writer, partial(write_then_fail, write_fn)
        )


def gift(time="10:00:00", **overrides):
    return {
        "fund_id": "7",
        "created_at": f"2019-09-01T{time}+00",
        "currencycode": "USD",
        **overrides,
    }


def test_late_donation_merges_two_bursts(spark, tmp_path):
    job = BurstTracker(spark, str(tmp_path / "out"))
    harness = RetryHarness(spark, tmp_path, job.follow, "raw_donations")
    table = job.table

    harness.feed(
        raw_donations=[gift("10:00:00", amount="1"), gift("11:00:00"), gift("11:30:01")]
    )
    assert table.read().count() == 3
    harness.feed(raw_donations=[gift("10:30:00", amount="2")])

    at = partial(datetime, 2019, 9, 1)
    expected = [
        ("7", at(10), at(11), 3, 3.0),
        ("7", at(11, 30, 1), at(11, 30, 1), 1, 0.0),
    ]
    assert_same_rows(table.read(), expected)


def test_deduplicates_across_batches_and_value_formats(spark, tmp_path):
    job = DistinctDonations(spark, str(tmp_path / "out"))
    harness = RetryHarness(spark, tmp_path, job.follow, "raw_donations")
    table = job.table

    harness.feed(
        raw_donations=[gift(amount="nan"), gift(amount="0"), gift(amount="0"), {}]
    )
    duplicates = [gift(amount="NaN", fund_id="7.0"), gift(amount="-0.0"), {}]
    harness.feed(raw_donations=[*duplicates, gift(amount="1")])

    assert [table.read_versions([version]).count() for version in table.versions()] == [
        3,
        1,
    ]


def test_daily_totals_do_not_double_count_retried_batch(spark, tmp_path):
    job = DailyTotals(spark, str(tmp_path / "out"))
    harness = RetryHarness(spark, tmp_path, job.follow, "raw_donations")
    table = job.table

    harness.feed(raw_donations=[gift(amount="5", currencycode=None)])
    harness.feed(raw_donations=[gift(amount="-2", currencycode="nan")])

    assert_same_rows(table.read().drop("donation_date"), [("7", None, 2, 3.0, 5.0)])


def test_fundraiser_upsert_keeps_earliest_scrape(spark, tmp_path):
    def make_scrape(fund_id, index):
        return {"fund_id": fund_id, INDEX: index, "tag": f"row {index}"}

    job = StreamingFundraiserDimension(spark, str(tmp_path / "out"))
    harness = RetryHarness(spark, tmp_path, job.follow, "raw_fundraisers")
    table = job.table

    harness.feed(raw_fundraisers=[make_scrape("1", "10"), make_scrape("2", "10")])
    harness.feed(
        raw_fundraisers=[
            make_scrape("1.0", "9"),
            make_scrape("2", "11"),
            make_scrape("2", "x"),
        ]
    )

    assert_same_rows(
        table.read().select("fund_id", "tag"), [("1", "row 9"), ("2", "row 10")]
    )


def test_event_bridge_keeps_highest_numbered_delivery_per_list(spark, tmp_path):
    job = StreamingEventBridge(spark, str(tmp_path / "out"))
    harness = RetryHarness(spark, tmp_path, job.follow, "event_list_files")
    list_a = partial(list_file, "all_A_fund_ids")
    list_b = partial(list_file, "all_B_fund_ids")

    harness.feed(event_list_files=[list_a(2, b"1"), list_b(2, b"2")])
    assert job.bridge.read().count() == 2
    harness.feed(event_list_files=[list_a(1, b"9"), list_b(3, b"")])

    assert_same_rows(job.bridge.read(), [("A", "A", "1", "all_A_fund_ids")])


def test_donations_are_buffered_until_fundraiser_arrives_and_released_once(
    spark, tmp_path
):
    matcher = DonationMatcher(spark, str(tmp_path / "out"))
    harness = RetryHarness(
        spark, tmp_path, matcher.follow, "raw_donations", "raw_fundraisers"
    )

    def get_statuses():
        return sorted(row.status for row in matcher.statuses().collect())

    harness.feed(raw_donations=[gift(), gift(), gift(fund_id="x")])
    assert get_statuses() == ["no_key", "waiting", "waiting"]
    harness.feed(
        raw_fundraisers=[{"fund_id": "7"}, {"fund_id": "7.0"}, {"fund_id": "x"}]
    )
    assert matcher.waiting_after(1).isEmpty()
    with recorded_plans(spark) as plans:
        harness.feed(
            raw_fundraisers=[{"fund_id": "7"}],
            raw_donations=[gift(), gift(fund_id="8")],
        )
    assert "waiting_donations" in "".join(plans) and "donation_ledger" not in "".join(
        plans
    )
    assert get_statuses() == ["no_key", "released", "released", "released", "waiting"]


def test_orphan_fund_is_counted_once_across_batches(spark, tmp_path):
    monitor = QualityMonitor(
        str(tmp_path / "out"), create_small_dataframe(spark, [["7"]], "fund_id string")
    )
    harness = RetryHarness(spark, tmp_path, monitor.follow, "raw_donations")

    harness.feed(raw_donations=[gift(amount="nan"), gift(fund_id="8")])
    harness.feed(raw_donations=[gift(fund_id="8.0"), {}])

    assert dict(monitor.report().collect()) == {
        "fact_donations_rows": 4,
        "donations_missing_fund_id": 1,
        "donations_missing_amount": 3,
        "donations_missing_created_at": 1,
        "donation_funds_without_fundraiser": 1,
    }


@pytest.mark.parametrize("whole_file_bytes", [10**6, 0], ids=["whole", "split"])
def test_real_csv_files_are_ingested_as_they_arrive(whole_file_bytes, spark, tmp_path):
    job = ExportIngest(spark, str(tmp_path / "out"))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    valid_csv = csv_text(DONATION_HEADER, [gift(amount="5")])

    for name, content in (
        ("first day [1].csv", valid_csv),
        ("cut short.csv", valid_csv + "1,2"),
    ):
        (input_dir / name).write_text(content)
        files = watch_csv_folder(spark, str(input_dir), whole_file_bytes)
        writer = job.follow(files).trigger(availableNow=True)
        start(spark, writer, str(tmp_path / "progress")).awaitTermination()

    assert_same_rows(
        job.facts.read().select("file_name", "amount"), [("first day [1].csv", 5.0)]
    )
    assert_same_rows(
        job.verdicts.read().select("file_name", "status", "row_count"),
        [("first day [1].csv", "loaded", 1), ("cut short.csv", "refused", 0)],
    )


def test_file_with_old_modification_time_is_still_ingested(spark, tmp_path):
    job = ExportIngest(spark, str(tmp_path / "out"))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    for year in (2022, 2018):
        path = input_dir / f"{year}.csv"
        mtime = datetime(year, 1, 1).timestamp()
        path.write_text(csv_text(DONATION_HEADER, [gift()]))
        os.utime(path, (mtime, mtime))
        writer = job.follow(watch_csv_folder(spark, str(input_dir))).trigger(
            availableNow=True
        )
        start(spark, writer, str(tmp_path / "progress")).awaitTermination()

    assert_same_rows(
        job.facts.read().select("file_name"), [("2018.csv",), ("2022.csv",)]
    )


def test_replay_fails_if_checkpoint_dir_exists(spark, odd_dir, tmp_path):
    (tmp_path / "stream_progress").mkdir()
    with pytest.raises(FileExistsError):
        stream_daily_fund_totals(spark, odd_dir, str(tmp_path))
