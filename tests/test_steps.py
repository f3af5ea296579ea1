"""Tests for individual steps and audits on hand-written rows, including their side outputs."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from giftloom.audits.donations import double_submitted_donations
from giftloom.audits.repairs import incomplete_donations
from giftloom.jobs.curate import curated_layer
from giftloom.jobs.merges import unique_donations
from giftloom.plans.dataset import Dataset
from giftloom.schemas import INDEX
from giftloom.steps.files import audit_json_sink, file_order
from giftloom.steps.keys import numeric_index_order
from giftloom.steps.lists import membership_order
from tests.helpers import as_tuples, assert_same_rows, run_spec
from tests.made_up import list_file, write_tables


def list_lines(**lines_by_event):
    return [
        {"source_file": f"all_{event}_fund_ids", "line_no": line_no, "line": line}
        for event, lines in lines_by_event.items()
        for line_no, line in enumerate(lines, start=1)
    ]


@pytest.mark.parametrize("huge", ["1e2147483647", "-12e2147483646"])
def test_exponent_overflow_does_not_fail_build(huge, spark, tmp_path):
    donations = [
        {INDEX: index, "donation_id": "1", "name": index} for index in (huge, "5")
    ]
    page = {"fund_id": "1", INDEX: huge, "n_donors": huge, "length": huge}
    data_dir = write_tables(
        tmp_path / "data", raw_donations=donations, raw_fundraisers=[page]
    )
    curated_layer(spark, data_dir, str(tmp_path))
    assert as_tuples(Dataset(spark, tmp_path).pages.select("n_donors", "length")) == [
        (None, None)
    ]
    assert unique_donations(spark, data_dir).first().name == "5"


def test_scrapes_are_sorted_numerically_with_unparseable_indexes_last(spark, tmp_path):
    pages = [{INDEX: index} for index in ("x", "10", "1e2147483647", "9.0", "-1")]
    rows = numeric_index_order(
        spark, write_tables(tmp_path, raw_fundraisers=pages)
    ).collect()
    assert [row[INDEX] for row in rows] == ["-1", "9.0", "10", "1e2147483647", "x"]


def test_links_are_sorted_lexicographically(spark, tmp_path):
    lines = list_lines(b=["2"], a=["9", "10", "100"], C=["3"])
    rows = membership_order(
        spark, write_tables(tmp_path, event_list_lines=lines)
    ).collect()
    assert [row.event_id + row.fund_id for row in rows] == [
        "C3",
        "a10",
        "a100",
        "a9",
        "b2",
    ]


def test_files_are_sorted_by_name(spark, tmp_path):
    files = [list_file(f"all_{event}_fund_ids", 1, b"") for event in "bé1aC"]
    rows = file_order(spark, write_tables(tmp_path, event_list_files=files)).collect()
    assert "".join(row.source_file[4] for row in rows) == "1Cabé"


def test_list_without_ids_is_logged_with_zero_row_count(spark, tmp_path):
    lines = list_lines(Storm=["0", "7", "7"], Calm=["fund_id", "junk"])
    audit_json_sink(
        spark, write_tables(tmp_path, event_list_lines=lines), str(tmp_path)
    )
    assert json.loads((tmp_path / "logs" / "list_sizes.json").read_text())["lists"] == [
        {"source_file": "all_Calm_fund_ids", "row_count": 0},
        {"source_file": "all_Storm_fund_ids", "row_count": 2},
    ]


def test_double_submission_requires_same_currency_but_not_valid_timestamp(
    spark, tmp_path
):
    payments = {
        "b": ("USD", "2019-09-01T10:00:00+00"),
        "a": ("USD", "2019-09-01T10:00:01Z"),
        "c": ("EUR", "2021-09-01T10:00:00+00"),
        "d": (None, "2019-09-01T10:00:05+00"),
        "e": ("nan", "2019-09-01T10:00:02+00"),
    }
    shared_fields = {"checkout_id": "1", "fund_id": "1", "amount": "5"}
    donations = [
        {
            "donation_id": donation_id,
            "currencycode": currency,
            "created_at": time,
            **shared_fields,
        }
        for donation_id, (currency, time) in payments.items()
    ]
    duplicates = double_submitted_donations(
        spark, write_tables(tmp_path, raw_donations=donations)
    )
    assert_same_rows(
        duplicates.select("donation_id", "original_donation_id", "seconds_later"),
        [("a", "b", None), ("d", "e", 3)],
    )


def test_complete_donations_are_written_separately(spark, odd_dir, tmp_path):
    incomplete_count = incomplete_donations(spark, odd_dir, str(tmp_path)).count()
    complete = pq.read_table(tmp_path / "complete_donations.parquet")
    assert (
        0
        < incomplete_count
        == run_spec("fact_donations", odd_dir).num_rows - complete.num_rows
    )
    assert not any(
        complete[column].null_count for column in ("fund_id", "amount", "created_at")
    )
