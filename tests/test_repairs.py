"""Tests for value repairs and duplicate payment detection. The malformed values are synthetic."""

from __future__ import annotations

from datetime import datetime

from giftloom.audits.donations import double_submitted_donations
from giftloom.audits.repairs import repaired_donations
from tests.helpers import assert_same_rows, run_spec
from tests.made_up import write_tables

NOON = datetime(2019, 9, 1, 12)
VALID_ROW = {"fund_id": "7", "amount": "5", "created_at": "2019-09-01T12:00:00+00"}
REPAIRS = {
    "fund_id": {
        " 007\n": "007",
        "12.": "12",
        "1.0555e+07": None,
        "-7": None,
        "7.5": None,
    },
    "amount": {
        "$5.5": 5.5,
        "-€3": -3.0,
        "10,50": 10.5,
        "£1,234.50": 1234.5,
        "1,234": 1234.0,
        "0,125": None,
        "1.234,50": None,
        "10.0d": None,
        "$": None,
        None: None,
    },
    "created_at": {
        "2019-09-01T12:00:00Z": NOON,
        "2019-09-01 07:00:00.999-05:00": NOON,
        "2019-09-01T12:00:00.5Z ": NOON,
        "2019-09-01T12:00:00": None,
        "2019-02-30T12:00:00Z": None,
        "nan": None,
    },
}


def test_repairs_only_unambiguous_formats(spark, tmp_path):
    rows, expected = [VALID_ROW], []
    for column, cases in REPAIRS.items():
        for raw_value, expected_value in cases.items():
            rows.append(VALID_ROW | {"donation_id": repr(raw_value), column: raw_value})
            values = {
                "fund_id": "7",
                "amount": 5.0,
                "created_at": NOON,
                column: expected_value,
            }
            repaired = [] if expected_value is None else [column]
            expected.append(
                (None, repr(raw_value), *values.values(), repaired, bool(repaired))
            )
    data_dir = write_tables(tmp_path, raw_donations=rows)
    assert_same_rows(repaired_donations(spark, data_dir), expected)


def test_repairs_cover_all_incomplete_donations_and_preserve_valid_values(tables):
    pre_repair_exprs = [
        f"IF(array_contains(repaired_columns, '{column}'), NULL, {column})"
        for column in REPAIRS
    ]
    incomplete_sql = """
        SELECT fund_id, amount, created_at FROM result
        WHERE fund_id IS NULL OR amount IS NULL OR created_at IS NULL
    """
    expected = run_spec("fact_donations", tables.folder, incomplete_sql)
    assert_same_rows(
        repaired_donations(*tables).selectExpr(*pre_repair_exprs), expected
    )


def test_double_submissions_reference_earliest_payment(cluster_like, tmp_path):
    def make_payment(donation_id, checkout_id, second=0, **overrides):
        created_at = f"2019-09-01T12:00:{second}+00"
        ids = {"donation_id": donation_id, "checkout_id": checkout_id}
        return VALID_ROW | ids | {"created_at": created_at} | overrides

    rows = [
        make_payment("c", "1"),
        make_payment("c", "1"),
        make_payment("a", "1", 40),
        make_payment("d", "1"),
        make_payment("other amount", "1", amount="6"),
        make_payment("other fund", "1", fund_id="8"),
        make_payment("e", "0"),
        make_payment("f", "0"),
        make_payment("g", None),
        make_payment("h", "nan"),
    ]
    duplicates = double_submitted_donations(
        cluster_like, write_tables(tmp_path, raw_donations=rows)
    )
    assert_same_rows(
        duplicates.select("donation_id", "original_donation_id", "seconds_later"),
        [("a", "c", 40), ("d", "c", 0)],
    )
