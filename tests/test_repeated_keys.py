"""Tests for detecting duplicate donation and checkout IDs. All donations are synthetic."""

from __future__ import annotations

import re
from math import nan

import pytest
from pyspark.sql import functions as F

from giftloom.audits.donations import find_duplicate_keys
from giftloom.sources.tables import create_small_dataframe
from tests.helpers import assert_same_rows, evaluate, recorded_plans

SCHEMA = "donation_id string, checkout_id string, fund_id string, amount double"


def make_unique_donations(count):
    return [(f"d{n}", f"c{n}", "7", 5.0) for n in range(count)]


def shuffle_keys(plan):
    """Return the hash partitioning keys of each shuffle in the plan, last shuffle first."""
    return re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", re.sub(r"#\d+L?", "", plan)
    )


def test_unique_rows_are_filtered_out_after_one_shuffle_per_key(spark):
    with recorded_plans(spark) as plans:
        assert find_duplicate_keys(
            create_small_dataframe(spark, make_unique_donations(200), SCHEMA)
        ).isEmpty()
    assert "checkout_id" not in shuffle_keys(plans[0])[-1]
    _, after_checkout_shuffle, after_donation_shuffle, _ = plans[0].split("Exchange")
    assert re.search(r"Filter .*is_alone", after_donation_shuffle)
    assert re.search(r"Filter .*row_count#\d+L > 1", after_checkout_shuffle)


@pytest.mark.parametrize("value", ["42", None])
def test_hot_key_is_spread_across_partitions(value, spark):
    hot_rows = [(value, value, str(n % 10), float(n % 20)) for n in range(50)]
    with recorded_plans(spark) as plans:
        duplicates = find_duplicate_keys(
            create_small_dataframe(spark, make_unique_donations(200) + hot_rows, SCHEMA)
        )
    assert_same_rows(
        duplicates, [(key, value, 50, 20, 10) for key in ("donation_id", "checkout_id")]
    )
    assert "donation_id, checkout_id, fund_id, amount" in shuffle_keys(plans[0])
    (value_hash,) = evaluate(spark, F.xxhash64, [value])
    assert re.search(rf"key_value#\d+, 42\) = {value_hash}\) THEN fund_id", plans[0])


# Adding unique donations reduces skew, taking the edge-case keys from hot to common to unskewed.
@pytest.mark.parametrize("others", [0, 40, 100, 1000])
def test_edge_case_counts_are_independent_of_key_skew(others, cluster_like):
    edge_cases = [
        ("1", "a", "7", nan),
        ("1", "a", "7", nan),
        ("1", "a", "7", None),
        ("1", "b", None, nan),
        ("2", "a", "8", 0.0),
        ("2", "a", "8", -0.0),
        ("3", "1", "7", 5.0),
        ("a", None, "9", 5.0),
        *[(None, None, None, None)] * 3,
    ]
    expected = [
        ("donation_id", "1", 4, 3, 1),
        ("donation_id", "2", 2, 1, 1),
        ("donation_id", None, 3, 1, 0),
        ("checkout_id", "a", 5, 3, 2),
        ("checkout_id", None, 4, 2, 1),
    ]
    donations = create_small_dataframe(
        cluster_like, edge_cases + make_unique_donations(others), SCHEMA
    )
    assert_same_rows(find_duplicate_keys(donations), expected)
