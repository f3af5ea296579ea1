"""Tests that approximate aggregations stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from giftloom.analysis import estimates
from giftloom.audits.columns import approx_column_cardinality, estimated_cardinalities
from giftloom.sources.tables import create_small_dataframe
from tests.helpers import as_tuples, run_spec


def approx_count(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_event_donors(tables):
    query = """
        SELECT
            event_id, coalesce(month, 'all'), count(*), count(DISTINCT profile_url)
        FROM (SELECT *, strftime(donation_date, '%Y-%m') AS month FROM result)
        JOIN event_membership USING (fund_id)
        WHERE profile_url IS NOT NULL AND month IS NOT NULL
        GROUP BY event_id, ROLLUP (month)
    """
    exact = as_tuples(
        run_spec("fact_donations", tables.folder, query, also=["event_membership"])
    )
    assert sorted(as_tuples(estimates.approx_event_donors(*tables))) == [
        (*row[:3], approx_count(row[3])) for row in sorted(exact)
    ]


def test_column_cardinality(tables):
    expected = {}
    for table in ("raw_donations", "raw_fundraisers"):
        for column, values in (
            pq.read_table(f"{tables.folder}/{table}.parquet").to_pydict().items()
        ):
            non_null = [value for value in values if value is not None]
            expected[table, column] = (len(non_null), approx_count(len(set(non_null))))
    assert {
        row[:2]: row[2:] for row in approx_column_cardinality(*tables).collect()
    } == expected


def test_cardinality_counts_empty_strings_but_not_nulls(spark):
    raw_df = create_small_dataframe(
        spark, [("", None), ("", None)], "blank string, void string"
    )
    assert as_tuples(estimated_cardinalities(raw_df)) == [
        ("blank", 2, 1),
        ("void", 0, 0),
    ]


def test_amount_quantiles(tables):
    query = """
        SELECT tag, currencycode, list(amount ORDER BY amount)
        FROM result WHERE isfinite(amount) GROUP BY ALL
    """
    groups = as_tuples(run_spec("donation_analysis_table", tables.folder, query))
    amounts_by_group = {(tag, currency): amounts for tag, currency, amounts in groups}
    rows = estimates.approx_amount_quantiles(*tables).collect()
    assert len(rows) == len(amounts_by_group) * len(estimates.REPORTED_PERCENTS)
    for tag, currency, percentile, count, estimate in rows:
        amounts = amounts_by_group[tag, currency]
        assert count == len(amounts) and estimate in amounts
        assert bisect_left(amounts, estimate) <= (percentile / 100 + 0.001) * count + 1
        assert bisect_right(amounts, estimate) >= (percentile / 100 - 0.001) * count - 1


def assert_heavy_fund_bounds(reported_rows, exact_rows):
    reported = {row[:2]: row[2:] for row in as_tuples(reported_rows)}
    for month, fund_id, total, count in as_tuples(exact_rows):
        if (month, fund_id) in reported:
            assert count >= 0.005 * total
            expected_count = pytest.approx(count, abs=0.005 * total)
            assert reported.pop((month, fund_id)) == (total, expected_count)
        else:
            assert count < 0.01 * total
    assert not reported


def test_heavy_hitter_funds(tables):
    query = """
        SELECT month, fund_id, (sum(count(*)) OVER (PARTITION BY month))::BIGINT, count(*)
        FROM (SELECT fund_id, date_trunc('month', donation_date)::DATE AS month FROM result)
        WHERE fund_id IS NOT NULL AND month IS NOT NULL
        GROUP BY month, fund_id
    """
    exact = run_spec("fact_donations", tables.folder, query)
    assert_heavy_fund_bounds(estimates.approx_heavy_funds(*tables), exact)


def test_heavy_hitter_funds_when_cardinality_exceeds_sketch_capacity(spark):
    total = 200_000
    fund_expr = "IF(id < 2000, 'a', IF(id < 2999, 'b', IF(id % 3 = 0, 'c', string(id)))) AS fund_id"
    donations = spark.range(total).selectExpr(
        "DATE '2019-09-01' AS donation_date", fund_expr
    )
    exact = donations.groupBy(
        "donation_date", "fund_id", F.lit(total).alias("total")
    ).count()
    assert_heavy_fund_bounds(estimates.find_heavy_hitter_funds(donations), exact)
