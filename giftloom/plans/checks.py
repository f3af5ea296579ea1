"""Data quality metrics for the curated tables. They are informational and never fail a run."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftloom.functions.money import sum_or_zero
from giftloom.schemas import LINK_KEY

# Columns required to analyse a donation. A NaN amount does not count as missing.
REQUIRED_DONATION_COLUMNS = ("fund_id", "amount", "created_at")

ORPHAN_COUNT = "donation_funds_without_fundraiser"


def aggregate_checks(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Compute several aggregates in one pass, as rows of ``check_name`` and ``check_value``."""
    wide = df.agg(*(expr.alias(name) for name, expr in checks.items()))
    return wide.unpivot([], list(checks), "check_name", "check_value")


def key_counts(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` per key, including null keys."""
    return df.groupBy(*key).agg(F.count("*").alias("row_count"))


def donation_count_checks() -> dict[str, Column]:
    """Return the fact table's row count checks by name. They are additive across any grouping."""
    null_counts = {
        f"donations_missing_{name}": F.count_if(F.isnull(name))
        for name in REQUIRED_DONATION_COLUMNS
    }
    return {"fact_donations_rows": F.count("*"), **null_counts}


def find_orphan_funds(funds: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return the per-fundraiser rows whose non-null ``fund_id`` is missing from the dimension."""
    known_ids = dimension.select("fund_id")
    return funds.filter(F.isnotnull("fund_id")).join(known_ids, "fund_id", "left_anti")


def build_quality_report(
    donations: DataFrame,
    dimension: DataFrame,
    texts: DataFrame,
    memberships: DataFrame,
    only: Collection[str] | None = None,
) -> DataFrame:
    """Compute all eleven checks, or those in ``only``, scanning just the required tables once."""
    has_id = F.isnotnull("fund_id")
    row_count = F.col("row_count")
    fund_keys = key_counts(dimension, ["fund_id"])
    fact_checks = donation_count_checks()
    dimension_checks = {
        "dim_fundraisers_rows": sum_or_zero(row_count),
        "fundraisers_missing_fund_id": sum_or_zero(F.when(~has_id, row_count)),
        "fundraiser_ids_with_duplicates": F.count_if(row_count > 1),
    }
    membership_checks = {
        "event_membership_rows": sum_or_zero(row_count),
        "duplicate_event_memberships": F.count_if(row_count > 1),
    }
    check_groups = [
        (key_counts(memberships, LINK_KEY), membership_checks),
        (texts, {"fundraiser_text_rows": F.count("*")}),
    ]
    if only is None or ORPHAN_COUNT in only:
        # The orphan check needs per-fund counts of both tables, so sum them for the other checks.
        fund_counts = donations.groupBy("fund_id").agg(
            *(fact_checks[name].alias(name) for name in fact_checks)
        )
        fund_checks = {
            name: sum_or_zero(name) for name in fact_checks
        } | dimension_checks
        fund_checks[ORPHAN_COUNT] = F.count_if(has_id & row_count.isNull())
        check_groups.append(
            (fund_counts.join(fund_keys, "fund_id", "full"), fund_checks)
        )
    else:
        check_groups += [(donations, fact_checks), (fund_keys, dimension_checks)]

    results = []
    for df, checks in check_groups:
        selected = {
            name: expr for name, expr in checks.items() if only is None or name in only
        }
        if selected:
            results.append(aggregate_checks(df, selected))
    return reduce(DataFrame.unionByName, results)
