"""Daily donation aggregates per fundraiser, the input to most time series analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftloom.functions.money import finite_amount, usd_amount
from giftloom.operators.filters import drop_computed_nulls


def fund_days(donations_df: DataFrame) -> DataFrame:
    """Aggregate ``gifts``, ``face_value`` and ``usd`` by ``fund_id`` and ``donation_date``.

    Each fundraiser has at most one row per day regardless of donation volume, so the result can be
    joined and windowed by ``fund_id`` without salting.
    """
    return (
        drop_computed_nulls(donations_df, "donation_date")
        .groupBy("fund_id", "donation_date")
        .agg(
            F.count("*").alias("gifts"),
            F.sum(finite_amount()).alias("face_value"),
            F.sum(usd_amount()).alias("usd"),
        )
    )
