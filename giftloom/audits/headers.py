"""Validation of export headers against the declared schema."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftloom.plans.dataset import Dataset
from giftloom.schemas import EXPORT_HEADERS
from giftloom.sources.exports import Export


def find_header_mismatches(
    export: Export, expected_columns: Sequence[str]
) -> DataFrame:
    """Return one row per file and mismatched header position, with the type of mismatch."""
    expected = F.col("expected_name")
    actual = F.col("found_name")
    headers = (
        export.without_byte_order_marks()
        .headers()
        .select(
            "file_name",
            F.lit(list(expected_columns)).alias("expected_name"),
            F.col("header").alias("found_name"),
        )
    )
    fields = headers.select("file_name", F.posexplode(F.arrays_zip(expected, actual)))
    issue = (
        F.when(actual.isNull(), "missing")
        .when(expected.isNull(), "extra")
        .when(actual.isin(*expected_columns), "moved")
        .otherwise("renamed")
    )
    return (
        fields.select("file_name", (F.col("pos") + 1).alias("field_no"), "col.*")
        .filter(~expected.eqNullSafe(actual))
        .withColumn("issue", issue)
    )


def export_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find export files that would be silently misread when columns are loaded by position."""
    dataset = Dataset(spark, data_dir)
    reports = [
        find_header_mismatches(dataset.export(kind), expected_columns).select(
            F.lit(kind).alias("kind"), "*"
        )
        for kind, expected_columns in EXPORT_HEADERS.items()
    ]
    return reduce(DataFrame.unionByName, reports)
