"""Helpers for comparing query results with SQL specs and evaluating column expressions."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from giftloom.session import held_setting
from giftloom.sources.tables import create_small_dataframe
from giftloom.sql_specs import render_spec
from tests.made_up import TABLE_SCHEMAS


def run_spec(
    name: str,
    data_dir: str,
    query: str = "SELECT * FROM result",
    also: Sequence[str] = (),
) -> pa.Table:
    """Run a SQL spec on ``data_dir``. ``query`` may combine it with the specs in ``also``."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        for result_table, spec_name in (
            ("result", name),
            *zip(also, also, strict=True),
        ):
            connection.execute(
                f"CREATE TABLE {result_table} AS {render_spec(spec_name)}"
            )
        return connection.sql(query).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def as_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Convert rows to Python tuples, normalizing timezone-aware timestamps to naive UTC."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns), strict=True)
    return [tuple(map(_normalize_value, row)) for row in rows]


def _sort_key(row: tuple):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that two tables have the same rows in any order, within floating-point tolerance."""
    actual, expected = (
        sorted(as_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected, strict=False):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def evaluate(
    spark: SparkSession, expression: Callable[[Column], Column], texts: Sequence
) -> list:
    """Apply a column expression to each string and return the results in input order."""
    df = create_small_dataframe(
        spark, list(enumerate(texts)), "place int, text string"
    ).repartition(1)
    results = as_tuples(df.select("place", expression(F.col("text"))))
    return [result for _, result in sorted(results, key=lambda row: row[0])]


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plans of Parquet writes, collects and ``freqItems`` hot-key scans."""

    def wrap_action(action):
        def wrapper(target, *args, **kwargs):
            plans.append(
                physical_plan(target if isinstance(target, DataFrame) else target._df)
            )
            return action(target, *args, **kwargs)

        return wrapper

    plans, df_class = [], type(spark.range(0))
    actions = [
        (df_class, "collect"),
        (df_class, "freqItems"),
        (DataFrameWriter, "parquet"),
    ]
    untruncated_paths = held_setting(spark, "spark.sql.maxMetadataStringLength", "9999")
    with pytest.MonkeyPatch.context() as patch, untruncated_paths:
        for cls, method_name in actions:
            patch.setattr(cls, method_name, wrap_action(getattr(cls, method_name)))
        yield plans
