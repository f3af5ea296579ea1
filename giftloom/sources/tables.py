"""Read and write Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from giftloom.session import held_setting
from giftloom.sources.filesystem import require_paths

Schema = StructType | str


def read_table(
    spark: SparkSession, path: str, schema: Schema | None = None
) -> DataFrame:
    """Read a Parquet table, raising ``FileNotFoundError`` if it does not exist."""
    require_paths(spark, "table", path)
    return spark.read.load(path, "parquet", schema)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def use_portable_timestamps(spark: SparkSession) -> AbstractContextManager:
    """Temporarily configure the session to write Parquet timestamps as ``TIMESTAMP_MICROS``.

    Other tools read Spark's default INT96 timestamps as timezone-naive, and there is no per-write
    option to change the type.
    """
    return held_setting(
        spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
    )


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    **options: str,
) -> DataFrame:
    """Write rows as ZSTD-compressed Parquet and return the stored table."""
    spark = rows.sparkSession
    writer = rows.write.options(**options)
    with use_portable_timestamps(spark):
        writer.parquet(
            path, mode, partitionBy=list(partition_by) or None, compression="zstd"
        )
    return spark.read.schema(rows.schema).parquet(path)


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are computed during the write, avoiding a second scan."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *metric_columns), observation


def write_and_count(rows: DataFrame, path: str) -> int:
    """Overwrite a table and return the number of rows written."""
    rows, observation = observe_metrics(rows, row_count=F.count("*"))
    write_table(rows, path)
    return observation.get["row_count"]
