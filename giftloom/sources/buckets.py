"""Hash-bucketed Parquet tables that reduce shuffling in joins and rewriting in updates."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftloom.operators.skew import join_skewed
from giftloom.sources.filesystem import Location
from giftloom.sources.tables import (
    use_portable_timestamps,
    read_table,
    create_small_dataframe,
    write_table,
)
from giftloom.sources.workspace import materialize

SOURCE_BUCKET_COUNT = 16


def write_bucketed(
    df: DataFrame, path: str, key: Sequence[str], num_buckets: int
) -> None:
    """Overwrite a bucketed table with one sorted, ZSTD-compressed file per bucket."""
    spark = df.sparkSession
    writer = (
        df.repartition(num_buckets, *key).write.bucketBy(num_buckets, *key).sortBy(*key)
    )
    options = {"path": Location(spark, path).absolute(), "compression": "zstd"}
    with _temp_table_name(spark) as table_name, use_portable_timestamps(spark):
        writer.saveAsTable(table_name, "parquet", "overwrite", **options)


def read_bucketed(
    spark: SparkSession, path: str, schema: str, key: Sequence[str], num_buckets: int
) -> DataFrame:
    """Read a table written by :func:`write_bucketed`. Joins on the bucket key don't shuffle it."""
    bucket_clause = f"CLUSTERED BY ({', '.join(key)}) INTO {num_buckets:d} BUCKETS"
    with _temp_table_name(spark) as table_name:
        statement = f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_clause} LOCATION :path"
        spark.sql(statement, {"path": Location(spark, path).absolute()})
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark reads bucketing metadata only from its catalog. Dropping an external table keeps its data.
    """
    table_name = f"giftloom_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class SourcePartitionedTable:
    """A plain Parquet table that supports replacing rows by ``source_file``.

    Sources are hashed into ``bucket=<n>`` partitions. One partition per source would create
    millions of small files, while an unpartitioned table would need a full rewrite for each update.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.path = path
        self._spark = spark
        self._schema = schema

    def read(self) -> DataFrame:
        return self._read_with_buckets().drop("bucket")

    def replace_all(self, df: DataFrame) -> DataFrame:
        """Overwrite the entire table with ``df`` and return the stored rows."""
        self._write(df, "static")
        if not Location(self._spark, self.path).paths("bucket=*"):
            self._empty(0)
        return self.read()

    def replace(self, sources_df: DataFrame, df: DataFrame) -> None:
        """Replace the given sources' rows with ``df``, reading and writing only their buckets."""
        source_files_df = sources_df.select("source_file")
        affected_buckets = _collect_buckets(source_files_df)
        existing_df = (
            self._read_with_buckets()
            .filter(F.col("bucket").isin(affected_buckets))
            .drop("bucket")
        )
        unchanged_df = join_skewed(
            existing_df, source_files_df, ["source_file"], "left_anti"
        )
        merged_df = materialize(unchanged_df.unionByName(df))
        self._write(merged_df, "dynamic")
        for bucket in affected_buckets - _collect_buckets(merged_df):
            self._empty(bucket)

    def _read_with_buckets(self) -> DataFrame:
        return read_table(self._spark, self.path, f"{self._schema}, bucket int")

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        bucketed_df = df.withColumn("bucket", _source_bucket()).hint(
            "rebalance", "bucket"
        )
        write_table(
            bucketed_df, self.path, ["bucket"], partitionOverwriteMode=overwrite_mode
        )

    def _empty(self, bucket: int) -> None:
        """Overwrite a partition with a zero-row file so readers can still infer the schema."""
        write_table(
            create_small_dataframe(self._spark, [], self._schema),
            f"{self.path}/bucket={bucket}",
        )


def _source_bucket() -> Column:
    return F.pmod(F.hash("source_file"), F.lit(SOURCE_BUCKET_COUNT))


def _collect_buckets(df: DataFrame) -> set[int]:
    return set(df.agg(F.collect_set(_source_bucket())).first()[0])
