"""Helpers to start streaming jobs and replay stored tables through them.

Each job's ``follow`` method turns one or two streams into a ``DataStreamWriter``. In production,
pass it a live source and :func:`start` it. A replay uses historical data instead, which backfills
the job's tables and state and also exercises checkpoint recovery.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from giftloom.sources.filesystem import Location
from giftloom.sources.folders import watch_parquet_folder
from giftloom.sources.tables import write_table
from giftloom.sources.workspace import create_scratch_folder

# These jobs have no watermark, so their state grows with the data and must be stored on disk.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint.

    Unless the session overrides it, state is stored in RocksDB with one partition per core. The
    query copies the config at startup, so the session's original config is restored afterwards.
    """
    num_cores = spark.sparkContext.defaultParallelism
    defaults = {**STATE_SETTINGS, "spark.sql.shuffle.partitions": num_cores}
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        return writer.start(checkpointLocation=checkpoint_dir)
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class _ReplaySource:
    """Splits a table round-robin into batches, so each batch mixes early and late rows."""

    def __init__(self, df: DataFrame, input_dir: str, num_batches: int) -> None:
        self._spark = df.sparkSession
        self._inbox = input_dir
        self._staged = f"{create_scratch_folder(self._spark)}/arrivals"
        batched_df = df.withColumn(
            "arrival", F.monotonically_increasing_id() % num_batches
        )
        write_table(batched_df, self._staged, ["arrival"])
        Location(self._spark, input_dir).make_folder()
        self.stream = watch_parquet_folder(self._spark, input_dir, df.schema)

    def deliver(self, batch_index: int) -> None:
        staged_partition = Location(
            self._spark, f"{self._staged}/arrival={batch_index}"
        )
        if staged_partition.exists():
            staged_partition.move_to(f"{self._inbox}/arrival-{batch_index}")


def replay(
    job: Callable[..., DataStreamWriter],
    folder: str,
    *tables: DataFrame,
    num_batches: int = 3,
) -> None:
    """Stream tables through a job in several batches, stopping and restarting it once midway.

    ``job`` receives one stream per table. The input directories and checkpoint are kept in
    ``folder``, so the job can resume later and process new files.
    """
    spark = tables[0].sparkSession
    checkpoint_dir = f"{folder}/stream_progress"
    if Location(spark, checkpoint_dir).exists():
        raise FileExistsError(
            f"A stream has already run in {folder}; a replay would count twice"
        )
    sources = [
        _ReplaySource(df, f"{folder}/inbox-{n}", num_batches)
        for n, df in enumerate(tables)
    ]
    midpoint = (num_batches + 1) // 2
    for batch_range in (range(midpoint), range(midpoint, num_batches)):
        query = start(
            spark, job(*(source.stream for source in sources)), checkpoint_dir
        )
        try:
            for batch_index in batch_range:
                for source in sources:
                    source.deliver(batch_index)
                query.processAllAvailable()
        finally:
            query.stop()
