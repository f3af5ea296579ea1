"""Skew-aware joins and explodes that distribute hot keys and large files across tasks."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftloom.sources.tables import create_small_dataframe

# A hot key gets one salt per shuffle partition, clamped to these limits.
MIN_SALTS = 32
MAX_SALTS = 4096

LARGE_FILE_BYTES = 8 * 1024 * 1024
ITEMS_PER_CHUNK = 4096


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def join_skewed(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left (outer, semi, anti) equi-join where ``rows`` may have skewed keys.

    A lookup within the broadcast threshold uses a regular join, which doesn't shuffle ``rows``.
    Otherwise one pass over the join keys finds the hot ones, including null; their rows are salted
    and only their lookup rows are replicated. Adaptive query execution is not sufficient, because
    it doesn't split a join whose lookup comes directly from an aggregation on the same key.

    To skip that pass, provide ``key_counts``, a table of the keys and their ``count`` in ``rows``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join cannot be salted")
    if fits_broadcast(lookup):
        return rows.join(lookup, list(on), how)

    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = min(max(partitions, MIN_SALTS), MAX_SALTS)
    key_hash = F.xxhash64(*on)
    # At most `num_salts` hashes are collected. A false positive only causes extra replication.
    if key_counts is None:
        hot_hashes = (
            rows.select(key_hash.alias("key"))
            .freqItems(["key"], 1 / num_salts)
            .first()[0]
        )
    else:
        top_keys = (
            key_counts.select(key_hash, "count")
            .orderBy(F.desc("count"))
            .take(num_salts)
        )
        hot_hashes = [key for key, _ in top_keys]
    salts_per_key = F.when(key_hash.isin(hot_hashes), num_salts).otherwise(1)
    # The partition id separates even identical rows and, unlike rand(), is stable on task retry.
    salted = rows.withColumn("_salt", F.spark_partition_id() % salts_per_key)
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salts_per_key - 1))
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


class HotKeys:
    """Hot keys of several string columns, computed lazily in one pass when a join needs them.

    They also apply to tables derived from these rows, where no other value can overload a task
    either. Null is always treated as hot, because cleaning maps several values to it.
    """

    def __init__(self, rows: DataFrame) -> None:
        self._rows = rows

    def key_counts(self, lookup: DataFrame) -> DataFrame | None:
        """Return the ``key_counts`` that let :func:`join_skewed` skip hot key detection.

        ``lookup`` must consist of one tracked column. Returns None if it can be broadcast.
        """
        if fits_broadcast(lookup):
            return None
        (key,) = lookup.columns
        values = [(value, 1) for value in {None, *self._values[key]}]
        return create_small_dataframe(
            lookup.sparkSession, values, f"{key} string, count long"
        ).coalesce(1)

    @cached_property
    def _values(self) -> dict[str, list[str | None]]:
        partitions = int(
            self._rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        # Reserve a slot for null so values never outnumber salts and a join uses them all.
        max_values = min(max(partitions, MIN_SALTS), MAX_SALTS) - 1
        frequent_items = self._rows.freqItems(
            self._rows.columns, 1 / max_values
        ).first()
        return dict(zip(self._rows.columns, frequent_items, strict=True))


def explode_files(
    files: DataFrame,
    file_col: str,
    items: Column,
    rebalance: bool = True,
    large_bytes: int = LARGE_FILE_BYTES,
) -> DataFrame:
    """Explode each file into rows of ``position`` and ``item``, dropping ``content``.

    A file without items yields one row with both null. With ``rebalance``, items from files whose
    ``size_bytes`` exceeds ``large_bytes`` are repartitioned in chunks to parallelize downstream
    work. Items from other files are not shuffled.
    """

    def explode_items(df: DataFrame) -> DataFrame:
        rows = df.select("*", F.posexplode_outer(items).alias("position", "item"))
        return rows.drop("content").withColumn(
            "position", F.col("position").cast("long")
        )

    if not rebalance:
        return explode_items(files)
    is_large = F.col("size_bytes") > large_bytes
    chunk_id = F.floor(F.col("position") / ITEMS_PER_CHUNK)
    repartitioned = explode_items(files.filter(is_large)).repartition(
        file_col, chunk_id
    )
    return explode_items(files.filter(~is_large)).unionByName(repartitioned)
