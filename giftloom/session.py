"""Spark session defaults, temporary config overrides and concurrent job execution."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from math import ceil
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # These jobs run many short queries, so per-query planning overhead matters.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
}

GROUPS_PER_TASK = 300_000

_SETTINGS_LOCK = Lock()
_SETTING_REF_COUNTS: Counter[tuple[str, str]] = Counter()
_ORIGINAL_SETTINGS: dict[tuple[str, str], str | None] = {}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session with the recommended settings. Results do not depend on any of them."""
    merged_settings = {**DEFAULT_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("giftloom")
        .config(map=merged_settings)
        .getOrCreate()
    )


@contextmanager
def held_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting. The last thread to exit restores the original."""
    key = spark._jsparkSession.sessionUUID(), name
    with _SETTINGS_LOCK:
        if not _SETTING_REF_COUNTS[key]:
            _ORIGINAL_SETTINGS[key] = spark.conf.get(name, None)
            spark.conf.set(name, value)
        _SETTING_REF_COUNTS[key] += 1
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            _SETTING_REF_COUNTS[key] -= 1
            if not _SETTING_REF_COUNTS[key]:
                del _SETTING_REF_COUNTS[key]
                if (original_value := _ORIGINAL_SETTINGS.pop(key)) is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original_value)


@contextmanager
def small_tasks(spark: SparkSession, group_count: int) -> Iterator[None]:
    """Limit per-task memory for a high-cardinality aggregation (nearly one group per row).

    Aggregation state is many times larger than the compressed bytes Spark uses to size tasks.
    Unlike ``repartition``, these settings keep partial aggregation of hot keys before each shuffle.
    """
    current_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(current_partitions, ceil(group_count / GROUPS_PER_TASK))
    with (
        held_setting(spark, "spark.sql.shuffle.partitions", str(num_partitions)),
        held_setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "4m"),
        held_setting(spark, "spark.sql.files.maxPartitionBytes", "16m"),
    ):
        yield


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions concurrently so straggler tasks don't leave the cluster idle.

    Waits for all actions to finish before returning or raising.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
