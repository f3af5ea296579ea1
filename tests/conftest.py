"""Shared fixtures for Spark sessions and test data directories."""

from __future__ import annotations

import os
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.sql import SparkSession

from giftloom.session import build_session
from tests import made_up

# Disable broadcast joins and partition coalescing to exercise salted joins and group splitting.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "7",
    "spark.sql.session.timeZone": "Pacific/Auckland",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

# On tiny tables the JVM's optimizing JIT compiler costs more time than it saves.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

DATA_KINDS = ("odd", "sample", "empty")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


def cluster_like_session(spark: SparkSession) -> SparkSession:
    """Create a session that plans small tables like large ones; results must not change."""
    session = spark.newSession()
    for key, value in CLUSTER_LIKE_SETTINGS.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def cluster_like(spark):
    return cluster_like_session(spark)


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.generate_dirty_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


class QueryArgs(NamedTuple):
    """The Spark session and data directory passed to a query."""

    session: SparkSession
    folder: str


@pytest.fixture(scope="session")
def open_tables(spark, odd_dir, sample_dir, empty_dir):
    """Return a factory that opens a dataset in a new session, cluster-like for the dirty data."""
    data_dirs = {"odd": odd_dir, "sample": sample_dir, "empty": empty_dir}

    def open_dataset(kind: str) -> QueryArgs:
        session = cluster_like_session(spark) if kind == "odd" else spark.newSession()
        return QueryArgs(session, data_dirs[kind])

    return open_dataset


@pytest.fixture(params=DATA_KINDS)
def tables(request, open_tables):
    """Parametrize a test over each dataset in ``DATA_KINDS``."""
    return open_tables(request.param)
