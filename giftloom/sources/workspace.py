"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftloom.session import held_setting
from giftloom.sources.filesystem import Location
from giftloom.sources.tables import observe_metrics, write_table

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Maps each DataFrame returned by `materialize` in this run to its scratch folder.
_SCRATCH_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="giftloom-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if provided, otherwise a unique output path under the shared folder."""
    if out_dir:
        return str(out_dir).rstrip("/")
    return f"{get_shared_folder(spark)}/giftloom-output-{uuid4().hex}"


def publish(rows: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    """Write a job's result to ``<name>.parquet`` in its output folder and return that table."""
    return write_table(
        rows, f"{resolve_output_folder(rows.sparkSession, out_dir)}/{name}.parquet"
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared folder for intermediate data that is removed when the application ends."""
    path = f"{get_shared_folder(spark)}/giftloom-scratch-{uuid4().hex}"
    Location(spark, path).make_temporary_folder()
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a shared scratch table that survives executor loss.

    This truncates lineage like ``checkpoint()``, but downstream plans can still prune columns and
    use the table's actual size to choose a join strategy. The upstream shuffle files are no longer
    needed afterwards, so shuffle cleanup is enabled for the write.
    """
    folder = create_scratch_folder(rows.sparkSession)
    with held_setting(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        materialized_df = write_table(rows, f"{folder}/rows")
    _SCRATCH_FOLDERS[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete :func:`materialize` results that are no longer used. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _SCRATCH_FOLDERS.pop(df, None):
            Location(df.sparkSession, folder).remove_temporary_folder()


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Call :func:`materialize` and return the result along with its row count."""
    rows, observation = observe_metrics(rows, row_count=F.count("*"))
    return materialize(rows), observation.get["row_count"]
