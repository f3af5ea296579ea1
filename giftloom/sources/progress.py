"""Persistent status tracking for build stages."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from giftloom.sources.filesystem import Location

STAGES = ("land", "manifest", "raw", "curated", "validate")

PENDING = "pending"
RUNNING = "running"
FINISHED = "finished"


class IncompleteStageError(RuntimeError):
    """A stage was started and never finished, so its tables must not be used."""


class StageTracker:
    """Track stage status with one marker file per stage in the build folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def status(self, stage: str) -> str:
        """Return a stage's status. A marker truncated by a crash is treated as running."""
        marker = self._marker(stage)
        status = marker.read_text() if marker.exists() else PENDING
        return status if status in (PENDING, FINISHED) else RUNNING

    def require_not_interrupted(self, stage: str) -> None:
        if self.status(stage) == RUNNING:
            raise IncompleteStageError(
                f"The {stage} stage of {self._folder} has not finished"
            )

    @contextmanager
    def stage(self, name: str) -> Iterator[None]:
        """Mark a stage as running, then as finished if the block exits without an error.

        Finished downstream stages are reset to pending because their inputs are being replaced.
        """
        for downstream_stage in STAGES[STAGES.index(name) + 1 :]:
            if self.status(downstream_stage) == FINISHED:
                self._marker(downstream_stage).write_text(PENDING)
        self._marker(name).write_text(RUNNING)
        yield
        self._marker(name).write_text(FINISHED)

    def _marker(self, stage: str) -> Location:
        return Location(self._spark, f"{self._folder}/progress/{stage}")
