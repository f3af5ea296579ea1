"""Rewrite a stored table in place without retaining any copy of its old rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from giftloom.sources.filesystem import Location
from giftloom.sources.tables import Schema, read_table, write_table

Transform = Callable[[DataFrame], DataFrame]

_DRAFTED, _DONE = "drafted", "done"


class StagedRewrite:
    """Write transformed rows to a staging table next to the target, then overwrite the target.

    One of the two tables is always complete, and a state marker records which. An interrupted
    rewrite can therefore be resumed without losing or duplicating rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        write: Callable[[DataFrame, str], object] = write_table,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._write = write
        self._draft = f"{path}.draft"
        self._state = Location(spark, f"{path}.state")

    def apply(self, transform: Transform) -> None:
        self.finish()
        write_table(
            transform(read_table(self._spark, self._path, self._schema)), self._draft
        )
        self._state.write_text(_DRAFTED)
        self.finish()

    def finish(self) -> None:
        """If a complete staging table exists, overwrite the target and clear the staged rows."""
        if self._state.exists() and self._state.read_text() == _DRAFTED:
            staged_df = read_table(self._spark, self._draft, self._schema)
            self._write(staged_df, self._path)
            self._state.write_text(_DONE)
            write_table(staged_df.limit(0), self._draft)
