"""Write the JSON log for each pipeline stage."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timezone
from textwrap import indent

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftloom.operators.skew import fits_broadcast
from giftloom.sources.filesystem import Location
from giftloom.sources.workspace import create_scratch_folder


@dataclass(frozen=True)
class StreamedJsonArray:
    """A JSON array with one object per row, for lists that grow with the input."""

    rows: DataFrame
    order_by: tuple[str, ...]

    def render(self) -> list[Location]:
        """Write sorted, comma-prefixed JSON entries on the executors and return the part files."""
        spark = self.rows.sparkSession
        folder = f"{create_scratch_folder(spark)}/entries"
        entry = F.to_json(F.struct(*sorted(self.rows.columns)))
        # If the input is known to be small, sort in one partition to avoid sampling and a shuffle.
        df = self.rows.coalesce(1) if fits_broadcast(self.rows) else self.rows
        df.orderBy(*self.order_by).select(F.concat(F.lit(",   "), entry)).write.text(
            folder
        )
        paths = Location(spark, folder).paths("part-*")
        return [Location(spark, path) for path in sorted(paths, key=_parse_part_number)]


def _parse_part_number(path: str) -> int:
    return int(path.rpartition("/part-")[2].partition("-")[0])


def utc_now() -> str:
    """Return the current UTC time as an ISO 8601 string."""
    return datetime.now(timezone.utc).isoformat()


def write_json_log(
    spark: SparkSession, path: str, document: Mapping[str, object]
) -> None:
    """Write a JSON object with sorted keys.

    :class:`StreamedJsonArray` values are streamed to the file rather than loaded into memory.
    """
    parts_by_key = {
        key: value.render()
        for key, value in document.items()
        if isinstance(value, StreamedJsonArray)
    }
    with Location(spark, path).open_for_writing() as stream:
        stream.write(b"{")
        for index, key in enumerate(sorted(document)):
            stream.write(f"{',' if index else ''}\n  {json.dumps(key)}: ".encode())
            if key in parts_by_key:
                _write_array(stream, parts_by_key[key])
            else:
                value = json.dumps(document[key], indent=2, sort_keys=True)
                stream.write(indent(value, "  ").lstrip().encode())
        stream.write(b"\n}\n")


def _write_array(stream, part_files: list[Location]) -> None:
    stream.write(b"[\n ")
    bytes_copied = 0
    for part_file in part_files:
        bytes_copied += part_file.copy_into(
            stream, skip_bytes=0 if bytes_copied else len(",")
        )
    stream.write(b"  ]")
