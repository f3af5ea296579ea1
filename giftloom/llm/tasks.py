"""Helpers for running vectorized code in Spark tasks, in small slices to bound worker memory."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from giftloom.llm.arrays import find_run_offsets
from giftloom.sources.filesystem import Location
from giftloom.sources.workspace import create_scratch_folder

SLICE_BYTES = 1 << 20
# Per-row overhead added to the text size, so that slices of empty strings are also bounded.
ROW_BYTES = 256

Columns = Iterable[pa.Array | np.ndarray | list]

_CONTEXTS_WITH_LIBRARY: WeakSet = WeakSet()


def make_column_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], Columns],
    schema: str,
    size_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that maps a string or binary column to a ``schema`` struct, in slices."""
    _ship_library(spark)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def apply(values: pa.Array) -> pa.Array:
        results = (
            func(values[row_slice]) for row_slice in _slice_by_size(values, size_bytes)
        )
        return pa.concat_arrays(
            [
                _to_record_batch(result, arrow_schema).to_struct_array()
                for result in results
            ]
        )

    return apply


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], Columns],
    schema: str,
    size_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create a UDF like :func:`make_column_udf`, applying :func:`sanitize_text` to its input."""
    column_udf = make_column_udf(spark, func, schema, size_bytes)
    return lambda text: column_udf(sanitize_text(text))


def sanitize_text(text: Column | str) -> Column:
    """Replace invalid UTF-8 sequences and convert nulls to empty strings."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields unnamed columns in ``schema`` order."""
    _ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield _to_record_batch(columns, arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(apply, spark_schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Call ``func(batch, offsets)`` on batches of complete groups. Group sizes must be bounded.

    Unlike ``applyInArrow``, this costs two calls per batch regardless of the number of groups.
    If the result depends on row order within a group, set ``order_by`` to make retries deterministic.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _align_batches_to_groups(batches, key):
            yield from func(batch, find_run_offsets(batch[key].to_numpy()))

    return map_batches(
        df.repartition(key).sortWithinPartitions(key, *order_by), apply, schema
    )


def iter_groups(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[pa.RecordBatch]:
    return (batch[start:end] for start, end in pairwise(offsets.tolist()))


def sliced(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    size_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices holding at most ``size_bytes`` of ``column``, plus one extra row."""
    for batch in batches:
        for row_slice in _slice_by_size(batch[column], size_bytes):
            yield batch[row_slice]


def _slice_by_size(values: pa.Array, size_bytes: int) -> list[slice]:
    row_sizes = (
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    )
    offsets = find_run_offsets(np.cumsum(row_sizes) // size_bytes).tolist()
    return [slice(start, end) for start, end in pairwise(offsets)]


def _align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        if pending and pending[0][key][0] != batch[key][0]:
            yield pa.concat_batches(pending)
            pending = []
        offsets = find_run_offsets(batch[key].to_numpy()).tolist()
        pending.append(batch[: offsets[1]])
        if len(offsets) > 2:
            yield pa.concat_batches(pending)
            pending = [batch[offsets[-2] :]]
        if len(offsets) > 3:
            yield batch[offsets[1] : offsets[-2]]
    if pending:
        yield pa.concat_batches(pending)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _ship_library(spark: SparkSession) -> None:
    """Send this library's source to the executors once, unless it was submitted as an archive."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    if sc in _CONTEXTS_WITH_LIBRARY or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    zip_path = f"{create_scratch_folder(spark)}/{package_dir.name}.zip"
    with Location(spark, zip_path).open_for_writing() as stream:
        stream.write(buffer.getvalue())
    sc.addPyFile(zip_path)
    _CONTEXTS_WITH_LIBRARY.add(sc)
