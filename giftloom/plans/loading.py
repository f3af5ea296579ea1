"""Parse a CSV export into all-string raw rows and a load status for each file.

One malformed record rejects the entire file. A file read by a single task is validated in that task
with one regex, so loading needs no join or shuffle regardless of how many files are malformed.
Each file is read and split into records once, and both the statuses and the rows reuse the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, partial
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftloom.functions import csv_text
from giftloom.operators.skew import join_skewed
from giftloom.sources.exports import Export
from giftloom.sources.workspace import materialize, release

FILE_STATUS_SCHEMA = (
    "file_name string, size_bytes long, was_split boolean, status string, row_count long, "
    "error string"
)


class ExportReader:
    """Maps an export's fields to the declared columns, by position or by each file's header."""

    def __init__(
        self, export: Export, columns: Sequence[str], by_header: bool = False
    ) -> None:
        if by_header:
            build_layout = partial(header_layout, columns=columns)
            self._export = export.without_byte_order_marks().with_layout(build_layout)
            self._width = F.col("layout.width")
            self._fields = _fields_by_header(columns)
        else:
            self._export = export
            self._width = F.lit(len(columns))
            self._fields = _fields_by_position(columns)
        self._is_sound = csv_text.is_well_formed(F.col("content"), self._width)

    def verdicts(self) -> DataFrame:
        """Return ``size_bytes``, ``status`` (``loaded`` or ``refused``) and ``row_count`` per file.

        ``error`` identifies a rejected file's first malformed record, and ``was_split`` indicates
        whether the file was too large for one task.
        """
        return _validate_files(self._records, self._width)

    def rows(self, file_status_df: DataFrame) -> DataFrame:
        """Return the rows of accepted files, each with its ``file_name`` and ``record_no``."""
        valid_df = self._records.filter("is_sound")
        if self._export.split_files:
            rejected_files_df = file_status_df.filter(
                "status = 'refused' AND was_split"
            ).select("file_name")
            split_records_df = self._records.filter(F.isnull("is_sound"))
            valid_df = valid_df.unionByName(
                join_skewed(
                    split_records_df, rejected_files_df, ["file_name"], "left_anti"
                )
            )
        return _parse_data_records(valid_df).select(
            "file_name", "record_no", *self._fields
        )

    def salvaged_rows(self) -> DataFrame:
        """Return all well-formed rows, including those from files with malformed records."""
        records_df = _parse_data_records(self._export.records())
        return records_df.filter(_record_error(self._width).isNull()).select(
            *self._fields
        )

    def malformed_records(self) -> DataFrame:
        """Return malformed data records with their raw text and the rejection ``reason``."""
        malformed_export = self._export.with_files(
            self._export.files.filter(~self._is_sound)
        )
        annotated_df = _parse_data_records(
            malformed_export.records(spread=False)
        ).select(
            "file_name",
            "record_no",
            _record_error(self._width).alias("reason"),
            csv_text.count_fields(F.col("record")).alias("field_count"),
            F.col("record").alias("raw_record"),
        )
        return annotated_df.dropna(subset=["reason"])

    def release(self) -> None:
        """Release the materialized records. Call only after writing the file statuses and rows."""
        release(self._screened)

    @cached_property
    def _screened(self) -> DataFrame:
        files_df = self._export.files.withColumn("is_sound", self._is_sound)
        return materialize(
            self._export.with_files(files_df).whole_file_records(spread=False)
        )

    @cached_property
    def _records(self) -> DataFrame:
        """All records with the file-level validity flag ``is_sound`` (null for split files)."""
        return self._export.add_split_records(self._screened)


def _parse_data_records(records_df: DataFrame) -> DataFrame:
    """Skip each file's header and parse the remaining records into ``fields``."""
    fields = csv_text.split_fields(F.col("record"))
    return records_df.filter("record_no > 0").withColumn("fields", fields)


def _record_error(expected_field_count: Column | int) -> Column:
    """Return the error code for a malformed ``record``, or null if it is valid."""
    record = F.col("record")
    # Index by the sign so the field count is evaluated once; two comparisons would do it twice.
    diff_sign = F.sign(csv_text.count_fields(record) - expected_field_count).cast("int")
    field_count_error = F.lit(["too_few_fields", None, "too_many_fields"])[
        diff_sign + 1
    ]
    return F.when(csv_text.ends_inside_quotes(record), "open_quote").otherwise(
        field_count_error
    )


def _validate_files(records_df: DataFrame, expected_field_count: Column) -> DataFrame:
    # A header may have any number of fields, but must not have an unclosed quote.
    has_unclosed_quote = csv_text.ends_inside_quotes(F.col("record"))
    is_malformed = (
        F.when(F.col("is_sound"), False)
        .when(F.col("record_no") > 0, _record_error(expected_field_count).isNotNull())
        .otherwise(has_unclosed_quote)
    )
    flagged_df = records_df.withColumn(
        "malformed_no", F.when(is_malformed, F.col("record_no"))
    )
    file_stats_df = flagged_df.groupBy("file_name").agg(
        F.max("size_bytes").alias("size_bytes"),
        (F.count("is_sound") == 0).alias("was_split"),
        F.max(F.coalesce("record_no", F.lit(0))).alias("records"),
        F.min("malformed_no").alias("first_malformed"),
        F.count("malformed_no").alias("malformed"),
    )
    is_rejected = F.col("malformed") > 0
    malformed_message = F.format_string(
        "%d of %d records are malformed, the first being record %d",
        "malformed",
        "records",
        "first_malformed",
    )
    error = F.when(F.col("first_malformed") == 0, "the header never ends").otherwise(
        malformed_message
    )
    return file_stats_df.select(
        "file_name",
        "size_bytes",
        "was_split",
        F.when(is_rejected, "refused").otherwise("loaded").alias("status"),
        F.when(is_rejected, 0).otherwise(F.col("records")).alias("row_count"),
        F.when(is_rejected, error).alias("error"),
    )


def _field_at(index: Column | int) -> Column:
    """Return ``fields[index]``, or null if the value is empty or the index is out of bounds."""
    value = F.get("fields", index)
    return F.when(value != "", value)


def _fields_by_position(columns: Sequence[str]) -> list[Column]:
    """Map a record's ``fields`` to the declared columns by position."""
    return [_field_at(index).alias(name) for index, name in enumerate(columns)]


def header_layout(header: Column, columns: Sequence[str]) -> Column:
    """Return a header's field count (``width``) and each declared column's index (``places``).

    Missing columns get -1. Matching ignores ASCII case and uses the first of any duplicate names.
    """
    lowercase_header = F.transform(
        header, lambda name: F.translate(name, ascii_uppercase, ascii_lowercase)
    )
    field_indices = F.transform(
        F.lit(list(columns)),
        lambda name: (F.array_position(lowercase_header, name) - 1).cast("int"),
    )
    return F.struct(F.size(header).alias("width"), field_indices.alias("places"))


def _fields_by_header(columns: Sequence[str]) -> list[Column]:
    field_indices = F.col("layout.places")
    return [
        _field_at(field_indices[index]).alias(name)
        for index, name in enumerate(columns)
    ]
