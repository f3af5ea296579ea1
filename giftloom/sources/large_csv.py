"""Parallel reader for large CSV files whose quoted fields may contain line breaks.

Spark's multi-line CSV mode reads each file in a single task, because a reader cannot tell whether a
split starts inside quotes. This module scans the file as plain lines in parallel and numbers each
split's records speculatively for both initial quote states. A summary table with one row per split
then resolves the actual state (based on Ge et al., "Speculative Distributed CSV Data Parsing for
Big Data Analytics", SIGMOD 2019).

Two flags describe the quote state transition of a line or split: ``opens`` is true if it ends
inside quotes when starting outside, and ``stays`` is true if it ends inside when starting inside.

The text scan strips the byte-order mark (BOM), so it can only be detected from the file size. The
first split never starts inside quotes, so its second numbering is reused for the case where the
file starts with a BOM.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from giftloom.functions.csv_text import BYTE_ORDER_MARK, decode_utf8, ends_inside_quotes
from giftloom.sources.folders import scanned_file_name
from giftloom.sources.workspace import materialize

BOM_BYTES = len(BYTE_ORDER_MARK.encode())

_SPLIT_KEY = ["file_name", "split_start"]


@dataclass(frozen=True)
class SplitFiles:
    """The scanned ``lines`` of large files. ``keep_marks`` controls whether BOMs are preserved."""

    lines: DataFrame
    keep_marks: bool = True

    @classmethod
    def scan(
        cls,
        spark: SparkSession,
        path: str | list[str],
        larger_than: int = 0,
        pattern: str = "*",
    ) -> SplitFiles:
        """Scan the files at one or more paths that exceed ``larger_than`` bytes."""
        scan_df = spark.read.text(path, lineSep="\n", pathGlobFilter=pattern)
        return cls(
            scan_df.filter(F.col("_metadata.file_size") > larger_than).select(
                scanned_file_name().alias("file_name"),
                F.col("_metadata.file_size").alias("file_bytes"),
                F.col("_metadata.file_block_start").alias("split_start"),
                (F.octet_length("value") + 1).alias("line_bytes"),
                decode_utf8(F.col("value")).alias("line"),
            )
        )

    @property
    def records(self) -> DataFrame:
        """Each file's ``record`` strings with their ``record_no``. Files are scanned only once."""
        return self._assembled.drop("on_first_line")

    def opening_records(self) -> DataFrame:
        """Return the ``record`` that starts on the first line of each file.

        Falls back to full record assembly only if one of these records spans multiple lines.
        """
        position = F.when(F.col("split_start") == 0, F.monotonically_increasing_id())
        files_df = (
            self.lines.withColumn("position", position)
            .groupBy("file_name")
            .agg(
                F.min_by(
                    F.when(F.isnotnull("position"), F.col("line")), "position"
                ).alias("line"),
                (F.sum("line_bytes") - F.max("file_bytes")).alias("overshoot"),
                F.count("*").alias("lines"),
            )
        )
        line = F.col("line")
        excess_bytes = F.col("overshoot")
        is_whole_file = (F.col("lines") == 1) & _lacks_trailing_newline(excess_bytes)
        text = F.when(is_whole_file, line).otherwise(_strip_carriage_return(line))
        record = _prepend_bom_if(_has_bom(excess_bytes) & self.keep_marks, text).alias(
            "record"
        )
        first_lines_df = materialize(files_df.select("file_name", record))
        if first_lines_df.filter(ends_inside_quotes(F.col("record"))).isEmpty():
            return first_lines_df
        return self._assembled.filter("on_first_line").select("file_name", "record")

    def numbered_lines(self) -> DataFrame:
        """Return each ``line`` with its 1-based ``line_no`` per file, split on LF, CRLF or CR."""
        segments = F.split(_strip_carriage_return(F.col("line")), "\r")
        lines_df = self.lines.select(
            "*", F.posexplode(segments).alias("piece", "text")
        ).drop("line")
        indexed_df = materialize(
            lines_df.withColumn("id", F.monotonically_increasing_id())
        )
        splits_df = indexed_df.groupBy(*_SPLIT_KEY, "file_bytes").agg(
            F.max("id").alias("last_id"),
            F.count("*").alias("lines"),
            F.sum(F.when(F.col("piece") == 0, F.col("line_bytes"))).alias("line_bytes"),
        )
        last_line_no = F.sum("lines").over(
            Window.partitionBy("file_name").orderBy("split_start")
        )
        offsets_df = splits_df.select(
            *_SPLIT_KEY,
            (last_line_no - F.col("last_id")).alias("shift"),
            _excess_bytes().alias("overshoot"),
        )
        line_no = F.col("id") + F.col("shift")
        needs_bom = (line_no == 1) & _has_bom(F.col("overshoot")) & self.keep_marks
        return indexed_df.join(materialize(offsets_df), _SPLIT_KEY).select(
            "file_name",
            line_no.alias("line_no"),
            _prepend_bom_if(needs_bom, F.col("text")).alias("line"),
        )

    @cached_property
    def _assembled(self) -> DataFrame:
        return _assemble_records(self.lines, self.keep_marks)


def _excess_bytes() -> Column:
    """Return a file's total line bytes, counting one line feed per line, minus its file size."""
    return F.sum("line_bytes").over(Window.partitionBy("file_name")) - F.col(
        "file_bytes"
    )


def _has_bom(excess_bytes: Column) -> Column:
    return excess_bytes < 0


def _lacks_trailing_newline(excess_bytes: Column) -> Column:
    return excess_bytes.isin(1, 1 - BOM_BYTES)


def _prepend_bom_if(condition: Column, text: Column) -> Column:
    return F.when(condition, F.concat(F.lit(BYTE_ORDER_MARK), text)).otherwise(text)


def _is_first_line() -> Column:
    return (F.col("split_start") == 0) & (F.col("line_no") == 1)


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _assemble_records(lines_df: DataFrame, keep_bom: bool) -> DataFrame:
    """Assemble scanned lines into rows of ``file_name``, ``record_no`` (0-based) and ``record``.

    ``on_first_line`` indicates whether the record starts on the first line of its file.
    """
    numbered_df = materialize(_number_records_speculatively(lines_df))
    resolved_df = numbered_df.join(
        materialize(_resolve_split_states(numbered_df, keep_bom)), _SPLIT_KEY
    )

    initial_state = F.col("starts_inside")
    line = _prepend_bom_if(_is_first_line() & initial_state, F.col("line"))
    record_count = F.when(initial_state, F.col("begun_if_inside")).otherwise(
        F.col("begun_if_outside")
    )
    text = (
        F.when(F.col("line_no") == F.col("unterminated_line_no"), line)
        .when(_ends_in_quotes(initial_state), F.concat(line, F.lit("\n")))
        .otherwise(_strip_carriage_return(line))
    )
    parts_df = resolved_df.filter(
        _starts_in_quotes(initial_state) | _begins_record(initial_state)
    ).select(
        "file_name",
        (F.col("begun_before") + record_count - 1).alias("record_no"),
        F.struct("split_start", "line_no", text.alias("text")).alias("part"),
        _is_first_line().alias("on_first_line"),
        (_starts_in_quotes(initial_state) | _ends_in_quotes(initial_state)).alias(
            "is_partial"
        ),
    )
    single_line_df = parts_df.filter("NOT is_partial").select(
        "file_name", "record_no", F.col("part.text").alias("record"), "on_first_line"
    )
    multiline_df = (
        parts_df.filter("is_partial")
        .groupBy("file_name", "record_no")
        .agg(
            F.array_join(F.sort_array(F.collect_list("part"))["text"], "").alias(
                "record"
            ),
            F.bool_or("on_first_line").alias("on_first_line"),
        )
    )
    return single_line_df.unionByName(materialize(multiline_df))


def _number_records_speculatively(lines_df: DataFrame) -> DataFrame:
    """Add running counts of the records started in each split, for both initial quote states."""
    line = F.col("line")
    split_window = Window.partitionBy(*_SPLIT_KEY, "task").orderBy("scan_order")
    running_window = split_window.rowsBetween(Window.unboundedPreceding, 0)
    flagged_df = lines_df.withColumns(
        {
            "task": F.spark_partition_id(),
            "scan_order": F.monotonically_increasing_id(),
            "opens": ends_inside_quotes(line),
            "stays": ~line.contains('"')
            | ends_inside_quotes(F.concat(F.lit('"'), line)),
        }
    )
    # Map each scan partition to one shuffle partition to keep the load as balanced as the scan.
    num_partitions = int(lines_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    opens_with_bom = ends_inside_quotes(F.concat(F.lit(BYTE_ORDER_MARK), line))
    numbered_df = (
        flagged_df.repartitionById(num_partitions, "task")
        .withColumn("line_no", F.row_number().over(split_window))
        .withColumn(
            "stays", F.when(_is_first_line(), opens_with_bom).otherwise(F.col("stays"))
        )
    )
    return (
        _track_quote_state(numbered_df, split_window)
        .withColumns(
            {
                "begun_if_outside": F.count_if(_begins_record(F.lit(False))).over(
                    running_window
                ),
                "begun_if_inside": F.count_if(_begins_record(F.lit(True))).over(
                    running_window
                ),
            }
        )
        .drop("task", "scan_order")
    )


def _resolve_split_states(numbered_df: DataFrame, keep_bom: bool) -> DataFrame:
    """Resolve each split's actual initial quote state and the number of records before it.

    ``unterminated_line_no`` is set on a file's last split if there is no trailing line feed.
    """
    splits_df = numbered_df.groupBy(*_SPLIT_KEY).agg(
        F.max_by(_ends_in_quotes(F.lit(False)), "line_no").alias("opens"),
        F.max_by(_ends_in_quotes(F.lit(True)), "line_no").alias("stays"),
        F.max("begun_if_outside").alias("begun_if_outside"),
        F.max("begun_if_inside").alias("begun_if_inside"),
        F.max("line_no").alias("last_line_no"),
        F.max("file_bytes").alias("file_bytes"),
        F.sum("line_bytes").alias("line_bytes"),
    )
    file_window = Window.partitionBy("file_name").orderBy("split_start")
    starts_inside = _starts_in_quotes(_has_bom(F.col("overshoot")) & keep_bom)
    record_count = F.when(starts_inside, F.col("begun_if_inside")).otherwise(
        F.col("begun_if_outside")
    )
    is_last_split = F.lead("split_start").over(file_window).isNull()
    is_unterminated = is_last_split & _lacks_trailing_newline(F.col("overshoot"))
    return _track_quote_state(
        splits_df.withColumn("overshoot", _excess_bytes()), file_window
    ).select(
        *_SPLIT_KEY,
        starts_inside.alias("starts_inside"),
        (F.sum(record_count).over(file_window) - record_count).alias("begun_before"),
        F.when(is_unterminated, F.col("last_line_no")).alias("unterminated_line_no"),
    )


def _track_quote_state(segments_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Summarize the quote state transitions that precede each segment (a line or a split).

    A segment preserves the state, toggles it, or resets it to a fixed value. The current state is
    therefore determined by the last reset (``anchor``) and the toggles since then (``flips``).
    """
    opens, stays = F.col("opens"), F.col("stays")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    anchor = F.when(opens == stays, opens.cast("int") + F.col("flips"))
    flips_df = segments_df.withColumn(
        "flips", F.count_if(opens & ~stays).over(preceding_window)
    )
    return flips_df.withColumn(
        "anchor", F.last(anchor, ignorenulls=True).over(preceding_window)
    )


def _starts_in_quotes(initial_state: Column) -> Column:
    return (F.coalesce("anchor", initial_state.cast("int")) + F.col("flips")) % 2 == 1


def _ends_in_quotes(initial_state: Column) -> Column:
    return F.when(_starts_in_quotes(initial_state), F.col("stays")).otherwise(
        F.col("opens")
    )


def _begins_record(initial_state: Column) -> Column:
    starts_with_bom = _is_first_line() & initial_state
    return starts_with_bom | ~_starts_in_quotes(initial_state) & ~F.col("line").isin(
        "", "\r"
    )
