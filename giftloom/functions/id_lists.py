"""Column expressions for parsing the file names and lines of event ID lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from giftloom.functions.csv_text import FIELD_PATTERN, decode_utf8, unquote

# Values that mark a list's first line as a header.
HEADER_CELLS = ("0", "fund_id", "fund_ids")

# Unicode whitespace, including non-breaking spaces. U+3000 is the highest such code point.
_SPACES = "".join(char for char in map(chr, range(0x3001)) if char.isspace())

_PADDING = f"(?>[{_SPACES}]*)"
_BLANK_CELL = rf'(?:"{_PADDING}(?:"|\z))?{_PADDING}'

# Scans every cell. Each non-blank cell overwrites the capture group, leaving the last one in it.
_LAST_FILLED_CELL = rf"\A(?:{_BLANK_CELL}(?:,|\z)|({FIELD_PATTERN})(?:,|\z))*+"


def looks_like_list(name: Column) -> Column:
    """Check the lenient naming rule, used for files already in the lists folder."""
    return name.startswith("all_") & name.contains("fund_ids") & ~name.contains("/")


def is_landable(path: Column) -> Column:
    """Check the strict naming rule, which a delivered file must pass to be landed."""
    has_valid_suffix = path.endswith("fund_ids") | path.endswith("fund_ids.csv")
    return path.startswith("all_") & has_valid_suffix & ~path.contains("/")


def event_id_of(name: Column) -> Column:
    """The event that a list is named after: ``all_River_Flood_fund_ids.csv`` is ``River_Flood``."""
    stem = F.regexp_replace(name, r"\Aall_|\.csv\z", "")
    return F.regexp_replace(stem, r"_fund_ids\z", "")


def format_event_name(event_id: Column) -> Column:
    """Convert an event ID to its display name."""
    return F.replace(event_id, F.lit("_"), F.lit(" "))


def join_file_names(names: Column) -> Column:
    """Join file names into the semicolon-delimited string stored in the bridge table."""
    return F.array_join(names, ";")


def split_lines(content: Column) -> Column:
    """Decode a list's bytes and split them into lines on LF, CRLF or CR."""
    return F.split(decode_utf8(content), r"\r\n?|\n")


def last_filled_cell(line: Column) -> Column:
    """Return the last non-blank CSV cell, unquoted and trimmed, or an empty string if none."""
    # Fast path: most lines have no quotes and end in a number, so the cell scan can be skipped.
    last_cell = F.substring_index(line, ",", -1)
    use_fast_path = ~line.contains('"') & last_cell.rlike(r"\A[0-9.]+\z")
    extracted = F.btrim(
        unquote(F.regexp_extract(line, _LAST_FILLED_CELL, 1)), F.lit(_SPACES)
    )
    return F.when(use_fast_path, last_cell).otherwise(extracted)


def is_header(line_no: Column, cell: Column) -> Column:
    """Check whether a line is the list's header. After the first line, ``0`` is a valid ID."""
    return (line_no == 1) & cell.isin(*HEADER_CELLS)


def parse_listed_id(cell: Column) -> Column:
    """Parse a Unicode-digit ID, dropping a zero fraction. Return an empty string if invalid."""
    return F.regexp_extract(cell, r"\A(\p{Nd}+)(?:\.0+)?\z", 1)
