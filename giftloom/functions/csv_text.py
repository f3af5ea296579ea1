"""Column expressions for lossless CSV parsing.

Spark's CSV reader does not report field counts or unterminated quotes at end of file, and it does
not preserve line endings inside quoted fields. The loaders need all three, so they use these
regexes instead. The dialect: records end at LF or CRLF; a double quote opens a quoted section only
at the start of a field; quotes inside it are escaped by doubling; backslashes are literal.

Every repeated group is possessive, so matching takes linear time and constant stack space for any
field length. The character classes inside them are greedy, which Java matches three times as fast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from giftloom.schemas import INDEX

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_QUOTED_BODY = r'(?:[^"]+|"")*+'
_RECORD = rf'(?:[^"\r\n]+|(?<![^,\n])"{_QUOTED_BODY}"?|"|\r(?!\n))++'
_CLOSED_FIELD = rf'(?>(?:"{_QUOTED_BODY}"|(?!"))[^,\n]*)'
_EMPTY_LINES = r"(?:\r?\n)*+"

FIELD_PATTERN = rf'(?>(?:"{_QUOTED_BODY}"?)?[^,]*)'


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid bytes with U+FFFD and keeping a byte-order mark."""
    return F.make_valid_utf8(content.cast("string"))


def drop_byte_order_mark(text: Column) -> Column:
    """Strip a leading byte-order mark."""
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )


def split_records(text: Column) -> Column:
    """Split text into raw records without their line terminators, skipping empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def count_records(text: Column) -> Column:
    """Count the records in the text, including the header."""
    return F.regexp_count(text, F.lit(_RECORD))


def is_well_formed(text: Column, field_count: Column) -> Column:
    """Check that all quotes are closed and each non-header record has ``field_count`` fields."""
    header = rf"{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+"
    record = rf"{_CLOSED_FIELD}(?:,{_CLOSED_FIELD}){{%d}}+"
    file_pattern = rf"\A{_EMPTY_LINES}{header}(?:\n{_EMPTY_LINES}(?:\z|{record}))*+\z"
    return F.regexp_like(
        text, F.format_string(file_pattern, F.greatest(field_count - 1, F.lit(0)))
    )


def first_record(text: Column, skip_empty_lines: bool = False) -> Column:
    """Return the first record. An empty first line yields an empty string unless it is skipped."""
    return F.regexp_extract(text, _RECORD if skip_empty_lines else rf"\A{_RECORD}", 0)


def unquote(field: Column) -> Column:
    """Unquote and unescape a field, preserving any text after the closing quote."""
    quoted_part = rf'\A"({_QUOTED_BODY})"?'
    unescaped = F.replace(
        F.regexp_extract(field, quoted_part, 1), F.lit('""'), F.lit('"')
    )
    return (
        F.when(~field.startswith('"'), field)
        .when(~field.contains('""'), F.regexp_replace(field, quoted_part, "$1"))
        .otherwise(F.concat(unescaped, F.regexp_replace(field, quoted_part, "")))
    )


def split_fields(record: Column) -> Column:
    """Split a record into field values. Most records have no quotes and use a simple split."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({FIELD_PATTERN})")
    )
    unquoted = F.transform(fields, unquote)
    return F.when(record.contains('"'), unquoted).otherwise(F.split(record, ","))


def count_fields(record: Column) -> Column:
    """Count the fields in a record without unquoting them."""
    outside_quotes = F.regexp_replace(record, rf'"(?<![^,]"){_QUOTED_BODY}"?', "")
    return F.size(
        F.split(F.when(record.contains('"'), outside_quotes).otherwise(record), ",")
    )


def ends_inside_quotes(record: Column) -> Column:
    """Check whether the record's last field has an unterminated quote."""
    return record.contains('"') & record.rlike(
        rf'\A(?:{FIELD_PATTERN},)*+"{_QUOTED_BODY}\z'
    )


def header_names(record: Column) -> Column:
    """Parse column names from a header record, mapping every empty name to the index column."""
    fields = split_fields(record)
    names = F.transform(fields, lambda name: F.when(name == "", INDEX).otherwise(name))
    return F.when(record != "", names).otherwise(F.array().cast("array<string>"))
