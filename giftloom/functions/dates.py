"""Date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def date_in_zone(timestamp: Column, zone: str = "UTC") -> Column:
    """Return the date of a timestamp in the given time zone."""
    local_time = timestamp if zone == "UTC" else F.from_utc_timestamp(timestamp, zone)
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(local_time) / SECONDS_PER_DAY).cast("int")
    )


def utc_iso_text(timestamp: Column) -> Column:
    """An instant as ``2022-01-14T09:20:03.283900+00:00``, without the fraction if it is zero."""
    # date_format would convert through the session time zone and shift times in its DST gaps.
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    text = F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch).cast(
        "string"
    )
    padded = F.when(
        text.contains("."), F.rpad(text, len("2022-01-14 09:20:03.283900"), "0")
    )
    return F.concat(F.translate(F.coalesce(padded, text), " ", "T"), F.lit("+00:00"))


def month_label(date: Column) -> Column:
    """Format a date as year and month, e.g. ``2019-09``."""
    return F.substring_index(date.cast("string"), "-", 2)


def month_number(date: Column) -> Column:
    """Return a sequential month index for computing differences between months."""
    return F.year(date) * 12 + F.month(date)
