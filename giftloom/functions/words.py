"""Tokenize text into words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matching whole phrases at once and trying ASCII letters first halves the matching time.
_PHRASE = r"(?:[ a-z]+|[\p{L}\p{M}])++"


def words_of(*texts: Column | str) -> Column:
    """Extract lowercase tokens of Unicode letters and combining marks. Nulls yield no tokens."""
    phrases = F.regexp_extract_all(F.concat_ws(" ", *texts), F.lit(_PHRASE), 0)
    return F.array_remove(F.split(F.lower(F.concat_ws(" ", phrases)), " "), "")
