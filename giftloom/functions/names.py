"""Normalize donor name variants to a single match key."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from giftloom.functions.words import words_of

# Titles, suffixes and placeholder words that do not distinguish donors.
NON_NAME_WORDS = (
    "mr",
    "mrs",
    "ms",
    "miss",
    "dr",
    "jr",
    "sr",
    "the",
    "family",
    "anonymous",
    "donor",
    "friend",
)

# Maps Latin letters with a diacritic or stroke to their lowercase ASCII base letter.
_ASCII_FOLDING_MAP = {
    letter: named[1].lower()
    for letter in map(chr, range(0xC0, 0x1F00))
    if (named := re.match(r"LATIN \w+ LETTER (\w) WITH", unicodedata.name(letter, "")))
}

_SIMPLE_ASCII_NAME = r"\A[A-Za-z]+ [A-Za-z]+\z"
_NICKNAME = r'"[^"]*+"|\([^)]*+\)'
_APOSTROPHE_OR_ACCENT = r"['’\p{InCombiningDiacriticalMarks}]"
_AFTER_FIRST_PERSON = r"(?is)\A(\s*+\S++(?: ++\S++)+?) *+(?:[\r\n&]|(?<= )and ).*"
_SURNAME_FIRST = r"(?s)\A([^,]*+),(.*)"


def parse_name_parts(name: Column) -> Column:
    """Tokenize the first person's name into lowercase, unaccented words, given name first.

    Nicknames in quotes or parentheses, titles, emoji and additional people (``& Sam``,
    ``and family``) are dropped, and ``Doe, Jane`` is reordered.
    """
    folded = F.translate(
        name, "".join(_ASCII_FOLDING_MAP), "".join(_ASCII_FOLDING_MAP.values())
    )
    stripped = F.regexp_replace(folded, f"{_NICKNAME}|{_APOSTROPHE_OR_ACCENT}", "")
    first_person = F.regexp_replace(stripped, _AFTER_FIRST_PERSON, "$1")
    tokens = words_of(F.regexp_replace(first_person, _SURNAME_FIRST, "$2 $1"))
    words = F.when(
        name.rlike(_SIMPLE_ASCII_NAME), F.split(F.lower(name), " ")
    ).otherwise(tokens)
    return F.filter(words, lambda word: ~word.isin(*NON_NAME_WORDS))


def name_key(parts: Column) -> Column:
    """Build a key from the given name and surname only; null if there are fewer than two parts."""
    return F.when(
        F.size(parts) > 1, F.concat_ws(" ", parts[0], F.element_at(parts, -1))
    )
