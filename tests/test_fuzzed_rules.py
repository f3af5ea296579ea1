"""Fuzz tests comparing the cleaning rules with Python's standard library parsers."""

from __future__ import annotations

import csv
import re
import unicodedata
from contextlib import suppress
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from itertools import groupby
from random import Random
from string import digits, whitespace

import pytest

from giftloom.functions import cleaning, id_lists
from giftloom.functions.words import words_of
from tests.helpers import evaluate
from tests.made_up import BOM, NBSP

NUMBERS = [
    "12",
    "-12.5",
    ".5",
    "1e3",
    "2.5E-1",
    "nan",
    "-Inf",
    "infinity",
    "9223372036854775807.4",
    "-9223372036854775808",
    f"1{'0' * 45}e-44",
    f"0.4{'9' * 45}",
]
TIMES = [
    "2019-09-01T23:30:00-05:00",
    "2020-2-29 3:4:5+1759",
    "1999-12-31T00:00:59-18",
    "2021-01-10 10:10:10+0000",
    "1582-10-10T01:01:01-00:30",
    "2019-06-30T24:00:60+05:60",
]
DATES = [*TIMES, "2019/9/1", "2019-9-1"]
LINES = ["0,123", '"a,b","4""5",', f' 7 ,{NBSP},""', '"1"2,"3']
FILE_NAMES = [
    "all_A_fund_ids.csv",
    "all_fund_ids",
    "all_.csv",
    "all_all__fund_ids_fund_ids.csv.csv",
]
STORIES = ["Don't PRAY2day", "ΟΔΟΣ.ΑΣ İzmir ǅ", "e\N{COMBINING ACUTE ACCENT} 火事💛𐐀ß"]
NOISE_CHARS = f'0019+-.,:/eTZdx_" \t\n\v\x00\x1f٣{NBSP}{BOM}'


def fuzz_strings(seeds: list[str], noise_chars: str, count: int = 4000) -> list[str]:
    rng, texts = Random(0), set(seeds)
    for _ in range(count):
        text = rng.choice(seeds)
        for _ in range(rng.randint(1, 2)):
            position = rng.randint(0, len(text))
            inserted = rng.choice(["", *noise_chars])
            text = text[:position] + inserted + text[position + rng.randint(0, 1) :]
        texts.add(text)
    return sorted(texts)


def to_ascii(text: str) -> str:
    stripped = text.strip(whitespace)
    if not (stripped.isascii() and stripped.isprintable()) or "_" in stripped:
        raise ValueError(text)
    return stripped


def double(text: str) -> float:
    return float(to_ascii(text))


def integer(text: str) -> int | None:
    rounded = Decimal(to_ascii(text)).to_integral_value(ROUND_HALF_UP)
    return int(rounded) if -(2**63) <= rounded < 2**63 else None


def date_prefix(text: str):
    prefix = to_ascii(text[:10])
    date_format = "%Y/%m/%d" if "/" in prefix else "%Y-%m-%d"
    return None if " " in prefix else datetime.strptime(prefix, date_format).date()


def instant(text: str) -> datetime | None:
    normalized = re.sub(r"([+-]\d\d)\Z", r"\g<1>00", to_ascii(text).replace(" ", "T"))
    parsed = datetime.strptime(normalized, "%Y-%m-%dT%H:%M:%S%z")
    if not re.search(r"[+-]\d\d:?\d\d\Z", normalized) or abs(
        parsed.utcoffset()
    ) > timedelta(hours=18):
        return None
    return parsed.astimezone(timezone.utc).replace(tzinfo=None)


def last_cell(line: str) -> str:
    cells = map(str.strip, reversed(next(csv.reader([line]))))
    return next(filter(None, cells), "")


def event_id(name: str) -> str:
    return name.removesuffix(".csv").removeprefix("all_").removesuffix("_fund_ids")


def words(text: str) -> list[str]:
    runs = groupby(text, lambda char: unicodedata.category(char)[0] in "LM")
    return ["".join(run).lower() for is_word, run in runs if is_word]


@pytest.mark.parametrize(
    ("rule", "parser", "texts"),
    [
        (cleaning.parse_double, double, fuzz_strings(NUMBERS, NOISE_CHARS)),
        (cleaning.parse_integer, integer, fuzz_strings(NUMBERS, NOISE_CHARS)),
        (cleaning.parse_date_prefix, date_prefix, fuzz_strings(DATES, NOISE_CHARS)),
        (
            cleaning.parse_instant,
            instant,
            fuzz_strings(TIMES, NOISE_CHARS + digits * 3),
        ),
        (
            id_lists.last_filled_cell,
            last_cell,
            fuzz_strings(LINES, NOISE_CHARS.replace("\n", "")),
        ),
        (id_lists.event_id_of, event_id, fuzz_strings(FILE_NAMES, NOISE_CHARS)),
        (words_of, words, fuzz_strings(STORIES, NOISE_CHARS)),
    ],
)
def test_rule_matches_python_reference(rule, parser, texts, cluster_like):
    def try_parse(text):
        with suppress(ValueError, InvalidOperation):
            return parser(text)

    results = zip(
        texts, evaluate(cluster_like, rule, texts), map(try_parse, texts), strict=True
    )
    assert [result for result in results if repr(result[1]) != repr(result[2])] == []
    assert sum(bool(try_parse(text)) for text in texts) > 100
