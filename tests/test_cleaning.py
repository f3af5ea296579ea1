"""Unit tests for the cleaning and parsing rules."""

from __future__ import annotations

from datetime import date, datetime
from math import inf, isnan

import pytest
from pyspark.sql import functions as F

from giftloom.functions import cleaning
from giftloom.functions.dates import date_in_zone, utc_iso_text
from giftloom.functions.words import words_of
from tests.helpers import evaluate

LATE_EVENING = datetime(2019, 9, 2, 4, 30)

ACCEPTED = {
    cleaning.clean_text: {
        text: text for text in (" ", " nan", "null", "None", "Nancy", "12.0")
    },
    cleaning.clean_id: {
        "123": "123",
        "456.0": "456",
        "007.00": "007",
        "9" * 25: "9" * 25,
    },
    cleaning.parse_flag: {"true": True, "TRUE": True, "False": False},
    cleaning.parse_double: {
        "25.5": 25.5,
        "1e3": 1000.0,
        "5.": 5.0,
        ".5": 0.5,
        "+2": 2.0,
        "\t-1.5E-1\n": -0.15,
        "inf": inf,
        "-Infinity": -inf,
        " INF ": inf,
        "1e999": inf,
    },
    cleaning.parse_integer: {
        "12": 12,
        "12.0": 12,
        "12.5": 13,
        "-12.5": -13,
        "12.49": 12,
        "1e3": 1000,
        " +7\t": 7,
        ".5": 1,
        "5.": 5,
        "0e99": 0,
        "1e-999999999": 0,
        "0.49999999999999999999": 0,
        "0" * 50 + "8": 8,
        "9007199254740993.0": 2**53 + 1,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
    },
    cleaning.parse_date_prefix: dict.fromkeys(
        ["2019-09-01T23:30:00-05:00", "2019-9-1", "2019/09/01", " 2019-9-1 "],
        date(2019, 9, 1),
    ),
    cleaning.parse_instant: dict.fromkeys(
        [
            "2019-09-01T23:30:00-05:00",
            "2019-09-01 23:30:00-0500",
            "2019-09-01T23:30:00-05",
            "2019-9-2T4:30:0+00",
            " 2019-09-02 10:00:00+05:30\n",
            "2019-09-02T22:30:00+18:00",
        ],
        LATE_EVENING,
    ),
}

REJECTED = {
    cleaning.clean_text: ["nan", "NaN", "NAN"],
    cleaning.clean_id: ["nan", "1.", ".0", "1.50", "-1", " 1", "1e3", "١٢٣", "123\n"],
    cleaning.parse_flag: ["1", "0", "t", "yes", " true", "true\n"],
    cleaning.parse_double: [
        "$5",
        "1,000",
        "1d",
        "1f",
        "0x1p3",
        "1_000",
        ".",
        "1e",
        "١",
        "5\xa0",
    ],
    cleaning.parse_integer: [
        "nan",
        "inf",
        "1.2K",
        "9223372036854775808",
        "9223372036854775807.5",
        "1e999999999",
        "1e99999999999",
        "1e2147483647",
        "-1e2147483647",
        "12e2147483646",
        "-12e2147483646",
    ],
    cleaning.parse_date_prefix: [
        "nan",
        "2019-02-30",
        "2019",
        "2019-09",
        "09/01/2019",
        "2019-09/01",
        "0000-01-01",
    ],
    cleaning.parse_instant: [
        "nan",
        "2019-09-01",
        "2019-09-01T23:30:00",
        "2019-09-01T23:30:00.123-05:00",
        "2019-09-01T23:30:00Z",
        "2019-02-30T10:00:00+00",
        "2019-09-01T24:00:00+00",
        "2019-09-01T23:59:60+00",
        "2019-09-01T10:00:00+18:01",
        "2019-09-01T10:00:00+05:60",
        "2019-09-01T10:00:00 +05:00",
        "2019-09-01T10:00:00+5",
    ],
}


@pytest.fixture(scope="module", params=["true", "false"], ids=["ansi", "not_ansi"])
def session(request, spark):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.mark.parametrize("rule", ACCEPTED, ids=lambda rule: rule.__name__)
def test_rule_parses_valid_values_and_nulls_invalid_values(rule, session):
    expected = ACCEPTED[rule] | dict.fromkeys([*REJECTED[rule], "", None])
    assert (
        dict(zip(expected, evaluate(session, rule, list(expected)), strict=True))
        == expected
    )


def test_parse_double_preserves_nan(session):
    nan_strings = ["nan", "NaN", " NAN ", "-nan"]
    assert all(map(isnan, evaluate(session, cleaning.parse_double, nan_strings)))


@pytest.mark.parametrize(
    ("zone", "days"),
    [
        ("UTC", [date(2019, 9, 2), date(1969, 12, 31)]),
        ("America/Chicago", [date(2019, 9, 1), date(1969, 12, 31)]),
        ("Asia/Tokyo", [date(2019, 9, 2), date(1970, 1, 1)]),
    ],
)
def test_date_in_zone_ignores_session_timezone(zone, days, session):
    texts = ["2019-09-01T23:30:00-05:00", "1969-12-31T23:59:59+00"]
    actual = evaluate(
        session, lambda text: date_in_zone(cleaning.parse_instant(text), zone), texts
    )
    assert actual == days


def test_utc_iso_text_is_unaffected_by_session_dst_transitions(session):
    texts = [
        "2022-01-14T09:20:03.283900+00:00",
        "2021-11-07T06:30:00+00:00",
        "2021-03-14T02:30:00+00:00",
    ]
    assert (
        evaluate(session, lambda text: utc_iso_text(F.to_timestamp(text)), texts)
        == texts
    )


def test_tokenizer_keeps_only_letters_and_combining_marks(session):
    texts = ["Don't  STOP2day—cafe\N{COMBINING ACUTE ACCENT}", "12 💛", None]
    tokens = ["don", "t", "stop", "day", "cafe\N{COMBINING ACUTE ACCENT}"]
    assert evaluate(session, words_of, texts) == [tokens, [], []]
