"""Tests for parsing event names and fundraiser IDs from ID lists. Malformed lines are synthetic."""

from __future__ import annotations

import csv
import re
from itertools import product

from giftloom.functions import id_lists
from giftloom.plans.membership import list_lines, listed_ids
from giftloom.sources.tables import create_small_dataframe
from tests.helpers import evaluate


def test_extracts_event_id_from_file_name(spark):
    expected = {
        "all_Hurricane_Dorian_fund_ids.csv": "Hurricane_Dorian",
        "all_Harvey_fund_ids": "Harvey",
        "all_fund_ids.csv": "fund_ids",
        "all_Xfund_ids": "Xfund_ids",
        "all_X_fund_ids.txt": "X_fund_ids.txt",
        "all_all_X_fund_ids_fund_ids.csv": "all_X_fund_ids",
        "all_X_fund_ids.csv.csv": "X_fund_ids.csv",
    }
    assert evaluate(spark, id_lists.event_id_of, list(expected)) == list(
        expected.values()
    )


def test_file_name_filter_is_stricter_for_landing_than_reading(spark):
    strict_matches = ["all_A_fund_ids", "all_A_fund_ids.csv", "all_fund_ids.csv"]
    loose_only = ["all_A_fund_ids.txt", "all_A_fund_ids_v2.csv", "all_A_fund_ids\n"]
    unmatched = ["A_fund_ids.csv", "notes.txt", "All_A_fund_ids"]
    names = strict_matches + loose_only + unmatched
    assert evaluate(spark, id_lists.is_landable, names) == [
        name in strict_matches for name in names
    ]
    expected_loose = [name not in unmatched for name in names]
    assert evaluate(spark, id_lists.looks_like_list, names) == expected_loose


def test_extracts_ids_from_malformed_lists(spark):
    expected = {
        b",0\n0,123\n1,456.0\nbad,not_id\n": ["123", "456"],
        b"0\n0\n5\n": ["0", "5"],
        b"\n0\n5\n": ["0", "5"],
        b"0.0\n": ["0"],
        b"fund_id\r8\r\n8": ["8", "8"],
        b"4,55,,\n": ["55"],
        b"7,x\n": [],
        b'1,"2,2"\n3,"77"\n"4\n5"': ["77", "4"],
        b"\t9 \n": ["9"],
        "١٢٣\n".encode(): ["١٢٣"],
        b"\xef\xbb\xbf12\n13\n": ["13"],
        b"1\xff2\n\xe2,3": ["3"],
        b"x," * 50_000 + b"6" + b", " * 50_000: ["6"],
        b"": [],
    }
    contents = {
        f"all_{index}_fund_ids": content for index, content in enumerate(expected)
    }
    lists_df = create_small_dataframe(
        spark, list(contents.items()), "source_file string, content binary"
    )
    lists_df = lists_df.selectExpr("*", "octet_length(content) AS size_bytes")
    actual = {content: [] for content in expected}
    for source_file, _, fund_id in sorted(listed_ids(list_lines(lists_df)).collect()):
        actual[contents[source_file]].append(fund_id)
    assert actual == expected


def test_last_filled_cell_matches_csv_reader_on_all_short_lines(spark):
    def parse_last_cell(line):
        non_empty = [text for text in map(str.strip, next(csv.reader([line]))) if text]
        return (non_empty or [""])[-1]

    lines = ["".join(chars) for chars in product('",1 x', repeat=6)]
    cells = evaluate(spark, id_lists.last_filled_cell, lines)
    # Collapse repeated quotes: a cell that still contains any quote is not a valid ID.
    assert [re.sub('"+', '"', cell) for cell in cells] == [
        re.sub('"+', '"', parse_last_cell(line)) for line in lines
    ]
