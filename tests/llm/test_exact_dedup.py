"""Tests for exact deduplication."""

from __future__ import annotations

import re

from giftloom.llm.exact_dedup import (
    group_exact_duplicates,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from giftloom.llm.queries import exact_copies
from tests.helpers import assert_same_rows, physical_plan
from tests.llm.corpus import documents, run_sql

LONG_TEXT = "word " * 100_000
ROWS = [
    (1, "a b"),
    (2, "a\x0b\r\nb"),
    (3, " ab\t\f"),
    (None, "a   b"),
    (4, "a\xa0b"),
    (5, "A b"),
    (6, None),
    (7, ""),
    (8, LONG_TEXT),
    (8, LONG_TEXT),
    (9, LONG_TEXT + "s"),
    (None, "alone"),
    *((n, "hot") for n in range(100, 400)),
]


def test_sample_results_match_reference_sql(spark, sample_dir):
    assert_same_rows(
        exact_copies(spark, sample_dir), run_sql("exact_copies", sample_dir)
    )


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(cluster_like):
    assert_same_rows(
        mark_exact_duplicates(documents(cluster_like, ROWS), salts=2).drop(
            "text_sha256"
        ),
        [
            (1, 2, 4, False),
            (2, 2, 4, True),
            (3, 2, 4, False),
            (None, 2, 4, False),
            (4, 4, 1, True),
            (5, 5, 1, True),
            (6, 6, 2, True),
            (7, 6, 2, False),
            (8, 8, 2, True),
            (8, 8, 2, True),
            (9, 9, 1, True),
            (None, None, 1, True),
            *((n, 100, 300, n == 100) for n in range(100, 400)),
        ],
    )


def test_keeps_one_row_per_text_and_preserves_schema(cluster_like):
    docs = documents(cluster_like, ROWS)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id"), [[n] for n in (2, 4, 5, 6, 8, 9, None, 100)]
    )


def test_plan_partially_aggregates_before_shuffles_without_python_udfs(spark):
    plan = physical_plan(group_exact_duplicates(documents(spark, ROWS)))
    partial_agg_pattern = r"Exchange hashpartitioning\(digest.*content.*\n.*partial_min"
    assert len(re.findall(partial_agg_pattern, plan)) == 2
    assert not re.search("Python|Arrow", plan)


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(documents(spark, [])).collect() == []
