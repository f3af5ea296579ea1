"""Tests for substring deduplication against a brute-force reference."""

from __future__ import annotations

from itertools import groupby
from random import Random

import numpy as np

from giftloom.llm.queries import repeated_passages
from giftloom.llm.substrings import find_duplicate_suffixes, remove_duplicate_substrings
from giftloom.llm.suffix_sieve import find_candidate_duplicate_spans
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, run_sql, words


def reference_substring_removal(rows, window_size):
    def iter_windows(tokens):
        return enumerate(
            zip(*(tokens[offset:] for offset in range(window_size)), strict=False)
        )

    rows, min_doc_ids = [(n, (text or "").encode().split()) for n, text in rows], {}
    for doc_id, tokens in sorted(row for row in rows if row[0] is not None):
        min_doc_ids |= {
            window: doc_id
            for _, window in iter_windows(tokens)
            if window not in min_doc_ids
        }
    for doc_id, tokens in rows:
        removal_mask = [False] * len(tokens)
        for start, window in iter_windows(tokens):
            if doc_id is not None and min_doc_ids[window] < doc_id:
                removal_mask[start : start + window_size] = [True] * window_size
        runs = groupby(range(len(tokens)), removal_mask.__getitem__)
        removed_runs = [list(run) for is_removed, run in runs if is_removed]
        cleaned_text = b" ".join(
            word
            for word, is_removed in zip(tokens, removal_mask, strict=True)
            if not is_removed
        )
        spans = [
            {"first_word": run[0], "end_word": run[-1] + 1} for run in removed_runs
        ]
        yield doc_id, len(tokens), sum(removal_mask), cleaned_text.decode(), spans


def test_sample_results_match_reference_sql(spark, sample_dir):
    assert_same_rows(
        repeated_passages(spark, sample_dir), run_sql("repeated_passages", sample_dir)
    )


def test_duplicate_suffixes_require_full_match_in_earlier_document():
    suffixes = np.array(
        [[1, 2, 3], [1, 2, 4], [1, 2, 3], [5, 5, 5], [5, 5, 5], [1, 2, 3]]
    )
    assert find_duplicate_suffixes(suffixes, np.array([7, 1, 6, 2, 2, 6])).tolist() == [
        0
    ]
    assert find_duplicate_suffixes(suffixes, np.zeros(6, int)).tolist() == []


def test_handles_edge_case_rows_and_varying_substring_lengths(spark):
    rng = Random(0)
    source_doc = words(rng, 60)
    long_doc = words(rng, 100_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (-(2**63), " ".join(source_doc)),
        (2**63 - 1, "\n\t".join(source_doc)),
        (None, " ".join(source_doc)),
        (20, " ".join(long_doc)),
        (20, " ".join(long_doc)),
        (20, " ".join(source_doc[5:25])),
        (21, " ".join(long_doc[-50:] + source_doc)),
        (22, " ".join(source_doc).upper()),
        (23, "la " * 40),
        (24, "la " * 13 + "di " + "la " * 12),
        *(
            (100 + n, " ".join([*words(rng, 3), *source_doc[n : 2 * n]]))
            for n in range(10, 17)
        ),
    ]
    assert_same_rows(
        remove_duplicate_substrings(documents(spark, rows)),
        reference_substring_removal(rows, 13),
    )


def test_handles_skewed_prefixes_and_frequent_substring(cluster_like):
    rng = Random(1)
    rows = [
        (
            7 * n,
            " ".join(
                rng.choices("aaabcd", k=n % 30) + ["h o t p a r t"] * (n % 3 == 0)
            ),
        )
        for n in rng.sample(range(600), 600)
    ]
    rows += [(5, "a b c d h o t p a r t")] * 300
    docs = documents(cluster_like, rows)
    deduplicated_df = remove_duplicate_substrings(
        docs, 6, suffixes_per_group=25, bytes_per_shard=3000
    )
    assert_same_rows(deduplicated_df, reference_substring_removal(rows, 6))


def test_finds_candidate_spans_across_many_shards_in_multiple_passes(cluster_like):
    rows = [(n, f"own{n} shared by {n // 2} end{n}") for n in range(301)]
    docs = documents(cluster_like, rows).selectExpr("doc_id", "0L AS version", "text")
    spans_df = find_candidate_duplicate_spans(docs, 3, bytes_per_shard=400, fan_out=3)
    assert_same_rows(
        spans_df, [(n, 0, 1, 3, f"shared by {n // 2}") for n in range(300)]
    )


def test_handles_empty_and_duplicate_free_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
    rows = [(1, " ".join(words(Random(2), 20))), (2, None)]
    assert_same_rows(
        remove_duplicate_substrings(documents(spark, rows)),
        reference_substring_removal(rows, 13),
    )
