"""Tests for near-duplicate clustering against a brute-force reference."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from giftloom.llm.near_dedup import drop_near_duplicates, mark_near_duplicates
from giftloom.llm.odd_sketches import Sketcher, estimate_similarity
from giftloom.llm.queries import near_copies
from tests.helpers import assert_same_rows
from tests.llm.corpus import documents, run_sql, words


def reference_clusters(texts, threshold_pct):
    shingles = [
        set(zip(*(text[offset:] for offset in range(5)), strict=False))
        for text in texts
    ]
    labels = list(range(len(texts)))
    for i, j in combinations(labels, 2):
        if 100 * len(shingles[i] & shingles[j]) >= threshold_pct * len(
            shingles[i] | shingles[j]
        ):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return [(n, len(shingles[n]), label, n == label) for n, label in enumerate(labels)]


def test_sample_results_match_reference_sql(spark, sample_dir):
    assert_same_rows(near_copies(spark, sample_dir), run_sql("near_copies", sample_dir))


@pytest.mark.parametrize(("percent", "error"), [(80, 0.035), (85, 0.03), (97, 0.015)])
def test_pairs_at_threshold_have_low_estimation_error_and_full_recall(percent, error):
    sketcher = Sketcher(percent)
    texts = [words(Random(seed), 104) for seed in range(1000)]
    (_, keys, sketches), (_, prefix_keys, prefix_sketches) = (
        sketcher.sketch(pa.array([" ".join(text[: size + 4]) for text in texts]))
        for size in (100, percent)
    )
    estimates = estimate_similarity(sketches, prefix_sketches)
    assert np.sqrt(np.mean((estimates - percent / 100) ** 2)) < error
    assert (keys == prefix_keys).any(
        axis=1
    ).all() and estimates.min() >= sketcher.min_estimate > 0.3


def test_clusters_match_brute_force_with_oversized_buckets(spark):
    rng = Random(0)
    base_words = words(rng, 120)
    word_stream = words(rng, 400)
    variants = [
        [word if rng.random() > 0.012 else f"edit{n}" for word in base_words]
        for n in range(150)
    ]
    sliding_windows = [word_stream[start : start + 100] for start in range(0, 300, 7)]
    texts = rng.sample(variants + sliding_windows, len(variants) + len(sliding_windows))
    docs = documents(spark, enumerate(map(" ".join, texts)))
    expected = reference_clusters(texts, 85)
    assert 10 < sum(is_kept for *_, is_kept in expected) < 100
    assert_same_rows(mark_near_duplicates(docs, Sketcher(85), block_weight=4), expected)


def test_handles_edge_case_rows_and_threshold_boundary(cluster_like):
    words_a, words_b, long_doc = (
        words(Random(size), size) for size in (104, 105, 60_000)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, ""),
        (3, ""),
        (4, "A\tb"),
        (5, "a B "),
        (5, "a B "),
        (6, "a b c"),
        (7, "É"),
        (8, "é"),
        (9, "x " * 50),
        (None, "X " * 5),
        (None, "alone"),
        (4, "a b"),
        (10, " ".join(words_a)),
        (11, " ".join(words_a[:84])),
        (12, " ".join(words_b)),
        (13, " ".join(words_b[:84])),
        (14, " ".join(long_doc)),
        (15, " ".join(long_doc[3000:])),
        (16, " ".join(long_doc[:30_000] + words_a)),
    ]
    docs = documents(cluster_like, rows)
    assert_same_rows(
        mark_near_duplicates(docs).drop("kept"),
        [
            (1, 0, 1),
            (2, 0, 2),
            (3, 0, 3),
            (3, 0, 3),
            (4, 1, 4),
            (5, 1, 4),
            (5, 1, 4),
            (6, 1, 6),
            (7, 1, 7),
            (8, 1, 8),
            (9, 1, 9),
            (None, 1, 9),
            (None, 1, None),
            (4, 1, 4),
            (10, 100, 10),
            (11, 80, 10),
            (12, 101, 12),
            (13, 80, 13),
            (14, 59_996, 14),
            (15, 56_996, 14),
            (16, 30_100, 16),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected_ids = (1, 2, 3, 4, 6, 7, 8, 9, None, 10, 12, 13, 14, 16)
    assert_same_rows(deduplicated_df.select("doc_id"), [[n] for n in expected_ids])


def test_empty_input_returns_no_rows(spark):
    assert mark_near_duplicates(documents(spark, [])).collect() == []
