"""Tests for the causal attention model and language model scoring of documents."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from giftloom.llm.attention import Architecture, CausalAttention
from giftloom.llm.lm_scoring import score_documents
from giftloom.llm.queries import language_model_scores
from giftloom.llm.unigrams import unigram_scores
from giftloom.sources.tables import create_small_dataframe
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, run_sql

VOCAB_SIZE = 11


@pytest.fixture
def model():
    base_model = CausalAttention.untrained(
        Architecture(6, 4, 8, 8), VOCAB_SIZE, start_id=10
    )
    return CausalAttention(
        base_model.shape,
        10,
        base_model.weights.astype(float),
        base_model.usage.astype(float),
    )


def score_log10(model, *sequences):
    bounds = np.cumsum([0, *map(len, sequences)])
    return model.log10_probabilities(np.concatenate(sequences).astype(int), bounds)


@pytest.mark.parametrize("length", range(1, 11))
def test_next_token_probabilities_sum_to_one(model, length):
    """This holds only if each token is scored once, conditioned only on earlier tokens."""
    prefix = np.random.default_rng(length).integers(0, 10, length).tolist()
    prefix_score, *extended_scores = score_log10(
        model, prefix, *([*prefix, next_id] for next_id in range(VOCAB_SIZE))
    )
    assert sum(
        10 ** (score - prefix_score) for score in extended_scores
    ) == pytest.approx(1)


def test_windows_overlap_without_crossing_document_boundaries(model):
    windows = model.windows(np.array([1, 2, 3, 4, 5, 6]), np.array([0, 5, 6]))
    assert windows.ids[:, :4].tolist() == [
        [10, 10, 10, 1],
        [2, 3, 4, 5],
        [10, 10, 10, 6],
    ]
    assert windows.ids[:, 3:][windows.is_real].tolist() == [1, 2, 3, 4, 5, 6]


def test_gradients_match_finite_differences(model):
    ids = np.random.default_rng(0).integers(0, 10, 30)
    windows = model.windows(ids, np.array([0, 30]))
    dense_grads, (row_indices, sparse_grads), _ = model.gradients(windows)
    embedding_grads = np.zeros_like(model.embeddings)
    embedding_grads[row_indices] = sparse_grads
    base_score = score_log10(model, ids)[0]
    numerical_grads = []
    for i in range(len(model.weights)):
        model.weights[i] += 1e-6
        numerical_grads.append(
            (score_log10(model, ids)[0] - base_score) * math.log(10) / 1e-6
        )
        model.weights[i] -= 1e-6
    assert np.allclose(
        np.append(dense_grads, embedding_grads), numerical_grads, rtol=0.02, atol=3e-4
    )


def test_model_learns_to_attend_three_tokens_back(model):
    rng = np.random.default_rng(0)
    sequences = np.tile(rng.integers(0, 4, (12_000, 3)), 20)
    windows = model.windows(sequences.ravel(), np.arange(0, sequences.size + 1, 60))
    for _ in range(3):
        model = model.learner()
        model.learn(windows.steps(rng.permutation(len(windows.ids))))
    assert score_log10(model, *sequences[:200]).mean() / 60 > math.log10(0.6)


def test_sample_baseline_matches_reference_sql_and_model_generalizes(spark, sample_dir):
    scores = language_model_scores(spark, sample_dir).toArrow()
    held_out_pdf = scores.to_pandas().query("held_out")
    expected = run_sql(
        "unigram_scores", sample_dir, held_out_ids=held_out_pdf.doc_id.tolist()
    )
    assert_same_rows(scores.select(expected.column_names), expected)
    assert (
        150 < len(held_out_pdf) < 250
        and -2.2 < held_out_pdf.score.sum() / held_out_pdf.n_subwords.sum() < 0
    )


def test_unigram_scores_are_consistent_across_join_and_broadcast_paths(cluster_like):
    rows = [
        (0, False, "a A a b b " + "c" * 99),
        (1, False, None),
        (2, True, "a b É " + "c" * 99),
    ]
    docs = create_small_dataframe(
        cluster_like, rows, "doc_id long, held_out boolean, text string"
    )

    def expected_score(*counts):
        return sum(math.log10((count + 0.5) / (8 + 0.5 * 5)) for count in counts)

    assert_same_rows(
        unigram_scores(docs, common_words=1).drop("held_out"),
        [
            (0, 7, 7, 8, expected_score(3, 3, 3, 2, 2, 1, 2)),
            (1, 1, 1, 8, expected_score(2)),
            (2, 5, 4, 8, expected_score(3, 2, 0, 1, 2)),
        ],
    )


@pytest.mark.parametrize("held_out", ["doc_id = 3", "true"])
def test_edge_case_rows_get_finite_scores(spark, held_out):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "TWO\nwords "),
        (8, "ab " * 200_000),
        (3, "one"),
    ]
    scores = (
        score_documents(documents(spark, rows), F.expr(held_out)).toPandas().fillna(-1)
    )
    assert len(scores) == len(rows) and scores.score.between(-1e9, 0, "neither").all()
    scores_by_id = scores.groupby("doc_id").score.mean()
    assert np.allclose(scores_by_id[[0, 1, -1]], scores_by_id[[2, 2, 4]])
    assert scores.n_tokens.max() == scores.n_subwords.max() == 200_001


def test_empty_input_returns_no_rows(spark):
    assert score_documents(documents(spark, []), F.lit(False)).collect() == []
