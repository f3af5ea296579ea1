"""Tests for toxicity scoring. The toxic terms used here are made-up words."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from giftloom.llm.documents import in_fold
from giftloom.llm.queries import corpus_table, toxicity_scores
from giftloom.llm.toxicity import predict_toxicity, train_toxicity
from giftloom.sources.tables import create_small_dataframe
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, words

COMMON_WORDS = words(Random(0), 200)


def text(seed, toxic_words=(), length=100):
    rng = Random(seed)
    tokens = [
        *rng.choices(COMMON_WORDS, k=length),
        *words(rng, length // 5),
        *toxic_words,
    ]
    return " ".join(rng.sample(tokens, len(tokens)))


def train(spark, texts, labels):
    labels = create_small_dataframe(spark, labels, "doc_id long, toxic int")
    return train_toxicity(documents(spark, enumerate(texts)), labels)


def scores(spark, model, texts):
    scores_df = documents(spark, enumerate(texts)).select(
        "doc_id", predict_toxicity(spark, model, "text")
    )
    return np.array([score for _, score in sorted(scores_df.collect())])


@pytest.fixture(scope="module")
def model(cluster_like):
    texts = [
        text(n, [f"zorq{n}", "yuxwit"] if n % 5 == 0 else ()) for n in range(200)
    ] + [None]
    labels = [(n, int(n % 5 == 0)) for n in range(201)] + [
        (1, 0),
        (2, None),
        (None, 1),
        (999, 1),
    ]
    return train(cluster_like, texts, labels)


def test_probabilities_sum_to_one_for_each_class_and_context(model):
    token_ids = np.arange(len(model.pieces) + 1)
    for context in token_ids:
        probabilities = model.probabilities(np.full(len(token_ids), context), token_ids)
        assert np.allclose(probabilities.sum(axis=0), 1)


def test_detects_unseen_word_forms_and_is_robust_to_document_length(spark, model):
    toxic_texts = [
        text(500, ["ZORQISH!", "zorqling"]),
        text(501, length=50_000) + " Yuxwit" * 1000,
    ]
    clean_texts = [text(502), text(503, length=50_000), *EDGE_CASE_TEXTS]
    predicted_scores = scores(spark, model, toxic_texts + clean_texts)
    assert (predicted_scores >= 0.5).tolist() == [True] * len(toxic_texts) + [
        False
    ] * len(clean_texts)
    assert ((predicted_scores >= 0) & (predicted_scores <= 1)).all()


def test_rare_word_in_large_toxic_training_set_is_not_flagged(spark):
    toxic_texts = [
        text(n, ["yuxwit", *["oak"] * (n < 8)], length=10) for n in range(900)
    ]
    texts = toxic_texts + [text(n, length=10) for n in range(900, 3600)]
    model = train(
        spark, texts, [(n, int(n < len(toxic_texts))) for n in range(len(texts))]
    )
    unseen_texts = [
        text(4000, ["oak"] * 6, length=10),
        text(4001, ["yuxwit"], length=10),
    ]
    assert (scores(spark, model, unseen_texts) >= 0.5).tolist() == [False, True]


@pytest.mark.parametrize(("labels", "expected"), [([], 1 / 2), ([(0, 1)], 2 / 3)])
def test_scores_equal_smoothed_prior_with_minimal_training_data(
    spark, labels, expected
):
    model = train(spark, ["a b"], labels)
    assert np.allclose(scores(spark, model, ["a b", "c", None]), expected)


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels_df = corpus_table(spark, sample_dir, "labels")
    scores_df = toxicity_scores(spark, sample_dir)
    held_out_pdf = scores_df.join(labels_df, "doc_id").filter("held_out").toPandas()
    assert (held_out_pdf.predicted == held_out_pdf.toxic).mean() > 0.95
    assert held_out_pdf.predicted[held_out_pdf.toxic == 1].mean() > 0.6

    flipped_label = F.when(in_fold(5, 0), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert_same_rows(toxicity_scores(spark, str(tmp_path)), scores_df)
