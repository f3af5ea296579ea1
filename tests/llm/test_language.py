"""Tests for language identification on synthetic languages and held-out documents."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from giftloom.llm.language import (
    ORDER,
    drop_unidentified,
    predict_language,
    train_language_model,
)
from giftloom.llm.queries import corpus_table, document_languages
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, words

ALPHABETS = {"early": "abcdé", "late": "dwxyz"}
EXAMPLES = [
    (n, " ".join(words(Random(n), 30, letters)), lang)
    for n in range(8)
    for lang, letters in ALPHABETS.items()
]


def reference_code_length(text, training_texts):
    """Compute the code length in bits, byte by byte, using PPM method C with exclusions."""

    def iter_byte_contexts(text):
        data = bytes(ORDER) + text.lower().encode()
        for end in range(ORDER, len(data)):
            yield [data[end - length : end] for length in range(ORDER, -1, -1)], data[
                end
            ]

    context_counts, bits = defaultdict(Counter), 0.0
    for contexts, byte in (
        pair for example in training_texts for pair in iter_byte_contexts(example)
    ):
        for context in contexts:
            context_counts[context][byte] += 1
    for contexts, byte in iter_byte_contexts(text):
        excluded = set()
        for counts in filter(None, map(context_counts.get, contexts)):
            total = len(counts) + sum(
                counts[symbol] for symbol in counts.keys() - excluded
            )
            bits -= math.log2((counts[byte] or len(counts)) / total)
            if counts[byte]:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(cluster_like):
    rows = [*EXAMPLES, EXAMPLES[0], (None, None, "empty"), (20, "qqq", None)]
    return train_language_model(documents(cluster_like, rows, ", lang string"))


def test_code_lengths_match_reference_implementation(model):
    texts = ["a", "", "ABBA décade", "xyzzy 火 wad", EXAMPLES[0][1]]
    training_sets = [
        [row[1] for row in EXAMPLES if row[2] == lang] for lang in ALPHABETS
    ]
    expected = [
        [reference_code_length(text, examples) for examples in training_sets]
        for text in texts
    ]
    assert np.allclose(model.code_lengths(pa.array(texts)), expected)


@pytest.mark.parametrize(
    "context", [b"\0\0\0\0", b"qqqq", b"qq a", EXAMPLES[0][1].encode()[:4]]
)
def test_next_byte_probabilities_sum_to_one(model, context):
    ngrams = int.from_bytes(context, "big") << 8 | np.arange(256)
    assert np.exp2(-model.trees["early"].bits(ngrams)).sum() == pytest.approx(1)


def test_predicts_from_full_text_and_drops_documents_without_letters(spark, model):
    mixed_language_text = "abc " * 5_000 + "wxyz " * 300_000
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, mixed_language_text),
        (9, "abc"),
        (9, "abc"),
    ]
    docs = documents(spark, rows)
    predictions = dict(
        docs.select("doc_id", predict_language(spark, model, "text")).collect()
    )
    assert [predictions[n] for n in (0, 1, 2, 5, None)] == [("und", 0)] * 4 + [
        ("late", 1)
    ]
    identified_df = drop_unidentified(docs, model)
    assert identified_df.columns == docs.columns
    assert_same_rows(
        identified_df.select("doc_id"), [[n] for n in (3, 4, 6, None, 9, 9)]
    )


def test_empty_training_set_leaves_documents_unidentified(spark):
    model = train_language_model(documents(spark, [], ", lang string"))
    assert drop_unidentified(documents(spark, [(1, "abc")]), model).collect() == []


def test_held_out_accuracy(spark, sample_dir):
    predictions_df = document_languages(spark, sample_dir).join(
        corpus_table(spark, sample_dir), "doc_id"
    )
    held_out_pdf = predictions_df.filter("held_out").toPandas()
    assert (
        len(held_out_pdf) > 200
        and (held_out_pdf.lang == held_out_pdf.lang_pred).mean() > 0.97
    )
    assert held_out_pdf.score.between(0, 1).all()
