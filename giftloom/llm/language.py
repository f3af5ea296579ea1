"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts up to a fixed order. A byte is encoded in the longest
context in which it was observed, plus an escape cost for each longer context (method C with
exclusions: Moffat, "Implementing the PPM data compression scheme", 1990). The statistics are frozen
after training. The predicted language is the one that encodes the full lowercased text in the
fewest bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftloom.llm.arrays import to_byte_buffer, find_sorted_indices, row_sums
from giftloom.llm.documents import sample_training_data
from giftloom.llm.tasks import (
    Columns,
    map_batches,
    sanitize_text,
    sliced,
    make_text_udf,
)

UNDETERMINED = "und"
ORDER = 4
TRAINING_BYTES_PER_LANGUAGE = 8 << 20
MIN_SCORE = 0.5


class ContextLevel(NamedTuple):
    """Statistics for one context length. An n-gram packs a context and next byte into an integer."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """PPM context tree for one language, with one level per context length starting at zero."""

    levels: list[ContextLevel]

    @classmethod
    def grow(
        cls, max_order_ngrams: np.ndarray, ngram_counts: np.ndarray, order: int
    ) -> ContextTree:
        levels = []
        prev_ngrams = np.zeros(1, np.int64)
        prev_probs = np.array([1 / 256])
        for length in range(order + 1):
            ngrams, inverse = np.unique(
                _last_bytes(max_order_ngrams, length + 1), return_inverse=True
            )
            counts = np.bincount(inverse, ngram_counts)
            contexts, context_idx, num_symbols = np.unique(
                ngrams >> 8, return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_idx, counts) + num_symbols
            # An escape excludes this context's bytes, so renormalize the lower order over the rest.
            backoff_probs = prev_probs[
                find_sorted_indices(prev_ngrams, _last_bytes(ngrams, length))
            ]
            excluded_mass = np.bincount(context_idx, backoff_probs)
            probs = counts / totals[context_idx]
            escape_probs = num_symbols / totals / (1 - excluded_mass)
            levels.append(
                ContextLevel(ngrams, -np.log2(probs), contexts, -np.log2(escape_probs))
            )
            prev_ngrams, prev_probs = ngrams, probs
        return cls(levels)

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length, level in reversed(list(enumerate(self.levels))):
            suffixes = _last_bytes(ngrams[pending], length + 1)
            indices = find_sorted_indices(level.grams, suffixes)
            seen = indices >= 0
            bits[pending[seen]] += level.gram_bits[indices[seen]]
            pending = pending[~seen]
            indices = find_sorted_indices(level.contexts, suffixes[~seen] >> 8)
            bits[pending] += np.where(indices >= 0, level.escape_bits[indices], 0)
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageModel:
    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits, with one row per text and one column per language."""
        ngrams, offsets = _extract_byte_ngrams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        unique_ngrams, ranks = np.unique(
            encoded.dictionary.to_numpy(), return_inverse=True
        )
        indices = ranks[encoded.indices.to_numpy()]
        return np.column_stack(
            [
                row_sums(tree.bits(unique_ngrams)[indices], offsets)
                for tree in self.trees.values()
            ]
        )

    def predict(self, texts: pa.Array) -> Columns:
        """Predict each text's language and its posterior probability under a uniform prior."""
        if not self.trees:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        bits = self.code_lengths(texts)
        posterior = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        predictions = np.array(list(self.trees), object)[bits.argmin(axis=1)]
        return np.where(has_letter, predictions, UNDETERMINED), posterior * has_letter


def train_language_model(
    examples: DataFrame,
    order: int = ORDER,
    bytes_per_language: int = TRAINING_BYTES_PER_LANGUAGE,
) -> LanguageModel:
    """Train a context tree per ``lang`` on ``text``, ignoring rows where either is null.

    Each language is trained on a ``bytes_per_language`` sample of distinct, untruncated texts. Each
    tree level has at most one n-gram per sampled byte, which bounds the broadcast model's size.
    """
    if not 0 <= order <= 6:
        raise ValueError("The order must lie between 0 and 6")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in sliced(batches):
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                ngrams, counts = np.unique(
                    _extract_byte_ngrams(texts, order)[0], return_counts=True
                )
                yield pa.repeat(lang, len(ngrams)), ngrams, counts

    sample = sample_training_data(examples, "lang", bytes_per_language)
    texts = sample.select(
        "lang", sanitize_text("text").alias("text")
    ).sortWithinPartitions("lang")
    partial_counts = map_batches(
        texts, count_ngrams, "lang string, gram long, count long"
    )
    counts = (
        partial_counts.groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    trees = {}
    for lang in sorted(counts["lang"].unique().to_pylist()):
        lang_counts = counts.filter(pc.equal(counts["lang"], lang))
        trees[lang] = ContextTree.grow(
            lang_counts["gram"].to_numpy(), lang_counts["count"].to_numpy(), order
        )
    return LanguageModel(order, trees)


def predict_language(
    spark: SparkSession, model: LanguageModel, text: Column | str
) -> Column:
    """Return a struct column of ``lang_pred`` and its ``score`` in [0, 1], without a shuffle.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    had no training examples. Ties are broken by language sort order.
    """
    broadcast_model = spark.sparkContext.broadcast(model)
    schema = "lang_pred string, score double"
    return make_text_udf(
        spark, lambda texts: broadcast_model.value.predict(texts), schema
    )(text)


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows classified as a known language with a score of at least ``min_score``."""
    prediction = predict_language(docs.sparkSession, model, "text")
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _last_bytes(ngrams: np.ndarray, num_bytes: int) -> np.ndarray:
    return ngrams & ((1 << 8 * num_bytes) - 1)


def _extract_byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack each byte with its preceding ``order`` bytes, zero-padding the start of each text."""
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    padded = np.concatenate([np.zeros(8, np.uint8), data])
    ngrams = _last_bytes(
        np.ndarray(len(data), ">i8", padded, offset=1, strides=(1,)), order + 1
    )
    for position in range(order):
        indices = offsets[:-1][np.diff(offsets) > position] + position
        ngrams[indices] = _last_bytes(ngrams[indices], position + 1)
    return ngrams, offsets
