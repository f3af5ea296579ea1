"""A small causal self-attention model over subword IDs, with backpropagation in NumPy.

A single attention head with a learned relative position bias attends over a window of embeddings.
Its output and the current embedding determine mixture weights over latent classes, each of which
is a distribution over the full vocabulary. This gives exactly normalized probabilities at a
per-token cost independent of vocabulary size. Weights are trained with AdaGrad, and class
distributions with online expectation-maximization.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from giftloom.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    find_run_offsets,
)

TOKENS_PER_STEP = 4096
LEARNING_RATE = 0.04
# Class counts from earlier training rounds carry the same weight as this many new tokens.
USAGE_HISTORY_TOKENS = 30_000


@dataclass(frozen=True)
class Architecture:
    """Model hyperparameters.

    Each window holds ``window`` token IDs, advances by ``stride`` and predicts the next token at
    its last ``stride`` positions.
    """

    window: int = 16
    stride: int = 12
    width: int = 8
    classes: int = 16

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window:
            raise ValueError("The stride must lie between 1 and the window's length")
        if self.width % 2 or self.classes % 2:
            raise ValueError("The width and the number of classes must be even")


class Windows(NamedTuple):
    """Rows of input IDs followed by the final target ID, with a mask of non-padding targets."""

    ids: np.ndarray
    is_real: np.ndarray

    def steps(self, order: np.ndarray) -> Iterator[Windows]:
        batch_size = max(TOKENS_PER_STEP // self.is_real.shape[1], 1)
        for start in range(0, len(order), batch_size):
            indices = order[start : start + batch_size]
            yield Windows(
                self.ids.take(indices, axis=0), self.is_real.take(indices, axis=0)
            )


class Gradients(NamedTuple):
    """Log-likelihood gradients and class posteriors.

    ``embeddings`` and ``usage`` are sparse updates stored as ``(token_ids, rows)`` pairs.
    """

    dense: np.ndarray
    embeddings: tuple[np.ndarray, np.ndarray]
    usage: tuple[np.ndarray, np.ndarray]


class _Activations(NamedTuple):
    inputs: np.ndarray
    current: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray
    joint: np.ndarray


class CausalAttention:
    """Causal attention model whose parameters are views of two flat arrays for easy aggregation.

    ``weights`` holds the gradient-trained parameters. ``usage`` holds per-class token counts.
    """

    def __init__(
        self,
        config: Architecture,
        start_id: int,
        weights: np.ndarray,
        usage: np.ndarray,
    ):
        self.shape = config
        self.start_id = start_id
        self.weights = weights
        self.usage = usage
        width, num_classes = config.width, config.classes
        sizes = [width * width, 2 * width * num_classes, config.window]
        self.dense, embeddings = np.split(weights, [sum(sizes)])
        self.embeddings = embeddings.reshape(-1, width)
        query, output, self._distance_bias = np.split(self.dense, np.cumsum(sizes[:-1]))
        self._query = query.reshape(width, width)
        self._output = output.reshape(2 * width, num_classes)
        self._class_totals = usage.sum(axis=0, dtype=np.float64)
        positions = np.arange(config.window)
        self._distances = positions[-config.stride :, None] - positions

    def __reduce__(self):
        return CausalAttention, (self.shape, self.start_id, self.weights, self.usage)

    @classmethod
    def untrained(
        cls, config: Architecture, vocabulary_size: int, start_id: int
    ) -> CausalAttention:
        rng = np.random.default_rng(0)
        num_weights = (
            config.width * (config.width + 2 * config.classes + vocabulary_size)
            + config.window
        )
        weights = rng.normal(0, 0.3, num_weights).astype(np.float32)
        # Start each token in a few classes to break symmetry; similar classes tend to stay similar.
        usage = rng.dirichlet(np.full(config.classes, 0.2), vocabulary_size)
        return cls(config, start_id, weights, usage.astype(np.float32))

    def learner(self) -> CausalAttention:
        """Return a training copy with class counts scaled down so they can adapt to new tokens."""
        usage = self.usage * np.float32(USAGE_HISTORY_TOKENS / self._class_totals.sum())
        return CausalAttention(
            self.shape, self.start_id, self.weights.copy(), usage + 1e-4
        )

    def windows(self, token_ids: np.ndarray, offsets: np.ndarray) -> Windows:
        """Build overlapping windows within each text so every token is a target exactly once."""
        window = self.shape.window
        stride = self.shape.stride
        lengths = np.diff(offsets)
        left_padding = window - stride + 1
        window_counts = -(-lengths // stride)
        padded_offsets = lengths_to_offsets(left_padding + window_counts * stride)
        dtype = np.min_scalar_type(len(self.usage) - 1)
        padded = np.full(padded_offsets[-1] + window + 1, self.start_id, dtype)
        padded[concat_ranges(padded_offsets[:-1] + left_padding, lengths)] = token_ids
        window_starts = stride * concat_ranges(0, window_counts)
        rows = sliding_window_view(padded, window + 1)[
            np.repeat(padded_offsets[:-1], window_counts) + window_starts
        ]
        return Windows(
            rows,
            np.arange(stride)
            < (np.repeat(lengths, window_counts) - window_starts)[:, None],
        )

    def log10_probabilities(
        self, token_ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each text's token sequence."""
        windows = self.windows(token_ids, offsets)
        token_probs = []
        for batch in windows.steps(np.arange(len(windows.ids))):
            activations = self._forward(batch.ids)
            batch_probs = (
                activations.joint
                @ self._class_scales()
                / _sum_last_axis(activations.odds)[:, 0]
            )
            token_probs.append(batch_probs[batch.is_real.ravel()])
        return row_sums(np.log10(np.concatenate(token_probs)), offsets)

    def learn(self, batches: Iterator[Windows]) -> int:
        """Train in place and return the number of tokens seen."""
        num_tokens = 0
        dense_sq_sum = np.full(len(self.dense), 1.0, np.float32)
        embedding_sq_sum = np.full(len(self.embeddings), 0.1, np.float32)
        for batch in batches:
            grad_dense, (input_ids, grad_embeddings), (target_ids, expected_counts) = (
                self.gradients(batch)
            )
            dense_sq_sum += grad_dense * grad_dense
            self.dense += LEARNING_RATE * grad_dense / np.sqrt(dense_sq_sum)
            updated_sq_sum = (
                embedding_sq_sum.take(input_ids)
                + _sum_last_axis(grad_embeddings * grad_embeddings)[:, 0]
                / self.shape.width
            )
            embedding_sq_sum[input_ids] = updated_sq_sum
            grad_embeddings *= (LEARNING_RATE / np.sqrt(updated_sq_sum))[:, None]
            _add_to_rows(self.embeddings, input_ids, grad_embeddings)
            _add_to_rows(self.usage, target_ids, expected_counts)
            self._class_totals += np.ones(len(target_ids), np.float32) @ expected_counts
            num_tokens += np.count_nonzero(batch.is_real)
        return num_tokens

    def gradients(self, batch: Windows) -> Gradients:
        activations = self._forward(batch.ids)
        stride = self.shape.stride
        width = self.shape.width
        target_mask = batch.is_real.reshape(-1, 1).astype(self.dense.dtype)
        posterior = activations.joint * self._class_scales()
        posterior *= target_mask / _sum_last_axis(posterior)
        grad_logits = posterior - activations.odds * (
            target_mask / _sum_last_axis(activations.odds)
        )

        current_weights = self._output[:width]
        context_weights = self._output[width:]
        grad_context = (grad_logits @ context_weights.T).reshape(
            activations.queries.shape
        )
        grad_scores = grad_context @ activations.inputs.mT
        grad_scores *= activations.attention
        grad_scores -= activations.attention * _sum_last_axis(grad_scores)
        grad_queries = (grad_scores @ activations.inputs).reshape(-1, width)
        grad_inputs = (
            activations.attention.mT @ grad_context
            + grad_scores.mT @ activations.queries
        )
        grad_current = grad_queries @ self._query.T + grad_logits @ current_weights.T
        grad_inputs[:, -stride:] += grad_current.reshape(activations.queries.shape)

        causal_mask = self._distances >= 0
        grad_bias = np.bincount(
            self._distances[causal_mask], grad_scores.sum(axis=0)[causal_mask]
        )
        grad_dense = [
            activations.current.T @ grad_queries,
            activations.hidden.T @ grad_logits,
            grad_bias,
        ]
        return Gradients(
            np.concatenate(grad_dense, axis=None, dtype=self.dense.dtype),
            _sum_by_id(batch.ids[:, :-1], grad_inputs),
            _sum_by_id(batch.ids[:, -stride:], posterior),
        )

    def _forward(self, token_ids: np.ndarray) -> _Activations:
        stride = self.shape.stride
        width = self.shape.width
        inputs = self.embeddings.take(token_ids[:, :-1], axis=0)
        current = inputs[:, -stride:].reshape(-1, width)
        queries = (current @ self._query).reshape(-1, stride, width)
        attention = queries @ inputs.mT
        _approx_exp_inplace(attention, self._distance_bias[self._distances])
        attention *= (self._distances >= 0).astype(attention.dtype)
        attention *= 1 / _sum_last_axis(attention)
        # Each row of `hidden` concatenates the current embedding and its attention context vector.
        hidden = current.repeat(2, axis=0).reshape(-1, 2 * width)
        np.matmul(
            attention, inputs, out=hidden.reshape(-1, stride, 2 * width)[..., width:]
        )
        exp_logits = _approx_exp_inplace(hidden @ self._output)
        joint = self.usage.take(token_ids[:, -stride:].ravel(), axis=0)
        joint *= exp_logits
        return _Activations(
            inputs, current, queries, attention, hidden, exp_logits, joint
        )

    def _class_scales(self) -> np.ndarray:
        """Return the per-class factors that normalize ``usage`` counts to probabilities."""
        return (1 / self._class_totals).astype(self.usage.dtype)


def _sum_last_axis(values: np.ndarray) -> np.ndarray:
    """Sum over the last axis with a matrix product, much faster than ``sum`` for a short axis."""
    size = values.shape[-1]
    return (values.reshape(-1, size) @ np.ones(size, values.dtype)).reshape(
        *values.shape[:-1], 1
    )


def _approx_exp_inplace(logits: np.ndarray, bias: np.ndarray | float = 0) -> np.ndarray:
    """Compute softmax numerators in place. Clipping avoids finding each row's maximum logit.

    The exponential is approximated by (1 + x / 256) ** 256, which is three times as fast as ``exp``
    where NumPy lacks a SIMD implementation. The normalized probabilities still sum to one.
    """
    logits.clip(-60, 60, out=logits)
    logits *= 1 / 256
    logits += 1 + bias / 256
    for _ in range(8):
        np.square(logits, out=logits)
    return logits


def _sum_by_id(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = ids.argsort(axis=None, kind="stable")
    ids, sorted_vectors = ids.take(order), vectors.reshape(ids.size, -1).take(
        order, axis=0
    )
    starts = find_run_offsets(ids)[:-1]
    # View the values as complex numbers to sum two columns at a time.
    sums = np.add.reduceat(
        sorted_vectors.view(np.result_type(sorted_vectors, 1j)), starts
    )
    return ids.take(starts).astype(np.intp), sums.view(sorted_vectors.dtype)


def _add_to_rows(
    table: np.ndarray, row_indices: np.ndarray, deltas: np.ndarray
) -> None:
    table[row_indices] = table.take(row_indices, axis=0) + deltas
