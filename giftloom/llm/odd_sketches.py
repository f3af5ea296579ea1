"""MinHash signatures of shingle sets, encoded as LSH band keys and odd sketches.

An odd sketch flips one bit of a short bitmap for each MinHash value. Values that two sets share
cancel in the XOR of their sketches, so its population count depends only on the few that differ.
This makes the estimate most precise at high similarity (Mitzenmacher, Pagh and Pham, "Efficient
estimation for high similarities using odd sketches", 2014).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from giftloom.llm.arrays import (
    GOLDEN_RATIO_64,
    WordBatch,
    hash_strings,
    mix64,
    find_run_offsets,
)

NUM_PERMUTATIONS = 256
SKETCH_BITS = 512
# Maximum false-negative rates of banding and sketch filtering for a pair exactly at the threshold.
BAND_MISS, SKETCH_MISS = 1e-5, 1e-7

_SHINGLE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class Sketcher:
    """Builds shingles and sketches for a minimum Jaccard similarity of ``percent`` / 100.

    A text's shingles are its distinct n-grams of ``shingle_words`` words. A shorter text forms a
    single shingle. Words are split on ASCII whitespace, and only A-Z are lowercased.
    """

    percent: int = 80
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 5 <= self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "The percentage must lie between 5 and 100, and shingles need a word"
            )

    @cached_property
    def band_size(self) -> int:
        """The largest band size that keeps the false-negative rate within ``BAND_MISS``."""
        return max(
            size
            for size in range(1, NUM_PERMUTATIONS + 1)
            if (1 - (self.percent / 100) ** size) ** (NUM_PERMUTATIONS // size)
            <= BAND_MISS
        )

    @cached_property
    def min_estimate(self) -> float:
        """The minimum estimated similarity for a candidate pair.

        Similar pairs fall below it with probability at most ``SKETCH_MISS``, even if every
        differing MinHash value sets its own bit.
        """
        threshold = self.percent / 100
        cumulative_prob = 0.0
        n_mismatches = -1
        while cumulative_prob < 1 - SKETCH_MISS:
            n_mismatches += 1
            n_combinations = math.comb(NUM_PERMUTATIONS, n_mismatches)
            cumulative_prob += (
                n_combinations
                * (1 - threshold) ** n_mismatches
                * threshold ** (NUM_PERMUTATIONS - n_mismatches)
            )
        return float(_estimate_jaccard(np.array(2 * n_mismatches)))

    def shingles(self, text: bytes) -> set[bytes]:
        words = text.lower().split()
        ngrams = zip(
            *(words[offset:] for offset in range(min(self.shingle_words, len(words))))
        )
        return set(map(b" ".join, ngrams))

    def are_similar(self, left: set[bytes], right: set[bytes]) -> bool:
        intersection_size = len(left & right)
        return 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )

    def sketch(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's distinct shingle count, band keys and odd sketch (packed as uint64)."""
        row_indices, hashes = self._shingle_hashes(texts)
        signatures = _compute_minhashes(
            row_indices, (hashes >> 32).astype(np.uint32), len(texts)
        )
        salted_signatures = mix64(
            signatures + np.arange(NUM_PERMUTATIONS, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        n_bands = NUM_PERMUTATIONS // self.band_size
        band_keys = (
            salted_signatures[:, : n_bands * self.band_size]
            .reshape(len(texts), n_bands, -1)
            .sum(axis=2)
        )
        bit_indices = np.arange(len(texts))[:, None] * SKETCH_BITS + (
            salted_signatures % SKETCH_BITS
        ).astype(int)
        flip_counts = np.bincount(
            bit_indices.ravel(), minlength=len(texts) * SKETCH_BITS
        )
        sketches = (
            np.packbits(flip_counts % 2 == 1).view(np.uint64).reshape(len(texts), -1)
        )

        dedup_keys = hashes + row_indices.astype(np.uint64) * GOLDEN_RATIO_64
        order = dedup_keys.argsort()
        distinct_shingle_rows = row_indices[
            order[find_run_offsets(dedup_keys[order])[:-1]]
        ]
        return (
            np.bincount(distinct_shingle_rows, minlength=len(texts)),
            band_keys,
            sketches,
        )

    def _shingle_hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = WordBatch.split(pc.ascii_lower(texts))
        row_indices, starts = words.windows(self.shingle_words)
        short_rows = np.flatnonzero(
            (words.counts > 0) & (words.counts < self.shingle_words)
        )
        short_text_hashes = hash_strings(
            words.joined(words.bounds[short_rows], words.counts[short_rows])
        )
        hashes = np.concatenate(
            [words.window_hashes(starts, self.shingle_words), short_text_hashes]
        )
        return np.concatenate([row_indices, short_rows]), hashes


def estimate_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimate each sketch pair's Jaccard similarity from the population count of their XOR."""
    return _estimate_jaccard(np.bitwise_count(left ^ right).sum(axis=-1))


def _estimate_jaccard(hamming_distance: np.ndarray) -> np.ndarray:
    parity_bias = (1 - 2 * hamming_distance / SKETCH_BITS).clip(min=1e-9)
    return (1 + SKETCH_BITS / (4 * NUM_PERMUTATIONS) * np.log(parity_bias)).clip(min=0)


def _compute_minhashes(
    row_indices: np.ndarray, hashes: np.ndarray, n_rows: int
) -> np.ndarray:
    """Compute each row's MinHash signature, batching the hashes so they fit in the CPU cache."""
    multipliers = (
        mix64(np.arange(NUM_PERMUTATIONS, dtype=np.uint64) + GOLDEN_RATIO_64).astype(
            np.uint32
        )
        | 1
    )
    signatures = np.full((n_rows, NUM_PERMUTATIONS), np.iinfo(np.uint32).max, np.uint32)
    for start, end in pairwise(
        [*range(0, len(hashes), _SHINGLE_BATCH_SIZE), len(hashes)]
    ):
        batch, run_starts = (
            hashes[start:end] | 1,
            find_run_offsets(row_indices[start:end])[:-1],
        )
        min_hashes = [
            np.minimum.reduceat(batch * multiplier, run_starts)
            for multiplier in multipliers
        ]
        rows = row_indices[start + run_starts]
        signatures[rows] = np.minimum(signatures[rows], np.transpose(min_hashes))
    return signatures
