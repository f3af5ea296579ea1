"""Detect benchmark contamination with SimHash so affected documents can be excluded from training.

Text is tokenized into lowercase alphanumeric words, so matching ignores case, punctuation and
whitespace.

1. Each item's length is rounded down to one of a fixed set of window widths, and a 64-bit SimHash
   is computed for every sliding window of that many words.
2. Documents are fingerprinted at each width in use. The stride is small enough that any copy of an
   item fully contains a window, so verbatim copies are never missed.
3. Fingerprints are split into four blocks. Two fingerprints within Hamming distance ``radius`` have
   a block within a quarter of that distance, so probing each block's neighbors finds every pair
   (Norouzi et al., "Fast search in Hamming space with multi-index hashing", 2012).
4. Each candidate aligns the full item with a passage and is verified by exact shingle comparison.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftloom.llm.arrays import (
    WordBatch,
    lengths_to_offsets,
    hash_strings,
    concat_ranges,
    find_run_offsets,
)
from giftloom.llm.tasks import ROW_BYTES, sanitize_text, make_text_udf
from giftloom.sources.workspace import materialize

HAMMING_RADIUS = 7
SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BENCHMARK_BYTES_PER_INDEX = 4 << 20

# SimHash bit counts are stored in one byte each, which limits the window width.
MAX_WIDTH = 255
BLOCKS, BLOCK_VALUES = 4, 1 << 16
MATCHES_TYPE = (
    "array<struct<item_id:long,first_word:long,n_words:long,similarity:double>>"
)

_CANDIDATE_BATCH_SIZE = 1 << 20


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    radius: int = HAMMING_RADIUS,
    bytes_per_index: int = BENCHMARK_BYTES_PER_INDEX,
) -> DataFrame:
    """Return each input row as a ``doc`` struct along with its benchmark ``matches``.

    ``benchmark`` has ``item_id`` and ``text`` columns. Each match is the passage most similar to an
    item, with ties broken by earliest position. Similarity is the weighted Jaccard index of
    five-word shingles, weighted by length times count; a shorter item is a single shingle. Texts
    that are null or contain no words never match, and benchmark items are deduplicated.

    Documents are never shuffled. A benchmark of up to ``bytes_per_index`` is broadcast as a single
    index. A larger one is split into shards of that size, which are searched sequentially.
    """
    items = benchmark.select("item_id", sanitize_text("text").alias("text")).distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 0
    num_shards = math.ceil(total_bytes / bytes_per_index)
    result = docs.select(
        F.struct("*").alias("doc"), F.array().cast(MATCHES_TYPE).alias("matches")
    )
    for shard_id in range(num_shards):
        shard = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard_id
        )
        shard_matches = _search_index(
            docs, ItemIndex.build(shard.toArrow(), radius), min_similarity
        )
        result = materialize(result) if shard_id else result
        result = result.withColumn("matches", F.concat("matches", shard_matches))
    return result.withColumn("matches", F.array_sort("matches"))


def mark_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the highest ``similarity`` and ``matches`` per row."""
    return find_benchmark_matches(
        docs.select("doc_id", "text"), benchmark, **options
    ).select(
        "doc.doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("similarity"),
        "matches",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop rows that match any benchmark item, preserving all columns."""
    with_matches = find_benchmark_matches(docs, benchmark, **options)
    return with_matches.filter(F.size("matches") == 0).select("doc.*")


class SimHasher:
    """Computes the SimHash of any word window in a batch in constant time using prefix sums."""

    def __init__(self, words: WordBatch) -> None:
        bits = np.unpackbits(hash_strings(words.values).view(np.uint8))
        # Each uint64 packs eight counters. Carries between them cancel when sums are subtracted.
        self._running = np.zeros((len(words.values) + 1, 8), np.uint64)
        np.cumsum(bits.view(np.uint64).reshape(-1, 8), axis=0, out=self._running[1:])

    def fingerprints(self, starts: np.ndarray, width: int) -> np.ndarray:
        bit_counts = self._running.take(starts + width, axis=0)
        bit_counts -= self._running.take(starts, axis=0)
        return np.packbits(bit_counts.view(np.uint8).ravel() > width // 2).view(
            np.uint64
        )


class HammingIndex:
    """Finds all indexed fingerprints within Hamming distance ``radius`` of a query."""

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        xor_masks = np.flatnonzero(
            np.bitwise_count(np.arange(BLOCK_VALUES)) <= radius // BLOCKS
        )
        self._tables = []
        for block in _split_fingerprints(fingerprints):
            neighbors = (block[:, None] ^ xor_masks).ravel()
            counts = np.bincount(neighbors, minlength=BLOCK_VALUES)
            entries = neighbors.argsort(kind="stable") // len(xor_masks)
            table = counts, lengths_to_offsets(counts), entries
            self._tables.append([array.astype(np.int32) for array in table])

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query indices, entry indices) batches. A pair appears once per matching block."""
        for block, (counts, offsets, entries) in zip(
            _split_fingerprints(queries), self._tables, strict=True
        ):
            hits = np.flatnonzero(counts.take(block))
            sizes = counts[block[hits]]
            for start, end in pairwise(
                find_run_offsets(np.cumsum(sizes) // _CANDIDATE_BATCH_SIZE)
            ):
                query_idx = np.repeat(hits[start:end], sizes[start:end])
                entry_idx = entries[
                    concat_ranges(offsets[block[hits[start:end]]], sizes[start:end])
                ]
                distances = np.bitwise_count(
                    queries[query_idx] ^ self._fingerprints[entry_idx]
                )
                within_radius = distances <= self._radius
                yield query_idx[within_radius], entry_idx[within_radius]


@dataclass(frozen=True)
class WindowGroup:
    """The indexed windows of all benchmark items with the same window width."""

    width: int
    items: np.ndarray
    offsets: np.ndarray
    index: HammingIndex


@dataclass(frozen=True)
class ItemIndex:
    item_ids: list[int | None]
    words: WordBatch
    rungs: list[WindowGroup]

    @classmethod
    def build(cls, items: pa.Table, radius: int) -> ItemIndex:
        words = WordBatch.plain(items["text"].combine_chunks())
        hasher = SimHasher(words)
        widths = _select_window_widths(words.counts)
        groups = []
        for width in np.unique(widths[widths > 0]).tolist():
            item_idx, starts = words.windows(width)
            item_idx, starts = (
                values[widths[item_idx] == width] for values in (item_idx, starts)
            )
            index = HammingIndex(hasher.fingerprints(starts, width), radius)
            groups.append(
                WindowGroup(width, item_idx, starts - words.bounds[item_idx], index)
            )
        return cls(items["item_id"].to_pylist(), words, groups)

    def matches(self, texts: pa.Array, min_similarity: float) -> list[list[tuple]]:
        words = WordBatch.plain(texts)
        best: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for text_idx, item_idx, start in sorted(self._alignments(words)):
            item_words = self.words.values[
                self.words.bounds[item_idx] : self.words.bounds[item_idx + 1]
            ]
            first, end = np.clip(
                [start, start + len(item_words)], *words.bounds[text_idx : text_idx + 2]
            )
            passage = words.values[first:end]
            similarity = weighted_similarity(
                item_words.to_pylist(), passage.to_pylist()
            )
            if (
                similarity >= min_similarity
                and similarity > best[text_idx].get(item_idx, [0])[-1]
            ):
                word_offset = first - words.bounds[text_idx]
                best[text_idx][item_idx] = (
                    self.item_ids[item_idx],
                    word_offset,
                    end - first,
                    similarity,
                )
        return [list(text_matches.values()) for text_matches in best]

    def _alignments(self, words: WordBatch) -> set[tuple[int, int, int]]:
        """Return a (text index, item index, start word) candidate for each fingerprint match."""
        hasher, alignments = SimHasher(words), set()
        for group in self.rungs:
            text_idx, starts = words.windows(group.width, _window_stride(group.width))
            for query_idx, entry_idx in group.index.search(
                hasher.fingerprints(starts, group.width)
            ):
                columns = (
                    text_idx[query_idx],
                    group.items[entry_idx],
                    starts[query_idx] - group.offsets[entry_idx],
                )
                alignments.update(
                    zip(*(column.tolist() for column in columns), strict=True)
                )
        return alignments


def weighted_similarity(left_words: list[str], right_words: list[str]) -> float:
    def total_weight(shingles: Counter[str]) -> int:
        return sum(len(shingle) * count for shingle, count in shingles.items())

    left = _count_shingles(left_words)
    right = _count_shingles(right_words)
    intersection = total_weight(left & right)
    return intersection / (total_weight(left) + total_weight(right) - intersection)


def _count_shingles(words: list[str]) -> Counter[str]:
    starts = range(max(len(words) - SHINGLE_WORDS + 1, 1))
    return Counter(" ".join(words[start : start + SHINGLE_WORDS]) for start in starts)


def _search_index(docs: DataFrame, index: ItemIndex, min_similarity: float) -> Column:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)
    search_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: [broadcast_index.value.matches(texts, min_similarity)],
        f"matches {MATCHES_TYPE}",
    )
    return search_udf("doc.text")["matches"]


def _split_fingerprints(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, BLOCKS).T


def _window_stride(width: int) -> int:
    return max(width // 6, 1)


def _select_window_widths(lengths: np.ndarray) -> np.ndarray:
    """Pick the largest width per item length such that any copy contains a full document window."""
    widths = [0]
    while (next_width := widths[-1] + max(widths[-1] // 4, 1)) <= MAX_WIDTH:
        widths.append(next_width)
    min_lengths = [width + _window_stride(width) - 1 for width in widths]
    return np.array(widths)[np.searchsorted(min_lengths, lengths, side="right") - 1]
