"""Prefilter that drops suffixes that cannot be duplicates before their words are shuffled.

A suffix can only fall under a deep suffix tree node shared by two documents if another document has
a window with the same fingerprint. The prefilter finds these candidates while shuffling about six
bytes per suffix. It has no false negatives, and false positives do not affect the result: a hash
collision only gives the suffix trees one more suffix to compare.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftloom.llm.arrays import WordBatch, mix64, concat_ranges, find_run_offsets
from giftloom.llm.tasks import Columns, iter_groups, map_batches, map_groups, sliced

TEXT_BYTES_PER_SHARD = 8 << 20
# Maximum number of blocks per batch of entries, to avoid producing tiny blocks.
FAN_OUT = 512
CANDIDATE_SPAN_FIELDS = (
    "doc_id long, version long, first_word long, n_words long, text string"
)

_WINDOW_ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("word", "<u4"), ("fingerprint", "<u4"), ("shard", "<u4")]
)
_BLOCK_SCHEMA = "shard long, block binary"
# MINSTD modulus and multiplier, used to hash document IDs to shards in both NumPy and SQL.
_PRIME, _MULTIPLIER = 2_147_483_647, 48_271


def find_candidate_duplicate_spans(
    docs: DataFrame,
    window_size: int,
    bytes_per_shard: int = TEXT_BYTES_PER_SHARD,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Find maximal word spans in which every window may also occur under another ``doc_id``.

    ``docs`` needs non-null ``doc_id``, ``version`` and ``text`` columns. The result has the schema
    :data:`CANDIDATE_SPAN_FIELDS`.
    """
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    num_shards, shards_per_block = math.ceil(total_bytes / bytes_per_shard), 1
    while shards_per_block * fan_out < num_shards:
        shards_per_block *= fan_out

    def fingerprint_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in sliced(batches, size_bytes=2 << 20):
            entries, shard_hashes = _build_window_entries(batch, window_size)
            entries["shard"] = (shard_hashes >> 32) % num_shards
            yield _pack_entries(entries, shards_per_block)

    def find_matches(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Columns]:
        for shard in iter_groups(batch, offsets):
            entries = _unpack_entries(shard["block"])
            matches = entries[
                _find_cross_document_keys(entries["fingerprint"], entries["doc_id"])[0]
            ]
            matches = matches[np.lexsort((matches["word"], matches["doc_id"]))]
            matches["fingerprint"] = 0
            matches["shard"] = (
                matches["doc_id"] % _PRIME * _MULTIPLIER % _PRIME % num_shards
            )
            yield _pack_entries(matches, shards_per_block)

    def extract_shard_spans(
        batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[Columns]:
        for shard in iter_groups(batch, offsets):
            matches = _unpack_entries(shard["block"].drop_null())
            matches = matches[matches["doc_id"].argsort()]
            for doc_batch in sliced([shard.filter(shard["text"].is_valid())]):
                yield _extract_spans(doc_batch, matches, window_size)

    # Sort so that a retried task produces the same slices, and therefore the same shard assignments.
    blocks = map_batches(
        docs.sortWithinPartitions("doc_id", "version"),
        fingerprint_windows,
        _BLOCK_SCHEMA,
    )
    matches = map_groups(
        _split_blocks_by_shard(blocks, shards_per_block, fan_out),
        "shard",
        find_matches,
        _BLOCK_SCHEMA,
    )
    matches = _split_blocks_by_shard(matches, shards_per_block, fan_out)
    doc_shard = F.pmod("doc_id", F.lit(_PRIME)) * _MULTIPLIER % _PRIME % num_shards
    docs_and_matches = docs.withColumn("shard", doc_shard).unionByName(
        matches, allowMissingColumns=True
    )
    return map_groups(
        docs_and_matches, "shard", extract_shard_spans, CANDIDATE_SPAN_FIELDS
    )


def _split_blocks_by_shard(
    blocks: DataFrame, shards_per_block: int, fan_out: int
) -> DataFrame:
    """Recursively split multi-shard blocks into single-shard blocks.

    With millions of shards, a batch would average less than one entry per shard. Instead, as in a
    radix sort, each pass colocates blocks with the same destination and splits them ``fan_out`` ways.
    """
    if shards_per_block == 1:
        return blocks

    def split_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in sliced(batches, "block", 4 << 20):
            yield _pack_entries(
                _unpack_entries(batch["block"]), shards_per_block // fan_out
            )

    rebalanced = blocks.hint("rebalance", "shard").sortWithinPartitions("shard")
    return _split_blocks_by_shard(
        map_batches(rebalanced, split_blocks, _BLOCK_SCHEMA),
        shards_per_block // fan_out,
        fan_out,
    )


def _build_window_entries(
    batch: pa.RecordBatch, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return an entry for each window, along with the hash that determines its shard.

    Windows shared by two documents in this batch will match on any shard, so their hash is salted.
    Only the entries with the lowest ``doc_id`` also get an unsalted copy, to match other batches.
    This avoids skew: a passage found in a third of all documents is spread across all shards.
    """
    words = WordBatch.split(batch["text"])
    row_indices, starts = words.windows(window_size)
    hashes = words.window_hashes(starts, window_size)
    entries = np.empty(len(starts), _WINDOW_ENTRY_DTYPE)
    entries["doc_id"] = batch["doc_id"].to_numpy()[row_indices]
    entries["word"], entries["fingerprint"] = starts - words.bounds[row_indices], hashes
    shared_indices, min_doc_ids = _find_cross_document_keys(hashes, entries["doc_id"])
    representatives = shared_indices[entries["doc_id"][shared_indices] == min_doc_ids]
    unsalted_hashes = hashes[representatives]
    hashes[shared_indices] = mix64(
        hashes[shared_indices] + min_doc_ids.astype(np.uint64)
    )
    return np.concatenate([entries, entries[representatives]]), np.concatenate(
        [hashes, unsalted_hashes]
    )


def _find_cross_document_keys(
    keys: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of keys found in multiple documents, and the lowest document ID for each."""
    order = keys.argsort()
    sorted_keys = keys[order]
    is_repeat = np.zeros(len(keys) + 1, bool)
    is_repeat[1:-1] = sorted_keys[1:] == sorted_keys[:-1]
    duplicate_indices = order[is_repeat[1:] | is_repeat[:-1]]
    offsets = find_run_offsets(keys[duplicate_indices])
    duplicate_doc_ids = doc_ids[duplicate_indices]
    min_ids, max_ids = (
        np.repeat(ufunc.reduceat(duplicate_doc_ids, offsets[:-1]), np.diff(offsets))
        for ufunc in (np.minimum, np.maximum)
    )
    return duplicate_indices[min_ids < max_ids], min_ids[min_ids < max_ids]


def _extract_spans(
    batch: pa.RecordBatch, matches: np.ndarray, window_size: int
) -> Columns:
    words = WordBatch.split(batch["text"])
    doc_ids = batch["doc_id"].to_numpy()
    left, right = (
        np.searchsorted(matches["doc_id"], doc_ids, side) for side in ("left", "right")
    )
    row_indices = np.repeat(np.arange(len(doc_ids)), right - left)
    positions = matches["word"][concat_ranges(left, right - left)].astype(np.int64)
    # Rows with the same doc_id share matches, so a match from one may be out of bounds in another.
    windows = np.sort(
        (words.bounds[row_indices] + positions)[
            positions + window_size <= words.counts[row_indices]
        ]
    )
    windows = windows[find_run_offsets(windows)[:-1]]
    run_offsets = find_run_offsets(windows - np.arange(len(windows)))
    starts = windows[run_offsets[:-1]]
    lengths = np.diff(run_offsets) + window_size - 1
    row_indices = np.searchsorted(words.bounds, starts, side="right") - 1
    first_words = starts - words.bounds[row_indices]
    location_columns = (
        doc_ids[row_indices],
        batch["version"].take(row_indices),
        first_words,
    )
    return *location_columns, lengths, words.joined(starts, lengths)


def _pack_entries(entries: np.ndarray, shards_per_block: int) -> Columns:
    """Compress entries into one block per shard range, with delta-encoded IDs and byte shuffling."""
    block_ids = entries["shard"] // shards_per_block
    block_ids = block_ids.astype(np.min_scalar_type(int(block_ids.max(initial=0))))
    order = block_ids.argsort(kind="stable")
    entries = entries.take(order)
    offsets = find_run_offsets(block_ids[order])
    first_doc_ids = entries["doc_id"][offsets[:-1]]
    entries["doc_id"][1:] = np.diff(entries["doc_id"])
    entries["doc_id"][offsets[:-1]] = first_doc_ids
    entry_bytes = entries.view(np.uint8).reshape(-1, _WINDOW_ENTRY_DTYPE.itemsize)
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = [
        compressor.compress(entry_bytes[start:end].T.copy())
        for start, end in pairwise(offsets)
    ]
    return block_ids[order[offsets[:-1]]], blocks


def _unpack_entries(blocks: pa.Array) -> np.ndarray:
    chunks = [np.empty((0, _WINDOW_ENTRY_DTYPE.itemsize), np.uint8)]
    decompressor = zstandard.ZstdDecompressor()
    for block in blocks.to_pylist():
        byte_planes = np.frombuffer(decompressor.decompress(block), np.uint8)
        chunks.append(byte_planes.reshape(_WINDOW_ENTRY_DTYPE.itemsize, -1).T.copy())
        doc_ids = chunks[-1].view(_WINDOW_ENTRY_DTYPE)["doc_id"]
        np.cumsum(doc_ids, axis=0, out=doc_ids)
    return np.concatenate(chunks).view(_WINDOW_ENTRY_DTYPE).ravel()
