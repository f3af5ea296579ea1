"""Batches of texts as flat arrays of bytes, words and hashes, for work inside a task.

A ragged collection is a flat array with ``bounds``: row ``i`` owns ``bounds[i]:bounds[i + 1]``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_ASCII_SYMBOLS_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)
_NON_ASCII_SYMBOL_PATTERN = r"[^\x00-\x7F\pL\pN\pM]"


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """The row that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each length, end to end."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal neighbours."""
    changes = np.ones(len(values) + 1, bool)
    changes[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each row's sum in double precision; zero for an empty row."""
    sums = np.zeros(len(bounds) - 1)
    filled = np.diff(bounds) > 0
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=np.float64)
    return sums


def find_sorted_indices(sorted_keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted key, or -1."""
    if not len(sorted_keys):
        return np.full(len(wanted), -1)
    places = np.searchsorted(sorted_keys, wanted).clip(max=len(sorted_keys) - 1)
    return np.where(sorted_keys[places] == wanted, places, -1)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array without nulls, and their bounds."""
    _, offsets, data = (wide := strings.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(offsets, np.int64, len(wide) + 1, 8 * wide.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_bytes(
    data: np.ndarray, bounds: np.ndarray, kind: pa.DataType | None = None
) -> pa.Array:
    """Cut a buffer at byte positions into strings, or into values of another ``kind``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind or pa.string(), len(bounds) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mix64(
        eights[starts] & _LOW_BYTE_MASKS[lengths.clip(max=8)]
    ) + lengths.astype(np.uint64)
    long = np.flatnonzero(lengths > 8)
    counts = (lengths[long] - 1) // 8
    spans = np.repeat(long, counts)
    skipped = 8 * concat_ranges(1, counts)
    tails = (
        eights[starts[spans] + skipped]
        & _LOW_BYTE_MASKS[(lengths[spans] - skipped).clip(max=8)]
    )
    np.add.at(
        hashes, spans, mix64(mix64(tails) + skipped.astype(np.uint64) * GOLDEN_RATIO_64)
    )
    return mix64(hashes)


def hash_strings(strings: pa.Array) -> np.ndarray:
    data, bounds = to_byte_buffer(strings)
    return hash_spans(data, bounds[:-1], np.diff(bounds))


class WordBatch(NamedTuple):
    """The words of a batch of texts. A window is a run of consecutive words of one text."""

    values: pa.Array
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> WordBatch:
        """The runs of anything but ASCII white space, unchanged."""
        lists = pc.ascii_split_whitespace(texts)
        values = lists.flatten()
        bounds = lists.offsets.to_numpy().astype(np.int64)
        empty = pc.binary_length(values).to_numpy() == 0
        if empty.any():
            values = values.filter(~empty)
            bounds = bounds - lengths_to_offsets(empty)[bounds]
        return cls(values, bounds)

    @classmethod
    def plain(cls, texts: pa.Array) -> WordBatch:
        """The runs of letters and digits of any script, in lower case."""
        spaced = pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_SYMBOL_PATTERN, " "
        )
        data, bounds = to_byte_buffer(spaced)
        return cls.split(from_bytes(_ASCII_SYMBOLS_TO_SPACE.take(data), bounds))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def windows(self, width: int, stride: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """The text and the first word of each text's every ``stride``-th window."""
        counts = ((self.counts - width) // stride + 1).clip(min=0)
        texts = np.repeat(np.arange(len(counts)), counts)
        return texts, self.bounds[texts] + stride * concat_ranges(0, counts)

    def window_hashes(self, starts: np.ndarray, width: int) -> np.ndarray:
        words = hash_strings(self.values)
        rolled = np.zeros(max(len(words) - width + 1, 0), np.uint64)
        for place in range(width):
            rolled *= GOLDEN_RATIO_64
            rolled += words[place : place + len(rolled)]
        return mix64(rolled[starts])

    def joined(self, starts: np.ndarray, lengths: np.ndarray | int) -> pa.Array:
        """Runs of words as strings, with one space between words."""
        lengths = np.broadcast_to(lengths, len(starts))
        words = self.values.take(concat_ranges(starts, lengths))
        return pc.binary_join(to_list_array(words, lengths_to_offsets(lengths)), " ")
