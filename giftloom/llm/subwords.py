"""Subword tokenization with a pretrained byte-level BPE vocabulary and a per-word token cache."""

from __future__ import annotations

import json
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from giftloom.llm.arrays import to_byte_buffer, from_bytes, hash_strings

TOKENIZER_DIR_VARIABLE = "TOKENIZER_DIR"
DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Per-worker cache limit for chunks and token ids. Once it is full, new chunks are encoded uncached.
MAX_CACHE_BYTES = 40 << 20
_CACHE_SLOTS = 1 << 23

# Matches a word of Unicode Latin letters, which the pre-tokenizer never splits.
_LATIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"
# A byte-level vocabulary maps non-printable bytes, in order, to code points starting at 256.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
]
_SUBSTITUTE_CODE_POINTS = {
    byte: 256 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_BYTE_ALPHABET = [_SUBSTITUTE_CODE_POINTS.get(byte, byte) for byte in range(256)]

_SPACE, _LINE_FEED, _COMMA, _FULL_STOP, _ANGLE = b" \n,.<"


def read_vocabulary(path: str | None = None) -> str:
    """Read a ``tokenizers`` JSON file, defaulting to the 50k vocabulary in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ[TOKENIZER_DIR_VARIABLE], DEFAULT_VOCABULARY)
    return Path(path).read_text(encoding="utf-8")


class SubwordEncoder:
    """Caching encoder that matches the tokenizer's full-text output, without adding special tokens.

    A byte-level BPE never merges across certain boundaries, so texts are split into chunks there and
    the token ids of common chunks are reused. Texts are not split for any other kind of tokenizer.
    """

    def __init__(self, vocabulary: str) -> None:
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _splits_at_words(json.loads(vocabulary))
        # Each slot holds the cache row of the first chunk hashed to it, or 0 (the empty sentinel row).
        self._slots = np.zeros(_CACHE_SLOTS, np.int32)
        self._chunks = pa.array([""])
        self._ids = pa.array([b""])
        self.size = self._tokenizer.get_vocab_size()

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flat uint32 token ids and per-text offsets, appending ``eos_id`` to each text.

        ``texts`` must not contain nulls.
        """
        data, text_offsets = to_byte_buffer(texts)
        is_split_point = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            is_split_point[2:-2] = _find_safe_split_points(data)
        is_split_point[text_offsets] = True
        split_points = np.flatnonzero(is_split_point)
        chunks = from_bytes(data, split_points).dictionary_encode()
        encoded_chunks = self._encode_chunks(chunks.dictionary)
        token_bytes, chunk_offsets = to_byte_buffer(encoded_chunks.take(chunks.indices))
        token_offsets = chunk_offsets[np.searchsorted(split_points, text_offsets)] // 4
        token_ids = np.insert(token_bytes.view(np.uint32), token_offsets[1:], eos_id)
        return token_ids, token_offsets + np.arange(len(token_offsets))

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        slots = (hash_strings(chunks) % _CACHE_SLOTS).astype(np.intp)
        cache_rows = self._slots.take(slots)
        misses = np.flatnonzero(pc.not_equal(self._chunks.take(cache_rows), chunks))
        new_chunks = chunks.take(misses)
        empty_slot_misses = misses[cache_rows[misses] == 0]
        token_ids = pa.concat_arrays([self._ids, self._tokenize(new_chunks)])
        cache_rows[misses] = np.arange(len(self._ids), len(token_ids))
        if (
            token_ids.nbytes + self._chunks.nbytes + new_chunks.nbytes
            <= MAX_CACHE_BYTES
        ):
            self._chunks, self._ids = (
                pa.concat_arrays([self._chunks, new_chunks]),
                token_ids,
            )
            self._slots[slots[empty_slot_misses]] = cache_rows[empty_slot_misses]
        return token_ids.take(cache_rows)

    def _tokenize(self, chunks: pa.Array) -> pa.Array:
        """Tokenize chunks, passing Latin words directly to the BPE model at a third of the cost."""

        def encode_with_pipeline(chunk: str) -> list[int]:
            return self._tokenizer.encode(chunk, add_special_tokens=False).ids

        def encode_with_model(word: str) -> list[int]:
            byte_level_word = word.encode().decode("latin-1").translate(_BYTE_ALPHABET)
            return [token.id for token in model.tokenize(byte_level_word)]

        model = self._tokenizer.model
        latin_word_mask = pc.match_substring_regex(chunks, _LATIN_WORD)
        encoders = (
            encode_with_model if is_latin and self._may_cut else encode_with_pipeline
            for is_latin in latin_word_mask.to_pylist()
        )
        results = [
            encode(chunk)
            for encode, chunk in zip(encoders, chunks.to_pylist(), strict=True)
        ]
        token_ids = pa.array(results, pa.list_(pa.uint32()))
        return from_bytes(
            token_ids.values.to_numpy(), 4 * token_ids.offsets.to_numpy(), pa.binary()
        )


@lru_cache(maxsize=1)
def worker_encoder(vocabulary: str) -> SubwordEncoder:
    """Return the worker's encoder, cached across tasks.

    Tokenizer parallelism is disabled by default because each task has a single core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return SubwordEncoder(vocabulary)


def _splits_at_words(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(_is_unsplittable(token) for token in config.get("added_tokens", ()))
    )


def _is_unsplittable(token: dict) -> bool:
    content = token["content"]
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    return (
        content.startswith("<")
        and not is_context_sensitive
        and not set(content) & set(" \n,.")
    )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of byte positions where splitting does not change the tokenization.

    These are the unambiguous start of a whitespace run, a space directly before a word, and a comma
    or full stop after a letter. The mask covers all bytes except the first two and the last.
    """

    def is_visible_ascii(data: np.ndarray) -> np.ndarray:
        return (data > 0x20) & (data < 0x7F)

    before_previous = data[:-3]
    previous = data[1:-2]
    current = data[2:-1]
    following = data[3:]
    is_space = current == _SPACE
    previous_lower = previous | 0x20
    # In UTF-8, C3 is the lead byte of the accented Latin-1 letters, but also of the signs × and ÷.
    follows_letter = (previous_lower >= ord("a")) & (previous_lower <= ord("z"))
    follows_letter |= (before_previous == 0xC3) & (previous_lower != 0xB7)
    return (
        (is_space | (current == _LINE_FEED)) & is_visible_ascii(previous)
        | is_space
        & (follows_letter | is_visible_ascii(following) & (following != _ANGLE))
        | ((current == _COMMA) | (current == _FULL_STOP)) & follows_letter
    )
