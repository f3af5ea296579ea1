"""Tests for subword encoding, Hilbert curve ordering and sequence packing."""

from __future__ import annotations

import os
import zlib
from itertools import groupby, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from giftloom.llm.packing import (
    assemble_sequences,
    compute_curve_keys,
    compute_hilbert_keys,
    pack_documents,
)
from giftloom.llm.queries import corpus_table, packed_pieces
from giftloom.llm.subwords import (
    TOKENIZER_DIR_VARIABLE,
    SubwordEncoder,
    read_vocabulary,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, words


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_vocabulary())
    return lambda text: np.array([*tokenizer.encode(text or "").ids, 0], "<u4")


def assert_contiguous(pieces, group_col, offset_col):
    """Assert that pieces are contiguous from offset 0 per group and return each group's length."""
    sorted_pieces = pieces.sort_values([group_col, offset_col])
    lengths = sorted_pieces.groupby(group_col, dropna=False).length
    assert (sorted_pieces[offset_col] == lengths.cumsum() - sorted_pieces.length).all()
    return lengths.sum()


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_chunk_encoding_matches_tokenizer(file):
    vocabulary = read_vocabulary(os.path.join(os.environ[TOKENIZER_DIR_VARIABLE], file))
    fragments = [
        " ",
        " ",
        "\n",
        "\t",
        "\xa0",
        " ",
        "a",
        "the",
        "é",
        "'s",
        "'",
        ".",
        ",",
        "7",
        "💛",
    ]
    fragments += ["<|endoftext|>", "×", "÷", "ß", "à", "í", "ő", " the"]
    rng = Random(0)
    texts = ["".join(rng.choices(fragments, k=n % 12)) for n in range(6000)]
    expected = Tokenizer.from_str(vocabulary).encode_batch(
        texts, add_special_tokens=False
    )
    encoder = SubwordEncoder(vocabulary)
    for _ in range(2):
        ids, bounds = encoder.encode(pa.array(texts), 5)
        assert [token_ids.tolist() for token_ids in np.split(ids, bounds[1:-1])] == [
            [*e.ids, 5] for e in expected
        ]


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = compute_hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_curve_keys_cluster_documents_by_topic():
    rng = Random(0)
    topics = [words(rng, 40) for _ in range(10)]
    texts = [" ".join(rng.choices(topics[n % 10], k=150)) for n in range(400)]
    ordered_topic_ids = compute_curve_keys(pa.array(texts)).argsort() % 10
    assert (np.diff(ordered_topic_ids) == 0).mean() > 0.8


def test_packs_edge_case_long_and_duplicate_documents_losslessly(cluster_like, ids_of):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(words(Random(1), 30_000)),
        *["A hot text."] * 600,
    ]
    docs = documents(cluster_like, enumerate(texts))
    pieces = pack_documents(docs, sequence_length=64).toPandas()
    assert_contiguous(pieces, "doc_id", "start")
    lengths = assert_contiguous(pieces, "sequence_id", "offset")
    assert lengths.max() == 64 and (lengths < 64).sum() <= 7
    reassembled = pieces.sort_values("start").groupby("doc_id").ids.agg(b"".join)
    assert reassembled.tolist() == [ids_of(text).tobytes() for text in texts]
    assert pieces.sort_values(
        ["sequence_id", "offset"]
    ).curve_key.is_monotonic_increasing
    hot_key_range_ids = sorted(
        pieces.sequence_id[pieces.doc_id > len(EDGE_CASE_TEXTS)] // 2**32
    )
    assert max(len(list(group)) for _, group in groupby(hot_key_range_ids)) < 200


@pytest.mark.parametrize(("copies", "padded"), [(0, []), (2, [4]), (3, [8])])
def test_sequences_are_padded_unless_length_is_power_of_two(
    spark, ids_of, copies, padded
):
    pieces = pack_documents(
        documents(spark, [(None, "one")] * copies), sequence_length=8
    )
    sequences = [row.ids for row in assemble_sequences(pieces, 8, pad_id=9).collect()]
    ids = [*ids_of("one")] * copies + [9] * 8
    assert sequences == [np.array(ids[:length], "<u4").tobytes() for length in padded]


def test_sample_piece_checksums_match_token_ids(spark, sample_dir, ids_of):
    ids_by_doc = {
        row.doc_id: ids_of(row.text)
        for row in corpus_table(spark, sample_dir).collect()
    }
    pieces = packed_pieces(spark, sample_dir).toPandas()
    assert assert_contiguous(pieces, "doc_id", "start").to_dict() == {
        n: len(ids_by_doc[n]) for n in ids_by_doc
    }
    assert assert_contiguous(pieces, "sequence_id", "offset").mean() > 1015
    for piece in pieces.itertuples():
        token_ids = ids_by_doc[piece.doc_id]
        assert piece.doc_tokens == len(token_ids)
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
