"""Tests for benchmark decontamination, using synthetic benchmark items."""

from __future__ import annotations

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from giftloom.llm.arrays import WordBatch, hash_strings
from giftloom.llm.decontamination import (
    HAMMING_RADIUS,
    HammingIndex,
    ItemIndex,
    SimHasher,
    drop_contaminated,
    mark_contaminated,
    weighted_similarity,
)
from giftloom.llm.queries import benchmark_contamination, corpus_table
from giftloom.sources.tables import create_small_dataframe
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns, words


def benchmark(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "item_id long, text string")
    )


@pytest.mark.parametrize("width", [1, 12, 255])
def test_simhash_is_bitwise_majority_of_word_hashes(width):
    word_batch = WordBatch.split(
        pa.array([" ".join(words(Random(0), 2000)) + " same" * 300])
    )
    hashes = hash_strings(word_batch.values).tolist()
    starts = word_batch.windows(width, 97)[1]
    expected = [
        sum(
            (
                2
                * sum(
                    word_hash >> bit & 1 for word_hash in hashes[start : start + width]
                )
                > width
            )
            << bit
            for bit in range(64)
        )
        for start in starts
    ]
    assert SimHasher(word_batch).fingerprints(starts, width).tolist() == expected


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = Random(0)
    fingerprints = np.array([rng.getrandbits(64) for _ in range(50)] * 2, np.uint64)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 12)) for n in range(3000)
    ]
    queries = np.resize(fingerprints, len(flip_masks)) ^ np.array(flip_masks, np.uint64)
    matches = np.hstack(list(HammingIndex(fingerprints, radius).search(queries))).T
    expected = np.argwhere(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert np.array_equal(np.unique(matches, axis=0), expected)


def test_item_index_finds_items_of_any_length_at_any_offset():
    rng = Random(1)
    items = [" ".join(words(rng, length)) for length in [*range(1, 70), 254, 300, 600]]
    index = ItemIndex.build(
        pa.table({"item_id": range(len(items)), "text": items}), HAMMING_RADIUS
    )
    for offset in range(12):
        matches_per_doc = index.matches(
            pa.array(["z " * offset + item for item in items]), 1.0
        )
        for item_id, (item, matches) in enumerate(
            zip(items, matches_per_doc, strict=True)
        ):
            assert (item_id, offset, len(item.split()), 1.0) in matches


def test_similarity_weights_shingles_by_length():
    assert weighted_similarity("a b c d e f".split(), "a b c d e long".split()) == 9 / (
        9 + 9 + 12
    )


@pytest.mark.parametrize("bytes_per_index", [10**6, 900], ids=["one_index", "in_parts"])
def test_flags_reformatted_and_edited_items_but_not_partial_overlap(
    spark, bytes_per_index
):
    rng = Random(2)
    short_item = words(rng, 30)
    long_item = words(rng, 80)
    filler = " ".join(words(rng, 200_000))
    texts = {
        10: f"{filler} “{',  '.join(short_item).upper()}”",
        11: " ".join([*long_item[:70], "edited", *long_item[71:], *short_item]),
        12: " ".join(short_item[:12] + long_item[:30]),
        13: " ".join(sorted(short_item)),
        None: " ".join(long_item),
    }
    docs = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), *texts.items(), (11, texts[11])]
    )
    edge_case_items = [(None, " ".join(long_item)), (3, None), (4, "?")]
    items_df = benchmark(spark, [(1, " ".join(short_item))] * 2 + edge_case_items)
    marked_df = mark_contaminated(docs, items_df, bytes_per_index=bytes_per_index)
    assert_same_rows(
        marked_df.filter("contaminated").select("doc_id", "matches.item_id"),
        [(10, [1]), (11, [None, 1]), (11, [None, 1]), (None, [None])],
    )
    decontaminated_df = drop_contaminated(
        docs, items_df, bytes_per_index=bytes_per_index
    )
    assert_same_rows(decontaminated_df, docs.filter("doc_id NOT IN (10, 11)"))


def test_handles_empty_benchmark_or_corpus(spark):
    assert (
        drop_contaminated(documents(spark, [(1, "a")]), benchmark(spark, [])).count()
        == 1
    )
    assert (
        mark_contaminated(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )


def test_sample_results_match_naive_substring_search(spark, sample_dir):
    def load_normalized_texts(table_name):
        rows = corpus_table(spark, sample_dir, table_name).collect()
        return {row[0]: re.sub(r"[\W_]+", " ", f" {row.text} ".lower()) for row in rows}

    items = load_normalized_texts("benchmark").values()
    texts = load_normalized_texts("documents").items()
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in texts]
    assert any(is_contaminated for _, is_contaminated in expected)
    result_df = benchmark_contamination(spark, sample_dir)
    assert_same_rows(result_df.select("doc_id", "contaminated"), expected)
