"""Tests for the array helpers and the utilities that pass Arrow batches to them."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from giftloom.llm.arrays import WordBatch, hash_strings
from giftloom.llm.documents import sample_training_data
from giftloom.llm.tasks import ROW_BYTES, map_groups, make_text_udf
from tests.helpers import assert_same_rows
from tests.llm.corpus import documents

texts = st.lists(st.text("ab \t\n\x0b\x00\x1cé\xa0’_Z.", max_size=40), max_size=6)
hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(texts)
def test_splits_sliced_array_into_words_and_windows(batch):
    words = WordBatch.split(pa.array(["skipped", *batch])[1:])
    tokenized = [text.encode().split() for text in batch]
    expected = [
        b" ".join(tokens[start : start + 3])
        for tokens in tokenized
        for start in range(len(tokens) - 2)
    ]
    _, starts = words.windows(3)
    assert words.counts.tolist() == list(map(len, tokenized))
    assert [
        window.encode() for window in words.joined(starts, 3).to_pylist()
    ] == expected
    hashes = words.window_hashes(starts, 3).tolist()
    assert (
        len(set(hashes))
        == len(set(expected))
        == len(set(zip(hashes, expected, strict=True)))
    )


@hypothesis_settings
@given(texts)
def test_plain_words_ignore_case_and_symbols(batch):
    expected = [word for text in batch for word in re.findall(r"[^\W_]+", text.lower())]
    assert WordBatch.plain(pa.array(batch, pa.string())).values.to_pylist() == expected


def test_hash_depends_on_every_byte_and_length():
    strings = [
        text for n in range(40) for text in ("\0" * n, "a" * n + "b" + "a" * (39 - n))
    ]
    assert len(np.unique(hash_strings(pa.array(strings * 2)))) == len(strings)


def test_map_groups_handles_groups_spanning_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    df = session.range(400).select(F.floor(F.sqrt("id")).alias("key"))

    def count_group_rows(batch, bounds):
        yield batch["key"].take(bounds[:-1]), np.diff(bounds)

    counts_df = map_groups(df, "key", count_group_rows, "key long, n long")
    assert_same_rows(counts_df, df.groupBy("key").count())


def test_text_udf_sanitizes_invalid_utf8_and_nulls(spark):
    df = spark.sql(
        "SELECT string(bytes) AS text FROM VALUES (X'61FF'), (NULL) AS t(bytes)"
    )
    identity_udf = make_text_udf(spark, lambda batch: [batch], "text string")
    assert_same_rows(df.select(identity_udf("text")["text"]), [("a�",), ("",)])


def test_training_sample_is_capped_per_label_and_independent_of_partitioning(spark):
    rows = [(n, f"text {n}", "common") for n in range(900)] + [
        (0, "hot", "common")
    ] * 400
    rows += [(1, "x", "rare"), (2, None, "rare"), (3, "y", None)]
    docs = documents(spark, rows, ", lang string")
    byte_budget = 100 * (ROW_BYTES + 8)
    sample = sample_training_data(docs, "lang", byte_budget).collect()
    assert [row.text for row in sample if row.lang != "common"] == ["x"]
    assert 90 <= len(set(sample)) == len(sample) <= 101
    assert_same_rows(
        sample_training_data(docs.coalesce(1), "lang", byte_budget), sample
    )
