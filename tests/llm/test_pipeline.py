"""Tests for the corpus pipeline, using synthetic documents that trigger each stage's filter."""

from __future__ import annotations

from random import Random

import corpus_pipeline
from giftloom.sources.tables import create_small_dataframe
from tests.llm.corpus import documents, words


def write_corpus(spark, corpus_dir, doc_rows, benchmark_rows):
    docs = documents(spark, doc_rows, ", lang string")
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    benchmark_df = create_small_dataframe(
        spark, benchmark_rows, "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return docs


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    text_a, text_b, text_c, benchmark_item, long_text = (
        " ".join(words(Random(size), size)) for size in (100, 101, 102, 20, 30_000)
    )
    rows = [
        (1, text_a, "xx"),
        (1, text_a, "xx"),
        (2, text_b, None),
        (None, long_text, "xx"),
        (10, None, "xx"),
        (11, "", None),
        (12, "123 !", "xx"),
        (20, text_a.replace(" ", "\n"), "xx"),
        (30, f"{text_b} and more", "xx"),
        (40, f"{text_c} {benchmark_item}", "xx"),
    ]
    docs = write_corpus(spark, tmp_path, rows, [(0, benchmark_item)])

    pieces = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    stage_names = [name for name, _ in corpus_pipeline.STAGES[:-1]]
    for name, extra_ids in zip(
        stage_names, ([1, 20, 30, 40], [30, 40], [40], []), strict=True
    ):
        stage_df = spark.read.parquet(str(tmp_path / "out" / f"{name}.parquet"))
        assert stage_df.dtypes == docs.dtypes
        assert sorted(row.doc_id or 0 for row in stage_df.collect()) == sorted(
            [0, 1, 2, *extra_ids]
        )
    assert {row.doc_id for row in pieces.collect()} == {None, 1, 2}


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
