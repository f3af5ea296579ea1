"""Unigram baseline for evaluating language model scores."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftloom.llm.arrays import WordBatch, to_list_array, lengths_to_offsets, row_sums
from giftloom.llm.tasks import (
    Columns,
    map_batches,
    sanitize_text,
    sliced,
    make_text_udf,
)
from giftloom.sources.tables import observe_metrics
from giftloom.sources.workspace import materialize

COMMON_WORDS = 1 << 18
COMMON_WORD_BYTES = 32
_SLICE_BYTES = 8 << 20


def unigram_scores(docs: DataFrame, common_words: int = COMMON_WORDS) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

    Tokens are the ASCII-lowercased words of ``text`` plus an end-of-sequence (EOS) token. The score
    sums log10((c + 0.5) / (N + 0.5 (V + 1))), where ``c`` is the token's count, ``N`` the total count
    and ``V`` the vocabulary size, all excluding ``held_out`` rows. The most frequent short words are
    broadcast to keep hot keys out of the join that looks up the rest. ``docs`` is read three times.
    """
    train_docs = docs.filter("NOT held_out").select(sanitize_text("text").alias("text"))
    partial_counts = map_batches(train_docs, _count_words, "word string, count long")
    word_counts = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    word_counts, metrics = observe_metrics(
        word_counts, words=F.sum("count"), distinct=F.count("*")
    )
    vocabulary = materialize(word_counts)
    eos_count = train_docs.count()
    total_tokens = (metrics.get["words"] or 0) + eos_count
    vocab_size = metrics.get["distinct"] + (eos_count > 0)

    short_words = vocabulary.filter(F.octet_length("word") <= COMMON_WORD_BYTES)
    common_vocab = short_words.filter(
        F.col("count") > _find_count_threshold(short_words, common_words)
    ).toArrow()
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        common_vocab.combine_chunks()
    )
    lookup_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: _look_up_common_words(texts, broadcast_vocab.value),
        "words long, known long, gain double, others array<string>",
        _SLICE_BYTES,
    )
    passthrough_columns = [name for name in docs.columns if name != "text"]
    row_id = F.monotonically_increasing_id().alias("row")
    common_scores = materialize(
        docs.select(*passthrough_columns, row_id, lookup_udf("text").alias("part"))
    )
    remaining_words = common_scores.select(
        "row", F.explode("part.others").alias("word")
    ).join(vocabulary, "word")
    remaining_scores = remaining_words.groupBy("row").agg(
        F.count("*").alias("known"),
        F.sum(F.log10(2 * F.col("count") + 1)).alias("gain"),
    )

    # Each token starts at the out-of-vocabulary score and adds a gain of log10((c + 0.5) / 0.5).
    num_words = F.col("part.words")
    oov_score = math.log10(0.5 / (total_tokens + 0.5 * (vocab_size + 1)))
    total_gain = F.col("part.gain") + F.col("gain") + math.log10(2 * eos_count + 1)
    return (
        common_scores.join(remaining_scores, "row", "left")
        .fillna(0, ["known", "gain"])
        .select(
            *passthrough_columns,
            (num_words + 1).alias("n_tokens"),
            (F.col("part.known") + F.col("known") + int(eos_count > 0)).alias(
                "n_known"
            ),
            F.lit(total_tokens).cast("long").alias("train_tokens"),
            ((num_words + 1) * oov_score + total_gain).alias("base_score"),
        )
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        words = [
            WordBatch.split(pc.ascii_lower(chunk["text"])).values
            for chunk in sliced([batch])
        ]
        yield pc.value_counts(pa.chunked_array(words)).flatten()


def _find_count_threshold(vocabulary: DataFrame, max_words: int) -> int:
    """Estimate the lowest count that at most ``max_words`` words exceed, using 4% histogram bins."""
    histogram = vocabulary.groupBy(F.floor(16 * F.log2("count"))).agg(
        F.max("count"), F.count("*")
    )
    for _, max_count, num_words in sorted(histogram.collect(), reverse=True):
        if (max_words := max_words - num_words) < 0:
            return max_count
    return 0


def _look_up_common_words(texts: pa.Array, common_vocab: pa.Table) -> Columns:
    words = WordBatch.split(pc.ascii_lower(texts))
    indices = pc.index_in(words.values, common_vocab["word"]).fill_null(-1).to_numpy()
    gains = np.append(np.log10(2 * common_vocab["count"].to_numpy() + 1), 0)[indices]
    unmatched_offsets = lengths_to_offsets(indices < 0)[words.bounds]
    unmatched_words = to_list_array(words.values.filter(indices < 0), unmatched_offsets)
    return (
        words.counts,
        words.counts - np.diff(unmatched_offsets),
        row_sums(gains, words.bounds),
        unmatched_words,
    )
