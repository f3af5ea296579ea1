"""Remove passages that occur in an earlier document, using prefix-partitioned suffix trees.

The corpus's word-level suffix tree is never built in full. Prefixes are extended until the suffixes
under each fit in memory, and each group of prefixes becomes a subtree in one task (Mansour et al.,
"ERA: efficient serial and parallel suffix tree construction for very long strings", 2011). Subtrees
are built top down. An internal node at the depth of the minimum match length is a duplicate window,
which is removed from all but its earliest document. Overlapping windows are merged into maximal
spans.

Two lossless reductions run first: :mod:`giftloom.llm.suffix_sieve` filters out suffixes that cannot
reach a node at that depth, and the remaining spans are deduplicated before the trees are built.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftloom.llm.arrays import (
    WordBatch,
    to_list_array,
    lengths_to_offsets,
    find_sorted_indices,
    offsets_to_row_indices,
    concat_ranges,
    find_run_offsets,
)
from giftloom.llm.suffix_sieve import (
    TEXT_BYTES_PER_SHARD,
    find_candidate_duplicate_spans,
)
from giftloom.llm.tasks import (
    Columns,
    iter_groups,
    map_batches,
    map_groups,
    sanitize_text,
    sliced,
)
from giftloom.operators.skew import join_skewed
from giftloom.sources.tables import observe_metrics
from giftloom.sources.workspace import materialize, release

MIN_WORDS = 13
SUFFIXES_PER_GROUP = 100_000
HOT_ID_ROW_THRESHOLD = 100

RESULT_FIELDS = (
    "doc_id long, n_words long, n_removed long, text string, "
    "removed array<struct<first_word:long,end_word:long>>"
)

# Maps each prefix length checked so far to the sorted hashes of prefixes with too many suffixes.
HotPrefixes = dict[int, np.ndarray]


def remove_duplicate_substrings(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    suffixes_per_group: int = SUFFIXES_PER_GROUP,
    bytes_per_shard: int = TEXT_BYTES_PER_SHARD,
) -> DataFrame:
    """Remove every window of ``min_words`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace, and windows are matched against the original input. Returns
    one :data:`RESULT_FIELDS` row per input row, with the remaining words joined by single spaces and
    the maximal removed spans. A null text has no words. Duplicates within a document, or between
    rows with the same id, are kept. Rows with a null id are excluded from matching.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    texts = texts.withColumn("version", F.xxhash64("text"))
    candidates = materialize(
        find_candidate_duplicate_spans(
            _prepare_source_rows(texts), min_words, bytes_per_shard
        )
    )
    spans = _find_spans_to_remove(candidates, min_words, suffixes_per_group)
    release(candidates)
    with_spans = texts.join(spans, ["doc_id", "version"], "left")
    return map_batches(with_spans.drop("version"), _remove_spans, RESULT_FIELDS)


def find_duplicate_suffixes(suffixes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return the indices of suffixes (rows of word codes) that also occur in an earlier document.

    Each tree level splits every node by its suffixes' next word. A node whose leaves all belong to
    one document cannot lead to a cross-document duplicate, so it is pruned.
    """
    leaves = np.arange(len(suffixes))
    nodes = np.zeros(len(suffixes), np.int64)
    for next_words in suffixes.T:
        edges = nodes << 32 | next_words[leaves]
        order = edges.argsort()
        leaves = leaves[order]
        child_offsets = find_run_offsets(edges[order])
        nodes = offsets_to_row_indices(child_offsets)
        min_doc_ids = np.minimum.reduceat(doc_ids[leaves], child_offsets[:-1])
        is_shared = (
            min_doc_ids < np.maximum.reduceat(doc_ids[leaves], child_offsets[:-1])
        )[nodes]
        leaves = leaves[is_shared]
        nodes = nodes[is_shared]
    return leaves[doc_ids[leaves] > min_doc_ids[nodes]]


def _prepare_source_rows(texts: DataFrame) -> DataFrame:
    """Drop rows with a null id.

    Duplicate rows do not affect the result, so they are removed only if some id is a hot key.
    """
    non_null_texts = texts.dropna()
    hot_ids = (
        non_null_texts.groupBy("doc_id")
        .count()
        .filter(F.col("count") > HOT_ID_ROW_THRESHOLD)
    )
    return (
        non_null_texts if hot_ids.isEmpty() else materialize(non_null_texts.distinct())
    )


def _find_spans_to_remove(
    candidates: DataFrame, window_size: int, suffixes_per_group: int
) -> DataFrame:
    """Return the spans to remove for each ``doc_id`` and ``version``.

    A candidate span is removed in full if an earlier document has an identical one. Otherwise, the
    suffix trees find the duplicate windows within it.
    """
    distinct_passages = candidates.groupBy("text", "n_words").agg(
        F.min("doc_id").alias("first_doc"), F.count("*").alias("count")
    )
    distinct_passages, metrics = observe_metrics(
        distinct_passages, suffixes=F.sum(F.col("n_words") - window_size + 1)
    )
    passages = materialize(
        distinct_passages.withColumn("passage", F.monotonically_increasing_id())
    )
    n_groups = math.ceil((metrics.get["suffixes"] or 1) / suffixes_per_group)
    duplicate_windows = (
        _find_duplicate_windows(passages, window_size, suffixes_per_group, n_groups)
        .groupBy("passage")
        .agg(F.sort_array(F.collect_list("word")).alias("windows"))
    )

    lookup = passages.select("text", "passage", "first_doc")
    occurrences = materialize(
        join_skewed(candidates, lookup, ["text"], key_counts=passages).drop("text")
    )
    is_duplicate = F.col("doc_id") > F.col("first_doc")
    full_spans = occurrences.filter(is_duplicate).withColumn(
        "span", _span(F.lit(0), F.col("n_words"))
    )
    partial_spans = (
        occurrences.filter(~is_duplicate)
        .join(duplicate_windows, "passage")
        .withColumn("span", F.explode(_merge_windows(F.col("windows"), window_size)))
    )
    by_text = full_spans.unionByName(partial_spans, allowMissingColumns=True).groupBy(
        "doc_id", "version"
    )
    spans = materialize(by_text.agg(F.collect_set("span").alias("spans")))
    release(passages, occurrences)
    return spans


def _find_duplicate_windows(
    passages: DataFrame, window_size: int, suffixes_per_group: int, n_groups: int
) -> DataFrame:
    """Return the ``passage`` and starting ``word`` of each window found in an earlier document."""
    hot_prefixes = _find_hot_prefixes(passages, window_size, suffixes_per_group)
    broadcast_prefixes = passages.sparkSession.sparkContext.broadcast(hot_prefixes)

    def assign_suffix_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in sliced(batches, size_bytes=1 << 18):
            words = WordBatch.split(batch["text"])
            rows, starts = words.windows(window_size)
            prefixes, unassigned = _assign_prefix_keys(
                words, starts, broadcast_prefixes.value
            )
            group_ids = (prefixes % n_groups).astype(np.int64)
            group_ids[unassigned] = -1
            location = batch["passage"].take(rows), starts - words.bounds[rows]
            yield group_ids, *location, batch["first_doc"].take(rows), words.joined(
                starts, window_size
            )

    def find_group_duplicates(
        batch: pa.RecordBatch, group_offsets: np.ndarray
    ) -> Iterator[Columns]:
        for group in iter_groups(batch, group_offsets):
            codes = (
                WordBatch.split(group["suffix"])
                .values.dictionary_encode()
                .indices.to_numpy()
            )
            duplicate_rows = find_duplicate_suffixes(
                codes.reshape(-1, window_size), group["doc_id"].to_numpy()
            )
            yield group["passage"].take(duplicate_rows), group["word"].take(
                duplicate_rows
            )

    schema = "group long, passage long, word long, doc_id long, suffix string"
    suffixes = map_batches(
        passages.select("passage", "first_doc", "text"), assign_suffix_groups, schema
    )
    grouped = suffixes.filter("group >= 0")
    duplicates = map_groups(
        grouped, "group", find_group_duplicates, "passage long, word long"
    )
    if not len(hot_prefixes.get(window_size, ())):
        return duplicates
    # A hot prefix that spans the full window needs no subtree, only its minimum doc_id.
    hot_suffixes = materialize(suffixes.filter("group < 0"))
    min_doc_ids = materialize(
        hot_suffixes.groupBy("suffix").agg(F.min("doc_id").alias("earliest"))
    )
    hot_duplicates = join_skewed(hot_suffixes, min_doc_ids, ["suffix"]).filter(
        "doc_id > earliest"
    )
    return duplicates.unionByName(hot_duplicates.select("passage", "word"))


def _find_hot_prefixes(
    passages: DataFrame, window_size: int, suffixes_per_group: int
) -> HotPrefixes:
    """Find hot prefixes, doubling their length until none remain or it reaches ``window_size``.

    A hot prefix has more than ``suffixes_per_group`` suffixes, so at any length there are fewer hot
    prefixes than groups.
    """
    hot_prefixes: HotPrefixes = {}
    for prefix_length in sorted(
        {min(1 << power, window_size) for power in range(window_size.bit_length() + 1)}
    ):
        suffix_counts = _count_suffixes_by_prefix(
            passages, window_size, dict(hot_prefixes), prefix_length
        )
        hot_hashes = (
            suffix_counts.filter(F.col("count") > suffixes_per_group)
            .toArrow()["prefix"]
            .to_numpy()
        )
        hot_prefixes[prefix_length] = np.sort(hot_hashes.view(np.uint64))
        if not len(hot_hashes):
            break
    return hot_prefixes


def _count_suffixes_by_prefix(
    passages: DataFrame, window_size: int, hot_prefixes: HotPrefixes, prefix_length: int
) -> DataFrame:
    def count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in sliced(batches, size_bytes=4 << 20):
            words = WordBatch.split(batch["text"])
            _, starts = words.windows(window_size)
            unassigned_starts = starts[
                _assign_prefix_keys(words, starts, hot_prefixes)[1]
            ]
            prefixes = words.window_hashes(unassigned_starts, prefix_length)
            yield np.unique(prefixes.view(np.int64), return_counts=True)

    partial_counts = map_batches(
        passages.select("text"), count_prefixes, "prefix long, count long"
    )
    return partial_counts.groupBy("prefix").agg(F.sum("count").alias("count"))


def _assign_prefix_keys(
    words: WordBatch, starts: np.ndarray, hot_prefixes: HotPrefixes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each suffix's shortest non-hot prefix, and the indices of those with none."""
    prefixes = np.zeros(len(starts), np.uint64)
    unassigned = np.arange(len(starts))
    for prefix_length, hot_hashes in hot_prefixes.items():
        prefixes[unassigned] = words.window_hashes(starts[unassigned], prefix_length)
        unassigned = unassigned[
            find_sorted_indices(hot_hashes, prefixes[unassigned]) >= 0
        ]
    return prefixes, unassigned


def _span(start: Column, end: Column) -> Column:
    return F.struct(
        (F.col("first_word") + start).alias("start"), (end - start).alias("length")
    )


def _merge_windows(window_starts: Column, window_size: int) -> Column:
    """Merge adjacent or overlapping windows into spans. ``window_starts`` must be sorted."""

    def is_span_boundary(neighbour: Column, start: Column) -> Column:
        return neighbour.isNull() | (F.abs(neighbour - start) > window_size)

    first_starts = F.filter(
        window_starts,
        lambda start, i: is_span_boundary(F.get(window_starts, i - 1), start),
    )
    last_starts = F.filter(
        window_starts,
        lambda start, i: is_span_boundary(F.get(window_starts, i + 1), start),
    )
    return F.zip_with(
        first_starts, last_starts, lambda first, last: _span(first, last + window_size)
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in sliced(batches):
        words = WordBatch.split(batch["text"])
        starts, lengths = (
            field.to_numpy() for field in batch["spans"].flatten().flatten()
        )
        span_rows = pc.list_parent_indices(batch["spans"]).to_numpy()
        keep_mask = np.ones(len(words.values), bool)
        keep_mask[concat_ranges(words.bounds[span_rows] + starts, lengths)] = False
        kept_offsets = lengths_to_offsets(keep_mask)[words.bounds]
        text = pc.binary_join(
            to_list_array(words.values.filter(keep_mask), kept_offsets), " "
        )

        word_rows = offsets_to_row_indices(words.bounds)
        run_offsets = find_run_offsets(2 * word_rows + keep_mask)
        removed_starts, removed_ends = (
            offsets[~keep_mask[run_offsets[:-1]]]
            for offsets in (run_offsets[:-1], run_offsets[1:])
        )
        doc_starts = words.bounds[word_rows[removed_starts]]
        span_columns = {
            "first_word": removed_starts - doc_starts,
            "end_word": removed_ends - doc_starts,
        }
        spans = pa.record_batch(span_columns).to_struct_array()
        removed = to_list_array(spans, np.searchsorted(removed_starts, words.bounds))
        yield batch["doc_id"], words.counts, words.counts - np.diff(
            kept_offsets
        ), text, removed
