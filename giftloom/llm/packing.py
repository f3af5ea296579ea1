"""Pack documents into training sequences, ordered along a space-filling curve.

Documents with similar words get nearby keys on a Hilbert curve. Spark range-partitions and sorts
them by key, then each partition's tokens are concatenated and split into fixed-length sequences.
Each sequence therefore holds related documents, and only the last one in a partition needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftloom.llm.arrays import (
    GOLDEN_RATIO_64,
    WordBatch,
    from_bytes,
    hash_strings,
    mix64,
    offsets_to_row_indices,
)
from giftloom.llm.subwords import read_vocabulary, worker_encoder
from giftloom.llm.tasks import (
    Columns,
    map_batches,
    sanitize_text,
    sliced,
    make_text_udf,
)

SEQUENCE_LENGTH = 1024
END_ID = 0

WORD_BUCKETS = 1024
DIMENSIONS = 6
BITS_PER_DIMENSION = 10

PIECE_FIELDS = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
    "offset long, curve_key long"
)


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    eos_id: int = END_ID,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split it into pieces at sequence boundaries.

    The output schema is :data:`PIECE_FIELDS`. A piece holds ``length`` little-endian 32-bit token
    ``ids``, beginning at ``start`` in the document and at ``offset`` in the sequence. Sequence ids
    increase along the curve, with gaps between partitions. A null or empty text yields only the EOS
    token, and duplicate rows are all packed. Ties on the key are broken by ``doc_id``, which also
    spreads heavily duplicated texts across partitions. Spark resamples the partition boundaries on
    every action, so materialize the result before reusing it.
    """
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = worker_encoder(vocabulary.value)
        first_sequence_id = TaskContext.get().partitionId() << 32
        tokens_packed = 0
        for batch in sliced(batches, size_bytes=2 << 20):
            token_ids, doc_offsets = encoder.encode(batch["text"], eos_id)
            sequence_starts = np.arange(
                -tokens_packed % sequence_length, len(token_ids), sequence_length
            )
            split_points = np.union1d(doc_offsets, sequence_starts)
            rows = np.searchsorted(doc_offsets, split_points[:-1], side="right") - 1
            sequence_indices, offsets = np.divmod(
                tokens_packed + split_points[:-1], sequence_length
            )
            tokens_packed += len(token_ids)
            yield (
                batch["doc_id"].take(rows),
                split_points[:-1] - doc_offsets[rows],
                np.diff(split_points),
                from_bytes(
                    token_ids.astype("<u4", copy=False), 4 * split_points, pa.binary()
                ),
                np.diff(doc_offsets)[rows],
                first_sequence_id + sequence_indices,
                offsets,
                batch["key"].take(rows),
            )

    curve_key_udf = make_text_udf(
        spark, lambda texts: [compute_curve_keys(texts)], "key long"
    )
    keyed_docs = docs.select(
        curve_key_udf("text")["key"].alias("key"),
        "doc_id",
        # A tiebreaker that separates even identical rows and, unlike rand(), is stable on task retry.
        F.spark_partition_id().alias("origin"),
        sanitize_text("text").alias("text"),
    )
    partitioned_docs = keyed_docs.repartitionByRange("key", "doc_id", "origin")
    sorted_docs = partitioned_docs.sortWithinPartitions("key", "doc_id", "text")
    return map_batches(sorted_docs, pack_partition, PIECE_FIELDS)


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = END_ID
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``.

    Each row has ``ids``, ``n_tokens`` (before padding) and ``piece_offsets``. A short sequence is
    padded to ``sequence_length``, unless its length is a power of two.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        sequence_length
    )
    padded_ids = F.rpad(
        token_ids, (4 * padded_length).cast("int"), F.lit(pad_id.to_bytes(4, "little"))
    )
    return sequences.select(
        "sequence_id",
        padded_ids.alias("ids"),
        "n_tokens",
        F.col("pieces.offset").alias("piece_offsets"),
    )


def compute_curve_keys(texts: pa.Array) -> np.ndarray:
    """Compute Hilbert keys from a random projection of hashed, square-root-scaled word counts."""
    words = WordBatch.split(pc.ascii_lower(texts))
    buckets = (hash_strings(words.values) % WORD_BUCKETS).astype(np.int64)
    flat_indices = offsets_to_row_indices(words.bounds) * WORD_BUCKETS + buckets
    counts = np.bincount(flat_indices, minlength=len(texts) * WORD_BUCKETS).reshape(
        -1, WORD_BUCKETS
    )
    # Sums of integers are exact, so a retried task sends each document to the same partition.
    vectors = np.rint(4 * np.sqrt(counts))
    random_bits = (
        mix64(np.arange(WORD_BUCKETS * DIMENSIONS, dtype=np.uint64) + GOLDEN_RATIO_64)
        & 1
    )
    projection = 2.0 * random_bits.reshape(WORD_BUCKETS, DIMENSIONS) - 1
    points = (
        vectors
        @ projection
        / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True)).clip(min=1)
    )
    # Coordinates are roughly standard normal. Map them near-uniformly onto the unit interval.
    unit_points = 0.5 + 0.5 * points / np.sqrt(1 + points * points)
    return compute_hilbert_keys(
        (unit_points * (1 << BITS_PER_DIMENSION)).astype(np.int64), BITS_PER_DIMENSION
    )


def compute_hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return each grid cell's Hilbert index (Skilling, "Programming the Hilbert curve", 2004)."""
    axes = cells.T.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
