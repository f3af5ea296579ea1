"""Score documents with an attention model trained on the corpus itself.

Training is data-parallel and runs for one epoch, with documents split into rounds of increasing
size. In each round, every task trains a model replica on its own partition and Spark aggregates
the updates (McMahan et al., "Communication-efficient learning of deep networks from decentralized
data", 2017). The small early rounds bring the replicas close enough for weight averaging to work
well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftloom.llm.arrays import WordBatch, to_byte_buffer, to_list_array, from_bytes
from giftloom.llm.attention import Architecture, CausalAttention, Windows
from giftloom.llm.subwords import SubwordEncoder, read_vocabulary, worker_encoder
from giftloom.llm.tasks import (
    Columns,
    make_column_udf,
    map_batches,
    sliced,
    make_text_udf,
)
from giftloom.llm.unigrams import unigram_scores
from giftloom.operators.skew import join_skewed
from giftloom.sources.tables import write_table
from giftloom.sources.workspace import materialize, create_scratch_folder

# Cumulative fraction of training documents processed by the end of each round.
ROUND_END_FRACTIONS = (1 / 64, 1 / 16, 1 / 4, 1)
DEFAULT_ARCHITECTURE = Architecture()

_NUM_HASH_BUCKETS = 1 << 20
_BLOCK_SIZE = 16


def score_documents(
    docs: DataFrame,
    held_out: Column,
    vocabulary_path: str | None = None,
    architecture: Architecture = DEFAULT_ARCHITECTURE,
) -> DataFrame:
    """Train on the rows that are not ``held_out``, then score the full text of every row.

    Returns ``doc_id``, ``held_out``, the columns of :func:`unigram_scores`, the model's log10
    probability ``score``, and the number of tokens scored, ``n_subwords``. The model input is the
    ASCII-lowercased words, each prefixed with a space, followed by an end-of-sequence (EOS) token.
    A null or empty text is encoded as EOS alone. Duplicate rows are each counted and scored. If
    there are no training rows, the model stays untrained.
    """
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    eos_id = SubwordEncoder(vocabulary.value).size
    id_dtype = np.min_scalar_type(eos_id)

    def encode(texts: pa.Array) -> Columns:
        words = WordBatch.split(pc.ascii_lower(texts))
        prefixed_words = pc.binary_replace_slice(words.values, 0, 0, " ")
        normalized = pc.binary_join(to_list_array(prefixed_words, words.bounds), "")
        ids, offsets = worker_encoder(vocabulary.value).encode(normalized, eos_id)
        return [
            from_bytes(ids.astype(id_dtype), id_dtype.itemsize * offsets, pa.binary())
        ]

    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest")
    hashed = docs.select(
        "doc_id", held_out.eqNullSafe(True).alias("held_out"), "text", digest
    )
    ids = make_text_udf(spark, encode, "ids binary", 2 << 20)("text")["ids"].alias(
        "ids"
    )
    # Partition by round so that training reads each document only once.
    ids_path = f"{create_scratch_folder(spark)}/ids"
    encoded = write_table(
        hashed.select("digest", ids, _assign_training_round()), ids_path, ["round"]
    )
    model = CausalAttention.untrained(architecture, eos_id + 1, eos_id)
    for round_idx in range(len(ROUND_END_FRACTIONS)):
        model = train_round(model, encoded.filter(F.col("round") == round_idx))
    scores = materialize(_score_by_digest(model, encoded))
    joined = join_skewed(
        unigram_scores(hashed), scores, ["digest"], "left", key_counts=scores
    )
    return joined.drop("digest", "count")


def train_round(model: CausalAttention, encoded: DataFrame) -> CausalAttention:
    """Train one replica per task, then average weights by token count and sum class counts."""
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(model)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        initial = broadcast_model.value.learner()
        replica = broadcast_model.value.learner()
        num_tokens = replica.learn(_iter_shuffled_minibatches(batches, replica))
        weight_deltas = (replica.weights - initial.weights) * np.float32(num_tokens)
        updates = np.concatenate(
            [[num_tokens], weight_deltas, replica.usage - initial.usage],
            None,
            dtype="f4",
        )
        blocks = np.pad(updates, (0, -len(updates) % _BLOCK_SIZE)).reshape(
            -1, _BLOCK_SIZE
        )
        updated_idx = np.flatnonzero(blocks.any(axis=1))
        yield updated_idx, to_list_array(
            blocks[updated_idx].ravel(), _BLOCK_SIZE * np.arange(len(updated_idx) + 1)
        )

    updates = map_batches(
        encoded.select("ids"), train_partition, "block int, values array<float>"
    )
    sums = [F.sum(F.col("values")[i]) for i in range(_BLOCK_SIZE)]
    updated_idx, *columns = updates.groupBy("block").agg(*sums).toArrow().columns
    broadcast_model.unpersist()

    merged = model.learner()
    blocks = np.zeros(
        ((merged.weights.size + merged.usage.size) // _BLOCK_SIZE + 1, _BLOCK_SIZE)
    )
    blocks[updated_idx.to_numpy()] = np.column_stack(
        [column.to_numpy() for column in columns]
    )
    (num_tokens,), weight_deltas, usage_deltas = np.split(
        blocks.ravel(), [1, 1 + merged.weights.size]
    )
    weights = merged.weights + weight_deltas / max(num_tokens, 1)
    usage = merged.usage + usage_deltas[: merged.usage.size].reshape(merged.usage.shape)
    return CausalAttention(
        model.shape, model.start_id, weights.astype("f4"), usage.astype("f4")
    )


def _assign_training_round() -> Column:
    """Assign each row to a training round by hashing ``doc_id``. Held-out rows get -1."""
    uniform_hash = (
        F.pmod(F.xxhash64("doc_id"), F.lit(_NUM_HASH_BUCKETS)) / _NUM_HASH_BUCKETS
    )
    round_idx = sum((uniform_hash >= end).cast("int") for end in ROUND_END_FRACTIONS)
    return F.when(F.col("held_out"), -1).otherwise(round_idx).alias("round")


def _score_by_digest(model: CausalAttention, encoded: DataFrame) -> DataFrame:
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(model)

    def score_batch(packed_ids: pa.Array) -> Columns:
        ids, offsets = _unpack_token_ids(packed_ids, broadcast_model.value)
        return broadcast_model.value.log10_probabilities(ids, offsets), np.diff(offsets)

    scored = make_column_udf(
        encoded.sparkSession, score_batch, "score double, n_subwords long"
    )("ids")
    return (
        encoded.select("digest", scored.alias("scored"))
        .groupBy("digest")
        .agg(
            F.max("scored.score").alias("score"),
            F.max("scored.n_subwords").alias("n_subwords"),
            F.count("*").alias("count"),
        )
    )


def _iter_shuffled_minibatches(
    batches: Iterator[pa.RecordBatch], model: CausalAttention
) -> Iterator[Windows]:
    rng = np.random.default_rng(0)
    for batch in sliced(batches, "ids"):
        windows = model.windows(*_unpack_token_ids(batch["ids"], model))
        yield from windows.steps(rng.permutation(len(windows.ids)))


def _unpack_token_ids(
    packed_ids: pa.Array, model: CausalAttention
) -> tuple[np.ndarray, np.ndarray]:
    (data, offsets), id_dtype = to_byte_buffer(packed_ids), np.min_scalar_type(
        model.start_id
    )
    return data.view(id_dtype), offsets // id_dtype.itemsize
