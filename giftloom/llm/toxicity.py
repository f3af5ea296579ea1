"""Toxicity scoring with two Kneser-Ney models, one for toxic and one for non-toxic documents.

Both are bigram models over subwords: each word's four- and six-byte prefixes followed by the full
word, so unseen forms of a known word still carry signal. Both discount the same pooled counts and
differ only in how each count is weighted by class. An n-gram too rare to show a significant class
difference falls back to the weights of its last subword, and an equally rare subword is weighted
evenly. Rare n-grams are thus smoothed alike in both models and add no noise to the likelihood ratio.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftloom.llm.arrays import (
    WordBatch,
    to_byte_buffer,
    lengths_to_offsets,
    find_sorted_indices,
    hash_spans,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
)
from giftloom.llm.documents import sample_training_data
from giftloom.llm.tasks import (
    Columns,
    map_batches,
    sanitize_text,
    sliced,
    make_text_udf,
)
from giftloom.sources.workspace import materialize

TRAINING_BYTES_PER_CLASS = 16 << 20
STEM_BYTES = (4, 6)
DISCOUNT = 0.75
# N-grams below this document frequency are pruned, and their counts go to the backoff mass.
MIN_DOCUMENTS = 3
# An n-gram is discriminative if a likelihood-ratio test at p = 0.01 shows that it shifts the class
# odds by more than this factor. Large samples contain near-duplicates, so they need more evidence.
MIN_ODDS_RATIO = 3
MIN_EVIDENCE = 6.6

_START, _ANY_CONTEXT = 0, 1


@dataclass(frozen=True)
class ToxicityModel:
    """Two interpolated bigram models. In each table, column 0 is non-toxic and column 1 is toxic.

    Subword (piece) tables have an extra last row for out-of-vocabulary subwords. Each bigram key in
    ``pairs`` packs the row indices of its context and its subword.
    """

    pieces: np.ndarray
    piece_shares: np.ndarray
    backoff_shares: np.ndarray
    pairs: np.ndarray
    pair_shares: np.ndarray
    slope: float = 0.0
    intercept: float = 0.0

    def probabilities(
        self, context_ids: np.ndarray, subword_ids: np.ndarray
    ) -> np.ndarray:
        """Return P(subword | context) for each class, given row indices into the subword tables."""
        probs = self.backoff_shares[context_ids] * self.piece_shares[subword_ids]
        indices = find_sorted_indices(self.pairs, context_ids << 32 | subword_ids)
        probs[indices >= 0] += self.pair_shares[indices[indices >= 0]]
        return probs

    def mean_log_ratios(self, texts: pa.Array) -> np.ndarray:
        """Return each text's toxic to non-toxic log-likelihood ratio, averaged over its subwords."""
        hashes, offsets = _hash_subwords(texts)
        subword_ids = _map_distinct(
            hashes, lambda unique_hashes: _rows(self.pieces, unique_hashes)
        )
        start_id = _rows(self.pieces, np.array([_START]))[0]

        def compute_log_ratios(bigram_keys: np.ndarray) -> np.ndarray:
            probs = self.probabilities(bigram_keys >> 32, bigram_keys & 0xFFFFFFFF)
            return np.log(probs[:, 1] / probs[:, 0])

        log_ratios = _map_distinct(
            _lag_within_rows(subword_ids, offsets, start_id) << 32 | subword_ids,
            compute_log_ratios,
        )
        return row_sums(log_ratios, offsets) / np.diff(offsets).clip(min=1)

    def scores(self, texts: pa.Array) -> np.ndarray:
        return _sigmoid(self.slope * self.mean_log_ratios(texts) + self.intercept)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, bytes_per_class: int = TRAINING_BYTES_PER_CLASS
) -> ToxicityModel:
    """Train a model on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Samples ``bytes_per_class`` of distinct, untruncated texts per class to bound the model size.
    Each n-gram is counted once per text, and a text with both labels counts toward both classes.
    With no examples, every score is 0.5. With one class, all scores are equal and favor that class.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        F.col("toxic").isin(0, 1)
    )
    raw_sample = sample_training_data(docs, "toxic", bytes_per_class, valid_labels)
    sample = materialize(raw_sample.withColumn("text", sanitize_text("text")))
    schema = "context long, piece long, documents long, toxic long"
    counts = materialize(
        map_batches(sample, _count_ngrams, schema)
        .groupBy("context", "piece")
        .agg(F.sum("documents").alias("documents"), F.sum("toxic").alias("toxic"))
    )
    min_evidence = max(MIN_EVIDENCE, sample.filter("toxic = 1").count() ** 0.5 / 2)
    return _calibrate_model(_estimate_model(counts, min_evidence), sample)


def predict_toxicity(
    spark: SparkSession, model: ToxicityModel, text: Column | str
) -> Column:
    """Return the probability that each text is toxic. Null or wordless texts get a log ratio of 0."""
    broadcast_model = spark.sparkContext.broadcast(model)
    return make_text_udf(
        spark, lambda texts: [broadcast_model.value.scores(texts)], "p double"
    )(text)["p"]


def _hash_subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word's proper prefixes of ``STEM_BYTES`` bytes, followed by the full word."""
    words = WordBatch.plain(texts)
    data, byte_offsets = to_byte_buffer(words.values)
    subword_offsets = lengths_to_offsets(
        np.searchsorted(STEM_BYTES, np.diff(byte_offsets)) + 1
    )
    lengths = np.append(STEM_BYTES, 0)[concat_ranges(0, np.diff(subword_offsets))]
    lengths[subword_offsets[1:] - 1] = np.diff(byte_offsets)
    hashes = hash_spans(
        data, byte_offsets[offsets_to_row_indices(subword_offsets)], lengths
    )
    return hashes.view(np.int64), subword_offsets[words.bounds]


def _lag_within_rows(
    values: np.ndarray, offsets: np.ndarray, fill_value: int
) -> np.ndarray:
    shifted = np.roll(values, 1)
    shifted[offsets[:-1][np.diff(offsets) > 0]] = fill_value
    return shifted


def _map_distinct(
    values: np.ndarray, func: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    encoded = pa.array(values).dictionary_encode()
    unique_values, inverse = np.unique(
        encoded.dictionary.to_numpy(), return_inverse=True
    )
    return func(unique_values)[inverse][encoded.indices.to_numpy()]


def _rows(vocabulary: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return find_sorted_indices(vocabulary, hashes) % (len(vocabulary) + 1)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in sliced(batches):
        hashes, offsets = _hash_subwords(batch["text"])
        row_indices = offsets_to_row_indices(offsets)
        occurrences = {
            "piece": hashes,
            "row": row_indices,
            "toxic": batch["toxic"].take(row_indices),
        }
        for contexts in (
            _lag_within_rows(hashes, offsets, _START),
            np.full(len(hashes), _ANY_CONTEXT),
        ):
            table = pa.table({"context": contexts, **occurrences})
            deduplicated = table.group_by(
                table.column_names, use_threads=False
            ).aggregate([])
            counts = deduplicated.group_by(
                ["context", "piece"], use_threads=False
            ).aggregate([("toxic", "count"), ("toxic", "sum")])
            column_names = "context", "piece", "toxic_count", "toxic_sum"
            yield [counts[name].to_numpy() for name in column_names]


def _estimate_model(counts: DataFrame, min_evidence: float) -> ToxicityModel:
    is_unigram = F.col("context") == _ANY_CONTEXT
    is_frequent = F.col("documents") >= MIN_DOCUMENTS
    bigrams = counts.filter(~is_unigram)
    count_dfs = [
        counts.filter(is_unigram).drop("context"),
        bigrams.select("piece", F.lit(1).alias("continued")),
        bigrams.select(
            F.col("context").alias("piece"), F.col("documents").alias("followed")
        ),
    ]
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("documents", "toxic", "continued", "followed")
    ]
    combined_counts = (
        count_dfs[0].unionByName(count_dfs[1], True).unionByName(count_dfs[2], True)
    )
    totals = combined_counts.agg(*sum_exprs).fillna(0).first()
    unigrams = combined_counts.groupBy("piece").agg(*sum_exprs).fillna(0)
    unigrams = _collect_numpy_columns(
        unigrams.filter(is_frequent | (F.col("piece") == _START)), "piece"
    )
    frequent_bigrams = _collect_numpy_columns(
        bigrams.filter(is_frequent), "context", "piece"
    )

    # The last row represents all out-of-vocabulary subwords. As a context, it always backs off.
    toxic_share = (totals["toxic"] + 0.5) / (totals["documents"] + 1)
    compute_lifts = partial(_compute_class_lifts, toxic_share, min_evidence)
    unigram_lifts = np.vstack([compute_lifts(unigrams, 1.0), [1.0, 1.0]])
    oov_count = totals["continued"] - unigrams["continued"].sum()
    continuation_counts = (np.append(unigrams["continued"], oov_count) + 0.5)[
        :, None
    ] * unigram_lifts

    context_ids, subword_ids = (
        _rows(unigrams["piece"], frequent_bigrams[name])
        for name in ("context", "piece")
    )
    discounted_counts = frequent_bigrams["documents"] - DISCOUNT
    class_counts = discounted_counts[:, None] * compute_lifts(
        frequent_bigrams, unigram_lifts[subword_ids]
    )
    backoff_mass = np.append(unigrams["followed"], 0).clip(min=1).astype(float)
    np.subtract.at(backoff_mass, context_ids, discounted_counts)
    context_totals = np.column_stack([backoff_mass, backoff_mass])
    np.add.at(context_totals, context_ids, class_counts)
    return ToxicityModel(
        pieces=unigrams["piece"],
        piece_shares=continuation_counts / continuation_counts.sum(axis=0),
        backoff_shares=backoff_mass[:, None] / context_totals,
        pairs=context_ids << 32 | subword_ids,
        pair_shares=class_counts / context_totals[context_ids],
    )


def _collect_numpy_columns(df: DataFrame, *order_by: str) -> dict[str, np.ndarray]:
    table = df.toArrow().sort_by([(name, "ascending") for name in order_by])
    return {name: table[name].to_numpy() for name in table.column_names}


def _compute_class_lifts(
    toxic_share: float,
    min_evidence: float,
    counts: dict[str, np.ndarray],
    fallback: np.ndarray | float,
) -> np.ndarray:
    """Return each n-gram's smoothed lift over the class priors, or ``fallback`` if not significant."""
    observed = np.column_stack([counts["documents"] - counts["toxic"], counts["toxic"]])
    priors = np.array([1 - toxic_share, toxic_share])
    doc_counts = counts["documents"].clip(min=1)
    odds_bounds = priors[1] / priors[0] * np.array([1 / MIN_ODDS_RATIO, MIN_ODDS_RATIO])
    expected_rate = (counts["toxic"] / doc_counts).clip(
        *odds_bounds / (1 + odds_bounds)
    )
    expected = doc_counts[:, None] * np.column_stack([1 - expected_rate, expected_rate])
    g_statistic = 2 * (observed * np.log(observed.clip(min=1) / expected)).sum(axis=1)
    lifts = (observed / priors + 1) / (doc_counts[:, None] + 1)
    return np.where(g_statistic[:, None] >= min_evidence, lifts, fallback)


def _calibrate_model(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    """Apply Platt scaling: fit a sigmoid from log ratios to smoothed labels with Newton's method."""
    spark = sample.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    log_ratio_udf = make_text_udf(
        spark, lambda texts: [broadcast_model.value.mean_log_ratios(texts)], "r double"
    )
    examples = _collect_numpy_columns(
        sample.select(log_ratio_udf("text")["r"].alias("ratio"), "toxic"),
        "ratio",
        "toxic",
    )
    broadcast_model.unpersist()
    num_toxic = examples["toxic"].sum()
    num_non_toxic = (1 - examples["toxic"]).sum()
    targets = np.where(
        examples["toxic"], (num_toxic + 1) / (num_toxic + 2), 1 / (num_non_toxic + 2)
    )
    features, weights = np.column_stack(
        [examples["ratio"], np.ones(len(targets))]
    ), np.zeros(2)

    def log_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (np.logaddexp(0, logits) - targets * logits).sum()

    for _ in range(100):
        probs = _sigmoid(features @ weights)
        hessian = features.T * (probs * (1 - probs)) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (targets - probs))
        weights = min(
            (weights + step / 4**exponent for exponent in range(8)), key=log_loss
        )
        if np.abs(step).max() < 1e-6:
            break
    return replace(model, slope=weights[0], intercept=weights[1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
