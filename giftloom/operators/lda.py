"""Online latent Dirichlet allocation (Hoffman et al., NIPS 2010), vectorized over documents.

The E-step dominates the runtime, taking up to thousands of small iterations per document.
``LDA.fit`` runs it one document at a time. Here each task updates hundreds of documents at once,
and Spark sums their sufficient statistics by word. The updates, convergence criterion and random
draws match ``LDA.fit``, so the same seed produces the same model.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.linalg import DenseMatrix
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftloom.session import held_setting
from giftloom.sources.workspace import materialize, release, create_scratch_folder

# A document has converged once the mean absolute change in its topic weights is at most this.
CONVERGENCE_TOLERANCE = 1e-3
# A block of this many words fits in the CPU cache.
BLOCK_WORDS = 10_000
LEAST_TASK_DOCUMENTS = 1_000
MAX_DOCUMENTS_PER_TASK = 50_000

# Spark sizes scan tasks by bytes, which is a poor predictor of document processing time.
_FILE_COST = "spark.sql.files.openCostInBytes"
_ONE_FILE_PER_TASK = "1t"

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fit_online_lda(lda: LDA, documents: DataFrame) -> LocalLDAModel:
    """Fit the same model as ``lda.fit(documents)``, for sparse vectors and a fixed document prior.

    ``documents`` is read several times and needs a stable row order, so it should be materialized.
    """
    if lda.getOptimizer() != "online" or lda.getOptimizeDocConcentration():
        raise ValueError(
            "Only the online optimizer with a fixed document prior is supported"
        )
    spark = documents.sparkSession
    initial_model = lda.copy().setMaxIter(0).fit(documents.limit(1))
    topics = initial_model.topicsMatrix().toArray()
    alpha = initial_model.estimatedDocConcentration().toArray()

    document_count = documents.count()
    scale = document_count / ceil(lda.getSubsamplingRate() * document_count)
    sampled, initial_gammas = _sample_minibatches(lda, documents)
    # Hash the id, or Spark may reuse the join's shuffle and then coalesce its partitions.
    shuffled = sampled.repartition(
        _task_count(spark, document_count), F.xxhash64("document")
    )
    corpus = materialize(
        shuffled.sortWithinPartitions(F.size("words"), "document").drop("document")
    )
    for iteration, initial_gamma in enumerate(initial_gammas):
        minibatch = corpus.withColumn("copies", F.col("copies")[iteration]).filter(
            "copies > 0"
        )
        with held_setting(spark, _FILE_COST, _ONE_FILE_PER_TASK):
            stats = _aggregate_sufficient_stats(minibatch, topics, alpha, initial_gamma)
        if stats is not None:
            learning_rate = (
                lda.getLearningOffset() + iteration + 1
            ) ** -lda.getLearningDecay()
            target = scale * stats + lda.getTopicConcentration()
            topics = (1 - learning_rate) * topics + learning_rate * target
    release(corpus)
    model = _with_topics(spark, initial_model, topics)
    return model.copy({model.maxIter: lda.getMaxIter()})


def _task_count(spark: SparkSession, document_count: int) -> int:
    """Return a task count that caps task size and, given enough data, loads all cores evenly."""
    cores = spark.sparkContext.defaultParallelism
    waves = ceil(document_count / (cores * MAX_DOCUMENTS_PER_TASK))
    return min(cores * waves, ceil(document_count / LEAST_TASK_DOCUMENTS))


def _sample_minibatches(
    lda: LDA, documents: DataFrame
) -> tuple[DataFrame, list[np.ndarray]]:
    """Return the sampled documents and each iteration's initial topic weights.

    ``copies`` holds a document's sample count per iteration. Sampling depends on the input
    partitioning, so doing it up front allows the documents to be repartitioned afterwards.
    """
    spark = documents.sparkSession
    vector = F.unwrap_udt(lda.getFeaturesCol())
    indexed = documents.select(
        F.monotonically_increasing_id().alias("document"),
        F.spark_partition_id().alias("partition"),
        vector["indices"].alias("words"),
        vector["values"].alias("weights"),
    )
    ids = indexed.select("document")
    partitions = documents.rdd.getNumPartitions()
    rng = spark._jvm.java.util.Random(lda.getSeed())
    # Skip the first seed, which was used to initialize the topics.
    rng.nextLong()
    samples = ids.limit(0).withColumn("pass", F.lit(0))
    gammas = []
    for _ in range(lda.getMaxIter()):
        sample = ids.sample(True, lda.getSubsamplingRate(), rng.nextLong())
        if not sample.isEmpty():
            samples = samples.union(sample.withColumn("pass", F.lit(len(gammas))))
            gammas.append(
                _init_topic_weights(spark, rng.nextLong(), partitions, lda.getK())
            )
    copies = F.array(*(F.count_if(F.col("pass") == i) for i in range(len(gammas))))
    sample_counts = (
        samples.repartition("document").groupBy("document").agg(copies.alias("copies"))
    )
    return indexed.join(sample_counts.hint("merge"), "document"), gammas


def _init_topic_weights(
    spark: SparkSession, seed: int, partitions: int, topic_count: int
) -> np.ndarray:
    """Draw the near-uniform initial topic weights (gamma) for each partition's documents."""
    distributions = spark._jvm.breeze.stats.distributions
    mersenne_twister = spark._jvm.org.apache.commons.math3.random.MersenneTwister
    samplers = (
        distributions.Gamma(
            100.0, 0.01, distributions.RandBasis(mersenne_twister(seed + partition))
        )
        for partition in range(partitions)
    )
    return np.array(
        [[sampler.draw() for _ in range(topic_count)] for sampler in samplers]
    )


def _with_topics(
    spark: SparkSession, model: LocalLDAModel, topics: np.ndarray
) -> LocalLDAModel:
    """Copy a model with a new topics matrix, which can only be set by rewriting the saved model."""
    path = f"{create_scratch_folder(spark)}/model"
    model.save(path)
    saved = spark.read.parquet(f"{path}/data")
    fields = saved.drop("topicsMatrix").first().asDict()
    fields["topicsMatrix"] = DenseMatrix(*topics.shape, topics.ravel("F"))
    updated = spark.createDataFrame(
        spark.sparkContext.parallelize([fields], 1), saved.schema
    )
    updated.write.parquet(f"{path}/data", "overwrite")
    return LocalLDAModel.load(path)


def _aggregate_sufficient_stats(
    documents: DataFrame,
    topics: np.ndarray,
    alpha: np.ndarray,
    initial_gamma: np.ndarray,
) -> np.ndarray | None:
    """Return the word-by-topic sufficient statistics, or None if all documents are empty."""
    sc = documents.sparkSession.sparkContext
    beta_bc = sc.broadcast(np.ascontiguousarray(_exp_dirichlet_expectation(topics.T).T))
    topic_cols = [f"topic_{i}" for i in range(len(alpha))]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(beta_bc.value.shape[::-1])
        seen = np.zeros(len(beta_bc.value), bool)
        for batch in batches:
            for words, stats in _iter_sufficient_stats(
                batch, beta_bc.value, alpha, initial_gamma
            ):
                seen[words] = True
                for total, topic_stats in zip(totals, stats, strict=True):
                    np.add.at(total, words, topic_stats)
        yield pa.record_batch(
            [np.flatnonzero(seen), *totals[:, seen]], ["word", *topic_cols]
        )

    schema = ", ".join(["word long", *(f"{name} double" for name in topic_cols)])
    try:
        summed = (
            documents.mapInArrow(sum_partition, schema)
            .groupBy("word")
            .sum(*topic_cols)
            .toArrow()
        )
    finally:
        beta_bc.destroy()
    words, *sums = (column.to_numpy() for column in summed.columns)
    stats = np.zeros_like(topics)
    stats[words] = np.column_stack(sums)
    return stats if len(words) else None


def _iter_sufficient_stats(
    batch: pa.RecordBatch,
    exp_elog_beta: np.ndarray,
    alpha: np.ndarray,
    initial_gamma: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word ids and their per-topic sufficient statistics as documents converge.

    Documents of similar length share a padded block. Unconverged documents are regrouped so that
    they don't delay the rest.
    """
    copies = batch["copies"].to_numpy()
    offsets = batch["words"].offsets.to_numpy()
    starts = offsets - offsets[0]
    lengths = np.diff(offsets)
    all_words, all_weights = (
        batch[name].flatten().to_numpy() for name in ("words", "weights")
    )
    gamma = initial_gamma[batch["partition"].to_numpy()]
    pending = np.argsort(-lengths, kind="stable")
    converged = lengths == 0
    while len(pending := pending[~converged[pending]]):
        remaining = pending
        while len(remaining):
            positions = np.arange(lengths[remaining[0]])
            rows, remaining = np.split(
                remaining, [max(BLOCK_WORDS // len(positions), 1)]
            )
            word_mask = positions < lengths[rows, None]
            indices = starts[rows, None] + positions * word_mask
            words = all_words[indices]
            weights = all_weights[indices] * word_mask
            block = np.ascontiguousarray(
                exp_elog_beta.take(words, axis=0).transpose(0, 2, 1)
            )
            gamma[rows], done = _refine_topic_weights(
                block, weights, gamma[rows], alpha
            )
            converged[rows] = done

            block = block[done]
            exp_elog_theta = _exp_dirichlet_expectation(gamma[rows[done]])
            ratios = (
                _word_weight_ratios(block, weights[done], exp_elog_theta)
                * copies[rows[done], None]
            )
            stats = block.transpose(1, 0, 2) * exp_elog_theta.T[:, :, None] * ratios
            yield words[done].ravel(), stats.reshape(len(alpha), -1)


def _refine_topic_weights(
    exp_elog_beta: np.ndarray, weights: np.ndarray, gamma: np.ndarray, alpha: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Update ``gamma`` until at least 25% of documents converge; return it and a converged mask."""
    converged = np.zeros(len(gamma), bool)
    while 4 * np.count_nonzero(converged) < len(converged):
        exp_elog_theta = _exp_dirichlet_expectation(gamma)
        new_gamma = (
            alpha
            + exp_elog_theta
            * (
                exp_elog_beta
                @ _word_weight_ratios(exp_elog_beta, weights, exp_elog_theta)[
                    :, :, None
                ]
            )[..., 0]
        )
        new_gamma[converged] = gamma[converged]
        converged = np.einsum(
            "dt->d", np.abs(new_gamma - gamma)
        ) <= CONVERGENCE_TOLERANCE * len(alpha)
        gamma = new_gamma
    return gamma, converged


def _word_weight_ratios(
    exp_elog_beta: np.ndarray, weights: np.ndarray, exp_elog_theta: np.ndarray
) -> np.ndarray:
    """Divide each word's weight by its phi normalizer, adding an epsilon in case of underflow."""
    phi_norm = (exp_elog_theta[:, None] @ exp_elog_beta)[:, 0]
    phi_norm += 1e-100
    return np.divide(weights, phi_norm, out=phi_norm)


def _exp_dirichlet_expectation(concentration: np.ndarray) -> np.ndarray:
    """Compute exp(E[log X]) for X ~ Dirichlet(row), for each row of ``concentration``."""
    exp_psi = _exp_digamma(
        np.column_stack([concentration, np.einsum("dt->d", concentration)])
    )
    return exp_psi[:, :-1] / exp_psi[:, -1:]


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Compute exp(digamma(x)) for x > 0.

    Evaluates the asymptotic series at x + 6, then subtracts six recurrence terms, summed in pairs.
    """
    shifted, product = x + 6, x * (x + 5)
    recurrence = (2 * x + 5) * (
        1 / product + (2 * product + 10) / ((product + 4) * (product + 6))
    )
    inverse = 1 / shifted
    inverse_sq, series = inverse * inverse, 0.0
    for coefficient in (691 / 32760, -1 / 132, 1 / 240, -1 / 252, 1 / 120, -1 / 12):
        series += coefficient
        series *= inverse_sq
    # Match MLlib's digamma, which is up to 3e-9 too low, affecting topic proportions' sixth digit.
    mllib_x_sq = np.square(np.maximum(x, 49 + x - np.floor(x)))
    return shifted * np.exp(
        series - 0.5 * inverse - recurrence - (1 / 60) / (mllib_x_sq * mllib_x_sq)
    )
