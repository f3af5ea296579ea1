"""Features, outcomes and word weights shared by the models."""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftloom.functions.money import is_finite_positive, usd_amount
from giftloom.operators.skew import join_skewed
from giftloom.plans.membership import with_in_event
from giftloom.sources.workspace import materialize

PAGE_FEATURES = ("log_goal", "log_length", "in_event")

# Number of hash buckets for words. This bounds model size regardless of corpus size.
NUM_WORD_FEATURES = 2**16
MIN_WORD_WEIGHT = 0.02


def with_page_features(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Filter to fundraisers with a finite, positive goal and add the numeric ``PAGE_FEATURES``."""
    featurized = pages.filter(is_finite_positive(F.col("goal"))).withColumns(
        {
            "log_goal": F.log("goal"),
            "log_length": F.log1p(F.coalesce(F.length("description"), F.lit(0))),
        }
    )
    return with_in_event(featurized, links).withColumn(
        "in_event", F.col("in_event").cast("double")
    )


def log_raised(donations: DataFrame) -> DataFrame:
    """Compute ``log_raised``, ln(1 + dollars), for each ``fund_id`` with donations.

    Negative totals are clamped to zero.
    """
    total_usd = F.greatest(F.sum(usd_amount()), F.lit(0.0))
    return donations.groupBy("fund_id").agg(F.log1p(total_usd).alias("log_raised"))


def is_held_out() -> Column:
    """Return whether a fundraiser is in the 20% holdout set, whose ids end in 0 or 1."""
    return F.right("fund_id", F.lit(1)).isin("0", "1")


def build_word_hasher() -> HashingTF:
    """Build a transformer that hashes ``words`` into the binary feature vector ``slots``."""
    return HashingTF(
        numFeatures=NUM_WORD_FEATURES, binary=True, inputCol="words", outputCol="slots"
    )


def active_feature_indices() -> Column:
    """Return the array of nonzero indices in the output vector of :func:`build_word_hasher`."""
    return F.unwrap_udt("slots")["indices"]


def build_feature_weighter(weights: np.ndarray) -> ElementwiseProduct:
    """Build a transformer that scales ``slots`` into the vector ``weighted``.

    Weights are floored at ``MIN_WORD_WEIGHT`` so that no word is zeroed out.
    """
    scaling_vector = Vectors.dense(weights.clip(min=MIN_WORD_WEIGHT))
    return ElementwiseProduct(
        scalingVec=scaling_vector, inputCol="slots", outputCol="weighted"
    )


def fit_word_featurizer(training_df: DataFrame, label_col: str) -> PipelineModel:
    """Fit a pipeline that hashes ``words`` into ``weighted``, scaled by association with the label.

    A feature has weight 0.5 when its likelihood-ratio statistic is twice the number of classes
    (Akaike information criterion). This downweights names and boilerplate without dropping any
    words.
    """
    class_sizes = materialize(
        training_df.groupBy(label_col).agg(F.count("*").alias("label_size"))
    )
    row_count, class_count = class_sizes.agg(F.sum("label_size"), F.count("*")).first()
    hashed = (
        build_word_hasher()
        .transform(training_df)
        .select(label_col, F.explode(active_feature_indices()).alias("slot"))
    )
    feature_counts = join_skewed(
        hashed.groupBy("slot", label_col).count(), class_sizes, [label_col]
    )

    observed, total = F.col("count"), F.sum("count")
    log_likelihood = F.sum(observed * F.log(observed / F.col("label_size")))
    odds = ((log_likelihood - total * F.log(total / row_count)) / class_count) ** 4
    weight_table = (
        feature_counts.groupBy("slot")
        .agg((odds / (1 + odds)).alias("weight"))
        .toArrow()
    )
    weights = np.zeros(NUM_WORD_FEATURES)
    weights[weight_table["slot"].to_numpy()] = weight_table["weight"].to_numpy()
    return PipelineModel([build_word_hasher(), build_feature_weighter(weights)])
