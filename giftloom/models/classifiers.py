"""Classifiers for goal success, category and event membership.

Each job fits on the training split, saves its model, scores every row with the reloaded model and
writes holdout metrics alongside it. Categories and words use feature hashing, so none are dropped,
unseen values need no special handling, and model size doesn't grow with the data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftloom.functions.money import is_finite
from giftloom.functions.words import words_of
from giftloom.models.features import (
    PAGE_FEATURES,
    NUM_WORD_FEATURES,
    is_held_out,
    fit_word_featurizer,
    with_page_features,
)
from giftloom.plans.dataset import Dataset
from giftloom.plans.membership import with_in_event
from giftloom.sources.json_log import utc_now, write_json_log
from giftloom.sources.tables import observe_metrics
from giftloom.sources.workspace import materialize, resolve_output_folder, publish

NUM_HASHED_PAGE_FEATURES = 2**12

# Precision of the Gaussian prior on logistic regression weights. Its effect shrinks with more data.
L2_PENALTY = 5.0
MAX_ITERATIONS = 200

# Total Naive Bayes smoothing pseudocount per class, split evenly across the hash buckets.
SMOOTHING_PSEUDOCOUNT = 1000


def _is_training(label_col: str) -> Column:
    return ~F.col("held_out") & F.isnotnull(label_col)


def _materialize_examples(examples: DataFrame, label_col: str) -> tuple[DataFrame, int]:
    """Return the materialized examples with ``held_out`` added, and the training row count."""
    examples, observation = observe_metrics(
        examples.withColumn("held_out", is_held_out()),
        training=F.count_if(_is_training(label_col)),
    )
    return materialize(examples), observation.get["training"]


def _materialize_features(
    examples: DataFrame, featurizer: Transformer, label_col: str
) -> DataFrame:
    """Materialize the featurizer's last output column for reuse in training and scoring."""
    featurized = featurizer.transform(examples)
    return materialize(
        featurized.select("fund_id", "held_out", label_col, featurized.columns[-1])
    )


def _save_and_score(
    stages: Sequence[Transformer], features: DataFrame, folder: str
) -> DataFrame:
    """Save the stages as a pipeline, then score with the reloaded stages after the featurizer."""
    PipelineModel(list(stages)).write().overwrite().save(f"{folder}/model")
    saved_model = PipelineModel.load(f"{folder}/model")
    return PipelineModel(saved_model.stages[1:]).transform(features)


def _write_quality_report(spark: SparkSession, folder: str, **metrics: object) -> None:
    write_json_log(
        spark, f"{folder}/quality.json", {"created_at": utc_now(), **metrics}
    )


def _with_words(texts: DataFrame, *columns: str) -> DataFrame:
    words = F.array_distinct(words_of("title", "description"))
    return texts.select("fund_id", *columns, words.alias("words"))


def _build_naive_bayes() -> NaiveBayes:
    return NaiveBayes(
        featuresCol="weighted", smoothing=SMOOTHING_PSEUDOCOUNT / NUM_WORD_FEATURES
    )


def _predict_binary_label(
    examples: DataFrame,
    label_col: str,
    fit_featurizer: Callable[[DataFrame], Transformer],
    folder: str,
) -> DataFrame:
    """Predict each example's positive-class ``probability`` with logistic regression.

    The probability defaults to 0.5 if there are no training rows. ``fit_featurizer`` takes the
    training rows and returns the stage that adds ``features``.
    """
    examples, training_count = _materialize_examples(examples, label_col)
    probability, iterations = F.lit(0.5), 0
    if training_count:
        featurizer = fit_featurizer(examples.filter(_is_training(label_col)))
        features = _materialize_features(examples, featurizer, label_col)
        regression = LogisticRegression(
            family="binomial",
            regParam=L2_PENALTY / training_count,
            standardization=False,
            maxIter=MAX_ITERATIONS,
        )
        training_df = features.filter(_is_training(label_col))
        model = regression.fit(
            training_df.withColumn("label", F.col(label_col).cast("double"))
        )
        examples = _save_and_score([featurizer, model], features, folder)
        probability = vector_to_array("probability")[1]
        iterations = model.summary.totalIterations

    predictions = examples.select(
        "fund_id", "held_out", label_col, probability.alias("probability")
    )
    scores = publish(predictions, folder, "scores")
    metrics = _evaluate_ranking(scores, label_col) | {
        "converged": iterations < MAX_ITERATIONS
    }
    _write_quality_report(
        scores.sparkSession, folder, training_rows=training_count, **metrics
    )
    return scores


def _evaluate_ranking(scores: DataFrame, label_col: str) -> dict[str, object]:
    holdout_df = scores.filter("held_out").withColumn(
        "label", F.col(label_col).cast("double")
    )
    row_count, positive_count = holdout_df.agg(
        F.count("*"), F.count_if(label_col)
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc = evaluator.evaluate(holdout_df) if 0 < positive_count < row_count else None
    return {
        "held_out_rows": row_count,
        "held_out_positives": positive_count,
        "area_under_roc": auc,
    }


def predict_goal_success(pages: DataFrame, links: DataFrame, folder: str) -> DataFrame:
    """Predict each fundraiser's probability of meeting its goal.

    To avoid target leakage, no feature reveals the amount raised.
    """
    feature_cols = [*PAGE_FEATURES, "tag", "state"]
    met_goal = (F.col("progress") >= F.col("goal")).alias("met_goal")
    valid_pages = with_page_features(pages.filter(is_finite(F.col("progress"))), links)
    hasher = FeatureHasher(
        inputCols=feature_cols,
        outputCol="features",
        numFeatures=NUM_HASHED_PAGE_FEATURES,
    )
    examples = valid_pages.select("fund_id", met_goal, *feature_cols)
    return _predict_binary_label(examples, "met_goal", lambda _: hasher, folder)


def predict_listing(texts: DataFrame, links: DataFrame, folder: str) -> DataFrame:
    """Predict each fundraiser's probability of being on an event list, using only its text.

    Naive Bayes trains in one pass, and logistic regression calibrates its two log-likelihoods.
    """

    def fit_featurizer(training_df: DataFrame) -> Transformer:
        word_featurizer = fit_word_featurizer(training_df, "in_event")
        labelled = word_featurizer.transform(training_df).withColumn(
            "label", F.col("in_event").cast("double")
        )
        output_params = {
            "rawPredictionCol": "features",
            "probabilityCol": "",
            "predictionCol": "",
        }
        return PipelineModel(
            [
                word_featurizer,
                _build_naive_bayes().setParams(**output_params).fit(labelled),
            ]
        )

    examples = with_in_event(_with_words(texts), links)
    scores = _predict_binary_label(examples, "in_event", fit_featurizer, folder)
    return scores.withColumn(
        "suggested", ~F.col("in_event") & (F.col("probability") >= 0.5)
    )


def predict_tags(pages: DataFrame, folder: str) -> DataFrame:
    """Predict each fundraiser's most likely tag from its text. Naive Bayes trains in one pass."""
    examples, training_count = _materialize_examples(_with_words(pages, "tag"), "tag")
    predicted_tag = F.lit(None).cast("string")
    confidence = F.lit(None).cast("double")
    if training_count:
        featurizer = fit_word_featurizer(examples.filter(_is_training("tag")), "tag")
        features = _materialize_features(examples, featurizer, "tag")
        training_df = features.filter(_is_training("tag"))
        indexer = StringIndexer(inputCol="tag", outputCol="label").fit(training_df)
        model = _build_naive_bayes().fit(indexer.transform(training_df))
        label_decoder = IndexToString(
            inputCol="prediction", outputCol="predicted", labels=indexer.labels
        )
        examples = _save_and_score([featurizer, model, label_decoder], features, folder)
        predicted_tag = F.col("predicted")
        confidence = F.array_max(vector_to_array("probability"))

    is_correct = F.when(
        F.col("held_out"), (F.col("tag") == F.col("predicted_tag")).cast("double")
    )
    scores, observation = observe_metrics(
        examples.select(
            "fund_id",
            "held_out",
            "tag",
            predicted_tag.alias("predicted_tag"),
            confidence.alias("confidence"),
        ),
        held_out_rows=F.count(is_correct),
        accuracy=F.avg(is_correct),
    )
    scores = publish(scores, folder, "scores")
    _write_quality_report(
        pages.sparkSession, folder, training_rows=training_count, **observation.get
    )
    return scores


def goal_success_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict whether each fundraiser meets its goal from its page, category and event membership."""
    dataset = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    return predict_goal_success(dataset.pages, dataset.links, f"{folder}/goal_success")


def missing_tag_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each fundraiser's category from its text to impute missing tags."""
    dataset = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    return predict_tags(dataset.pages, f"{folder}/missing_tags")


def unlisted_event_fundraisers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a text classifier and flag fundraisers that are likely missing from the event lists."""
    dataset = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    return predict_listing(
        dataset.texts, dataset.links, f"{folder}/unlisted_fundraisers"
    )
