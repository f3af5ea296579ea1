"""Topic modelling of fundraiser descriptions with latent Dirichlet allocation (LDA).

All words of all descriptions are used. Words are hashed into a fixed number of buckets to bound
model size. Boilerplate and rare names are downweighted so that they don't form topics of their own.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import IDF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftloom.functions.words import words_of
from giftloom.models.features import (
    NUM_WORD_FEATURES,
    build_feature_weighter,
    active_feature_indices,
    build_word_hasher,
)
from giftloom.operators.lda import fit_online_lda
from giftloom.operators.skew import join_skewed
from giftloom.plans.dataset import Dataset
from giftloom.sources.tables import create_small_dataframe
from giftloom.sources.workspace import (
    materialize,
    materialize_and_count,
    resolve_output_folder,
    publish,
)

TOPIC_COUNT = 12
WORDS_PER_TOPIC = 8
TRAINING_PASSES = 12
# Document frequency at which a word gets half of its IDF-based weight.
HALF_WEIGHT_STORIES = 20

TOPIC_MIX_SCHEMA = "event_id string, topic_no int, top_words array<string>, story_count long, share double"


def fit_topics(features: DataFrame, topic_count: int) -> LDAModel:
    """Fit an LDA model on all documents that maps ``weighted`` word vectors to ``topics``."""
    lda = LDA(
        featuresCol="weighted",
        k=topic_count,
        optimizer="online",
        maxIter=TRAINING_PASSES,
        subsamplingRate=1.0,
        learningOffset=0.1,
        # Most hash buckets are empty. A larger prior would collapse the model onto a few topics.
        topicConcentration=100 / NUM_WORD_FEATURES,
        docConcentration=[0.3],
        optimizeDocConcentration=False,
        topicDistributionCol="topics",
        seed=0,
    )
    return fit_online_lda(lda, features)


def top_words(lda_model: LDAModel, documents: DataFrame) -> list[list[str]]:
    """Return the most frequent word in each of a topic's top-weighted hash buckets, per topic."""
    word_counts = (
        documents.select(F.explode("words").alias("word")).groupBy("word").count()
    )
    hashed = build_word_hasher().transform(
        word_counts.withColumn("words", F.array("word"))
    )
    most_frequent_word = F.max(F.struct("count", "word"))["word"].alias("word")
    vocabulary = (
        hashed.groupBy(active_feature_indices()[0].alias("slot"))
        .agg(most_frequent_word)
        .toArrow()
    )
    weights = lda_model.topicsMatrix().toArray()[vocabulary["slot"].to_numpy()]
    return [
        vocabulary["word"]
        .take((-topic_weights).argsort()[:WORDS_PER_TOPIC])
        .to_pylist()
        for topic_weights in weights.T
    ]


def event_topic_mix(
    texts: DataFrame, links: DataFrame, folder: str, topic_count: int = TOPIC_COUNT
) -> DataFrame:
    """Compute each event's mean ``share`` of each topic across its fundraisers with a description.

    A description with no informative words gets a uniform distribution. The model and the
    per-fundraiser topic distributions, for use as features, are saved to ``folder``.
    """
    words = F.array_distinct(words_of("description")).alias("words")
    tokenized = texts.dropna(subset=["description"]).select("fund_id", words)
    hasher = build_word_hasher()
    documents, document_count = materialize_and_count(hasher.transform(tokenized))
    if not document_count:
        return create_small_dataframe(texts.sparkSession, [], TOPIC_MIX_SCHEMA)
    idf_model = IDF(inputCol="slots").fit(documents)
    doc_freq = np.array(idf_model.docFreq)
    weighter = build_feature_weighter(
        idf_model.idf.toArray() ** 2 * doc_freq / (doc_freq + HALF_WEIGHT_STORIES)
    )
    features = materialize(weighter.transform(documents).select("fund_id", "weighted"))
    lda_model = fit_topics(features, topic_count)
    PipelineModel([hasher, weighter, lda_model]).write().overwrite().save(
        f"{folder}/model"
    )

    predictions = lda_model.transform(features).withColumn(
        "topics", vector_to_array("topics")
    )
    uniform_shares = F.array_repeat(F.lit(1 / topic_count), topic_count)
    shares = (
        F.when(F.array_max("topics") > 0, F.col("topics"))
        .otherwise(uniform_shares)
        .alias("shares")
    )
    fundraiser_topics = publish(
        predictions.select("fund_id", shares), folder, "fundraiser_topics"
    )
    event_topics = (
        join_skewed(links, fundraiser_topics, ["fund_id"])
        .select("event_id", F.posexplode("shares").alias("topic_no", "share"))
        .groupBy("event_id", "topic_no")
        .agg(F.count("*").alias("story_count"), F.avg("share").alias("share"))
    )
    topic_words = F.lit(top_words(lda_model, documents)).cast("array<array<string>>")[
        F.col("topic_no")
    ]
    return event_topics.select(
        "event_id", "topic_no", topic_words.alias("top_words"), "story_count", "share"
    )


def description_topics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Learn description topics without predefined keywords and return each event's topic mix."""
    dataset = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    return event_topic_mix(dataset.texts, dataset.links, f"{folder}/description_topics")
