"""Keyword analysis of fundraiser text: counts by theme and distinctive words per event."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftloom.functions.words import words_of
from giftloom.operators.ranking import top_per_key
from giftloom.operators.skew import join_skewed
from giftloom.plans.dataset import Dataset
from giftloom.schemas import LINK_KEY
from giftloom.sources.workspace import materialize, materialize_and_count, publish

# Maps each feature column to the lowercase keywords it counts.
KEYWORD_THEMES = {
    "disaster_words": (
        "hurricane",
        "flood",
        "fire",
        "wildfire",
        "tornado",
        "earthquake",
        "storm",
    ),
    "loss_words": ("lost", "destroyed", "damage"),
    "family_words": ("family", "children", "kids", "mother", "father"),
    "insurance_words": ("insurance", "uninsured"),
    "faith_words": ("pray", "prayers"),
    "thanks_words": ("thank", "grateful"),
}


def _filter_keywords(words_col: str, keywords: Sequence[str]) -> Column:
    return F.filter(
        words_col, lambda word: word.isin([keyword.lower() for keyword in keywords])
    )


def count_keywords(
    texts: DataFrame, themes: Mapping[str, Sequence[str]] = KEYWORD_THEMES
) -> DataFrame:
    """Count total words and whole-word matches per theme in each title and description."""
    keywords = [keyword for theme in themes.values() for keyword in theme]
    return (
        texts.withColumn("words", words_of("title", "description"))
        .withColumn("hits", _filter_keywords("words", keywords))
        .select(
            "fund_id",
            F.size("words").cast("long").alias("word_count"),
            *(
                F.size(_filter_keywords("hits", themes[name])).cast("long").alias(name)
                for name in themes
            ),
        )
    )


def find_distinctive_words(
    texts: DataFrame, links: DataFrame, top_n: int = 10
) -> DataFrame:
    """Find each event's words whose relative document frequency most exceeds the overall rate."""
    with_description = texts.dropna(subset=["description"])
    docs, doc_count = materialize_and_count(
        with_description.select(
            "fund_id", F.array_distinct(words_of("description")).alias("words")
        )
    )
    word = F.explode("words").alias("word")
    global_freqs = (
        docs.select(word).groupBy("word").agg(F.count("*").alias("all_funds"))
    )

    event_docs = join_skewed(materialize(links.select(*LINK_KEY)), docs, ["fund_id"])
    event_sizes = materialize(
        event_docs.groupBy("event_id").agg(F.count("*").alias("event_size"))
    )
    event_freqs = materialize(
        event_docs.select("event_id", word)
        .groupBy("event_id", "word")
        .agg(F.count("*").alias("event_funds"))
    )
    freqs = join_skewed(
        join_skewed(event_freqs, event_sizes, ["event_id"]), global_freqs, ["word"]
    )

    # An event's scores share a denominator, so rank by exact numerator to avoid rounding errors.
    event_size = F.col("event_size")
    decimal_type = "decimal(19,0)"
    numerator = (
        F.col("event_funds").cast(decimal_type) * doc_count
        - F.col("all_funds").cast(decimal_type) * event_size
    )
    candidates = freqs.withColumn("lead", numerator).filter("lead > 0")
    score = F.col("lead").cast("double") / event_size / doc_count
    return top_per_key(
        candidates, ["event_id"], [F.desc("lead"), "word"], top_n, "place"
    ).select(
        "event_id", "place", "word", "event_funds", "all_funds", score.alias("score")
    )


def keyword_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each fundraiser's keyword counts by theme, for use as regression features."""
    return publish(
        count_keywords(Dataset(spark, data_dir).texts), out_dir, "keyword_features"
    )


def event_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's ten most distinctive words, as search terms to find more fundraisers."""
    data = Dataset(spark, data_dir)
    return find_distinctive_words(data.texts, data.links)
