"""Exact deduplication with salted aggregation to handle skew, using only Spark built-in functions.

Texts are duplicates if they are identical after removing ASCII whitespace; null is treated as
empty. Each group keeps the text with the most code points, breaking ties by smallest ``doc_id``
(nulls last). Fully duplicated rows count as separate copies. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftloom.llm.documents import deduplicate_by_key
from giftloom.operators.skew import join_skewed
from giftloom.sources.workspace import materialize

NUM_SALTS = 64


def group_exact_duplicates(docs: DataFrame, salts: int = NUM_SALTS) -> DataFrame:
    """Return ``text_sha256``, ``keep_id`` and ``group_size`` for each distinct text.

    Duplicates are aggregated in three stages, each keyed on the digest and then the full content:

    1. map-side within each task, where all rows have the same salt;
    2. across tasks that share a salt;
    3. across salts, where even the most frequent text has at most ``salts`` rows left.
    """
    rank = F.struct(
        (-F.length(F.coalesce("text", F.lit("")))).alias("shortness"),
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
    )
    salted = docs.select(
        _normalized_text().alias("content"), rank.alias("rank")
    ).withColumns(
        {"digest": F.xxhash64("content"), "salt": F.spark_partition_id() % salts}
    )
    partial_groups = salted.groupBy("digest", "salt", "content").agg(
        F.min("rank").alias("rank"), F.count("*").alias("copies")
    )
    groups = partial_groups.groupBy("digest", "content").agg(
        F.min("rank")["doc_id"].alias("keep_id"), F.sum("copies").alias("group_size")
    )
    return groups.select(
        F.sha2("content", 256).alias("text_sha256"), "keep_id", "group_size"
    )


def mark_exact_duplicates(docs: DataFrame, salts: int = NUM_SALTS) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per input row.

    ``kept`` is true when ``doc_id`` equals ``keep_id``, so it is true for every copy of that row.
    """
    groups = materialize(group_exact_duplicates(docs, salts))
    hashed = docs.select("doc_id", F.sha2(_normalized_text(), 256).alias("text_sha256"))
    key_counts = groups.select("text_sha256", F.col("group_size").alias("count"))
    return join_skewed(
        hashed, groups, ["text_sha256"], "left", key_counts=key_counts
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, salts: int = NUM_SALTS) -> DataFrame:
    """Keep exactly one row per distinct text, preserving all columns."""
    groups = materialize(group_exact_duplicates(docs, salts))
    dedup_key = F.struct("doc_id", F.sha2(_normalized_text(), 256).alias("text_sha256"))
    keys_to_keep = groups.select(
        F.struct(F.col("keep_id").alias("doc_id"), "text_sha256")
    )
    return deduplicate_by_key(docs, dedup_key, keys_to_keep)


def _normalized_text() -> Column:
    return F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", "")
