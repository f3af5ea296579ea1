"""Row selection helpers for document tables: held-out folds, training samples and deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from giftloom.llm.tasks import ROW_BYTES
from giftloom.sources.workspace import materialize

_TIERS_PER_HALVING = 64


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``.

    A null ``doc_id`` yields false.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_training_data(
    docs: DataFrame,
    label_col: str,
    bytes_per_label: int,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Sample up to ``bytes_per_label`` of distinct, untruncated texts for each label.

    Returns ``label_col`` and ``text``. The label comes from ``docs``, or from ``labels`` if given,
    which is joined on ``doc_id`` without shuffling any text. Examples are bucketed by text hash
    into at most 4,096 tiers, each 1% larger than the last. For each label, tiers are included
    smallest first while they fit the budget; the first is always included. The sample is therefore
    independent of partitioning, and only the per-tier sizes are sorted. Nulls are excluded.
    """
    hashed = docs.filter(F.isnotnull("text")).select(
        label_col if labels is None else "doc_id",
        "text",
        F.xxhash64("text").alias("hash"),
        (F.octet_length("text") + ROW_BYTES).alias("size"),
    )
    labelled = hashed
    if labels is not None:
        labelled = hashed.join(labels.select("doc_id", label_col).distinct(), "doc_id")
    uniform_hash = (F.shiftrightunsigned("hash", 1) + 1.0) / 2.0**63
    examples = materialize(
        labelled.select(label_col, "hash", "size").dropna().distinct()
    ).withColumn("tier", F.floor(F.log2(uniform_hash) * _TIERS_PER_HALVING))
    window = Window.partitionBy(label_col).orderBy("tier")
    tiers = (
        examples.groupBy(label_col, "tier")
        .agg(F.sum("size").alias("size"))
        .withColumns(
            {"total": F.sum("size").over(window), "place": F.row_number().over(window)}
        )
        .filter((F.col("total") <= bytes_per_label) | (F.col("place") == 1))
    )
    # Safe to broadcast: at most 4,096 tiers and bytes_per_label / ROW_BYTES hashes per label.
    sampled_hashes = examples.join(
        F.broadcast(tiers), [label_col, "tier"], "left_semi"
    ).select(label_col, "hash")
    sampled_texts = hashed.select("hash", "text").join(
        F.broadcast(sampled_hashes), "hash"
    )
    return sampled_texts.select(label_col, "text").distinct()


def deduplicate_by_key(
    docs: DataFrame, key: Column, keys_to_keep: DataFrame
) -> DataFrame:
    """Return one row of ``docs`` per ``key`` value found in the single-column ``keys_to_keep``.

    Among rows with the same key, the longest text is kept. Ties are broken by row content.
    """
    keyed = docs.select(key.alias("identity"), F.struct("*").alias("row"))
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    window = Window.partitionBy("identity").orderBy(
        F.length("row.text").desc(), F.xxhash64("row.text"), tiebreaker
    )
    deduped = keyed.withColumn("place", F.row_number().over(window)).filter("place = 1")
    return deduped.join(keys_to_keep.toDF("identity"), "identity", "left_semi").select(
        "row.*"
    )
