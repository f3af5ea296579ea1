"""Queries that run each operator on its full table in a data directory, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftloom.llm import (
    decontamination,
    exact_dedup,
    language,
    lm_scoring,
    near_dedup,
    packing,
    substrings,
    toxicity,
    warc,
)
from giftloom.llm.documents import in_fold
from giftloom.llm.odd_sketches import Sketcher
from giftloom.sources.tables import read_table
from giftloom.sources.workspace import create_scratch_folder


def corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return read_table(spark, f"{data_dir}/{name}.parquet")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept among its exact duplicates, ignoring whitespace."""
    return exact_dedup.mark_exact_duplicates(corpus_table(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a third out of training to measure accuracy."""
    docs = corpus_table(spark, data_dir)
    held_out = in_fold(3, 1)
    model = language.train_language_model(docs.filter(~held_out))
    prediction = language.predict_language(spark, model, "text").alias("found")
    return docs.select("doc_id", held_out.alias("held_out"), prediction).select(
        "doc_id", "held_out", "found.*"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    pieces = packing.pack_documents(corpus_table(spark, data_dir))
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding a fifth of the labels out of training."""
    docs = corpus_table(spark, data_dir)
    held_out = in_fold(5, 0)
    model = toxicity.train_toxicity(
        docs, corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    score = toxicity.predict_toxicity(spark, model, "text").alias("score")
    scored = docs.select("doc_id", held_out.alias("held_out"), score)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log10 probability with count-based and attention models.

    A fifth of the documents are held out of training.
    """
    return lm_scoring.score_documents(
        corpus_table(spark, data_dir), held_out=in_fold(5, 1)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report where it occurs."""
    benchmark = corpus_table(spark, data_dir, "benchmark")
    return decontamination.mark_contaminated(corpus_table(spark, data_dir), benchmark)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 13+ words; return word counts and each cleaned text's digest."""
    cleaned = substrings.remove_duplicate_substrings(corpus_table(spark, data_dir))
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity over five-word shingles."""
    return near_dedup.mark_near_duplicates(
        corpus_table(spark, data_dir), Sketcher(percent=85)
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read back the record metadata."""
    archive_dir = out_dir or create_scratch_folder(spark)
    warc.write_archives(corpus_table(spark, data_dir, "pages"), archive_dir)
    return warc.page_records(warc.read_archives(spark, archive_dir)).drop(
        "url", "payload"
    )
