"""Event ID list audits: file selection, line parsing and id coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from giftloom.functions import id_lists
from giftloom.operators.ranking import top_per_key
from giftloom.operators.skew import join_skewed
from giftloom.plans.dataset import Dataset
from giftloom.plans.membership import extract_candidate_cells
from giftloom.schemas import LINK_KEY


def classify_delivered_files(delivered_files: DataFrame) -> DataFrame:
    """Return each delivered file's landing ``outcome`` and the event id parsed from its name."""
    path = F.col("path")
    is_nested = path.contains("/")
    is_list = id_lists.looks_like_list(path)
    # A path appears at most once per delivery, which bounds the window partition size.
    latest_delivery_id = F.max("delivery_id").over(Window.partitionBy(path))
    outcome = (
        F.when(is_nested, "nested")
        .when(~is_list, "ignored")
        .when(~id_lists.is_landable(path), "misnamed")
        .when(F.col("delivery_id") < latest_delivery_id, "replaced")
        .otherwise("landed")
    )
    file_sizes = delivered_files.select(
        path, "delivery_id", F.octet_length("content").cast("long").alias("size_bytes")
    )
    return file_sizes.withColumns(
        {
            "outcome": outcome,
            "event_id": F.when(is_list & ~is_nested, id_lists.event_id_of(path)),
        }
    )


def count_lines_by_class(lines: DataFrame) -> DataFrame:
    """Count the lines in each class and the distinct ids for each list file."""
    cell = F.col("cell")
    fund_id = F.col("fund_id")
    line_class = F.col("line_class")
    class_expr = (
        F.when(cell.isNull() | (cell == ""), "blank_lines")
        .when(id_lists.is_header(F.col("line_no"), cell), "header_lines")
        .when(fund_id == cell, "plain_ids")
        .when(fund_id != "", "repaired_ids")
        .otherwise("rejected_lines")
    )
    classes = (
        "blank_lines",
        "header_lines",
        "plain_ids",
        "repaired_ids",
        "rejected_lines",
    )
    counts_per_id = (
        extract_candidate_cells(lines)
        .withColumn("fund_id", id_lists.parse_listed_id(cell))
        .withColumn("line_class", class_expr)
        .withColumn(
            "fund_id", F.when(line_class.isin("plain_ids", "repaired_ids"), fund_id)
        )
        .groupBy("source_file", "fund_id")
        .agg(
            F.count("*").alias("line_count"),
            *(F.count_if(line_class == name).alias(name) for name in classes),
        )
    )
    return counts_per_id.groupBy("source_file").agg(
        *(F.sum(name).alias(name) for name in ("line_count", *classes)),
        F.count(fund_id).alias("distinct_ids"),
        F.count_if(fund_id.rlike("[^0-9]")).alias("non_ascii_ids"),
    )


def compute_event_coverage(
    links: DataFrame, texts: DataFrame, donations: DataFrame
) -> DataFrame:
    """Count each event's ids that have a fundraiser, a description, donations, or no match."""
    scraped = texts.select("fund_id", F.isnotnull("description").alias("described"))
    funded = donations.select("fund_id").distinct().withColumn("funded", F.lit(True))
    fund_flags = (
        scraped.unionByName(funded, allowMissingColumns=True)
        .groupBy("fund_id")
        .agg(F.max("described").alias("described"), F.max("funded").alias("funded"))
    )
    counts = (
        join_skewed(links, fund_flags, ["fund_id"], "left")
        .groupBy("event_id")
        .agg(
            F.count("*").alias("listed_funds"),
            F.count("described").alias("with_fundraiser"),
            F.count_if("described").alias("with_description"),
            F.count("funded").alias("with_donations"),
            F.count_if(F.isnull("described") & F.isnull("funded")).alias(
                "unknown_funds"
            ),
        )
    )
    return counts.withColumn(
        "coverage", F.col("with_fundraiser") / F.col("listed_funds")
    )


def sample_by_event(
    links: DataFrame, texts: DataFrame, sample_size: int = 20
) -> DataFrame:
    """Sample each event's scraped fundraisers in unkeyed hash order, with sampling weights."""
    pages = texts.select("fund_id", "title", "url")
    candidates = join_skewed(links.select(*LINK_KEY), pages, ["fund_id"])
    sort_hash = F.sha2(F.concat_ws(":", *LINK_KEY), 256)
    sampled = top_per_key(candidates, ["event_id"], [sort_hash], sample_size, "draw_no")
    counts = candidates.groupBy("event_id").agg(F.count("*").alias("candidate_count"))
    weight = F.col("candidate_count") / F.least("candidate_count", F.lit(sample_size))
    return sampled.join(counts, "event_id").select(
        "event_id",
        "draw_no",
        "fund_id",
        "title",
        "url",
        "candidate_count",
        weight.alias("weight"),
    )


def list_file_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each delivered file is landed or skipped, to detect misnamed lists."""
    return classify_delivered_files(Dataset(spark, data_dir).delivered_lists)


def list_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each list's lines by parse outcome, since id extraction silently drops invalid ones."""
    return count_lines_by_class(Dataset(spark, data_dir).list_lines)


def event_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each event's ID list is covered by the scraped data."""
    dataset = Dataset(spark, data_dir)
    return compute_event_coverage(dataset.links, dataset.texts, dataset.donations)


def event_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible sample of up to 20 fundraisers per event for manual review."""
    dataset = Dataset(spark, data_dir)
    return sample_by_event(dataset.links, dataset.texts)
