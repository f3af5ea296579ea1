"""Small test corpora built entirely from synthetic words and text."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftloom.sources.tables import create_small_dataframe
from giftloom.sql_specs import render_spec

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  words",
    "1 2 3 !",
    "İ ß 火\xa0💛\x00 \x85é x",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "identity",
    "place",
    "count",
    "key",
    "node",
    "content",
    "digest",
    "salt",
    "_salt",
    "rank",
    "score",
    "kept",
    "matches",
    "version",
    "shard",
    "block",
    "hash",
    "size",
    "tier",
    "ids",
    "segments",
    "valid",
    "payload",
    "original",
    "held_out",
    "toxic",
    "text_sha256",
    "a.b",
)


def words(rng: Random, count: int, alphabet: str = "abcdefghijklmnop") -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(count)]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a three-partition DataFrame of ``doc_id``, ``text``, extra and conflicting columns."""
    df = create_small_dataframe(
        spark, list(rows), f"doc_id long, text string{extra_schema}"
    )
    return with_conflicting_columns(df.repartition(3))


def run_sql(name: str, data_dir: str, **parameters: object) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(
            render_spec(name), params=parameters or None
        ).to_arrow_table()
