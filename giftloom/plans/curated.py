"""Transform raw tables into the donation fact table, fundraiser dimension and text table."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftloom.functions import cleaning
from giftloom.functions.dates import date_in_zone
from giftloom.operators.ranking import first_per_key
from giftloom.schemas import (
    DIMENSION_COLUMNS,
    INDEX,
    PAGE_COLUMNS,
    RAW_DONATION_COLUMNS,
    TEXT_COLUMNS,
)

# Cleaning rules for the typed columns of both raw tables. All other columns are cleaned as text.
CLEANING_RULES: dict[str, Callable[[Column], Column]] = {
    INDEX: cleaning.parse_integer,
    "fund_id": cleaning.clean_id,
    "amount": cleaning.parse_double,
    "progress": cleaning.parse_double,
    "goal": cleaning.parse_double,
    "n_donors": cleaning.parse_integer,
    "length": cleaning.parse_integer,
    "created_at": cleaning.parse_instant,
    "date_created": cleaning.parse_date_prefix,
    "is_offline": cleaning.parse_flag,
    "is_anonymous": cleaning.parse_flag,
    "verified": cleaning.parse_flag,
}


def get_cleaning_rule(name: str) -> Callable[[Column], Column]:
    """Return the cleaning rule for a raw column, defaulting to text cleaning."""
    return CLEANING_RULES.get(name, cleaning.clean_text)


@cache
def cleaned(name: str) -> Column:
    """Return the named raw column with its cleaning rule applied."""
    return get_cleaning_rule(name)(F.col(name))


def cleaned_columns(column_names: Iterable[str]) -> list[Column]:
    """Return the cleaned columns, aliased to their original names."""
    return [cleaned(name).alias(name) for name in column_names]


@cache
def fact_columns(zone: str = "UTC") -> tuple[Column, ...]:
    """Return the fact table columns, with ``donation_date`` computed in the given time zone."""
    created_at = cleaned("created_at")
    return (
        *cleaned_columns(["donation_id", "fund_id", "amount"]),
        created_at.alias("created_at"),
        date_in_zone(created_at, zone).alias("donation_date"),
        cleaned("date_created").alias("fundraiser_date_created"),
        *cleaned_columns(["is_offline", "is_anonymous", "verified"]),
        *cleaned_columns(["currencycode", "profile_url", "name", "checkout_id"]),
    )


def clean_donations(raw_df: DataFrame, zone: str = "UTC") -> DataFrame:
    """Build the typed fact table from raw donations, with no filter, deduplication or shuffle."""
    return raw_df.select(*fact_columns(zone))


def scrape_order(tie_breakers: Iterable[str]) -> list[Column]:
    """Return export-order sort keys: numeric ``source_index``, then raw strings, all nulls last."""
    return [F.asc_nulls_last(name) for name in ("source_index", *tie_breakers)]


def keyed_donations(raw_df: DataFrame) -> DataFrame:
    """Return fact rows deduplicated by ``donation_id``, keeping the first scrape of each ID."""
    keyed_df = raw_df.filter(~cleaning.is_absent(F.col("donation_id")))
    tie_breakers = [
        name for name in RAW_DONATION_COLUMNS if name not in (INDEX, "donation_id")
    ]
    indexed_df = keyed_df.withColumn("source_index", cleaned(INDEX))
    return clean_donations(
        first_per_key(indexed_df, ["donation_id"], scrape_order(tie_breakers))
    )


def keyless_donations(raw_df: DataFrame) -> DataFrame:
    """Return cleaned donations with no ``donation_id``, which keyed tables exclude."""
    return clean_donations(raw_df.filter(cleaning.is_absent(F.col("donation_id"))))


def get_valid_scrapes(raw_df: DataFrame) -> DataFrame:
    """Clean ``fund_id``, add a numeric ``source_index`` and drop rows without a valid ID."""
    key_columns = {"fund_id": cleaned("fund_id"), "source_index": cleaned(INDEX)}
    return raw_df.withColumns(key_columns).filter(F.isnotnull("fund_id"))


def _get_first_scrapes(raw_df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    first_scrapes_df = first_per_key(
        get_valid_scrapes(raw_df), ["fund_id"], scrape_order(columns)
    )
    return first_scrapes_df.select("fund_id", *cleaned_columns(columns))


def build_fundraiser_dimension(raw_df: DataFrame) -> DataFrame:
    """Build the dimension from each fundraiser's first scrape without reading long text columns."""
    return _get_first_scrapes(raw_df, DIMENSION_COLUMNS)


def build_fundraiser_titles(raw_df: DataFrame) -> DataFrame:
    """Return the same titles as the text table. The omitted tie-breakers cannot change a title."""
    return _get_first_scrapes(raw_df, (*DIMENSION_COLUMNS, "title")).select(
        "fund_id", "title"
    )


def fundraiser_pages(raw_df: DataFrame) -> DataFrame:
    """Return the dimension and text columns of each fundraiser's first scrape.

    Ties are broken on the dimension columns first, so the result always matches the dimension.
    """
    return _get_first_scrapes(raw_df, PAGE_COLUMNS)


def build_fundraiser_texts(raw_df: DataFrame) -> DataFrame:
    """Build the table of long text and sensitive columns, one-to-one with the dimension."""
    return fundraiser_pages(raw_df).select("fund_id", *TEXT_COLUMNS)
