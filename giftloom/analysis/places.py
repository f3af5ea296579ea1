"""Location normalization for fundraisers and their organizers."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftloom.operators.skew import join_skewed
from giftloom.plans.dataset import Dataset
from giftloom.sources.workspace import materialize

# Placeholder values that pages use for a missing city or state.
PLACE_PLACEHOLDERS = ("", "N/A", "NONE", "NAN")


def normalize_place(text: Column) -> Column:
    """Trim ASCII whitespace, uppercase ASCII letters and replace placeholders with null."""
    place = F.translate(
        F.btrim(text, F.lit(whitespace)), ascii_lowercase, ascii_uppercase
    )
    return F.when(~place.isin(*PLACE_PLACEHOLDERS), place)


def resolve_fundraiser_locations(fundraisers: DataFrame) -> DataFrame:
    """Normalize each fundraiser's locations and classify whether its organizer is local.

    A missing state is imputed if the fundraisers in that city have exactly one distinct state.
    """
    organizer_col = F.col("organizer_city")
    parsed_state = F.when(
        organizer_col.contains(","), F.substring_index(organizer_col, ",", -1)
    )
    parsed_city = F.coalesce(
        F.left(organizer_col, F.length(organizer_col) - F.length(parsed_state) - 1),
        organizer_col,
    )
    city, state = F.col("city"), F.col("state")
    locations = materialize(
        fundraisers.select(
            "fund_id",
            normalize_place(city).alias("city"),
            normalize_place(state).alias("given_state"),
            normalize_place(parsed_city).alias("organizer_city"),
            normalize_place(parsed_state).alias("organizer_state"),
        )
    )
    unique_state = F.when(
        F.min("given_state") == F.max("given_state"), F.min("given_state")
    )
    state_lookup = locations.groupBy("city").agg(unique_state.alias("only_state"))
    origin = (
        F.when(state.isNull() | F.isnull("organizer_state"), "unknown")
        .when(state != F.col("organizer_state"), "other_state")
        .when(city == organizer_col, "same_city")
        .otherwise("same_state")
    )
    is_imputed = state.isNotNull() & F.isnull("given_state")
    return (
        join_skewed(locations, state_lookup, ["city"], "left")
        .withColumn("state", F.coalesce("given_state", "only_state"))
        .select(
            "fund_id",
            city,
            state,
            is_imputed.alias("state_filled"),
            organizer_col,
            "organizer_state",
            origin.alias("organizer_origin"),
        )
    )


def fundraiser_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each fundraiser's city and state, and identify local organizers."""
    return resolve_fundraiser_locations(Dataset(spark, data_dir).fundraisers)
