"""Donor identity resolution for donations, most of which have no profile.

Names are normalized to a key that ignores case, accents, order, nicknames and middle names. A key's
reliability depends on its expected number of namesakes (other people with the same key). It
identifies a donor in the widest scope where a collision is unlikely: global, state or fundraiser.
Scopes therefore narrow as the data grows, which keeps false merges rare. Every step groups or joins
on the key, avoiding pairwise comparison of donations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftloom.functions.names import name_key, parse_name_parts
from giftloom.functions.repairs import normalize_state
from giftloom.operators.skew import join_skewed
from giftloom.plans.dataset import Dataset
from giftloom.sources.workspace import materialize, publish

# A name identifies a donor only in a scope where at most this many namesakes are expected.
EXPECTED_NAMESAKES_LIMIT = 0.05


def estimate_namesakes(named_donations: DataFrame) -> DataFrame:
    """Estimate ``namesakes`` per ``name_key`` and set ``is_shared`` if it has multiple profiles.

    The estimate uses given name and surname frequencies. Each profile beyond a name's first is
    scaled up to account for people who donate under that name without a profile.
    """
    name_stats = materialize(
        named_donations.groupBy("name_key").agg(
            F.count_distinct("profile_url").alias("profiles"),
            F.count("profile_url").alias("profiled_gifts"),
            F.count("*").alias("gifts"),
        )
    )
    extra_profiles = F.greatest(F.col("profiles") - 1, F.lit(0))
    totals = name_stats.agg(
        F.count("*"), *map(F.sum, (extra_profiles, "gifts", "profiled_gifts"))
    ).first()
    name_count, extra_profile_count, donation_count, profiled_donation_count = (
        total or 0 for total in totals
    )
    profile_weight = donation_count / max(profiled_donation_count, 1)
    donor_count = 1 + extra_profiles * profile_weight
    total_donors = max(name_count + extra_profile_count * profile_weight, 1)

    part_positions = {"given": 1, "surname": -1}
    name_frequencies = name_stats = name_stats.withColumns(
        {
            part: F.substring_index("name_key", " ", position)
            for part, position in part_positions.items()
        }
    )
    for part in part_positions:
        part_counts = name_stats.groupBy(part).agg(
            F.sum(donor_count).alias(f"same_{part}")
        )
        name_frequencies = join_skewed(name_frequencies, part_counts, [part])
    namesakes = (
        (F.col("same_given") - donor_count)
        * (F.col("same_surname") - donor_count)
        / total_donors
    )
    is_shared = F.col("profiles") > 1
    return name_frequencies.select(
        "name_key", namesakes.alias("namesakes"), is_shared.alias("is_shared")
    )


def with_scoped_name(gifts: DataFrame) -> DataFrame:
    """Add ``scoped_name``, which is null if a namesake is likely even within the fundraiser."""
    named_donations = gifts.dropna(subset=["name_key"])
    fund_counts = materialize(named_donations.groupBy("fund_id", "state").count())
    donation_share = F.col("count") / fund_counts.agg(F.sum("count")).scalar()
    state_counts = fund_counts.groupBy("state").agg(F.sum("count").alias("count"))
    scope_shares = join_skewed(
        fund_counts.select("fund_id", "state", donation_share.alias("fund_share")),
        state_counts.select("state", donation_share.alias("state_share")),
        ["state"],
        "left",
    )
    with_namesakes = join_skewed(
        gifts, materialize(estimate_namesakes(named_donations)), ["name_key"], "left"
    )
    with_shares = join_skewed(
        with_namesakes, materialize(scope_shares.drop("state")), ["fund_id"], "left"
    )

    def is_likely_unique(scope_share: Column | int) -> Column:
        return F.col("namesakes") * scope_share <= EXPECTED_NAMESAKES_LIMIT

    scoped_name = (
        F.when(is_likely_unique(1) & ~F.col("is_shared"), F.col("name_key"))
        .when(
            is_likely_unique(F.col("state_share")),
            F.concat_ws(" @ ", "name_key", "state"),
        )
        .when(
            is_likely_unique(F.col("fund_share")),
            F.concat_ws(" @ ", "name_key", "fund_id"),
        )
    )
    return with_shares.select(*gifts.columns, scoped_name.alias("scoped_name"))


def resolve_donors(donations: DataFrame, fundraisers: DataFrame) -> DataFrame:
    """Assign each donation a ``donor_id`` and record the matching rule in ``basis``.

    - ``profile``: the donation has a profile, which is used as the id.
    - ``matched_profile``: exactly one profile has the same scoped name and is used as the id.
    - ``name``: the id is the scoped name, shared with other donations without a profile.
    - ``ambiguous``: the name is too common for any scope, or matches multiple profiles in its
      scope. The id is null.
    - ``unnamed``: the donation is anonymous or lacks a full name. The id is null.
    """
    profile_url = F.col("profile_url")
    key = F.col("name_key")
    public_name = F.when(~F.col("is_anonymous").eqNullSafe(True), F.col("name"))
    with_state = join_skewed(
        donations, fundraisers.select("fund_id", "state"), ["fund_id"], "left"
    )
    normalized_donations = materialize(
        with_state.withColumn("parts", parse_name_parts(public_name)).select(
            "donation_id",
            "fund_id",
            profile_url,
            name_key(F.col("parts")).alias("name_key"),
            normalize_state(F.col("state")).alias("state"),
        )
    )

    scoped_donations = materialize(with_scoped_name(normalized_donations))
    profile_lookup = (
        scoped_donations.dropna(subset=["scoped_name", "profile_url"])
        .groupBy("scoped_name")
        .agg(
            F.min(profile_url).alias("bearer"),
            (F.min(profile_url) != F.max(profile_url)).alias("is_contested"),
        )
    )
    basis = (
        F.when(profile_url.isNotNull(), "profile")
        .when(key.isNull(), "unnamed")
        .when(F.isnull("scoped_name") | F.col("is_contested"), "ambiguous")
        .when(F.isnotnull("bearer"), "matched_profile")
        .otherwise("name")
    )
    donor_id = F.when(
        basis != "ambiguous", F.coalesce(profile_url, "bearer", "scoped_name")
    )
    return join_skewed(
        scoped_donations, materialize(profile_lookup), ["scoped_name"], "left"
    ).select("donation_id", "fund_id", donor_id.alias("donor_id"), basis.alias("basis"))


def donor_identity_resolution(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save a donor id for each distinct donation, to track repeat donors even without a profile."""
    dataset = Dataset(spark, data_dir)
    identities = resolve_donors(dataset.keyed_donations, dataset.fundraisers)
    return publish(identities, out_dir, "donor_identities")
