"""A pseudonymized donation extract for external researchers, and its disclosure risk."""

from __future__ import annotations

import hashlib
import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftloom.plans.dataset import Dataset
from giftloom.sources.tables import create_small_dataframe
from giftloom.sources.workspace import publish

SECRET_VARIABLE = "GIFTLOOM_EXTRACT_SECRET"

# Donation attributes that an attacker may know. Each set is a subset of the previous one.
QUASI_IDENTIFIER_SETS = {
    "fund_date_and_amount": ("fund_id", "donation_date", "amount", "currencycode"),
    "fund_and_date": ("fund_id", "donation_date"),
    "fund": ("fund_id",),
}

# Minimum equivalence class size for a donation to be considered k-anonymous.
K_ANONYMITY_THRESHOLD = 5


def hmac_sha256(spark: SparkSession, text: Column, secret: str) -> Column:
    """Return the hex-encoded HMAC-SHA-256 of a string column.

    The key is passed as data rather than as a literal to keep it out of query plans and event logs.
    """
    if not secret:
        raise ValueError(f"Pseudonyms need a secret: pass one or set {SECRET_VARIABLE}")
    key, block_size = secret.encode(), hashlib.sha256().block_size
    if len(key) > block_size:
        key = hashlib.sha256(key).digest()
    pads = [
        bytes(byte ^ mask for byte in key.ljust(block_size, b"\0"))
        for mask in (0x36, 0x5C)
    ]
    inner_pad, outer_pad = (
        create_small_dataframe(spark, [[pad]], "pad binary").scalar() for pad in pads
    )
    digest = F.unhex(F.sha2(F.concat(inner_pad, text.cast("binary")), 256))
    return F.sha2(F.concat(outer_pad, digest), 256)


def pseudonymize(donations: DataFrame, secret: str) -> DataFrame:
    """Drop identifying columns. Only explicitly non-anonymous donations get a ``donor_key``."""
    pseudonym = hmac_sha256(donations.sparkSession, F.col("profile_url"), secret)
    return donations.select(
        "donation_id",
        "fund_id",
        "amount",
        "currencycode",
        "donation_date",
        "is_anonymous",
        F.when(~F.col("is_anonymous"), pseudonym).alias("donor_key"),
    )


def compute_disclosure_risk(donations: DataFrame) -> DataFrame:
    """Count anonymous donations that are unique or violate k-anonymity, per quasi-identifier set.

    ``match_probability`` is the chance of picking the correct row within its equivalence class.
    Class sizes for each set are rolled up from those of the previous set.
    """
    class_size = F.col("crowd")
    is_public = F.col("is_anonymous").eqNullSafe(False)
    classes = donations.filter(~is_public).withColumn("crowd", F.lit(1))
    levels = []
    for set_name, columns in QUASI_IDENTIFIER_SETS.items():
        classes = classes.groupBy(*columns).agg(F.sum(class_size).alias("crowd"))
        levels.append(classes.select(F.lit(set_name).alias("known"), class_size))
    return (
        reduce(DataFrame.union, levels)
        .groupBy("known")
        .agg(
            F.sum(class_size).alias("anonymous_donations"),
            F.count_if(class_size == 1).alias("alone"),
            F.sum(
                F.when(class_size < K_ANONYMITY_THRESHOLD, class_size).otherwise(0)
            ).alias("in_small_crowd"),
            (F.count("*") / F.sum(class_size)).alias("match_probability"),
        )
    )


def shareable_donation_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Write a donation extract for external researchers, without names, profiles or checkout ids.

    The pseudonymization secret defaults to the ``GIFTLOOM_EXTRACT_SECRET`` environment variable.
    """
    secret = secret or os.environ.get(SECRET_VARIABLE, "")
    extract = pseudonymize(Dataset(spark, data_dir).keyed_donations, secret)
    return publish(extract, out_dir, "shareable_donation_extract")


def extract_disclosure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the re-identification risk of anonymous donations in the extract."""
    return compute_disclosure_risk(Dataset(spark, data_dir).keyed_donations)
