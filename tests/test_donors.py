"""Tests for donor identity resolution and pseudonymization. All data and secrets are synthetic."""

from __future__ import annotations

import hmac
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from giftloom.analysis.sharing import (
    SECRET_VARIABLE,
    pseudonymize,
    shareable_donation_extract,
)
from giftloom.functions.names import name_key, parse_name_parts
from giftloom.models.identity import (
    EXPECTED_NAMESAKES_LIMIT,
    donor_identity_resolution,
    resolve_donors,
)
from giftloom.plans.dataset import Dataset
from giftloom.sources.tables import create_small_dataframe
from tests.helpers import as_tuples, assert_same_rows, evaluate, run_spec
from tests.made_up import write_tables


def test_name_variants_normalize_to_same_key(spark):
    variants = [
        "Zoe OBrien",
        " ZOË O'BRIEN ",
        "O’Brien, Zoe\N{COMBINING DIAERESIS}",
        'Zøe "Zo" O\'Brien',
        "Dr. Zoe M. O'Brien, Jr.",
        "Zoe O'Brien 💛",
        "Zoe O'Brien\nand family",
        "Zoe O'Brien & Sam Roe",
        "Zoe and Sam O'Brien",
    ]
    invalid_names = ["Anonymous", "Anonymous\nand family", "A Friend", "Zoe", " ", None]
    keys = evaluate(
        spark, lambda name: name_key(parse_name_parts(name)), variants + invalid_names
    )
    assert keys == ["zoe obrien"] * len(variants) + [None] * len(invalid_names)


def test_name_collisions_are_resolved_by_location_or_marked_ambiguous(
    cluster_like, tmp_path
):
    cases = [
        ("Ida Quill", "u/ida", "1", "u/ida", "profile"),
        ("QUILL, IDA", None, "2", "u/ida", "matched_profile"),
        ("Jo Doe", "u/jo-fl", "1", "u/jo-fl", "profile"),
        ("Jo Doe", "u/jo-tx", "2", "u/jo-tx", "profile"),
        ("Jo Doe", "u/jo-tx2", "2", "u/jo-tx2", "profile"),
        ("Jo Doe", None, "1", "u/jo-fl", "matched_profile"),
        ("Jo Doe", None, "2", None, "ambiguous"),
        ("Jo Doe", None, "3", "jo doe @ 3", "name"),
        ("Max Vane", None, "1", "max vane", "name"),
        ("Max Vané", None, "2", "max vane", "name"),
        ("Anonymous", None, "1", None, "unnamed"),
    ]
    donations = [
        {
            "donation_id": str(index),
            "name": name,
            "profile_url": profile_url,
            "fund_id": fund_id,
        }
        for index, (name, profile_url, fund_id, *_) in enumerate(cases)
    ]
    anonymous = {
        "donation_id": "x",
        "name": "Ida Quill",
        "fund_id": "1",
        "is_anonymous": "True",
    }
    fundraisers = [{"fund_id": "1", "state": "FL"}, {"fund_id": "2", "state": "TX"}]
    data_dir = write_tables(
        tmp_path, raw_donations=[*donations, anonymous], raw_fundraisers=fundraisers
    )
    expected = [(str(index), *case[2:]) for index, case in enumerate(cases)]
    assert_same_rows(
        donor_identity_resolution(cluster_like, data_dir),
        [*expected, ("x", "1", None, "unnamed")],
    )


def test_masked_profiles_are_matched_with_high_precision_and_recall(spark, sample_dir):
    dataset = Dataset(spark, sample_dir)
    donations = dataset.keyed_donations.withColumn(
        "hidden", F.xxhash64("donation_id") > 0
    )
    masked_df = donations.withColumn(
        "profile_url", F.when(~F.col("hidden"), F.col("profile_url"))
    )
    resolved = resolve_donors(masked_df, dataset.fundraisers).join(
        donations, "donation_id"
    )
    resolved = resolved.filter(
        "profile_url IS NOT NULL AND basis != 'unnamed'"
    ).toPandas()

    holdout = resolved[resolved.hidden]
    is_correct = holdout.donor_id == holdout.profile_url
    is_matchable = holdout.profile_url.isin(resolved.profile_url[~resolved.hidden])
    assert is_matchable.sum() > 100
    assert is_correct[holdout.basis == "matched_profile"].mean() > 0.97
    assert is_correct[is_matchable].mean() > 0.95


@pytest.mark.parametrize("people", [2_000, 60_000])
def test_false_merge_rate_stays_low_as_name_collisions_increase(people, spark):
    rng = Random(0)
    name_parts = ["".join(letters) for letters in product("bdfg", "aeiou", "klmn")]
    rows = [
        (
            str(index),
            str(rng.randrange(people // 15)),
            " ".join(rng.choices(name_parts, k=2)),
            f"u/{index}" if index % 2 else None,
            False,
        )
        for index in range(people)
    ]
    base_schema = "donation_id string, fund_id string, name string, profile_url string"
    donations = create_small_dataframe(
        spark, rows, f"{base_schema}, is_anonymous boolean"
    )
    fundraisers = spark.range(people).selectExpr(
        "string(id) AS fund_id", "concat('S', id % 30) AS state"
    )

    donor_ids = resolve_donors(donations, fundraisers).toPandas().donor_id.dropna()

    assert len(donor_ids) > 0.95 * people
    assert donor_ids.duplicated(keep=False).mean() < EXPECTED_NAMESAKES_LIMIT / 2


def test_every_distinct_donation_gets_one_identity(tables):
    expected = run_spec("unique_donations", tables.folder).select(
        ["donation_id", "fund_id"]
    )
    assert_same_rows(
        donor_identity_resolution(*tables).select("donation_id", "fund_id"), expected
    )


@pytest.mark.parametrize(
    "secret", ["short", "long" * 30], ids=["short_secret", "long_secret"]
)
def test_extract_contains_hmacs_of_non_anonymous_profiles_only(secret, tables):
    query = """
        SELECT donation_id, fund_id, amount, currencycode, donation_date, is_anonymous,
            CASE WHEN NOT is_anonymous THEN encode(profile_url) END
        FROM result
    """
    expected = [
        (
            *row,
            profile_url
            and hmac.new(secret.encode(), profile_url, "sha256").hexdigest(),
        )
        for *row, profile_url in as_tuples(
            run_spec("unique_donations", tables.folder, query)
        )
    ]
    assert_same_rows(shareable_donation_extract(*tables, secret=secret), expected)


def test_extract_requires_secret_and_does_not_leak_it_in_query_plan(
    spark, odd_dir, monkeypatch
):
    monkeypatch.delenv(SECRET_VARIABLE, raising=False)
    with pytest.raises(ValueError, match=SECRET_VARIABLE):
        shareable_donation_extract(spark, odd_dir)
    extract = pseudonymize(Dataset(spark, odd_dir).donations, "hush")
    plans = extract._jdf.queryExecution().toString().lower()
    assert not any(
        key_fragment in plans for key_fragment in ("hush", "36" * 8, "5c" * 8)
    )
