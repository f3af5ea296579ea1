"""Process erasure requests by redacting donor names and profiles from every donation table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftloom.functions.cleaning import is_absent
from giftloom.jobs.build import Build
from giftloom.jobs.merges import DonationStore
from giftloom.operators.skew import HotKeys, join_skewed
from giftloom.plans.curated import clean_donations, cleaned, cleaned_columns
from giftloom.plans.dataset import Dataset
from giftloom.schemas import FACT_SCHEMA, RAW_DONATION_COLUMNS, build_string_schema
from giftloom.sources.json_log import StreamedJsonArray, utc_now
from giftloom.sources.rewrites import StagedRewrite
from giftloom.sources.tables import read_table, write_table
from giftloom.sources.workspace import materialize, release

REQUEST_SCHEMA = "request_id long, profile_url string"
PERSONAL_COLUMNS = ("name", "profile_url")


def without_identities(
    rows: DataFrame,
    profiles: DataFrame,
    gifts: DataFrame,
    profile_counts: DataFrame | None = None,
    gift_counts: DataFrame | None = None,
) -> DataFrame:
    """Null the PII columns in rows whose ``profile_url`` or cleaned ID is listed for erasure.

    The counts identify each join's hot keys. If omitted, the join scans ``rows`` to detect them.
    """
    joined = rows.withColumn("gift", cleaned("donation_id"))
    lookups = (profiles, "profile_url", profile_counts), (gifts, "gift", gift_counts)
    for lookup, key, counts in lookups:
        flagged = lookup.withColumn(f"by_{key}", F.lit(True))
        joined = join_skewed(joined, flagged, [key], "left", counts)
    is_unmatched = F.isnull("by_profile_url") & F.isnull("by_gift")
    redacted_columns = {
        name: F.when(is_unmatched, F.col(name)) for name in PERSONAL_COLUMNS
    }
    return joined.withColumns(redacted_columns).select(rows.columns)


def _resolve_erasure_requests(
    matched: DataFrame, requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the matched donation IDs and the unmatched request IDs in a single pass.

    The intermediate table stores matched profiles only as hashes, unlinked from their donations.
    """
    digest = F.sha2("profile_url", 256).alias("digest")
    keys = matched.select("gift", digest).unpivot([], None, "kind", "key")
    matched_keys = materialize(keys.dropna().distinct())
    try:
        donation_ids, digests = (
            matched_keys.filter(F.col("kind") == kind).select(F.col("key").alias(kind))
            for kind in ("gift", "digest")
        )
        hashed_requests = requests.select("request_id", digest)
        unmatched = join_skewed(
            hashed_requests, digests, ["digest"], "left_anti"
        ).select("request_id")
        return materialize(donation_ids), materialize(unmatched)
    finally:
        release(matched_keys)


def _recover_tables(build: Build) -> tuple[StagedRewrite, StagedRewrite]:
    """Complete any interrupted rewrites and return the raw and fact tables."""
    raw = StagedRewrite(
        build.spark,
        build.raw_path("donations"),
        build_string_schema(RAW_DONATION_COLUMNS),
    )
    facts = StagedRewrite(
        build.spark, build.curated_path("fact_donations"), FACT_SCHEMA
    )
    raw.finish()
    facts.finish()
    return raw, facts


def erase_donors(build: Build, requests: DataFrame) -> None:
    """Erase donor PII from the raw, fact, keyed and keyless donations, including older versions.

    A donation that was also scraped without its profile is matched by ID. Only the raw table has
    those IDs, so it is erased last, which lets an interrupted erasure find the same IDs on rerun.
    Unmatched requests are logged. Neither the log nor any scratch table contains a profile URL.
    """
    store, (raw, facts) = DonationStore(build.spark, build.folder), _recover_tables(
        build
    )

    profiles = requests.select(*cleaned_columns(["profile_url"])).dropna().distinct()
    raw_donations = build.tables().raw_donations.withColumn(
        "gift", cleaned("donation_id")
    )
    hot_keys = HotKeys(raw_donations.select("profile_url", "gift"))
    profile_counts = hot_keys.key_counts(profiles)
    with_profile = raw_donations.filter(~is_absent(F.col("profile_url")))
    matched = join_skewed(
        with_profile, profiles, ["profile_url"], key_counts=profile_counts
    )
    donation_ids, unmatched = _resolve_erasure_requests(matched, requests)
    unmatched_json = StreamedJsonArray(unmatched, ("request_id",))
    build.write_log("erasure", created_at=utc_now(), unmatched_requests=unmatched_json)

    erase = partial(
        without_identities,
        profiles=profiles,
        gifts=donation_ids,
        profile_counts=profile_counts,
        gift_counts=hot_keys.key_counts(donation_ids),
    )
    build.run(
        {
            "facts": partial(facts.apply, erase),
            "keyed": partial(store.table.rewrite, erase),
            "keyless": partial(store.keyless.rewrite, erase),
        }
    )
    raw.apply(erase)


def donor_erasure(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the raw, fact and keyed donations, apply the erasure requests and return the result."""
    build = Build(spark, out_dir)
    data = Dataset(spark, data_dir)
    requests = read_table(spark, data.path("erasure_requests"), REQUEST_SCHEMA)
    store = DonationStore(spark, build.folder)
    raw = data.raw_donations
    _recover_tables(build)
    build.run(
        {
            "raw": partial(write_table, raw, build.raw_path("donations")),
            "facts": partial(
                write_table, clean_donations(raw), build.curated_path("fact_donations")
            ),
            "keyed": partial(store.rebuild, raw),
        }
    )
    erase_donors(build, requests)

    def select_report_columns(name: str, df: DataFrame) -> DataFrame:
        table_name = F.lit(name).alias("table_name")
        return df.select(table_name, "donation_id", "fund_id", *PERSONAL_COLUMNS)

    tables = build.tables()
    return (
        select_report_columns("raw_donations", tables.raw_donations)
        .union(select_report_columns("fact_donations", tables.donations))
        .union(select_report_columns("unique_donations", store.table.read()))
    )
