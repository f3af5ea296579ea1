"""Tests for erasing donor PII from stored tables. All names and profiles are synthetic."""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from giftloom.jobs.build import Build
from giftloom.jobs.erasure import REQUEST_SCHEMA, donor_erasure, erase_donors
from giftloom.jobs.merges import DonationStore
from giftloom.sources.rewrites import StagedRewrite
from giftloom.sources.tables import create_small_dataframe, write_table
from giftloom.sources.workspace import get_shared_folder
from tests.conftest import cluster_like_session
from tests.helpers import assert_same_rows, evaluate, recorded_plans, run_spec
from tests.made_up import write_tables


def write_inputs(folder, gifts, requests):
    donation_rows = [
        {"donation_id": key, "name": "Jo", "profile_url": url} for key, url in gifts
    ]
    request_rows = [{"request_id": key, "profile_url": url} for key, url in requests]
    return write_tables(
        folder, raw_donations=donation_rows, erasure_requests=request_rows
    )


def test_erasure_removes_donor_pii_from_all_table_versions(spark, tmp_path):
    donations = [
        ("1", "Ida", "u/ida"),
        ("1", "Ida", None),
        ("nan", "Ida", "u/ida"),
        ("2", "Jo", "nan"),
    ]
    rows = [
        dict(zip(("donation_id", "name", "profile_url"), row, strict=True))
        for row in donations
    ]
    build = Build(spark, str(tmp_path / "build"))
    donor_erasure(
        spark, write_tables(tmp_path / "data", raw_donations=rows), build.folder
    )
    store = DonationStore(spark, build.folder)
    raw_df = build.tables().raw_donations
    store.merge(raw_df.fillna({"amount": "5"}))
    write_table(store.table.read(), f"{store.table.path}/changes-00000002")
    requests = create_small_dataframe(
        spark, list(enumerate(["u/ida", "nan", "U/IDA"])), REQUEST_SCHEMA
    )

    erase_donors(build, requests)

    stored = [
        pq.read_table(path).to_pylist()
        for path in tmp_path.glob("build/**/part-*.parquet")
    ]
    assert "Jo" in str(stored) and "ida" not in str(stored).lower()
    assert build.read_log("erasure")["unmatched_requests"] == [
        {"request_id": 1},
        {"request_id": 2},
    ]
    assert_same_rows(
        store.table.read().select("name", "amount"), [(None, 5.0), ("Jo", 5.0)]
    )
    assert build.tables().raw_donations.count() == len(donations)


@pytest.mark.parametrize(("session", "scans"), [("spark", 2), ("cluster_like", 3)])
def test_raw_table_is_scanned_for_matches_once_before_rewrite(
    session, scans, request, odd_dir
):
    session = request.getfixturevalue(session)
    with recorded_plans(session) as plans:
        donor_erasure(session, odd_dir)
    # Hot key detection is recorded twice: once when it is planned and once when it is collected.
    plan_text = "".join(plan for plan in plans if "collect_frequent_items" not in plan)
    assert (
        len(re.findall(r"FileScan.*raw_parquet/donations\.parquet\]", plan_text))
        == scans
    )


def test_hot_donor_key_is_reused_across_table_rewrites(cluster_like, tmp_path):
    donations = [(str(n), "u/ida" if n % 5 == 0 else f"u/{n}") for n in range(500)]
    with recorded_plans(cluster_like) as plans:
        donor_erasure(cluster_like, write_inputs(tmp_path, donations, [(1, "u/1")]))

    (donor_hash,) = evaluate(cluster_like, F.xxhash64, ["u/ida"])
    for table_pattern in (r"fact_donations\.parquet", r"unique_donations/snapshot-\d+"):
        (rewrite_plan,) = (
            plan for plan in plans if re.search(rf"FileScan.*{table_pattern}\]", plan)
        )
        assert str(donor_hash) in rewrite_plan
    assert "u/ida" not in "".join(plans)


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_dirty_requests_are_matched_per_row_and_leave_no_pii(
    threshold, spark, tmp_path
):
    donations = [
        ("1", "u/ida"),
        ("1", "u/jo"),
        ("1", "nan"),
        (None, "u/al"),
        ("", "u/jo"),
        ("2", ""),
    ]
    requests = [
        (1, "u/ida"),
        (1, "u/nobody"),
        (2, "u/ida"),
        (None, "u/al"),
        (None, "u/al "),
        (3, None),
        (3, None),
        (4, "nan"),
        (5, ""),
    ]
    folder = write_inputs(
        tmp_path / "data", [*donations, *donations, (None, None)], requests
    )
    session = cluster_like_session(spark)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    build = Build(session, str(tmp_path / "build"))
    shared_folder = Path(get_shared_folder(session).removeprefix("file:"))
    existing_files = set(shared_folder.glob("**/part-*.parquet"))

    result = donor_erasure(session, folder, build.folder)

    assert_same_rows(result, run_spec("donor_erasure", folder))
    unmatched = build.read_log("erasure")["unmatched_requests"]
    assert [entry.get("request_id") for entry in unmatched] == [None, 1, 3, 3, 4, 5]
    new_files = set(shared_folder.glob("**/part-*.parquet")) - existing_files
    assert {name for path in new_files for name in pq.read_schema(path).names} == {
        "gift",
        "request_id",
    }


def test_interrupted_overwrite_recovers_without_data_loss(spark, tmp_path):
    def fail_after_partial_write(df, path):
        write_table(df.limit(1), path)
        raise InterruptedError

    def cap_ids(df):
        return df.selectExpr("least(id, 2) AS id")

    path = str(tmp_path / "numbers")
    write_table(spark.range(4), path)
    with pytest.raises(InterruptedError):
        StagedRewrite(spark, path, "id long", fail_after_partial_write).apply(cap_ids)
    StagedRewrite(spark, path, "id long").apply(cap_ids)
    assert_same_rows(spark.read.parquet(path), [[0], [1], [2], [2]])
