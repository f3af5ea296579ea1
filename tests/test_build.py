"""End-to-end tests of the staged build using files on disk. All data is synthetic."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date, datetime
from math import nan
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from giftloom.analysis.marts import fundraiser_mart
from giftloom.cli import main
from giftloom.jobs.build import Build, Inputs
from giftloom.jobs.curate import curate, curated_layer, event_membership, fact_donations
from giftloom.jobs.landing import ListFiles, land_lists
from giftloom.jobs.refresh import refresh
from giftloom.jobs.validate import validate, validation_before_dedup
from giftloom.plans.checks import build_quality_report
from giftloom.plans.dataset import Dataset
from giftloom.plans.membership import listed_ids
from giftloom.schemas import CURATED_TABLES, DONATION_HEADER, FUNDRAISER_HEADER
from giftloom.sources.progress import FINISHED, PENDING, STAGES, IncompleteStageError
from giftloom.sources.tables import create_small_dataframe
from tests.helpers import as_tuples, assert_same_rows
from tests.made_up import BOM, csv_text

DONATIONS = """\
0,d1,25.5,False,TRUE,2019-09-01T23:30:00-05:00,Donor A,nan,true,USD,100.0,c1,2019-08-30T22:00:00-05
1,d2,,true,1,2019-09-02 08:00:00+00:00,NaN,,false,USD,9,,2019-08-31
2,d2,nan,false,false,2019-09-03T08:00:00,Donor B,,true,EUR,999,c3,nan
3,4.0,10,false,false,2019-09-04T08:00:00+00:00,Donor C,,true,USD,abc,c4,
4,d5,5,false,false,2019-09-05T08:00:00+00:00,Donor D,,true,USD,999.0,c5,
"""
FUNDRAISERS = """\
10,100,Later copy,Other,loses,2019-08-29,Org Z,Town Z,1,1,1,https://example.org/z,Town Z,GA,5
9,100.0,Roof repair,nan,"line one, ""quoted""
line two",2019-08-30T22:00:00-05:00,Org A,Town A,12.0,250.5,1000,https://example.org/a,Town A,FL,27
x,9,Bad index,Other,loses,2019-08-01,Org Y,Town Y,2,2,2,https://example.org/y,Town Y,AL,5
11,9,Food bank,Emergency,nan,2019-08-31,Org B,,3,,500,https://example.org/b,Town B,TX,
12,nan,No key,Other,dropped,2019-08-31,Org C,Town C,0,0,10,https://example.org/c,Town C,TX,7
"""
ID_LISTS = {
    "all_River_Flood_fund_ids.csv": ",0\n0,100\n1,9.0\n2,100\n",
    "all_River_Flood_fund_ids": "fund_id\n100\n",
    "all_Storm_fund_ids": "100\n555\njunk\n",
    "all_Calm + 5%_fund_ids": "",
    "all_Misnamed_fund_ids.txt": "1\n",
    "notes.txt": "2\n",
}
EXPECTED_CHECKS = {
    "fact_donations_rows": 5,
    "dim_fundraisers_rows": 2,
    "fundraiser_text_rows": 2,
    "event_membership_rows": 4,
    "duplicate_event_memberships": 0,
    "donations_missing_fund_id": 1,
    "donations_missing_amount": 1,
    "donations_missing_created_at": 1,
    "fundraisers_missing_fund_id": 0,
    "fundraiser_ids_with_duplicates": 0,
    "donation_funds_without_fundraiser": 1,
}


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    folder = tmp_path_factory.mktemp("delivered")
    (folder / "donations.csv").write_text(csv_text(DONATION_HEADER, []) + DONATIONS)
    (folder / "fundraisers.csv").write_text(
        csv_text(FUNDRAISER_HEADER, []) + FUNDRAISERS
    )
    (folder / "lists" / "old").mkdir(parents=True)
    for name, content in (ID_LISTS | {"old/all_Nested_fund_ids": "3\n"}).items():
        (folder / "lists" / name).write_text(content)
    return Inputs(
        *(str(folder / name) for name in ("donations.csv", "fundraisers.csv", "lists"))
    )


@pytest.fixture(scope="module")
def built(spark, inputs, tmp_path_factory):
    """Return a build refreshed twice, so every test that uses it also checks idempotency."""
    build = Build(spark, str(tmp_path_factory.mktemp("build")))
    assert refresh(build, inputs) == refresh(build, inputs) == list(STAGES)
    return build


def test_curated_tables(spark, built):
    dataset = Dataset(spark, built.folder)
    assert_same_rows(
        dataset.donations.select(
            "donation_id",
            "fund_id",
            "amount",
            "created_at",
            "fundraiser_date_created",
            "is_anonymous",
            "name",
        ),
        [
            (
                "d1",
                "100",
                25.5,
                datetime(2019, 9, 2, 4, 30),
                date(2019, 8, 30),
                True,
                "Donor A",
            ),
            ("d2", "9", None, datetime(2019, 9, 2, 8), date(2019, 8, 31), None, None),
            ("d2", "999", nan, None, None, False, "Donor B"),
            ("4.0", None, 10.0, datetime(2019, 9, 4, 8), None, False, "Donor C"),
            ("d5", "999", 5.0, datetime(2019, 9, 5, 8), None, False, "Donor D"),
        ],
    )
    assert_same_rows(
        dataset.fundraisers,
        [
            (
                "100",
                date(2019, 8, 30),
                12,
                250.5,
                1000.0,
                None,
                "Town A",
                "Town A",
                "FL",
            ),
            ("9", date(2019, 8, 31), 3, None, 500.0, "Emergency", None, "Town B", "TX"),
        ],
    )
    description = 'line one, "quoted"\nline two'
    assert_same_rows(
        dataset.texts,
        [
            ("100", "Roof repair", description, 27, "https://example.org/a", "Org A"),
            ("9", "Food bank", None, None, "https://example.org/b", "Org B"),
        ],
    )
    source_files = "all_River_Flood_fund_ids;all_River_Flood_fund_ids.csv"
    assert_same_rows(
        dataset.links,
        [
            ("River_Flood", "River Flood", "100", source_files),
            ("River_Flood", "River Flood", "9", "all_River_Flood_fund_ids.csv"),
            ("Storm", "Storm", "100", "all_Storm_fund_ids"),
            ("Storm", "Storm", "555", "all_Storm_fund_ids"),
        ],
    )


def test_logs(built, inputs):
    paths = Path(built.folder).glob("logs/*.json")
    logs = {path.stem: json.loads(path.read_text()) for path in paths}
    landed_names = sorted(list(ID_LISTS)[:4])

    assert len(logs) == 5
    for log in logs.values():
        assert log.get("created_at", log.get("copied_at")).endswith("+00:00")
    assert [
        (entry["source"], entry["size_bytes"]) for entry in logs["copy_events"]["files"]
    ] == [(f"{inputs.lists}/{name}", len(ID_LISTS[name])) for name in landed_names]
    assert [
        entry["name"] for entry in logs["input_manifest"]["event_files"]
    ] == landed_names
    assert [
        (entry["path"], entry["header"]) for entry in logs["input_manifest"]["files"]
    ] == [
        (inputs.donations, list(DONATION_HEADER)),
        (inputs.fundraisers, list(FUNDRAISER_HEADER)),
    ]
    assert [entry["rows"] for entry in logs["raw_parquet"]["outputs"]] == [
        5,
        0,
        1,
        3,
        2,
        5,
    ]
    assert logs["curated"]["outputs"] == {
        table: {
            "path": built.curated_path(table),
            "rows": EXPECTED_CHECKS[f"{table}_rows"],
        }
        for table in CURATED_TABLES
    }
    assert list(logs["validation_report"]["checks"].items()) == sorted(
        EXPECTED_CHECKS.items()
    )


def test_tables_are_zstd_parquet_with_utc_timestamps(built):
    parts = [
        pq.ParquetFile(path) for path in Path(built.folder).rglob("part-*.parquet")
    ]
    row_groups = [
        part.metadata.row_group(0) for part in parts if part.metadata.num_rows
    ]
    assert {row_group.column(0).compression for row_group in row_groups} == {"ZSTD"}
    donations = pq.read_table(built.curated_path("fact_donations"))
    assert donations.schema.field("created_at").type.tz == "UTC"


def test_spark_and_pyarrow_read_current_ids_and_landing_is_idempotent(spark, built):
    target = built.read_log("raw_parquet")["outputs"][1]["target"]
    expected = [[fund_id] for fund_id in ("100", "100", "100", "100", "555", "9")]
    assert_same_rows(spark.read.parquet(target).select("fund_id"), expected)
    assert_same_rows(pq.read_table(target, columns=["fund_id"]), expected)
    landed_paths = Path(built.landed_lists.path).rglob("part-*.parquet")
    assert sum(pq.read_metadata(path).num_rows for path in landed_paths) == 4


def test_in_place_lists_use_lenient_filename_matching(spark, inputs, tmp_path):
    build = Build(spark, str(tmp_path))
    assert refresh(build, replace(inputs, lists_in_place=True)) == list(STAGES[1:])
    assert not Path(build.landed_lists.path).exists()
    paths = [entry["path"] for entry in build.read_log("input_manifest")["event_files"]]
    assert paths == [f"{inputs.lists}/{name}" for name in sorted(list(ID_LISTS)[:5])]
    assert (
        build.tables().links.filter("fund_id = '1'").first().event_id
        == "Misnamed_fund_ids.txt"
    )


def test_large_list_is_split_across_partitions(spark, tmp_path):
    lines = "".join(
        f"{n},{n % 7}" + ("\n", "\r\n", "\r", "\r\r\n")[n % 4] for n in range(400)
    )
    for name, prefix in (("marked", f"{BOM}5\n"), ("plain", ""), ("blank", "\r")):
        (tmp_path / f"all_{name}_fund_ids").write_bytes(f"{prefix}{lines}9".encode())
    (tmp_path / "all_small_fund_ids").write_text("1")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")

    unsplit, split = (
        ListFiles.in_place(session, str(tmp_path), limit) for limit in (10**6, 100)
    )
    assert split.split_files.lines.rdd.getNumPartitions() > 10
    assert_same_rows(listed_ids(split.lines()), listed_ids(unsplit.lines()))


def test_queries_run_on_a_build_folder(spark, built):
    mart = fundraiser_mart(spark, built.folder).select(
        "fund_id", "event_count", "usd_total"
    )
    assert_same_rows(mart, [("100", 2, 25.5), ("9", 1, 0.0)])
    assert dict(
        validation_before_dedup(spark, built.folder).collect()
    ) == EXPECTED_CHECKS | {
        "dim_fundraisers_rows": 5,
        "fundraiser_text_rows": 5,
        "event_membership_rows": 6,
        "duplicate_event_memberships": 1,
        "fundraisers_missing_fund_id": 1,
        "fundraiser_ids_with_duplicates": 2,
    }


def test_quality_checks_detect_duplicate_and_null_keys(spark, built):
    dataset = Dataset(spark, built.folder)
    duplicate_link = dataset.links.filter("fund_id = '9'")
    null_keys_df = create_small_dataframe(spark, [[None], [None]], "fund_id string")
    fundraisers = dataset.fundraisers.unionByName(
        null_keys_df, allowMissingColumns=True
    )
    links = dataset.links.union(duplicate_link).union(duplicate_link)
    report = build_quality_report(dataset.donations, fundraisers, dataset.texts, links)
    assert dict(report.collect()) == EXPECTED_CHECKS | {
        "dim_fundraisers_rows": 4,
        "event_membership_rows": 6,
        "duplicate_event_memberships": 1,
        "fundraisers_missing_fund_id": 2,
        "fundraiser_ids_with_duplicates": 1,
    }


def test_interrupted_rebuild_blocks_reads_until_resumed(spark, inputs, tmp_path):
    def interrupt_build(step):
        if step == "fact_donations":
            raise InterruptedError

    build = Build(spark, str(tmp_path))
    refresh(build, inputs)
    with pytest.raises(InterruptedError):
        refresh(build, inputs, ["curated"], on_progress=interrupt_build)

    assert build.progress.status("validate") == PENDING
    with pytest.raises(IncompleteStageError):
        validate(build)
    with pytest.raises(IncompleteStageError):
        fundraiser_mart(spark, build.folder)
    assert refresh(build, inputs, resume=True, zone="America/Chicago") == [
        "curated",
        "validate",
    ]
    assert refresh(build, inputs, resume=True) == []
    assert build.read_log("validation_report")["checks"] == EXPECTED_CHECKS
    first_donation = (
        Dataset(spark, build.folder).donations.filter("donation_id = 'd1'").first()
    )
    assert first_donation.donation_date == date(2019, 9, 1)


def test_later_deliveries_upsert_lists_by_filename(spark, inputs, tmp_path):
    (tmp_path / "later").mkdir()
    (tmp_path / "later" / "all_Storm_fund_ids").write_bytes(b"\xff7")
    build = Build(spark, str(tmp_path / "build"))
    land_lists(build, inputs.lists)
    land_lists(build, str(tmp_path / "later"))
    expected = {name: ID_LISTS[name].encode() for name in list(ID_LISTS)[:4]}
    expected["all_Storm_fund_ids"] = b"\xff7"
    assert_same_rows(
        build.landed_lists.read().select("source_file", "content"), expected.items()
    )


def test_missing_inputs_fail_before_any_write(spark, inputs, tmp_path):
    build = Build(spark, str(tmp_path))
    missing_path = str(tmp_path / "absent")
    for run_job in (
        lambda: refresh(build, replace(inputs, lists=missing_path)),
        lambda: refresh(build, replace(inputs, fundraisers=missing_path), ["manifest"]),
        lambda: refresh(build, replace(inputs, donations=missing_path), ["raw"]),
        lambda: curate(build),
        lambda: curated_layer(spark, missing_path, build.folder),
        lambda: fact_donations(spark, missing_path, build.folder),
    ):
        with pytest.raises(FileNotFoundError):
            run_job()
    with pytest.raises(FileNotFoundError, match=".*".join(CURATED_TABLES)):
        validate(build)
    assert not list(tmp_path.iterdir())


def test_event_membership_is_written_in_key_order(cluster_like, odd_dir, tmp_path):
    event_membership(cluster_like, odd_dir, str(tmp_path))
    part_paths = sorted(tmp_path.rglob("part-*.parquet"))
    part_tables = [
        pq.read_table(path, columns=["event_id", "fund_id"]) for path in part_paths
    ]
    keys = [key for table in part_tables for key in as_tuples(table)]
    assert len(part_paths) > 1 and keys == sorted(keys)


def test_command_line(spark, inputs, built, tmp_path, capsys):
    args_file = tmp_path / "build.args"
    names = ("donations", "fundraisers", "lists")
    args_file.write_text(
        "\n".join(f"--{name}={getattr(inputs, name)}" for name in names)
    )
    command = ["build", f"@{args_file}", "--out", str(tmp_path / "build")]

    assert main([*command, "--stage", "land"]) == 0
    assert Build(spark, str(tmp_path / "build")).progress.status("land") == FINISHED
    assert main([*command, "--stage", "validate"]) == 1
    assert main(["analyse", str(tmp_path / "build")]) == 1
    assert (
        main(["query", "orphan_funds", "--data", built.folder, "--out", str(tmp_path)])
        == 0
    )
    assert pq.read_table(tmp_path / "result.parquet")["fund_id"].to_pylist() == ["999"]
    assert main(["list"]) == 0
    assert "full_refresh: Rebuild everything" in capsys.readouterr().out
