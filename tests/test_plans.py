"""Tests for the physical plans of core queries and the storage of intermediate data."""

from __future__ import annotations

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from giftloom import schemas
from giftloom.analysis import goals, marts
from giftloom.analysis.events import compute_daily_totals
from giftloom.analysis.panels import prior_giving_panel
from giftloom.audits.donations import find_duplicate_keys
from giftloom.jobs.merges import DonationStore
from giftloom.jobs.raw import raw_layer
from giftloom.operators.pagerank import bipartite_pagerank
from giftloom.operators.skew import join_skewed
from giftloom.plans.checks import build_quality_report
from giftloom.plans.dataset import Dataset
from giftloom.plans.loading import ExportReader
from giftloom.sources.workspace import materialize, publish, release, get_shared_folder
from tests.helpers import assert_same_rows, physical_plan, recorded_plans


@pytest.fixture(scope="module")
def data(spark, sample_dir):
    return Dataset(spark, sample_dir)


def test_donation_cleaning_uses_one_codegen_stage_without_shuffle(data):
    plan = physical_plan(data.donations)
    assert (
        plan.startswith("*(1) Project")
        and "Exchange" not in plan
        and "Python" not in plan
    )


def test_fundraiser_dimension_applies_group_limit_before_shuffle_and_prunes_description(
    data,
):
    plan = physical_plan(data.fundraisers)
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)
    assert plan.count("Exchange") == 1 and "description" not in plan


def test_quality_report_scans_three_donation_columns_once(data):
    plan = physical_plan(
        build_quality_report(data.donations, data.fundraisers, data.texts, data.links)
    )
    scans = re.findall(r"raw_donations.*ReadSchema: struct<(.*)>", plan)
    assert scans == ["amount:string,created_at:string,fund_id:string"]


def test_single_donation_check_scans_one_column_without_joins(data):
    tables = (data.donations, data.fundraisers, data.texts, data.links)
    plan = physical_plan(
        build_quality_report(*tables, only=["donations_missing_amount"])
    )
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == ["amount:string"]


def test_filters_do_not_reparse_timestamps_or_list_lines(data):
    plan = physical_plan(compute_daily_totals(data.donations, data.links))
    filters = re.findall(r"- Filter .*", plan)
    assert filters and not any(
        re.search(r"\b(created_at|line)#", line) for line in filters
    )


def test_titles_plan_prunes_description(data):
    assert "description" not in physical_plan(data.titles)


def test_reading_export_rows_does_not_shuffle(data):
    reader = ExportReader(data.export("donations"), schemas.RAW_DONATION_COLUMNS)
    plan = physical_plan(reader.rows(reader.verdicts()))
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_raw_layer_scans_each_export_once(cluster_like, odd_dir):
    with recorded_plans(cluster_like) as plans:
        raw_layer(cluster_like, odd_dir)
    assert (
        len(
            re.findall(
                r"FileScan parquet \[file_name#\d+,[^\]]*content#", "".join(plans)
            )
        )
        == 2
    )


@pytest.mark.parametrize(
    "query",
    [marts.fundraiser_mart, marts.event_mart, goals.time_to_goal, goals.goal_survival],
)
def test_raw_donations_are_scanned_once(query, cluster_like, odd_dir):
    with recorded_plans(cluster_like) as plans:
        query(cluster_like, odd_dir).collect()
    assert len(re.findall("FileScan.*raw_donations", "".join(plans))) == 1


def test_prior_giving_range_partitions_only_the_hot_key(cluster_like, odd_dir):
    with recorded_plans(cluster_like) as plans:
        prior_giving_panel(cluster_like, odd_dir)
    shuffles = re.findall(
        r"Exchange (\w+)\(([a-z_]+)[^\n]*\n(?![^\n]*partial_)", "".join(plans)
    )
    assert shuffles.count(("hashpartitioning", "donation_id")) == 1
    (range_plan,) = (plan for plan in plans if "rangepartitioning" in plan)
    assert re.search(r"Filter .*xxhash64\(.*\) = -?\d+", range_plan)
    group_shuffle_pattern = (
        r"Exchange hashpartitioning\(fund_id#\d+, currencycode#\d+, 7\)"
    )
    assert len(re.findall(group_shuffle_pattern, plans[-1])) == 1


def test_merge_does_not_shuffle_target_table(cluster_like, odd_dir, tmp_path):
    store = DonationStore(cluster_like, str(tmp_path))
    raw_df = Dataset(cluster_like, odd_dir).raw_donations
    store.rebuild(raw_df)
    with recorded_plans(cluster_like) as plans:
        for _ in range(2):
            store.merge(raw_df)
        store.table.read().collect()
    snapshot_scans = re.findall(r"FileScan parquet spark_catalog.*", "".join(plans))
    assert len(snapshot_scans) == 3 and all(
        "Bucketed: true" in scan for scan in snapshot_scans
    )


def test_merge_into_compacted_table_scans_export_twice(cluster_like, odd_dir, tmp_path):
    store = DonationStore(cluster_like, str(tmp_path))
    raw_df = Dataset(cluster_like, odd_dir).raw_donations
    store.rebuild(raw_df)
    with recorded_plans(cluster_like) as plans:
        store.merge(raw_df)
    assert len(re.findall("FileScan.*raw_donations", "".join(plans))) == 2


@pytest.mark.parametrize(("row_count", "tasks"), [(500, 10), (2000, 40)])
def test_duplicate_key_audit_scales_shuffle_partitions(
    row_count, tasks, spark, monkeypatch
):
    monkeypatch.setattr("giftloom.session.GROUPS_PER_TASK", 100)
    donations = spark.range(row_count).selectExpr(
        "string(greatest(id, 1)) donation_id",
        "string(null) checkout_id",
        "id div 2 fund_id",
    )
    original_conf = spark.conf.getAll
    with recorded_plans(spark) as plans:
        rows = find_duplicate_keys(donations).collect()
    expected = [
        ("donation_id", "1", 2, 1, 1),
        ("checkout_id", None, row_count, row_count - 1, row_count // 2),
    ]
    assert_same_rows(rows, expected)
    assert (
        re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plans[0])
        == [str(tasks)] * 3
    )
    assert spark.conf.getAll == original_conf


def test_materialize_preserves_session_config(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    materialize(session.range(1))
    assert session.conf.getAll == original_conf


def test_lookups_are_broadcast_only_within_the_size_threshold(
    spark, cluster_like, sample_dir
):
    plans = [
        physical_plan(
            join_skewed(dataset.donations, dataset.fundraisers, ["fund_id"], "left")
        )
        for dataset in (Dataset(spark, sample_dir), Dataset(cluster_like, sample_dir))
    ]
    strategies = [("Broadcast" in plan, "_salt" in plan) for plan in plans]
    assert strategies == [(True, False), (False, True)]


def test_declared_schemas_match_dataframe_schemas(data):
    curated_dfs = (data.donations, data.fundraisers, data.texts, data.links)
    for df, ddl in zip(curated_dfs, schemas.CURATED_TABLES.values(), strict=True):
        assert df.schema.simpleString() == StructType.fromDDL(ddl).simpleString()


def test_intermediate_tables_are_written_to_shared_folder(spark):
    df = materialize(spark.range(3))
    folder = get_shared_folder(spark).removeprefix("file:")
    assert df.count() == 3 and all(folder in path for path in df.inputFiles())


def test_release_deletes_only_intermediate_tables(spark, tmp_path):
    tables = materialize(spark.range(1)), publish(
        spark.range(1), str(tmp_path), "result"
    )
    files = [Path(table.inputFiles()[0].removeprefix("file:")) for table in tables]
    release(*tables)
    assert [file.exists() for file in files] == [False, True]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_pagerank_iterations_do_not_broadcast_scores(spark):
    edges = spark.range(40).selectExpr("id % 7 item", "id div 3 member")
    with recorded_plans(spark) as plans:
        bipartite_pagerank(edges, "item", "member")
    iteration_plans = [plan for plan in plans if "inflow" in plan]
    assert len(iteration_plans) > 1 and not any(
        "Broadcast" in plan for plan in iteration_plans
    )
