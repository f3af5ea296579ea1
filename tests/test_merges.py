"""Tests that incremental table merges are idempotent and can be rerun after an interruption."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from giftloom.jobs.bridge import BridgeStore
from giftloom.jobs.build import Build
from giftloom.jobs.merges import (
    DonationStore,
    FundraiserStore,
    find_new_donations,
    write_by_month,
)
from giftloom.jobs.raw import replace_list_ids
from giftloom.plans.curated import clean_donations
from giftloom.plans.dataset import Dataset
from giftloom.plans.membership import list_lines, listed_ids
from giftloom.sources.tables import create_small_dataframe
from giftloom.sources.versioned import KeyedTable
from tests.helpers import assert_same_rows
from tests.made_up import write_tables


def crash(*_, **__):
    raise InterruptedError


def test_keyed_table_upserts_and_compacts(spark, tmp_path):
    def make_df(*pairs):
        return create_small_dataframe(spark, pairs, "name string, size int")

    table = KeyedTable(
        spark, str(tmp_path), "name string, size int", ["name"], compact_after=3
    )
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(make_df(("a", 1), ("b", 1), (None, 1)), 0)
    table.upsert(make_df(("a", 2), (None, 2)), 1)
    table.upsert(make_df(("b", 1), ("c", 3)), 2, delete_if=F.col("name") == "b")
    assert_same_rows(table.read(), [("a", 2), (None, 2), ("c", 3)])

    table.upsert(make_df(("a", 0)), 3)
    table.upsert(make_df(("a", 4)), 3)
    assert all("snapshot-00000003" in path for path in table.read().inputFiles())
    assert_same_rows(table.read(), [("a", 4), (None, 2), ("c", 3)])
    assert_same_rows(table.read_before(2), [("a", 2), (None, 2), ("b", 1)])


def test_uncommitted_version_is_ignored(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id long", ["id"])
    table.replace(spark.range(2), 0)
    spark.range(5).write.parquet(str(tmp_path / "snapshot-00000001"))
    assert table.read().count() == 2 and table.next_version() == 1


def test_donation_merge_is_idempotent(spark, tmp_path):
    def make_raw_df(name, *pairs):
        rows = [{"donation_id": key, "amount": amount} for key, amount in pairs]
        return Dataset(
            spark, write_tables(tmp_path / name, raw_donations=rows)
        ).raw_donations

    store = DonationStore(spark, str(tmp_path))
    store.rebuild(
        make_raw_df("old", ("1", "5"), ("2", "nan"), ("3", "5"), *[("nan", "1")] * 3)
    )
    updates_df = make_raw_df(
        "new", ("1", None), ("2", "NaN"), ("4", "6"), ("", "2"), (None, "1")
    )

    def merge():
        return dict(
            store.merge(updates_df).select("donation_id", "change_type").collect()
        )

    assert merge() == {"1": "updated", "2": "unchanged", "4": "inserted"}
    merged = store.table.read().toArrow()
    assert set(merge().values()) == {"unchanged"}
    assert_same_rows(store.table.read(), merged)
    assert_same_rows(
        store.keyless.read().groupBy("amount").sum("row_count"), [(1.0, 4), (2.0, 1)]
    )
    store.merge(make_raw_df("newest", ("5", "7"), ("", "2"), (None, "1")))
    assert_same_rows(
        store.keyless.read().groupBy("amount").sum("row_count"), [(1.0, 5), (2.0, 2)]
    )


def test_keyless_rows_use_export_fingerprint_as_default_load_id(cluster_like, tmp_path):
    def make_raw_df(name, *pairs):
        rows = [{"donation_id": key, "amount": amount} for key, amount in pairs]
        folder = write_tables(tmp_path / name, raw_donations=rows)
        return Dataset(cluster_like, folder).raw_donations

    store = DonationStore(cluster_like, str(tmp_path))
    store.rebuild(make_raw_df("old", ("1", "5"), ("2", "5")))
    updates_df = make_raw_df(
        "new", *[("1", "6"), ("3", None), (None, "1")] * 2, ("NaN", "1"), (None, None)
    )
    hashes = updates_df.fillna("").select(F.xxhash64(*updates_df.columns)).collect()
    fingerprint = f"8-{sum(value for (value,) in hashes) % 2**64:016x}"

    changes_df = store.merge(updates_df).select("donation_id", "change_type")
    assert_same_rows(changes_df, [("1", "updated"), ("3", "inserted")])
    assert store.merge(make_raw_df("empty")).isEmpty()
    store.merge(make_raw_df("named", ("", "1")), load_id="named")
    assert_same_rows(
        store.keyless.read().select("load_id", "amount", "row_count"),
        [(fingerprint, 1.0, 3), (fingerprint, None, 1), ("named", 1.0, 1)],
    )
    stored_df = store.table.read().select("donation_id", "amount")
    assert_same_rows(stored_df, [("1", 6.0), ("2", 5.0), ("3", None)])


def test_replacing_a_list_rewrites_only_affected_partitions(spark, tmp_path):
    def make_lists_df(contents):
        rows = [
            (f"all_{name}_fund_ids", len(data), data) for name, data in contents.items()
        ]
        return create_small_dataframe(
            spark, rows, "source_file string, size_bytes long, content binary"
        )

    def read_stored_ids():
        return sorted(
            map(int, pq.read_table(build.raw_ids.path)["fund_id"].to_pylist())
        )

    build = Build(spark, str(tmp_path))
    single_id_lists_df = make_lists_df({n: b"%d" % n for n in range(1, 99)})
    initial_df = build.raw_ids.replace_all(listed_ids(list_lines(single_id_lists_df)))
    files_before = set(initial_df.inputFiles())

    replace_list_ids(build, make_lists_df({1: b"100\n101"}))
    assert (
        len(files_before - set(build.raw_ids.read().inputFiles()))
        == 1
        < len(files_before)
    )
    assert read_stored_ids() == [*range(2, 99), 100, 101]
    replace_list_ids(build, make_lists_df(dict.fromkeys(range(2, 99), b"")))
    assert read_stored_ids() == [100, 101]


def test_fundraiser_tables_are_consistent_after_interrupted_merge(
    spark, tmp_path, monkeypatch
):
    def make_raw_df(name, *pairs):
        rows = [{"fund_id": key, "title": text, "tag": text} for key, text in pairs]
        return Dataset(
            spark, write_tables(tmp_path / name, raw_fundraisers=rows)
        ).raw_fundraisers

    store = FundraiserStore(spark, str(tmp_path))
    store.rebuild(make_raw_df("old", ("1", "old")))
    updates_df = make_raw_df("new", ("1.0", "new"), ("2", "new"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store.texts, "upsert", crash)
        store.merge(updates_df)
    assert_same_rows(
        store.read().select("fund_id", "tag", "title"), [("1", "old", "old")]
    )

    expected_changes = [("1", "updated", ["tag", "title"]), ("2", "inserted", [])]
    assert_same_rows(store.merge(updates_df), expected_changes)
    assert_same_rows(
        store.dimension.read().select("fund_id", "tag"), [("1", "new"), ("2", "new")]
    )
    assert_same_rows(
        store.texts.read().select("fund_id", "title"), [("1", "new"), ("2", "new")]
    )


def test_bridge_update_is_recoverable_and_idempotent(spark, tmp_path, monkeypatch):
    def make_lists_df(*pairs):
        rows = [(name, len(content), content) for name, content in pairs]
        return create_small_dataframe(
            spark, rows, "source_file string, size_bytes long, content binary"
        )

    store = BridgeStore(spark, str(tmp_path))
    initial_df = make_lists_df(
        ("all_A_fund_ids", b"1\n2"),
        ("all_A_fund_ids.csv", b"2"),
        ("all_B_fund_ids", b"3"),
    )
    store.rebuild(listed_ids(list_lines(initial_df)))
    updates_df = make_lists_df(("all_A_fund_ids", b""), ("all_C_fund_ids", b"4"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store.table, "upsert", crash)
        store.apply(updates_df, store.table.next_version())

    for _ in range(2):
        store.apply(updates_df, store.table.next_version())
        assert_same_rows(
            store.read().select("fund_id", "source_files"),
            [
                ("2", "all_A_fund_ids.csv"),
                ("3", "all_B_fund_ids"),
                ("4", "all_C_fund_ids"),
            ],
        )


def test_backfill_appends_only_to_partitions_with_new_rows(spark, tmp_path):
    def make_donations_df(name, *pairs):
        rows = [
            {"donation_id": key, "created_at": f"{day}T12:00:00+00"}
            for key, day in pairs
        ]
        dataset = Dataset(spark, write_tables(tmp_path / name, raw_donations=rows))
        return clean_donations(dataset.raw_donations)

    path = str(tmp_path / "by_month")
    stored_df = write_by_month(
        make_donations_df("old", ("1", "2019-08-01"), ("2", "2019-09-01")), path
    )
    files_before = set(stored_df.inputFiles())
    late_df = make_donations_df(
        "new",
        ("1", "2019-10-01"),
        ("3", "2019-09-02"),
        ("3", "never"),
        ("", "2019-08-02"),
    )

    stored_df = write_by_month(
        find_new_donations(late_df, stored_df), path, mode="append"
    )

    assert files_before < set(stored_df.inputFiles())
    assert {
        Path(file).parent.name for file in set(stored_df.inputFiles()) - files_before
    } == {
        "donation_month=2019-09",
        "donation_month=unknown",
    }
    assert find_new_donations(late_df, stored_df).isEmpty()
