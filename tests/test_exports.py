"""Tests for reading CSV exports from tables and files. Malformed inputs are synthetic."""

from __future__ import annotations

import csv
from functools import partial
from random import Random

import pytest
from pyspark.sql import functions as F

from giftloom.functions.csv_text import split_records
from giftloom.jobs.build import Build
from giftloom.jobs.raw import export_record_quarantine, load_export, read_by_header
from giftloom.operators.skew import ITEMS_PER_CHUNK, explode_files
from giftloom.plans.loading import ExportReader, header_layout
from giftloom.schemas import (
    DONATION_HEADER,
    FUNDRAISER_HEADER,
    INDEX,
    RAW_DONATION_COLUMNS,
    RAW_FUNDRAISER_COLUMNS,
)
from giftloom.sources.exports import Export, read_export
from giftloom.sources.tables import create_small_dataframe
from giftloom.steps.files import csv_scan_header
from tests.helpers import assert_same_rows
from tests.made_up import (
    BOM,
    csv_text,
    export_files,
    generate_dirty_tables,
    write_tables,
)


def generate_edge_case_rows(rng: Random, count: int) -> list[dict]:
    tokens = ['"', '""', ",", "\n", "\r\n", "\\", " ", "nan", "é💛", "x"]
    return [
        {
            name: "".join(rng.choices(tokens, k=rng.randrange(4)))
            for name in RAW_DONATION_COLUMNS
        }
        for _ in range(count)
    ]


def expected_loaded_rows(rows: list[dict]) -> list[list]:
    return [[row.get(name) or None for name in RAW_DONATION_COLUMNS] for row in rows]


def write_files(folder, **contents: str) -> str:
    folder.mkdir()
    for name, content in contents.items():
        (folder / f"{name} +%20é.csv").write_bytes(content.encode())
    return str(folder)


@pytest.fixture(scope="module")
def tiny_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "211")
    return session


def test_csv_round_trip_preserves_edge_case_values(spark, tmp_path):
    rng = Random(1)
    plain = generate_edge_case_rows(rng, 300)
    quoted = generate_edge_case_rows(rng, 300)
    plain[0]["name"] = 'long, "story"\r\n' * 50_000
    folder = write_files(
        tmp_path / "export",
        plain=csv_text(DONATION_HEADER, plain, lineterminator="\r\n"),
        quoted=csv_text(DONATION_HEADER, quoted, quoting=csv.QUOTE_ALL),
        empty="",
    )
    loaded = load_export(
        Build(spark, str(tmp_path)), "donations", read_export(spark, folder)
    )
    assert_same_rows(loaded.rows, expected_loaded_rows(plain + quoted))


def test_malformed_files_are_rejected_entirely_and_reported(spark, tmp_path, caplog):
    valid_csv = csv_text(DONATION_HEADER, [{"donation_id": "1"}])
    contents = export_files(
        valid_csv, valid_csv + "1,2\n", valid_csv + "," * 12 + '"open'
    )
    data_dir = write_tables(tmp_path / "data", donation_exports=contents)
    build = Build(spark, str(tmp_path / "build"))

    export = read_export(spark, f"{data_dir}/donation_exports.parquet")

    assert load_export(build, "donations", export).rows.count() == 1
    error = "1 of 2 records are malformed, the first being record 2"
    validation_df = spark.read.parquet(build.verdicts_path("donations"))
    rejected_df = validation_df.filter("status = 'refused'").select(
        "file_name", "error"
    )
    assert_same_rows(rejected_df, [("part 1.csv", error), ("part 2.csv", error)])
    assert "Refused 2 damaged file(s)" in caplog.text


def test_loads_valid_records_and_quarantines_malformed_records(spark, tmp_path):
    valid_csv = csv_text(
        DONATION_HEADER, [{"donation_id": "1"}, {"name": "two\nlines"}]
    )
    files = export_files(valid_csv + '\n1,2\r\n3,"4\n')
    data_dir = write_tables(tmp_path / "data", donation_exports=files)

    quarantine_df = export_record_quarantine(spark, data_dir, str(tmp_path))

    assert_same_rows(
        quarantine_df.drop("kind", "file_name"),
        [(3, "too_few_fields", 2, "1,2"), (4, "open_quote", 2, '3,"4\n')],
    )
    assert (
        spark.read.parquet(Build(spark, str(tmp_path)).raw_path("donations")).count()
        == 2
    )


@pytest.mark.parametrize("whole_file_bytes", [10**6, 0], ids=["whole", "split"])
def test_columns_are_resolved_by_header_in_any_order(
    whole_file_bytes, tiny_splits, tmp_path
):
    rows = generate_edge_case_rows(Random(2), 20)
    header = ["Extra", *reversed(DONATION_HEADER[3:]), "AMOUNT", *DONATION_HEADER[:2]]
    folder = write_files(
        tmp_path / "export", moved="\N{BYTE ORDER MARK}" + csv_text(header, rows)
    )
    export = read_export(tiny_splits, folder, whole_file_bytes)
    loaded_df = read_by_header(Build(tiny_splits, str(tmp_path)), "donations", export)
    assert_same_rows(
        loaded_df, [["moved +%20é.csv", *row] for row in expected_loaded_rows(rows)]
    )


def test_fundraisers_round_trip_with_reordered_columns(cluster_like, tmp_path):
    pages = generate_dirty_tables()["raw_fundraisers"]
    text = csv_text(FUNDRAISER_HEADER[::-1], pages)
    data_dir = write_tables(
        tmp_path, fundraiser_exports=export_files(text, text + "1,2", "")
    )
    expected = [
        [page[name] or None for name in RAW_FUNDRAISER_COLUMNS] for page in pages
    ]
    assert_same_rows(
        csv_scan_header(cluster_like, data_dir).drop("file_name"), expected
    )


def test_split_read_matches_whole_file_read(tiny_splits, tmp_path):
    rng = Random(3)
    noise = "".join(rng.choices(['"', '""', ",", "\n", "\r\n", "ab"], k=1500))
    folder = write_files(
        tmp_path / "export",
        awkward=csv_text(
            DONATION_HEADER, generate_edge_case_rows(rng, 40), lineterminator="\r\n"
        ),
        story='a,b\n1,"' + "many, many lines\n\n" * 100 + '"\n2,' + "x" * 900,
        noise=f"\n{noise}end",
        marked=f"{BOM},b\n" + "1,2\n" * 40,
        marked_blank=f"{BOM}\na,b\n" + "1,2\n" * 40 + "3,4",
        marked_quote=f'{BOM}"' + "long\n" * 90 + 'header",b\n1,2\n',
        small="a\n1\n",
        empty="",
    )
    whole = read_export(tiny_splits, folder)
    split = read_export(tiny_splits, folder, 100)
    layout = partial(header_layout, columns=["b", "amount"])

    def read_records(export):
        columns = ["file_name", "layout", "record_no", "record"]
        return export.with_layout(layout).records().select(columns).dropna()

    assert whole.split_files is None
    assert split.split_files.lines.select("split_start").distinct().count() > 10
    assert_same_rows(read_records(split), read_records(whole))
    assert_same_rows(split.headers(), whole.headers())
    assert whole.headers().count() == 8
    whole = whole.without_byte_order_marks()
    split = split.without_byte_order_marks()
    assert_same_rows(read_records(split), read_records(whole))
    assert_same_rows(split.headers(), whole.headers())


def test_split_file_headers_preserve_byte_order_marks(tiny_splits, tmp_path):
    contents = [
        f'{BOM}"a",b\r\n1,2',
        f"{BOM}\na\n",
        f"{BOM},{'x' * 5000}\n1",
        "a,bc\r",
        BOM,
    ]
    folder = write_files(
        tmp_path / "export", **dict(zip("abcde", contents, strict=True))
    )
    export = read_export(tiny_splits, folder, 0)

    def collect_headers(export):
        return [row.header for row in export.headers().orderBy("file_name").collect()]

    long_name = "x" * 5000
    assert collect_headers(export) == [
        [f'{BOM}"a"', "b"],
        [BOM],
        [BOM, long_name],
        ["a", "bc\r"],
        [BOM],
    ]
    without_bom = export.without_byte_order_marks()
    assert collect_headers(without_bom) == [
        ["a", "b"],
        [],
        [INDEX, long_name],
        ["a", "bc\r"],
        [],
    ]


def test_split_read_supports_multiline_headers(tiny_splits, tmp_path):
    folder = write_files(
        tmp_path / "export", broken=',"two\r\nlines"\r\n1,2\r\n', plain="a,b\r\n"
    )
    headers_df = read_export(tiny_splits, folder, 0).headers().select("header")
    assert_same_rows(headers_df, [([INDEX, "two\r\nlines"],), (["a", "b"],)])


@pytest.mark.parametrize(
    ("folder", "path"), [("", "a"), ("in", "in/a"), ("/in/", "/in/a")]
)
def test_file_path_joins_folder_and_file_name(folder, path, spark):
    export = Export(folder, create_small_dataframe(spark, [["a"]], "file_name string"))
    assert export.files.select(export.file_path()).first()[0] == path


@pytest.mark.parametrize("by_header", [False, True], ids=["by_position", "by_header"])
def test_whole_file_validation_matches_per_record_validation(
    by_header, spark, tmp_path
):
    rng = Random(4)
    tokens = ["a,b\n"] * 4 + ['"x\n,",""\r\n', "\n", "\r\n", '"', '""', ",", "c"]
    contents = {f"f{n}": "".join(rng.choices(tokens, k=n % 9)) for n in range(300)}
    contents |= {f"marked{n}": BOM + contents[f"f{n}"] for n in range(100)}
    folder = write_files(tmp_path / "export", **contents)
    whole_reader, split_reader = (
        ExportReader(read_export(spark, folder, limit), ["a", "b"], by_header)
        for limit in (10**6, 0)
    )

    validation_df = whole_reader.verdicts()
    assert 50 < validation_df.filter("status = 'refused'").count() < 250
    assert_same_rows(
        validation_df.drop("was_split"), split_reader.verdicts().drop("was_split")
    )
    assert_same_rows(
        whole_reader.rows(validation_df), split_reader.rows(split_reader.verdicts())
    )
    assert_same_rows(whole_reader.malformed_records(), split_reader.malformed_records())


def test_explode_files_distributes_large_file_across_partitions(cluster_like):
    count = 20 * ITEMS_PER_CHUNK
    files_df = create_small_dataframe(
        cluster_like, [("big", "x\n" * count)], "file_name string, content string"
    )
    files_df = files_df.withColumn("size_bytes", F.length("content"))
    records_df = explode_files(
        files_df, "file_name", split_records(F.col("content")), large_bytes=100
    )
    sizes = [
        row["count"]
        for row in records_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == count and max(sizes) < count / 2
