"""Tests for reading and writing WARC archives, using synthetic pages and simulated corruption."""

from __future__ import annotations

import gzip
from hashlib import sha1
from itertools import accumulate
from random import Random

import pytest
from pyspark.errors import PythonException

from giftloom.llm.queries import archived_pages
from giftloom.llm.warc import GZIP_MAGIC, page_records, read_archives, write_archives
from giftloom.sources.tables import create_small_dataframe
from tests.helpers import assert_same_rows
from tests.llm.corpus import run_sql, with_conflicting_columns


def pages(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "page_id long, url string, html string")
    )


def member(payload, level=6):
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n" % len(
        payload
    )
    return gzip.compress(header + payload + b"\r\n\r\n", level, mtime=0)


def test_sample_results_match_reference_sql(spark, sample_dir):
    assert_same_rows(
        archived_pages(spark, sample_dir), run_sql("archived_pages", sample_dir)
    )


def test_pages_round_trip_and_large_duplicates_become_revisit_records(
    cluster_like, tmp_path
):
    large_html = "é" * 500
    small_html = "x" * 999
    adversarial_html = "\r\n\r\nWARC/1.1\r\n💛" * 100_000
    rows = [
        (1, large_html, "revisit", 3),
        (3, large_html, "response", None),
        (3, large_html, "response", None),
        (None, large_html, "revisit", 3),
        (4, small_html, "response", None),
        (5, small_html, "response", None),
        (6, None, "response", None),
        (7, adversarial_html, "response", None),
    ]
    urls = [None, "https://example.org/é\r\nWARC-Type: revisit"] * 4
    output_dir = str(tmp_path / "with space +%20")
    pages_df = pages(
        cluster_like, [(row[0], urls[n], row[1]) for n, row in enumerate(rows)]
    )

    assert sum(
        row.records for row in write_archives(pages_df, output_dir).collect()
    ) == len(rows)
    expected = [
        (
            page_id,
            len(payload),
            sha1(payload).hexdigest(),
            record_type,
            original_id,
            b"" if original_id else payload,
        )
        for page_id, html, record_type, original_id in rows
        for payload in [(html or "").encode()]
    ]
    assert_same_rows(
        page_records(read_archives(cluster_like, output_dir, 300)).drop("url"), expected
    )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, output_dir)


@pytest.mark.parametrize("range_bytes", [61, 5000, 10**9])
def test_reads_each_record_exactly_once_and_treats_nested_archives_as_payload(
    spark, tmp_path, range_bytes
):
    rng = Random(0)
    nested_archive = b"".join(member(rng.randbytes(4000)) for _ in range(40))
    random_payloads = [rng.randbytes(n * 40) for n in range(60)]
    payloads = [b"", nested_archive, GZIP_MAGIC * 50, *random_payloads, member(b"x")]
    members = [member(payload, level=0) for payload in payloads]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "empty.warc.gz").touch()
    offsets = accumulate(map(len, members[:-1]), initial=0)
    records_df = read_archives(spark, str(tmp_path), range_bytes).select(
        "offset", "payload"
    )
    assert_same_rows(records_df, zip(offsets, payloads, strict=True))


@pytest.mark.parametrize(
    "damage", [b"junk" + member(b"c"), member(b"c")[:-3]], ids=["junk", "cut"]
)
def test_raises_on_corruption_at_start_of_byte_range(spark, tmp_path, damage):
    (tmp_path / "crawl.warc.gz").write_bytes(member(b"a") + member(b"b") + damage)
    with pytest.raises(PythonException, match="DamagedArchive"):
        read_archives(spark, str(tmp_path), len(member(b"a"))).collect()


def test_empty_input_writes_and_reads_no_records(spark, tmp_path):
    assert write_archives(pages(spark, []), str(tmp_path / "none")).collect() == []
    assert page_records(read_archives(spark, str(tmp_path / "none"))).collect() == []
