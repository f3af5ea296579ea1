"""Write pages as WARC 1.1 archives, and read archives of any size in parallel.

Each record is a separate gzip member, as in public web crawls. Tasks open the archives directly,
on any file system that PyArrow supports (local or mounted, HDFS, S3, GCS).
"""

from __future__ import annotations

import base64
import gzip
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftloom.llm.tasks import SLICE_BYTES, Columns, map_batches, sliced
from giftloom.operators.skew import join_skewed
from giftloom.sources.filesystem import Location
from giftloom.sources.workspace import materialize

MIN_REVISIT_BYTES = 1000
RANGE_BYTES = 16 << 20

GZIP_MAGIC = b"\x1f\x8b\x08"
# Maximum size of a stored (uncompressed) deflate block.
STORED_BLOCK_BYTES = 65535
# Standard WARC profile for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_FIELDS = (
    "path string, offset long, headers map<string,string>, http_headers map<string,string>, "
    "payload binary"
)

_READ_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 14
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r\n")
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")


class DamagedArchive(ValueError):
    """Raised when the bytes at an offset are not a valid gzip member containing WARC records."""


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ID becomes
    a response and the rest become revisits with no payload. Null HTML is treated as empty, a null
    URL becomes ``about:blank``, and null IDs sort first. Duplicate rows produce duplicate records.
    Returns each archive's ``path`` and number of ``records``. Empty input produces no archives.
    """
    target = Location(pages.sparkSession, output_dir)
    if target.paths("*.warc.gz"):
        raise FileExistsError(f"{output_dir} already holds archives")
    target.make_folder()
    uri = target.uri()
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is None:
            return
        task, (fs, directory) = TaskContext.get(), _resolve_filesystem(uri)
        filename = f"part-{task.partitionId():06d}.warc.gz"
        num_records = 0
        # Rename only on success, so retried or speculative attempts cannot add duplicate records.
        temp_path = f"{directory}/.{filename}.{task.taskAttemptId()}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_READ_BYTES
        ) as stream:
            for batch in sliced(chain([first_batch], batches), "payload"):
                stream.write(
                    b"".join(
                        _build_gzip_member(record, date) for record in batch.to_pylist()
                    )
                )
                num_records += len(batch)
        fs.move(temp_path, f"{directory}/{filename}")
        yield [f"{uri}/{filename}"], [num_records]

    records = _mark_revisits(pages, min_revisit_bytes)
    return materialize(
        map_batches(records, write_partition, "path string, records long")
    )


def read_archives(
    spark: SparkSession, input_dir: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read all records from a directory's ``*.warc.gz`` files, with schema :data:`RECORD_FIELDS`.

    Files are split into byte ranges. Each task finds the first valid gzip member in its range and
    reads every member that starts in it, even if it ends outside. Header names are lowercased, and
    ``payload`` is the content after any HTTP headers. A corrupt archive fails the job.
    """

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            fs, path = _resolve_filesystem(split["path"])
            with fs.open_input_file(path) as file:
                rows, buffered_bytes = [], 0
                for record in _ArchiveReader(file, path).records(
                    split["start"], range_bytes
                ):
                    rows.append((split["path"], *record))
                    if (
                        buffered_bytes := buffered_bytes + len(record[-1]) + 1024
                    ) >= SLICE_BYTES:
                        yield zip(*rows, strict=True)
                        rows, buffered_bytes = [], 0
                if rows:
                    yield zip(*rows, strict=True)

    files = spark.read.load(input_dir, "binaryFile", pathGlobFilter="*.warc.gz").filter(
        "length > 0"
    )
    start_offsets = F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))
    splits = files.select("_metadata.file_path", F.explode(start_offsets)).toDF(
        "path", "start"
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return map_batches(
        splits.repartition(num_partitions, "path", "start"), read_splits, RECORD_FIELDS
    )


def page_records(records: DataFrame) -> DataFrame:
    """Extract page-level columns from records written by :func:`write_archives`.

    ``payload_bytes`` and the hexadecimal SHA-1 ``payload_digest`` are computed for responses and
    read from the headers for revisits. ``refers_to`` is the ID of the page with a revisit's payload.
    """
    headers = F.col("headers")
    is_revisit = headers["warc-type"] == "revisit"
    declared_bytes = F.col("http_headers")["content-length"].cast("long")
    declared_digest = F.btrim(F.col("http_headers")["etag"], F.lit('"'))
    return records.select(
        headers["page-id"].cast("long").alias("page_id"),
        F.when(is_revisit, declared_bytes)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, declared_digest)
        .otherwise(F.sha1("payload"))
        .alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        headers["refers-to-page-id"].cast("long").alias("refers_to"),
        headers["warc-target-uri"].alias("url"),
        "payload",
    )


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Link each revisit to its ``original`` page and set its payload to null."""
    payloads = pages.select(
        F.struct("page_id", F.make_valid_utf8("url").alias("url")).alias("page"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumns({"size": F.length("payload"), "content": F.sha2("payload", 256)})
    originals = materialize(
        payloads.filter(F.col("size") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    is_original = F.col("page.page_id").eqNullSafe(F.col("original.page_id"))
    is_revisit = F.isnotnull("original") & ~is_original
    return join_skewed(payloads, originals, ["content"], "left").select(
        "page",
        "size",
        F.sha1("payload").alias("digest"),
        F.when(is_revisit, F.col("original")).alias("original"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )


def _build_gzip_member(record: Mapping, date: str) -> bytes:
    page = record["page"]
    original = record["original"]
    digest = record["digest"]
    block = _serialize_headers(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": record["size"],
            "ETag": f'"{digest}"',
        },
    ) + (record["payload"] or b"")
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _get_target_uri(page),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _get_target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    return gzip.compress(
        _serialize_headers("WARC/1.1", headers) + block + _BLANK_LINE, 6, mtime=0
    )


def _serialize_headers(first_line: str, headers: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _make_record_id(page: Mapping, digest: str, date: str) -> str:
    name = f"{page['page_id']} {page['url']} {digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _get_target_uri(page: Mapping) -> str:
    return quote(page["url"] or "about:blank", safe="%/:?#[]@!$&'()*+,;=")


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _parse_headers(raw_headers: bytes) -> list[tuple[str, str]]:
    """Parse the headers after the first line, joining the values of repeated headers with commas."""
    headers: dict[str, str] = {}
    for line in _FOLDED_LINE.sub(" ", raw_headers.decode(errors="replace")).split(
        "\r\n"
    )[1:]:
        name, _, value = line.partition(":")
        name, value = name.strip().lower(), value.strip()
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return list(headers.items())


def _parse_records(content: bytes) -> Iterator[tuple]:
    """Yield the WARC headers, HTTP headers and payload of each record in a decompressed member."""
    start = 0
    while start < len(content):
        if not _VERSION_LINE.match(content, start):
            raise ValueError("no WARC version line")
        header_end = content.index(_BLANK_LINE, start)
        headers = _parse_headers(content[start:header_end])
        header_map = dict(headers)
        block_start = header_end + len(_BLANK_LINE)
        block_end = block_start + int(header_map.get("content-length", ""))
        if block_end < block_start or not content.startswith(_BLANK_LINE, block_end):
            raise ValueError("the record's length is wrong")
        raw_http_headers = b""
        payload = content[block_start:block_end]
        if header_map.get("content-type", "").startswith("application/http"):
            raw_http_headers, _, payload = payload.partition(_BLANK_LINE)
        yield headers, _parse_headers(raw_http_headers), payload
        start = block_end + len(_BLANK_LINE)


class _ArchiveReader:
    """Buffered reader for an open WARC archive."""

    def __init__(self, file: pa.NativeFile, name: str) -> None:
        self._file = file
        self._name = name
        self._size = file.size()
        self._buffer, self._buffer_start = b"", 0

    def records(self, start: int, length: int) -> Iterator[tuple]:
        """Yield records from members that start in the byte range, prefixed with the member offset."""
        end = min(start + length, self._size)
        offset = self._first_member(start, end) if start else 0
        if offset is None:
            return
        while offset < end:
            records, next_offset = self._decode(offset)
            yield from ((offset, *record) for record in records)
            offset = next_offset
        # Validate ahead: the next range would skip a corrupt member near its start as a false match.
        self._require_chain(offset)

    def _first_member(self, start: int, end: int) -> int | None:
        for position in range(start, end, _INFLATE_BYTES):
            length = min(_INFLATE_BYTES, end - position) + len(GZIP_MAGIC) - 1
            for match in re.finditer(GZIP_MAGIC, self._read(position, length)):
                try:
                    self._require_chain(position + match.start())
                except DamagedArchive:
                    continue
                return position + match.start()
        return None

    def _require_chain(self, offset: int) -> None:
        """Validate consecutive members until they reach EOF or exceed the maximum stored block size.

        An archive nested in a payload can appear verbatim after compression, but not for that long.
        """
        end = min(offset + STORED_BLOCK_BYTES + 1, self._size)
        while offset < end:
            _, offset = self._decode(offset)

    def _decode(self, offset: int) -> tuple[list[tuple], int]:
        """Decode the gzip member at ``offset`` and return its records and the next offset."""
        decompressor = zlib.decompressobj(wbits=31)
        content = bytearray()
        position = offset
        try:
            while not decompressor.eof:
                if not (chunk := self._read(position, _INFLATE_BYTES)):
                    raise ValueError("the file ends inside a member")
                content += decompressor.decompress(chunk)
                position += len(chunk)
                if not b"WARC/".startswith(content[:5]):
                    raise ValueError("the member holds something else")
            return list(_parse_records(bytes(content))), position - len(
                decompressor.unused_data
            )
        except (ValueError, zlib.error) as error:
            raise DamagedArchive(f"{self._name} at byte {offset}: {error}") from error

    def _read(self, position: int, length: int) -> bytes:
        buffer_offset = position - self._buffer_start
        length = min(length, self._size - position)
        if buffer_offset < 0 or buffer_offset + length > len(self._buffer):
            self._buffer = self._file.read_at(
                min(_READ_BYTES, self._size - position), position
            )
            self._buffer_start, buffer_offset = position, 0
        return self._buffer[buffer_offset : buffer_offset + length]
