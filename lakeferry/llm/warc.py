"""Distributed reading and writing of pages as WARC 1.1 records in seekable Zstandard bundles.

    <folder>/bundles/*.warc.zst   the records, grouped into frames, with a seek table at the end
    <folder>/index/               Parquet: record_id, page_id, bundle, frame, offset within the frame, length

The folder must be accessible from every executor through an Arrow filesystem: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain, groupby
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    when,
)

from lakeferry.errors import DestinationExists
from lakeferry.llm.arrays import slice_batches
from lakeferry.llm.seekable import FrameReader, FrameWriter
from lakeferry.llm.steps import Steps
from lakeferry.storage.files import FileSystemClient, literal_path

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACEHOLDER_URL = "about:blank"
# Printable ASCII is left unescaped in URLs; anything else could break a header line and is percent-encoded.
URL_SAFE_CHARACTERS = "".join(map(chr, range(0x21, 0x7F)))
HEADER_TERMINATOR = b"\r\n\r\n"

INDEX_SCHEMA = (
    "record_id string, page_id long, bundle string, frame int, offset long, length long"
)
RECORD_SCHEMA = (
    "record_id string, page_id long, url string, record_type string, refers_to long, refers_to_record string, "
    "payload binary, payload_bytes long, payload_digest string"
)
FRAMES_PER_TASK = 128
INDEX_BATCH_ROWS = 4096


class Page(NamedTuple):
    page_id: int | None
    url: str | None
    payload: bytes
    original_id: int | None
    original_url: str | None


@dataclass(frozen=True)
class ArchiveLayout:
    """Target uncompressed sizes for frames and bundles. Smaller frames make single records cheaper to fetch."""

    frame_bytes: int = 256 << 10
    bundle_bytes: int = 1 << 30
    level: int = 3


def write_archive(
    pages: DataFrame,
    folder: str,
    *,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    layout: ArchiveLayout = ArchiveLayout(),
) -> None:
    """Write one WARC record per row to ``folder``, which must be empty.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a
    response record and the others as revisit records that refer to it. The payload is the UTF-8 encoded ``html``, or
    empty if that is null. A null URL is written as ``about:blank``. A page with a null id is always a response.
    Duplicate rows produce duplicate records of the same type, and empty input produces an empty archive.

    Bundles are written atomically under content-addressed names, and readers rely on the index, which Spark commits
    last, so failed or retried tasks cannot drop or duplicate records.

    :param fetched_at: the ``WARC-Date`` of all records; defaults to the current time.
    """
    spark = pages.sparkSession
    fs = FileSystemClient(spark, folder)
    if fs.names(folder):
        raise DestinationExists(f"{folder} is not empty")
    fs.make_folder(f"{folder}/bundles")
    bundles_uri = fs.uri(f"{folder}/bundles")
    date = (
        (fetched_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    keyed_pages = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload.alias("payload")
    )
    keyed_pages = keyed_pages.withColumn("content", unhex(sha2("payload", 256)))
    with Steps(spark) as steps:
        originals = steps.store(
            keyed_pages.filter(
                col("page_id").isNotNull() & (length("payload") >= min_revisit_bytes)
            )
            .select("content", struct("page_id", "url").alias("page"))
            .groupBy("content")
            .agg(F.max("page").alias("original"), count("*").alias("copies"))
            .filter("copies > 1")
        )
        records = (
            keyed_pages.join(originals.hint("shuffle_hash"), "content", "left")
            .withColumn(
                "original",
                when(col("page_id") < col("original.page_id"), col("original")),
            )
            .selectExpr(
                "page_id",
                "url",
                "payload",
                "original.page_id AS original_id",
                "original.url AS original_url",
            )
            .withColumn("part", spark_partition_id())
            .sortWithinPartitions("page_id", "url", "payload")
        )
        index = records.mapInArrow(
            lambda batches: _write_bundles(batches, bundles_uri, date, layout),
            INDEX_SCHEMA,
        )
        index.write.parquet(f"{folder}/index")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _make_record_id(page_id: int | None, digest: str, date: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}/{digest}')}>"


def _format_record(page: Page, date: str) -> tuple[str, bytes]:
    """Return a page's record id and serialized record. Revisit records keep the HTTP headers but omit the payload."""
    digest = payload_digest(page.payload)
    is_revisit = page.original_id is not None
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(page.payload)
    )
    block += HEADER_TERMINATOR if is_revisit else HEADER_TERMINATOR + page.payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page.page_id, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page.url or PLACEHOLDER_URL, URL_SAFE_CHARACTERS),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(page.original_id, digest, date),
            "WARC-Refers-To-Target-URI": quote(
                page.original_url or PLACEHOLDER_URL, URL_SAFE_CHARACTERS
            ),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": page.original_id,
        }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return (
        fields["WARC-Record-ID"],
        header.encode() + HEADER_TERMINATOR + block + HEADER_TERMINATOR,
    )


def _write_bundles(
    batches: Iterable[pa.RecordBatch], folder: str, date: str, layout: ArchiveLayout
) -> Iterator[pa.RecordBatch]:
    """Write one partition's pages, rolling over to a new bundle at the size limit, and yield their index rows."""
    fs, path = FileSystem.from_uri(folder)
    rows = (
        row
        for batch in slice_batches(batches, "payload")
        for row in zip(*(column.to_pylist() for column in batch))
    )
    for bundle_idx, first_row in enumerate(rows):
        temp_path = f"{path}/.{uuid.uuid4().hex}"
        content_hash = hashlib.sha1()
        index_entries = []
        size = 0
        with fs.open_output_stream(temp_path) as stream:
            writer = FrameWriter(stream, layout.frame_bytes, layout.level)
            for *page, _ in chain([first_row], rows):
                record_id, record = _format_record(Page(*page), date)
                index_entries.append(
                    (record_id, page[0], *writer.add(record), len(record))
                )
                content_hash.update(record)
                size += len(record)
                if size >= layout.bundle_bytes:
                    break
            writer.finish()
        name = f"{first_row[-1]:05d}-{bundle_idx:04d}-{content_hash.hexdigest()[:16]}.warc.zst"
        fs.move(temp_path, f"{path}/{name}")
        for start in range(0, len(index_entries), INDEX_BATCH_ROWS):
            chunk = index_entries[start : start + INDEX_BATCH_ROWS]
            yield _to_record_batch(
                [
                    (record_id, page_id, name, *location)
                    for record_id, page_id, *location in chunk
                ],
                INDEX_SCHEMA,
            )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(literal_path(f"{folder}/index"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records from the bundles. The seek table lets a bundle be split across tasks.

    For a revisit record, ``payload`` is null, ``refers_to`` is the response's page id, and ``payload_bytes`` and
    ``payload_digest`` still describe the full payload. A corrupt frame or payload fails the read.
    """
    bundles_uri = FileSystemClient(spark, folder).uri(f"{folder}/bundles")
    splits = (
        read_index(spark, folder)
        .selectExpr("bundle", f"frame - frame % {FRAMES_PER_TASK} AS first")
        .distinct()
    )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(bundles_uri)
        for split in (row for batch in batches for row in batch.to_pylist()):
            with fs.open_input_file(f"{path}/{split['bundle']}") as stream:
                reader = FrameReader(stream)
                for frame_idx in range(
                    split["first"], min(split["first"] + FRAMES_PER_TASK, len(reader))
                ):
                    yield _to_record_batch(
                        list(_parse_records(reader.frame(frame_idx))), RECORD_SCHEMA
                    )

    return splits.repartition(max(splits.count(), 1)).mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def fetch_records(folder: str, record_ids: DataFrame) -> DataFrame:
    """Like ``read_archive``, but filtered to each ``record_id`` in ``record_ids``, decompressing only their frames."""
    spark = record_ids.sparkSession
    bundles_uri = FileSystemClient(spark, folder).uri(f"{folder}/bundles")
    locations = read_index(spark, folder).join(
        record_ids.select("record_id"), "record_id", "left_semi"
    )

    def fetch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(bundles_uri)
        rows = (row for batch in batches for row in batch.to_pylist())
        for bundle, bundle_rows in groupby(rows, lambda row: row["bundle"]):
            with fs.open_input_file(f"{path}/{bundle}") as stream:
                reader = FrameReader(stream)
                for frame_idx, frame_rows in groupby(
                    bundle_rows, lambda row: row["frame"]
                ):
                    frame = reader.frame(frame_idx)
                    records = b"".join(
                        frame[row["offset"] : row["offset"] + row["length"]]
                        for row in frame_rows
                    )
                    yield _to_record_batch(list(_parse_records(records)), RECORD_SCHEMA)

    return (
        locations.repartition("bundle", "frame")
        .sortWithinPartitions("bundle", "frame")
        .mapInArrow(fetch_partition, RECORD_SCHEMA)
    )


def _parse_records(data: bytes) -> Iterator[tuple]:
    offset = 0
    while offset < len(data):
        fields, block_start = _parse_header(data, offset)
        http_headers, payload_start = _parse_header(data, block_start)
        end = block_start + int(fields["Content-Length"])
        payload = data[payload_start:end] if fields["WARC-Type"] == "response" else None
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if payload is not None and payload_digest(payload) != digest:
            raise ValueError(
                f"the payload of {fields['WARC-Record-ID']} does not match its digest"
            )
        page_id, refers_to = (
            fields.get(name) and int(fields[name])
            for name in ("Page-ID", "Refers-To-Page-ID")
        )
        yield (
            fields["WARC-Record-ID"],
            page_id,
            fields["WARC-Target-URI"],
            fields["WARC-Type"],
            refers_to,
            fields.get("WARC-Refers-To"),
            payload,
            int(http_headers["Content-Length"]),
            digest,
        )
        offset = end + len(HEADER_TERMINATOR)


def _parse_header(data: bytes, start: int) -> tuple[dict[str, str], int]:
    """Return the header fields, skipping the version or status line, and the offset where the content starts."""
    end = data.index(HEADER_TERMINATOR, start)
    return dict(
        line.split(": ", 1) for line in data[start:end].decode().split("\r\n")[1:]
    ), end + len(HEADER_TERMINATOR)


def _to_record_batch(rows: list[tuple], columns: str) -> pa.RecordBatch:
    arrow_types = {
        "string": pa.string(),
        "binary": pa.binary(),
        "int": pa.int32(),
        "long": pa.int64(),
    }
    fields = (column.split() for column in columns.split(", "))
    return pa.record_batch(
        {
            name: pa.array(values, arrow_types[type_name])
            for (name, type_name), values in zip(fields, zip(*rows))
        }
    )
