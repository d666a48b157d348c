"""Test WARC archive round trips, file format and random access."""

import base64
import hashlib
import io
import random
from collections import Counter
from datetime import datetime, timezone

import pytest
import zstandard

from lakeferry import DestinationExists
from lakeferry.llm import warc
from lakeferry.llm.seekable import FrameReader, FrameWriter
from tests.llm.corpora import LARGE_DATA_CONF, collect_by_id, generate_text, table
from tests.support import to_multiset, settings

PAGE_SCHEMA = "page_id long, url string, html string"
SMALL_LAYOUT = warc.ArchiveLayout(frame_bytes=3000, bundle_bytes=20_000)


def pages(rng):
    rows = [
        (
            n,
            f"http://example.org/{n}",
            "<p>hot</p>" if n % 3 == 0 else generate_text(rng, 50, "cc"),
        )
        for n in range(150)
    ]
    # Synthetic edge case: a URL that attempts header injection and a payload that looks like a WARC record.
    rows += [
        (
            200,
            "http://x/\r\nWARC-Type: é",
            "\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n\x00",
        )
    ]
    return rows + [
        (201, None, None),
        (202, "", ""),
        (-1, "http://long", "ü" * 2_000_000),
        rows[0],
        (None, "u", ""),
    ]


@pytest.mark.parametrize("min_bytes", [0, 11])
def test_pages_round_trip_and_revisit_records_refer_to_max_page_id(
    spark, tmp_path, min_bytes
):
    rows = pages(random.Random(7))
    archive_dir = str(tmp_path / "an archive")
    with settings(spark, LARGE_DATA_CONF):
        warc.write_archive(
            table(spark, rows, PAGE_SCHEMA),
            archive_dir,
            min_revisit_bytes=min_bytes,
            layout=SMALL_LAYOUT,
        )
    records = warc.read_archive(spark, archive_dir)

    expected = Counter()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        max_page_id = max(
            other_id
            for other_id, _, other_html in rows
            if other_id is not None and (other_html or "") == (html or "")
        )
        is_revisit = page_id not in (None, max_page_id) and len(payload) >= min_bytes
        record_fields = (
            ("revisit", max_page_id, None)
            if is_revisit
            else ("response", None, payload)
        )
        expected[
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *record_fields,
        ] += 1
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert to_multiset(records.select(*columns)) == expected
    urls = collect_by_id(records.select("page_id", "url"))
    assert [urls[n].url for n in (5, 200, 201)] == [
        rows[5][1],
        "http://x/%0D%0AWARC-Type:%20%C3%A9",
        "about:blank",
    ]

    requested_records = records.filter("page_id IN (-1, 4, 5, 6, 77)")
    assert to_multiset(
        warc.fetch_records(archive_dir, requested_records)
    ) == to_multiset(requested_records)
    original_records = warc.fetch_records(
        archive_dir, records.selectExpr("refers_to_record AS record_id")
    )
    assert set(collect_by_id(original_records.select("page_id"))) == (
        {147, 202} if min_bytes == 0 else set()
    )


def test_bundles_are_standard_zstd_and_task_retries_are_idempotent(
    spark, tmp_path, monkeypatch
):
    rows = pages(random.Random(8))[:60]
    fetched_at = datetime(2025, 3, 1, tzinfo=timezone.utc)
    original_write_bundles = warc._write_bundles

    def write_twice(batches, *args):
        batches = list(batches)
        list(original_write_bundles(batches, *args))
        return original_write_bundles(batches, *args)

    monkeypatch.setattr(warc, "_write_bundles", write_twice)
    warc.write_archive(
        table(spark, rows, PAGE_SCHEMA),
        str(tmp_path),
        fetched_at=fetched_at,
        layout=SMALL_LAYOUT,
    )
    files = list((tmp_path / "bundles").iterdir())
    decoder = zstandard.ZstdDecompressor()
    decompressed = b"".join(
        decoder.stream_reader(path.read_bytes(), read_across_frames=True).read()
        for path in files
    )
    assert len(files) > 1
    assert (
        decompressed.count(b"WARC/1.1\r\n")
        == decompressed.count(b"\nWARC-Date: 2025-03-01T00:00:00Z\r\n")
        == 60
    )
    with pytest.raises(DestinationExists):
        warc.write_archive(table(spark, rows, PAGE_SCHEMA), str(tmp_path))


def test_empty_input_writes_empty_archive(spark, tmp_path):
    warc.write_archive(table(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert warc.read_archive(spark, str(tmp_path)).isEmpty()


def test_reads_frames_independently_and_detects_corruption():
    stream = io.BytesIO()
    writer = FrameWriter(stream, frame_bytes=10, level=1)
    assert [
        writer.add(record) for record in (b"12345", b"678", b"x" * 30, b"last")
    ] == [(0, 0), (0, 5), (1, 0), (2, 0)]
    writer.finish()
    assert stream.getvalue().endswith(bytes.fromhex("0300000000b1ea928f"))
    reader = FrameReader(io.BytesIO(stream.getvalue().replace(b"12345", b"12045")))
    assert len(reader) == 3 and reader.frame(2) == b"last"
    with pytest.raises(zstandard.ZstdError):
        reader.frame(0)
    with pytest.raises(ValueError):
        FrameReader(io.BytesIO(stream.getvalue()[:-1]))
