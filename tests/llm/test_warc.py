"""Test WARC archives of synthetic pages, read through the index and with a standard Zstandard decoder."""

from __future__ import annotations

import io
import re
from datetime import datetime, timezone
from types import SimpleNamespace

import pytest
import zstandard
from pyspark.sql import functions as F

from cartlens.llm import corpus, warc
from cartlens.llm.seekable import SeekableReader, SeekableWriter
from tests.llm.support import ODD_TEXTS, random_text, with_conflicting_columns
from tests.support import frame, rows_of, sorted_rows

SCHEMA = "page_id bigint, url string, html string"
SMALL = warc.BundleLayout(frame_bytes=2000, bundle_bytes=6000, bundle_records=40)


def test_edge_case_pages_round_trip_and_duplicates_refer_to_min_id(
    spark, as_if_large, monkeypatch, tmp_path
):
    monkeypatch.setattr(corpus, "BROADCAST_IDS", 0)
    texts = [
        *ODD_TEXTS,
        None,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        random_text(400_000, 1),
        "x" * 99,
        "x" * 99,
    ]
    pages = [(page_id, None, text) for page_id, text in enumerate(texts)]
    duplicates = [
        (page_id, "http://example.org/ä b\r\nForged: 1", "é" * 50)
        for page_id in range(-100, 0)
    ]
    rows = [
        *pages,
        *duplicates[::-1],
        *duplicates[:2],
        (None, "u", "no id"),
        (4, "u", "lesser"),
    ]
    path = f"{tmp_path}/an archive 100%"
    warc.write_archive(
        with_conflicting_columns(frame(spark, rows, SCHEMA), "payload", "refers_to"),
        path,
        layout=SMALL,
    )

    records_df = warc.read_archive(spark, path).drop("payload_digest")
    encoded_url = "http://example.org/%C3%A4%20b%0D%0AForged:%201"
    payloads = [(text or "").encode() for text in texts]
    assert sorted_rows(records_df) == [
        (-100, encoded_url, "response", None, 100, "é".encode() * 50),
        *(
            (page_id, encoded_url, "revisit", -100, 100, None)
            for page_id in range(-99, 0)
        ),
        *(
            (page_id, f"urn:page:{page_id}", "response", None, len(data), data)
            for page_id, data in enumerate(payloads)
        ),
    ]
    restored_df = warc.read_pages(spark, path).select("page_id", "html")
    assert sorted_rows(restored_df) == [
        (page_id, html or "") for page_id, _, html in [*duplicates, *pages]
    ]
    with pytest.raises(FileExistsError):
        warc.write_archive(frame(spark, rows, SCHEMA), path)


def test_bundles_are_standard_warc_and_lookup_reads_one_frame(spark, tmp_path):
    pages_df = frame(
        spark,
        [(i, "http://example.org/", random_text(40, i)) for i in range(90)],
        SCHEMA,
    )
    path = f"{tmp_path}/archive"
    warc.write_archive(
        pages_df.coalesce(1),
        path,
        datetime(2025, 3, 3, tzinfo=timezone.utc),
        layout=SMALL,
    )
    bundles = list(tmp_path.glob("archive/bundles/*"))
    record_count = 0
    for bundle in bundles:
        remaining = (
            zstandard.ZstdDecompressor()
            .stream_reader(bundle.read_bytes(), read_across_frames=True)
            .read()
        )
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            content_length = int(re.search(rb"Content-Length: (\d+)", header)[1])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and b"WARC-Date: 2025-03-03T00:00:00Z" in header
            )
            assert remaining[content_length : content_length + 4] == b"\r\n\r\n"
            remaining = remaining[content_length + 4 :]
            record_count = record_count + 1
    assert len(bundles) > 1 and record_count == 90

    index_df = warc.read_index(spark, path)
    entry = index_df.where("frame = 2 and offset > 0").first()
    # Deliberately corrupt a frame that the lookup should not read.
    with open(f"{path}/bundles/{entry.bundle}", "r+b") as file:
        file.write(bytes(50))
    lookup_df = warc.read_archive(
        spark, path, index_df.where(F.col("record_id") == entry.record_id)
    )
    assert rows_of(lookup_df.select("payload")) == [
        (random_text(40, entry.page_id).encode(),)
    ]


def test_bundle_write_is_atomic_and_idempotent_on_task_retry(monkeypatch, tmp_path):
    monkeypatch.setattr(
        warc.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )

    def generate_pages(fail: bool):
        yield {"page_id": 1, "url": None, "payload": b"page", "refers_to": None}
        if fail:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        warc._write_bundle(generate_pages(fail=True), f"file:{tmp_path}", "date", SMALL)
    assert list(tmp_path.glob("*.warc.zst")) == []
    first, retry = (
        warc._write_bundle(
            generate_pages(fail=False), f"file:{tmp_path}", "date", SMALL
        )
        for _ in range(2)
    )
    assert (
        first == retry
        and [file.name for file in tmp_path.glob("*.warc.zst")]
        == first["bundle"].to_pylist()
    )


def test_detects_corruption():
    buffer = io.BytesIO()
    writer = SeekableWriter(buffer, frame_bytes=8, level=3)
    assert [writer.append(record) for record in (b"first", b"second", b"third")] == [
        (0, 0),
        (0, 5),
        (1, 0),
    ]
    writer.finish()
    # Deliberately corrupt a frame, the seek table and a record payload.
    reader = SeekableReader(io.BytesIO(buffer.getvalue().replace(b"third", b"thing")))
    assert (len(reader), reader.frame(0)) == (2, b"firstsecond")
    with pytest.raises(ValueError, match="damaged"):
        reader.frame(1)
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(io.BytesIO(buffer.getvalue()[:-3]))
    with pytest.raises(ValueError, match="digest"):
        warc.parse_record(
            warc.format_record(1, None, b"third", None, "date")[1].replace(
                b"third", b"thing"
            )
        )
