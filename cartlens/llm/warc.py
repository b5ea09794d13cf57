"""Read and write WARC 1.1 records in seekable Zstandard bundles, with an index for random access.

``<path>/bundles/*.warc.zst`` hold the records. ``<path>/index`` is a Parquet table that maps each record id
to its bundle, its frame and its offset within that frame. Tasks read and write the bundles directly, so
``path`` must be on shared storage that ``pyarrow.fs`` supports.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cartlens import storage
from cartlens.functions.measures import row_count
from cartlens.llm.corpus import broadcast_if_small, deduplicate_by_key
from cartlens.llm.seekable import SeekableReader, SeekableWriter
from cartlens.llm.workers import prepare_workers, iter_slices
from cartlens.operators.skew import skew_join
from cartlens.scratch import materialize
from cartlens.session import shuffle_partitions

MIN_REVISIT_BYTES = 100
# Standard WARC profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_INDEX_SCHEMA = pa.schema(
    {
        "page_id": "int64",
        "record_id": "string",
        "bundle": "string",
        "frame": "int32",
        "offset": "int64",
        "length": "int64",
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": "int64",
        "url": "string",
        "record_type": "string",
        "refers_to": "int64",
        "payload_bytes": "int64",
        "payload_digest": "string",
        "payload": "binary",
    }
)


@dataclass(frozen=True)
class BundleLayout:
    """Bundle size and compression settings. Larger frames compress better; smaller ones speed up random access."""

    frame_bytes: int = 1 << 20
    bundle_bytes: int = 1 << 30
    bundle_records: int = 200_000
    level: int = 3


def _record_id(page_id: int, digest: str) -> str:
    return f"<urn:page:{page_id}:{digest[:32]}>"


def _page_id(record_id: str) -> int:
    return int(record_id.split(":")[2])


def _format_headers(start_line: str, headers: dict) -> bytes:
    return (
        "\r\n".join(
            [start_line, *(f"{name}: {value}" for name, value in headers.items())]
        ).encode()
        + _BLANK_LINE
    )


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header_block, _, body = message.partition(_BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in header_block.decode().split("\r\n")[1:]),
        body,
    )


def format_record(
    page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str
) -> tuple[str, bytes]:
    """Serialize a WARC record and return its id and bytes. Revisits keep the HTTP headers but omit the payload."""
    digest = hashlib.sha256(payload).hexdigest()
    block = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": (
            quote(url, safe=string.punctuation) if url else f"urn:page:{page_id}"
        ),
        "WARC-Payload-Digest": f"sha256:{digest}",
    }
    if refers_to is None:
        block += payload
    else:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(refers_to, digest),
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return (
        headers["WARC-Record-ID"],
        _format_headers("WARC/1.1", headers) + block + _BLANK_LINE,
    )


def parse_record(record: bytes) -> dict:
    """Parse a WARC record into a ``read_archive`` row, validating the length and digest of a response payload."""
    headers, body = _parse_headers(record)
    http_headers, payload = _parse_headers(body[: int(headers["Content-Length"])])
    size = int(http_headers["Content-Length"])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    is_response = headers["WARC-Type"] == "response"
    if is_response and (len(payload), hashlib.sha256(payload).hexdigest()) != (
        size,
        digest,
    ):
        raise ValueError(
            f"the payload of {headers['WARC-Record-ID']} does not match its digest"
        )
    return {
        "page_id": _page_id(headers["WARC-Record-ID"]),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": None if is_response else _page_id(headers["WARC-Refers-To"]),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    # Hadoop paths are not percent-encoded.
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def _write_bundle(
    pages: Iterator[dict], bundle_dir_uri: str, date: str, layout: BundleLayout
) -> pa.RecordBatch:
    """Write ``pages`` until one bundle is full, and return its index entries.

    Records go to a hidden temporary file, which is renamed using a hash of the record ids once complete. A retried
    task either overwrites it with identical bytes or writes a new file, and the index references only the correct one.
    """
    filesystem, bundle_dir = _resolve_filesystem(bundle_dir_uri)
    temp_path = f"{bundle_dir}/.{uuid4().hex}.draft"
    entries = []
    bundle_hash = hashlib.sha256()
    with filesystem.open_output_stream(temp_path, compression=None) as file:
        writer = SeekableWriter(file, layout.frame_bytes, layout.level)
        for page in pages:
            record_id, record = format_record(**page, date=date)
            entries.append(
                (page["page_id"], record_id, *writer.append(record), len(record))
            )
            bundle_hash.update(record_id.encode())
            if (
                file.tell() >= layout.bundle_bytes
                or len(entries) >= layout.bundle_records
            ):
                break
        writer.finish()
    bundle_name = f"part-{TaskContext.get().partitionId():05d}-{bundle_hash.hexdigest()[:16]}.warc.zst"
    filesystem.move(temp_path, f"{bundle_dir}/{bundle_name}")
    page_ids, record_ids, *location_columns = map(list, zip(*entries))
    return pa.record_batch(
        [page_ids, record_ids, [bundle_name] * len(entries), *location_columns],
        _INDEX_SCHEMA,
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Materialize a mapping from each duplicate ``page_id`` to ``refers_to``, the smallest id with the same payload."""
    eligible_pages = pages.where(F.length("payload") >= min_bytes)
    digests = materialize(
        eligible_pages.select(
            "page_id", F.unhex(F.sha2("payload", 256)).alias("digest")
        )
    )
    digest_groups = digests.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), row_count().alias("copies")
    )
    originals = materialize(digest_groups.where(F.col("copies") > 1).drop("copies"))
    duplicates = skew_join(digests, originals, ["digest"]).where(
        F.col("page_id") != F.col("refers_to")
    )
    return materialize(duplicates.drop("digest"))


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    layout: BundleLayout = BundleLayout(),
) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) to a new archive. Other columns are ignored.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest id gets a response record and the
    rest get revisit records. A null ``html`` becomes an empty payload, and frames grow to fit oversized payloads.
    Invalid URI characters are percent-encoded, and a missing ``url`` becomes ``urn:page:<id>``.
    Rows with a null id are dropped; for duplicate ids, the row with the maximum ``html`` is kept. Empty input
    produces an archive with an empty index. ``captured_at`` sets the record date and defaults to the current time.
    """
    spark = pages.sparkSession
    if storage.exists(spark, path):
        raise FileExistsError(path)
    pages = deduplicate_by_key(
        pages.select(F.col("page_id").cast("bigint"), "url", "html"),
        "page_id",
        "html",
        "url",
    )
    pages = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    revisits = _find_revisits(pages, min_revisit_bytes)

    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    bundle_dir_uri = storage.qualify_path(spark, f"{path}/bundles")
    storage.make_folder(spark, bundle_dir_uri)

    def write_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for chunk in iter_slices(batch["payload"])
            for row in batch[chunk].to_pylist()
        )
        for first_row in rows:
            yield _write_bundle(chain([first_row], rows), bundle_dir_uri, date, layout)

    prepare_workers(spark)
    pages_with_refs = pages.join(
        broadcast_if_small(revisits, 2 * revisits.count()), "page_id", "left"
    )
    pages_with_refs.mapInArrow(
        write_bundles, from_arrow_schema(_INDEX_SCHEMA)
    ).write.parquet(f"{path}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(f"{path}/index")


def read_archive(
    spark: SparkSession, path: str, entries: DataFrame | None = None
) -> DataFrame:
    """Read all records, or only the given ``entries`` from ``read_index``, skipping unneeded frames.

    Each row has ``page_id``, ``url``, ``record_type``, ``payload_bytes`` and ``payload_digest``. Responses also
    populate ``payload``, and revisits populate ``refers_to`` with the original page id.
    """
    bundle_dir_uri = storage.qualify_path(spark, f"{path}/bundles")

    def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, bundle_dir = _resolve_filesystem(bundle_dir_uri)
        partition_entries = (entry for batch in batches for entry in batch.to_pylist())
        for bundle, bundle_entries in groupby(partition_entries, itemgetter("bundle")):
            with filesystem.open_input_file(f"{bundle_dir}/{bundle}") as file:
                reader = SeekableReader(file)
                for frame_index, frame_entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    frame = reader.frame(frame_index)
                    records = (
                        frame[entry["offset"] : entry["offset"] + entry["length"]]
                        for entry in frame_entries
                    )
                    yield pa.RecordBatch.from_pylist(
                        list(map(parse_record, records)), _RECORD_SCHEMA
                    )

    prepare_workers(spark)
    locations = (read_index(spark, path) if entries is None else entries).select(
        "bundle", "frame", "offset", "length"
    )
    # The index is far smaller than the data it references, so Spark must not coalesce its partitions by size.
    by_frame = locations.repartition(
        shuffle_partitions(spark), "bundle", "frame"
    ).sortWithinPartitions(*locations.columns)
    return by_frame.mapInArrow(read_frames, from_arrow_schema(_RECORD_SCHEMA))


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read ``page_id``, ``url`` and ``html`` for all archived pages, resolving revisits to the original payload."""
    records = read_archive(spark, path)
    is_revisit = F.col("refers_to").isNotNull()
    revisits = materialize(
        records.where(is_revisit).select("page_id", "url", "refers_to")
    )
    original_entries = read_index(spark, path).join(
        revisits.select("refers_to").distinct().toDF("page_id"), "page_id"
    )
    payloads = read_archive(spark, path, original_entries).select(
        F.col("page_id").alias("refers_to"), "payload"
    )
    page_columns = ["page_id", "url", F.col("payload").cast("string").alias("html")]
    resolved_revisits = skew_join(revisits, materialize(payloads), ["refers_to"])
    return (
        records.where(~is_revisit)
        .select(*page_columns)
        .union(resolved_revisits.select(*page_columns))
    )
