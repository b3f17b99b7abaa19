"""Read and write WARC archives of web pages, with payload deduplication.

Archives are accessed through Arrow file systems, so their directory must be shared by all executors. A set of
archives is tracked by a manifest, a DataFrame with a ``path`` column. Each task attempt writes its own files, and
only files from successful attempts enter the manifest, so executor failures cause no duplicates or data loss.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    count,
    date_format,
    length,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    unhex,
)

from tillwise.functions import clock
from tillwise.llm import corpus, warc_format
from tillwise.llm.batches import (
    SLICE_BYTES,
    Columns,
    map_partitions,
    slice_by_text_size,
)

RESPONSE, REVISIT = "response", "revisit"
ARCHIVE_BYTES = 1 << 28
UNKNOWN_URL = "about:blank"
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=timezone.utc)

_ARCHIVE_SUFFIX = ".warc.gz"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


class Capture(NamedTuple):
    """Page metadata and archive location of a response or revisit record."""

    date: str
    record_id: str
    path: str
    offset: int
    stored_bytes: int
    url: str
    page_id: int | None
    record_type: str
    payload_bytes: int | None
    payload_digest: str
    refers_to: int | None


CAPTURE_SCHEMA = (
    "date string, record_id string, path string, offset bigint, stored_bytes bigint, url string, page_id bigint,"
    " record_type string, payload_bytes bigint, payload_digest string, refers_to bigint"
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    crawl_time: datetime = UNKNOWN_TIME,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to ``output_dir`` and return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes the response
    and the others become revisit records. Null ids sort lowest, and all rows tied for the largest id are responses.
    Null HTML becomes an empty payload, a null URL becomes ``UNKNOWN_URL``, and spaces and control characters in
    URLs are percent-encoded. The record date is ``fetched_at``, falling back to ``crawl_time``. Extra columns are
    ignored, and empty input writes no archives. Files roll over on reaching ``archive_bytes``; a page is never split.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        records = (
            _record(**row)
            for batch in slice_by_text_size(batches)
            for row in batch.to_pylist()
        )
        for first_record in records:
            yield [
                [value]
                for value in _write_archive(
                    chain([first_record], records), output_dir, archive_bytes
                )
            ]

    capture_time = coalesce(
        corpus.optional_column(pages, "fetched_at", "timestamp"),
        clock.timestamp_literal(crawl_time),
    )
    page = struct(
        col("page_id").cast("bigint").alias("page_id"),
        coalesce(make_valid_utf8("url"), lit(UNKNOWN_URL)).alias("url"),
        date_format(
            convert_timezone(None, lit("UTC"), capture_time), "yyyy-MM-dd'T'HH:mm:ss'Z'"
        ).alias("date"),
    )
    payloads_df = pages.select(
        page.alias("page"), coalesce("html", lit("")).cast("binary").alias("text")
    )
    payloads_df = payloads_df.withColumn("content", unhex(sha2("text", 256)))
    originals_df = (
        payloads_df.filter(length("text") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page").alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    records_df = payloads_df.join(
        corpus.materialise(originals_df, "originals"), "content", "left"
    )
    manifest = map_partitions(
        records_df.select("page", "text", "original"),
        write_partition,
        "path string, bytes bigint",
    )
    return corpus.materialise(manifest, "manifest")


def find_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Build a manifest of all completed archives under ``archive_dir``, e.g. for a crawl written by another tool."""
    files_df = spark.read.load(
        archive_dir,
        "binaryFile",
        pathGlobFilter=f"*{_ARCHIVE_SUFFIX}",
        recursiveFileLookup=True,
    )
    return files_df.select("path", col("length").alias("bytes"))


def read_archives(manifest: DataFrame) -> DataFrame:
    """Read every ``Capture`` in the archives along with its ``payload``, which is null for revisit records."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows, buffered_bytes = [], 0
        for path in iter_paths(batches):
            for capture, payload in iter_captures(path):
                if buffered_bytes > SLICE_BYTES:
                    yield list(zip(*rows))
                    rows, buffered_bytes = [], 0
                rows.append((*capture, payload))
                buffered_bytes += capture.stored_bytes + len(payload or b"")
        if rows:
            yield list(zip(*rows))

    return map_partitions(
        repartition_by_archive(manifest),
        read_partition,
        f"{CAPTURE_SCHEMA}, payload binary",
    )


def read_pages(manifest: DataFrame) -> DataFrame:
    """Read archived pages as ``page_id``, ``url`` and ``html``. Revisits with no matching response have null HTML."""
    captures_df = read_archives(manifest)
    payloads_df = (
        captures_df.dropna(subset="payload")
        .select("payload_digest", "payload")
        .dropDuplicates(["payload_digest"])
    )
    # Null-safe equality makes the join shuffle both sides, so Spark can split partitions skewed by common payloads.
    join_condition = col("payload_digest").eqNullSafe(col("wanted"))
    pages = captures_df.select(
        "page_id", "url", col("payload_digest").alias("wanted")
    ).join(payloads_df, join_condition, "left")
    return pages.select("page_id", "url", col("payload").cast("string").alias("html"))


def repartition_by_archive(manifest: DataFrame) -> DataFrame:
    """Repartition the paths into as many partitions as there are archives, since each row refers to a large file."""
    return manifest.select("path").repartition(max(manifest.count(), 1))


def iter_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[str]:
    """Iterate over the archive paths in a manifest partition."""
    return (path for batch in batches for path in batch["path"].to_pylist())


def iter_captures(path: str) -> Iterator[tuple[Capture, bytes | None]]:
    """Yield an archive's response and revisit records with their payloads, verifying SHA-1 payload digests."""
    file_system, fs_path = FileSystem.from_uri(path)
    with file_system.open_input_stream(
        fs_path, compression=None, buffer_size=SLICE_BYTES
    ) as stream:
        for record in warc_format.read_records(stream):
            if record.fields.get("warc-type") in (RESPONSE, REVISIT):
                yield _parse_capture(record, path)


def _parse_capture(
    record: warc_format.Record, path: str
) -> tuple[Capture, bytes | None]:
    fields = record.fields
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    if fields["warc-type"] == RESPONSE:
        payload, expected_digest = record.payload, digest
        payload_bytes = len(payload)
        digest = warc_format.digest(payload)
        if algorithm == "sha1" and expected_digest != digest:
            raise warc_format.DamagedArchiveError(
                f"The payload at byte {record.offset} of {path} fails its digest."
            )
    else:
        payload = None
        payload_bytes = _parse_optional_int(
            warc_format.parse_header_fields(record.block).get("content-length")
        )
    capture = Capture(
        date=fields.get("warc-date", ""),
        record_id=fields.get("warc-record-id", ""),
        path=path,
        offset=record.offset,
        stored_bytes=record.stored_bytes,
        url=fields.get("warc-target-uri", UNKNOWN_URL),
        page_id=_parse_optional_int(fields.get("page-id")),
        record_type=fields["warc-type"],
        payload_bytes=payload_bytes,
        payload_digest=digest,
        refers_to=_parse_optional_int(fields.get("refers-to-page-id")),
    )
    return capture, payload


def _parse_optional_int(text: str | None) -> int | None:
    return int(text) if text else None


def _write_archive(
    records: Iterator[bytes], output_dir: str, archive_bytes: int
) -> tuple[str, int]:
    """Write one archive from ``records`` to a temporary file and rename it on completion."""
    file_system, fs_path = FileSystem.from_uri(output_dir)
    file_system.create_dir(fs_path)
    name, bytes_written = uuid.uuid4().hex, 0
    with file_system.open_output_stream(
        f"{fs_path}/{name}.open", buffer_size=SLICE_BYTES
    ) as stream:
        for record in records:
            bytes_written += stream.write(record)
            if bytes_written >= archive_bytes:
                break
    file_system.move(f"{fs_path}/{name}.open", f"{fs_path}/{name}{_ARCHIVE_SUFFIX}")
    return f"{output_dir}/{name}{_ARCHIVE_SUFFIX}", bytes_written


def _record(page: dict, text: bytes, original: dict | None) -> bytes:
    digest = warc_format.digest(text)
    is_revisit = original is not None and original["page_id"] != page["page_id"]
    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": _make_record_id(page, digest),
        "WARC-Date": page["date"],
        "WARC-Target-URI": _escape_url(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": warc_format.REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, digest),
            "WARC-Refers-To-Date": original["date"],
            "WARC-Refers-To-Target-URI": _escape_url(original["url"]),
            "Refers-To-Page-ID": original["page_id"],
        }
    return warc_format.build_compressed_record(
        fields, warc_format.build_http_header(len(text)) + (b"" if is_revisit else text)
    )


def _make_record_id(page: dict, digest: str) -> str:
    """Build a deterministic record id so that a revisit can reference a response written by another task."""
    record_key = f"{page['url']} {page['date']} {page['page_id']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>"


def _escape_url(url: str) -> str:
    return _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url)
