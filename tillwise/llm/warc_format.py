"""Read and write WARC 1.1 records, each compressed as a separate gzip member so it can be indexed by offset."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_LINE_END = "\r\n"
_BLANK_LINE = b"\r\n\r\n"
_GZIP, _FASTEST = 31, 1
_READ_BYTES = 1 << 15


class Record(NamedTuple):
    """A WARC record with its byte offset and compressed size. The keys of ``fields`` are lowercase."""

    offset: int
    stored_bytes: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block without its HTTP header."""
        return self.block.partition(_BLANK_LINE)[2]


class DamagedArchiveError(ValueError):
    """Raised when an archive is truncated or a record does not match its header."""


def digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_http_header(content_length: int) -> bytes:
    """Build an HTTP 200 response header for an HTML page."""
    lines = [
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {content_length}",
    ]
    return _LINE_END.join(lines).encode() + _BLANK_LINE


def build_compressed_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a gzip member, omitting fields whose value is ``None``."""
    field_lines = [
        f"{name}: {value}" for name, value in fields.items() if value is not None
    ]
    header = _LINE_END.join(
        ["WARC/1.1", *field_lines, f"Content-Length: {len(block)}"]
    ).encode()
    compressor = zlib.compressobj(_FASTEST, wbits=_GZIP)
    return (
        compressor.compress(header + _BLANK_LINE + block + _BLANK_LINE)
        + compressor.flush()
    )


def parse_header_fields(message: bytes) -> dict[str, str]:
    """Parse the header fields of a WARC or HTTP message into a dict keyed by lowercase name."""
    _, *lines = (
        message.partition(_BLANK_LINE)[0].decode(errors="replace").split(_LINE_END)
    )
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Stream records from an archive, holding only one in memory at a time."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP)
        chunks = []
        consumed = 0
        while not decompressor.eof:
            buffer = buffer or stream.read(_READ_BYTES)
            if not buffer:
                raise DamagedArchiveError(
                    f"The archive ends inside the record at byte {offset}."
                )
            chunks.append(decompressor.decompress(buffer))
            consumed += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield _parse_record(b"".join(chunks), offset, consumed)
        offset += consumed


def _parse_record(content: bytes, offset: int, stored_bytes: int) -> Record:
    fields = parse_header_fields(content)
    block = content.partition(_BLANK_LINE)[2].removesuffix(_BLANK_LINE)
    if not content.startswith(b"WARC/") or fields.get("content-length") != str(
        len(block)
    ):
        raise DamagedArchiveError(
            f"The gzip member at byte {offset} is not one whole WARC record."
        )
    return Record(offset, stored_bytes, fields, block)
