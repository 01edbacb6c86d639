"""Serialize and parse WARC records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 14
_DIGESTS = ("md5", "sha1", "sha256", "sha512")


class WarcRecord(NamedTuple):
    """A parsed record with its file `offset`, lowercased header names and `error`, if any."""

    offset: int
    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes | None
    error: str | None


def sha256_digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def gzip_member(content: bytes) -> bytes:
    return zlib.compress(content, wbits=_GZIP)


def serialize_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize an uncompressed record, adding the block digest and content length headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": sha256_digest(block),
        "Content-Length": len(block),
    }
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield all records from a seekable stream, holding only one in memory at a time.

    A corrupt gzip member yields a record with `error` set; reading resumes at the next valid one.
    """
    for offset, content in _iter_gzip_members(stream):
        if content is None:
            yield WarcRecord(offset, {}, {}, None, "damaged gzip member")
        start = 0
        while content and start < len(content):
            record, start = _parse_record(offset, content, start)
            yield record


def _iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, bytes | None]]:
    """Yield `(offset, content)` per gzip member, and `(offset, None)` once per corrupt region."""
    offset, is_resyncing = 0, False
    pending = stream.read(_READ_BYTES)
    while pending:
        decompressor = zlib.decompressobj(_GZIP)
        parts = []
        try:
            while pending and not decompressor.eof:
                parts.append(decompressor.decompress(pending))
                pending = decompressor.unused_data or stream.read(_READ_BYTES)
        except zlib.error:
            parts = []
        if decompressor.eof or not is_resyncing:
            yield offset, b"".join(parts) if decompressor.eof else None
        if is_resyncing := not decompressor.eof:
            pending = _read_from_next_magic(stream, offset + 1)
        offset = stream.tell() - len(pending)


def _read_from_next_magic(stream: BinaryIO, start: int) -> bytes:
    stream.seek(start)
    window = b""
    while chunk := stream.read(_READ_BYTES):
        window = window[1 - len(_GZIP_MAGIC) :] + chunk
        if (magic_pos := window.find(_GZIP_MAGIC)) >= 0:
            return window[magic_pos:]
    return b""


def _parse_record(offset: int, content: bytes, start: int) -> tuple[WarcRecord, int]:
    """Return the record at `start`, framed by its Content-Length, and the next record's position."""
    header_end = content.find(_BLANK_LINE, start)
    if header_end < 0 or not content.startswith(b"WARC/", start):
        return WarcRecord(offset, {}, {}, None, "no WARC header"), len(content)
    headers = _fields(content[start:header_end])
    length = headers.get("content-length", "")
    block_start = header_end + len(_BLANK_LINE)
    block_end = (
        block_start + int(length) if length.isdecimal() and len(length) < 19 else None
    )
    if block_end is None or not content.startswith(_BLANK_LINE, block_end):
        return WarcRecord(offset, headers, {}, None, "wrong Content-Length"), len(
            content
        )

    payload = block = content[block_start:block_end]
    http_headers = {}
    if headers.get("content-type", "").lower().startswith("application/http"):
        raw_http_headers, _, payload = block.partition(_BLANK_LINE)
        http_headers = _fields(raw_http_headers)
    error = _digest_error("block", headers, block)
    # The payload digest of a revisit or truncated record covers bytes that the record lacks.
    if headers.get("warc-type") != "revisit" and "warc-truncated" not in headers:
        error = error or _digest_error("payload", headers, payload)
    return WarcRecord(offset, headers, http_headers, payload, error), block_end + len(
        _BLANK_LINE
    )


def _fields(raw_headers: bytes) -> dict[str, str]:
    """Parse the header fields after the start line, unfolding lines and merging repeated names."""
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields: dict[str, str] = {}
    for line in unfolded.split("\r\n")[1:]:
        name, _, value = line.partition(":")
        name, value = name.strip().lower(), value.strip()
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _digest_error(part: str, headers: dict[str, str], content: bytes) -> str | None:
    if (digest_header := headers.get(f"warc-{part}-digest")) is None:
        return None
    label, _, expected = digest_header.lower().partition(":")
    if (algorithm := label.replace("-", "")) not in _DIGESTS:
        return f"unknown {part} digest algorithm"
    actual = hashlib.new(algorithm, content).digest()
    encodings = actual.hex(), base64.b32encode(actual).decode().lower().rstrip("=")
    return None if expected.rstrip("=") in encodings else f"wrong {part} digest"
