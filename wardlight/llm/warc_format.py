"""Streaming reader and writer for WARC 1.1 records (ISO 28500). Payloads are processed one chunk at a time."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

from wardlight.errors import WardlightError

MAX_HEADER_BYTES = 1 << 20

_LINE_END = b"\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_LEVEL = 3


class CorruptArchiveError(WardlightError):
    """Raised when a file is truncated or is not a sequence of WARC records."""


class Chunk(NamedTuple):
    """A payload chunk, with the cumulative payload length and digest up to the end of the chunk."""

    chunk_no: int
    data: bytes
    is_last: bool
    payload_bytes: int
    payload_digest: str


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a header block, omitting fields whose value is ``None``."""
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
        "",
        "",
    ]
    return _LINE_END.join(line.encode() for line in lines)


def write_record(
    out: BinaryIO,
    fields: Mapping[str, object],
    http_header: bytes,
    payload: Iterable[bytes],
    payload_bytes: int,
) -> None:
    """Write a record as a separate gzip member."""
    compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_WBITS)
    warc_header = format_header(
        "WARC/1.1", {**fields, "Content-Length": len(http_header) + payload_bytes}
    )
    out.write(compressor.compress(warc_header + http_header))
    for chunk in payload:
        out.write(compressor.compress(chunk))
    out.write(compressor.compress(2 * _LINE_END) + compressor.flush())


def read_records(
    stream: BinaryIO, chunk_bytes: int
) -> Iterator[tuple[dict[str, str], Chunk]]:
    """Yield ``(fields, chunk)`` for every payload chunk of every record, with field names lowercased.

    The payload is the record block without its HTTP header, if any. An empty payload yields one empty chunk.
    """
    while version := stream.readline(MAX_HEADER_BYTES):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise CorruptArchiveError(f"a record starts with {version[:20]!r}")
        fields = _fields(_read_header_lines(stream, MAX_HEADER_BYTES))
        if not fields.get("content-length", "").isdecimal():
            raise CorruptArchiveError("a record has no length")
        remaining_bytes = int(fields["content-length"])
        if fields.get("content-type", "").startswith("application/http"):
            remaining_bytes -= sum(
                map(
                    len,
                    _read_header_lines(stream, min(remaining_bytes, MAX_HEADER_BYTES)),
                )
            )
        yield from (
            (fields, chunk)
            for chunk in _read_payload_chunks(stream, remaining_bytes, chunk_bytes)
        )


def _read_header_lines(stream: BinaryIO, max_bytes: int) -> Iterator[bytes]:
    """Yield lines up to and including the first blank line, reading at most ``max_bytes``."""
    while line := stream.readline(max_bytes):
        max_bytes -= len(line)
        yield line
        if not line.strip(_LINE_END):
            return


def _fields(lines: Iterable[bytes]) -> dict[str, str]:
    fields, name = {}, None
    for line in (line.decode(errors="replace") for line in lines):
        if line[0] in " \t" and name:
            fields[name] += f" {line.strip()}"
        elif ":" in line:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def _read_payload_chunks(
    stream: BinaryIO, length: int, chunk_bytes: int
) -> Iterator[Chunk]:
    hasher = hashlib.sha1()
    for chunk_no, start in enumerate(range(0, max(length, 1), chunk_bytes)):
        end = min(start + chunk_bytes, length)
        data = stream.read(end - start)
        if len(data) < end - start:
            raise CorruptArchiveError("a record is cut short")
        hasher.update(data)
        yield Chunk(chunk_no, data, end == length, end, base32(hasher.digest()))
