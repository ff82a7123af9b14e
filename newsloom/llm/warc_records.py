"""Encode and decode WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_LINE_END = b"\r\n"
_HEADER_SPACE = " \t\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW_BITS = 16 + zlib.MAX_WBITS

# HTTP/1.1 message framing (RFC 9112). A bare LF is accepted as a line terminator.
_BLANK_LINE = re.compile(rb"\n\r?\n")
_CHUNKED = re.compile(rb"(?i)\ntransfer-encoding:.*\bchunked\b")
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,8})[ \t]*(?:;.*)?\r?\n")


class WarcError(ValueError):
    """Raised when an archive is truncated or is not valid WARC."""


def escape_header_uri(url: str) -> str:
    """Percent-encode spaces and control characters in a URL to prevent header injection."""
    return _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url)


def encode_record(
    headers: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize and compress a record, omitting headers whose value is None. The last byte is always zero.

    A gzip member ends with the high byte of its uncompressed size. If that is nonzero, an empty member is appended.
    """
    fields = (
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    header_bytes = "\r\n".join(
        ["WARC/1.1", *fields, f"Content-Length: {len(block)}", "", ""]
    ).encode()
    member = zlib.compress(
        header_bytes + block + 2 * _LINE_END, compression_level, _GZIP_WINDOW_BITS
    )
    return (
        member + zlib.compress(b"", wbits=_GZIP_WINDOW_BITS) if member[-1] else member
    )


def decode_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, block)`` for each record in a plain or gzipped archive, with header names lowercased."""
    stream = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    try:
        while version := stream.readline():
            if not version.startswith(b"WARC/1."):
                raise WarcError(f"A record begins with {version[:40]!r}")
            headers = _read_headers(stream)
            yield headers, _read_block(stream, headers)
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise WarcError(f"The archive cannot be decompressed: {error}") from error


def extract_payload(block: bytes) -> bytes:
    """Return the dechunked body of an HTTP response. Other blocks, such as DNS responses, are returned unchanged."""
    if not block.startswith(b"HTTP/"):
        return block
    separator = _BLANK_LINE.search(block)
    if separator is None:
        return b""
    body = block[separator.end() :]
    return (
        _decode_chunked_body(body)
        if _CHUNKED.search(block, 0, separator.start())
        else body
    )


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    """Parse a record's headers, treating lines that start with whitespace as continuation lines."""
    headers, name = {}, None
    while (line := stream.readline()) not in (_LINE_END, b""):
        text = line.decode(errors="replace")
        if name and text.startswith((" ", "\t")):
            value = f"{headers[name.lower()]} {text.lstrip(_HEADER_SPACE)}"
        else:
            name, _, value = text.partition(":")
        headers[name.lower()] = value.strip(_HEADER_SPACE)
    return headers


def _read_block(stream: BinaryIO, headers: Mapping[str, str]) -> bytes:
    length = headers.get("content-length", "")
    if not length.isdecimal():
        raise WarcError(f"Record {headers.get('warc-record-id')} has no valid length")
    block = stream.read(int(length))
    if stream.read(4) != 2 * _LINE_END:
        raise WarcError(
            f"Record {headers.get('warc-record-id')} does not end where its length says"
        )
    return block


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked body, or return it unchanged if malformed: some crawlers dechunk it but keep the header."""
    chunks, offset = [], 0
    while size_line := _CHUNK_SIZE.match(body, offset):
        size = int(size_line[1], 16)
        if not size:
            return b"".join(chunks)
        offset = size_line.end() + size
        chunks.append(body[size_line.end() : offset])
    return body
