"""Serialization and parsing of WARC 1.1 records (ISO 28500) and their HTTP responses."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_MAX_LINE_BYTES = 1 << 24
_READ_BYTES = 1 << 24
_CHUNKED = re.compile(rb"^transfer-encoding:[^\n]*\bchunked[ \t]*\r?$", re.I | re.M)
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


class WarcFormatError(ValueError):
    """Raised when a WARC record or its HTTP message is malformed."""


def record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record as a standalone gzip member, omitting fields set to None."""
    lines = "".join(
        [f"{name}: {value}\r\n" for name, value in fields.items() if value is not None]
    )
    header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
    return zlib.compress(b"".join([header, block, b"\r\n\r\n"]), level=1, wbits=31)


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise WarcFormatError("no record starts here")
        fields, name = {}, None
        while (
            line := stream.readline(_MAX_LINE_BYTES)
            .decode(errors="replace")
            .rstrip("\r\n")
        ):
            if name and line[0] in " \t":
                value = fields[name] + " " + line.lstrip(" \t")
            else:
                name, _, value = line.partition(":")
                name = name.lower()
            fields[name] = value.strip(" \t")
        length = fields.get("content-length", "")
        if not length.isdecimal():
            raise WarcFormatError("a record has no length")
        yield fields, _read_exactly(stream, int(length))


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read exactly ``length`` bytes, in chunks so a corrupt length cannot over-allocate memory."""
    chunks = []
    while length:
        chunks.append(stream.read(min(length, _READ_BYTES)))
        if not chunks[-1]:
            raise WarcFormatError("a record is cut off")
        length -= len(chunks[-1])
    return b"".join(chunks)


def build_http_header(framing_header: str) -> bytes:
    lines = [
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        framing_header,
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def build_http_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP response, using chunked encoding if ``payload`` exceeds ``chunk_bytes``."""
    if len(payload) <= chunk_bytes:
        return build_http_header(f"Content-Length: {len(payload)}") + payload
    chunks = [
        payload[pos : pos + chunk_bytes] for pos in range(0, len(payload), chunk_bytes)
    ]
    encoded_chunks = [b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]]
    return b"".join([build_http_header("Transfer-Encoding: chunked"), *encoded_chunks])


def parse_http_payload(message: bytes) -> bytes:
    """Return the HTTP message body, stripping any chunk sizes, chunk extensions and trailers."""
    header, separator, body = message.partition(b"\r\n\r\n")
    if not separator:
        raise WarcFormatError("the HTTP header does not end")
    if not _CHUNKED.search(header):
        return body
    chunks, pos = [], 0
    while size_match := _CHUNK_SIZE.match(body, pos):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            return b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[size_match.end() : end])
        pos = end + 2
    raise WarcFormatError("the chunks are cut off or wrongly sized")
