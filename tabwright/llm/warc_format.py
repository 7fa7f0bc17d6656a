"""Serialization and parsing of WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import base64
import hashlib
import io
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_CRLF = b"\r\n"
_MAX_READ_BYTES = 1 << 24
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return (
        "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
        + block
        + 2 * _CRLF
    )


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, block)`` per record, with lowercase field names. Raise ``ValueError`` on corrupt input."""
    while line := stream.readline(_MAX_READ_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("A record does not begin with a WARC version.")
        fields = _read_fields(stream)
        # Read the block incrementally so a corrupt Content-Length cannot trigger a huge allocation.
        parts = []
        remaining_bytes = int(fields.get("content-length", ""))
        while remaining_bytes > 0 and (
            part := stream.read(min(remaining_bytes, _MAX_READ_BYTES))
        ):
            parts.append(part)
            remaining_bytes -= len(part)
        if remaining_bytes:
            raise ValueError("A block is not as long as its Content-Length.")
        yield fields, b"".join(parts)


def build_http_headers(content_length: int | None) -> bytes:
    """Build the status line and headers of an HTML response, using chunked encoding if no length is given."""
    framing = (
        "Transfer-Encoding: chunked"
        if content_length is None
        else f"Content-Length: {content_length}"
    )
    return f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n{framing}\r\n\r\n".encode()


def build_http_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP response, using chunked encoding if ``payload`` exceeds ``chunk_bytes``."""
    if len(payload) <= chunk_bytes:
        return build_http_headers(len(payload)) + payload
    chunks = [
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    ]
    return build_http_headers(None) + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def split_http(block: bytes) -> tuple[dict[str, str], bytes]:
    """Split an HTTP message into its header fields and raw body."""
    stream = io.BytesIO(block)
    stream.readline()
    return _read_fields(stream), stream.read()


def decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked body, discarding extensions and trailers. Raise ``ValueError`` on invalid framing."""
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            return b"".join(chunks)
        if end > len(body) or not (line_end_match := _LINE_END.match(body, end)):
            break
        chunks.append(body[size_match.end() : end])
        offset = line_end_match.end()
    raise ValueError("The chunks of a body are cut or malformed.")


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while (
        line := stream.readline(_MAX_READ_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields
