"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import re
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from hashlib import sha1
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# WARC profile for a revisit whose payload is identical to that of the referenced record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_WBITS = 31
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_READ_BYTES = 1 << 16


class Record(NamedTuple):
    """A parsed WARC record. Revisits have a payload digest but no payload."""

    record_id: str | None
    record_type: str | None
    page_id: int | None
    url: str | None
    payload_digest: str | None
    refers_to_record: str | None
    payload: bytes | None


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, the conventional format in web archives."""
    return b32encode(sha1(payload, usedforsecurity=False).digest()).decode()


def safe_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters to prevent header injection. Defaults to ``about:blank``."""
    return _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url or "about:blank")


def pack_record(headers: Mapping[str, object], payload: bytes, level: int) -> bytes:
    """Serialize and gzip an HTTP response record, skipping null headers. Revisits omit the body."""
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_header.encode() + (
        b"" if headers["WARC-Type"] == "revisit" else payload
    )
    all_headers = {
        **headers,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"{name}: {value}\r\n"
        for name, value in all_headers.items()
        if value is not None
    )
    return zlib.compress(
        f"WARC/1.1\r\n{header_text}\r\n".encode() + block + b"\r\n\r\n",
        level,
        _GZIP_WBITS,
    )


def unpack_record(member: bytes) -> Record:
    """Decompress and parse one record."""
    return parse_record(zlib.decompress(member, _GZIP_WBITS))


def parse_record(content: bytes) -> Record:
    """Parse one uncompressed record. If it has a payload, recompute the digest instead of trusting the header."""
    header_bytes, _, body = content.partition(b"\r\n\r\n")
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(headers.get("content-length", -1))
    if (
        not version.startswith("WARC/")
        or not 0 <= length <= len(body)
        or body[length:].strip()
    ):
        raise ValueError("a gzip member does not hold exactly one WARC record")

    payload = body[:length]
    if headers.get("content-type", "").startswith("application/http"):
        payload = b"".join(_BLANK_LINE.split(payload, maxsplit=1)[1:])
    is_revisit = headers.get("warc-type") == "revisit"
    header_digest = headers.get("warc-payload-digest", "").rpartition(":")[2] or None
    return Record(
        record_id=headers.get("warc-record-id"),
        record_type=headers.get("warc-type"),
        page_id=int(headers["page-id"]) if "page-id" in headers else None,
        url=headers.get("warc-target-uri"),
        payload_digest=header_digest if is_revisit else payload_digest(payload),
        refers_to_record=headers.get("warc-refers-to"),
        payload=None if is_revisit else payload,
    )


def gzip_members(file: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield each gzip member's offset, compressed length and content, holding one in memory at a time."""
    offset, buffer = 0, b""
    while buffer := buffer or file.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or file.read(_READ_BYTES)):
                raise ValueError(f"the archive ends inside the record at byte {offset}")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, b"".join(chunks)
        offset += length
