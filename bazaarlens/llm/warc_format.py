"""WARC 1.1 record serialization and framing for Zstandard-compressed archives."""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator, Mapping
from urllib.parse import quote

import zstandard

# Magic numbers of Zstandard frames. The WARC convention reserves one skippable frame type for the
# dictionary, and readers skip the others.
ZSTD_FRAME_MAGIC = 0xFD2FB528
SKIPPABLE_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)
DICTIONARY_FRAME_MAGIC = 0x184D2A5D

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URI = "about:invalid"

_FRAME_HEADER_BYTES = 8
_URI_CHARACTERS = "".join(map(chr, range(0x21, 0x7F)))
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 14


def skippable_frame(magic: int, content: bytes = b"") -> bytes:
    """Build a skippable frame, which standard Zstandard decoders ignore."""
    return struct.pack("<II", magic, len(content)) + content


def sha1_base32(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used in WARC headers."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _record_id(page_id: int | None, uri: str, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {uri} {digest}').urn}>"


def _encode_uri(url: str | None) -> str:
    return UNKNOWN_URI if url is None else quote(url, safe=_URI_CHARACTERS)


def _render_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in raw_headers.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}


def render_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: Mapping | None,
) -> bytes:
    """Serialize a response record, or a revisit if ``original`` gives a ``page_id`` and ``url``."""
    digest = sha1_base32(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _render_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, _encode_uri(url), digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                original["page_id"], _encode_uri(original["url"]), digest
            ),
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _render_headers("WARC/1.1", headers) + block + _BLANK_LINE


def parse_record(record: bytes) -> dict[str, object]:
    """Parse one WARC record. A response's length and digest are computed from its payload."""
    raw_headers, _, body = record.partition(_BLANK_LINE)
    headers = _parse_headers(raw_headers)
    block = body[: int(headers.get("content-length", 0))]
    if not raw_headers.startswith(b"WARC/") or body[len(block) :] != _BLANK_LINE:
        raise ValueError("a frame does not hold exactly one WARC record")

    raw_http_headers, payload = b"", block
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_headers, _, payload = block.partition(_BLANK_LINE)
    algorithm, _, declared_digest = headers.get("warc-payload-digest", "").partition(
        ":"
    )
    if headers["warc-type"] == "revisit":
        payload = None
        length = _parse_headers(raw_http_headers).get("content-length")
        digest = declared_digest
    else:
        length = len(payload)
        digest = sha1_base32(payload)
        if algorithm == "sha1" and digest != declared_digest:
            raise ValueError(
                f"the payload of {headers['warc-record-id']} does not match its digest"
            )

    def to_optional_int(value: str | int | None) -> int | None:
        return None if value is None else int(value)

    uri = headers.get("warc-target-uri")
    return {
        "page_id": to_optional_int(headers.get("page-id")),
        "url": None if uri == UNKNOWN_URI else uri,
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "refers_to": to_optional_int(headers.get("refers-to-page-id")),
        "refers_to_record": headers.get("warc-refers-to"),
        "payload": payload,
        "payload_bytes": to_optional_int(length),
        "payload_digest": digest,
    }


def decompress_records(archive: memoryview) -> Iterator[tuple[int, bytes]]:
    """Yield each record's frame offset and decompressed bytes, using the archive's dictionary."""
    decompressor = zstandard.ZstdDecompressor()
    position = 0
    while position < len(archive):
        start = position
        magic = int.from_bytes(archive[start : start + 4], "little")
        if magic in SKIPPABLE_MAGIC_RANGE:
            content_start = start + _FRAME_HEADER_BYTES
            position = content_start + int.from_bytes(
                archive[start + 4 : content_start], "little"
            )
            if position > len(archive):
                raise ValueError(f"the archive ends inside the frame at byte {start}")
            if magic == DICTIONARY_FRAME_MAGIC:
                content = bytes(archive[content_start:position])
                if int.from_bytes(content[:4], "little") == ZSTD_FRAME_MAGIC:
                    content = (
                        zstandard.ZstdDecompressor().decompressobj().decompress(content)
                    )
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(content)
                )
            continue
        frame_decoder = decompressor.decompressobj()
        parts = []
        while not frame_decoder.eof:
            chunk = archive[position : position + _READ_BYTES]
            if not chunk:
                raise ValueError(f"the archive ends inside the frame at byte {start}")
            parts.append(frame_decoder.decompress(chunk))
            position += len(chunk)
        position -= len(frame_decoder.unused_data)
        yield start, b"".join(parts)
