"""Serialise and parse individual WARC 1.1 (ISO 28500) records, verifying digests on read."""

from __future__ import annotations

import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "about:blank"
_DIGEST_LABEL = "sha256:"
_GZIP_WBITS = 31


class Capture(NamedTuple):
    """The key of a record: URL, page id and the SHA-256 hex digest of the payload."""

    url: str | None
    page_id: int | None
    digest: str

    def record_id(self, occurrence: int = 0) -> str:
        return (
            f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ascii((*self, occurrence)))}>"
        )

    def target(self) -> str:
        """Return the target URI, percent-encoding spaces, line breaks and other characters invalid in a header."""
        return _NO_URL if self.url is None else quote(self.url, safe=string.punctuation)


class Record(NamedTuple):
    """A parsed record. Length and digest describe the full payload, which only response records contain."""

    page_id: int | None
    url: str | None
    record_id: str
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def build_compressed_record(
    capture: Capture,
    payload: bytes,
    original: Capture | None,
    date: str,
    occurrence: int,
) -> bytes:
    """Build a gzip member with a response, or a revisit of ``original``. ``occurrence`` distinguishes duplicate captures."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if original is None:
        block += payload
    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": capture.record_id(occurrence),
        "WARC-Date": date,
        "WARC-Target-URI": capture.target(),
        "Page-ID": capture.page_id,
        "WARC-Payload-Digest": _DIGEST_LABEL + capture.digest,
        "WARC-Block-Digest": _labelled_digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original is not None:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(),
            "WARC-Refers-To-Target-URI": original.target(),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    header_text = "\r\n".join(
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    return zlib.compress(
        b"".join([_VERSION, header_text.encode(), _BLANK_LINE, block, _BLANK_LINE]),
        wbits=_GZIP_WBITS,
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records of an uncompressed stream. Raises ``ValueError`` on a truncated record or digest mismatch."""
    while version := stream.readline():
        if version != _VERSION:
            raise ValueError(f"expected the start of a record, found {version[:40]!r}")
        headers = {}
        while line := stream.readline().rstrip():
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip()
        block = stream.read(int(headers["Content-Length"]))
        http_headers, _, payload = block.partition(_BLANK_LINE)
        is_response = headers["WARC-Type"] == "response"
        if (
            stream.read(len(_BLANK_LINE)) != _BLANK_LINE
            or _labelled_digest(block) != headers["WARC-Block-Digest"]
            or (
                is_response
                and _labelled_digest(payload) != headers["WARC-Payload-Digest"]
            )
        ):
            raise ValueError(f"record {headers['WARC-Record-ID']} is damaged")
        yield Record(
            page_id=_parse_optional_int(headers.get("Page-ID")),
            url=(
                None
                if headers["WARC-Target-URI"] == _NO_URL
                else headers["WARC-Target-URI"]
            ),
            record_id=headers["WARC-Record-ID"],
            record_type=headers["WARC-Type"],
            refers_to=_parse_optional_int(headers.get("Refers-To-Page-ID")),
            payload_bytes=(
                len(payload)
                if is_response
                else int(http_headers.rpartition(b"Content-Length:")[2])
            ),
            payload_digest=headers["WARC-Payload-Digest"].removeprefix(_DIGEST_LABEL),
            payload=payload if is_response else None,
        )


def _labelled_digest(data: bytes) -> str:
    return _DIGEST_LABEL + hashlib.sha256(data).hexdigest()


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
