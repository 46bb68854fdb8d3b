"""Serialization and parsing of individual WARC records."""

from __future__ import annotations

import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

from spendloom.errors import SpendloomError

PAGE_ID_HEADER = "WARC-Page-ID"
REFERS_TO_PAGE_ID_HEADER = "WARC-Refers-To-Page-ID"

_VERSION_LINE = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class DamagedArchiveError(SpendloomError):
    """Raised when an archive's contents do not match its headers or manifest."""


@dataclass(frozen=True)
class PageRef:
    """The ID and URL that identify a page in an archive."""

    page_id: int | None
    url: str | None

    @property
    def uri(self) -> str:
        """The percent-encoded URL for use in headers, or a placeholder URN if the URL is missing."""
        if self.url:
            return quote(self.url, safe=string.punctuation)
        return f"urn:page:{'unknown' if self.page_id is None else self.page_id}"

    def record_id(self, payload_digest: str, date: str) -> str:
        """Return a deterministic record ID, so a revisit can reference the record without a lookup."""
        return _record_id(f"{self.uri} {self.page_id} {payload_digest} {date}")


@dataclass(frozen=True)
class Record:
    """A WARC record consisting of header fields and a content block."""

    fields: Mapping[str, str]
    block: bytes

    def to_bytes(self) -> bytes:
        """Serialize the record, adding the block digest and content length headers."""
        fields = {
            **self.fields,
            "WARC-Block-Digest": labelled_digest(self.block),
            "Content-Length": len(self.block),
        }
        header = "\r\n".join(
            f"{name}: {value}" for name, value in fields.items()
        ).encode()
        return b"".join([_VERSION_LINE, header, _BLANK_LINE, self.block, _BLANK_LINE])

    def http_message(self) -> tuple[dict[str, str], bytes]:
        """Parse the content block as an HTTP response and return its headers and body."""
        head, _, body = self.block.partition(_BLANK_LINE)
        return _parse_headers(head.split(b"\r\n")[1:]), body


def labelled_digest(content: bytes) -> str:
    """Return the digest of ``content`` as a ``sha256:<hex>`` header value."""
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def build_warcinfo_record(name: str, date: str) -> Record:
    """Build the ``warcinfo`` record written at the start of each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(f"{name} {date}"),
        "WARC-Date": date,
    }
    block = b"software: spendloom\r\nformat: WARC File Format 1.1\r\n"
    return Record({**fields, "Content-Type": "application/warc-fields"}, block)


def build_response_record(page: PageRef, payload: bytes, date: str) -> Record:
    """Build a ``response`` record containing the full payload."""
    return Record(
        _build_page_headers("response", page, labelled_digest(payload), date),
        _HTTP_HEADER_TEMPLATE % len(payload) + payload,
    )


def build_revisit_record(
    page: PageRef, sha256: bytes, n_bytes: int, date: str, original: PageRef
) -> Record:
    """Build a ``revisit`` record that references ``original``.

    The block contains only the HTTP header, so only the payload's digest and length are needed.
    """
    digest = f"sha256:{sha256.hex()}"
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id(digest, date),
        "WARC-Refers-To-Target-URI": original.uri,
        "WARC-Refers-To-Date": date,
        REFERS_TO_PAGE_ID_HEADER: str(original.page_id),
    }
    return Record(
        _build_page_headers("revisit", page, digest, date) | revisit_headers,
        _HTTP_HEADER_TEMPLATE % n_bytes,
    )


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream, validating each against its block digest."""
    while first_line := stream.readline():
        if first_line != _VERSION_LINE:
            raise DamagedArchiveError(f"Expected a record, found {first_line[:40]!r}.")
        fields = _parse_headers(
            list(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        )
        block = stream.read(int(fields.get("Content-Length", 0)))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE or labelled_digest(
            block
        ) != fields.get("WARC-Block-Digest"):
            raise DamagedArchiveError(
                f"Record {fields.get('WARC-Record-ID')} is cut off or altered."
            )
        yield Record(fields, block)


def _build_page_headers(
    record_type: str, page: PageRef, payload_digest: str, date: str
) -> dict[str, str]:
    return {
        "WARC-Type": record_type,
        "WARC-Record-ID": page.record_id(payload_digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": page.uri,
        **({} if page.page_id is None else {PAGE_ID_HEADER: str(page.page_id)}),
        "WARC-Payload-Digest": payload_digest,
        "Content-Type": "application/http; msgtype=response",
    }


def _parse_headers(lines: list[bytes]) -> dict[str, str]:
    return {
        name: value.strip()
        for name, _, value in (line.decode().partition(":") for line in lines)
    }


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
