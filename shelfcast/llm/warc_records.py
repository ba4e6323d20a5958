"""Serialise and parse WARC 1.1 records (ISO 28500), each an independently readable gzip member."""

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Mapping
from typing import Any
from urllib.parse import quote

# Higher levels take twice as long and reduce the size by only a few percent.
GZIP_LEVEL = 3

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLANK_LINE = b"\r\n\r\n"


class CorruptRecordError(ValueError):
    """Raised when a record's content does not match its header or index entry."""


def base32(sha1: bytes) -> str:
    """Encode a digest in Base32, the conventional encoding in WARC files."""
    return base64.b32encode(sha1).decode()


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the warcinfo record that starts an archive file."""
    header = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialise_record(
        header, b"software: shelfcast\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: Mapping[str, Any], date: str) -> bytes:
    """Build a response record with the page's `payload`, or a revisit record with only its HTTP header.

    Page ids are stored in two extension fields. Characters not allowed in a URI are percent-encoded.
    """
    digest = page["payload_digest"]
    header = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _record_id(f"{page['page_id']}:{digest}"),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if page["record_type"] == "revisit":
        header["WARC-Profile"] = REVISIT_PROFILE
        header["WARC-Refers-To"] = _record_id(f"{page['refers_to']}:{digest}")
        header["Refers-To-Page-ID"] = page["refers_to"]
    http_header = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    return _serialise_record(
        header,
        _format_header("HTTP/1.1 200 OK", http_header) + (page["payload"] or b""),
    )


def parse_page_record(gzip_member: bytes, expected_digest: str) -> dict[str, Any]:
    """Parse a record from `build_page_record` and validate its length and digest. Revisits have no payload."""
    header, body = _parse_header(gzip.decompress(gzip_member))
    http_header, payload = _parse_header(body[: -len(BLANK_LINE)])
    is_revisit = header["WARC-Type"] == "revisit"
    header_digest = header["WARC-Payload-Digest"].removeprefix("sha1:")
    digest = header_digest if is_revisit else base32(hashlib.sha1(payload).digest())
    if len(body) != int(header["Content-Length"]) + len(BLANK_LINE) or {
        header_digest,
        digest,
    } != {expected_digest}:
        raise CorruptRecordError(
            f"Record {header['WARC-Record-ID']} has a wrong length or digest"
        )
    return {
        "page_id": int(header["Page-ID"]) if "Page-ID" in header else None,
        "target_uri": header["WARC-Target-URI"],
        "record_type": header["WARC-Type"],
        "payload_bytes": (
            int(http_header["Content-Length"]) if is_revisit else len(payload)
        ),
        "payload_digest": digest,
        "refers_to": int(header["Refers-To-Page-ID"]) if is_revisit else None,
        "payload": None if is_revisit else payload,
    }


def _serialise_record(header: Mapping[str, Any], block: bytes) -> bytes:
    header_bytes = _format_header("WARC/1.1", {**header, "Content-Length": len(block)})
    return gzip.compress(header_bytes + block + BLANK_LINE, GZIP_LEVEL, mtime=0)


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_header(first_line: str, fields: Mapping[str, Any]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + BLANK_LINE


def _parse_header(content: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = content.partition(BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]),
        body,
    )
