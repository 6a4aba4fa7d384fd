"""Build and parse WARC 1.1 (ISO 28500) records for HTML pages, each compressed as a separate gzip member."""

import re
import uuid
import zlib
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
# Standard profile URI for a revisit whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_GZIP_WBITS = 31
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")


class WarcRecord(NamedTuple):
    """A parsed record: its WARC header fields and its content block without the HTTP header."""

    fields: dict[str, str]
    payload: bytes


def gzip_member(content: bytes, level: int) -> bytes:
    return zlib.compress(content, level, _GZIP_WBITS)


def gunzip_member(member: bytes) -> bytes:
    return zlib.decompress(member, _GZIP_WBITS)


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record that starts a WARC file."""
    fields = {
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _record(
        "warcinfo",
        record_id(file_name),
        fields,
        b"software: tiffin\r\nformat: WARC File Format 1.1\r\n",
    )


def build_page_record(page: Mapping, date: str) -> bytes:
    """Build a response record with the page's ``payload``, or a revisit record without it if ``refers_to`` is set."""
    fields = {
        "WARC-Date": date,
        "WARC-Target-URI": _to_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    warc_record_id = record_id(page["page_id"], page["url"], page["digest"])
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}"
    if page["refers_to"] is None:
        return _record(
            RESPONSE,
            warc_record_id,
            fields,
            http_header.encode() + _BLANK_LINE + page["payload"],
        )
    fields |= {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": record_id(
            page["refers_to"], page["refers_to_url"], page["digest"]
        ),
        "WARC-Refers-To-Target-URI": _to_target_uri(page["refers_to_url"]),
        "WARC-Refers-To-Date": date,
    }
    return _record(REVISIT, warc_record_id, fields, http_header.encode() + _BLANK_LINE)


def parse_record(record: bytes) -> WarcRecord:
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError("this is not one whole WARC record")
    return WarcRecord(fields, body[body.index(_BLANK_LINE) + len(_BLANK_LINE) : length])


def record_id(*key_parts: object) -> str:
    """Return a deterministic record id that any task can compute and that is stable across retries."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _to_target_uri(url: str | None) -> str:
    return (
        _UNSAFE_URI_CHARS.sub(lambda match: quote(match[0]), url)
        if url
        else "about:blank"
    )


def _record(
    record_type: str, warc_record_id: str, fields: Mapping[str, object], block: bytes
) -> bytes:
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": warc_record_id,
        **fields,
        "Content-Length": len(block),
    }
    lines = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join([f"WARC/1.1{lines}".encode(), _BLANK_LINE, block, _BLANK_LINE])
