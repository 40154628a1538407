"""Build and parse individual WARC 1.1 web archive records, and build their CDXJ index lines."""

import gzip
import json
import zlib
from base64 import b32encode
from datetime import datetime, timezone
from hashlib import sha1
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REVISIT_MIME = "warc/revisit"

_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)


class Record(NamedTuple):
    """A WARC record: ``headers`` keyed by lowercase name, and ``payload`` without HTTP headers."""

    headers: dict[str, str]
    payload: bytes


def compute_payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of a payload."""
    return b32encode(sha1(payload, usedforsecurity=False).digest()).decode()


def parse_record(data: bytes) -> Record:
    """Parse one uncompressed or gzipped record, raising ``ValueError`` if it is corrupt."""
    try:
        uncompressed = gzip.decompress(data) if data.startswith(_GZIP_MAGIC) else data
    except (gzip.BadGzipFile, zlib.error, EOFError) as error:
        raise ValueError(f"the record cannot be unpacked: {error}") from error
    header_bytes, _, body = uncompressed.partition(_HEADER_TERMINATOR)
    version, *lines = header_bytes.decode(errors="replace").split("\r\n")
    headers = {
        name.lower(): value.strip()
        for name, _, value in (x.partition(":") for x in lines)
    }
    length = headers.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdecimal()
        or int(length) > len(body)
    ):
        raise ValueError("there is no whole record at this place")
    block = body[: int(length)]
    is_http = headers.get("content-type", "").startswith("application/http")
    return Record(headers, block.partition(_HEADER_TERMINATOR)[2] if is_http else block)


def build_page_record(page: dict, digest: str, captured_at: datetime) -> bytes:
    """Build a gzipped response record for ``page``, or a revisit if it has an ``original``."""
    original = page["original"]
    date = f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    block = (
        _HTTP_HEADER_TEMPLATE.format(len(page["payload"])).encode() + _HEADER_TERMINATOR
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    else:
        block += page["payload"]
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return gzip.compress(
        header_bytes + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR,
        compresslevel=4,
        mtime=0,
    )


def build_index_line(
    page: dict, digest: str, captured_at: datetime, **location: str | int
) -> bytes:
    """Build a page record's CDXJ index line. ``location`` holds its filename, offset and length."""
    uri = target_uri(page)
    host, _, path = uri.lower().split("://", 1)[-1].partition("/")
    surt_key = ",".join(reversed(host.split("."))) + ")/" + path
    mime = REVISIT_MIME if page["original"] else "text/html"
    fields = {
        "url": uri,
        "mime": mime,
        "status": 200,
        "digest": f"sha1:{digest}",
    } | location
    timestamp = f"{captured_at.astimezone(timezone.utc):%Y%m%d%H%M%S}"
    return f"{surt_key} {timestamp} {json.dumps(fields)}\n".encode()


def target_uri(page: dict) -> str:
    """Return the page URL, percent-encoded for use in a header, or a URN if the URL is missing."""
    return (
        quote(page["url"], safe=punctuation)
        if page["url"]
        else f"urn:page:{page['page_id']}"
    )


def _record_id(page: dict, digest: str) -> str:
    name = f"{page['page_id']} {target_uri(page)} {digest}"
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"
