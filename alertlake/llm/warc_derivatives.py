"""Metadata and plain-text records derived from WARC response records.

Each response gives a ``metadata`` record (status, headers and digests as WARC
fields) and, if it holds text, a ``conversion`` record with the page's visible
text. Both refer to the response by its record id, and repeat its target URI,
date and payload digest, so that a derived file can be traced back and checked
without the original block. Derived ids follow from the source id, so a task
that runs again writes the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

RECORDS = (
    "record_type string, record_id string, refers_to string, target_uri string, date string, content_type string, "
    "content_length long, block_digest string, payload_digest string, source_headers array<struct<name:string, value:string>>, "
    "block binary"
)
_HEADERS_TYPE = pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))
#: Markup whose content is not visible text, and any other markup.
_HIDDEN = re.compile(r"(?is)<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b[^>]*>.*?(?:</\1\s*>|\Z)")
_TITLE = re.compile(r"(?is)<title\b[^>]*>(.*?)</title\s*>")
#: A head up to its end tag or, where that is left out, to the first text or element that belongs to the body.
_HEAD = re.compile(
    r"""(?isx)<head\b[^>]*>(?:
    (?:<title\b[^>]*>.*?</title\s*>|(?!</head\b|<(?!(?:title|meta|link|base)\b)[a-z]).)*+</head\s*>
    |(?:\s|<title\b[^>]*>.*?</title\s*>|<(?:meta|link|base)\b(?:"[^"]*"|'[^']*'|[^>"'])*+>)*+)"""
)
_BREAKS = re.compile(r"(?i)<(?:/?(?:p|div|li|ul|ol|h[1-6]|tr|table|article|section|nav|header|footer|blockquote|pre)\b[^>]*|br\b[^>]*)>")
_TAG = re.compile(r"</?[A-Za-z!?][^>]*>")
_CHARSET = re.compile(r"(?i)charset\s*=\s*[\"']?([\w.:-]+)")
_CHUNK = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


def digest(data: bytes) -> str:
    """SHA-1 in the form that WARC files use."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers in order, and payload of an HTTP response; a block without headers is all payload."""
    head, gap, payload = block.partition(b"\r\n\r\n")
    if not gap or not head.startswith(b"HTTP/"):
        return "", [], block
    status, *lines = head.decode("latin-1").split("\r\n")
    headers = [(name.strip(), value.strip()) for name, colon, value in (x.partition(":") for x in lines) if colon]
    return status, headers, payload


def unchunked(payload: bytes) -> bytes:
    """A payload without its chunk sizes; one that has none is returned as it is."""
    parts, at = [], 0
    while size := _CHUNK.match(payload, at):
        length = int(size[1], 16)
        parts.append(payload[size.end() : size.end() + length])
        at = size.end() + length + 2
        if not length:
            break
    return b"".join(parts) if parts else payload


def _inflated(data: bytes, window: int) -> bytes:
    """All members of a deflated payload, as far as they go."""
    parts = []
    while data:
        member = zlib.decompressobj(window)
        try:
            parts.append(member.decompress(data))
        except zlib.error:
            if not parts:
                raise
            break
        data = member.unused_data
    return b"".join(parts)


def unpacked(payload: bytes, headers: list[tuple[str, str]]) -> bytes | None:
    """A payload without its transfer and content encodings; None if one of them cannot be undone.

    Some crawlers store payloads decoded but keep the headers, so a payload
    that lacks the marks of an encoding counts as decoded.
    """

    def codings(header: str) -> list[str]:
        return [c.strip().lower() for n, v in headers if n.lower() == header for c in v.split(",")]

    for coding in reversed(codings("content-encoding") + codings("transfer-encoding")):
        if coding == "chunked":
            payload = unchunked(payload)
        elif coding in ("gzip", "x-gzip"):
            if payload.startswith(b"\x1f\x8b"):
                try:
                    payload = _inflated(payload, 31)
                except zlib.error:
                    return None
        elif coding == "deflate":
            for window in (15, -15):
                try:
                    payload = _inflated(payload, window)
                    break
                except zlib.error:
                    continue
        elif coding == "zstd":
            if payload.startswith(b"\x28\xb5\x2f\xfd"):
                try:
                    payload = zstandard.ZstdDecompressor().decompressobj().decompress(payload)
                except zstandard.ZstdError:
                    return None
        elif coding not in ("", "identity"):
            return None
    return payload


def decoded(payload: bytes, content_type: str) -> str:
    """Payload as text, by the charset of its type; UTF-8 where that is missing or unknown."""
    named = _CHARSET.search(content_type)
    try:
        return payload.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        return payload.decode("utf-8", "replace")


def visible_text(page: str) -> str:
    """Title and visible text of a page, one line per block element, white space joined."""
    title = _TITLE.search(page)
    body = _TAG.sub("", _BREAKS.sub("\n", _HEAD.sub(" ", _HIDDEN.sub(" ", page))))
    lines = (" ".join(line.split()) for line in html.unescape(f"{title[1] if title else ''}\n{body}").split("\n"))
    return "\n".join(filter(None, lines))


def derive(record_id: str | None, target_uri: str | None, date: str | None, block: bytes) -> Iterator[tuple]:
    """The metadata record of a response, then its conversion record if the payload is text whose encodings can be undone."""
    status, headers, payload = split_response(block)
    content_type = next((v for n, v in headers if n.lower() == "content-type"), "")
    payload_digest = digest(payload)
    fields = [("http-status", status), ("source-block-digest", digest(block)), ("source-payload-digest", payload_digest)]
    fields += [(f"http-header-{n.lower()}", v) for n, v in headers]
    made = [("metadata", "application/warc-fields", "".join(f"{n}: {v}\r\n" for n, v in fields).encode())]
    is_text = not content_type or re.match(r"(?i)text/|application/xhtml", content_type)
    if is_text and (plain := unpacked(payload, headers)) is not None:
        text = decoded(plain, content_type)
        made.append(("conversion", "text/plain; charset=utf-8", (text if "text/plain" in content_type else visible_text(text)).encode()))
    for kind, new_type, data in made:
        name = uuid.uuid5(uuid.NAMESPACE_URL, f"{record_id}#{kind}")
        yield (
            kind, f"<urn:uuid:{name}>", record_id, target_uri, date, new_type, len(data), digest(data), payload_digest,
            [{"name": n, "value": v} for n, v in headers], data,
        )


def _derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["record_type", "record_id", "refers_to", "target_uri", "date", "content_type", "content_length",
             "block_digest", "payload_digest", "source_headers", "block"]
    types = [pa.string()] * 6 + [pa.int64(), pa.string(), pa.string(), _HEADERS_TYPE, pa.binary()]
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("record_id", "target_uri", "date", "block")]
        rows = [made for source in zip(*columns) for made in derive(*source[:3], source[3] or b"")]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 11, types)], names)


def derived_records(responses: DataFrame) -> DataFrame:
    """Derived records of each row of ``responses`` (record_id, target_uri, date string; block binary: the HTTP response).

    More columns are ignored. A null block counts as empty. Repeated responses
    give repeated records with the same ids.
    """
    return responses.select("record_id", "target_uri", "date", "block").mapInArrow(_derive, RECORDS)


def serialised(record: dict) -> bytes:
    """One derived record as it stands in a WARC file."""
    fields = [
        ("WARC-Type", record["record_type"]), ("WARC-Record-ID", record["record_id"]), ("WARC-Refers-To", record["refers_to"]),
        ("WARC-Target-URI", record["target_uri"]), ("WARC-Date", record["date"]), ("WARC-Block-Digest", record["block_digest"]),
        ("Content-Type", record["content_type"]), ("Content-Length", record["content_length"]),
    ]
    head = "".join(f"{n}: {v}\r\n" for n, v in fields if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + bytes(record["block"]) + b"\r\n\r\n"
