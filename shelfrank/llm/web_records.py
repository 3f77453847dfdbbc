"""Derive metadata and plain-text records from archived web responses (WARC).

Every response record gives a ``metadata`` record with its source headers and digests and a
``conversion`` record with its visible text. Both name the response in WARC-Refers-To, and
the metadata names the conversion. Record ids follow from the response's id, so a repeated
run gives the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame

from shelfrank.workspace import checkpoint_root

HIDDEN = re.compile(r"<!--.*?-->|<(script|style|template|noscript)\b.*?</\1\s*>", re.S | re.I)
BLOCK = re.compile(r"<(?:/?(?:p|div|li|ul|ol|h[1-6]|tr|table|article|section|header|footer|nav|title|blockquote|pre)\b|br\b)(?:[^<>\"']|\"[^\"]*\"|'[^']*')*>", re.I)
TAG = re.compile(r"</?[a-zA-Z](?:[^<>\"']|\"[^\"]*\"|'[^']*')*>|<![^>]*>")
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w-]+)", re.I)
CHUNK = re.compile(rb"([0-9a-fA-F]{1,15})[^\r\n]*\r\n")
COLUMNS = "source_id string, record_id string, record_type string, refers_to string, target_uri string, header string, content string"


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def visible_text(page: str) -> str:
    """The text of a page by lines, without markup, scripts and comments."""
    text = TAG.sub("", BLOCK.sub("\n", HIDDEN.sub(" ", page)))
    lines = (" ".join(line.split()) for line in html.unescape(text).split("\n"))
    return "\n".join(line for line in lines if line)


def _decoded(headers: str, body: bytes) -> str:
    """The body as text; character sets that are unknown or do not hold text count as UTF-8."""
    charset = CHARSET.search(headers)
    try:
        return body.decode(charset[1] if charset else "utf-8", "replace")
    except (LookupError, ValueError):
        return body.decode("utf-8", "replace")


def _unpacked(headers: str, body: bytes) -> bytes:
    """The body without chunk sizes and compression; parts that are damaged stay as they are."""
    if re.search(r"^transfer-encoding:.*\bchunked", headers, re.I | re.M):
        parts, at = [], 0
        while size := CHUNK.match(body, at):
            start = size.end()
            at = start + int(size[1], 16) + 2
            parts.append(body[start : at - 2])
        # Archives often keep the header of bodies that they have joined.
        body = b"".join(parts) + body[at:]
    packing = re.search(r"^content-encoding:\s*(x-gzip|gzip|deflate)\b", headers, re.I | re.M)
    for bits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS) if packing else ():
        try:
            return zlib.decompressobj(bits).decompress(body)
        except zlib.error:
            continue
    return body


def _record(kind: str, record_id: str, source: str, uri: str, date: str, mime: str, content: str) -> tuple:
    data = content.encode()
    fields = [
        ("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Refers-To", source), ("WARC-Target-URI", uri),
        ("WARC-Date", date), ("WARC-Block-Digest", digest(data)), ("Content-Type", mime), ("Content-Length", str(len(data))),
    ]
    header = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields if v) + "\r\n"
    return source, record_id, kind, source, uri, header, content


def derive(source: str, uri: str, date: str, block: bytes) -> list[tuple]:
    """The metadata and conversion records of one response."""
    headers, _, body = block.partition(b"\r\n\r\n")
    headers = headers.decode("latin-1")
    # A response without an id is told apart by where, when and what it was.
    name = source or f"{uri} {date} {digest(block)}"
    ids = [f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {name}')}>" for kind in ("metadata", "conversion")]
    names = [line.partition(":") for line in headers.split("\r\n")[1:] if ":" in line]
    fields = [
        ("source-block-digest", digest(block)), ("source-payload-digest", digest(body)), ("conversion-record-id", ids[1]),
        ("http-status", " ".join(headers.split("\r\n")[0].split()[1:])), *((f"http-{k.strip().lower()}", v.strip()) for k, _, v in names),
    ]
    about = "".join(f"{k}: {v}\r\n" for k, v in fields)
    return [
        _record("metadata", ids[0], source, uri, date, "application/warc-fields", about),
        _record("conversion", ids[1], source, uri, date, "text/plain; charset=utf-8", visible_text(_decoded(headers, _unpacked(headers, body)))),
    ]


def _derived(batches):
    names = [c.split()[0] for c in COLUMNS.split(", ")]
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            rows = batch.slice(at, 500).to_pylist()
            out = [r for x in rows for r in derive(x["record_id"] or "", x["target_uri"] or "", x["date"] or "", x["block"] or b"")]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*out)], names)


def derivative_records(responses: DataFrame) -> DataFrame:
    """Two records for each row of ``responses(record_id, target_uri, date, block)``.

    ``block`` is the HTTP response as archived. ``header`` and ``content`` are the parts of the
    derived record: joined, and followed by two line ends, they are its WARC form. Null
    fields are left out of the header; a null or empty block gives an empty text. Chunked
    and compressed bodies are unpacked for their text. Repeated rows give repeated records.
    """
    checkpoint_root(responses.sparkSession)
    return responses.select("record_id", "target_uri", "date", "block").mapInArrow(_derived, COLUMNS)
