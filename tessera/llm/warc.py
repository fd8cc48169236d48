"""Derivative records of a web archive: linked metadata and plain text for each response."""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is no text of the page.
_HIDDEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template|svg)\b.*?(?:</\1\s*>|$)", re.S | re.I)
#: Tags that end a line of text.
_BREAK = re.compile(r"</?(?:p|div|br|hr|li|ul|ol|dl|dt|dd|tr|table|section|article|header|footer|main|nav|aside|form|pre|"
                    r"blockquote|figure|figcaption|title|h[1-6]|body|html)\b[^>]*>", re.I)
_TAG = re.compile(r"<[!/?a-zA-Z][^>]*>")
_TITLE = re.compile(r"<title\b[^>]*>(.*?)</title", re.S | re.I)
_LINK = re.compile(r"""<a\b[^>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
_CHARSET = re.compile(rb"""charset\s*=\s*["']?\s*([\w.:-]+)""", re.I)


class Message(NamedTuple):
    """First line, headers in order, and what follows them."""

    start: str
    headers: list[tuple[str, str]]
    body: bytes

    def get(self, name: str) -> str | None:
        return next((value for key, value in self.headers if key.lower() == name.lower()), None)


def parse_message(data: bytes) -> Message:
    """Split a WARC record or an HTTP message; folded header lines are joined."""
    head, gap, body = data.partition(b"\r\n\r\n")
    if not gap:
        head, _, body = data.partition(b"\n\n")
    lines = re.sub(r"\r?\n[ \t]+", " ", head.decode("utf-8", "replace")).splitlines() or [""]
    headers = [(key.strip(), value.strip()) for key, colon, value in (line.partition(":") for line in lines[1:]) if colon]
    return Message(lines[0], headers, body)


def payload(http: Message) -> bytes:
    """The HTTP body without chunks and compression, as far as it can be read."""
    body = http.body
    if "chunked" in (http.get("Transfer-Encoding") or "").lower():
        parts, at = [], 0
        while (end := body.find(b"\r\n", at)) >= 0 and re.fullmatch(rb"[0-9a-fA-F]+", size := body[at:end].split(b";")[0].strip()):
            parts.append(body[end + 2:end + 2 + int(size, 16)])
            at = end + 4 + int(size, 16)
        body = b"".join(parts) if parts else body
    if re.search("gzip|deflate", http.get("Content-Encoding") or "", re.I):
        try:
            body = zlib.decompressobj(47).decompress(body)
        except zlib.error:
            pass  # stored as sent: some archives keep the header of a body already unpacked
    return body


def decode(body: bytes, content_type: str) -> str:
    """Text of a page in the character set its header or first kilobyte names, else UTF-8."""
    found = _CHARSET.search(content_type.encode()) or _CHARSET.search(body[:1024])
    try:
        return body.decode(found[1].decode() if found else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def plain_text(page: str) -> str:
    """Visible text, a line per block, without empty lines."""
    text = html.unescape(_TAG.sub("", _BREAK.sub("\n", _HIDDEN.sub(" ", page).replace("\r", ""))))
    return "\n".join(line for part in text.split("\n") if (line := " ".join(part.split())))


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def write_record(kind: str, source: Message, content_type: str, block: bytes) -> dict:
    """A derivative record that refers to its source and repeats its address, date and payload digest.

    Its identifier follows from the source's, so a repeated run writes the same record.
    """
    refers_to = source.get("WARC-Record-ID")
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to}#{kind}')}>"
    kept = [(name, source.get(name)) for name in ("WARC-Target-URI", "WARC-Date", "WARC-IP-Address", "WARC-Payload-Digest")]
    headers = [("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Refers-To", refers_to), *kept,
               ("WARC-Block-Digest", digest(block)), ("Content-Type", content_type), ("Content-Length", str(len(block)))]
    head = "WARC/1.0\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers if value is not None) + "\r\n"
    return {"type": kind, "record_id": record_id, "refers_to": refers_to, "target_uri": source.get("WARC-Target-URI"),
            "date": source.get("WARC-Date"), "payload_digest": source.get("WARC-Payload-Digest"), "block_digest": digest(block),
            "content_length": len(block), "record": head.encode() + block + b"\r\n\r\n"}


def derive(record: bytes) -> list[dict]:
    """The metadata record of a response and, if it is text, its conversion record."""
    source = parse_message(record)
    length = source.get("Content-Length") or ""
    block = source.body[:int(length)] if length.isdecimal() else source.body
    if not source.start.startswith("WARC/") or (source.get("WARC-Type") or "").lower() != "response":
        return []
    http = parse_message(block)
    body, kind = payload(http), http.get("Content-Type") or "text/html"
    if source.get("WARC-Payload-Digest") is None:
        source = source._replace(headers=[*source.headers, ("WARC-Payload-Digest", digest(http.body))])
    readable = re.search("html|text/plain|xml", kind, re.I)
    page = decode(body, kind) if readable else ""
    visible, base = _HIDDEN.sub(" ", page), source.get("WARC-Target-URI") or ""
    found = {"title": html.unescape(" ".join(title[1].split())) if (title := _TITLE.search(page)) else None,
             "links": [_absolute(base, html.unescape("".join(parts))) for parts in _LINK.findall(visible)]}
    about = {"source-headers": source.headers, "http-status": http.start, "http-headers": http.headers, "html": found}
    out = [write_record("metadata", source, "application/json", json.dumps(about, ensure_ascii=False).encode())]
    if readable:
        text = page if "text/plain" in kind.lower() else plain_text(page)
        out.append(write_record("conversion", source, "text/plain; charset=utf-8", text.encode("utf-8", "replace")))
    return out


def _absolute(base: str, link: str) -> str:
    try:
        return urljoin(base, link.strip())
    except ValueError:
        return link


def derivatives(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Metadata and conversion records for every response among WARC records.

    ``record_col`` holds one whole record a row, headers and block.  Returns
    type, record_id, refers_to, target_uri, date, payload_digest, block_digest,
    content_length and record (the bytes to write to an archive file).  Null
    values, other record types and what is no WARC record yield nothing; a
    response that is not text yields its metadata alone.  Rows that repeat
    yield repeated records.  One pass without a shuffle.
    """
    schema = ("type string, record_id string, refers_to string, target_uri string, date string, payload_digest string, "
              "block_digest string, content_length long, record binary")
    names = [part.split()[0] for part in schema.split(", ")]
    types = [pa.binary() if name == "record" else pa.int64() if name == "content_length" else pa.string() for name in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                rows = [x for record in batch.column("record").slice(low, 256).to_pylist() if record for x in derive(record)]
                yield pa.RecordBatch.from_arrays([pa.array([x[n] for x in rows], t) for n, t in zip(names, types, strict=True)], names=names)

    return records.select(F.col(record_col).alias("record")).mapInArrow(run, schema)
