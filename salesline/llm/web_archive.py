"""Derived records for web archives: metadata and plain text of archived responses.

Each response gives a metadata record (JSON: title, language, links, source headers) and a
conversion record (the page's text). Both name the response they refer to, keep its address and
date, and carry digests of their own block and of the page they come from.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import io
import json
import re
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesline.llm.common import WordCache, map_batches
from salesline.sources.tables import read_table

#: What begins a part of a page that readers do not see, and what ends each kind.
_HIDDEN = re.compile(r"<(?:(!--)|(head|script|style|template|noscript)\b)", re.I)
_ENDS = {"!--": re.compile("-->")} | {
    tag: re.compile(rf"</{tag}\s*>", re.I) for tag in ("head", "script", "style", "template", "noscript")}
#: A head without an end tag ends before the first thing that cannot stand in a head.
_OPEN_HEAD = re.compile(r"""<head\b[^>]*>(?:\s+|<!--.*?-->|<(title|script|style|template|noscript)\b.*?</\1\s*>
    |</?(?:meta|link|base)\b[^>]*>)*""", re.S | re.I | re.X)
_BREAK = re.compile(r"</?(?:p|div|br|hr|li|ul|ol|h[1-6]|tr|table|section|article|nav|header|footer|main|aside|pre|blockquote|form|title|body)\b[^>]*>", re.I)
_TAG = re.compile(r"<[/!?a-zA-Z][^>]*>")
_TITLE = re.compile(r"<title\b[^>]*>", re.I)
_TITLE_END = re.compile(r"</title", re.I)
_HTML = re.compile(r"<html\b([^>]*)", re.I)
_LANG = re.compile(r"\blang\s*=\s*[\"']?([\w-]+)", re.I)
_LINKING = re.compile(r"<(a|img|link|script|iframe)\b[^>]*", re.I)
_ADDRESS = re.compile(r"[^>]*?\b(?:href|src)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_ENTITY = re.compile(r"&[^\s<&;]{1,32};?")
_entities = WordCache(html.unescape, 50_000)
_SPACE = re.compile(r"[ \t\r\f\v\xa0]+")

SCHEMA = ("page_id bigint, record_id string, record_type string, refers_to string, target_uri string, date string, "
          "content_type string, block_digest string, source_digest string, content string")


def digest(data: bytes) -> str:
    """SHA-1 in base 32, as archives label blocks and payloads."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(*parts: object) -> str:
    """An identifier that is the same whenever its parts are."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, parts)))}>"


def _visible(page: str) -> str:
    """The page with a space for its head, scripts, styles and comments.

    What has no end tag goes on to the end of the page, but for a head. Each end is looked for
    once, so the time grows with the length of the page, whatever is left open in it.
    """
    parts, at, closed, last = [], 0, True, page.rfind(">") + 1
    while opened := _HIDDEN.search(page, at):
        kind = (opened[1] or opened[2]).lower()
        end = _ENDS[kind].search(page, opened.end()) if closed or kind != "head" else None
        if kind == "head" and not end:
            end = _OPEN_HEAD.match(page, opened.start(), last) if closed else None
            closed = False
            if not end:  # its own tag is incomplete, or the page has had its head
                parts.append(page[at:opened.end()])
                at = opened.end()
                continue
        parts += page[at:opened.start()], " "
        at = end.end() if end else len(page)
    return "".join(parts) + page[at:]


def page_text(page: str) -> str:
    """The readable text of a page, one line for each block."""
    page = _visible(page)
    last = page.rfind(">") + 1  # no tag is complete behind it
    text = _TAG.sub("", _BREAK.sub("\n", page[:last])) + page[last:]
    lines = (_SPACE.sub(" ", x).strip() for x in _ENTITY.sub(lambda m: _entities[m[0]], text).split("\n"))
    return "\n".join(x for x in lines if x)


def page_metadata(page: str, headers: str) -> dict:
    """Title, language, links and source headers."""
    title = _TITLE.search(page, 0, page.rfind(">") + 1)
    title_end = title and _TITLE_END.search(page, title.end())
    language = next(filter(None, (_LANG.search(tag[1]) for tag in _HTML.finditer(page))), None)
    links = ((tag[1].lower(), _ADDRESS.match(page, tag.end(1))) for tag in _LINKING.finditer(page))
    status, *fields = headers.strip().split("\r\n")
    return {"status": status, "headers": dict(x.split(": ", 1) for x in fields if ": " in x),
            "title": html.unescape(page[title.end():title_end.start()]).strip() if title_end else None,
            "language": language[1] if language else None,
            "links": [{"tag": tag, "url": html.unescape(m[1] or m[2] or m[3] or "")} for tag, m in links if m]}


def derive(responses: DataFrame) -> DataFrame:
    """Two records for each response (page_id, record_id, target_uri, date, headers, payload).

    A null payload counts as an empty page: its text is empty, its metadata has no title. A null
    address stays null. Repeated rows give repeated records with equal identifiers.
    """
    def make():
        def run(batch):
            out = {c.split()[0]: [] for c in SCHEMA.split(", ")}
            for r in batch.to_pylist():
                page = r["payload"] or ""
                source = digest(page.encode("utf-8", "replace"))
                for kind, form, content in (
                        ("metadata", "application/json", json.dumps(page_metadata(page, r["headers"] or ""), ensure_ascii=False)),
                        ("conversion", "text/plain", page_text(page))):
                    row = (r["page_id"], record_id(kind, r["record_id"]), kind, r["record_id"], r["target_uri"], r["date"],
                           form, digest(content.encode("utf-8", "replace")), source, content)
                    for column, value in zip(out.values(), row):
                        column.append(value)
            return out
        return run
    return map_batches(responses.select("page_id", "record_id", "target_uri", "date", "headers", "payload"), make, SCHEMA)


def to_bytes(record: dict) -> bytes:
    """One record as a member of a compressed archive file."""
    block = record["content"].encode()
    fields = {"WARC-Type": record["record_type"], "WARC-Record-ID": record["record_id"], "WARC-Refers-To": record["refers_to"],
              "WARC-Target-URI": record["target_uri"], "WARC-Date": record["date"], "WARC-Block-Digest": record["block_digest"],
              "WARC-Source-Digest": record["source_digest"], "Content-Type": record["content_type"], "Content-Length": len(block)}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return gzip.compress(f"WARC/1.0\r\n{head}\r\n".encode() + block + b"\r\n\r\n", mtime=0)


def read_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an archive file, compressed or not."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(data)) if data[:2] == b"\x1f\x8b" else io.BytesIO(data))
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline().strip()):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name] = value.strip()
        yield fields, stream.read(int(fields.get("Content-Length", 0)))


def responses_of(pages: DataFrame, date: str) -> DataFrame:
    """Pages (page_id, url, html) as the responses that a crawl of ``date`` would have stored."""
    name = F.md5(F.concat_ws(" ", F.col("page_id").cast("string"), F.coalesce("url", F.lit(""))))
    parts = [F.substring(name, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">")).alias("record_id"),
                        F.col("url").alias("target_uri"), F.lit(date).alias("date"),
                        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n").alias("headers"), F.col("html").alias("payload"))


def page_records(spark: SparkSession, folder: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Metadata and text records of every page."""
    return derive(responses_of(read_table(spark, folder, "pages"), date))
