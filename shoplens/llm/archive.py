"""WARC archives of pages with a two-level index of captures.

Every task writes the pages of its partition to one archive, each record a
gzip member of its own.  The index holds one line for each record, sorted by
the URL's key, in which the host is reversed so that a domain's pages lie
together.  Lines are packed into compressed blocks; a sparse directory beside
them has each block's first key and place.  A lookup searches the directory,
reads one block, searches that, and reads just the record's range.

Files go to a folder that all executors share.  A task that runs again writes
new files under new names, and the index only names files of finished tasks.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.text import BATCH_BYTES, in_small_batches, slices
from shoplens.work import materialize

BLOCK_LINES = 1000
"""Captures in a block of the index."""

OPEN_FILES = 32
"""Archives that a reading task keeps open."""

RECORD = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload string"


@dataclass(frozen=True)
class Archive:
    """An archive's index: (first key, last key, file) of each of its parts, in the order of keys."""

    parts: tuple[tuple[str, str, str], ...]


def url_key(url: str | None) -> str:
    """``com,example,www)/path?query`` for ``https://www.example.com/path?query``; without a host, the URL itself."""
    try:
        parts = urlsplit((url or "").strip())
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return url or ""
    if not host:
        return url or ""
    tail = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}{f':{port}' if port else ''}){parts.path or '/'}{tail}"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers have it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit without the payload if it refers to another page."""
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(0x21, 0x25))) + '&()*+,/:;<=>?@[]^`{|}' + chr(39) + chr(92))}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    body = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body += payload if refers_to is None else b""
    return "\r\n".join([*lines, f"Content-Length: {len(body)}", "", ""]).encode() + body + b"\r\n\r\n"


def _parsed(record: bytes) -> dict[str, object]:
    """What :data:`RECORD` names, from one WARC record; a payload that doesn't fit its digest is an error."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    number = lambda name: int(text) if (text := fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")) else None
    digest, response = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "response"
    if response and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"the payload of page {number('WARC-Record-ID')} is damaged")
    return {"page_id": number("WARC-Record-ID"), "record_type": fields["WARC-Type"], "payload_bytes": size, "payload_digest": digest,
            "refers_to": number("WARC-Refers-To"), "payload": payload.decode() if response else None}


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def _place(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def _with_originals(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``pages`` (page_id, url, html) with the page that each payload is a repeat of, if any, in ``refers_to``."""
    payload = F.coalesce("html", F.lit(""))
    named = pages.select("page_id", F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("size"))
    newest = (named.where(F.col("size") >= least_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("newest"), F.count("*").alias("n")).where("n > 1").drop("n"))
    repeats = (named.where(F.col("size") >= least_bytes).join(newest, "digest").where("page_id < newest")
               .select(F.col("page_id").alias("repeat"), "digest", F.col("newest").alias("refers_to")).distinct())
    own = [F.col("page_id") == F.col("repeat"), F.sha1(payload.cast("binary")) == F.col("digest")]
    return pages.join(repeats, own, "left").select("page_id", "url", "html", "refers_to")


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> Archive:
    """Write a record for each row of ``pages`` (page_id, url, html) to ``folder``, and index them.

    The payload is the html in UTF-8, null as empty.  Of pages with equal
    payloads of at least ``least_bytes``, that with the largest page_id is the
    response and the others revisit it; smaller ones are all responses.  Rows
    that share the largest page_id are all responses.  Null URLs are indexed
    under an empty key.  ``pages`` has no capture times, so all records get ``date``.
    """

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _place(folder)
        name, at, file = f"pages-{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            ids, urls, newer = (batch.column(c).to_pylist() for c in ("page_id", "url", "refers_to"))
            lines, row = [], 0
            for part in slices(batch.column("html")):
                for html in part.to_pylist():
                    payload = html.encode()
                    record = _gzip(_record(ids[row], urls[row], payload, payload_digest(payload), newer[row], date))
                    file = file or store.open_output_stream(f"{root}/{name}", compression=None)
                    file.write(record)
                    lines.append((url_key(urls[row]), ids[row], json.dumps([urls[row], name, at, len(record)])))
                    at, row = at + len(record), row + 1
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in lines], pa.string()), pa.array([x[1] for x in lines], pa.int64()),
                                              pa.array([x[2] for x in lines], pa.string())], ["key", "page_id", "place"])
        if file:
            file.close()

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _place(folder)
        name, directory, at, first, last, waiting = f"index-{uuid.uuid4().hex}", [], 0, None, "", []
        with store.open_output_stream(f"{root}/{name}.blocks", compression=None) as file:
            def put(lines: list[tuple[str, str]]) -> int:
                block = zlib.compress("\n".join(json.dumps(x) for x in lines).encode())
                directory.append([lines[0][0], at, len(block)])
                file.write(block)
                return len(block)

            for batch in batches:
                waiting += zip(batch.column("key").to_pylist(), batch.column("place").to_pylist(), strict=True)
                while len(waiting) > BLOCK_LINES:
                    at += put(waiting[:BLOCK_LINES])
                    del waiting[:BLOCK_LINES]
                if waiting:
                    last = waiting[-1][0]
            if waiting:
                put(waiting)
        if directory:
            first = directory[0][0]
            with store.open_output_stream(f"{root}/{name}.directory", compression=None) as file:
                file.write(zlib.compress(json.dumps(directory).encode()))
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (first, last, name)], ["first", "last", "name"])

    store, root = _place(folder)
    store.create_dir(root, recursive=True)
    pages = in_small_batches(pages).select(F.col("page_id").cast("long"), "url", "html")
    lines = materialize(_with_originals(pages, least_bytes).mapInArrow(written, "key string, page_id long, place string"))
    ordered = lines.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    parts = materialize(ordered.mapInArrow(indexed, "first string, last string, name string")).collect()
    return Archive(tuple(sorted((p.first, p.last, f"{folder}/{p.name}") for p in parts)))


class _Reader:
    """Finds captures in an archive's index and reads their records."""

    def __init__(self) -> None:
        self.directory = lru_cache(4)(self._directory)
        self.block = lru_cache(4)(self._block)
        self.file = lru_cache(OPEN_FILES)(lambda path: (lambda store, at: store.open_input_file(at))(*_place(path)))

    def _directory(self, part: str) -> tuple[list[str], list[list]]:
        store, path = _place(f"{part}.directory")
        with store.open_input_file(path) as file:
            rows = json.loads(zlib.decompress(file.read()))
        return [r[0] for r in rows], rows

    def _block(self, part: str, at: int, size: int) -> tuple[list[str], list[str]]:
        lines = [json.loads(x) for x in zlib.decompress(self.file(f"{part}.blocks").read_at(size, at)).decode().split("\n")]
        return [x[0] for x in lines], [x[1] for x in lines]

    def captures(self, part: str, key: str) -> Iterator[list]:
        """URL, file, offset and length of each capture with this key."""
        firsts, rows = self.directory(part)
        for _, at, size in rows[max(0, bisect_left(firsts, key) - 1):bisect_right(firsts, key)]:
            keys, places = self.block(part, at, size)
            yield from map(json.loads, places[bisect_left(keys, key):bisect_right(keys, key)])

    def records(self, part: str, url: str | None) -> Iterator[dict]:
        folder = part.rpartition("/")[0]
        for found, name, at, size in self.captures(part, url_key(url)):
            if found == url:
                yield _parsed(zlib.decompress(self.file(f"{folder}/{name}").read_at(size, at), 31)) | {"url": url}


def look_up(archive: Archive, urls: DataFrame, payload: bool = True) -> DataFrame:
    """The records, as in :data:`RECORD`, of all captures of the ``url`` of each row of ``urls``.

    Repeated URLs are looked up once; a URL without captures gives no row and
    a null one the captures without URL.  ``payload`` is null for revisits,
    and for all records if it isn't asked for.
    """
    names = [x.split(" ")[0] for x in RECORD.split(", ")]
    shared = urls.sparkSession.sparkContext.broadcast(archive.parts)

    @F.arrow_udf("struct<key: string, parts: array<string>>")
    def placed(column: pa.Array) -> pa.Array:
        firsts, lasts = [p[0] for p in shared.value], [p[1] for p in shared.value]
        keys = [url_key(url) for url in column.to_pylist()]
        parts = [[p[2] for p in shared.value[bisect_left(lasts, k):bisect_right(firsts, k)]] for k in keys]
        return pa.StructArray.from_arrays([pa.array(keys, pa.string()), pa.array(parts, pa.list_(pa.string()))], ["key", "parts"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, schema = _Reader(), pa.schema([(n, pa.int64() if t == "long" else pa.string()) for n, t in (x.split(" ") for x in RECORD.split(", "))])
        rows, size = [], 0
        for batch in batches:
            for part, url in zip(batch.column("part").to_pylist(), batch.column("url").to_pylist(), strict=True):
                for record in reader.records(part, url):
                    size += 200 + record["payload_bytes"]
                    rows.append(record if payload else record | {"payload": None})
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    wanted = urls.select("url").distinct().withColumn("found", placed("url"))
    wanted = wanted.select("url", "found.key", F.explode("found.parts").alias("part"))
    return wanted.repartitionByRange("part", "key", "url").sortWithinPartitions("part", "key").select("part", "url").mapInArrow(read, RECORD).select(*names)
