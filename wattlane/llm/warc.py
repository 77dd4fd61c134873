"""Web archives: writing WARC files, and normalising those compressed as one gzip stream.

A WARC file that was compressed as a whole can only be read from its start. The normaliser inflates
such a stream once, writes every record again as a gzip member of its own, and lists the members'
offsets in an index beside the file, so that any record can be read alone.

Files are written to a folder all executors share, through pyarrow's file systems. Each attempt of a
task writes files of its own names, and only files named in the result count, so a lost executor
leaves no half archive behind that anyone reads.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlane.plans.stage import stage_table

GZIP = 31  # zlib's number for a gzip header
CHUNK = 1 << 20
BROADCAST_COPIES = 200_000  # about 20 MB
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = "archive string, offset long, length long, record_id string, record_type string"
RECORD_SCHEMA = ("record_id string, record_type string, refers_to string, target_uri string, payload binary, "
                 "payload_bytes long, payload_digest string")


def _open(path: str):
    """The file system of a path or URI, and the path on it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path))


def _line(value: str) -> str:
    """A header value on one line."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", value)


def record(record_id: str, uri: str, payload: bytes, date: str, refers_to: str | None) -> bytes:
    """A response record, or one without its payload that refers to an equal response."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = head if refers_to else head + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>",
             f"WARC-Date: {date}", f"WARC-Target-URI: {_line(uri)}", f"WARC-Payload-Digest: sha1:{digest}",
             *([f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {REVISIT}"] if refers_to else []),
             "Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write records (record_id, uri, payload, refers_to) as WARC files of one gzip stream each.

    Every task writes one file. Returns ``archive``, the files' paths, stored when this returns.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out = f"{folder}/whole-{uuid.uuid4().hex}.warc.gz", None
        press = zlib.compressobj(6, zlib.DEFLATED, GZIP)
        for batch in batches:
            for record_id, uri, payload, refers_to in zip(*batch.columns):
                if out is None:
                    system, place = _open(path)
                    system.create_dir(place.rpartition("/")[0], recursive=True)
                    out = system.open_output_stream(place, compression=None)
                out.write(press.compress(record(record_id.as_py(), uri.as_py() or "", payload.as_py(), date, refers_to.as_py())))
        if out is not None:
            out.write(press.flush())
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([path])], names=["archive"])

    return stage_table(records.select("record_id", "uri", "payload", "refers_to").mapInArrow(write, "archive string"), "archives")


class Inflated:
    """The bytes of a gzip file of any number of members, read forward in pieces."""

    def __init__(self, stream):
        self.stream, self.unzip, self.ready = stream, zlib.decompressobj(GZIP), bytearray()

    def more(self) -> bool:
        data = self.unzip.unconsumed_tail or (self.unzip.unused_data if self.unzip.eof else b"") or self.stream.read(CHUNK)
        if not data:
            return False
        if self.unzip.eof:
            self.unzip = zlib.decompressobj(GZIP)
        self.ready += self.unzip.decompress(data, CHUNK)
        return True

    def until(self, mark: bytes) -> bytes:
        """All up to and with the mark; what is left if it doesn't come."""
        start = 0
        while (at := self.ready.find(mark, start)) < 0:
            start = max(0, len(self.ready) - len(mark))
            if not self.more():
                at = len(self.ready) - len(mark)
                break
        return self.take(at + len(mark))

    def take(self, n: int) -> bytes:
        found = bytes(self.ready[:n])
        del self.ready[:n]
        return found

    def pieces(self, n: int) -> Iterator[bytes]:
        """The next n bytes, piece by piece."""
        while n:
            if not self.ready and not self.more():
                raise EOFError("the archive ends within a record")
            piece = self.take(n)
            n -= len(piece)
            yield piece


def headers(head: bytes) -> dict[str, str]:
    """Header fields by name in small letters; identifiers without their angle brackets."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:] if line)
    return {name.strip().lower(): value.strip().strip("<>") for name, _, value in pairs}


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite WARC files (column ``archive``) with one gzip member per record, and index them.

    Every file is inflated once, in pieces, whatever its members. Beside each new file lies its index,
    one JSON object a line. Returns the index of all files as a stored table: ``archive``,
    ``offset``, ``length``, ``record_id`` and ``record_type``. Files may differ in size; each is one
    task's work.
    """
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (a for batch in batches for a in batch.column(0).to_pylist()):
            path, index, at = f"{folder}/{uuid.uuid4().hex}.warc.gz", [], 0
            source, place = _open(archive)
            system, target = _open(path)
            system.create_dir(target.rpartition("/")[0], recursive=True)
            with source.open_input_stream(place, compression=None) as stream, system.open_output_stream(target, compression=None) as out:
                text = Inflated(stream)
                while head := text.until(b"\r\n\r\n").lstrip(b"\r\n"):
                    fields, start = headers(head), at
                    press = zlib.compressobj(6, zlib.DEFLATED, GZIP)
                    out.write(press.compress(head))
                    for piece in text.pieces(int(fields["content-length"]) + 4):
                        out.write(press.compress(piece))
                    out.write(press.flush())
                    at = out.tell()
                    index.append({"archive": path, "offset": start, "length": at - start,
                                  "record_id": fields["warc-record-id"], "record_type": fields["warc-type"]})
            with system.open_output_stream(f"{target}.index", compression=None) as out:
                out.write("".join(json.dumps(row) + "\n" for row in index).encode())
            if index:
                yield pa.RecordBatch.from_pylist(index)

    files = archives.select("archive")
    return stage_table(files.repartition(max(1, files.count()), "archive").mapInArrow(rewrite, INDEX_SCHEMA), "archive_index")


def read_records(index: DataFrame) -> DataFrame:
    """Read every indexed record by its offset: ids, type, payload, and its full length and digest.

    The digest is bare hexadecimal SHA-1. A response's is computed from what was read and must be
    the one in its header; a revisit has no payload and gives those of the response it refers to.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        for batch in batches:
            rows, size = [], 0
            for archive, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if archive != path:
                    system, place = _open(archive)
                    path, file = archive, system.open_input_file(place)
                file.seek(offset)
                head, _, body = zlib.decompress(file.read(length), GZIP).partition(b"\r\n\r\n")
                fields = headers(head)
                http, _, payload = body[:int(fields["content-length"])].partition(b"\r\n\r\n")
                digest = base64.b32decode(fields["warc-payload-digest"].partition(":")[2]).hex()
                revisit = fields["warc-type"] == "revisit"
                if not revisit and hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"{archive}: the record at {offset} doesn't match its digest")
                rows.append({"record_id": fields["warc-record-id"], "record_type": fields["warc-type"],
                             "refers_to": fields.get("warc-refers-to"), "target_uri": fields["warc-target-uri"],
                             "payload": None if revisit else payload,
                             "payload_bytes": int(headers(http)["content-length"]), "payload_digest": digest})
                size += len(payload)
                if size > 16 * CHUNK:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(n, kinds[t]) for n, t in (c.split() for c in RECORD_SCHEMA.split(", "))])
    return index.select("archive", "offset", "length").mapInArrow(read, RECORD_SCHEMA)


def page_records(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Records for ``write_archives`` from pages (page_id, url, html); null html is an empty payload.

    Of equal payloads of at least ``least_bytes`` the page with the largest id keeps its own, and
    the others refer to it. Pages without an id keep their own payload, and their record's name ends
    with the colon. Equal pages are found by their digests. Up to ``BROADCAST_COPIES`` digests of
    repeated payloads are sent to the pages; beyond that, both are shuffled.
    """
    def name(page: Column) -> Column:
        return F.concat(F.lit("urn:page:"), F.coalesce(page.cast("string"), F.lit("")))

    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", F.col("url").alias("uri"), payload.alias("payload"), F.sha1(payload).alias("digest"))
    copies = pages.filter(F.length("payload") >= least_bytes).groupBy("digest") \
        .agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).filter("n > 1").select("digest", "kept")
    copies = stage_table(copies, "copied_payloads")
    if copies.count() <= BROADCAST_COPIES:
        copies = F.broadcast(copies)
    refers_to = F.when(F.col("kept") != F.col("page_id"), name(F.col("kept")))
    return pages.join(copies, "digest", "left").select(name(F.col("page_id")).alias("record_id"), "uri", "payload",
                                                       refers_to.alias("refers_to"))
