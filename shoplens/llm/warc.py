"""Web archives in seekable Zstandard bundles.

A bundle is a sequence of independent Zstandard frames, each holding some WARC
records. A skippable frame maps record ids to their frame and their place in
it, and the seek table of Zstandard's seekable format ends the file. So one
record is read by decompressing one frame, while any Zstandard tool can still
unpack the whole file.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import new_work_dir
from shoplens.sources.tables import read_table

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 8 << 20
# Shorter payloads are always stored in full.
MIN_SHARED_BYTES = 1000
_INDEX_MAGIC = 0x184D2A50
_SEEK_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                date: str) -> bytes:
    """A response record, or a revisit record without the payload if it refers to another page."""
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(payload))
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = http if refers_to is not None else http + payload
    target = " ".join((url or "about:blank").split())
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class BundleWriter:
    """Collects records into frames and frames into one file."""

    def __init__(self) -> None:
        self.packer = zstandard.ZstdCompressor(level=3)
        self.frames: list[bytes] = []
        self.sizes: list[tuple[int, int]] = []
        self.index: list[tuple[str, int, int, int]] = []
        self.open = bytearray()

    def add(self, record_id: str, record: bytes) -> None:
        self.index.append((record_id, len(self.frames), len(self.open), len(record)))
        self.open += record
        if len(self.open) >= FRAME_BYTES:
            self._close_frame()

    def _close_frame(self) -> None:
        if self.open:
            self.frames.append(self.packer.compress(bytes(self.open)))
            self.sizes.append((len(self.frames[-1]), len(self.open)))
            self.open = bytearray()

    def size(self) -> int:
        return sum(packed for packed, _ in self.sizes)

    def finish(self) -> bytes:
        self._close_frame()
        index = self.packer.compress(json.dumps(self.index).encode())
        entries = [*self.sizes, (len(index) + 8, 0)]
        table = b"".join(struct.pack("<II", *entry) for entry in entries)
        table += struct.pack("<IBI", len(entries), 0, _FOOTER_MAGIC)
        return b"".join([*self.frames, struct.pack("<II", _INDEX_MAGIC, len(index)), index,
                         struct.pack("<II", _SEEK_MAGIC, len(table)), table])


class BundleReader:
    """Finds frames and records of a bundle through its footer."""

    def __init__(self, data: bytes):
        count, _, magic = struct.unpack("<IBI", data[-9:])
        if magic != _FOOTER_MAGIC:
            raise ValueError("not a seekable Zstandard file")
        table = len(data) - 9 - 8 * count
        self.data, self.bounds, at = data, [], 0
        for packed, full in struct.iter_unpack("<II", data[table:-9]):
            self.bounds.append((at, at + packed, full))
            at += packed
        start, end, _ = self.bounds.pop()
        self.index = json.loads(zstandard.ZstdDecompressor().decompress(data[start + 8: end]))

    def frame(self, number: int) -> bytes:
        start, end, full = self.bounds[number]
        return zstandard.ZstdDecompressor().decompress(self.data[start:end], max_output_size=full)

    def record(self, record_id: str) -> bytes | None:
        """One record, for which only its frame is unpacked."""
        for name, frame, at, size in self.index:
            if name == record_id:
                return self.frame(frame)[at: at + size]
        return None

    def records(self) -> Iterator[bytes]:
        last, data = -1, b""
        for _, frame, at, size in self.index:
            if frame != last:
                last, data = frame, self.frame(frame)
            yield data[at: at + size]


def parse_record(record: bytes) -> dict:
    """Page id, length and digest of the full payload, type, and the page referred to."""
    head, _, block = record[:-4].partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block.partition(b"\r\n\r\n")
    page = lambda name: int(fields[name][10:-1] or -1) if name in fields else None
    response = fields["WARC-Type"] == "response"
    stated = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    page_id = fields["WARC-Record-ID"][10:-1]
    return {"page_id": int(page_id) if page_id else None,
            "payload_bytes": len(payload) if response else int(http.rsplit(b": ", 1)[1]),
            "payload_digest": hashlib.sha1(payload).hexdigest() if response else stated,
            "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To")}


def with_originals(pages: DataFrame) -> DataFrame:
    """Add ``refers_to``: the largest page id with an equal payload, or NULL for that page itself.

    Only payloads of 1000 bytes or more are shared. Pages without id are never
    referred to and refer to others where they can. An id can occur with
    several payloads; each of them is stored.
    """
    digest = F.sha1(F.col("html").cast("binary"))
    digests = pages.where(F.octet_length("html") >= MIN_SHARED_BYTES).select("page_id", digest.alias("digest"))
    originals = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"),
                                              F.count("*").alias("n")).where("n > 1").drop("n")
    copies = digests.join(originals, "digest").where("page_id < refers_to").select(
        F.col("page_id").alias("copy_id"), "digest", "refers_to").dropDuplicates(["copy_id", "digest"])
    return pages.join(copies, (F.col("page_id") == F.col("copy_id")) & (digest == F.col("digest")), "left").select(
        "page_id", "url", "html", "refers_to")


def write_archive(pages: DataFrame, path: str) -> None:
    """Write pages (page_id, url, html) as bundles below ``path``.

    NULL html is an empty payload and a NULL url becomes about:blank. Spark's
    text writer stores each bundle as a file of its own and commits a task's
    files only once it has succeeded. The writer ends each row with a line
    separator; that is the last byte of the seek table here.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = BundleWriter()
        for batch in batches:
            for page_id, url, html, refers_to in zip(*batch.columns):
                page_id = page_id.as_py()
                record = warc_record(page_id, url.as_py(), (html.as_py() or "").encode(),
                                     refers_to.as_py(), date)
                writer.add(f"urn:page:{'' if page_id is None else page_id}", record)
                if writer.size() >= BUNDLE_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([writer.finish()[:-1]])], names=["value"])
                    writer = BundleWriter()
        if writer.index:
            yield pa.RecordBatch.from_arrays([pa.array([writer.finish()[:-1]])], names=["value"])

    last_byte = chr(_FOOTER_MAGIC >> 24)
    (with_originals(pages).mapInArrow(bundle, "value binary")
     .select(F.col("value").cast("string")).write
     .option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1").option("lineSep", last_byte)
     .text(path))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the bundles below ``path``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = [parse_record(record) for record in BundleReader(content.as_py()).records()]
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64())])
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, "
              "refers_to long")


def run_archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and list the records that the archive holds."""
    path = f"{new_work_dir(spark, 'web-archive')}/bundles"
    write_archive(read_table(spark, tables_dir, "pages"), path)
    return read_archive(spark, path)
