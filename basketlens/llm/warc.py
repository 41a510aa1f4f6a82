"""WARC archives as seekable Zstandard bundles.

Records are grouped into independent Zstandard frames, so one record can be read
by decompressing one frame. A bundle ends with a seek table in a skippable frame
that ordinary Zstandard readers pass over. An index maps each record to its
bundle, its frame and its offset in the frame's decompressed bytes.

A payload that occurs more than once is stored once; the other records revisit it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.plans.materialize import reliable
from basketlens.session import ship_package, work_path
from basketlens.sources.tables import read_table

#: Shortest payload, in bytes, that is stored once and revisited.
MIN_REVISIT_BYTES = 1000
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20

# The published seekable format: a skippable frame with one entry per frame and a footer.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1

INDEX_SCHEMA = "page_id long, bundle string, frame int, offset long, length long"
RECORD_SCHEMA = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, url string"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One response record, or a revisit record if it refers to another page."""
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {' '.join((url or '').split())}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        f"X-Payload-Length: {len(payload)}",
        "Content-Type: application/http; msgtype=response",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    block = HTTP_HEAD + (payload if refers_to is None else b"")
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


class BundleWriter:
    """Writes records to one bundle file, frame by frame."""

    def __init__(self, folder: str):
        # A name of its own: a task that runs again never touches an earlier file.
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        system, path = fs.FileSystem.from_uri(self.path)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self._file = system.open_output_stream(path, compression=None)
        self._frame, self._size, self._table = [], 0, []
        self.bytes = 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Frame and offset of the record."""
        if self._size >= FRAME_BYTES:
            self._end_frame()
        place = len(self._table), self._size
        self._frame.append(record)
        self._size += len(record)
        self.bytes += len(record)
        return place

    def _end_frame(self) -> None:
        packed = zstandard.ZstdCompressor().compress(b"".join(self._frame))
        self._file.write(packed)
        self._table.append((len(packed), self._size))
        self._frame, self._size = [], 0

    def close(self) -> None:
        if self._frame:
            self._end_frame()
        entries = b"".join(struct.pack("<II", *sizes) for sizes in self._table)
        footer = struct.pack("<IBI", len(self._table), 0, SEEKABLE_MAGIC)
        self._file.write(struct.pack("<II", SKIPPABLE_MAGIC, len(entries) + len(footer)) + entries + footer)
        self._file.close()


class BundleReader:
    """Reads any frame of a bundle through its seek table."""

    def __init__(self, path: str):
        system, inner = fs.FileSystem.from_uri(path)
        self._file = system.open_input_file(inner)
        end = self._file.size()
        frames, _, magic = struct.unpack("<IBI", self._file.read_at(9, end - 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{path} has no seek table")
        sizes = list(struct.iter_unpack("<II", self._file.read_at(8 * frames, end - 9 - 8 * frames)))
        self.frames, start = [], 0
        for packed, size in sizes:
            self.frames.append((start, packed, size))
            start += packed

    def frame(self, number: int) -> bytes:
        start, packed, size = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self._file.read_at(packed, start), max_output_size=max(size, 1))


def parse_records(frame: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of a decompressed frame."""
    at = 0
    while at < len(frame):
        end = frame.index(b"\r\n\r\n", at)
        headers = dict(line.split(": ", 1) for line in frame[at:end].decode().split("\r\n")[1:])
        size = int(headers["Content-Length"])
        yield headers, frame[end + 4 : end + 4 + size]
        at = end + 4 + size + 4


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    """Write sorted (page_id, digest, url, html, refers_to) rows; yields their index."""
    writer, last = None, None
    for batch in batches:
        rows = []
        for page_id, digest, url, html, refers_to in zip(*[column.to_pylist() for column in batch.columns]):
            payload = (html or "").encode()
            # A repeated row of the stored record revisits it like any other copy.
            if refers_to is None and last == (page_id, digest) and page_id is not None and len(payload) >= MIN_REVISIT_BYTES:
                refers_to = page_id
            last = page_id, digest
            record = warc_record(page_id, url, payload, digest, refers_to, date)
            writer = writer or BundleWriter(folder)
            rows.append((page_id, writer.path, *writer.add(record), len(record)))
            if writer.bytes >= BUNDLE_BYTES:
                writer.close()
                writer = None
        types = (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["page_id", "bundle", "frame", "offset", "length"])
    if writer:
        writer.close()


def write_bundles(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) below ``folder``.

    Returns the stored index. ``folder`` is a URI that every executor reaches.
    Of rows with equal payloads of 1000 bytes or more, the one with the largest
    page_id is stored and the others revisit it. A null html is an empty payload.
    Only the bundles named in the index count: a task that was lost on its way
    may leave a file that no index row names.
    """
    digest = F.sha1(F.coalesce("html", F.lit("")))
    keys = pages.where(F.octet_length("html") >= MIN_REVISIT_BYTES).select("page_id", digest.alias("digest"))
    stored = keys.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    revisits = keys.distinct().join(stored, "digest").where(~F.col("page_id").eqNullSafe(F.col("refers_to")))
    revisits = revisits.select(F.col("page_id").alias("_page"), F.col("digest").alias("_digest"), "refers_to")
    rows = pages.select("page_id", digest.alias("digest"), "url", "html")
    # A merge join leaves equal pages side by side, which the writer relies on.
    matched = rows.join(revisits.hint("merge"), F.col("page_id").eqNullSafe(F.col("_page")) & (F.col("digest") == F.col("_digest")), "left")
    ship_package(pages.sparkSession)
    return reliable(matched.select("page_id", "digest", "url", "html", "refers_to").mapInArrow(lambda batches: _write(batches, folder, date), INDEX_SCHEMA))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = lambda urn: int(urn[10:-1]) if urn and urn[10:-1] else None
    for batch in batches:
        for path in batch.column(0).to_pylist():
            reader = BundleReader(path)
            for k in range(len(reader.frames)):
                rows = []
                for head, block in parse_records(reader.frame(k)):
                    kind, digest = head["WARC-Type"], base64.b32decode(head["WARC-Payload-Digest"][5:]).hex()
                    size = int(head["X-Payload-Length"])
                    if kind == "response":
                        payload = block[len(HTTP_HEAD) :]
                        if (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
                            raise ValueError(f"damaged record {head['WARC-Record-ID']} in {path}")
                    rows.append((number(head["WARC-Record-ID"]), kind, number(head.get("WARC-Refers-To")), size, digest, head["WARC-Target-URI"]))
                types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string())
                names = ["page_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "url"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def read_bundles(index: DataFrame) -> DataFrame:
    """Read back every record of the bundles that an index names, checking digests."""
    bundles = index.select("bundle").distinct()
    ship_package(index.sparkSession)
    return bundles.repartition(max(1, bundles.count()), "bundle").mapInArrow(_read, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages of a data folder, then read the archives back."""
    index = write_bundles(read_table(spark, data_dir, "pages"), work_path(spark, "bundles"))
    return read_bundles(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
