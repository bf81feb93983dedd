"""Web archives in seekable Zstandard bundles.

Pages become WARC records. A bundle groups records into independently
compressed frames and ends with the seek table of the public seekable format,
held in a frame that ordinary decompressors skip. An index table maps every
record to its bundle, its frame, and its place within the frame, so one record
can be read without the rest of the bundle.

A page whose payload equals that of a page with a smaller id is stored as a
``revisit`` record, which refers to that page and carries no payload.

Every task writes bundles of its own under new names and reports them in the
index. A task that is run again writes new bundles, and the index names only
those of the run that counted.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.llm.common import checkpoint

#: Payloads below this many bytes are always stored in full.
MIN_SHARED_BYTES = 100
FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 1 << 30
#: Magic numbers of the seekable format: the skippable frame that holds the table, and the end of the table.
SEEK_FRAME, SEEK_END = 0x184D2A5E, 0x8F92EAB1
INDEX_SCHEMA = "page_id long, bundle string, frame_start long, frame_bytes long, record_start long, record_bytes long"
RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: an HTTP response with its payload, or the response's headers alone for a revisit."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
        # Characters that could end a header line are percent-encoded.
        f"WARC-Target-URI: {quote(url, safe='%/:=&?~#+!$,;@()*[]') if url else f'urn:page:{page_id}'}",
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}", "Content-Type: application/http; msgtype=response",
    ]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    body = http + payload if refers_to is None else http
    return "\r\n".join([*lines, f"Content-Length: {len(body)}", "", ""]).encode() + body + b"\r\n\r\n"


def _headers(data: bytes, start: int) -> tuple[dict[str, str], int]:
    end = data.index(b"\r\n\r\n", start)
    lines = data[start:end].decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines), end + 4


def parse_records(data: bytes) -> Iterator[tuple]:
    """The records of one decompressed frame, in the columns of ``RECORD_SCHEMA``."""
    at = 0
    number = lambda urn: int(urn.strip("<>").rpartition(":")[2])
    while at < len(data):
        head, body = _headers(data, at)
        http, payload = _headers(data, body)
        at = body + int(head["Content-Length"]) + 4
        refers_to = number(head["WARC-Refers-To"]) if "WARC-Refers-To" in head else None
        stored = data[payload : at - 4] if refers_to is None else None
        digest = head["WARC-Payload-Digest"].removeprefix("sha256:")
        if stored is not None and hashlib.sha256(stored).hexdigest() != digest:
            raise ValueError(f"record {head['WARC-Record-ID']} doesn't match its digest")
        yield number(head["WARC-Record-ID"]), head["WARC-Target-URI"], head["WARC-Type"], refers_to, int(http["Content-Length"]), digest, stored


class Bundle:
    """A bundle being written: add records, then close it."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        system, path = FileSystem.from_uri(self.path)
        system.create_dir(path.rpartition("/")[0])
        self.file = system.open_output_stream(path, compression=None)
        self.frames: list[tuple[int, int]] = []
        self.written = 0
        self.frame: list[bytes] = []
        self.places: list[tuple[int, int, int]] = []
        self.filled = 0

    def add(self, page_id: int, data: bytes) -> list[tuple]:
        """Append a record. Returns the index rows of the frame that it completes, if any."""
        self.places.append((page_id, self.filled, len(data)))
        self.frame.append(data)
        self.filled += len(data)
        return self.flush() if self.filled >= FRAME_BYTES else []

    def flush(self) -> list[tuple]:
        if not self.frame:
            return []
        packed = zstandard.ZstdCompressor().compress(b"".join(self.frame))
        self.file.write(packed)
        rows = [(page_id, self.path, self.written, len(packed), start, size) for page_id, start, size in self.places]
        self.frames.append((len(packed), self.filled))
        self.written += len(packed)
        self.frame, self.places, self.filled = [], [], 0
        return rows

    def close(self) -> list[tuple]:
        rows = self.flush()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEK_END)
        self.file.write(struct.pack("<II", SEEK_FRAME, len(table)) + table)
        self.file.close()
        return rows


def seek_table(path: str) -> list[tuple[int, int]]:
    """The start and size of every compressed frame of a bundle, read from its footer."""
    system, name = FileSystem.from_uri(path)
    with system.open_input_file(name) as file:
        size = file.size()
        count, flags, end = struct.unpack("<IBI", file.read_at(9, size - 9))
        if end != SEEK_END or flags:
            raise ValueError(f"{path} has no seek table of this format")
        sizes = [x[0] for x in struct.iter_unpack("<II", file.read_at(8 * count, size - 9 - 8 * count))]
    starts = [0]
    for frame in sizes:
        starts.append(starts[-1] + frame)
    return list(zip(starts, sizes, strict=False))


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) into bundles under ``folder``; return their index.

    ``folder`` must be shared by all executors. Null html is an empty payload;
    a null url becomes the record's own name. Rows with equal page ids are
    separate records, rows with a null id are left out.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.where("page_id is not null").select(F.col("page_id").cast("long"), "url", F.encode(F.coalesce("html", F.lit("")), "utf-8").alias("payload"))
    pages = pages.withColumn("digest", F.when(F.length("payload") >= MIN_SHARED_BYTES, F.unhex(F.sha2("payload", 256))))
    large = pages.where("digest is not null").select("page_id", "digest")
    firsts = large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = large.join(firsts, "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()
    schema = pa.schema([("page_id", pa.int64()), ("bundle", pa.string()), *((c, pa.int64()) for c in ("frame_start", "frame_bytes", "record_start", "record_bytes"))])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            rows = []
            for page_id, url, payload, refers_to in zip(*batch.columns, strict=True):
                bundle = bundle or Bundle(folder)
                rows += bundle.add(page_id.as_py(), record(page_id.as_py(), url.as_py(), payload.as_py(), refers_to.as_py(), date))
                if bundle.written >= BUNDLE_BYTES:
                    rows += bundle.close()
                    bundle = None
            if rows:
                yield _rows(rows, schema)
        if bundle and (rows := bundle.close()):
            yield _rows(rows, schema)

    # Pages with equal ids may have different payloads.
    joined = pages.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "payload", "refers_to")
    return checkpoint(joined.mapInArrow(write, INDEX_SCHEMA))


def read_archives(index: DataFrame) -> DataFrame:
    """The records in all frames that ``index`` names, in the columns of ``RECORD_SCHEMA``.

    Whole frames are read, each once. ``payload`` is null for revisits; their
    size and digest are those of the page they refer to.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle, start, size in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                system, path = FileSystem.from_uri(bundle)
                with system.open_input_file(path) as file:
                    yield _rows(list(parse_records(zstandard.ZstdDecompressor().decompress(file.read_at(size, start)))), schema)

    frames = index.select("bundle", "frame_start", "frame_bytes").distinct()
    return frames.mapInArrow(read, RECORD_SCHEMA)


def read_record(entry) -> tuple:
    """The one record that a row of the index names, by seeking to its frame."""
    system, path = FileSystem.from_uri(entry["bundle"])
    with system.open_input_file(path) as file:
        frame = zstandard.ZstdDecompressor().decompress(file.read_at(entry["frame_bytes"], entry["frame_start"]))
    return next(parse_records(frame[entry["record_start"] : entry["record_start"] + entry["record_bytes"]]))
