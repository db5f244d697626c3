"""WARC archives of web pages in seekable Zstandard files.

Records are grouped into frames that are compressed on their own. A seek table at the end of a file
lists the frames' sizes, and an index maps every record to its file, frame and place in the frame, so
reading one record decompresses one frame. The files are ordinary Zstandard files: any reader that
ignores the seek table gets the whole WARC file.

A payload that several pages share is stored once; the others are revisit records that refer to it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FRAME_BYTES = 1 << 20
FILE_BYTES = 1 << 28
#: Payloads below this are stored again rather than referred to.
LEAST_SHARED = 100

_SKIPPED_FRAME, _SEEK_TABLE = 0x184D2A5E, 0x8F92EAB1
_INDEX = "page_id long, url string, file string, frame int, position int"


def _record(page_id, url: str, payload: bytes, digest: str, first, revisit: bool, date: str) -> bytes:
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join(c if c > " " else f"%{ord(c):02X}" for c in url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if revisit:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   "WARC-Refers-To": f"<urn:page:{first}>"}
    block = head if revisit else head + payload
    fields["Content-Length"] = str(len(block))
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


class SeekableWriter:
    """Writes records to a file in frames and ends it with the seek table."""

    def __init__(self, path: str):
        system, name = fs.FileSystem.from_uri(path)
        self.file = system.open_output_stream(name, compression=None)
        self.packer, self.frames, self.buffer, self.written = zstandard.ZstdCompressor(), [], bytearray(), 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Store a record; returns its frame and its place in the decompressed frame."""
        if self.buffer and len(self.buffer) + len(record) > FRAME_BYTES:
            self._end_frame()
        place = len(self.frames), len(self.buffer)
        self.buffer += record
        return place

    def _end_frame(self) -> None:
        frame = self.packer.compress(bytes(self.buffer))
        self.file.write(frame)
        self.frames.append((len(frame), len(self.buffer)))
        self.written += len(frame)
        self.buffer.clear()

    def close(self) -> None:
        if self.buffer:
            self._end_frame()
        table = b"".join(struct.pack("<II", *frame) for frame in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0, _SEEK_TABLE)
        self.file.write(struct.pack("<II", _SKIPPED_FRAME, len(table)) + table)
        self.file.close()


class SeekableReader:
    """Reads single frames of a file by its seek table."""

    def __init__(self, path: str):
        system, name = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(name)
        end = self.file.size()
        self.file.seek(end - 9)
        n, _, magic = struct.unpack("<IBI", self.file.read(9))
        if magic != _SEEK_TABLE:
            raise ValueError(f"{path} does not end with a seek table")
        self.file.seek(end - 9 - 8 * n)
        sizes = list(struct.iter_unpack("<II", self.file.read(8 * n)))
        self.starts, at = [], 0
        for packed, _ in sizes:
            self.starts.append((at, packed))
            at += packed
        self.kept: tuple[int, bytes] = (-1, b"")

    def frame(self, number: int) -> bytes:
        if self.kept[0] != number:
            start, size = self.starts[number]
            self.file.seek(start)
            self.kept = number, zstandard.ZstdDecompressor().decompress(self.file.read(size))
        return self.kept[1]

    def record(self, frame: int, position: int) -> tuple[dict[str, str], dict[str, str], bytes]:
        """The WARC fields, HTTP fields and payload of the record at a place in a frame."""
        data = self.frame(frame)
        begin = data.index(b"\r\n\r\n", position) + 4
        warc = _fields(data[position:begin])
        block = data[begin : begin + int(warc["Content-Length"])]
        split = block.index(b"\r\n\r\n") + 4
        return warc, _fields(block[:split]), block[split:]


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if line)


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            for begin in range(0, len(batch), 200):
                rows = []
                for r in batch.slice(begin, 200).to_pylist():
                    if writer is None:
                        path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
                        writer = SeekableWriter(path)
                    revisit = r["first"] is not None and r["first"] != r["page_id"]
                    place = writer.add(_record(r["page_id"], r["url"] or "", r["payload"], r["digest"],
                                               r["first"], revisit, date))
                    rows.append((r["page_id"], r["url"], path, *place))
                    if writer.written >= FILE_BYTES:
                        writer.close()
                        writer = None
                kinds = (pa.int64(), pa.string(), pa.string(), pa.int32(), pa.int32())
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      ["page_id", "url", "file", "frame", "position"])
        if writer:
            writer.close()

    return run


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one WARC record per page to new files in ``folder`` and return the stored index.

    The payload is the html in UTF-8, empty for null. Of equal payloads of at least 100 bytes, that
    of the smallest page_id is a response and the others revisit it; rows that repeat this page_id
    are responses too. The index (page_id, url, file, frame, position) is kept in ``folder/index``
    and names only files of tasks that finished; a lost task leaves files that no index names.
    ``folder`` must be a place that all executors reach.
    """
    fs.FileSystem.from_uri(folder)[0].create_dir(fs.FileSystem.from_uri(folder)[1])
    rows = pages.select(
        F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    firsts = (rows.where(F.octet_length("payload") >= LEAST_SHARED)
              .groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    index = rows.join(firsts, "digest", "left").mapInArrow(_write(folder, date), _INDEX)
    index.write.parquet(f"{folder}/index")
    return read_index(pages.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_INDEX).parquet(f"{folder}/index")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    path = reader = None
    for batch in batches:
        for begin in range(0, len(batch), 200):
            rows = []
            for r in batch.slice(begin, 200).to_pylist():
                if r["file"] != path:
                    path, reader = r["file"], SeekableReader(r["file"])
                warc, http, payload = reader.record(r["frame"], r["position"])
                size, digest = int(http["Content-Length"]), warc["WARC-Payload-Digest"].split(":")[1]
                first = warc.get("WARC-Refers-To", "").removeprefix("<urn:page:").rstrip(">")
                if not first and (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
                    raise ValueError(f"damaged record of page {r['page_id']} in {path}")
                rows.append((r["page_id"], r["url"], warc["WARC-Type"], size, digest,
                             int(first) if first else None, None if first else payload))
            kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                  ["page_id", "url", "record_type", "payload_bytes", "payload_digest",
                                   "refers_to", "payload"])


def read_archives(index: DataFrame) -> DataFrame:
    """The records that an index names, each checked against its digest.

    Returns page_id, url, record_type, payload_bytes and payload_digest of the full payload,
    refers_to (for revisits) and payload (null for revisits).
    """
    return index.mapInArrow(
        _read, "page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
               "refers_to long, payload binary")
