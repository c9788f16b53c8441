"""Web archives as seekable Zstandard files, with an index from page to place.

Records are grouped into frames that are compressed on their own.  Each archive ends with a seek
table in a skippable frame (the Zstandard seekable format), so any Zstandard tool can read it from
the start, and a reader that knows a record's frame and its offset there decompresses one frame.
Of pages with equal payloads one is stored; the others are revisit records that point to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import runtime
from tillroll.llm.text import read_documents, utf8

# Frames close at this many bytes before compression; smaller payloads than the other are never shared.
FRAME_BYTES = 1 << 20
SHARED_PAYLOAD_BYTES = 1000

SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = "page_id long, archive string, frame int, offset long, length long"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(name: str) -> int | None:
    number = name.strip("<>").rpartition(":")[2]
    return int(number) if number else None


def _one_line(text: str) -> str:
    return " ".join(text.split())


def warc_record(page_id, url, payload: bytes | None, size: int, digest: str, refers_to, at: str) -> bytes:
    """One record in WARC 1.1; without ``payload`` a revisit of ``refers_to``."""
    sha1 = base64.b32encode(bytes.fromhex(digest)).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block += payload or b""
    fields = {
        "WARC-Type": "response" if payload is not None else "revisit",
        "WARC-Record-ID": _name(page_id),
        "WARC-Target-URI": _one_line(url or ""),
        "WARC-Date": at,
        "WARC-Payload-Digest": f"sha1:{sha1}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if payload is None:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": _name(refers_to)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines if ": " in line)


def parse_record(record: bytes) -> tuple:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to, payload)`` of one record.

    A stored payload is measured and hashed; it fails if its headers say otherwise.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    kind = fields["WARC-Type"]
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    refers_to = _page(fields["WARC-Refers-To"]) if kind == "revisit" else None
    size = int(_fields(http)["Content-Length"])
    if kind == "response" and (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    return _page(fields["WARC-Record-ID"]), size, digest, kind, refers_to, payload if kind == "response" else None


class ArchiveWriter:
    """Appends records to a seekable Zstandard file."""

    def __init__(self, stream, frame_bytes: int):
        self.stream, self.frame_bytes = stream, frame_bytes
        self.open, self.filled, self.table = [], 0, []

    def add(self, record: bytes) -> tuple[int, int]:
        """Store a record; its frame and its offset within that frame's bytes."""
        if self.filled >= self.frame_bytes:
            self._close_frame()
        place = len(self.table), self.filled
        self.open.append(record)
        self.filled += len(record)
        return place

    def _close_frame(self) -> None:
        data = zstandard.ZstdCompressor().compress(b"".join(self.open))
        self.stream.write(data)
        self.table.append((len(data), self.filled))
        self.open, self.filled = [], 0

    def close(self) -> None:
        if self.open:
            self._close_frame()
        entries = b"".join(struct.pack("<II", *x) for x in self.table)
        footer = struct.pack("<IBI", len(self.table), 0, SEEKABLE_MAGIC)
        self.stream.write(struct.pack("<II", SKIPPABLE_MAGIC, len(entries) + len(footer)) + entries + footer)
        self.stream.close()


class ArchiveReader:
    """Reads single frames of a seekable Zstandard file."""

    def __init__(self, file):
        self.file = file
        size = file.size()
        frames, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("the archive has no seek table")
        entries = struct.iter_unpack("<II", file.read_at(8 * frames, size - 9 - 8 * frames))
        self.places, start = [], 0
        for packed, whole in entries:
            self.places.append((start, packed, whole))
            start += packed

    def frame(self, number: int) -> bytes:
        start, packed, whole = self.places[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, start), max_output_size=whole)


def with_shared_payloads(pages: DataFrame, least_bytes: int = SHARED_PAYLOAD_BYTES) -> DataFrame:
    """Pages as ``page_id, url, payload, size, digest, refers_to``; ``refers_to`` is NULL for stored payloads.

    Among equal payloads of at least ``least_bytes`` the largest ``page_id`` is stored.
    """
    data = utf8(F.col("html"))
    read = pages.select(
        F.col("page_id").cast("long"), F.col("url"), data.alias("payload"), F.octet_length(data).cast("long").alias("size"),
        F.sha1(data).alias("digest"),
    )
    equal = read.where(F.col("size") >= least_bytes).groupBy(F.col("digest").alias("_digest")).agg(
        F.max("page_id").alias("_stored"), F.count(F.lit(1)).alias("_pages")
    )
    shared = equal.where("_pages > 1 AND _stored IS NOT NULL").drop("_pages")
    stored = F.col("page_id").eqNullSafe(F.col("_stored"))
    return read.join(shared, F.col("digest") == F.col("_digest"), "left").select(
        "page_id", "url", "payload", "size", "digest", F.when(~stored, F.col("_stored")).alias("refers_to")
    )


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Write one archive per partition into ``folder``, and the index to ``folder/index``, which is returned.

    ``folder`` is a URI or path that every executor reaches.  Archives get new names in every
    attempt of a task; the index lists those of finished tasks only.
    """
    records = with_shared_payloads(pages)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        writer, archive = None, f"{uuid.uuid4().hex}.warc.zst"
        for batch in batches:
            if writer is None and batch.num_rows:
                system.create_dir(root, recursive=True)
                writer = ArchiveWriter(system.open_output_stream(f"{root}/{archive}", compression=None), frame_bytes)
            rows = []
            for page_id, url, payload, size, digest, refers_to in zip(*[c.to_pylist() for c in batch.columns]):
                record = warc_record(page_id, url, payload if refers_to is None else None, size, digest, refers_to, date)
                rows.append((page_id, archive, *writer.add(record), len(record)))
            if rows:
                kinds = (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["page_id", "archive", "frame", "offset", "length"]
                )
        if writer:
            writer.close()

    records.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records that rows of an archive index point to; only their frames are decompressed."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        archive = frame = reader = data = None
        for batch in batches:
            rows, held = [], 0
            for name, number, offset, length in zip(*[c.to_pylist() for c in batch.columns]):
                if name != archive:
                    archive, frame, reader = name, None, ArchiveReader(system.open_input_file(f"{root}/{name}"))
                if number != frame:
                    frame, data = number, reader.frame(number)
                found = parse_record(data[offset : offset + length])
                rows.append(found if with_payload else (*found[:-1], None))
                held += length if with_payload else 0
                if held > 1 << 25:
                    yield _records(rows)
                    rows, held = [], 0
            yield _records(rows)

    def _records(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
        columns = list(zip(*rows)) or [()] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    places = index.select("archive", "frame", "offset", "length")
    return places.repartition("archive").sortWithinPartitions("archive", "frame", "offset").mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages in the session's shared folder and report what the archives hold.

    NULL html is an empty payload.  Pages with a repeated id each get a record; those with a NULL
    id are stored under an empty name.  Empty tables give an empty index and no archive.
    """
    folder = runtime.new_work_dir(spark, "warc")
    index = write_archives(read_documents(spark, tables_dir, "pages"), folder)
    return read_records(index, folder, with_payload=False).drop("payload")


runtime.ship_with_tasks(__name__)
