"""Web archives in seekable Zstandard bundles.

Each file holds WARC 1.1 records, several to a compressed frame that can be
read by itself, and ends with the frame sizes as a seek table (the public
seekable Zstandard layout: a skippable frame that plain decoders ignore). An
index table maps every page to its file, frame and offset within the frame.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.store import locate
from ridelake.workspace import broadcast_if_small

FRAME_BYTES = 1 << 20
MIN_REVISIT_BYTES = 100
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "page_id long, path string, frame int, offset long, length long"


class BundleWriter:
    """Compresses records into frames of about ``FRAME_BYTES`` and ends the file with the seek table."""

    def __init__(self, file):
        import zstandard

        self.file, self.compressor = file, zstandard.ZstdCompressor(level=3)
        self.waiting, self.size = [], 0
        self.frames: list[tuple[int, int]] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Adds a record; returns its frame and its offset in the frame."""
        if self.size and self.size + len(record) > FRAME_BYTES:
            self._end_frame()
        place = (len(self.frames), self.size)
        self.waiting.append(record)
        self.size += len(record)
        return place

    def _end_frame(self) -> None:
        packed = self.compressor.compress(b"".join(self.waiting))
        self.file.write(packed)
        self.frames.append((len(packed), self.size))
        self.waiting, self.size = [], 0

    def close(self) -> None:
        if self.size:
            self._end_frame()
        table = b"".join(struct.pack("<2I", *frame) for frame in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.file.write(struct.pack("<2I", SKIPPABLE, len(table)) + table)


class BundleReader:
    """Reads single frames of a bundle in a seekable binary file."""

    def __init__(self, file):
        import zstandard

        self.file, self.decompressor = file, zstandard.ZstdDecompressor()
        size = file.seek(0, 2)
        file.seek(size - 9)
        count, _, magic = struct.unpack("<IBI", file.read(9))
        if magic != SEEKABLE:
            raise ValueError("not a seekable bundle")
        file.seek(size - 9 - 8 * count)
        self.frames, start = [], 0
        for packed, whole in struct.iter_unpack("<2I", file.read(8 * count)):
            self.frames.append((start, packed, whole))
            start += packed
        self.held, self.content = -1, b""

    def read(self, frame: int, offset: int, length: int) -> bytes:
        """The bytes of one record."""
        if frame != self.held:
            start, packed, whole = self.frames[frame]
            self.file.seek(start)
            self.content = self.decompressor.decompress(self.file.read(packed), max_output_size=whole)
            self.held = frame
        return self.content[offset : offset + length]


def page_urn(page_id: int | None) -> str:
    """Record id of a page; a page without an id has an empty number."""
    return f"<urn:page:{'' if page_id is None else page_id}>"


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with the payload, or a revisit that names the page holding the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": page_urn(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or page_urn(page_id)[1:-1], safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha256:{digest}",
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = page_urn(refers_to)
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], int, bytes]:
    """Fields of a WARC record, the length its payload has in full, and the payload it holds."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, int(http.rpartition(b": ")[2]), payload


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one WARC record per row of ``pages`` (``page_id, url, html``) and return the stored index.

    A null html is an empty payload. Pages that share a payload of at least
    ``MIN_REVISIT_BYTES`` with a page of smaller id become revisits of the
    smallest such id; rows that repeat a page id are all written, the payload
    with each of them if that id is the smallest. Pages without an id are
    responses of their own.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    records = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    shared = (
        records.where(F.octet_length("payload") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
        .where("first_id < last_id")
        .select(F.col("digest").alias("shared_digest"), "first_id")
    )
    refers_to = F.when(F.col("first_id") != F.col("page_id"), F.col("first_id"))
    typed = records.join(broadcast_if_small(shared), F.col("digest") == F.col("shared_digest"), "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next(batches, None)
        if batch is None:
            return
        name = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        store, path = locate(name)
        store.create_dir(path.rpartition("/")[0], recursive=True)
        with store.open_output_stream(path, compression=None) as file:
            bundle = BundleWriter(file)
            while batch is not None:
                rows = []
                for row in zip(*batch.columns):
                    page_id, url, content, digest, first = (v.as_py() for v in row)
                    record = warc_record(page_id, url, content, digest, first, date)
                    rows.append((page_id, name, *bundle.add(record), len(record)))
                if rows:
                    ids, paths, frames, offsets, lengths = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids, pa.int64()), pa.array(paths), pa.array(frames, pa.int32()), pa.array(offsets), pa.array(lengths)],
                        ["page_id", "path", "frame", "offset", "length"],
                    )
                batch = next(batches, None)
            bundle.close()

    typed.select("page_id", "url", "payload", "digest", refers_to.alias("refers_to")).mapInArrow(write, INDEX).write.parquet(
        f"{folder}/index"
    )
    return pages.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def read_archives(index: DataFrame) -> DataFrame:
    """Read every record of ``index`` back from its archive.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` (SHA-256 in
    hex) of the full payload, ``record_type`` and ``refers_to``. Payloads held
    in the archive are digested again and must agree with their record.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, bundle, file = None, None, None
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if row["path"] != opened:
                    if file:
                        file.close()
                    store, path = locate(row["path"])
                    file, opened = store.open_input_file(path), row["path"]
                    bundle = BundleReader(file)
                fields, size, payload = parse_record(bundle.read(row["frame"], row["offset"], row["length"]))
                digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                if fields["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"damaged payload of {fields['WARC-Record-ID']} in {opened}")
                numbers = (fields.get(name, page_urn(None))[len("<urn:page:") : -1] for name in ("WARC-Record-ID", "WARC-Refers-To"))
                page_id, first = (int(number) if number else None for number in numbers)
                rows.append((page_id, size, digest, fields["WARC-Type"], first))
            if rows:
                ids, sizes, digests, types, firsts = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(sizes), pa.array(digests), pa.array(types), pa.array(firsts, pa.int64())],
                    ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"],
                )
        if file:
            file.close()

    # The index keeps the order of the files, so a task reads a file from front to back.
    return index.mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )
