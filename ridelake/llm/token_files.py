"""Token-id archives: ids in the fewest whole bits, readable from any document on.

Layout of a file, all numbers little-endian:

* blocks of ``BLOCK_IDS`` ids, each id in the same number of bits (lowest bit
  first), each block starting on a byte;
* the byte offset of every block (unsigned 64-bit);
* per document its id (signed 64-bit), whether the id is null (8-bit) and its
  number of ids (unsigned 64-bit);
* a footer of four unsigned 64-bit numbers: bits per id, ids, blocks, documents;
* the eight bytes ``TOKBITS1``.

A document is read by seeking to its blocks; NumPy unpacks a block at once.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.store import locate
from ridelake.llm.vocabulary import shared_encoder

BLOCK_IDS = 65_536
# Widths for which packed ids are plain little-endian numbers.
WHOLE_BYTES = {8: "u1", 16: "<u2", 32: "<u4"}
MAGIC = b"TOKBITS1"
FOOTER, FOOTER_BYTES = "<4Q8s", 40
MANIFEST = "part int, path string, documents long, ids long"


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Ids as consecutive ``bits``-bit numbers, lowest bit first."""
    if bits in WHOLE_BYTES:
        return ids.astype(WHOLE_BYTES[bits]).tobytes()
    spread = ids.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4)
    return np.packbits(np.unpackbits(spread, axis=1, count=bits, bitorder="little").ravel(), bitorder="little").tobytes()


def unpack_ids(packed: bytes, bits: int, count: int) -> np.ndarray:
    """The ``count`` ids that :func:`pack_ids` wrote."""
    if bits in WHOLE_BYTES:
        return np.frombuffer(packed, WHOLE_BYTES[bits], count).astype("<u4")
    flat = np.unpackbits(np.frombuffer(packed, np.uint8), count=bits * count, bitorder="little").reshape(count, bits)
    whole = np.packbits(flat, axis=1, bitorder="little")
    return np.pad(whole, ((0, 0), (0, 4 - whole.shape[1]))).view("<u4").ravel()


class TokenFileWriter:
    """Writes one archive to an open binary file, holding at most one block of ids and the document index."""

    def __init__(self, file, bits: int):
        self.file, self.bits = file, bits
        self.waiting = np.empty(0, "<u4")
        self.offsets: list[int] = []
        self.documents: list[tuple[int | None, int]] = []
        self.written = self.ids = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.documents.append((doc_id, len(ids)))
        self.ids += len(ids)
        self.waiting = np.concatenate([self.waiting, ids])
        full = len(self.waiting) // BLOCK_IDS * BLOCK_IDS
        for at in range(0, full, BLOCK_IDS):
            self._write(self.waiting[at : at + BLOCK_IDS])
        self.waiting = self.waiting[full:]

    def _write(self, ids: np.ndarray) -> None:
        packed = pack_ids(ids, self.bits)
        self.offsets.append(self.written)
        self.file.write(packed)
        self.written += len(packed)

    def close(self) -> None:
        if len(self.waiting):
            self._write(self.waiting)
        self.file.write(np.array(self.offsets, "<u8").tobytes())
        self.file.write(np.array([d or 0 for d, _ in self.documents], "<i8").tobytes())
        self.file.write(np.array([d is None for d, _ in self.documents], np.uint8).tobytes())
        self.file.write(np.array([n for _, n in self.documents], "<u8").tobytes())
        self.file.write(struct.pack(FOOTER, self.bits, self.ids, len(self.offsets), len(self.documents), MAGIC))


class TokenFile:
    """Random access to the documents of one archive in a seekable binary file."""

    def __init__(self, file):
        self.file = file
        size = file.seek(0, 2)
        file.seek(size - FOOTER_BYTES)
        self.bits, self.ids, blocks, documents, magic = struct.unpack(FOOTER, file.read(FOOTER_BYTES))
        if magic != MAGIC:
            raise ValueError("not a token-id archive")
        file.seek(size - FOOTER_BYTES - 8 * blocks - 17 * documents)
        self.offsets = np.frombuffer(file.read(8 * blocks), "<u8")
        doc_ids = np.frombuffer(file.read(8 * documents), "<i8").tolist()
        absent = np.frombuffer(file.read(documents), np.uint8).tolist()
        self.doc_ids = [None if gone else d for d, gone in zip(doc_ids, absent)]
        self.lengths = np.frombuffer(file.read(8 * documents), "<u8").astype(np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)])
        self.block, self.held = -1, np.empty(0, "<u4")

    def __len__(self) -> int:
        return len(self.doc_ids)

    def _block(self, number: int) -> np.ndarray:
        if number != self.block:
            count = min(BLOCK_IDS, self.ids - number * BLOCK_IDS)
            self.file.seek(int(self.offsets[number]))
            self.held = unpack_ids(self.file.read((count * self.bits + 7) // 8), self.bits, count)
            self.block = number
        return self.held

    def document(self, position: int) -> np.ndarray:
        """Ids of the document at ``position`` in the file."""
        start, end = int(self.starts[position]), int(self.starts[position + 1])
        parts = [
            self._block(b)[max(start - b * BLOCK_IDS, 0) : end - b * BLOCK_IDS]
            for b in range(start // BLOCK_IDS, -(-end // BLOCK_IDS))
        ]
        return np.concatenate(parts) if parts else np.empty(0, "<u4")


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str) -> DataFrame:
    """Tokenize whole texts and write them to archives under ``folder`` in ascending ``doc_id`` order.

    Each text gets ``end_id`` appended; a null text is only that id. Documents
    are sorted over the whole table (null ids first, equal ids next to each
    other), one archive per sorted partition. Returns the manifest, a stored
    table with ``part`` (order of the files), ``path``, ``documents`` and
    ``ids``. A task that is run again writes another file; the manifest names
    only the file of the attempt that counted.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next(batches, None)
        if batch is None:
            return
        encoder = shared_encoder(definition.value)
        bits = max(encoder.tokenizer.get_vocab_size() - 1, end_id).bit_length()
        part = TaskContext.get().partitionId()
        store, path = locate(f"{folder}/{part:06d}-{uuid.uuid4().hex}.tok")
        store.create_dir(path.rpartition("/")[0], recursive=True)
        end = np.array([end_id], "<u4")
        with store.open_output_stream(path, compression=None) as file:
            writer = TokenFileWriter(file, bits)
            while batch is not None:
                for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode_all(batch.column(1).to_pylist())):
                    writer.add(doc_id, np.concatenate([np.frombuffer(ids, "<u4"), end]))
                batch = next(batches, None)
            writer.close()
        name = f"{folder}/{path.rpartition('/')[2]}"
        row = {"part": part, "path": name, "documents": len(writer.documents), "ids": writer.ids}
        yield pa.RecordBatch.from_pylist([row], pa.schema([("part", pa.int32()), ("path", pa.string()), ("documents", pa.int64()), ("ids", pa.int64())]))

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document of the archives in ``manifest``, read back from the files.

    Returns ``doc_id``, ``start`` (ids of all documents before it, over all
    files), ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian
    unsigned 32-bit numbers).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = locate(row["path"])
                with store.open_input_file(path) as file:
                    tokens = TokenFile(file)
                    sums = [zlib.crc32(tokens.document(i).tobytes()) for i in range(len(tokens))]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(tokens.doc_ids, pa.int64()),
                            pa.array(tokens.starts[:-1] + row["before"], pa.int64()),
                            pa.array(tokens.lengths, pa.int64()),
                            pa.array(sums, pa.int64()),
                        ],
                        ["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    files = max(manifest.count(), 1)
    # One row per file, so the running total over them stays small.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.select("part", "path", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
    return placed.repartition(files).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
