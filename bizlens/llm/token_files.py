"""Token-id files: independent zstandard frames with a trailing seek table.

A file is a sequence of zstandard frames, each holding whole documents, followed by a
skippable frame with the document index and one with the seek table of the public seekable
format (sizes and a 32-bit XXH64 checksum per frame).  Any zstandard tool can decompress the
file; a reader that wants a few documents decompresses only their frames.

Files are written by Spark's text writer, which puts out a row's bytes unchanged and then the
line separator.  One row is one file without its last four bytes, and the separator is those
four bytes, the seek table's magic number.  So any store that Spark writes to will do, and
Spark's commit protocol takes care of lost executors and repeated tasks."""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from bizlens.llm.bytescan import text_slices
from bizlens.llm.encoding import encoder

SEEK_MAGIC = 0x8F92EAB1
INDEX_FRAME, SEEK_FRAME = 0x184D2A5D, 0x184D2A5E
#: Per frame: smallest and largest document id, documents, token ids.
INDEX_ENTRY = np.dtype([("low", "<i8"), ("high", "<i8"), ("docs", "<u4"), ("tokens", "<u8")])
SEEK_ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
#: Up to so many files, one short row each, the running totals are broadcast (about 20 MB).
BROADCAST_FILES = 100_000
NO_ID = -(1 << 63)  # stands for a null document id


class FileBuilder:
    """Collects documents in id order and gives the bytes of one file."""

    def __init__(self, wide: bool, frame_tokens: int = 1 << 16, level: int = 3):
        self.dtype = np.dtype("<u4" if wide else "<u2")
        self.frame_tokens, self.codec = frame_tokens, zstandard.ZstdCompressor(level=level)
        self.frames, self.seek, self.index, self.docs, self.held = [], [], [], [], 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append((NO_ID if doc_id is None else doc_id, ids))
        self.held += len(ids)
        if self.held >= self.frame_tokens:
            self._close_frame()

    def _close_frame(self) -> None:
        keys = np.array([d for d, _ in self.docs], "<i8")
        plain = b"".join([struct.pack("<II", len(keys), self.dtype.itemsize), keys.tobytes(),
                          np.array([len(i) for _, i in self.docs], "<u4").tobytes(), *(i.astype(self.dtype).tobytes() for _, i in self.docs)])
        packed = self.codec.compress(plain)
        self.frames.append(packed)
        self.seek.append((len(packed), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))
        self.index.append((keys[0], keys[-1], len(keys), self.held))
        self.docs, self.held = [], 0

    def finish(self) -> bytes:
        """The file without the magic number that ends it."""
        if self.docs:
            self._close_frame()
        index = np.array(self.index, INDEX_ENTRY).tobytes()
        index = struct.pack("<II", INDEX_FRAME, len(index)) + index
        seek = np.array([*self.seek, (len(index), 0, 0)], SEEK_ENTRY)
        return b"".join([*self.frames, index, struct.pack("<II", SEEK_FRAME, seek.nbytes + 9), seek.tobytes(), struct.pack("<IB", len(seek), 1 << 7)])


def index_of(content: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Seek table and document index of a file, from its end."""
    if len(content) < 17:
        return np.zeros(0, SEEK_ENTRY), np.zeros(0, INDEX_ENTRY)
    count, _, magic = struct.unpack("<IBI", content[-9:])
    if magic != SEEK_MAGIC:
        raise ValueError("not a token file: the seek table is missing")
    end = len(content) - 9 - count * SEEK_ENTRY.itemsize
    seek = np.frombuffer(content, SEEK_ENTRY, count, end)
    size = int(seek[-1]["packed"])
    return seek[:-1], np.frombuffer(content[end - 8 - size + 8:end - 8], INDEX_ENTRY)


def documents_in(content: bytes, wanted: set[int] | None = None) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """Document id, ids before it in the file, and its token ids.  With ``wanted``, only frames
    whose id range holds one of these documents are decompressed."""
    seek, index = index_of(content)
    at = before = 0
    codec = zstandard.ZstdDecompressor()
    for frame, entry in zip(seek, index):
        if wanted is None or any(entry["low"] <= w <= entry["high"] for w in wanted):
            plain = codec.decompress(content[at:at + int(frame["packed"])])
            if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != frame["checksum"]:
                raise ValueError("a frame's checksum does not match its content")
            count, width = struct.unpack("<II", plain[:8])
            keys, lengths = np.frombuffer(plain, "<i8", count, 8), np.frombuffer(plain, "<u4", count, 8 + 8 * count)
            ids = np.frombuffer(plain, f"<u{width}", -1, 8 + 12 * count).astype("<u4")
            stops = np.cumsum(lengths, dtype=np.int64)
            for key, length, stop in zip(keys.tolist(), lengths.tolist(), stops.tolist()):
                if wanted is None or key in wanted:
                    yield None if key == NO_ID else key, before + stop - length, ids[stop - length:stop]
        at, before = at + int(frame["packed"]), before + int(entry["tokens"])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                      file_text_bytes: int = 32 << 20) -> None:
    """Encode all texts and write them in ascending id order as files of about
    ``file_text_bytes`` bytes of text each below ``path``, which must not exist.

    Null text counts as empty, so such a document is the end id alone.  Null ids come first;
    rows that repeat an id are all kept."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("body"))
    size = rows.agg(F.sum(F.octet_length("body"))).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, builder = encoder(tokenizer), None
        for batch in batches:
            for part in text_slices(batch, "body"):
                builder = builder or FileBuilder(max(coder.tokenizer.get_vocab_size(), end_id + 1) > 1 << 16)
                for key, text in zip(part.column("id").to_pylist(), part.column("body").to_pylist()):
                    builder.add(key, coder.encode(text, end_id))
        if builder:
            yield pa.record_batch([pa.array([builder.finish()], pa.binary())], names=["content"])

    rows.repartitionByRange(size // file_text_bytes + 1, "id").sortWithinPartitions("id").mapInArrow(run, "content binary") \
        .select(F.col("content").cast("string").alias("value")).write \
        .option("encoding", "ISO-8859-1").option("lineSep", struct.pack("<I", SEEK_MAGIC).decode("latin-1")).text(path)


def read_token_files(spark: SparkSession, path: str, wanted: list[int] | None = None) -> DataFrame:
    """``(id, start, n_tokens, ids)`` per stored document: ``start`` counts the ids of all
    documents before it in all files, ``ids`` are little-endian unsigned 32-bit.  ``wanted``
    restricts the result, and the decompression, to some documents."""
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    chosen = None if wanted is None else set(wanted)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [int(index_of(c)[1]["tokens"].sum()) for c in batch.column("content").to_pylist()]
            yield pa.record_batch([batch.column("path"), pa.array(counts, pa.int64())], names=["path", "tokens"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                rows, held = [], 0
                for key, start, ids in documents_in(content.as_py(), chosen):
                    rows.append((name.as_py(), key, start, len(ids), ids.tobytes()))
                    held += len(ids)
                    if held >= 1 << 20:
                        yield _batch(rows)
                        rows, held = [], 0
                if rows:
                    yield _batch(rows)

    # One row per file, so this running total stays tiny beside the documents.
    number = F.regexp_extract("path", r"part-(\d+)[^/]*$", 1).cast("long")  # as text, file 100000 would come before file 99999
    order = Window.orderBy(number, "path").rowsBetween(Window.unboundedPreceding, -1)
    before = files.mapInArrow(totals, "path string, tokens long").select("path", F.coalesce(F.sum("tokens").over(order), F.lit(0)).alias("before"))
    if files.select("path").count() <= BROADCAST_FILES:  # else the join moves the ids as well
        before = F.broadcast(before)
    return files.mapInArrow(run, "path string, id long, start_in_file long, n_tokens long, ids binary").join(before, "path") \
        .select("id", (F.col("before") + F.col("start_in_file")).alias("start"), "n_tokens", "ids")


def _batch(rows: list) -> pa.RecordBatch:
    path, key, start, count, ids = zip(*rows)
    return pa.record_batch([pa.array(path), pa.array(key, pa.int64()), pa.array(start, pa.int64()), pa.array(count, pa.int64()), pa.array(ids, pa.binary())],
                           names=["path", "id", "start_in_file", "n_tokens", "ids"])
