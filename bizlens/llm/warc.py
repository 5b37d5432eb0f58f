"""Web archives (WARC 1.1): a writer that stores equal pages once, and a reader that goes on after
damage.

An archive is a sequence of gzip members with one record each.  Files are written by Spark's text
writer, which puts out a row's bytes unchanged and then the line separator: a row is a run of
members, the separator an empty member that marks its end.  So any store that Spark writes to
will do, and Spark's commit protocol takes care of lost executors and repeated tasks.

The reader checks every record: member checksum, version line, length, and the digests it states.
After a failed check it searches for the next place at which a whole record passes, goes on there
and reports the bytes between as a gap.  Plain and gzipped archives, and mixtures, are read."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote
from uuid import UUID

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GZIP = b"\x1f\x8b\x08"
END_MARK = GZIP + b"\0\0\0\0\0\0\xff\x03\0" + b"\0" * 8  # a gzip member without content
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_SCHEMA = ("file string, start long, stop long, record_type string, record_id string, uri string, refers_to string, "
               "payload_bytes long, payload_digest string, payload binary, problem string")
_VERSION = re.compile(rb"WARC/1\.\d\r\n")
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.\d\r\n")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page: int | None) -> str:
    """A record's name, from which ``page_id`` gets the page id back."""
    return f"<urn:uuid:{UUID(int=1 << 127 if page is None else page % (1 << 64))}>"


def record(page: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """The bytes of one record.  With ``original``, the page that holds the same payload, it is a
    revisit: the HTTP header stays, the payload is left out."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if original is not None else http + payload
    head = {"WARC-Type": "response" if original is None else "revisit", "WARC-Record-ID": record_id(page), "WARC-Date": date,
            "WARC-Target-URI": None if url is None else quote(url, safe="%/:?#[]@!$&'()*+,;=~"), "Content-Type": "application/http;msgtype=response",
            "WARC-Payload-Digest": f"sha1:{digest(payload)}", "WARC-Block-Digest": f"sha1:{digest(block)}",
            "WARC-Refers-To": None if original is None else record_id(original), "WARC-Profile": None if original is None else SAME_PAYLOAD,
            "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least_bytes: int = 0,
                   row_bytes: int = 4 << 20) -> None:
    """Write one record per page below ``path``, which must not exist.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the largest id is
    stored; the others become revisit records that refer to it.  Null html is an empty payload, a
    null url is left out.  Rows that repeat the largest id are all stored.  Pages without an id
    are stored unless a page with an id has the same payload."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("long").alias("page"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("same", F.when(F.octet_length("payload") >= least_bytes, F.sha1("payload")))
    # Only payloads that occur twice have an original; most corpora have few, so Spark can then broadcast them.
    originals = rows.where("same is not null").groupBy("same").agg(F.max("page").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for page, url, body, original in zip(*(batch.column(c) for c in ("page", "url", "payload", "original"))):
                page, original = page.as_py(), original.as_py()
                held.append(gzip.compress(record(page, url.as_py(), body.as_py(), None if original == page else original, date), 6, mtime=0))
                size += len(held[-1])
                if size >= row_bytes:
                    yield pa.record_batch([pa.array([b"".join(held)], pa.binary())], names=["members"])
                    held, size = [], 0
        if held:
            yield pa.record_batch([pa.array([b"".join(held)], pa.binary())], names=["members"])

    rows.join(originals, "same", "left").select("page", "url", "payload", "original").mapInArrow(run, "members binary") \
        .select(F.col("members").cast("string").alias("value")).write.option("encoding", "ISO-8859-1").option("lineSep", END_MARK.decode("latin-1")).text(path)


class Damaged(ValueError):
    """A record that fails a check."""


def _record_at(data: bytes, at: int) -> tuple[int, dict, bytes]:
    """Where the uncompressed record that starts at ``at`` ends, its header and its block."""
    if not _VERSION.match(data, at):
        raise Damaged("no version line")
    split = data.find(b"\r\n\r\n", at, at + (1 << 20))
    if split < 0:
        raise Damaged("the header does not end")
    lines = re.sub(rb"\r\n[ \t]+", b" ", data[at:split]).decode("utf-8", "replace").split("\r\n")[1:]
    head = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not head.get("content-length", "").isdecimal() or "warc-type" not in head:
        raise Damaged("the header lacks its type or length")
    stop = split + 4 + int(head["content-length"])
    if data[stop:stop + 4] != b"\r\n\r\n":
        raise Damaged("the length is wrong or the record is cut off")
    block = data[split + 4:stop]
    stated = head.get("warc-block-digest", "").removeprefix("sha1:")
    if len(stated) == 32 and stated != digest(block):
        raise Damaged("the block does not match its digest")
    return stop + 4, head, block


def _records_at(content: bytes, at: int) -> tuple[int, list[tuple[dict, bytes]]]:
    """Where the gzip member or plain record at ``at`` ends, and the records in it."""
    if not content.startswith(GZIP, at):
        stop, head, block = _record_at(content, at)
        return stop, [(head, block)]
    codec, parts, place = zlib.decompressobj(31), [], at
    try:
        while not codec.eof and place < len(content):  # in steps, so that what follows the member is not copied each time
            parts.append(codec.decompress(content[place:place + (1 << 16)]))
            place += 1 << 16
    except zlib.error as problem:
        raise Damaged(f"gzip: {problem}") from None
    if not codec.eof:
        raise Damaged("the gzip member is cut off")
    data, inner, found = b"".join(parts), 0, []
    while inner < len(data):
        inner, head, block = _record_at(data, inner)
        found.append((head, block))
    return min(place, len(content)) - len(codec.unused_data), found


def _described(head: dict, block: bytes) -> tuple:
    """(type, id, uri, refers to, payload bytes, payload digest, payload) of a record.  A revisit's
    length comes from the HTTP header that it keeps."""
    payload, length, kind = block, len(block), head["warc-type"]
    if head.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        stated = re.search(rb"(?im)^content-length:\s*(\d+)", http)
        length = int(stated[1]) if kind == "revisit" and stated else len(payload)
    stated = head.get("warc-payload-digest", "").removeprefix("sha1:")
    found = stated if kind == "revisit" else digest(payload)
    if kind != "revisit" and len(stated) == 32 and stated != found:
        raise Damaged("the payload does not match its digest")
    return kind, head.get("warc-record-id"), head.get("warc-target-uri"), head.get("warc-refers-to"), length, found or None, None if kind == "revisit" else payload


def salvage(content: bytes) -> Iterator[tuple]:
    """``(start, stop, description, problem)`` of every whole record in order, and of every gap: a
    run of bytes that belongs to no valid record, with the check that failed at its start."""
    at, gap, problem = 0, None, None
    while at < len(content):
        try:
            stop, records = _records_at(content, at)
            found = [_described(*r) for r in records]
        except Damaged as failed:
            if gap is None:
                gap, problem = at, str(failed)
            following = _START.search(content, at + 1)
            at = following.start() if following else len(content)
            continue
        if gap is not None:
            yield gap, at, None, problem
            gap = None
        for r in found:
            yield at, stop, r, None
        at = stop
    if gap is not None:
        yield gap, len(content), None, problem


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record below ``path``, and one per gap: only ``file``, ``start``, ``stop`` and
    ``problem`` are set there.  ``start`` and ``stop`` are byte positions in the file.  Without
    ``payloads``, payloads are checked but not returned.

    A task holds one file at a time.  An empty file has no rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary(), pa.string())
        names = [field.split()[0] for field in READ_SCHEMA.split(", ")]
        for batch in batches:
            for file, content in zip(batch.column("path"), batch.column("content")):
                rows, held = [], 0
                for start, stop, found, problem in salvage(content.as_py()):
                    found = found or (None,) * 7
                    rows.append((file.as_py(), start, stop, *(found if payloads else (*found[:6], None)), problem))
                    held += 200 + len(found[6] or b"") * payloads
                    if held > 4 << 20:
                        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
                        rows, held = [], 0
                if rows:
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, READ_SCHEMA)


def page_id(name_col: str) -> Column:
    """The page id in a record name that ``write_archives`` gave; null for other names."""
    digits = F.replace(F.regexp_extract(name_col, r"^<urn:uuid:(00000000-0000-0000-[0-9a-f]{4}-[0-9a-f]{12})>$", 1), F.lit("-"), F.lit(""))
    high, low = (F.conv(F.substring(digits, at, 8), 16, 10).cast("long") for at in (17, 25))
    return F.when(digits != "", F.shiftleft(high, 32).bitwiseOR(low))
