"""Removal of byte strings that an earlier document already holds, by suffix arrays.

Every byte covered by a ``size``-byte string that also starts in a document with a smaller id is
removed.  One suffix array over a whole corpus would have to be sorted as one; instead equal
strings are brought together first.  Of every string the ``GRAM``-byte piece with the smallest
hash is its anchor, so equal strings have equal anchors:

1. Anchors are counted; only those of two or more documents can belong to a repeat.
2. The stretches of text with such an anchor are cut out and dealt by anchor.
3. Each task builds the suffix array of its stretches with the difference-cover algorithm and
   compares the first ``size`` bytes of neighbouring suffixes.  Neighbours that agree are one
   string, and all but the smallest id's are marked.
4. The marked bytes are cut out of the documents.

Exact copies of a whole text are recognised by a digest and skip steps 2 and 3.  Documents are
dealt into shards once: steps 2 and 4 read the same shuffled texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlens.llm.bytescan import SliceHash, buffer_of, text_slices
from bizlens.llm.staging import Staging
from bizlens.llm.suffix_array import suffix_array

GRAM = 24  # long enough to recur rarely by chance, which decides how many stretches are compared
SPANS = "id long, start int, run int"


def anchors(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring ``size``-byte strings with the same anchor: first start, number of
    strings, anchor hash, and the text that they lie in."""
    least, span, width = SliceHash(data).grams(GRAM), 1, size - GRAM + 1
    while span < width:  # running minimum by doubling
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        span += step
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(least)]
    inside = np.arange(len(least)) + size <= offsets[1:][text]
    edge = np.ones(len(least), bool)
    edge[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(edge & inside)
    total = np.concatenate([[0], np.cumsum(inside)])
    stop = np.append(np.flatnonzero(edge), len(least))
    stop = stop[np.searchsorted(stop, first, side="right")]
    return first, total[stop] - total[first], least[first], text[first]


def _mark(value: np.ndarray, shards: int) -> np.ndarray:
    """An anchor hash as (counting task, 32 bits).  Two anchors with one mark only add a
    stretch to compare."""
    return (((value >> np.uint64(32)) % np.uint64(shards)) << np.uint64(32)) | (value & np.uint64(0xFFFFFFFF))


def _groups(*columns: np.ndarray) -> np.ndarray:
    """Starts of the runs of equal rows."""
    if not len(columns[0]):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate([[True], np.any([c[1:] != c[:-1] for c in columns], axis=0)]))


def _count(size: int, shards: int, held_anchors: int = 2_000_000):
    """The distinct anchors of each document, packed by counting task and shard."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, amount = [], 0

        def packed() -> pa.RecordBatch:
            shard, mark = (np.concatenate(c) for c in zip(*held))
            order = np.lexsort((mark, shard, mark >> np.uint64(32)))
            shard, mark = shard[order], mark[order]
            bucket = (mark >> np.uint64(32)).astype(np.int32)
            cut = _groups(bucket, shard)
            return pa.record_batch([pa.array(bucket[cut]), pa.array(shard[cut]), pa.array([m.astype("<u4").tobytes() for m in np.split(mark, cut[1:])], pa.binary())],
                                   names=["bucket", "shard", "marks"])

        for batch in batches:
            for part in text_slices(batch, "body"):
                _, _, value, text = anchors(*buffer_of(part.column("body")), size)
                order = np.lexsort((value, text))
                value, text = value[order], text[order]
                once = _groups(value, text)
                held.append((part.column("shard").to_numpy()[text[once]], _mark(value[once], shards)))
                amount += len(once)
                if amount >= held_anchors:
                    yield packed()
                    held, amount = [], 0
        if amount:
            yield packed()
    return run


def _recurring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Marks that two documents have, listed for every shard that has them."""
    marks, shards = [], []
    for batch in batches:
        for bucket, shard, raw in zip(batch.column("bucket").to_pylist(), batch.column("shard").to_pylist(), batch.column("marks").to_pylist()):
            marks.append(np.frombuffer(raw, "<u4").astype(np.uint64) | np.uint64(bucket << 32))
            shards.append(np.full(len(marks[-1]), shard, np.int32))
    if marks:
        mark, shard = np.concatenate(marks), np.concatenate(shards)
        order = np.argsort(mark, kind="stable")
        mark, shard = mark[order], shard[order]
        same = mark[1:] == mark[:-1]
        twice = np.concatenate([[False], same]) | np.concatenate([same, [False]])
        mark, shard = mark[twice], shard[twice]
        order = np.lexsort((mark, shard))
        mark, shard = mark[order], shard[order]
        once = _groups(mark, shard)
        mark, shard = mark[once], shard[once]
        cut = _groups(shard)
        yield pa.record_batch([pa.array(shard[cut]), pa.array([m.astype("<u8").tobytes() for m in np.split(mark, cut[1:])], pa.binary())], names=["shard", "marks"])


def _texts(table: pa.Table, text_at: int) -> Iterator[pa.RecordBatch]:
    """Slices of a shard's documents (row, id), with the row's text as bytes in ``body``."""
    for batch in table.to_batches():
        body = pc.struct_field(batch.column("row"), indices=[text_at]).cast(pa.binary())
        yield from text_slices(pa.record_batch([batch.column("row"), batch.column("id"), body], names=["row", "id", "body"]), "body")


def _stretches(size: int, shards: int, text_at: int):
    """One shard's documents, and its recurring marks (marks) and copies (id).  Gives
    stretches to compare, and without their bytes the spans settled here because a smaller id of
    the shard holds the same stretch.  Those are dealt by document, so that a passage that very
    many documents share does not gather its spans in one task."""
    def run(docs: pa.Table, known: pa.Table) -> pa.Table:
        marks = np.unique(np.concatenate([np.zeros(0, np.uint64)] + [np.frombuffer(m, "<u8") for m in known["marks"].drop_null().to_pylist()]))
        copies, seen, again, found = known["id"].drop_null().combine_chunks(), {}, {}, []
        for part in _texts(docs, text_at) if len(marks) else ():
            part = part.filter(pc.and_(part.column("id").is_valid(), pc.invert(pc.is_in(part.column("id"), value_set=copies))))
            data, offsets = buffer_of(part.column("body"))
            first, count, value, text = anchors(data, offsets, size)
            near = np.isin(_mark(value, shards), marks)
            first, count, value, text = first[near], count[near], value[near], text[near]
            raw, ids, out = data.tobytes(), part.column("id").to_numpy()[text], []
            for key, doc, start, n, at in zip(value.view(np.int64).tolist(), ids.tolist(), (first - offsets[text]).tolist(), count.tolist(), first.tolist()):
                piece = raw[at:at + n + size - 1]
                least = seen.get(piece)
                if least is None or doc < least[0]:
                    seen[piece] = (doc, key, start, n)
                    if least:
                        out += [(least[0], s, n) for s in (least[2], *again.pop(piece, ()))]
                elif doc > least[0]:
                    out.append((doc, start, n))
                elif start != least[2]:  # the document holds the stretch several times
                    again.setdefault(piece, set()).add(start)
            if out:
                ids, starts, counts = zip(*out)
                found.append(_spans(ids, ids, starts, counts, pa.nulls(len(out), pa.binary())))
        if seen:
            rows, pieces = list(seen.values()), list(seen)
            for piece, more in again.items():
                doc, key, _, n = seen[piece]
                rows += [(doc, key, start, n) for start in more]
                pieces += [piece] * len(more)
            ids, keys, starts, counts = zip(*rows)
            found.append(_spans(keys, ids, starts, counts, pa.array(pieces, pa.binary())))
        return pa.Table.from_batches(found or [_spans([], [], [], [], pa.array([], pa.binary()))])
    return run


def _spans(keys, ids, starts, counts, pieces: pa.Array) -> pa.RecordBatch:
    return pa.record_batch([pa.array(keys, pa.int64()), pa.array(ids, pa.int64()), pa.array(starts, pa.int32()), pa.array(counts, pa.int32()), pieces],
                           names=["anchor", "id", "start", "run", "piece"])


def repeated_starts(pieces: list[bytes], ids: np.ndarray, counts: np.ndarray, size: int) -> list[np.ndarray]:
    """For every piece, which of its first ``counts`` starts begin a ``size``-byte string that a
    smaller id also has.  Neighbours in the suffix array are compared over ``size`` bytes."""
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces)) + 1
    begin = np.cumsum(lengths) - lengths
    text = np.frombuffer(b"\0".join(pieces) + bytes(size), np.uint8)
    text_len = int(lengths.sum())
    symbols = text[:text_len].astype(np.int64) + 2
    symbols[begin[1:] - 1] = 1  # ends of pieces
    symbols[-1] = 1
    owner = np.repeat(np.arange(len(pieces)), lengths)
    starts = np.arange(text_len) - begin[owner] < counts[owner]
    order = suffix_array(symbols)
    order = order[starts[order]]
    view = np.lib.stride_tricks.sliding_window_view(text, size)
    same = np.zeros(len(order), bool)
    for i in range(1, len(order), 1 << 16):
        at = np.arange(i, min(i + (1 << 16), len(order)))
        same[at] = (view[order[at]] == view[order[at - 1]]).all(axis=1)
    group = np.flatnonzero(~same)
    least = np.minimum.reduceat(ids[owner[order]], group) if len(order) else ids[:0]
    repeat = np.zeros(text_len, bool)
    repeat[order] = ids[owner[order]] > np.repeat(least, np.diff(np.append(group, len(order))))
    return [repeat[b:b + c] for b, c in zip(begin.tolist(), counts.tolist())]


def _sort_and_compare(size: int, most: int = 2_000_000):
    """Suffix arrays over the stretches of this task, a few anchors at a time: about ``most``
    bytes, or one anchor's stretches if they are longer.  A stretch that occurs several times
    word for word is sorted once, and one that is alone with its anchor not at all.  What is found
    in it holds wherever its smallest id has it.  Settled spans pass through."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            compared = batch.column("piece").is_valid()
            held.append(batch.filter(compared))
            yield batch.filter(pc.invert(compared)).select(["id", "start", "run"])
        if not sum(batch.num_rows for batch in held):
            return
        table = pa.Table.from_batches(held)
        piece, ids = table["piece"].combine_chunks().dictionary_encode().indices.to_numpy(), table["id"].to_numpy()
        order = np.lexsort((ids, piece))
        same = np.concatenate([[False], piece[order][1:] == piece[order][:-1]])
        fresh = np.flatnonzero(~same)
        least = np.repeat(ids[order][fresh], np.diff(np.append(fresh, len(order))))
        yield from table.take(pa.array(order[ids[order] > least])).select(["id", "start", "run"]).to_batches()
        own = ids[order] == least
        places = np.split(table["start"].to_numpy()[order[own]], np.flatnonzero(~same[own])[1:])
        anchor = table["anchor"].to_numpy()[order[fresh]]
        _, at, count = np.unique(anchor, return_inverse=True, return_counts=True)
        several = np.flatnonzero(count[at] > 1)
        several = several[np.argsort(anchor[several], kind="stable")]
        table, places = table.take(pa.array(order[fresh[several]])).combine_chunks(), [places[i] for i in several.tolist()]
        if not table.num_rows:
            return
        anchor, ids = table["anchor"].to_numpy(), table["id"].to_numpy()
        counts = table["run"].to_numpy().astype(np.int64)
        group = np.append(_groups(anchor), len(anchor))
        filled = np.concatenate([[0], np.cumsum(counts + size)])[group]
        g = 0
        while g < len(group) - 1:
            stop = max(g + 1, int(np.searchsorted(filled, filled[g] + most, side="right")) - 1)
            a, b = group[g], group[stop]
            found = repeated_starts(table["piece"].slice(a, b - a).to_pylist(), ids[a:b], counts[a:b], size)
            out = []
            for i, repeat in zip(range(a, b), found):
                edge = np.flatnonzero(np.diff(np.concatenate([[0], repeat.view(np.int8), [0]])))
                out += [(int(ids[i]), start + x, y - x) for x, y in zip(edge[::2].tolist(), edge[1::2].tolist()) for start in places[i].tolist()]
            if out:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), (pa.int64(), pa.int32(), pa.int32()))], names=["id", "start", "run"])
            g = stop
    return run


def _cut(size: int, text_at: int):
    """One shard's documents without the bytes that its spans (id, start, run) cover."""
    def run(docs: pa.Table, spans: pa.Table) -> pa.Table:
        spans = spans.sort_by("id")
        owner, start = spans["id"].to_numpy(), spans["start"].to_numpy().astype(np.int64)
        stop, cut = start + spans["run"].to_numpy() + size - 1, []
        for part in _texts(docs, text_at):
            ids = part.column("id").fill_null(0).to_numpy()
            low, high = np.searchsorted(owner, ids), np.searchsorted(owner, ids, side="right")
            high = np.where(part.column("id").is_valid().to_numpy(zero_copy_only=False), high, low)
            rows = []
            for body, a, b in zip(part.column("body").to_pylist(), low.tolist(), high.tolist()):
                body = body or b""
                if a == b:
                    rows.append((len(body), 0, 0, body))
                    continue
                drop = np.bincount(np.minimum(start[a:b], len(body)), minlength=len(body) + 1) - np.bincount(np.minimum(stop[a:b], len(body)), minlength=len(body) + 1)
                gone = np.cumsum(drop[:-1]) > 0
                rows.append((len(body), int(gone.sum()), int(np.sum(gone[1:] & ~gone[:-1]) + gone[:1].sum()), np.frombuffer(body, np.uint8)[~gone].tobytes()))
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            cut.append(pa.record_batch([part.column("row"), *columns], names=["row", "n_bytes", "n_removed", "n_spans", "kept"]))
        if cut:
            return pa.Table.from_batches(cut)
        return pa.table({"row": docs["row"]} | {n: pa.array([], pa.int64()) for n in ("n_bytes", "n_removed", "n_spans")} | {"kept": pa.array([], pa.binary())})
    return run


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 50, shard_text_bytes: int = 12 << 20) -> DataFrame:
    """Every row of ``docs`` as ``row`` (all its columns), with ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept``, the remaining bytes.

    Null and empty texts have no bytes.  Rows with a null id are returned whole and remove
    nothing elsewhere.  Rows that repeat an id count as one document.  ``kept`` may cut a
    character in two, as strings are compared as bytes."""
    staging = Staging(docs.sparkSession, "strings")
    text_at = [c.lower() for c in docs.columns].index(text_col.lower())
    key, body = F.col(id_col).cast("long"), F.col(text_col).cast("binary")
    shards = (docs.agg(F.sum(F.octet_length(body))).first()[0] or 0) // shard_text_bytes + 1
    shard = lambda c: F.pmod(F.xxhash64(c), F.lit(shards)).cast("int").alias("shard")
    rows = docs.select(key.alias("id"), body.alias("body")).where("id is not null and body is not null")
    texts = docs.select(F.struct("*").alias("row"), key.alias("id"), shard(F.coalesce(key, F.xxhash64(body)))).repartition(shards, "shard")

    digests = staging.keep(rows.select("id", F.unhex(F.md5("body")).alias("digest"), (F.octet_length("body") - (size - 1)).alias("run")).where("run > 0"), "digests")
    firsts = staging.keep(digests.groupBy("digest").agg(F.min("id").alias("first")), "firsts")
    copies = staging.keep(digests.join(firsts, "digest").where("first < id").groupBy("id").agg(F.max("run").alias("run")), "copies")
    staging.drop("digests")
    staging.drop("firsts")
    marks = rows.select(shard("id"), "body").mapInArrow(_count(size, shards), "bucket int, shard int, marks binary") \
        .repartition(shards, "bucket").mapInArrow(_recurring, "shard int, marks binary")
    known = marks.select("shard", F.lit(None).cast("long").alias("id"), "marks").union(copies.select(shard("id"), "id", F.lit(None).cast("binary")))

    pieces = texts.groupBy("shard").cogroup(known.groupBy("shard")).applyInArrow(_stretches(size, shards, text_at), f"anchor long, {SPANS}, piece binary")
    spans = pieces.repartition(shards, "anchor").mapInArrow(_sort_and_compare(size), SPANS).union(copies.select("id", F.lit(0).alias("start"), "run"))
    counts = [T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans")]
    return texts.groupBy("shard").cogroup(spans.select(shard("id"), "id", "start", "run").groupBy("shard")) \
        .applyInArrow(_cut(size, text_at), T.StructType([texts.schema["row"], *counts, T.StructField("kept", T.BinaryType())]))
