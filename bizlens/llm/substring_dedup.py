"""Removal of word passages that an earlier document already holds.

A window of ``size`` consecutive words is removed wherever it also starts in a document with a
smaller id.  Four steps find these windows without comparing documents pairwise:

1. Of every window the phrase with the smallest hash is sampled; equal windows sample equal
   phrases.  A phrase that two different texts sampled marks a recurring passage.
2. Documents are dealt into shards of bounded size.  Each shard gets the recurring phrases of
   its own documents, compiles them into an Aho-Corasick automaton and streams its documents
   through it, which locates every occurrence.
3. Windows that sampled a located phrase meet by their hash.  A shard has already settled repeats
   among its own documents, so even a passage of every document brings one row per shard.
4. The windows found are cut out of the documents.

Exact copies of a whole text are recognised by a digest and take no part in steps 2 and 3."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlens.llm.bytescan import SliceHash, buffer_of, row_texts, text_slices, word_bounds
from bizlens.llm.staging import Staging

PHRASE, OTHER_BASE = 6, 0xC2B2AE3D27D4EB4F


def window_phrases(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window that lies in one text: its first word, and the word at which the phrase
    with the smallest hash in it starts."""
    grams = SliceHash(words).grams(PHRASE)
    if len(words) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    end = np.repeat(first[1:], np.diff(first))[:len(words) - size + 1]
    start = np.flatnonzero(np.arange(len(end)) + size <= end)
    view = np.lib.stride_tricks.sliding_window_view(grams, size - PHRASE + 1)
    least = np.concatenate([view[start[i:i + 8192]].argmin(axis=1) for i in range(0, len(start), 8192)] or [np.zeros(0, np.int64)])
    return start, start + least


def _sample(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "body"):
                data, offsets = buffer_of(part.column("body"))
                starts, ends, first = word_bounds(data, offsets)
                at = np.unique(window_phrases(SliceHash(data).between(starts, ends), first, size)[1])
                if len(at):
                    text = np.searchsorted(first, at, side="right") - 1
                    raw = data.tobytes()
                    phrases = [b" ".join(raw[a:b].split()) for a, b in zip(starts[at].tolist(), ends[at + PHRASE - 1].tolist())]
                    yield pa.record_batch([pa.array(phrases, pa.binary()), part.column("digest").take(pa.array(text)), part.column("shard").take(pa.array(text))],
                                          names=["phrase", "digest", "shard"])
    return run


def _locate(size: int):
    """One shard: documents (id, body), recurring phrases (phrase) and copies (id, copy)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        phrases, copies = set(), set()
        for batch in batches:
            phrases.update(p for p in batch.column("phrase").to_pylist() if p is not None)
            copies.update(batch.column("id").filter(batch.column("copy")).to_pylist())
        if not phrases:
            return
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for phrase in phrases:
            automaton.add_word(f" {phrase.decode()} ")
        automaton.make_automaton()
        found = []
        for batch in batches:
            rows = batch.filter(batch.column("body").is_valid())
            for part in text_slices(rows, "body"):
                places = [[] if i in copies else _places(automaton, t) for i, t in zip(part.column("id").to_pylist(), part.column("body").to_pylist())]
                part = part.filter(pa.array([len(p) > 0 for p in places], pa.bool_()))
                if not part.num_rows:
                    continue
                data, offsets = buffer_of(part.column("body"))
                starts, ends, first = word_bounds(data, offsets)
                words = SliceHash(data).between(starts, ends)
                located = np.zeros(len(words), bool)
                for begin, place in zip(first, filter(len, places)):
                    located[begin + place] = True
                start, phrase_at = window_phrases(words, first, size)
                start = start[located[phrase_at]]
                text = np.searchsorted(first, start, side="right") - 1
                found.append(np.rec.fromarrays([
                    SliceHash(words).between(start, start + size), SliceHash(words, OTHER_BASE).between(start, start + size) >> np.uint64(32),
                    part.column("id").to_numpy(zero_copy_only=False)[text], start - first[text]], dtype=WINDOW))
        if found:
            windows = np.concatenate(found)
            order, repeat = repeats(windows)
            yield _rows(windows[order][repeat], settled=True)
            yield _rows(windows[order][~repeat], settled=False)
    return run


WINDOW = np.dtype([("hash", "<u8"), ("check", "<u8"), ("id", "<i8"), ("start", "<i8")])


_BLANKS = {c: " " for c in range(9, 14)}


def _places(automaton: ahocorasick.Automaton, text: str) -> np.ndarray:
    """The numbers of the words at which recurring phrases start.  Words are joined as in a
    phrase, whatever white space the text has between them."""
    words = list(filter(None, text.translate(_BLANKS).split(" ")))
    begins = [end - length + 1 for end, length in automaton.iter(f" {' '.join(words)} ")]
    return np.searchsorted(np.cumsum([0, *(len(w) + 1 for w in words)]), begins) if begins else np.zeros(0, np.int64)


def repeats(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by content and id, and in that order: does a smaller id hold the same window?"""
    order = np.lexsort((windows["id"], windows["check"], windows["hash"]))
    w = windows[order]
    fresh = np.ones(len(w), bool)
    fresh[1:] = (w["hash"][1:] != w["hash"][:-1]) | (w["check"][1:] != w["check"][:-1])
    least = w["id"][np.maximum.accumulate(np.where(fresh, np.arange(len(w)), 0))] if len(w) else w["id"]
    return order, w["id"] > least


def _rows(windows: np.ndarray, settled: bool) -> pa.RecordBatch:
    """Windows as rows; settled ones as runs of neighbouring starts."""
    length = np.ones(len(windows), np.int32)
    if settled and len(windows):
        windows = windows[np.lexsort((windows["start"], windows["id"]))]
        fresh = np.flatnonzero(np.concatenate([[True], (windows["id"][1:] != windows["id"][:-1]) | (windows["start"][1:] != windows["start"][:-1] + 1)]))
        length, windows = np.diff(np.append(fresh, len(windows))).astype(np.int32), windows[fresh]
    return pa.record_batch([pa.array(windows["hash"].view(np.int64)) if not settled else pa.nulls(len(windows), pa.int64()),
                            pa.array(windows["check"].astype(np.uint32).view(np.int32)), pa.array(windows["id"]),
                            pa.array(windows["start"].astype(np.int32)), pa.array(length)], names=["hash", "check", "id", "start", "run"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        rows = pa.Table.from_batches(batches)
        windows = np.rec.fromarrays([rows["hash"].to_numpy().view(np.uint64), rows["check"].to_numpy().view(np.uint32), rows["id"].to_numpy(), rows["start"].to_numpy()], dtype=WINDOW)
        order, repeat = repeats(windows)
        yield _rows(windows[order][repeat], settled=True).select(["id", "start", "run"])


def _cut(size: int, text_at: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_texts(batch, text_at):
                counts, removed, kept = [], [], []
                for body, copy, spans in zip(part.column("body").cast(pa.binary()).to_pylist(), part.column("copy").to_pylist(), part.column("spans").to_pylist()):
                    words = (body or b"").split()
                    drop = np.zeros(len(words) + 1, np.int64)
                    if copy and len(words) >= size:
                        drop[0] = 1
                    for span in spans or ():
                        drop[span["start"]] += 1
                        drop[min(span["start"] + span["run"] + size - 1, len(words))] -= 1
                    stay = np.cumsum(drop[:-1]) == 0
                    counts.append(len(words))
                    removed.append(len(words) - int(stay.sum()))
                    kept.append(b" ".join(w for w, s in zip(words, stay.tolist()) if s) if removed[-1] else b" ".join(words))
                yield pa.record_batch([part.column("row"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
                                      names=["row", "n_words", "n_removed", "kept"])
    return run


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 50, shard_text_bytes: int = 12 << 20) -> DataFrame:
    """Every row of ``docs`` as ``row`` (all its columns), with ``n_words``, ``n_removed`` and
    ``kept``: the remaining words joined by single blanks, as UTF-8 bytes.

    Words are runs without ASCII white space, compared exactly.  Null and empty texts have no
    words.  Rows with a null id are returned whole and remove nothing elsewhere.  Rows that
    repeat an id count as one document.  Memory per task follows ``shard_text_bytes``, not the
    number of documents or of copies."""
    staging = Staging(docs.sparkSession, "passages")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("body")).where("id is not null and body is not null")
    shards = (rows.agg(F.sum(F.octet_length("body"))).first()[0] or 0) // shard_text_bytes + 1
    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard")
    digest = F.unhex(F.md5("body")).alias("digest")

    digests = staging.keep(rows.select("id", digest), "digests")
    firsts = staging.keep(digests.groupBy("digest").agg(F.min("id").alias("first")), "firsts")
    copies = staging.keep(digests.join(firsts, "digest").where("first < id").select("id").distinct(), "copies")
    staging.drop("digests")
    staging.drop("firsts")
    phrases = rows.select("id", "body", digest, shard).mapInArrow(_sample(size), "phrase binary, digest binary, shard int") \
        .groupBy("phrase").agg(F.min("digest").alias("a"), F.max("digest").alias("b"), F.collect_set("shard").alias("shards")) \
        .where("a < b").select(F.explode("shards").alias("shard"), "phrase")

    no = lambda kind: F.lit(None).cast(kind)
    inputs = rows.select(shard, "id", "body", no("binary").alias("phrase"), F.lit(False).alias("copy")) \
        .union(phrases.select("shard", no("long"), no("string"), "phrase", F.lit(False))) \
        .union(copies.select(shard, "id", no("string"), no("binary"), F.lit(True)))
    windows = staging.keep(inputs.repartition(shards, "shard").mapInArrow(_locate(size), "hash long, check int, id long, start int, run int"), "windows")
    across = windows.where("hash is not null").select("hash", "check", "id", "start").repartition("hash").mapInArrow(_compare, "id long, start int, run int")
    spans = windows.where("hash is null").select("id", "start", "run").union(across) \
        .groupBy("id").agg(F.collect_list(F.struct("start", "run")).alias("spans"))
    marks = spans.join(copies.withColumn("copy", F.lit(True)), "id", "full")
    whole = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("id"))
    cut = T.StructType([whole.schema["row"], *(T.StructField(n, k) for n, k in
                                              (("n_words", T.LongType()), ("n_removed", T.LongType()), ("kept", T.BinaryType())))])
    return whole.join(marks, "id", "left").select("row", F.coalesce("copy", F.lit(False)).alias("copy"), "spans") \
        .mapInArrow(_cut(size, [c.lower() for c in docs.columns].index(text_col.lower())), cut)
