"""Near-duplicate documents by 64-bit SimHash fingerprints and Golay-code fuzzy hashing.

Two fingerprints that differ in at most three bits are split into three segments.  The two
segments with the fewest errors have at most one each, and both have one only when every
segment has exactly one.  A segment with at most one error is matched through the perfect
binary Golay code: the codeword nearest to one value is among the codewords nearest to the
other value or to its one-bit neighbours.  So each fingerprint gets one home key per pair of
segments and a few dozen probe keys; equal keys bring candidates together, and the bit
distance decides.  No pair of fingerprints within the distance is missed."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm.bytescan import text_slices
from bizlens.llm.components import components
from bizlens.llm.staging import Staging

#: Generator polynomial of the (23, 12) Golay code, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GOLAY = 0b110001110101
#: Start bit and length of the three segments of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
MAX_BITS = 3


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of a text: ASCII letters in lower case, words between ASCII white space,
    ``shingle``-word runs with repeats; fewer words count as one run, no words give zero."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        hashes = np.array([xxhash.xxh64_intdigest(joined, seed)], np.uint64)
    else:
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        stops = np.cumsum(lengths)
        starts = (stops - lengths)[:len(words) - shingle + 1].tolist()
        stops = (stops[shingle - 1:] - 1).tolist()
        digest = xxhash.xxh64_intdigest
        hashes = np.fromiter((digest(joined[a:b], seed) for a, b in zip(starts, stops)), np.uint64, len(starts))
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 15):
        bits = np.unpackbits(hashes[part:part + (1 << 15)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``(id, fp)`` per row; ``fp`` holds the 64 bits as a signed long.  Null text counts as empty."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "body"):
                found = np.fromiter((fingerprint(t or b"", shingle) for t in part.column("body").to_pylist()), np.uint64, part.num_rows)
                yield pa.record_batch([part.column("id"), pa.array(found.view(np.int64))], names=["id", "fp"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("body")) \
        .mapInArrow(scan, "id long, fp long")


def _syndromes() -> tuple[np.ndarray, np.ndarray]:
    """Remainder of every single bit, and the error pattern of each of the 2,048 remainders."""
    def remainder(word: int) -> int:
        for shift in range(11, -1, -1):
            if word >> (shift + 11) & 1:
                word ^= GOLAY << shift
        return word

    bits = np.array([remainder(1 << i) for i in range(23)], np.uint32)
    errors = np.zeros(2048, np.uint32)
    for weight in range(1, 4):
        for places in combinations(range(23), weight):
            errors[np.bitwise_xor.reduce(bits[list(places)])] = sum(1 << i for i in places)
    return bits, errors


_BIT_REMAINDER, _ERROR = _syndromes()


def codeword(words: np.ndarray) -> np.ndarray:
    """Index (12 bits) of the only Golay codeword within three bits of each 23-bit word."""
    remainder = np.zeros(len(words), np.uint32)
    for i in range(23):
        remainder ^= ((words >> np.uint32(i)) & np.uint32(1)) * _BIT_REMAINDER[i]
    return (words ^ _ERROR[remainder]) >> np.uint32(11)


def keys_of(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join keys of fingerprints: row number, key, and whether it is the fingerprint's home key."""
    home, near = [], []
    for start, length in SEGMENTS:
        part = ((fps >> np.uint64(start)) & np.uint64((1 << length) - 1)).astype(np.uint32)
        own = codeword(part)
        around = np.sort(np.stack([own, *(codeword(part ^ np.uint32(1 << i)) for i in range(length))], axis=1), axis=1)
        fresh = np.ones(around.shape, bool)
        fresh[:, 1:] = around[:, 1:] != around[:, :-1]
        home.append(own.astype(np.int64))
        near.append((around.astype(np.int64), fresh))
    rows, keys, homes = [], [], []

    def add(pair: int, row: np.ndarray, left: np.ndarray, right: np.ndarray, is_home: bool) -> None:
        rows.append(row)
        keys.append((pair << 24) | (left << 12) | right)
        homes.append(np.full(len(row), is_home))

    every = np.arange(len(fps))
    for pair, (a, b) in enumerate(((0, 1), (0, 2), (1, 2))):
        add(pair, every, home[a], home[b], True)
        row_a, col_a = np.nonzero(near[a][1])
        left = near[a][0][row_a, col_a]
        if pair:  # one of the two segments is free of errors
            add(pair, row_a, left, home[b][row_a], False)
            row_b, col_b = np.nonzero(near[b][1])
            right = near[b][0][row_b, col_b]
            other = right != home[b][row_b]
            add(pair, row_b[other], home[a][row_b[other]], right[other], False)
        else:
            for col in range(near[b][0].shape[1]):
                use = near[b][1][row_a, col]
                add(pair, row_a[use], left[use], near[b][0][row_a[use], col], False)
    return np.concatenate(rows), np.concatenate(keys), np.concatenate(homes)


def unite(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the components of a[i] and b[i]; labels are the smallest member's position."""
    while True:
        high, low = np.maximum(label[a], label[b]), np.minimum(label[a], label[b])
        apart = high != low
        if not apart.any():
            return label
        a, b = a[apart], b[apart]
        np.minimum.at(label, high[apart], low[apart])
        while not np.array_equal(jumped := label[label], label):
            label = jumped


def _close(x: np.ndarray, y: np.ndarray, max_bits: int) -> np.ndarray:
    return np.bitwise_count(x ^ y) <= max_bits


def forest(key: np.ndarray, fp: np.ndarray, home: np.ndarray, max_bits: int = MAX_BITS, block: int = 1 << 19) -> tuple[np.ndarray, np.ndarray]:
    """Links that span the components which candidates with equal keys form, at most one per
    fingerprint, whatever the number of close pairs."""
    nodes, at = np.unique(fp, return_inverse=True)
    label = np.arange(len(nodes))
    order = np.lexsort((~home, key))
    key, at, home = key[order], at[order], home[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
    total = np.diff(np.append(first, len(key)))
    homes = np.add.reduceat(home.astype(np.int64), first) if len(key) else total
    pairs = homes * (total - homes)
    for g in np.flatnonzero(pairs > block):  # a crowded key: walk outwards from one fingerprint after the other
        left = np.unique(at[first[g]:first[g] + total[g]])
        while len(left):
            queue, left = [left[0]], left[1:]
            while queue and len(left):
                here = queue.pop()
                near = _close(nodes[left], nodes[here], max_bits)
                if near.any():
                    label = unite(label, np.full(near.sum(), here), left[near])
                    queue.extend(left[near].tolist())
                    left = left[~near]
    small = np.flatnonzero((pairs > 0) & (pairs <= block))
    done = np.concatenate([[0], np.cumsum(pairs[small])])
    start = 0
    while start < len(small):
        stop = max(start + 1, int(np.searchsorted(done, done[start] + block, side="right")) - 1)
        g = np.repeat(small[start:stop], pairs[small[start:stop]])
        within = np.arange(len(g)) - np.repeat(done[start:stop] - done[start], pairs[small[start:stop]])
        probes = total[g] - homes[g]
        a, b = at[first[g] + within // probes], at[first[g] + homes[g] + within % probes]
        near = (label[a] != label[b]) & _close(nodes[a], nodes[b], max_bits)
        label = unite(label, a[near], b[near])
        start = stop
    moved = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[moved], nodes[label[moved]]


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """``(id, fp, component_id)`` per row of ``docs``: ``component_id`` is the smallest id that
    is reachable over fingerprints at most ``max_bits`` (up to three) bits apart.

    Null and empty texts have fingerprint zero and link like any other.  Rows with a null id
    take part in the grouping but never name a group; a group of only such rows has a null
    ``component_id``.  Rows that repeat an id are returned once each.  Other columns are ignored."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError("the keys find fingerprints at most three bits apart")
    staging = Staging(docs.sparkSession, "simhash")
    marked = staging.keep(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    distinct = staging.keep(marked.groupBy("fp").agg(F.min("id").alias("first_id")), "distinct")

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fp").to_numpy(zero_copy_only=False)
            for part in range(0, len(values), 4096):
                fps = values[part:part + 4096]
                rows, keys, homes = keys_of(fps.view(np.uint64))
                yield pa.record_batch([pa.array(keys), pa.array(fps[rows]), pa.array(homes)], names=["key", "fp", "home"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is not None:
            a, b = forest(table["key"].to_numpy(), table["fp"].to_numpy().view(np.uint64), table["home"].to_numpy(), max_bits)
            yield pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    links = distinct.select("fp").mapInArrow(emit, "key long, fp long, home boolean").repartition("key").mapInArrow(link, "a long, b long")
    grouped = distinct.join(components(links, staging).withColumnRenamed("node", "fp"), "fp", "left") \
        .select("fp", "first_id", F.coalesce("component", "fp").alias("component"))
    grouped = staging.keep(grouped, "grouped")
    least = staging.keep(grouped.groupBy("component").agg(F.min("first_id").alias("component_id")), "least")
    owners = staging.keep(grouped.join(least, "component").select("fp", "component_id"), "owners")
    return marked.join(owners, "fp").select("id", "fp", "component_id")
