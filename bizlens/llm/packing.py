"""Packing documents into fixed-length training sequences by minimum bin slack.

Documents longer than a sequence give full sequences of their own; what remains of each is a
length below the capacity.  For every further sequence a subset-sum table over the remaining
lengths (one bit per reachable sum) finds the combination that fills it best.  Lengths repeat,
so one combination is applied as often as the counts allow.  Each task packs what it reads:
nothing is shuffled, and only the last sequences of a task can stay short."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm.bytescan import text_slices
from bizlens.llm.encoding import encoder

SCHEMA = "id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def best_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """How often to take each length so that the sum comes closest to ``room`` from below."""
    reach, mask, steps = 1, (1 << (room + 1)) - 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, take = min(counts[length], room // length), 1
        while left:
            take = min(take, left)
            steps.append((length, take, reach))
            reach |= (reach << (length * take)) & mask
            left, take = left - take, take * 2
            if reach >> room & 1:
                break
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, defaultdict(int)
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += take
            total -= length * take
    return dict(chosen)


class Packer:
    """Packs pieces (document number, start, length); ``counts`` holds those not placed yet."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.waiting: dict[int, list] = defaultdict(list)

    def add(self, doc: int, tokens: int) -> Iterator[list]:
        """Take a document; its full sequences come out at once."""
        for start in range(0, tokens - self.capacity + 1, self.capacity):
            yield [(doc, start, self.capacity)]
        if rest := tokens % self.capacity:
            self.waiting[rest].append((doc, tokens - rest, rest))

    def waiting_tokens(self) -> int:
        return sum(n * len(pieces) for n, pieces in self.waiting.items())

    def fill(self, last: bool, cut: bool = False) -> Iterator[list]:
        """Full sequences from the waiting pieces, until one has a gap.  With ``cut``, gaps are
        filled by cutting a piece.  The ``last`` call does so too and places everything: the final
        sequence is cut at powers of two, which need no padding."""
        counts = {n: len(pieces) for n, pieces in self.waiting.items() if pieces}
        while counts:
            longest = max(counts)
            counts[longest] -= 1
            chosen = best_fill({n: c for n, c in counts.items() if c}, self.capacity - longest)
            counts[longest] += 1
            chosen[longest] = chosen.get(longest, 0) + 1
            gap = self.capacity - sum(n * c for n, c in chosen.items())
            if gap and not last and not (cut and sum(counts.values()) > sum(chosen.values())):
                return
            times = 1 if gap else min(counts[n] // c for n, c in chosen.items())
            for _ in range(times):
                pieces = [self.waiting[n].pop() for n, c in chosen.items() for _ in range(c)]
                if gap and (rest := [n for n in self.waiting if self.waiting[n]]):
                    doc, start, length = self.waiting[max(rest)].pop()  # longer than the gap, else it would have been chosen
                    pieces.append((doc, start, gap))
                    self.waiting[length - gap].append((doc, start + gap, length - gap))
                    counts[length] -= 1
                    counts[length - gap] = counts.get(length - gap, 0) + 1
                elif gap:
                    yield from _powers_of_two(pieces)
                    pieces = None
                if pieces:
                    yield pieces
            for n, c in chosen.items():
                counts[n] -= c * times
            counts = {n: c for n, c in counts.items() if c}


def _powers_of_two(pieces: list) -> Iterator[list]:
    total = sum(p[2] for p in pieces)
    while total:
        room, out = 1 << (total.bit_length() - 1), []
        total -= room
        while room:
            doc, start, length = pieces.pop()
            out.append((doc, start, min(length, room)))
            if length > room:
                pieces.append((doc, start + room, length - room))
            room -= out[-1][2]
        yield out


def pack(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
         capacity: int = 4096, held_tokens: int = 4_000_000, cached_pieces: int = 1_500_000) -> DataFrame:
    """Pieces of all documents with their place in a sequence of at most ``capacity`` ids.

    ``tokenizer`` is the path of a vocabulary file that every executor can read.  ``ids`` are
    the piece's token ids, little-endian unsigned 32-bit.  A null or empty text is the end id
    alone; null and repeated ids are kept as they are.  A task holds about ``held_tokens`` ids
    at a time and carries over what does not fill a sequence.  A Python worker remembers the ids
    of ``cached_pieces`` pieces of text, about 200 bytes each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, ids, tokens = Packer(capacity), {}, {}
        number, held, sequence = 0, 0, TaskContext.get().partitionId() << 40

        def rows(sequences: Iterator[list]) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            out = []
            for pieces in sequences:
                offset = 0
                for doc, start, length in pieces:
                    out.append((ids[doc], start, length, len(tokens[doc]), sequence, offset, tokens[doc][start:start + length].tobytes()))
                    offset += length
                sequence += 1
                if len(out) >= 2000:
                    yield _batch(out)
                    out = []
            if out:
                yield _batch(out)

        for batch in batches:
            for part in text_slices(batch, "body"):
                full = []
                for key, text in zip(part.column("id").to_pylist(), part.column("body").to_pylist()):
                    ids[number], tokens[number] = key, encoder(tokenizer, cached_pieces).encode(text, end_id)
                    full += packer.add(number, len(tokens[number]))
                    held += len(tokens[number])
                    number += 1
                yield from rows(iter(full))
                if held >= held_tokens:
                    yield from rows(packer.fill(last=False))
                    if packer.waiting_tokens() > held_tokens // 2:  # lengths that never add up to a sequence
                        yield from rows(packer.fill(last=False, cut=True))
                    waiting = {piece[0] for pieces in packer.waiting.values() for piece in pieces}
                    ids, tokens = {d: ids[d] for d in waiting}, {d: tokens[d] for d in waiting}
                    held = sum(map(len, tokens.values())) // 2  # half: a few long leftovers must not force a flush each time
        yield from rows(packer.fill(last=True))

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("body")).mapInArrow(run, SCHEMA)


def _batch(rows: list) -> pa.RecordBatch:
    columns = list(zip(*rows))
    return pa.record_batch([pa.array(c, pa.int64()) for c in columns[:6]] + [pa.array(columns[6], pa.binary())],
                           names=["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
