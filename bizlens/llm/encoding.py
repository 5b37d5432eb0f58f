"""Token ids of texts, with a per-task cache of already encoded pieces."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

_STOP_AFTER_WORD = re.compile(r"(?<=[a-z])([.,])(?= |$)")


class PieceEncoder:
    """Encodes texts with a ``tokenizers`` vocabulary file that drops white space, ignores case
    and splits letters from punctuation.

    Such a vocabulary never joins what a blank or line break separates, so a text's ids are
    those of its blank-separated pieces in order.  Pieces repeat a lot: each is encoded by the
    library once and then looked up.  The cache is emptied when it holds ``limit`` pieces."""

    def __init__(self, path: str, limit: int = 1_500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.limit = limit
        self._clear()

    def _clear(self) -> None:
        self.index: dict[str, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.ends = np.zeros(1 << 16, np.int64)  # ends[i + 1]: end of piece i in ids

    def _learn(self, pieces: list[str]) -> None:
        first = len(self.index)
        found = [x.ids for x in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        self.index.update(zip(pieces, range(first, first + len(pieces))))
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        ends = self.ends[first] + np.cumsum(lengths)
        if first + len(found) >= len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros(max(len(self.ends), len(found) + 1), np.int64)])
        self.ends[first + 1:first + 1 + len(found)] = ends
        start = int(self.ends[first])
        if ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), int(ends[-1]) - len(self.ids)), np.uint32)])
        self.ids[start:ends[-1]] = np.fromiter((i for x in found for i in x), np.uint32, int(ends[-1]) - start)

    def encode(self, text: str | None, end_id: int) -> np.ndarray:
        """The ids of ``text`` (null: none) followed by ``end_id``."""
        if text and "<|" not in text:  # special tokens are written in one case only
            text = text.encode("utf-8").lower().decode("utf-8")  # A-Z only
            text = _STOP_AFTER_WORD.sub(r" \1", text.replace("\n", " "))
        pieces = text.replace("\n", " ").split(" ") if text else []
        if not pieces:
            return np.array([end_id], np.uint32)
        if new := list(dict.fromkeys(p for p in pieces if p not in self.index)):
            if len(self.index) + len(new) > self.limit and self.index:
                self._clear()
                new = list(dict.fromkeys(pieces))
            self._learn(new)
        at = np.fromiter(map(self.index.__getitem__, pieces), np.int64, len(pieces))
        starts, lengths = self.ends[at], self.ends[at + 1] - self.ends[at]
        stops = np.cumsum(lengths)
        out = np.empty(int(stops[-1]) + 1, np.uint32)
        out[:-1] = self.ids[np.arange(stops[-1]) + np.repeat(starts - stops + lengths, lengths)]
        out[-1] = end_id
        return out


@lru_cache(maxsize=1)
def encoder(path: str, limit: int = 1_500_000) -> PieceEncoder:
    """The encoder of this Python worker; its cache serves all tasks that the worker runs."""
    return PieceEncoder(path, limit)
