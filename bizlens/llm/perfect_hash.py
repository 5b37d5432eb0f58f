"""Minimal perfect hashes: every key of a fixed set has a slot of its own, without gaps.

Keys fall into small buckets by their hash.  From the largest bucket on, each gets the first
number ("pilot") that sends its keys to free slots.  The keys are stored in slot order, so that a
lookup can tell a key of the set from any other."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bizlens.llm.bytescan import mix

KEYS_PER_BUCKET = 2
#: Pilots that all buckets of a size try together.
ROUNDS = 20


def _slots(hashes: np.ndarray, pilots: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    return (mix(hashes ^ mix(pilots.astype(np.uint64) + np.uint64(1))) % np.asarray(size, np.uint64)).astype(np.int64)


def build(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pilots, and for every slot the position of its key, for keys with these 64-bit hashes.
    Keys whose hash another key has already take the slots after all others."""
    _, first = np.unique(hashes, return_index=True)
    twins = np.setdiff1d(np.arange(len(hashes)), first)
    hashes, size = hashes[first], len(first)
    pilots, owner = np.zeros(size // KEYS_PER_BUCKET + 1, np.uint32), np.full(size, -1, np.int64)
    bucket = (hashes % np.uint64(len(pilots))).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    bounds = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1)) if size else np.zeros(1, np.int64)
    for length in sorted(set(np.diff(bounds).tolist()), reverse=True):
        groups = order[bounds[:-1][np.diff(bounds) == length][:, None] + np.arange(length)]  # one row of keys per bucket
        for pilot in range(ROUNDS):  # all buckets try the same pilot at once; of those that meet in a slot, the first one stays
            places = _slots(hashes[groups], np.array([pilot]), size)
            claim = np.full(size, -1, np.int64)
            claim[places[::-1]] = np.arange(len(groups))[::-1, None]
            inside = np.sort(places, axis=1)
            fits = (owner[places] < 0).all(axis=1) & (claim[places] == np.arange(len(groups))[:, None]).all(axis=1) & (np.diff(inside, axis=1) > 0).all(axis=1)
            pilots[bucket[groups[fits, 0]]] = pilot
            owner[places[fits]] = groups[fits]
            groups = groups[~fits]
            if not len(groups):
                break
        for keys in groups:  # what is left needs a longer search
            start, tries = ROUNDS, 256
            while True:
                pilot = np.arange(start, start + tries)
                places = _slots(hashes[keys][None, :], pilot[:, None], size)
                fits = (owner[places] < 0).all(axis=1) & (np.diff(np.sort(places, axis=1), axis=1) > 0).all(axis=1)
                if fits.any():
                    chosen = int(fits.argmax())
                    pilots[bucket[keys[0]]], owner[places[chosen]] = pilot[chosen], keys
                    break
                start, tries = start + tries, min(tries * 2, 8192)
    return pilots, np.concatenate([first[owner], twins]).astype(np.int64)


class ShardedHash:
    """The perfect hashes of many shards as one lookup.  ``shards`` are (number, pilots, keys in
    slot order, keys without a twin's hash), for some or all of ``total`` shards."""

    def __init__(self, shards: list[tuple[int, np.ndarray, pa.Array, int]], total: int):
        self.total = total
        self.pilots = np.concatenate([p for _, p, _, _ in shards])
        self.keys = pa.concat_arrays([k for _, _, k, _ in shards])
        self.numbers = np.array([n for n, *_ in shards])
        self.first_slot = np.cumsum([0, *(len(k) for _, _, k, _ in shards)])
        self.at, self.size = np.full(total, -1), np.ones(total, np.int64)  # by shard: its position in this lookup, its hashed keys
        self.at[self.numbers] = np.arange(len(shards))
        self.size[self.numbers] = [max(n, 1) for *_, n in shards]
        self.first_pilot, self.buckets = np.zeros(total, np.int64), np.ones(total, np.int64)
        self.buckets[self.numbers] = [len(p) for _, p, _, _ in shards]
        self.first_pilot[self.numbers] = np.cumsum([0, *(len(p) for _, p, _, _ in shards)])[:-1]
        self.twins = {self.keys[i].as_py(): i for start, (_, _, k, n) in zip(self.first_slot.tolist(), shards) for i in range(start + n, start + len(k))}

    def find(self, keys: list[bytes], hashes: np.ndarray) -> np.ndarray:
        """The slot of every key, -1 for those outside the set."""
        shard = shard_of(hashes, self.total)
        place = np.flatnonzero(self.at[shard] >= 0)
        hashes, shard = hashes[place], shard[place]
        pilot = self.pilots[self.first_pilot[shard] + (hashes % self.buckets[shard].astype(np.uint64)).astype(np.int64)]
        slot = self.first_slot[self.at[shard]] + _slots(hashes, pilot, self.size[shard])
        wanted = pa.array(keys, pa.binary())
        same = pc.equal(self.keys.take(pa.array(slot)), wanted.take(pa.array(place))).to_numpy(zero_copy_only=False)
        out = np.full(len(keys), -1)
        out[place[same]] = slot[same]
        if self.twins:
            for i in np.flatnonzero(out < 0).tolist():
                out[i] = self.twins.get(keys[i], -1)
        return out


def shard_of(hashes: np.ndarray, total: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) % np.uint64(total)).astype(np.int64)
