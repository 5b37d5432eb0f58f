"""Suffix arrays by the difference-cover algorithm, in numpy."""

from __future__ import annotations

import numpy as np


def _pack(*columns: np.ndarray) -> np.ndarray:
    """One sortable number per row of the columns, in lexicographic order."""
    key = columns[0].astype(np.uint64)
    for column in columns[1:]:
        width = int(column.max(initial=0)).bit_length()
        if int(key.max(initial=0)).bit_length() + width > 64:
            key = np.unique(key, return_inverse=True)[1].astype(np.uint64)
        key = (key << np.uint64(width)) | column.astype(np.uint64)
    return key


def suffix_array(values: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``values`` (positive integers) in lexicographic order; a shorter
    suffix comes before one that it begins.

    Suffixes at positions 1 and 2 modulo 3 are named by their first three values; equal names
    are told apart by sorting the suffixes of the names.  The others follow from one value and
    the rank behind it, and both lists are merged."""
    n = len(values)
    if n < 4:
        return np.array(sorted(range(n), key=lambda i: values[i:].tolist()), np.int64)
    s = np.concatenate([values.astype(np.int64), np.zeros(4, np.int64)])
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)  # one past the end keeps the halves of the names apart
    sample = np.concatenate([ones, twos])
    key = _pack(s[sample], s[sample + 1], s[sample + 2])
    order = np.argsort(key)
    name = np.empty(len(sample), np.int64)
    name[order] = np.cumsum(np.concatenate([[1], key[order][1:] != key[order][:-1]]))
    if name.max() < len(sample):
        order = suffix_array(name)
    rank = np.zeros(n + 4, np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)
    sample = sample[order]
    sample = sample[sample < n]
    zeros = np.arange(0, n, 3)
    one, two = _pack(s[:n], rank[1:n + 1]), _pack(s[:n], s[1:n + 1], rank[2:n + 2])
    zeros = zeros[np.argsort(one[zeros])]
    before = np.searchsorted(one[sample[sample % 3 == 1]], one[zeros]) + np.searchsorted(two[sample[sample % 3 == 2]], two[zeros])
    result, place = np.empty(n, np.int64), np.arange(len(zeros)) + before
    rest = np.ones(n, bool)
    rest[place] = False
    result[place], result[rest] = zeros, sample
    return result
