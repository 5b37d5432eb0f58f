"""The source audit against a plain computation.  All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from bizlens.llm import source_divergence
from bizlens.llm.perfect_hash import ShardedHash, build
from bizlens.llm.source_divergence import divergence

TERMS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def expected(docs, least, top):
    found, within = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        terms = TERMS.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        found[lang or "", source or ""].update(terms)
        within[lang or ""].update(set(terms))
    rows = []
    for lang in within:
        kept = [t for t, n in within[lang].items() if n >= least]
        share = lambda c: {t: 1 + 10**9 * (c[t] + 1) // (sum(c[k] for k in kept) + len(kept)) for t in kept}
        groups = {s: c for (l, s), c in found.items() if l == lang}
        p, whole = {s: share(c) for s, c in groups.items()}, share(sum(groups.values(), Counter()))
        for s in groups:
            pairs = [(o, sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept)) for o in groups if o != s]
            terms = [(t, (p[s][t] - whole[t]) ** 2 // whole[t]) for t in kept if groups[s][t] and p[s][t] > whole[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                items = sorted(items, key=lambda x: (-x[1], x[0].encode()))
                rows += [(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(items, 1) if part == "pair" or rank <= top]
    return sorted(rows)


@pytest.mark.parametrize("sizes", [{}, {"shard_terms": 5, "pass_terms": 20}])
def test_against_plain_computation(spark, monkeypatch, sizes):
    monkeypatch.setattr(source_divergence, "HELD_TERMS", 50)
    monkeypatch.setattr(source_divergence, "HELD_SLOTS", 100)
    rng = random.Random(6)
    vocabulary = ["".join(rng.choice("abcéЖ") for _ in range(rng.randint(1, 4))) for _ in range(80)]
    text = lambda: " ".join(rng.choice(vocabulary).title() for _ in range(rng.randint(0, 40)))
    docs = [(text(), rng.choice(["en", "de", None]), rng.choice(["a", "b", "ü", "", None])) for _ in range(300)]
    docs += [(None, "en", "silent"), ("only once", "fr", "a"), ("", "fr", "b"), ("12 34", "it", "a"), ("a " * 9000, "en", "a")] + [docs[0]] * 3
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], "text string, lang string, source string, item string, slot long").repartition(3)
    assert sorted(map(tuple, divergence(frame, 3, 7, **sizes).collect())) == expected(docs, 3, 7)


def test_empty_table(spark):
    assert divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_perfect_hash():
    rng = np.random.default_rng(1)
    keys = [f"key{i}".encode() for i in range(3000)]
    hashes = rng.integers(0, 1 << 63, len(keys), dtype=np.uint64)
    hashes[7] = hashes[9]  # two keys with one hash are both found
    pilots, owner = build(hashes)
    assert sorted(owner.tolist()) == list(range(len(keys)))
    table = ShardedHash([(0, pilots, pa.array(keys, pa.binary()).take(pa.array(owner)), len(keys) - 1)], 1)
    assert owner[table.find(keys, hashes)].tolist() == list(range(len(keys)))
    assert (table.find([b"other"] * len(keys), hashes) == -1).all()
