"""Importance resampling against a plain computation.  All texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib

import pytest

from bizlens.llm import importance_resampling
from bizlens.llm.importance_resampling import nth_largest, resample

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORDS.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def expected(texts, target, percent, longest, buckets):
    runs = lambda w: [" ".join(w[i:i + n]) for n in range(1, longest + 1) for i in range(len(w) - n + 1)]
    bucket = lambda run: zlib.crc32(run.encode()) % buckets
    corpus, wanted = [0] * buckets, [0] * buckets
    for counts, group in ((corpus, texts.values()), (wanted, target)):
        for text in group:
            for run in runs(words(text)):
                counts[bucket(run)] += 1
    gain = [math.floor(1000 * math.log((t + 1) * (sum(corpus) + buckets) / ((s + 1) * (sum(wanted) + buckets)))) for s, t in zip(corpus, wanted)]
    rows = {}
    for i, text in texts.items():
        found = [gain[bucket(run)] for run in runs(words(text))]
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(found) // len(found) if found else 0
        rows[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    eligible = sorted((i for i in texts if len(words(texts[i])) >= 20), key=lambda i: (-rows[i][2], i is None, i))
    for rank, i in enumerate(eligible[:len(eligible) * percent // 100], 1):
        rows[i][3] = rank
    return {i: tuple(r) for i, r in rows.items()}


@pytest.mark.parametrize("longest, sorted_rows", [(1, 20_000), (2, 3)])
def test_against_plain_computation(spark, monkeypatch, longest, sorted_rows):
    monkeypatch.setattr(importance_resampling, "SORTED_ROWS", sorted_rows)
    rng = random.Random(3)
    prose = lambda n: " ".join(rng.choice(["Tea", "çay", "ÇAY", "milk", "42", "x-y", "sugar"]) for _ in range(n))
    texts = {i: prose(rng.randint(1, 60)) for i in range(200)} | {None: prose(30), 300: None, 301: "", 302: " .,-", 303: "milk " * 4000}
    target = ["milk and tea", None, "MILK 42"]
    docs = spark.createDataFrame([(i, t, "kept", 1.5) for i, t in texts.items()], "doc_id long, text string, row string, score double").repartition(3)
    found = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), 40, 7, longest, 64, carry=["row"]).collect()
    assert {r["id"]: (r["n_features"], r["weight"], r["score"], r["rank"]) for r in found} == expected(texts, target, 40, longest, 64)
    assert len(found) == len(texts) and {r["row"]["row"] for r in found} == {"kept"}


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "tea " * 30)] * 7 + [(2, "milk " * 30)] * 3, "doc_id long, text string")
    found = resample(docs, docs.where("false"), 50, 1).collect()
    assert len(found) == 10 and sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3, 4, 5]
    assert resample(docs.where("false"), docs, 50, 1).count() == 0


def test_nth_largest(spark, monkeypatch):
    monkeypatch.setattr(importance_resampling, "SORTED_ROWS", 2)
    rng = random.Random(9)
    values = [5] * 400 + [rng.randint(-50, 50) for _ in range(100)] + [-(1 << 62), (1 << 62) + 1]
    rows = spark.createDataFrame([(v,) for v in values], "v long").cache()
    ordered = sorted(values, reverse=True)
    for n in (1, 2, 60, 300, 501, 502):
        assert nth_largest(rows, "v", n) == (ordered[n - 1], sum(v > ordered[n - 1] for v in values)), n
