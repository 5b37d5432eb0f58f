"""Document quality by supervised subword embeddings.

Every word and every character n-gram of a text is hashed to a learned vector, and so is the
distance from a word to its last occurrence, which tells prose from loops.  A document is the
mean of its vectors, and a softmax layer turns it into class probabilities.  Vectors and
layer are trained together by stochastic gradient descent in numpy, on a bounded sample of
labelled documents.  As the layer is linear, its weight for each hashed vector is computed
once, and scoring a document is a table look-up per feature."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm.bytescan import SliceHash, buffer_of, mix, sums_between, text_slices, word_bounds
from bizlens.llm.labelled import fit_logistic, prior_shift

BUCKET_BITS, GRAMS, WORD_SALT = 17, (3, 5), 0x5DEECE66D


def _bucket(hashes: np.ndarray, salt: int) -> np.ndarray:
    return ((hashes * np.uint64(2 * salt + 1)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def _gaps(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For every word the bucket of its distance, on a log scale, to the same word before it in
    the same text; words new to the text share one bucket."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((words, text))
    same = (words[order][1:] == words[order][:-1]) & (text[order][1:] == text[order][:-1])
    level = np.zeros(len(words), np.uint64)
    level[order[1:][same]] = 1 + np.log2(np.diff(order)[same]).astype(np.uint64)
    return _bucket(mix(level + np.uint64(1)), WORD_SALT)


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[list[np.ndarray], list[tuple[np.ndarray, np.ndarray]]]:
    """Bucket numbers of all words, word distances and n-grams in a buffer of texts, and for each kind the range
    that belongs to every text."""
    hashed = SliceHash(data)
    starts, ends, first = word_bounds(data, offsets)
    words = hashed.between(starts, ends)
    found, ranges = [_bucket(words, WORD_SALT), _gaps(words, first)], [(first[:-1], first[1:])] * 2
    for n in GRAMS:
        found.append(_bucket(hashed.grams(n), n))
        ranges.append((offsets[:-1], offsets[1:] - n + 1))
    return found, ranges


@dataclass
class SubwordModel:
    """``weights[b]``: log-odds of class 1 that bucket ``b`` adds to the mean; ``bias`` is added."""
    weights: np.ndarray
    bias: float

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of class 1 for every text; a text without features gets the bias alone."""
        total, count = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
        for buckets, (start, stop) in zip(*features(data, offsets)):
            total += sums_between(self.weights[buckets], start, stop)
            count += np.maximum(stop - start, 0)
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -30, 30)))


def train(sample: pa.Table, counts: dict[int, int], dimensions: int = 16, steps: int = 20_000, rate: float = 0.05, seed: int = 7) -> SubwordModel:
    """Fit vectors and softmax layer to four fifths of ``sample(body, label)``, and scale and
    shift of the log-odds to the rest.  ``counts`` are the classes'
    sizes among all labelled rows.  With one class or none, the score is that class's share."""
    label = sample["label"].to_numpy()
    if len(np.unique(label)) < 2:
        return SubwordModel(np.zeros(1 << BUCKET_BITS, np.float32), float(np.log((counts.get(1, 0) + 1) / (counts.get(0, 0) + 1))))
    texts = []
    for body in sample["body"].to_pylist():
        data = np.frombuffer(body.encode(), np.uint8)
        found, _ = features(data, np.array([0, len(data)]))
        buckets, times = np.unique(np.concatenate(found), return_counts=True)
        texts.append((buckets, (times / max(times.sum(), 1)).astype(np.float32)))
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (1 << BUCKET_BITS, dimensions)).astype(np.float32)
    layer, bias = rng.normal(0, 0.5, (2, dimensions)), np.zeros(2)
    spread = np.full(1 << BUCKET_BITS, 1e-8, np.float32)
    learnt = np.flatnonzero(np.arange(len(texts)) % 5 != 4)
    for step, i in enumerate(np.concatenate([rng.permutation(learnt) for _ in range(steps // len(learnt) + 1)])[:steps]):
        buckets, share = texts[i]
        rows = vectors[buckets]
        mean = share @ rows
        z = layer @ mean + bias
        p = np.exp(z - z.max())
        wrong = p / p.sum() - np.eye(2)[label[i]]
        back, now = (layer.T @ wrong).astype(np.float32), rate * (1 - step / steps)
        spread[buckets] += share ** 2 * float(back @ back)
        vectors[buckets] = rows - now * (share / np.sqrt(spread[buckets]))[:, None] * back
        layer -= now * np.outer(wrong, mean)
        bias -= now * wrong
    weights = vectors @ (layer[1] - layer[0])
    odds = np.array([share @ weights[buckets] for buckets, share in texts])
    held = np.arange(len(texts)) % 5 == 4
    slope, shift = fit_logistic(odds[held][:, None], label[held]) if len(np.unique(label[held])) == 2 else (1.0, float(bias[1] - bias[0]))
    return SubwordModel((slope * weights).astype(np.float32), float(shift) + prior_shift(counts, label))


def classify(docs: DataFrame, model: SubwordModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score)`` for every row: the probability of class 1 from the whole text alone.
    Null and empty texts get the score of the bias; null and repeated ids are returned as they
    are.  The model has a fixed size, whatever it was trained on."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "body"):
                yield pa.record_batch([part.column("id"), pa.array(shared.value.score(*buffer_of(part.column("body"))))], names=["id", "score"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("body")).mapInArrow(run, "id long, score double")
