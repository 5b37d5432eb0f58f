"""Toxicity by class-conditional Kneser-Ney language models over characters.

One model is learnt from toxic and one from ordinary documents.  Both predict a character from
the five before it with absolute discounting, and back off one character at a time.  Below
``SHARED`` + 1 characters both use the same n-grams of the whole corpus, so expressions that one
class hardly saw tell little.  Shorter n-grams count by how many different characters they
follow; the longest count once per document, so a phrase that one text repeats has no more
weight than one used once.

A document is judged by its log-likelihood ratio per character, over the whole text and over
the passage where it is highest, because a long text can be toxic in one sentence."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlens.llm.bytescan import buffer_of, lower, mix, row_texts, text_slices
from bizlens.llm.labelled import fit_logistic, prior_shift
from bizlens.llm.staging import Staging

ORDER, SHARED = 6, 3
TABLE_BITS = 21
DISCOUNT = 0.75
HELD_GRAMS = 1 << 20  # n-grams that a task gathers before it passes them on
PASSAGES = (12, 48)


def _letters(data: np.ndarray) -> np.ndarray:
    """Lower case, with everything that is no letter as a blank."""
    data = lower(data)
    return np.where((data >= 128) | ((data >= 97) & (data <= 122)), data, np.uint8(32))


def _packed(letters: np.ndarray, n: int) -> np.ndarray:
    """Every run of ``n`` bytes as one number, the last byte lowest."""
    out = np.zeros(max(len(letters) - n + 1, 0), np.int64)
    for i in range(n):
        out = (out << 8) | letters[i:i + len(out)]
    return out


def _different_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in batches:
        for part in text_slices(batch, "body"):
            data, offsets = buffer_of(part.column("body"))
            grams = _packed(_letters(data), SHARED + 1)
            whole = np.ones(len(grams), bool)
            for i in range(1, SHARED + 1):  # runs that reach into the next text
                at = offsets - i
                whole[at[(at >= 0) & (at < len(grams))]] = False
            held.append(np.unique(grams[whole]))
            size += len(held[-1])
            if size > HELD_GRAMS:
                held = [np.unique(np.concatenate(held))]
                size = len(held[0])
                if size > HELD_GRAMS // 2:
                    yield pa.record_batch([pa.array(held[0])], names=["gram"])
                    held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(np.unique(np.concatenate(held)))], names=["gram"])


def continuations(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(size, gram, before)``: how many different characters stand before each n-gram of up to
    ``SHARED`` characters anywhere in the corpus.  The table grows with the corpus and stays in
    the shared folder."""
    grams = docs.select(F.col(text_col).cast("string").alias("body")).mapInArrow(_different_grams, "gram long").distinct()
    shorter = F.explode(F.array(*(F.struct(F.lit(n).alias("size"), F.col("gram").bitwiseAND((1 << 8 * n) - 1).alias("gram"),
                                           F.shiftright("gram", 8 * n).bitwiseAND(255).alias("char")) for n in range(1, SHARED + 1))))
    counted = grams.select(shorter.alias("g")).select("g.*").groupBy("size", "gram").agg(F.count_distinct("char").alias("before"))
    return Staging(docs.sparkSession, "toxicity").keep(counted, "continuations")


def shared_chances(followed: DataFrame, grams: np.ndarray) -> np.ndarray:
    """The Kneser-Ney probability of the last character of each packed run of ``SHARED``,
    given those before it.  Runs that the corpus lacks get the chance of their shorter end.  Of
    ``followed``, from ``continuations``, only what ``grams`` need is fetched."""
    chance = np.full(len(grams), 1 / 256)
    if not len(grams):
        return chance
    ends = {n: np.unique(grams & ((1 << 8 * n) - 1)) for n in range(1, SHARED + 1)}
    wanted = followed.sparkSession.createDataFrame(pa.table({
        "size": pa.array(np.concatenate([np.full(len(e), n, np.int32) for n, e in ends.items()])), "gram": pa.array(np.concatenate(list(ends.values())))}))
    context = F.shiftright("gram", 8).alias("context")
    contexts = followed.groupBy("size", context).agg(F.sum("before").alias("total"), F.count(F.lit(1)).alias("kinds"))
    found = wanted.select("*", context).join(followed, ["size", "gram"], "left").join(contexts, ["size", "context"], "left").fillna(0) \
        .select("size", "gram", "before", "total", "kinds").orderBy("size", "gram").toArrow()
    size, gram, before, total, kinds = (found[c].to_numpy() for c in found.column_names)
    for n in ends:
        rows = slice(*np.searchsorted(size, [n, n + 1]))
        at = rows.start + np.searchsorted(gram[rows], grams & ((1 << 8 * n) - 1))
        known = np.maximum(before[at] - DISCOUNT, 0) + DISCOUNT * kinds[at] * chance
        chance = np.where(total[at] > 0, known / np.maximum(total[at], 1), chance)
    return chance


class Lookup:
    """Values of packed n-grams in a table of bounded size.  Of n-grams that share a slot the last
    one stays; the check keeps others from reading its value."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = bits = min(TABLE_BITS, len(keys).bit_length() + 3)
        self.values, self.checks = np.full(1 << bits, np.nan, np.float32), np.zeros(1 << bits, np.uint32)
        slot, check = self._place(keys)
        self.values[slot], self.checks[slot] = values, check

    def _place(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        spread = mix(keys.astype(np.uint64))
        return (spread >> np.uint64(64 - self.bits)).astype(np.int64), spread.astype(np.uint32)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each n-gram; not a number for those without one."""
        slot, check = self._place(keys)
        return np.where(self.checks[slot] == check, self.values[slot], np.float32(np.nan))


@dataclass
class ToxicityModel:
    """Log-likelihood ratios (toxic against ordinary) of seen n-grams by length, what the
    contexts of unseen ones add, and the calibration from ratios to a probability."""
    grams: dict[int, Lookup]
    contexts: dict[int, Lookup]
    weights: np.ndarray

    def ratios(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Per text: the ratio per character of the whole text and of its most toxic passages."""
        out = np.zeros((len(offsets) - 1, 1 + len(PASSAGES)))
        grams = _packed(_letters(data), ORDER)
        value, open_ = np.zeros(len(grams)), np.arange(len(grams))
        for n in range(ORDER, SHARED, -1):
            ends = grams[open_] & ((1 << 8 * n) - 1)
            found = self.grams[n].get(ends)
            unseen = np.isnan(found)
            value[open_] += np.where(unseen, 0, found)
            open_ = open_[unseen]
            value[open_] += np.nan_to_num(self.contexts[n].get(ends[unseen] >> 8))
        total = np.concatenate([[0.0], np.cumsum(value, dtype=np.float64)])
        for i, (start, stop) in enumerate(zip(offsets[:-1].tolist(), (offsets[1:] - ORDER + 1).tolist())):
            if stop <= start:
                continue
            own = total[start:stop + 1]
            out[i, 0] = (own[-1] - own[0]) / (stop - start)
            for k, length in enumerate(PASSAGES):
                length = min(length, stop - start)
                out[i, k + 1] = (own[length:] - own[:-length]).max() / length
        return out

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.ratios(data, offsets) @ self.weights[:-1] + self.weights[-1], -30, 30)))


def document_counts(texts: list[np.ndarray], held_grams: int = 4 * HELD_GRAMS) -> tuple[np.ndarray, np.ndarray]:
    """The different n-grams of ``texts``, and how many texts have each.  The n-grams of a few texts
    are merged at a time, as those of all texts together take many times the memory of the result."""
    grams, times, held, size = np.zeros(0, np.int64), np.zeros(0, np.int64), [], 0
    for i, text in enumerate(texts, 1):
        held.append(np.unique(_packed(_letters(text), ORDER)))
        size += len(held[-1])
        if size > held_grams or i == len(texts):
            found, count = np.unique(np.concatenate(held), return_counts=True)
            merged = np.union1d(grams, found)
            total = np.zeros(len(merged), np.int64)
            total[np.searchsorted(merged, grams)] = times
            total[np.searchsorted(merged, found)] += count
            grams, times, held, size = merged, total, [], 0
    return grams, times


def train(sample: pa.Table, counts: dict[int, int], followed: DataFrame) -> ToxicityModel:
    """Fit both models to four fifths of ``sample(body, label)`` and the calibration to the
    rest.  ``counts`` are the classes' sizes among all labelled rows, ``followed`` comes from
    ``continuations`` of a corpus that holds the sample.  With one class or none, every score is that class's share."""
    label = sample["label"].to_numpy()
    texts = [np.frombuffer(body.encode(), np.uint8) for body in sample["body"].to_pylist()]
    learnt = [document_counts([text for i, text in enumerate(texts) if i % 5 < 4 and label[i] == c]) for c in (0, 1)]
    grams = {ORDER: np.union1d(learnt[0][0], learnt[1][0])}
    seen = {ORDER: np.zeros((2, len(grams[ORDER])), np.int64)}
    for c, (found, times) in enumerate(learnt):
        seen[ORDER][c, np.searchsorted(grams[ORDER], found)] = times
    del learnt
    ends = {}
    for n in range(ORDER, SHARED + 1, -1):
        grams[n - 1], ends[n] = np.unique(grams[n] & ((1 << 8 * (n - 1)) - 1), return_inverse=True)
        seen[n - 1] = np.array([np.bincount(ends[n], s > 0, len(grams[n - 1])) for s in seen[n]])
    low = np.tile(shared_chances(followed, grams[SHARED + 1] & ((1 << 8 * SHARED) - 1)), (2, 1))
    model = ToxicityModel({}, {}, np.zeros(2 + len(PASSAGES)))
    for n in range(SHARED + 1, ORDER + 1):
        contexts, context = np.unique(grams[n] >> 8, return_inverse=True)
        total, kinds = (np.array([np.bincount(context, w, len(contexts)) for w in of]) for of in (seen[n], seen[n] > 0))
        backoff = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1)
        low = np.maximum(seen[n] - DISCOUNT, 0) / np.maximum(total, 1)[:, context] + backoff[:, context] * (low if n == SHARED + 1 else low[:, ends[n]])
        common = np.argsort(seen[n].sum(axis=0), kind="stable")
        model.grams[n] = Lookup(grams[n][common], np.log(low[1] / low[0])[common])
        model.contexts[n] = Lookup(contexts, np.log(backoff[1] / backoff[0]))
    held = [i for i in range(4, len(texts), 5)]
    if len(np.unique(label[held])) < 2:
        model.weights[-1] = np.log((counts.get(1, 0) + 1) / (counts.get(0, 0) + 1))
        return model
    x = np.concatenate([model.ratios(texts[i], np.array([0, len(texts[i])])) for i in held])
    model.weights = fit_logistic(x, label[held])
    model.weights[-1] += prior_shift(counts, label[held])
    return model


def score_rows(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``(row, score)``: every row with all its columns, and the probability that its whole text
    is toxic.  Null, empty and very short texts have ratio zero.  Nothing but the text counts."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_texts(batch, text_at):
                yield pa.record_batch([part.column("row"), pa.array(shared.value.score(*buffer_of(part.column("body"))))], names=["row", "score"])

    rows, text_at = docs.select(F.struct("*").alias("row")), [c.lower() for c in docs.columns].index(text_col.lower())
    return rows.mapInArrow(run, T.StructType([rows.schema["row"], T.StructField("score", T.DoubleType())]))
