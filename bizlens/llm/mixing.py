"""Mixing sources, languages and topics to target weights by iterative proportional fitting.

Tokens are counted per combination of source, language and topic.  Raking scales this table
along one margin after the other until every margin meets its target; the scale of a cell is the
probability with which its documents are drawn."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlens.llm.bytescan import SliceHash, buffer_of, lower, text_slices, word_bounds
from bizlens.llm.staging import Staging

TOPIC_BITS = 10
SMALL_TABLE = 32 << 20  # bytes up to which a table is sent to every task
MARGINS = ("source", "lang", "topic")


def _hashed_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word, and the n + 1 positions at which each text begins."""
    data, offsets = buffer_of(column)
    starts, ends, first = word_bounds(data, offsets)
    return (SliceHash(lower(data)).between(starts, ends) >> np.uint64(64 - TOPIC_BITS)).astype("<u2"), first


def _profiles(buckets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Unit vectors of damped hashed word counts.  Components are multiples of 2**-20, so that
    their sums are exact in any order and topics do not depend on how rows are spread."""
    words = np.diff(first)
    owner = np.repeat(np.arange(len(words)), words)
    counts = np.bincount((owner << TOPIC_BITS) | buckets, minlength=len(words) << TOPIC_BITS).reshape(len(words), -1)
    profile = np.log1p(counts)
    return np.rint(profile / np.maximum(np.linalg.norm(profile, axis=1, keepdims=True), 1e-9) * 2 ** 20) / 2 ** 20


def _nearest(profile: np.ndarray, mean: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((profile - mean) @ centres.T).argmax(axis=1)


def _stored_profiles(column: pa.Array, rows: int = 512) -> Iterator[np.ndarray]:
    """Profiles of texts whose word buckets are stored as bytes, some rows at a time."""
    for i in range(0, len(column), rows):
        data, offsets = buffer_of(column.slice(i, rows))
        yield _profiles(data.view("<u2"), offsets // 2)


def hash_words(docs: DataFrame, columns: list[Column], text_col: str, seed: int) -> DataFrame:
    """``columns`` as ``row``, the word buckets of the text as ``words``, and ``pick``, a hash of
    the text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "body"):
                buckets, first = _hashed_words(part.column("body"))
                words = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer((first * 2).astype(np.int32)), pa.py_buffer(buckets)])
                yield pa.record_batch([part.column("row"), part.column("pick"), words], names=["row", "pick", "words"])

    rows = docs.select(F.struct(*columns).alias("row"), F.xxhash64(F.col(text_col).cast("string"), F.lit(seed)).alias("pick"), F.col(text_col).cast("string").alias("body"))
    return rows.mapInArrow(run, T.StructType([rows.schema["row"], rows.schema["pick"], T.StructField("words", T.BinaryType())]))


def _spread(profile: np.ndarray, topics: int, seed: int) -> np.ndarray:
    """First centres by k-means++: each next one is likely to be far from those before it."""
    profile, rng = profile / np.maximum(np.linalg.norm(profile, axis=1, keepdims=True), 1e-9), np.random.default_rng(seed)
    chosen, far = [0], (1 - profile @ profile[0]).clip(0) ** 2
    while len(chosen) < topics and far.max() > 1e-9:
        chosen.append(int(rng.choice(len(far), p=far / far.sum())))
        far = np.minimum(far, (1 - profile @ profile[chosen[-1]]).clip(0) ** 2)
    return profile[chosen]


def fit_topics(hashed: DataFrame, topics: int = 8, rounds: int = 15, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Mean profile and topic centres by spherical k-means over all texts that have words.

    The first centres are chosen from the different texts with the smallest ``pick``.  In every
    round each task adds up one profile per topic, whatever the number of its rows."""
    hashed = hashed.where(F.octet_length("words") > 0).select("pick", "words")
    picks = [r[0] for r in hashed.select("pick").distinct().orderBy("pick").limit(16 * topics).collect()]
    mean, centres = np.zeros(1 << TOPIC_BITS), np.zeros((1, 1 << TOPIC_BITS))
    if not picks:
        return mean, centres

    def sums(mean: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of texts nearest to each centre, and the sum of their profiles."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(centres), 1 + (1 << TOPIC_BITS)))
            for batch in batches:
                for profile in _stored_profiles(batch.column("words")):
                    member = (_nearest(profile, mean, centres) == np.arange(len(centres))[:, None]).astype(float)
                    total += np.hstack([member.sum(axis=1, keepdims=True), member @ profile])
            cell = np.flatnonzero(total)
            yield pa.record_batch([pa.array(cell), pa.array(total.ravel()[cell])], names=["cell", "total"])

        found = hashed.select("words").mapInArrow(run, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
        total = np.zeros((len(centres), 1 + (1 << TOPIC_BITS)))
        total.ravel()[found["cell"].to_numpy()] = found["total"].to_numpy()
        return total[:, :1], total[:, 1:]

    count, total = sums(mean, centres)
    mean = (total / count)[0]
    first = hashed.where(F.col("pick").isin(picks)).groupBy("pick").agg(F.first("words").alias("words")).orderBy("pick").toArrow()
    centres = _spread(np.concatenate(list(_stored_profiles(first["words"].combine_chunks()))) - mean, topics, seed)
    for _ in range(rounds):
        count, total = sums(mean, centres)
        centre = total / np.maximum(count, 1) - mean
        moved = np.where(count > 0, centre / np.maximum(np.linalg.norm(centre, axis=1, keepdims=True), 1e-9), centres)
        if np.array_equal(moved, centres):
            break
        centres = moved
    return mean, centres


def rake(cells: np.ndarray, margins: list[np.ndarray], targets: list[np.ndarray], volume: float, rounds: int = 1000, close: float = 1e-7) -> np.ndarray:
    """Probability of every cell so that the expected draw is ``volume`` of all ``cells`` and
    meets the target share of each value of each margin.  ``margins[m][i]`` is the value of cell
    ``i``.  No probability exceeds one: what a full cell cannot give, others of its value do."""
    chance, total = np.full(len(cells), volume), cells.sum() * volume
    for _ in range(rounds):
        before = chance
        for value, target in zip(margins, targets):
            have = np.bincount(value, cells * chance, len(target))
            chance = np.minimum(1, chance * (target / max(target.sum(), 1e-300) * total / np.maximum(have, 1e-300))[value])
        if np.abs(chance - before).max() < close:
            break
    return chance


def shares(names: list, tokens: np.ndarray, targets: dict | None, exponent: float) -> np.ndarray:
    """The share to draw of every value of a margin, given its tokens.

    Without targets these are the token shares raised to ``exponent``.  Values that ``targets``
    does not list divide what the targets leave of one in that proportion.  If nothing is left,
    they keep their tempered share and the targets divide the rest."""
    own = tokens ** exponent
    own /= own.sum()
    if not targets:
        return own
    free = np.array([n not in targets for n in names])
    share, rest = np.array([targets.get(n, 0) for n in names], float), own[free].sum()
    left = 1 - sum(targets.values())
    if left < 1e-9:
        left = rest
        share *= (1 - rest) / max(share.sum(), 1e-300)
    share[free] = own[free] * (left / max(rest, 1e-300))
    return share


def mix(docs: DataFrame, targets: dict[str, dict] | None = None, exponent: float = 0.7, volume: float = 0.6, topics: int = 8,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", lang_col: str = "lang",
        seed: int = 1) -> DataFrame:
    """A sample of ``docs`` whose tokens meet the target shares, as ``row`` (all columns),
    ``topic``, ``n_tokens`` (words between white space) and ``probability``.

    ``volume`` is the share of all tokens to draw.  ``targets`` maps "source", "lang" or "topic"
    to shares by value, null included; a margin without targets gets its own token shares raised
    to ``exponent``, which lifts small classes.  Every value counts on its own, however rare, and
    so does null; ``shares`` tells what values without a target get.  Topics come from clustering all texts.  Whether a
    document is drawn depends on its id alone, so rows that repeat an id are drawn together, and
    so are rows with a null id of one cell.  Null and empty texts have no tokens and stay with
    their cell's probability; a cell without any tokens is kept whole."""
    staging = Staging(docs.sparkSession, "mixing")
    hashed = staging.keep(hash_words(docs, [F.col(source_col).cast("string").alias("source"), F.col(lang_col).cast("string").alias("lang")], text_col, seed), "words")
    mean, centres = fit_topics(hashed, topics)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            topic = [_nearest(profile, mean, centres) for profile in _stored_profiles(batch.column("words"))]
            topic = np.concatenate(topic or [np.zeros(0, np.int64)])
            yield pa.record_batch([batch.column("row"), pa.array(topic.astype(str), pa.string()), pa.array(np.diff(buffer_of(batch.column("words"))[1]) // 2)],
                                  names=["row", "topic", "n_tokens"])

    def labelled(rows: DataFrame) -> DataFrame:
        return rows.mapInArrow(label, T.StructType([rows.schema["row"], T.StructField("topic", T.StringType()), T.StructField("n_tokens", T.LongType())]))

    counted = staging.keep(labelled(hashed).groupBy("row.source", "row.lang", "topic").agg(F.sum("n_tokens").alias("tokens")), "cells")
    staging.drop("words")
    cells = counted.where("tokens > 0").orderBy(*MARGINS).toArrow()
    chance = np.zeros(0)
    if cells.num_rows:
        tokens, values, wanted = cells["tokens"].to_numpy().astype(float), [], []
        for m in MARGINS:
            coded = cells[m].combine_chunks().dictionary_encode(null_encoding="encode")
            values.append(coded.indices.to_numpy())
            wanted.append(shares(coded.dictionary.to_pylist(), np.bincount(values[-1], tokens), (targets or {}).get(m), exponent))
        chance = rake(tokens, values, wanted, volume)
    table = docs.sparkSession.createDataFrame(pa.table({f"cell_{m}": cells[m] for m in MARGINS} | {"probability": pa.array(chance, pa.float64())}))
    rows = labelled(hash_words(docs, [F.col("*")], text_col, seed))
    names = {"source": f"row.{source_col}", "lang": f"row.{lang_col}", "topic": "topic"}
    match = [F.col(names[m]).cast("string").eqNullSafe(F.col(f"cell_{m}")) for m in MARGINS]
    drawn = rows.join(F.broadcast(table) if cells.nbytes < SMALL_TABLE else table, match[0] & match[1] & match[2], "left") \
        .select("row", "topic", "n_tokens", F.coalesce("probability", F.lit(1.0)).alias("probability"))
    place = F.pmod(F.xxhash64(F.col(f"row.{id_col}"), F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    return drawn.where(place < F.col("probability"))
