"""Draw the documents that look most like a target corpus.

Words and word runs are counted in hashed buckets, once over all documents and once over the
target texts.  A bucket's gain is the log-ratio of its shares in target and corpus; a document's
weight is the mean gain of its features.  Weights plus Gumbel noise turn "the highest scores" into
a random draw without replacement, in proportion to the exponential of the weight.

The cut-off between drawn and undrawn documents is found without sorting the corpus: a quantile
sketch proposes a bracket of scores around it, exact counts outside the bracket confirm or widen
it, and only what lies inside is searched further and finally sorted."""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlens.llm.staging import Staging

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Rows of a bracket that one task may sort.
SORTED_ROWS = 20_000
#: The sketch is asked for the values at so many evenly spaced places.
STEPS = 200


def features(text: str | None, longest: int, buckets: int) -> np.ndarray:
    """The bucket of every run of 1 to ``longest`` words, repeats included."""
    words = _WORD.findall(text.encode("utf-8").lower()) if text else []
    runs = words if longest == 1 else [b" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return np.fromiter(map(zlib.crc32, runs), np.int64, len(runs)) % buckets


def bucket_counts(texts: DataFrame, text_col: str, longest: int, buckets: int) -> np.ndarray:
    """Features per bucket over all texts.  Tasks add up on their own; ``buckets`` rows at most
    reach the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column("body"):
                total += np.bincount(features(text.as_py(), longest, buckets), minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], names=["bucket", "n"])

    rows = texts.select(F.col(text_col).cast("string").alias("body")).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log-ratio of each bucket's smoothed shares, rounded down."""
    everything, wanted, size = float(corpus.sum()), float(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1.0) * (everything + size) / ((s + 1.0) * (wanted + size))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def nth_largest(rows: DataFrame, column: str, n: int) -> tuple[int, int]:
    """The ``n``-th largest value (from 1) of a long column without nulls, and how many values
    are larger."""
    low, high, larger = -(1 << 63), (1 << 63) - 1, 0  # the value lies in low..high; ``larger`` values lie above high
    value, places = F.col(column), F.array(*[F.lit(i / STEPS) for i in range(STEPS + 1)])
    while True:
        inside = rows.where(value.between(low, high))
        size, low, high, sketch = inside.agg(F.count(F.lit(1)), F.min(value), F.max(value), F.kll_sketch_get_quantile_bigint(F.kll_sketch_agg_bigint(value, F.lit(1024)), places)).first()
        if low == high:
            return low, larger
        if size <= SORTED_ROWS:
            found = inside.orderBy(value.desc()).offset(n - larger - 1).first()[column]
            return found, larger + inside.where(value > found).count()
        step = int((1 - (n - larger) / size) * STEPS)
        left, right = sketch[max(step - 1, 0)], sketch[min(step + 2, STEPS)]
        if (left, right) == (low, high):  # a few values hold nearly all rows: halve their range instead
            left = (low + high) // 2 + 1
        above, within = inside.agg(F.count_if(value > right), F.count_if(value.between(left, right))).first()
        if n <= larger + above:  # the value lies above the bracket: widen upwards
            low = right + 1
        elif n <= larger + above + within:
            low, high, larger = left, right, larger + above
        else:
            high, larger = left - 1, larger + above + within


def _ranked(drawn: DataFrame, count: int) -> DataFrame:
    """``drawn`` with its rank by falling score and rising id; ranks beyond ``count`` are null.

    The sketch cuts the scores into ranges that are numbered by a task each.  The noise spreads
    scores, so that no single score holds more than a few of ten thousand documents."""
    ranges = max(200, count // 100_000)
    places = F.array(*[F.lit(i / ranges) for i in range(1, ranges)])
    cuts = drawn.agg(F.kll_sketch_get_quantile_bigint(F.kll_sketch_agg_bigint("score", F.lit(4096)), places).alias("cuts")).first()["cuts"]
    cuts = sorted(set(cuts or []))
    part = F.aggregate(F.array(*map(F.lit, cuts)), F.lit(0), lambda n, cut: n + (cut > F.col("score")).cast("int")) if cuts else F.lit(0)
    drawn = drawn.withColumn("part", part)
    before, total = {}, 0
    for number, rows in sorted(drawn.groupBy("part").count().collect()):
        before[number], total = total, total + rows
    starts = F.element_at(F.create_map(*[F.lit(x) for pair in before.items() for x in pair]), F.col("part")) if before else F.lit(0)
    rank = F.row_number().over(Window.partitionBy("part").orderBy(F.desc("score"), F.asc_nulls_last("id"))) + starts
    return drawn.withColumn("rank", F.when(rank <= count, rank).cast("long")).drop("part")


def noise(id_text: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the seed and the document's id."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), id_text), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def resample(docs: DataFrame, target: DataFrame, percent: int, seed: int, longest: int = 1, buckets: int = 10_000, min_words: int = 20,
             id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """``(row, id, n_features, weight, score, rank)`` for every document; ``row`` holds the columns
    named in ``carry``.

    ``percent`` of the documents with at least ``min_words`` words are drawn; they have the ranks
    1, 2, 3... by falling score, smaller ids first among equals.  All others have a null rank.

    A null or empty text has no features and weight 0.  A document without an id counts like any
    other, with noise from an empty id, and comes last among equal scores.  Rows that repeat an id
    are separate documents with the same noise.  An empty target leaves every bucket its smoothed
    share; an empty table gives an empty result."""
    table = docs.sparkSession.sparkContext.broadcast(gains(bucket_counts(docs, text_col, longest, buckets), bucket_counts(target, target_text_col, longest, buckets)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("body"):
                found = features(text.as_py(), longest, buckets)
                words = len(found) if longest == 1 else len(_WORD.findall((text.as_py() or "").encode().lower()))
                rows.append((len(found), words, int(table.value[found].sum()) // len(found) if len(found) else 0))
            columns = [pa.array(x, pa.int64()) for x in zip(*rows)] or [pa.array([], pa.int64())] * 3
            yield pa.record_batch([batch.column("row"), batch.column("id"), *columns], names=["row", "id", "n_features", "n_words", "weight"])

    kept = F.struct(*carry) if carry else F.struct(F.lit(True).alias("present"))
    source = docs.select(kept.alias("row"), F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("body"))
    schema = T.StructType([source.schema["row"], *T._parse_datatype_string("id long, n_features long, n_words long, weight long")])
    scored = source.mapInArrow(run, schema).withColumn("score", F.col("weight") + noise(F.coalesce(F.col("id").cast("string"), F.lit("")), seed))
    scored = Staging(docs.sparkSession, "resampling").keep(scored, "scores")
    eligible = F.col("n_words") >= min_words
    count = scored.where(eligible).count() * percent // 100
    columns = ["row", "id", "n_features", "weight", "score"]
    if not count:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    score, higher = nth_largest(scored.where(eligible), "score", count)
    # Among the documents with the last score the smaller ids are drawn: the n-th largest of the negated ids.
    ties = scored.where(eligible & (F.col("score") == score)).select((-F.coalesce(F.col("id"), F.lit((1 << 63) - 1))).alias("place"))
    last = -nth_largest(ties, "place", count - higher)[0]
    drawn = eligible & ((F.col("score") > score) | ((F.col("score") == score) & (F.coalesce(F.col("id"), F.lit((1 << 63) - 1)) <= last)))
    return _ranked(scored.where(drawn).select(columns), count).unionByName(scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))
