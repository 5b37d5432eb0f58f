"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction; it holds the vectors whose inner product with it exceeds a threshold.
Two vectors at a small angle lie in many common caps, two random ones in almost none.  The
directions form a product code: a vector is cut into four blocks, every block has its own small
set of random unit vectors, and each combination of four is one filter.  So all filters that
hold a vector are listed from sums of block products, without visiting the others.

Vectors meet in their common filters and are compared exactly in double precision.  A pair is
counted only in the first filter that holds both, so links are summed without listing pairs."""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm.components import components
from bizlens.llm.simhash import unite
from bizlens.llm.staging import Staging

BLOCKS = 4


class CapFilters:
    """The product code and its decoder for unit vectors of ``size`` components."""

    def __init__(self, size: int, words: int, per_vector: float, seed: int = 11):
        self.block = -(-size // BLOCKS)
        code = np.random.default_rng(seed).normal(size=(BLOCKS, words, self.block))
        self.code, self.words, self.enough = code / np.linalg.norm(code, axis=2, keepdims=True), words, per_vector / 2
        # Inner products with random directions are close to normal with variance 1 / size.
        self.least = NormalDist().inv_cdf(1 - per_vector / words ** BLOCKS) / np.sqrt(self.block * BLOCKS) * np.sqrt(BLOCKS)

    def decode(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and filter number of every cap that holds a vector.  Product codes leave some
        vectors with few caps; for these the threshold sinks until half the usual number holds
        them, so that they are found as surely as others."""
        n, padded = len(unit), np.zeros((len(unit), self.block * BLOCKS))
        padded[:, :unit.shape[1]] = unit
        part = np.einsum("nbd,bwd->bnw", padded.reshape(n, BLOCKS, self.block), self.code)
        left = (part[0][:, :, None] + part[1][:, None, :]).reshape(n, -1)
        right = (part[2][:, :, None] + part[3][:, None, :]).reshape(n, -1)
        rows, caps, open_rows, least = [], [], np.arange(n), self.least
        while len(open_rows):
            best = right[open_rows].max(axis=1)
            row, a = np.nonzero(left[open_rows] >= (least - best)[:, None])
            at, b = np.nonzero(right[open_rows[row]] >= (least - left[open_rows[row], a])[:, None])
            found = np.bincount(row[at], minlength=len(open_rows)) >= self.enough
            use = found[row[at]]
            rows.append(open_rows[row[at][use]])
            caps.append((a[at] * self.words ** 2 + b)[use])
            open_rows, least = open_rows[~found], least - 0.1
        return np.concatenate(rows), np.concatenate(caps)


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one.  Scaling by a power of two first keeps squares of very small and very
    large components within range, and changes no digit of the others."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _matrix(column, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<f8").reshape(-1, size)


def linked(unit: np.ndarray, least: float, block: int = 1024) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows with at least that cosine, block by block."""
    for i in range(0, len(unit), block):
        for j in range(i, len(unit), block):
            a, b = np.nonzero(unit[i:i + block] @ unit[j:j + block].T >= least)
            keep = a + i < b + j
            if keep.any():
                yield a[keep] + i, b[keep] + j


def met_before(code: CapFilters, unit: np.ndarray, a: np.ndarray, b: np.ndarray, here: int) -> np.ndarray:
    """Which pairs (a[i], b[i]) also share a cap with a smaller number than ``here``."""
    rows, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    row, cap = code.decode(unit[rows])
    row, cap = row[cap < here], np.unique(cap[cap < here], return_inverse=True)[1]
    held = np.zeros((len(rows), cap.max(initial=0) + 1), np.float32)
    held[row, cap] = 1
    return (held @ held.T)[at[:len(a)], at[len(a):]] > 0


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label",
                           cosine: float = 0.98, per_vector: float = 32.0, per_filter: int = 256) -> DataFrame:
    """``(id, n_links, component_id)`` for every row: how many other vectors of the same group
    have at least that cosine, and the smallest id reachable over such links.

    ``per_vector`` caps hold a vector on average; the number of caps follows the number of
    vectors, so that a cap holds about ``per_filter``.  Rows with a null id or group, and vectors
    that are null, zero or have null or non-finite components, link with nothing and are their
    own component.  Vectors of different length are never compared.  Equal vectors take part
    once and are counted with their number."""
    staging = Staging(vectors.sparkSession, "caps")
    doubles = F.transform(vector_col, lambda x: x.cast("double") + F.lit(0.0))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(group_col).cast("string").alias("grp"), doubles.alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    usable = rows.where("id is not null and grp is not null").where(F.coalesce(finite, F.lit(False)))
    distinct = staging.keep(usable.groupBy("grp", "v").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "distinct")
    total = distinct.count()
    words = max(4, round((total * per_vector / per_filter) ** (1 / BLOCKS)))

    def caps(size: int) -> CapFilters:
        return CapFilters(size, words, min(per_vector, words ** BLOCKS / 4))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {}
        for batch in batches:
            values = batch.column("v").to_pylist()
            sizes = np.array([len(v) for v in values])
            for size in np.unique(sizes).tolist():
                known.setdefault(size, caps(size))
                every = np.flatnonzero(sizes == size)
                for part in range(0, len(every), 512):
                    at = every[part:part + 512]
                    matrix = np.array([values[i] for i in at], "<f8")
                    row, cap = known[size].decode(_unit(matrix))
                    raw, where = [v.tobytes() for v in matrix], pa.array(at[row])
                    yield pa.record_batch([batch.column("grp").take(where), pa.array(np.full(len(row), size)), pa.array(cap), batch.column("first").take(where),
                                           batch.column("copies").take(where), pa.array([raw[i] for i in row.tolist()], pa.binary())],
                                          names=["grp", "size", "cap", "first", "copies", "v"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        table = pa.Table.from_batches(batches)
        group, sizes = table["grp"].combine_chunks().dictionary_encode().indices.to_numpy(), table["size"].to_numpy()
        cap = table["cap"].to_numpy()
        for size in np.unique(sizes).tolist():
            own = np.flatnonzero(sizes == size)
            own = own[np.lexsort((cap[own], group[own]))]
            first, node = np.unique(table["first"].to_numpy()[own], return_inverse=True)
            one = np.zeros(len(first), np.int64)
            one[node] = own
            unit, copies = _unit(_matrix(table["v"].take(pa.array(one)), size)), table["copies"].to_numpy()[one]
            breaks = np.flatnonzero((np.diff(cap[own]) != 0) | (np.diff(group[own]) != 0)) + 1
            code = caps(size)
            links, label = np.zeros(len(first), np.int64), np.arange(len(first))
            for here, members in zip(cap[own][np.append(0, breaks)], np.split(node, breaks)):
                for a, b in linked(unit[members], cosine):
                    new = ~met_before(code, unit[members], a, b, here)
                    a, b = members[a], members[b]
                    np.add.at(links, a[new], copies[b[new]])
                    np.add.at(links, b[new], copies[a[new]])
                    label = unite(label, a, b)
            out = np.flatnonzero((links > 0) | (label != np.arange(len(first))))
            yield pa.record_batch([pa.array(first[out]), pa.array(first[label[out]]), pa.array(links[out])], names=["a", "b", "n"])

    met = distinct.mapInArrow(emit, "grp string, size long, cap long, first long, copies long, v binary") \
        .repartition("grp", "size", "cap").mapInArrow(compare, "a long, b long, n long")
    found = staging.keep(met, "links")
    reach = components(found.select("a", "b"), staging).withColumnRenamed("node", "first")
    groups = distinct.join(found.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n")), "first", "left").join(reach, "first", "left") \
        .select("grp", "v", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    groups = staging.keep(groups, "groups")
    return rows.join(groups, ["grp", "v"], "left").select(
        "id", F.when(F.col("id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
