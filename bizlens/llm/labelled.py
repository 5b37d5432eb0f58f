"""Bounded samples of labelled documents, and a small logistic calibration."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, usable: Column, per_class: int,
                    id_col: str = "doc_id", text_col: str = "text") -> tuple[pa.Table, dict[int, int]]:
    """Whole texts of about ``per_class`` documents of each class (0 and 1), chosen by a hash of
    their id, and how many labelled rows each class has.

    ``usable`` says which rows of ``labels`` may be learnt from.  Rows with another or no label
    are ignored; equal texts count once.  The sample is what is broadcast and collected, so its
    size does not depend on the corpus."""
    known = labels.where(usable).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1) and id is not null")
    counts = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    if not counts:
        return pa.table({"body": pa.array([], pa.string()), "label": pa.array([], pa.int32())}), counts
    place = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    chosen = known.where(place < F.when(F.col("label") == 1, per_class / counts.get(1, 1)).otherwise(per_class / counts.get(0, 1)))
    found = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("body")).join(F.broadcast(chosen), "id")
    return found.dropDuplicates(["body"]).orderBy("id").select("body", "label").toArrow(), counts


def prior_shift(counts: dict[int, int], sampled: np.ndarray) -> float:
    """What to add to a log-odds learnt on a class-balanced sample so that it fits the classes'
    real shares."""
    real = (counts.get(1, 0) + 1) / (counts.get(0, 0) + 1)
    seen = (np.sum(sampled == 1) + 1) / (np.sum(sampled == 0) + 1)
    return float(np.log(real / seen))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2, steps: int = 50) -> np.ndarray:
    """Weights (last one: intercept) of a ridge logistic regression, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)), x.T @ (p - y) + penalty * w)
        w -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w
