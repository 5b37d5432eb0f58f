"""Outlier bounds from estimated quartiles, on values made up for the test."""

import random

import numpy as np

from bizlens.operators.anomalies import iqr_outliers

NUMERIC = ("quantity", "unit_price", "revenue", "cost", "unit_cost", "discount")


def test_estimated_quartiles(spark):
    rng = random.Random(3)
    sizes = {1: 3, 2: 4, 3: 10, 4: 43, 5: 301, 6: 30_000}
    values = {u: [round(rng.gauss(100, 10), 2) for _ in range(n - 1)] + [9999.0] for u, n in sizes.items()}
    rows = [(u, u * 100_000 + i, None, v, None, None, None, None) for u, own in values.items() for i, v in enumerate(own)]
    lines = spark.createDataFrame(rows, "upload_id long, line_id long, " + ", ".join(f"{c} double" for c in NUMERIC)).repartition(5)

    exact = {tuple(r) for r in iqr_outliers(lines).where("upload_id < 6").collect()}
    estimated = iqr_outliers(lines, exact=False).collect()
    assert exact and {tuple(r) for r in estimated if r.upload_id < 6} == exact

    large = next(r for r in estimated if r.upload_id == 6)
    width = (large.upper_bound - large.lower_bound) / 4
    own = np.sort(values[6])
    for quartile, share in ((large.lower_bound + 1.5 * width, 0.25), (large.upper_bound - 1.5 * width, 0.75)):
        assert abs(np.searchsorted(own, quartile) - share * len(own)) <= 0.01 * len(own)
