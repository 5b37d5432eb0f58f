"""Exact quantiles of crowded groups against numpy.  All values are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from bizlens.operators import quantiles
from bizlens.operators.quality import describe_numeric
from bizlens.operators.quantiles import with_quantiles
from bizlens.sources import tables as tb

PLACES = [0.0, 0.25, 0.5, 0.75, 1.0]


@pytest.mark.parametrize("slack", [0.005, 0.0])
def test_one_hot_group(spark, monkeypatch, slack):
    """Without slack many brackets miss their place and have to be opened."""
    monkeypatch.setattr(quantiles, "SLACK", slack)
    rng = np.random.default_rng(4)
    groups = {"hot": np.round(rng.normal(50, 30, 30_001), 2), "ties": np.repeat([1.0, 2.0, 9999999.99], [3000, 1, 2999]), "small": np.array([3.0, -1.0]), "one": np.array([7.5])}
    rows = spark.createDataFrame([(k, float(v)) for k, values in groups.items() for v in values], "k string, value double").repartition(5)
    found = {r["k"]: r for r in with_quantiles(rows, ["k"], PLACES, F.count("*").alias("n"), crowded_rows=1000).collect()}
    assert found.keys() == groups.keys()
    for k, values in groups.items():
        assert found[k]["n"] == len(values) and np.allclose(found[k]["q"], np.quantile(values, PLACES), rtol=1e-12), k


def test_statistics_do_not_depend_on_the_way(spark, sf001, monkeypatch):
    lines = tb.txn_lines(spark, sf001).dropDuplicates(["line_id"])
    usual = sorted(map(tuple, describe_numeric(lines).collect()))
    monkeypatch.setattr(quantiles, "CROWDED", 40)
    assert sorted(map(tuple, describe_numeric(lines).collect())) == usual
