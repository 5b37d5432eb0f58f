"""Anomalies: interquartile-range outliers per numeric column, monthly surges/drops, and
product concentration risks, plus their union."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.functions.money import rnd
from bizlens.operators.quality import numeric_values
from bizlens.operators.quantiles import with_quantiles

KEY = "upload_id"


GRID = 400


def _from_grid(percentage: float) -> Column:
    """The interpolated quantile of ``n`` values, read from ``grid``, their quantiles at 1/400 to
    399/400.  Up to 400 values all lie on the grid; beyond, ranks are off by at most n/400."""
    rank = (F.col("n") - 1) * percentage
    below, above = (F.get("grid", F.floor((GRID * (edge(rank) + 1) - 1) / F.col("n")).cast("int") - 1) for edge in (F.floor, F.ceil))
    return below + (above - below) * (rank - F.floor(rank))


def iqr_outliers(lines: DataFrame, exact: bool = True, accuracy: int = 10000,
                 max_share: float = 0.2, min_n: int = 4) -> DataFrame:
    """Values outside [q1 - 1.5 IQR, q3 + 1.5 IQR] per (upload, column); a column whose
    outliers exceed ``max_share`` of its values reports none.

    Bounds are one row per (upload, column); they are joined back to the values, and the
    outlier count per column is a second small aggregation joined to the hits.
    ``exact=False`` estimates the quartiles from a sketch of bounded size: their rank is off by
    less than one hundredth of n, and for short columns not at all."""
    v = numeric_values(lines, extra=("line_id",))
    n = F.count(F.lit(1)).alias("n")
    b = (with_quantiles(v, [KEY, "column_name"], [0.25, 0.75], n) if exact
         else v.groupBy(KEY, "column_name").agg(F.percentile_approx("value", [i / GRID for i in range(1, GRID)], accuracy).alias("grid"), n))
    b = b.where(F.col("n") >= min_n)
    if not exact:
        b = b.withColumn("q", F.array(_from_grid(0.25), _from_grid(0.75)))
    iqr = F.col("q")[1] - F.col("q")[0]
    b = b.select(KEY, "column_name", "n", (F.col("q")[0] - 1.5 * iqr).alias("lo"), (F.col("q")[1] + 1.5 * iqr).alias("hi"))
    hits = v.join(b, [KEY, "column_name"]).where((F.col("value") < F.col("lo")) | (F.col("value") > F.col("hi")))
    counts = hits.groupBy(KEY, "column_name").agg(F.count(F.lit(1)).alias("k"))
    keep = counts.join(b.select(KEY, "column_name", "n"), [KEY, "column_name"]).where(F.col("k") <= max_share * F.col("n"))
    hits = hits.join(keep.select(KEY, "column_name"), [KEY, "column_name"], "left_semi")
    return hits.select(KEY, "column_name", "line_id", rnd("value").alias("value"),
                       F.when(F.col("value") > F.col("hi"), "high").otherwise("low").alias("direction"),
                       rnd("lo").alias("lower_bound"), rnd("hi").alias("upper_bound"))


def all_anomalies(outliers: DataFrame, trends: DataFrame, risks: DataFrame) -> DataFrame:
    a = outliers.select(KEY, F.lit("numeric").alias("kind"), F.col("column_name").alias("subject"),
                        F.col("line_id").cast("string").alias("ref"), "value", F.col("direction").alias("label"))
    b = trends.select(KEY, F.lit("trend").alias("kind"), F.col("period").alias("subject"),
                      F.col("previous_period").alias("ref"), F.col("change_pct").alias("value"),
                      F.col("direction").alias("label"))
    c = risks.select(KEY, F.lit("concentration").alias("kind"), F.col("product").alias("subject"),
                     F.lit(None).cast("string").alias("ref"), F.col("pct").alias("value"), F.col("risk").alias("label"))
    return a.unionByName(b).unionByName(c)
