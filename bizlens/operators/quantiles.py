"""Exact quantiles of groups of any size.

Spark's ``percentile`` brings all distinct values of a group to one task.  That suits most groups;
for crowded ones the order statistics are selected instead: a sketch of fixed size gives a narrow
bracket around each, exact counts say how many values lie below it, and only the values inside are
sorted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.session import landed

#: A group with more values is crowded.
CROWDED = 1_000_000
#: Half the width of a bracket, as a share of the group; many times the sketch's usual error.
SLACK = 0.005


def _selected(values: DataFrame, keys: list[str], probabilities: Sequence[float], crowded: DataFrame) -> DataFrame:
    ends = F.array(*[F.lit(min(max(p + d, 0.0), 1.0)) for p in probabilities for d in (-SLACK, SLACK)])
    mine = values.join(crowded, keys)
    brackets = mine.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_get_quantile_double(F.kll_sketch_agg_double("value", F.lit(4096)), ends).alias("ends"))
    brackets = landed(brackets, "quantiles")

    def counted(i: int) -> Column:
        """What is known of quantile ``i``; a bracket that misses its place is opened to both sides."""
        low, high = F.col("ends")[2 * i], F.col("ends")[2 * i + 1]
        below, inside = F.count_if(F.col("value") < low), F.count_if(F.col("value").between(low, high))
        at = (F.first("n") - 1) * F.lit(float(probabilities[i]))
        hit = (below <= F.floor(at)) & (F.ceil(at) < below + inside)
        return F.struct(F.lit(i).alias("i"), at.alias("at"), F.when(hit, F.first(low)).alias("low"), F.when(hit, F.first(high)).alias("high"), F.when(hit, below).otherwise(0).alias("below"))

    places = mine.join(brackets, keys).groupBy(*keys).agg(F.array(*[counted(i) for i in range(len(probabilities))]).alias("places"))
    places = landed(places.select(*keys, F.explode("places").alias("p")).select(*keys, "p.*"), "quantiles")
    inside = mine.join(places, keys).where("(low is null or value >= low) and (high is null or value <= high)").groupBy(*keys, "i", "at", "below", "value").count()
    stop = F.col("below") + F.sum("count").over(Window.partitionBy(*keys, "i").orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    ranked = inside.withColumn("stop", stop)
    held = lambda rank: F.max(F.when((F.col("stop") - F.col("count") <= rank) & (rank < F.col("stop")), F.col("value")))
    part = F.first("at") - F.floor(F.first("at"))
    value = held(F.floor("at")) * (1 - part) + held(F.ceil("at")) * part
    return ranked.groupBy(*keys, "i").agg(value.alias("q")).groupBy(*keys).agg(F.transform(F.array_sort(F.collect_list(F.struct("i", "q"))), lambda x: x["q"]).alias("q"))


def with_quantiles(values: DataFrame, keys: list[str], probabilities: Sequence[float], *others: Column, crowded_rows: int | None = None) -> DataFrame:
    """Per group of ``keys``: the aggregates ``others``, and ``q``, the quantiles of the column
    ``value``, interpolated between neighbours.  Values must not be null."""
    limit = CROWDED if crowded_rows is None else crowded_rows
    exact = F.percentile("value", list(probabilities)).alias("q")
    crowded = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > limit).select(*keys)
    if crowded.isEmpty():
        return values.groupBy(*keys).agg(*others, exact)
    crowded = landed(crowded, "quantiles")
    few = values.join(crowded, keys, "left_anti").groupBy(*keys).agg(*others, exact)
    many = values.join(crowded, keys).groupBy(*keys).agg(*others) if others else crowded
    return few.unionByName(many.join(_selected(values, keys, probabilities, crowded), keys))
