"""Connected components of a link table, by alternating star contractions.

Each round replaces a node's neighbours by its smallest neighbour; chains shrink
geometrically, so a few rounds suffice.  Smallest neighbours are aggregated map-side and
written before they are joined back: both join sides are then plain shuffles, which adaptive
execution can split when one node has very many links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm.staging import Staging


def components(links: DataFrame, staging: Staging, name: str = "components") -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)`` that has a link to a smaller
    node's component: ``component`` is the smallest node reachable.  The smallest node of each
    component itself is left out.  Null ends and self-links are ignored."""
    edges = staging.keep(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .where("a is not null and b is not null and a <> b").distinct(), f"{name}-0")
    before, round_no = None, 0
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before, round_no = state, round_no + 1
        both = edges.union(edges.select("v", "u"))
        larger = _star(both, edges.select(F.col("v").alias("u"), F.col("u").alias("v")).union(edges), staging,
                       f"{name}-{round_no}-large", lambda e: e.where("v > u"))
        edges = _star(larger, larger, staging, f"{name}-{round_no}-small", None)


def _star(edges: DataFrame, joined: DataFrame, staging: Staging, name: str, only) -> DataFrame:
    """Link every neighbour of ``u`` (those that ``only`` keeps) and ``u`` itself to the
    smallest node around ``u``."""
    least = staging.keep(edges.groupBy("u").agg(F.min("v").alias("m"))
                         .select("u", F.least("u", "m").alias("m")), f"{name}-least")
    kept = only(joined) if only else joined
    moved = kept.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    if not only:
        moved = moved.union(least.select("u", F.col("m").alias("v")))
    result = staging.keep(moved.where("u <> v").distinct(), name)
    staging.drop(f"{name}-least")
    return result
