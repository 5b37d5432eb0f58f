"""Shares of a total, top-k rankings and concentration measures.

Pattern used throughout: one aggregation to (upload, name) totals (partial aggregation
before the shuffle), a tiny per-upload table of grand totals and group counts, and a
``row_number`` top-k per upload.  Spark plans the rank filter as a partial window group
limit, so even an upload with a huge long tail only ships k rows per partition to the
final ranking.  No window ever spans all names of an upload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.functions.money import dsum, pct, rnd

KEY = "upload_id"


def group_totals(lines: DataFrame, name: str, value: str, null_value_as_zero: bool = False,
                 keys=(KEY,)) -> DataFrame:
    """(keys, name, total) with null names dropped.  Null values either drop the line or
    count as 0 (keeping a group whose values are all null)."""
    d = lines.where(F.col(name).isNotNull())
    if null_value_as_zero:
        total = F.coalesce(dsum(value), F.lit(0).cast("decimal(38,6)"))
    else:
        d = d.where(F.col(value).isNotNull())
        total = dsum(value)
    return d.groupBy(*keys, name).agg(total.alias("total"))


def grand_totals(groups: DataFrame, keys=(KEY,)) -> DataFrame:
    return groups.groupBy(*keys).agg(F.sum("total").alias("grand"), F.count(F.lit(1)).alias("groups"))


def top_k(groups: DataFrame, name: str, k: int, keys=(KEY,)) -> DataFrame:
    """Ranks 1..k by total descending, name ascending on ties."""
    w = Window.partitionBy(*keys).orderBy(F.col("total").desc(), F.col(name).asc())
    return groups.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def ranked_shares(lines: DataFrame, name: str, value: str, k: int = 10,
                  null_value_as_zero: bool = False) -> DataFrame:
    """(upload_id, rank, name, total, grand, groups) for the top k names of each upload."""
    g = group_totals(lines, name, value, null_value_as_zero)
    return top_k(g, name, k).join(grand_totals(g), KEY)


def top3_share(groups: DataFrame, name: str) -> DataFrame:
    """(upload_id, top3_pct) with null when fewer than 3 groups."""
    top3 = top_k(groups, name, 3).groupBy(KEY).agg(F.sum("total").alias("top3"))
    t = top3.join(grand_totals(groups), KEY)
    return t.select(KEY, F.when(F.col("groups") >= 3, pct("top3", "grand")).alias("top3_pct"))


def top_n_share(lines: DataFrame, n: int = 10) -> DataFrame:
    r = ranked_shares(lines, "product", "revenue", n)
    return r.select(KEY, F.col("rank").cast("int"), "product", rnd("total").alias("value"),
                    pct("total", "grand").alias("pct"), F.col("groups").cast("long"),
                    rnd("grand").alias("grand_total"))


def top3_concentration(lines: DataFrame) -> DataFrame:
    g = group_totals(lines, "product", "revenue")
    return top3_share(g, "product").where(F.col("top3_pct").isNotNull())


def hhi_concentration(lines: DataFrame) -> DataFrame:
    """Herfindahl index sum((t/G)^2) = sum(t^2)/G^2 -- one aggregation, no join back."""
    g = group_totals(lines, "product", "revenue")
    t = F.col("total").cast("double")
    h = g.groupBy(KEY).agg(F.sum(t * t).alias("sq"), F.sum("total").alias("grand"))
    h = h.where(F.col("grand") != 0).withColumn("hhi_raw", F.col("sq") / F.pow(F.col("grand").cast("double"), 2))
    level = F.when(F.col("hhi_raw") > 0.25, "high").when(F.col("hhi_raw") > 0.15, "moderate").otherwise("low")
    return h.select(KEY, rnd("hhi_raw", 4).alias("hhi"), level.alias("level"))


def category_totals(lines: DataFrame, n: int = 10) -> DataFrame:
    r = ranked_shares(lines, "category", "revenue", n, null_value_as_zero=True)
    return r.select(KEY, F.col("rank").cast("int"), "category", rnd("total").alias("value"),
                    pct("total", "grand").alias("pct"))


def customer_concentration(lines: DataFrame, n: int = 10) -> DataFrame:
    g = group_totals(lines, "customer", "revenue", null_value_as_zero=True)
    top = top_k(g, "customer", n).join(grand_totals(g), KEY).join(top3_share(g, "customer"), KEY)
    level = (F.when(F.col("top3_pct") >= 50, "high").when(F.col("top3_pct") >= 30, "moderate")
             .when(F.col("top3_pct").isNotNull(), "low"))
    return top.select(KEY, F.col("rank").cast("int"), "customer", rnd("total").alias("value"),
                      pct("total", "grand").alias("pct"), "top3_pct", level.alias("level"))


def purchase_shares(purchases: DataFrame, n: int = 10) -> DataFrame:
    g = group_totals(purchases, "supplier", "total_cost")
    top = top_k(g, "supplier", n).join(grand_totals(g), KEY).join(top3_share(g, "supplier"), KEY)
    return top.select(KEY, F.col("rank").cast("int"), "supplier", rnd("total").alias("value"),
                      pct("total", "grand").alias("pct"), "top3_pct")


def top5_plus_others(lines: DataFrame, label_chars: int = 20) -> DataFrame:
    """Pie slices: five largest products, then 'Others' = grand - sum of the five shown
    values when positive; non-positive slices removed."""
    g = group_totals(lines, "product", "revenue")
    top = top_k(g, "product", 5).join(grand_totals(g), KEY).where(F.round("grand", 2) != 0)
    five = top.select(KEY, F.col("rank").cast("int").alias("slice"),
                      F.substring("product", 1, label_chars).alias("label"),
                      F.round("total", 2).alias("value"), F.round("grand", 2).alias("grand"))
    shown = five.groupBy(KEY).agg(F.sum("value").alias("shown"), F.max("grand").alias("grand"),
                                  F.count(F.lit(1)).alias("n"))
    others = shown.select(KEY, (F.col("n") + 1).cast("int").alias("slice"), F.lit("Others").alias("label"),
                          (F.col("grand") - F.col("shown")).alias("value"))
    slices = five.drop("grand").unionByName(others)
    return slices.where(F.col("value") > 0).select(KEY, "slice", "label", rnd("value").alias("value"))


def top8_items(lines: DataFrame, k: int = 8, label_chars: int = 25) -> DataFrame:
    g = group_totals(lines, "product", "revenue")
    return top_k(g, "product", k).select(KEY, F.col("rank").cast("int"),
                                         F.substring("product", 1, label_chars).alias("label"),
                                         rnd("total").alias("value"))


def rank_table(lines: DataFrame, k: int = 10, name_chars: int = 30) -> DataFrame:
    r = ranked_shares(lines, "product", "revenue", k)
    return r.select(KEY, F.col("rank").cast("int"), F.substring("product", 1, name_chars).alias("name"),
                    rnd("total").alias("value"), pct("total", "grand").alias("pct"))


def concentration_risk(lines: DataFrame, threshold: float = 25.0, high: float = 35.0) -> DataFrame:
    s = top_n_share(lines)
    hits = s.where(F.col("pct") >= threshold)
    return hits.select(KEY, "product", "pct", F.when(F.col("pct") >= high, "high").otherwise("moderate").alias("risk"))
