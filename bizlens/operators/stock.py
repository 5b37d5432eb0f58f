"""Stock alerts over inventory counts: at/below reorder level, far below the upload's
mean (no reorder levels), far above the mean (excess), plus master-data counts.

Means are one aggregation per upload joined back to the counts; the per-upload table is
tiny, so the join is a broadcast whatever the skew of the count rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.functions.money import dec, rnd

KEY = "upload_id"


def low_stock(stock: DataFrame) -> DataFrame:
    """Rows with stock_level <= reorder_level, both present.  Such a row only exists in
    an upload that carries reorder levels, so no per-upload check is needed."""
    hit = stock.where(F.col("stock_level").isNotNull() & F.col("reorder_level").isNotNull()
                      & (F.col("stock_level") <= F.col("reorder_level")))
    return hit.select("count_id", KEY, "product", "stock_level", "reorder_level")


def _upload_stock_stats(stock: DataFrame) -> DataFrame:
    return stock.groupBy(KEY).agg(F.avg(dec("stock_level")).alias("m"),
                                  F.count("reorder_level").alias("reorder_n"))


def low_stock_vs_mean(stock: DataFrame, share: float = 0.3) -> DataFrame:
    """Wholesale uploads with no reorder level at all: rows below ``share`` x mean stock.
    stock carries ``vertical``."""
    ws = stock.where(F.col("vertical") == "wholesale")
    stats = _upload_stock_stats(ws).where(F.col("reorder_n") == 0)
    cut = F.col("m") * F.lit(share).cast("decimal(4,2)")
    j = ws.join(stats, KEY).where(F.col("stock_level").isNotNull() & (dec("stock_level") < cut))
    return j.select("count_id", KEY, "product", "stock_level", rnd(cut).alias("reorder_level"))


def excess_stock(stock: DataFrame, factor: int = 3) -> DataFrame:
    """Retail rows above ``factor`` x the upload's mean stock.  stock carries ``vertical``."""
    rt = stock.where(F.col("vertical") == "retail")
    stats = _upload_stock_stats(rt)
    j = rt.join(stats, KEY).where(F.col("stock_level").isNotNull() & (dec("stock_level") > F.col("m") * factor))
    return j.select("count_id", KEY, "product", "stock_level", rnd("m").alias("mean_stock"))


def stock_master_counts(stock: DataFrame) -> DataFrame:
    return stock.groupBy(KEY).agg(F.count_distinct("product").alias("unique_products"),
                                  F.count_distinct("category").alias("unique_categories"))
