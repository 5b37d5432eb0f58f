"""Profitability: gross margin per upload, per line, per product and per category, and
cross-file margin of a business (sales revenue against purchase spend)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.functions.money import dec, dsum, pct, rnd

KEY = "upload_id"

# Gross margin (percent) below which a vertical's margin counts as low.
LOW_MARGIN_THRESHOLDS = {"wholesale": 10.0, "retail": 15.0, "restaurant": 20.0}


def _margin_frame(g: DataFrame, keys, basis: str) -> DataFrame:
    profit = F.col("rev") - F.col("cst")
    return g.select(
        *keys, rnd("rev").alias("total_revenue"), rnd("cst").alias("total_cost"),
        rnd(profit).alias("gross_profit"),
        F.when(F.col("rev") > 0, pct(profit, "rev")).alias("gross_margin_pct"),
        F.lit(basis).alias("cost_basis"))


def profitability(lines: DataFrame) -> DataFrame:
    """Over lines with both revenue and line cost."""
    d = lines.where(F.col("revenue").isNotNull() & F.col("cost").isNotNull())
    g = d.groupBy(KEY).agg(dsum("revenue").alias("rev"), dsum("cost").alias("cst"))
    return _margin_frame(g, [KEY], "total_cost")


def unit_cost_profitability(lines: DataFrame) -> DataFrame:
    """Line cost = unit_cost * quantity, for ledgers that carry only a per-unit cost."""
    d = lines.where(F.col("revenue").isNotNull() & F.col("unit_cost").isNotNull() & F.col("quantity").isNotNull())
    g = d.groupBy(KEY).agg(dsum("revenue").alias("rev"),
                           F.sum(dec("unit_cost") * dec("quantity")).alias("cst"))
    return _margin_frame(g, [KEY], "unit_cost_x_quantity")


def record_margin(lines: DataFrame) -> DataFrame:
    d = lines.where(F.col("revenue").isNotNull() & F.col("cost").isNotNull())
    profit = dec("revenue") - dec("cost")
    margin = F.when(F.col("revenue") > 0, profit.cast("double") * 100.0 / F.col("revenue"))
    g = d.groupBy(KEY).agg(F.avg(margin).alias("m"), F.count_if(profit < 0).alias("neg"),
                           F.count(F.lit(1)).alias("lines"))
    return g.select(KEY, rnd("m", 1).alias("avg_margin_pct"), F.col("neg").alias("negative_margin_count"), "lines")


def threshold_column(vertical_col: str = "vertical"):
    expr = None
    for v, t in LOW_MARGIN_THRESHOLDS.items():
        expr = (F.when(F.col(vertical_col) == v, F.lit(t)) if expr is None
                else expr.when(F.col(vertical_col) == v, F.lit(t)))
    return expr


def low_margin_products(lines: DataFrame) -> DataFrame:
    """lines carries ``vertical``."""
    d = lines.where(F.col("product").isNotNull() & F.col("revenue").isNotNull() & F.col("cost").isNotNull())
    g = d.groupBy(KEY, "vertical", "product").agg(dsum("revenue").alias("rev"), dsum("cost").alias("cst"))
    g = g.where(F.col("rev") > 0).withColumn("m", (F.col("rev") - F.col("cst")) * F.lit(100) / F.col("rev"))
    g = g.where(F.col("m") < threshold_column())
    return g.select(KEY, "product", rnd("rev").alias("revenue"), rnd("cst").alias("cost"), rnd("m", 1).alias("margin_pct"))


def category_margin_gap(lines: DataFrame) -> DataFrame:
    d = lines.where(F.col("category").isNotNull() & F.col("revenue").isNotNull() & F.col("cost").isNotNull())
    g = d.groupBy(KEY, "category").agg(dsum("revenue").alias("rev"), dsum("cost").alias("cst"))
    g = g.where(F.col("rev") > 0).withColumn("m", (F.col("rev") - F.col("cst")) * F.lit(100) / F.col("rev"))
    best_w = Window.partitionBy(KEY).orderBy(F.col("m").desc(), F.col("category").asc())
    worst_w = Window.partitionBy(KEY).orderBy(F.col("m").asc(), F.col("category").asc())
    g = (g.withColumn("b", F.row_number().over(best_w)).withColumn("w", F.row_number().over(worst_w))
         .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(KEY))))
    best = g.where("b = 1").select(KEY, "n", F.col("category").alias("best_category"), F.col("m").alias("bm"))
    worst = g.where("w = 1").select(KEY, F.col("category").alias("worst_category"), F.col("m").alias("wm"))
    j = best.join(worst, KEY).where(F.col("n") >= 2)
    return j.select(KEY, "best_category", rnd("bm", 1).alias("best_margin"), "worst_category",
                    rnd("wm", 1).alias("worst_margin"), rnd(F.col("bm") - F.col("wm"), 1).alias("gap"))


def margin_band(profit: DataFrame) -> DataFrame:
    p = profit.where(F.col("gross_margin_pct").isNotNull())
    m = F.col("gross_margin_pct")
    band = F.when(m < 10, "low").when(m > 30, "strong").otherwise("moderate")
    return p.select(KEY, m.alias("margin"), band.alias("band"))


def combined_profitability(sales_kpi: DataFrame, purchase_kpi: DataFrame, uploads: DataFrame) -> DataFrame:
    """Per business: sum of its sales uploads' revenue totals against the sum of its
    purchase uploads' spend (each upload total rounded to cents, zero totals skipped).

    sales_kpi: (upload_id, total_revenue); purchase_kpi: (upload_id, total_purchases).
    Both are per-upload tables, so the join with ``uploads`` is small."""
    up = uploads.select(KEY, "business_id")
    s = (sales_kpi.where(F.col("total_revenue") != 0).join(up, KEY)
         .groupBy("business_id").agg(F.sum(dec("total_revenue")).alias("rev")))
    p = (purchase_kpi.where(F.col("total_purchases") != 0).join(up, KEY)
         .groupBy("business_id").agg(F.sum(dec("total_purchases")).alias("cst")))
    j = s.join(p, "business_id").where((F.col("rev") > 0) & (F.col("cst") > 0))
    return _margin_frame(j, ["business_id"], "cross_file")
