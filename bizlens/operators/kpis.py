"""KPI sets per upload, returned in the long (upload_id, metric, value) layout.

Each set is one aggregation per upload (wide), unpivoted to long rows; metrics whose
value is undefined for an upload are dropped rather than reported as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.functions.money import dsum, rnd

KEY = "upload_id"


def to_long(wide: DataFrame, metrics) -> DataFrame:
    """Unpivot metric columns to (upload_id, metric, value), dropping null values."""
    cols = [F.col(m).cast("double").alias(m) for m in metrics]
    long = wide.select(KEY, *cols).unpivot([KEY], list(metrics), "metric", "value")
    return long.where(F.col("value").isNotNull())


def _zero_if_null(c):
    return F.coalesce(c, F.lit(0))


def sales_base(lines: DataFrame) -> DataFrame:
    """All per-upload sales aggregates the KPI sets draw on, in one pass."""
    return lines.groupBy(KEY).agg(
        dsum("revenue").alias("rev_sum"),
        F.avg(F.col("revenue").cast("decimal(30,6)")).alias("rev_avg"),
        F.count("revenue").alias("rev_n"),
        dsum("quantity").alias("qty_sum"),
        F.count("quantity").alias("qty_n"),
        F.count_distinct("invoice_id").alias("invoices"),
        F.count_distinct("customer").alias("customers"),
        F.count_distinct("product").alias("products"),
        F.count_distinct("category").alias("categories"),
    )


def kpis_generic(lines: DataFrame, profit: DataFrame) -> DataFrame:
    b = sales_base(lines).join(profit.select(KEY, F.col("gross_margin_pct").alias("gross_margin")), KEY, "left")
    has_rev = F.col("rev_n") > 0
    wide = b.select(
        KEY,
        F.when(has_rev, rnd("rev_sum")).alias("total_revenue"),
        F.when(has_rev, rnd("rev_avg")).alias("avg_transaction_value"),
        F.when(has_rev, F.col("rev_n")).alias("transaction_count"),
        F.when(F.col("qty_n") > 0, rnd("qty_sum")).alias("total_units"),
        F.col("invoices").alias("unique_invoices"),
        F.col("customers").alias("unique_customers"),
        F.col("products").alias("unique_products"),
        "gross_margin",
    )
    return to_long(wide, ["total_revenue", "avg_transaction_value", "transaction_count", "total_units",
                          "unique_invoices", "unique_customers", "unique_products", "gross_margin"])


def kpis_wholesale_sales(lines: DataFrame, customer_top3: DataFrame) -> DataFrame:
    b = sales_base(lines).join(customer_top3.select(KEY, F.col("top3_pct").alias("customer_concentration")),
                               KEY, "left")
    wide = b.select(
        KEY,
        rnd(_zero_if_null(F.col("rev_sum"))).alias("total_revenue"),
        rnd(_zero_if_null(F.col("rev_avg"))).alias("avg_transaction_value"),
        F.col("rev_n").alias("transaction_count"),
        rnd(_zero_if_null(F.col("qty_sum"))).alias("units_sold"),
        F.col("customers").alias("unique_customers"),
        F.col("products").alias("unique_products"),
        F.col("invoices").alias("unique_invoices"),
        "customer_concentration",
    )
    return to_long(wide, ["total_revenue", "avg_transaction_value", "transaction_count", "units_sold",
                          "unique_customers", "unique_products", "unique_invoices", "customer_concentration"])


def kpis_retail_sales(lines: DataFrame) -> DataFrame:
    b = sales_base(lines)
    wide = b.select(
        KEY,
        rnd(_zero_if_null(F.col("rev_sum"))).alias("total_revenue"),
        rnd(_zero_if_null(F.col("rev_avg"))).alias("avg_basket_value"),
        F.col("rev_n").alias("transaction_count"),
        rnd(_zero_if_null(F.col("qty_sum"))).alias("units_sold"),
        F.col("products").alias("unique_products"),
        F.col("categories").alias("unique_categories"),
        F.col("invoices").alias("unique_transactions"),
    )
    return to_long(wide, ["total_revenue", "avg_basket_value", "transaction_count", "units_sold",
                          "unique_products", "unique_categories", "unique_transactions"])


def kpis_restaurant_sales(lines: DataFrame, peak: DataFrame) -> DataFrame:
    b = sales_base(lines).join(peak.select(KEY, F.col("peak_value").alias("peak_day_revenue")), KEY, "left")
    wide = b.select(
        KEY,
        rnd("rev_sum").alias("total_revenue"),
        F.col("rev_n").alias("order_count"),
        rnd(_zero_if_null(F.col("rev_avg"))).alias("avg_order_value"),
        F.col("invoices").alias("unique_orders"),
        F.col("products").alias("unique_menu_items"),
        F.col("categories").alias("unique_categories"),
        rnd(_zero_if_null(F.col("qty_sum"))).alias("total_items_sold"),
        "peak_day_revenue",
    )
    return to_long(wide, ["total_revenue", "order_count", "avg_order_value", "unique_orders",
                          "unique_menu_items", "unique_categories", "total_items_sold", "peak_day_revenue"])


def kpis_purchases(purchases: DataFrame) -> DataFrame:
    """purchases carries a ``vertical`` column; wholesale gets the longer set."""
    b = purchases.groupBy(KEY, "vertical").agg(
        F.count_distinct("supplier").alias("unique_suppliers"),
        dsum("total_cost").alias("cost_sum"),
        F.count_distinct("product").alias("products"),
        F.avg(F.col("total_cost").cast("decimal(30,6)")).alias("cost_avg"),
        F.count("total_cost").alias("cost_n"),
    )
    ws = F.col("vertical") == "wholesale"
    wide = b.select(
        KEY,
        F.col("unique_suppliers"),
        rnd(_zero_if_null(F.col("cost_sum"))).alias("total_purchases"),
        F.when(ws, F.col("products")).alias("unique_products"),
        F.when(ws, rnd("cost_avg")).alias("avg_purchase_value"),
        F.when(ws, F.col("cost_n")).alias("transaction_count"),
    )
    return to_long(wide, ["unique_suppliers", "total_purchases", "unique_products",
                          "avg_purchase_value", "transaction_count"])


def kpis_inventory(stock: DataFrame, low: DataFrame, low_vs_mean: DataFrame, excess: DataFrame) -> DataFrame:
    """stock carries ``vertical``; low/excess are the flagged rows of the stock queries."""
    low_n = low.unionByName(low_vs_mean).groupBy(KEY).agg(F.count(F.lit(1)).alias("low_n"))
    excess_n = excess.groupBy(KEY).agg(F.count(F.lit(1)).alias("excess_n"))
    b = stock.groupBy(KEY, "vertical").agg(
        dsum("stock_level").alias("stock_sum"),
        F.count_distinct("product").alias("products"),
        F.avg(F.col("stock_level").cast("decimal(30,6)")).alias("stock_avg"),
        F.count("stock_level").alias("stock_n"),
    )
    b = b.join(low_n, KEY, "left").join(excess_n, KEY, "left")
    v = F.col("vertical")
    low_count = F.coalesce(F.col("low_n"), F.lit(0))
    wide = b.select(
        KEY,
        rnd(_zero_if_null(F.col("stock_sum"))).alias("total_stock"),
        F.when(v != "restaurant", F.col("products")).alias("unique_products"),
        F.when(v == "restaurant", F.col("products")).alias("unique_items"),
        F.when(v == "wholesale", rnd("stock_avg")).alias("avg_stock_per_product"),
        F.when((v == "wholesale") | (v == "retail") | ((v == "restaurant") & (F.col("stock_n") > 0)),
               low_count).alias("low_stock_count"),
        F.when(v == "retail", F.coalesce(F.col("excess_n"), F.lit(0))).alias("excess_stock_count"),
    )
    return to_long(wide, ["total_stock", "unique_products", "unique_items", "avg_stock_per_product",
                          "low_stock_count", "excess_stock_count"])
