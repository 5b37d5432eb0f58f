"""Views of a whole business: all its uploads pooled.

Inputs carry ``business_id``.  Names that differ only in case are one name here, because a
business's files seldom agree on spelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.functions.money import dec, dsum, pct, rnd
from bizlens.operators.profit import profitability
from bizlens.operators.shares import top3_concentration

KEY = "business_id"


def of_businesses(rows: DataFrame, uploads: DataFrame) -> DataFrame:
    """``rows`` with the business of their upload; rows without one are left out."""
    return rows.join(uploads.where(F.col(KEY).isNotNull()).select("upload_id", KEY), "upload_id")


def customer_accounts(lines: DataFrame) -> DataFrame:
    """One row per customer, named by the spelling on most lines.

    Lines are first added up per spelling, so a customer on a third of all lines is a few rows
    when its spellings meet."""
    spelt = lines.where(F.col("customer").isNotNull()).groupBy(KEY, "customer").agg(
        F.count(F.lit(1)).alias("lines"), dsum("revenue").alias("revenue"),
        F.min("sold_at").alias("first"), F.max("sold_at").alias("last"))
    usual = F.min_by("customer", F.struct(-F.col("lines"), "customer"))
    accounts = spelt.groupBy(KEY, F.lower("customer").alias("account")).agg(
        usual.alias("customer"), F.count(F.lit(1)).alias("spellings"), F.sum("lines").alias("lines"),
        F.sum("revenue").alias("revenue"), F.min("first").alias("first"), F.max("last").alias("last"))
    return accounts.select(KEY, "customer", "spellings", "lines", rnd("revenue").alias("revenue"),
                           F.to_date("first").alias("first_sale"), F.to_date("last").alias("last_sale"))


def bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products that share an invoice, with their lift over chance.

    Baskets meet themselves in an equi-join on the invoice, which adaptive execution can split;
    no basket is gathered into one value."""
    basket = ["upload_id", "invoice_id"]
    items = lines.where(F.col("invoice_id").isNotNull() & F.col("product").isNotNull()) \
        .select(KEY, *basket, F.lower("product").alias("product")).distinct()
    baskets = items.select(KEY, *basket).distinct().groupBy(KEY).agg(F.count(F.lit(1)).alias("baskets"))
    held = items.groupBy(KEY, "product").agg(F.count(F.lit(1)).alias("n"))
    pairs = items.withColumnRenamed("product", "product_a") \
        .join(items.select(*basket, F.col("product").alias("product_b")), basket).where("product_a < product_b") \
        .groupBy(KEY, "product_a", "product_b").agg(F.count(F.lit(1)).alias("together"))
    found = pairs.join(held.select(KEY, F.col("product").alias("product_a"), F.col("n").alias("baskets_a")), [KEY, "product_a"]) \
        .join(held.select(KEY, F.col("product").alias("product_b"), F.col("n").alias("baskets_b")), [KEY, "product_b"]).join(baskets, KEY)
    lift = F.col("together").cast("double") * F.col("baskets") / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return found.select(KEY, "product_a", "product_b", "together", "baskets_a", "baskets_b", "baskets", lift.alias("lift"))


def stock_cover(lines: DataFrame, counts: DataFrame, days: int = 90) -> DataFrame:
    """Days that the latest counted stock of each product lasts at the pace of the last ``days``
    days of sales.  The days end with the business's last sale of anything."""
    latest = F.max_by("stock_level", F.struct("counted_at", "count_id"))
    stock = counts.where(F.col("product").isNotNull() & F.col("stock_level").isNotNull()) \
        .groupBy(KEY, F.lower("product").alias("product")).agg(latest.alias("stock"))
    daily = lines.where(F.col("sold_at").isNotNull()) \
        .groupBy(KEY, F.lower("product").alias("product"), F.to_date("sold_at").alias("day")).agg(dsum("quantity").alias("units"))
    last = daily.groupBy(KEY).agg(F.max("day").alias("last"))
    recent = daily.where(F.col("product").isNotNull()).join(last, KEY).where(F.col("day") > F.date_sub("last", days)) \
        .groupBy(KEY, "product").agg(F.sum("units").alias("units"))
    units = F.coalesce("units", F.lit(0))
    cover = F.when(units > 0, rnd(dec("stock") * F.lit(days) / F.col("units").cast("decimal(30,6)"), 1))
    return stock.join(recent, [KEY, "product"], "left").select(
        KEY, "product", "stock", units.cast("double").alias("units"), cover.alias("cover_days"))


def peer_metrics(lines: DataFrame) -> DataFrame:
    """(business_id, metric, value): gross margin, share of the top three products and share of
    loss-making lines, in percent; undefined metrics have no row."""
    pooled = lines.drop("upload_id").withColumnRenamed(KEY, "upload_id")
    known = F.col("revenue").isNotNull() & F.col("cost").isNotNull()
    losses = pooled.where(known).groupBy("upload_id").agg(F.count_if(dec("cost") > dec("revenue")).alias("n"), F.count(F.lit(1)).alias("of"))
    found = {
        "gross_margin_pct": (profitability(pooled), F.col("gross_margin_pct")),
        "top3_pct": (top3_concentration(pooled), F.col("top3_pct")),
        "loss_line_pct": (losses, pct("n", "of")),
    }
    rows = None
    for metric, (frame, value) in found.items():
        part = frame.select(F.col("upload_id").alias(KEY), F.lit(metric).alias("metric"), value.alias("value")).where("value is not null")
        rows = part if rows is None else rows.unionByName(part)
    return rows


def peer_benchmark(metrics: DataFrame, businesses: DataFrame) -> DataFrame:
    """Every metric beside the median of the business's vertical and its standing there: the
    percentage of the other peers with a lower value.

    Values have one decimal, so peers are counted per value first: the ranking sees as many rows
    as there are different values, not businesses."""
    group = ["vertical", "metric"]
    placed = metrics.join(businesses.select(KEY, "vertical"), KEY)
    values = placed.groupBy(*group, "value").agg(F.count(F.lit(1)).alias("n"))
    below = Window.partitionBy(*group).orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    lower = values.select(*group, "value", F.coalesce(F.sum("n").over(below), F.lit(0)).alias("lower"))
    peers = values.groupBy(*group).agg(F.sum("n").alias("peers"), F.percentile("value", F.lit(0.5), F.col("n")).alias("median"))
    standing = F.when(F.col("peers") > 1, pct("lower", F.col("peers") - 1))
    return placed.join(lower, [*group, "value"]).join(peers, group) \
        .select(KEY, "vertical", "metric", "value", "peers", "median", standing.alias("standing"))
