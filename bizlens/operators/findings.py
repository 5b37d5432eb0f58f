"""Rule-based business findings over the metric tables.

Each rule is a filter on a per-upload metric table that emits rows of one shape:
(upload_id, rule, severity, subject, value).  ``describe`` adds the finding type, a
title, an explanation and a recommended action; ``merge_findings`` ranks them per
business (earlier uploads first, then rule order) and keeps one finding per title.
All inputs are per-upload aggregates, so these jobs are small whatever the ledger size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.operators.profit import LOW_MARGIN_THRESHOLDS, threshold_column

KEY = "upload_id"
FINDING_COLUMNS = [KEY, "rule", "severity", "subject", "value"]
SEVERITY_ORDER = ["critical", "high", "medium", "low", "info"]

# rule -> (finding type, order of the rule within an upload's findings)
RULES = {
    "low_margin": ("margin", 1), "gross_margin": ("margin", 2), "negative_margin": ("margin", 3),
    "top_product_share": ("product", 4), "best_seller": ("product", 5), "weak_item": ("product", 6),
    "weak_product": ("product", 7), "customer_concentration": ("customer", 8),
    "customer_dominance": ("customer", 9), "declining": ("trend", 10), "growing": ("trend", 11),
    "mom_change": ("trend", 12), "surge": ("anomaly", 13), "drop": ("anomaly", 14),
    "low_stock": ("inventory", 15), "excess_stock": ("inventory", 16), "inventory_summary": ("inventory", 17),
    "supplier_concentration": ("supplier", 18), "revenue_summary": ("sales", 0), "peak_weekday": ("sales", 19),
    "concentration_anomaly": ("product", 20), "product_concentration": ("product", 18), "skipped": ("quality", 21),
}


def _row(df: DataFrame, rule, severity, subject, value) -> DataFrame:
    def lit(x):
        return F.lit(x) if not hasattr(x, "alias") else x
    return df.select(KEY, lit(rule).alias("rule"), lit(severity).alias("severity"),
                     (F.lit(None).cast("string") if subject is None else lit(subject)).cast("string").alias("subject"),
                     lit(value).cast("double").alias("value"))


def margin_findings(profit: DataFrame, margins: DataFrame, verticals: DataFrame) -> DataFrame:
    p = profit.where(F.col("gross_margin_pct").isNotNull()).join(verticals.select(KEY, "vertical"), KEY)
    m = F.col("gross_margin_pct")
    low = m < threshold_column()
    rule = F.when(low, "low_margin").otherwise("gross_margin")
    sev = F.when(low & (F.col("vertical") == "wholesale"), "high").when(low, "medium").otherwise("info")
    a = _row(p, rule, sev, None, m)
    n = F.col("negative_margin_count")
    b = _row(margins.where(n > 0), "negative_margin", F.when(n > 5, "high").otherwise("medium"), None, n)
    return a.unionByName(b)


def _top_and_last(shares: DataFrame) -> DataFrame:
    g = shares.groupBy(KEY).agg(
        F.max_by("product", "rank").alias("last_name"), F.max_by("pct", "rank").alias("last_pct"),
        F.max("rank").alias("ranks"), F.min_by("product", "rank").alias("top_name"),
        F.min_by("pct", "rank").alias("top_pct"))
    return g


def product_findings(shares: DataFrame, verticals: DataFrame) -> DataFrame:
    t = _top_and_last(shares).join(verticals.select(KEY, "vertical"), KEY)
    v, top, last = F.col("vertical"), F.col("top_pct"), F.col("last_pct")
    has_last = F.col("ranks") >= 5
    wholesale = _row(t.where((v == "wholesale") & (top >= 20)), "top_product_share",
                     F.when(top >= 30, "medium").otherwise("low"), F.col("top_name"), top)
    best = _row(t.where(v.isin("retail", "restaurant") & (top >= 15)), "best_seller",
                F.when(v == "retail", "low").otherwise("info"), F.col("top_name"), top)
    weak_item_cond = (v == "restaurant") & has_last & (last < 3)
    weak_item = _row(t.where(weak_item_cond), "weak_item", "low", F.col("last_name"), last)
    best_title = F.when(v == "retail", F.concat(F.lit("Best seller: "), F.col("top_name"))).otherwise(
        F.concat(F.lit("Best-selling item: "), F.col("top_name")))
    named_by_best = v.isin("retail", "restaurant") & (top >= 15) & best_title.contains(F.col("last_name"))
    weak = _row(t.where(has_last & (last < 5) & ~named_by_best & ~weak_item_cond), "weak_product", "low",
                F.col("last_name"), last)
    return wholesale.unionByName(best).unionByName(weak_item).unionByName(weak)


def customer_findings(conc: DataFrame) -> DataFrame:
    top3 = conc.where(F.col("rank") <= 3)
    g = top3.groupBy(KEY).agg(
        F.first("top3_pct").alias("top3_pct"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", "customer"))),
                                 lambda x: x["customer"]), ", ").alias("names"))
    t3 = F.col("top3_pct")
    a = _row(g.where(t3.isNotNull() & (t3 >= 40)), "customer_concentration",
             F.when(t3 >= 60, "high").otherwise("medium"), F.col("names"), t3)
    w = Window.partitionBy(KEY).orderBy("rank")
    d = top3.where(F.col("pct") >= 25).withColumn("rn", F.row_number().over(w)).where("rn = 1")
    b = _row(d, "customer_dominance", F.when(F.col("pct") >= 35, "high").otherwise("medium"),
             F.col("customer"), F.col("pct"))
    return a.unionByName(b)


def trend_findings(slope: DataFrame, mom: DataFrame, anomalies: DataFrame) -> DataFrame:
    d = _row(slope.where(F.col("direction") == "decreasing"), "declining", "medium", None, F.col("slope"))
    g = _row(slope.where(F.col("direction") == "increasing"), "growing", "info", None, F.col("slope"))
    m = _row(mom.where(F.abs("change_pct") > 20), "mom_change", "medium", F.col("latest_month"), F.col("change_pct"))
    a = _row(anomalies, F.col("direction"), "medium", F.col("period"), F.col("change_pct"))
    return d.unionByName(g).unionByName(m).unionByName(a)


def stock_findings(low: DataFrame, low_vs_mean: DataFrame, excess: DataFrame,
                   stock_kpis: DataFrame, verticals: DataFrame, stock_uploads: DataFrame) -> DataFrame:
    w = Window.partitionBy(KEY).orderBy("count_id")
    lows = low.unionByName(low_vs_mean).withColumn("rank", F.row_number().over(w)).where("rank <= 5")
    a = lows.select(KEY, F.lit("low_stock").alias("rule"), "rank", F.lit("medium").alias("severity"),
                    F.col("product").alias("subject"), F.col("stock_level").alias("value"))
    ex = excess.withColumn("rank", F.row_number().over(w)).where("rank <= 3")
    b = ex.select(KEY, F.lit("excess_stock").alias("rule"), "rank", F.lit("low").alias("severity"),
                  F.col("product").alias("subject"), F.col("stock_level").alias("value"))
    ws = (stock_uploads.join(verticals.where(F.col("vertical") == "wholesale").select(KEY), KEY)
          .join(low.unionByName(low_vs_mean).select(KEY).distinct(), KEY, "left_anti"))
    total = stock_kpis.where(F.col("metric") == "total_stock").select(KEY, "value")
    c = ws.join(total, KEY, "left").select(KEY, F.lit("inventory_summary").alias("rule"), F.lit(1).alias("rank"),
                                           F.lit("info").alias("severity"), F.lit(None).cast("string").alias("subject"),
                                           "value")
    return a.unionByName(b).unionByName(c).withColumn("rank", F.col("rank").cast("int"))


def purchase_findings(shares: DataFrame) -> DataFrame:
    """shares: purchase_shares of wholesale uploads."""
    top3 = shares.where(F.col("rank") <= 3)
    g = top3.groupBy(KEY).agg(
        F.first("top3_pct").alias("top3_pct"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", "supplier"))),
                                 lambda x: x["supplier"]), ", ").alias("names"))
    t3 = F.col("top3_pct")
    return _row(g.where(t3.isNotNull() & (t3 >= 40)), "supplier_concentration",
                F.when(t3 >= 60, "high").otherwise("medium"), F.col("names"), t3)


def info_findings(vertical_kpis: DataFrame, peak_wd: DataFrame) -> DataFrame:
    rev = vertical_kpis.where(F.col("metric") == "total_revenue")
    a = _row(rev, "revenue_summary", "info", None, F.col("value"))
    b = _row(peak_wd, "peak_weekday", "info", F.col("peak_weekday"), F.col("peak_value"))
    return a.unionByName(b)


def concentration_findings(risks: DataFrame, described: DataFrame) -> DataFrame:
    """Products with a risky share of revenue that no title of the upload's other findings names."""
    told = described.select(KEY, "title").alias("told")
    new = risks.alias("risk").join(told, (F.col(f"risk.{KEY}") == F.col(f"told.{KEY}")) & F.col("title").contains(F.col("product")), "left_anti")
    return _row(new, "concentration_anomaly", F.when(F.col("risk") == "high", "high").otherwise("medium"), F.col("product"), F.col("pct"))


# --- presentation: type, title, explanation, action --------------------------------------

def _fmt(template: str, *cols) -> F.Column:
    return F.format_string(template, *cols)


def describe(findings: DataFrame) -> DataFrame:
    """Add finding type, rule order, title, explanation and recommended action.
    findings needs columns upload_id, rule, severity, subject, value and vertical."""
    about_item = F.col("rule").isin("low_stock", "excess_stock")
    findings = findings.withColumn("subject", F.when(about_item, F.coalesce("subject", F.lit("unnamed item"))).otherwise(F.col("subject")))
    r, s, v = F.col("rule"), F.col("subject"), F.col("value")
    thr = threshold_column()
    type_map = F.create_map(*[x for k, (t, _) in RULES.items() for x in (F.lit(k), F.lit(t))])
    ord_map = F.create_map(*[x for k, (_, o) in RULES.items() for x in (F.lit(k), F.lit(o))])
    title = (
        F.when(r == "low_margin", _fmt("Low gross margin: %.1f%%", v))
        .when(r == "gross_margin", _fmt("Gross margin is %.1f%%", v))
        .when(r == "negative_margin", _fmt("%d lines sold below cost", v.cast("long")))
        .when(r == "top_product_share", _fmt("Top product %s brings %.1f%% of revenue", s, v))
        .when((r == "best_seller") & (F.col("vertical") == "retail"), F.concat(F.lit("Best seller: "), s))
        .when(r == "best_seller", F.concat(F.lit("Best-selling item: "), s))
        .when(r == "weak_item", F.concat(F.lit("Weak menu item: "), s))
        .when(r == "weak_product", F.concat(F.lit("Weak product: "), s))
        .when(r == "customer_concentration", _fmt("Top 3 customers bring %.1f%% of revenue", v))
        .when(r == "customer_dominance", _fmt("Customer %s brings %.1f%% of revenue", s, v))
        .when(r == "declining", F.lit("Revenue is declining"))
        .when(r == "growing", F.lit("Revenue is growing"))
        .when(r == "mom_change", _fmt("Revenue changed %.1f%% in %s", v, s))
        .when(r == "surge", _fmt("Revenue surge in %s", s))
        .when(r == "drop", _fmt("Revenue drop in %s", s))
        .when(r == "low_stock", F.concat(F.lit("Low stock: "), s))
        .when(r == "excess_stock", F.concat(F.lit("Excess stock: "), s))
        .when(r == "inventory_summary", F.lit("No items below reorder level"))
        .when(r == "supplier_concentration", _fmt("Top 3 suppliers take %.1f%% of purchase spend", v))
        .when(r == "product_concentration", _fmt("Top 3 products take %.1f%% of purchase spend", v))
        .when(r == "skipped", _fmt("Not analysed: %s", s))
        .when(r == "revenue_summary", _fmt("Total revenue %,.2f", v))
        .when(r == "peak_weekday", F.concat(F.lit("Busiest day: "), s))
        .when(r == "concentration_anomaly", _fmt("Revenue depends on %s (%.1f%%)", s, v))
    )
    explanation = (
        F.when(r == "low_margin", _fmt("Gross margin of %.1f%% is below the %.0f%% expected for this business type.", v, thr))
        .when(r == "gross_margin", _fmt("Revenue minus cost leaves a gross margin of %.1f%%.", v))
        .when(r == "negative_margin", _fmt("%d sale lines have a cost above their revenue.", v.cast("long")))
        .when(r.isin("top_product_share", "best_seller", "concentration_anomaly"), _fmt("%s accounts for %.1f%% of revenue.", s, v))
        .when(r.isin("weak_item", "weak_product"), _fmt("%s has only %.1f%% of revenue among the top ten.", s, v))
        .when(r == "customer_concentration", _fmt("%s together account for %.1f%% of revenue.", s, v))
        .when(r == "customer_dominance", _fmt("A single customer, %s, accounts for %.1f%% of revenue.", s, v))
        .when(r.isin("declining", "growing"), _fmt("Daily revenue changes by %.2f per day on average.", v))
        .when(r == "mom_change", _fmt("Revenue in %s changed by %.1f%% against the previous month.", s, v))
        .when(r.isin("surge", "drop"), _fmt("Revenue in %s moved %.1f%% from the month before.", s, v))
        .when(r == "low_stock", _fmt("%s has %.2f units left, at or below its reorder level.", s, v))
        .when(r == "excess_stock", _fmt("%s holds %.2f units, more than three times the average.", s, v))
        .when(r == "inventory_summary", _fmt("Total stock on hand is %.2f units.", v))
        .when(r.isin("supplier_concentration", "product_concentration"), _fmt("%s take %.1f%% of purchase spend.", s, v))
        .when(r == "skipped", _fmt("Sheets of this kind (%s) lack the columns that an analysis needs.", s))
        .when(r == "revenue_summary", _fmt("Sales in this file total %,.2f.", v))
        .when(r == "peak_weekday", _fmt("%s is the strongest day with %,.2f in sales.", s, v))
    )
    action = (
        F.when(r == "low_margin", F.lit("Review prices and supplier costs of the lowest-margin products."))
        .when(r == "negative_margin", F.lit("Check the prices and cost records of lines sold at a loss."))
        .when(r.isin("top_product_share", "concentration_anomaly"), F.lit("Broaden sales beyond the leading product."))
        .when(r.isin("weak_item", "weak_product"), F.lit("Review promotion, pricing or listing of this item."))
        .when(r.isin("customer_concentration", "customer_dominance"),
              F.lit("Win more customers to reduce dependence on a few accounts."))
        .when(r == "declining", F.lit("Find which products or customers drive the decline."))
        .when(r.isin("mom_change", "drop"), F.lit("Investigate what changed in that month."))
        .when(r == "low_stock", F.lit("Reorder this item soon."))
        .when(r == "excess_stock", F.lit("Reduce purchasing or promote this item."))
        .when(r == "supplier_concentration", F.lit("Qualify additional suppliers for key products."))
    )
    return findings.select(
        "*", F.element_at(type_map, r).alias("type"), F.element_at(ord_map, r).alias("rule_ord"),
        title.alias("title"), explanation.alias("explanation"), action.alias("action"))


def merge_findings(described: DataFrame, uploads: DataFrame) -> DataFrame:
    """One finding per (business, title): the earliest upload, then the earliest rule."""
    up = uploads.select(KEY, "business_id", "uploaded_at")
    j = described.join(up, KEY)
    w = Window.partitionBy("business_id", "title").orderBy("uploaded_at", KEY, "rule_ord", F.col("value").desc_nulls_last())
    return j.withColumn("rn", F.row_number().over(w)).where("rn = 1").drop("rn")


def severity_rank(c: str = "severity") -> F.Column:
    m = F.create_map(*[x for i, s in enumerate(SEVERITY_ORDER) for x in (F.lit(s), F.lit(i))])
    return F.element_at(m, F.col(c))


def findings_by_severity(merged: DataFrame) -> DataFrame:
    """Report order per business: critical, high, medium, low, info; stable within a
    severity (upload order, then rule order, then the rule's own ranking)."""
    w = Window.partitionBy("business_id").orderBy(severity_rank(), "uploaded_at", KEY, "rule_ord", "rank", "title")
    out = merged.withColumn("position", F.row_number().over(w))
    return out.select("business_id", "position", KEY, "type", "rule", "severity", "subject", "value",
                      "title", "explanation", "action")


def finding_counts(merged: DataFrame) -> DataFrame:
    """Per business: findings in all, critical and high ones, and the uploads they come from."""
    return merged.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("severity") == "critical").alias("critical"),
        F.count_if(F.col("severity") == "high").alias("high"), F.count_distinct(KEY).alias("sources"))


def immediate_actions(ordered: DataFrame, limit: int = 8) -> DataFrame:
    """Up to ``limit`` numbered actions per business, most severe first."""
    a = ordered.where(F.col("action").isNotNull())
    w = Window.partitionBy("business_id").orderBy("position")
    a = a.withColumn("number", F.row_number().over(w)).where(F.col("number") <= limit)
    return a.select("business_id", F.col("number").cast("int"), "severity", "title", "action", KEY, "rule")


__all__ = ["LOW_MARGIN_THRESHOLDS"]
