"""Jobs over the typed ledgers (sales, purchases, stock counts).

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the parquet tables, and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.operators import anomalies as an
from bizlens.operators import businesses as bs
from bizlens.operators import findings as fd
from bizlens.operators import forecast as fc
from bizlens.operators import kpis as kp
from bizlens.operators import profit as pf
from bizlens.operators import quality as qa
from bizlens.operators import shares as sh
from bizlens.operators import stock as st
from bizlens.operators import timeseries as ts
from bizlens.operators.ledger import normalise_columns, restrict_to_vertical
from bizlens.plans.context import Ledgers
from bizlens.session import landed


# --- inputs ---------------------------------------------------------------------------

def _L(spark_or_ledgers, data_dir=None) -> Ledgers:
    if isinstance(spark_or_ledgers, Ledgers):
        return spark_or_ledgers
    return Ledgers(spark_or_ledgers, data_dir)


def sales(spark, data_dir=None) -> DataFrame:
    return _L(spark, data_dir).sales


def purchases(spark, data_dir=None) -> DataFrame:
    return _L(spark, data_dir).purchases


def stock(spark, data_dir=None) -> DataFrame:
    return _L(spark, data_dir).stock


def verticals(spark, data_dir=None) -> DataFrame:
    return _L(spark, data_dir).verticals


def sales_of(spark, data_dir, *names: str) -> DataFrame:
    return _L(spark, data_dir).sales_of(*names)


def stock_with_vertical(spark, data_dir=None) -> DataFrame:
    return _L(spark, data_dir).stock_v


def purchases_with_vertical(spark, data_dir=None) -> DataFrame:
    return _L(spark, data_dir).purchases_v


# --- time series ----------------------------------------------------------------------

def daily_totals(spark, data_dir=None):
    return ts.daily_totals(sales(spark, data_dir))


def weekly_totals(spark, data_dir=None):
    return ts.weekly_totals(sales(spark, data_dir))


def monthly_totals(spark, data_dir=None):
    return ts.monthly_totals(sales(spark, data_dir))


def mom_change(spark, data_dir=None):
    return ts.mom_change(sales(spark, data_dir))


def trend_slope(spark, data_dir=None):
    return ts.trend_slope(sales(spark, data_dir))


def peak_day(spark, data_dir=None):
    return ts.peak_day(sales(spark, data_dir))


def average_daily_total(spark, data_dir=None):
    return ts.average_daily_total(sales(spark, data_dir))


def weekday_totals(spark, data_dir=None):
    return ts.weekday_totals(sales_of(spark, data_dir, "restaurant"))


def peak_weekday(spark, data_dir=None):
    return ts.peak_weekday(sales_of(spark, data_dir, "restaurant"))


def purchase_trend(spark, data_dir=None):
    return ts.purchase_trend(purchases(spark, data_dir))


def monthly_change_table(spark, data_dir=None):
    return ts.monthly_change_table(sales(spark, data_dir))


def last_30_days(spark, data_dir=None):
    return ts.last_30_days(sales(spark, data_dir))


def trend_anomalies(spark, data_dir=None):
    return ts.trend_anomalies(sales(spark, data_dir))


def product_decline(spark, data_dir=None):
    return ts.product_decline(sales(spark, data_dir))


# --- shares and concentration ---------------------------------------------------------

def top_n_share(spark, data_dir=None):
    return sh.top_n_share(sales(spark, data_dir))


def top3_concentration(spark, data_dir=None):
    return sh.top3_concentration(sales(spark, data_dir))


def hhi_concentration(spark, data_dir=None):
    return sh.hhi_concentration(sales(spark, data_dir))


def category_totals(spark, data_dir=None):
    return sh.category_totals(sales_of(spark, data_dir, "retail", "restaurant"))


def customer_concentration(spark, data_dir=None):
    return sh.customer_concentration(sales_of(spark, data_dir, "wholesale"))


def purchase_shares(spark, data_dir=None):
    return sh.purchase_shares(purchases(spark, data_dir))


def top5_plus_others(spark, data_dir=None):
    return sh.top5_plus_others(sales(spark, data_dir))


def top8_items(spark, data_dir=None):
    return sh.top8_items(sales(spark, data_dir))


def rank_table(spark, data_dir=None):
    return sh.rank_table(sales(spark, data_dir))


def concentration_risk(spark, data_dir=None):
    return sh.concentration_risk(sales(spark, data_dir))


def supplier_concentration_kpi(spark, data_dir=None):
    """Headline KPI per purchase upload: share of spend taken by the three largest
    suppliers (null with fewer than three), with the supplier count and HHI level."""
    p = purchases(spark, data_dir)
    g = sh.group_totals(p, "supplier", "total_cost")
    top3 = sh.top3_share(g, "supplier")
    t = F.col("total").cast("double")
    h = g.groupBy("upload_id").agg(F.sum(t * t).alias("sq"), F.sum("total").alias("grand"),
                                   F.count(F.lit(1)).alias("suppliers"))
    h = h.select("upload_id", "suppliers",
                 F.when(F.col("grand") != 0, F.round(F.col("sq") / F.pow(F.col("grand").cast("double"), 2), 4))
                 .alias("supplier_hhi"))
    return top3.join(h, "upload_id").select(
        "upload_id", F.lit("supplier_concentration").alias("metric"),
        F.col("top3_pct").alias("value"), "suppliers", "supplier_hhi")


# --- KPIs -----------------------------------------------------------------------------

def profitability(spark, data_dir=None):
    return pf.profitability(sales(spark, data_dir))


def unit_cost_profitability(spark, data_dir=None):
    return pf.unit_cost_profitability(sales(spark, data_dir))


def record_margin(spark, data_dir=None):
    return pf.record_margin(sales(spark, data_dir))


def kpis_generic(spark, data_dir=None):
    lines = sales(spark, data_dir)
    return kp.kpis_generic(lines, pf.profitability(lines))


def kpis_wholesale_sales(spark, data_dir=None):
    lines = sales_of(spark, data_dir, "wholesale")
    conc = sh.top3_share(sh.group_totals(lines, "customer", "revenue", null_value_as_zero=True), "customer")
    return kp.kpis_wholesale_sales(lines, conc)


def kpis_retail_sales(spark, data_dir=None):
    return kp.kpis_retail_sales(sales_of(spark, data_dir, "retail"))


def kpis_restaurant_sales(spark, data_dir=None):
    lines = sales_of(spark, data_dir, "restaurant")
    return kp.kpis_restaurant_sales(lines, ts.peak_day(lines))


def vertical_sales_kpis(spark, data_dir=None):
    spark = _L(spark, data_dir)
    return (kpis_wholesale_sales(spark, data_dir)
            .unionByName(kpis_retail_sales(spark, data_dir))
            .unionByName(kpis_restaurant_sales(spark, data_dir)))


def kpis_purchases(spark, data_dir=None):
    return kp.kpis_purchases(purchases_with_vertical(spark, data_dir))


def _stock_flags(spark, data_dir=None):
    s = stock_with_vertical(spark, data_dir)
    return s, st.low_stock(s), st.low_stock_vs_mean(s), st.excess_stock(s)


def kpis_inventory(spark, data_dir=None):
    s, low, lvm, ex = _stock_flags(spark, data_dir)
    return kp.kpis_inventory(s, low, lvm, ex)


def combined_profitability(spark, data_dir=None):
    s = sales(spark, data_dir)
    sk = s.groupBy("upload_id").agg(F.round(F.sum(F.col("revenue").cast("decimal(30,6)")), 2).alias("total_revenue"))
    sk = sk.where(F.col("total_revenue").isNotNull())
    p = purchases(spark, data_dir)
    pk = p.groupBy("upload_id").agg(
        F.round(F.coalesce(F.sum(F.col("total_cost").cast("decimal(30,6)")), F.lit(0)), 2).alias("total_purchases"))
    return pf.combined_profitability(sk, pk, _L(spark, data_dir).uploads)


def margin_band(spark, data_dir=None):
    return pf.margin_band(profitability(spark, data_dir))


def low_margin_products(spark, data_dir=None):
    return pf.low_margin_products(sales_of(spark, data_dir, "wholesale", "retail", "restaurant"))


def category_margin_gap(spark, data_dir=None):
    return pf.category_margin_gap(sales(spark, data_dir))


def fast_slow_movers(spark, data_dir=None, k: int = 5):
    """Retail products by units sold per upload: the k fastest and the k slowest movers
    (units descending / ascending, name ascending on ties), each with its share of units.
    Products with no known quantity are left out."""
    from pyspark.sql import Window
    lines = sales_of(spark, data_dir, "retail").where(F.col("product").isNotNull() & F.col("quantity").isNotNull())
    g = lines.groupBy("upload_id", "product").agg(F.sum(F.col("quantity").cast("decimal(30,6)")).alias("units"))
    tot = g.groupBy("upload_id").agg(F.sum("units").alias("all_units"), F.count(F.lit(1)).alias("products"))
    fast = g.withColumn("rank", F.row_number().over(
        Window.partitionBy("upload_id").orderBy(F.col("units").desc(), "product"))).where(F.col("rank") <= k)
    slow = g.withColumn("rank", F.row_number().over(
        Window.partitionBy("upload_id").orderBy(F.col("units").asc(), "product"))).where(F.col("rank") <= k)
    both = fast.withColumn("speed", F.lit("fast")).unionByName(slow.withColumn("speed", F.lit("slow")))
    both = both.join(tot, "upload_id")
    from bizlens.functions.money import pct, rnd
    return both.select("upload_id", "speed", F.col("rank").cast("int"), "product", rnd("units").alias("units"),
                       pct("units", "all_units").alias("units_pct"), F.col("products").cast("long"))


def inventory_turnover(spark, data_dir=None):
    """Per business: cost of goods sold over the average stock value held.

    Cost of sales = sum of line cost (else unit_cost x quantity) over the business's
    sales lines; stock value = sum of stock_level x unit_cost of each stock-count upload,
    averaged over the business's stock-count uploads.  Turnover is null without stock
    value."""
    s = sales(spark, data_dir)
    line_cost = F.coalesce(F.col("cost").cast("decimal(30,6)"),
                           F.col("unit_cost").cast("decimal(30,6)") * F.col("quantity").cast("decimal(30,6)"))
    cogs = s.groupBy("upload_id").agg(F.sum(line_cost).alias("cogs"))
    stk = stock(spark, data_dir)
    val = stk.groupBy("upload_id").agg(F.sum(F.col("stock_level").cast("decimal(30,6)")
                                             * F.col("unit_cost").cast("decimal(30,6)")).alias("stock_value"))
    up = _L(spark, data_dir).uploads.select("upload_id", "business_id")
    c = cogs.join(up, "upload_id").groupBy("business_id").agg(F.sum("cogs").alias("cogs"))
    v = val.join(up, "upload_id").groupBy("business_id").agg(F.avg("stock_value").alias("avg_stock_value"),
                                                             F.count(F.lit(1)).alias("stock_uploads"))
    j = c.join(v, "business_id", "full")
    turnover = F.when(F.col("avg_stock_value") > 0, F.round(F.col("cogs") / F.col("avg_stock_value"), 2))
    return j.select("business_id", F.round("cogs", 2).cast("double").alias("cost_of_sales"),
                    F.round("avg_stock_value", 2).cast("double").alias("avg_stock_value"),
                    F.coalesce(F.col("stock_uploads"), F.lit(0)).alias("stock_uploads"),
                    turnover.cast("double").alias("inventory_turnover"))


# --- whole businesses and forecasts -----------------------------------------------------

def customer_accounts(spark, data_dir=None):
    L = _L(spark, data_dir)
    return bs.customer_accounts(bs.of_businesses(L.sales, L.uploads))


def bought_together(spark, data_dir=None):
    """Repeated lines change no basket, so the ledger is read as it is."""
    L = _L(spark, data_dir)
    return bs.bought_together(bs.of_businesses(normalise_columns(L.raw_sales, ("product",)), L.uploads))


def stock_cover(spark, data_dir=None):
    L = _L(spark, data_dir)
    return bs.stock_cover(bs.of_businesses(L.sales, L.uploads), bs.of_businesses(L.stock, L.uploads))


def peer_benchmark(spark, data_dir=None):
    L = _L(spark, data_dir)
    return bs.peer_benchmark(bs.peer_metrics(bs.of_businesses(L.sales, L.uploads)), L.businesses)


def revenue_forecast(spark, data_dir=None):
    return fc.revenue_forecast(sales(spark, data_dir))


# --- quality --------------------------------------------------------------------------

def duplicate_line_counts(spark, data_dir=None):
    return qa.duplicate_line_counts(_L(spark, data_dir).raw_sales)


def missing_profile(spark, data_dir=None):
    return qa.missing_profile(_L(spark, data_dir).raw_sales.dropDuplicates(["line_id"]))


def zero_negative_revenue(spark, data_dir=None):
    return qa.zero_negative_revenue(sales(spark, data_dir))


def no_variance_columns(spark, data_dir=None):
    return qa.no_variance_columns(sales(spark, data_dir))


def cardinality_check(spark, data_dir=None):
    return qa.cardinality_check(_L(spark, data_dir).raw_sales.dropDuplicates(["line_id"]))


def approx_cardinality_check(spark, data_dir=None):
    return qa.cardinality_check(_L(spark, data_dir).raw_sales, approximate=True)


def case_variants(spark, data_dir=None):
    return qa.case_variants(sales(spark, data_dir))


def describe_numeric(spark, data_dir=None):
    return qa.describe_numeric(sales(spark, data_dir))


def reporting_period(spark, data_dir=None):
    return qa.reporting_period(_L(spark, data_dir).raw_sales, _L(spark, data_dir).raw_purchases,
                               _L(spark, data_dir).uploads)


# --- stock ----------------------------------------------------------------------------

def low_stock(spark, data_dir=None):
    return st.low_stock(stock(spark, data_dir))


def low_stock_vs_mean(spark, data_dir=None):
    return st.low_stock_vs_mean(stock_with_vertical(spark, data_dir))


def excess_stock(spark, data_dir=None):
    return st.excess_stock(stock_with_vertical(spark, data_dir))


def stock_master_counts(spark, data_dir=None):
    return st.stock_master_counts(stock(spark, data_dir))


# --- anomalies ------------------------------------------------------------------------

def iqr_outliers(spark, data_dir=None):
    return an.iqr_outliers(sales(spark, data_dir))


def approx_iqr_outliers(spark, data_dir=None):
    return an.iqr_outliers(sales(spark, data_dir), exact=False)


def all_anomalies(spark, data_dir=None):
    lines = sales(spark, data_dir)
    return an.all_anomalies(an.iqr_outliers(lines), ts.trend_anomalies(lines), sh.concentration_risk(lines))


# --- findings -------------------------------------------------------------------------

def margin_findings(spark, data_dir=None):
    lines = sales(spark, data_dir)
    return fd.margin_findings(pf.profitability(lines), pf.record_margin(lines), verticals(spark, data_dir))


def product_findings(spark, data_dir=None):
    return fd.product_findings(sh.top_n_share(sales(spark, data_dir)), verticals(spark, data_dir))


def customer_findings(spark, data_dir=None):
    return fd.customer_findings(customer_concentration(spark, data_dir))


def trend_findings(spark, data_dir=None):
    lines = sales(spark, data_dir)
    return fd.trend_findings(ts.trend_slope(lines), ts.mom_change(lines), ts.trend_anomalies(lines))


def stock_findings(spark, data_dir=None):
    s, low, lvm, ex = _stock_flags(spark, data_dir)
    kpis = kp.kpis_inventory(s, low, lvm, ex)
    uploads_with_counts = s.select("upload_id").distinct()
    return fd.stock_findings(low, lvm, ex, kpis, verticals(spark, data_dir), uploads_with_counts)


def purchase_findings(spark, data_dir=None):
    p = restrict_to_vertical(purchases(spark, data_dir), verticals(spark, data_dir), "wholesale")
    return fd.purchase_findings(sh.purchase_shares(p))


def info_findings(spark, data_dir=None):
    return fd.info_findings(vertical_sales_kpis(spark, data_dir), peak_weekday(spark, data_dir))


def all_findings(spark, data_dir=None, *others: DataFrame) -> DataFrame:
    """Every rule's findings, and ``others`` of the same columns, with the upload's vertical,
    described.  The cleaned ledgers are built once and shared by all rules."""
    L = spark if isinstance(spark, Ledgers) else Ledgers(spark, data_dir, persist=True)
    rank_one = F.lit(None).cast("int")
    parts = [
        margin_findings(L), product_findings(L), customer_findings(L), trend_findings(L),
        purchase_findings(L), info_findings(L), *others,
    ]
    out = stock_findings(L)
    for p in parts:
        out = out.unionByName(p.withColumn("rank", rank_one))
    vertical = L.verticals.select("upload_id", "vertical")
    described = fd.describe(out.join(vertical, "upload_id", "left"))
    if L.persist:  # the last rule reads what the others found
        described = landed(described, "findings")
    shares = fd.concentration_findings(sh.concentration_risk(L.sales), described).withColumn("rank", rank_one)
    return described.unionByName(fd.describe(shares.join(vertical, "upload_id", "left")))


def findings_build(spark, data_dir=None):
    merged = fd.merge_findings(all_findings(spark, data_dir), _L(spark, data_dir).uploads)
    return merged.select("business_id", "upload_id", "type", "rule", "severity", "subject", "value",
                         "title", "explanation", "action")


def findings_by_severity(spark, data_dir=None):
    return fd.findings_by_severity(fd.merge_findings(all_findings(spark, data_dir), _L(spark, data_dir).uploads))


def finding_counts(spark, data_dir=None):
    """How many findings each business has, by the severities that a report's head names."""
    return fd.finding_counts(fd.merge_findings(all_findings(spark, data_dir), _L(spark, data_dir).uploads))


def immediate_actions(spark, data_dir=None):
    return fd.immediate_actions(findings_by_severity(spark, data_dir))


# --- report tables ----------------------------------------------------------------------

def kpi_table(spark, data_dir=None):
    from bizlens.functions.text import label_words
    k = kpis_generic(spark, data_dir)
    up = _L(spark, data_dir).uploads.select("upload_id", "file_name")
    j = k.join(up, "upload_id", "left")
    name = F.coalesce(F.col("file_name"), F.col("upload_id").cast("string"))
    label = F.concat(F.lit("Sales ("), name, F.lit(") - "), label_words("metric"))
    return j.select("upload_id", "metric", label.alias("label"), "value")


HEADLINE_METRICS = [
    "total_revenue", "total_stock", "total_purchases", "order_count", "transaction_count",
    "avg_order_value", "avg_transaction_value", "units_sold", "total_items_sold", "unique_customers",
    "unique_products", "unique_menu_items", "unique_suppliers", "gross_margin_pct", "low_stock_count",
    "inventory_turnover", "supplier_concentration", "customer_concentration",
]


def headline_kpis(spark, data_dir=None):
    L = spark if isinstance(spark, Ledgers) else Ledgers(spark, data_dir, persist=True)
    vertical = (vertical_sales_kpis(L)
                .unionByName(kpis_inventory(L))
                .unionByName(kpis_purchases(L)))
    prof = profitability(L).where(F.col("gross_margin_pct").isNotNull()).select(
        "upload_id", F.lit("gross_margin_pct").alias("metric"), F.col("gross_margin_pct").alias("value"))
    both = vertical.withColumn("src", F.lit(0)).unionByName(
        prof.join(vertical.select("upload_id", "metric"), ["upload_id", "metric"], "left_anti").withColumn("src", F.lit(1)))
    return both.where(F.col("metric").isin(HEADLINE_METRICS)).select("upload_id", "metric", "value")


# --- landing ----------------------------------------------------------------------------

def land_sales_ledger(txn: DataFrame, out_dir: str) -> DataFrame:
    """Write the clean sales ledger partitioned by month of sale (lines without a sale
    date land in the null partition) and the per-upload count of removed repeats beside
    it; returns the landed table read back."""
    import os
    from bizlens.operators.ledger import clean_sales
    clean = clean_sales(txn)
    (clean.withColumn("sold_month", F.date_format("sold_at", "yyyy-MM"))
     .hint("rebalance", "sold_month").write.mode("errorifexists").partitionBy("sold_month")
     .parquet(os.path.join(out_dir, "sales_ledger")))
    qa.duplicate_line_counts(txn).write.mode("errorifexists").parquet(os.path.join(out_dir, "removed_repeats"))
    spark = txn.sparkSession
    landed = spark.read.parquet(os.path.join(out_dir, "sales_ledger"))
    return landed.select(*txn.columns)


def sales_ledger_clean(spark, data_dir=None):
    """Land the sales ledger below the shared checkpoint folder (a new folder per run)."""
    import os
    import uuid
    from bizlens.session import checkpoint_root
    L = _L(spark, data_dir)
    out = os.path.join(checkpoint_root(L.spark), "sales_ledger_clean", uuid.uuid4().hex)
    return land_sales_ledger(L.raw_sales, out)
