"""Whole-business runs: the report datasets of every business, and the full analysis of
its uploaded spreadsheet exports (clean, map, classify, analyse by vertical)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.operators import kpis as kp
from bizlens.operators import profit as pf
from bizlens.operators import quality as qa
from bizlens.operators import shares as sh
from bizlens.operators import stock as st
from bizlens.operators import timeseries as ts
from bizlens.plans import ledger_jobs as lj
from bizlens.plans import sheet_jobs as sj
from bizlens.plans.context import Ledgers
from bizlens.session import checkpoint_root, landed


def ensure_checkpoint(spark: SparkSession) -> None:
    """Point the context at the configured shared checkpoint folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


REPORT_COLUMNS = ["business_id", "dataset", "upload_id", "position", "item", "label", "value"]


def _shape(df: DataFrame, dataset: str, position, item, label, value) -> DataFrame:
    def c(x):
        return F.lit(None) if x is None else (F.col(x) if isinstance(x, str) else x)
    return df.select(F.lit(dataset).alias("dataset"), "upload_id", c(position).cast("int").alias("position"),
                     c(item).cast("string").alias("item"), c(label).cast("string").alias("label"),
                     c(value).cast("double").alias("value"))


def business_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report dataset of every business in one long table:
    kpis, stats, profit, ranking, monthly_change, last_30_days, pie, bars, findings,
    actions and quality rows, each tagged with its business and upload."""
    L = Ledgers(spark, data_dir, persist=True)
    lines = L.sales
    up = L.uploads.select("upload_id", "business_id")
    kpi = lj.kpi_table(L)
    stats = qa.numeric_values(lines).groupBy("upload_id", "column_name").agg(
        F.count(F.lit(1)).alias("count"), F.round(F.avg("value"), 2).alias("mean"))
    profit = pf.profitability(lines)
    margins = pf.record_margin(lines)
    parts = [
        _shape(kpi, "kpis", None, "metric", "label", "value"),
        _shape(stats, "stats", None, "column_name", F.lit("mean"), "mean"),
        _shape(profit.join(margins, "upload_id", "left"), "profit", None, F.lit("gross_margin_pct"),
               F.format_string("revenue %.2f, cost %.2f, profit %.2f, avg line margin %s, lines at a loss %s",
                               "total_revenue", "total_cost", "gross_profit", "avg_margin_pct",
                               "negative_margin_count"), "gross_margin_pct"),
        _shape(sh.rank_table(lines), "ranking", "rank", "name", F.format_string("%.1f%%", "pct"), "value"),
        _shape(ts.monthly_change_table(lines), "monthly_change", None, "month",
               F.col("change_pct").cast("string"), "total"),
        _shape(ts.last_30_days(lines), "last_30_days", None, F.col("day").cast("string"), None, "total"),
        _shape(sh.top5_plus_others(lines), "pie", "slice", "label", None, "value"),
        _shape(sh.top8_items(lines), "bars", "rank", "label", None, "value"),
        _shape(qa.missing_profile(L.raw_sales.dropDuplicates(["line_id"])), "quality", None, "column_name",
               F.when(F.col("issue"), "more than half missing"), "missing_pct"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.join(up, "upload_id", "left")
    ordered = lj.findings_by_severity(L)
    f = ordered.select("business_id", F.lit("findings").alias("dataset"), "upload_id", F.col("position").cast("int"),
                       "rule", F.concat_ws(" | ", "severity", "title"), F.col("value").cast("double"))
    a = lj.immediate_actions(L).select("business_id", F.lit("actions").alias("dataset"), "upload_id",
                                       F.col("number").cast("int"), "rule", F.concat_ws(" | ", "title", "action"),
                                       F.lit(None).cast("double"))
    return out.select(*REPORT_COLUMNS).unionByName(f.toDF(*REPORT_COLUMNS)).unionByName(a.toDF(*REPORT_COLUMNS))


def sheet_ledger(canon: DataFrame) -> DataFrame:
    """Canonical spreadsheet rows in the ledger layout the metric operators read."""
    line_id = F.xxhash64("upload_id", "sheet", "row_no")
    return canon.select(
        line_id.alias("line_id"), "upload_id", "sheet", F.col("date").alias("sold_at"), "invoice_id", "customer",
        "customer_id", "product", "category", "quantity", "unit_price", "revenue",
        F.coalesce("cost", "total_cost").alias("cost"), "unit_cost", "discount", "payment_method", "waiter",
        "table_number", "supplier", "stock_level", "reorder_level", "total_cost",
        F.col("date").alias("bought_at"), F.col("row_no").alias("count_id"))


class SheetLedgers(Ledgers):
    """Cleaned spreadsheet rows in the place of the ledgers.  Every sheet counts as an upload of
    its own, so ``upload_id`` is the sheet's key in ``rows`` and ``sheets``."""

    def __init__(self, spark: SparkSession, data_dir: str, rows: DataFrame, sheets: DataFrame):
        super().__init__(spark, data_dir)
        lines = rows.drop("business_id", "vertical", "upload", "sheet")
        self.sales = lines.where("entity_type = 'sales'")
        self.purchases = lines.where("entity_type = 'purchases'")
        self.stock = lines.where("entity_type = 'inventory'")
        self.verticals = sheets.select("upload_id", "business_id", "vertical")
        self.uploads = sheets.select("upload_id", "business_id", "uploaded_at")


def business_export_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole run over uploaded spreadsheets: clean and map every sheet, classify its
    entity, compute the vertical's KPIs per sheet, and rank each business's findings.

    Output (business_id, upload_id, sheet, entity_type, metric, value, note, position, severity).
    Findings have a position in their business's report, their rule as metric and their title as
    note.  A sheet that cannot be analysed gives a ``skipped`` row with the reason."""
    run = sj.SheetRun(spark, data_dir, persist=True, supported_only=True)
    canon = landed(sj.canonical_rows(run), "sheets")
    ent = sj.sheet_entity_type(run)
    vert = Ledgers(spark, data_dir).verticals.select("upload_id", "business_id", "vertical")
    rows = sheet_ledger(canon)
    rows = sj.join_on_sheet(rows, ent.select("upload_id", "sheet", "entity_type", "fields")).join(vert, "upload_id")
    # A purchase sheet names its spend cost, total cost or, like a sale, revenue.
    spend = (F.when(F.array_contains("fields", "cost"), F.col("cost")).when(F.array_contains("fields", "total_cost"), F.col("total_cost"))
             .otherwise(F.col("revenue")))
    rows = rows.withColumn("total_cost", F.when(F.col("entity_type") == "purchases", spend).otherwise(F.col("total_cost"))).drop("fields")
    # Metrics are per (upload, sheet): key the operators on a sheet id.
    rows = rows.withColumn("sheet_key", F.xxhash64("upload_id", "sheet"))
    keyed = rows.withColumnRenamed("upload_id", "upload").withColumnRenamed("sheet_key", "upload_id")
    # Every metric below reads these rows: write them once to the shared checkpoint
    # folder so the cleaning lineage is neither recomputed nor re-planned per branch.
    ensure_checkpoint(spark)
    keyed = keyed.checkpoint(eager=True)
    ent = ent.checkpoint(eager=True)
    canon_counts = canon.groupBy("upload_id", "sheet").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    sales = keyed.where(F.col("entity_type") == "sales")
    stock = keyed.where(F.col("entity_type") == "inventory")
    purch = keyed.where(F.col("entity_type") == "purchases")
    sales_kpis = (kp.kpis_wholesale_sales(sales.where(F.col("vertical") == "wholesale"),
                                          sh.top3_share(sh.group_totals(sales, "customer", "revenue", True), "customer"))
                  .unionByName(kp.kpis_retail_sales(sales.where(F.col("vertical") == "retail")))
                  .unionByName(kp.kpis_restaurant_sales(sales.where(F.col("vertical") == "restaurant"),
                                                       ts.peak_day(sales))))
    prof = pf.profitability(sales).select("upload_id", F.lit("gross_margin_pct").alias("metric"),
                                          F.col("gross_margin_pct").alias("value")).where("value is not null")
    inv = kp.kpis_inventory(stock, st.low_stock(stock), st.low_stock_vs_mean(stock), st.excess_stock(stock))
    pk = kp.kpis_purchases(purch)
    metrics = sales_kpis.unionByName(prof).unionByName(inv).unionByName(pk)
    sheets = keyed.select("upload_id", "upload", "sheet", "entity_type", "business_id").distinct()
    found = metrics.join(sheets, "upload_id").select(
        "business_id", F.col("upload").alias("upload_id"), "sheet", "entity_type", "metric", "value",
        F.lit(None).cast("string").alias("note"))
    uploaded = run.uploads.select(F.col("upload_id").alias("upload"), "uploaded_at")
    known = keyed.select("upload_id", "upload", "vertical").distinct().join(sheets.drop("upload"), "upload_id").join(uploaded, "upload").checkpoint(eager=True)
    ranked = lj.findings_by_severity(SheetLedgers(spark, data_dir, keyed, known))
    ranked = ranked.drop("business_id").join(known, "upload_id").select(
        "business_id", F.col("upload").alias("upload_id"), "sheet", "entity_type", F.col("rule").alias("metric"), "value",
        F.col("title").alias("note"), F.col("position").cast("int"), "severity")
    all_sheets = sj.join_on_sheet(ent.select("upload_id", "sheet", "entity_type"),
                                  canon_counts, "left")
    all_sheets = all_sheets.join(vert, "upload_id")
    skipped = sj.join_on_sheet(all_sheets, found.select("upload_id", "sheet").distinct(), "left_anti")
    reason = (F.when(F.coalesce("n", F.lit(0)) == 0, "no rows left after cleaning")
              .when(F.col("entity_type") == "unknown", "entity type not recognised")
              .otherwise(F.concat(F.lit("no analysis for "), F.col("entity_type"), F.lit(" sheets"))))
    skip_rows = skipped.select("business_id", "upload_id", "sheet", "entity_type", F.lit("skipped").alias("metric"),
                               F.lit(None).cast("double").alias("value"), reason.alias("note"))
    return found.unionByName(skip_rows).unionByName(ranked, allowMissingColumns=True)
