"""Reports over uploaded spreadsheets: KPIs, ranking, report tables and findings of every sheet,
from whichever columns it has.

Sheets are cleaned once.  Then every sheet counts as an upload of its own: its key, the pair of
upload and sheet name, stands in the ledger operators' ``upload_id``."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.money import dec, pct, rnd
from bizlens.operators import findings as fd
from bizlens.operators import kpis as kp
from bizlens.operators import profit as pf
from bizlens.operators import quality as qa
from bizlens.operators import shares as sh
from bizlens.operators import stock as st
from bizlens.operators import timeseries as ts
from bizlens.operators.mapping import CANONICAL_FIELDS
from bizlens.operators.sheets import SHEET, entity_hint, join_on_sheet
from bizlens.plans import ledger_jobs as lj
from bizlens.plans.context import Ledgers
from bizlens.plans.sheet_jobs import FIELD_KIND, SheetRun, canonical_rows
from bizlens.session import landed

KEY = "upload_id"
NUMERIC_FIELDS = [f for f in CANONICAL_FIELDS if FIELD_KIND[f] == "number"]

#: The fields that a sheet needs for a metric; ``spend`` is what a purchase sheet paid.
METRIC_FIELDS = {
    "sales": {
        "revenue": ["total_revenue", "avg_transaction_value", "avg_basket_value", "avg_order_value", "transaction_count", "order_count", "customer_concentration", "peak_day_revenue"],
        "quantity": ["units_sold", "total_items_sold"], "customer": ["unique_customers", "customer_concentration"], "date": ["peak_day_revenue"], "category": ["unique_categories"],
        "product": ["unique_products", "unique_menu_items"], "invoice_id": ["unique_invoices", "unique_transactions", "unique_orders"]},
    "inventory": {
        "stock_level": ["total_stock", "avg_stock_per_product", "low_stock_count", "excess_stock_count"], "product": ["unique_products", "unique_items"]},
    "purchases": {
        "spend": ["total_purchases", "avg_purchase_value", "transaction_count"], "supplier": ["unique_suppliers"], "product": ["unique_products"]},
}


def entity_of(hint: Column, categories: Column, fields: Column, vertical: Column) -> Column:
    """What a sheet lists: by its hint, else by words among its lower-case category texts, else by
    the fields that it fills."""
    says, has = (lambda word: F.coalesce(categories.contains(word), F.lit(False))), (lambda *names: F.arrays_overlap(fields, F.array(*map(F.lit, names))))
    return (F.when(hint.isNotNull(), hint)
            .when(says("purchase"), "purchases").when(says("inventory") | says("stock"), "inventory").when(says("sales") | says("receipt"), "sales")
            .when(has("cost") & ~has("revenue"), "inventory").when(has("revenue", "invoice_id"), "sales").when(has("stock_level"), "inventory")
            .when(has("supplier"), "purchases").when(has("product"), F.when(vertical == "restaurant", "menu").otherwise("products"))
            .when(has("customer"), "customers").when(has(*NUMERIC_FIELDS), "sales").otherwise("unknown"))


class SheetReports(Ledgers):
    """Cleaned sheets in the place of the ledgers.  ``sheets`` has a row per sheet: key, business,
    vertical, entity and filled fields.  ``lines`` are the cleaned rows with the sheet's key."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(spark, data_dir, persist=True)
        self.run = SheetRun(spark, data_dir, persist=True, supported_only=True)

    @cached_property
    def cleaned(self) -> DataFrame:
        return landed(canonical_rows(self.run), "sheets")

    @cached_property
    def sheets(self) -> DataFrame:
        filled = F.array_compact(F.array(*[F.when(F.count(f) > 0, F.lit(f)) for f in CANONICAL_FIELDS]))
        words = F.array(*[F.when(F.max(F.lower("category").contains(w)), F.lit(w)) for w in ("purchase", "inventory", "stock", "sales", "receipt")])
        found = join_on_sheet(self.cleaned.groupBy(*SHEET).agg(filled.alias("fields"), F.concat_ws(" ", words).alias("words")), entity_hint(self.run.head, self.run.uploads), "left")
        found = found.join(Ledgers(self.spark, self.data_dir).verticals, KEY)
        found = found.withColumn("entity", entity_of(F.col("hint"), F.col("words"), F.col("fields"), F.col("vertical")))
        has = lambda name: F.array_contains("fields", name)
        spend = F.when(has("cost"), "cost").when(has("total_cost"), "total_cost").when(has("revenue") & (F.col("vertical") == "wholesale"), "revenue")
        cost = F.when(has("cost"), "cost").when(has("total_cost"), "total_cost").when(has("unit_cost"), "unit_cost")
        return landed(found.select(F.struct(*SHEET).alias(KEY), "business_id", "vertical", "entity", "fields", spend.alias("spend_field"), cost.alias("cost_field")), "sheets")

    @cached_property
    def rows(self) -> DataFrame:
        """The cleaned rows with their sheet's key."""
        return self.cleaned.withColumn(KEY, F.struct(*SHEET)).drop("sheet", "extras")

    @cached_property
    def lines(self) -> DataFrame:
        """Ledger columns: ``cost`` is the line's cost by the first field that the sheet has for it,
        ``total_cost`` what a purchase sheet paid."""
        rows = self.rows.join(self.sheets.withColumn("has_revenue", F.array_contains("fields", "revenue")).drop("fields"), KEY)
        unit = (dec("unit_cost") * dec("quantity")).cast("double")
        cost = F.when(F.col("cost_field") == "cost", F.col("cost")).when(F.col("cost_field") == "total_cost", F.col("total_cost")).when(F.col("cost_field") == "unit_cost", unit)
        spend = F.when(F.col("spend_field") == "cost", F.col("cost")).when(F.col("spend_field") == "total_cost", F.col("total_cost")).when(F.col("spend_field") == "revenue", F.col("revenue"))
        # Every metric reads these lines: none should join them with their sheets again.
        return landed(rows.select("*", F.col("date").alias("sold_at"), F.col("date").alias("bought_at"), F.col("row_no").alias("count_id"), cost.alias("line_cost"), spend.alias("spend")), "sheets")

    def _of(self, entity: str, **columns: str) -> DataFrame:
        rows = self.lines.where(F.col("entity") == entity)
        return rows.withColumns({name: F.col(source) for name, source in columns.items()}).drop("business_id", "vertical", "entity", "has_revenue", "spend_field", "cost_field", "line_cost", "spend")

    @cached_property
    def sales(self) -> DataFrame:
        return self._of("sales", cost="line_cost")

    @cached_property
    def purchases(self) -> DataFrame:
        return self._of("purchases", total_cost="spend")

    @cached_property
    def stock(self) -> DataFrame:
        return self._of("inventory")

    @cached_property
    def verticals(self) -> DataFrame:
        return self.sheets.select(KEY, "business_id", "vertical")

    @cached_property
    def uploads(self) -> DataFrame:
        """Sheets in the order of their keys: they have no time of their own."""
        return self.sheets.select(KEY, "business_id", F.lit(None).cast("timestamp").alias("uploaded_at"))

    @cached_property
    def kpis(self) -> DataFrame:
        """``(upload_id, entity, metric, value)``; a sheet that cannot be analysed has the single
        metric ``skipped``."""
        stock = self.stock_v
        sets = {"sales": lj.vertical_sales_kpis(self), "purchases": kp.kpis_purchases(self.purchases_v),
                "inventory": kp.kpis_inventory(stock, st.low_stock(stock), st.low_stock_vs_mean(stock), st.excess_stock(stock))}
        known = self.sheets.withColumn("fields", F.when(F.col("spend_field").isNotNull(), F.array_append("fields", F.lit("spend"))).otherwise(F.col("fields")))
        has = lambda name: F.array_contains("fields", name)
        v, entity = F.col("vertical"), F.col("entity")
        useless = (F.when(entity == "sales", ~has("revenue") & ((v == "restaurant") | ~has("quantity"))).when(entity == "inventory", ~has("product"))
                   .when(entity == "purchases", ~has("supplier") & ((v != "wholesale") | ~has("spend"))).otherwise(False))
        found = None
        for name, metrics in sets.items():
            needs: dict[str, list[str]] = {}
            for field, names in METRIC_FIELDS[name].items():
                for metric in names:
                    needs.setdefault(metric, []).append(field)
            needed = F.create_map(*[x for metric, fields in needs.items() for x in (F.lit(metric), F.array(*map(F.lit, fields)))])
            mine = metrics.join(known.where((entity == name) & ~useless), KEY).where(F.size(F.array_except(needed[F.col("metric")], "fields")) == 0).select(KEY, "entity", "metric", "value")
            found = mine if found is None else found.unionByName(mine)
        masters = self.lines.where(entity.isin("products", "menu") | ((entity == "customers") & (v == "wholesale"))).groupBy(KEY, "entity").agg(
            F.count_distinct("product").alias("p"), F.count_distinct("category").alias("c"), F.count_distinct("customer").alias("who"))
        listed = F.when(entity == "products", F.create_map(F.lit("unique_products"), "p", F.lit("unique_categories"), "c")) \
            .when(entity == "menu", F.create_map(F.lit("unique_menu_items"), "p", F.lit("unique_categories"), "c")).otherwise(F.create_map(F.lit("unique_customers"), "who"))
        masters = masters.select(KEY, "entity", F.explode(listed).alias("metric", "n")).where("n > 0").select(KEY, "entity", "metric", F.col("n").cast("double").alias("value"))
        found = landed(found.unionByName(masters), "sheets")
        skipped = self.sheets.join(found.select(KEY).distinct(), KEY, "left_anti").select(KEY, "entity", F.lit("skipped").alias("metric"), F.lit(None).cast("double").alias("value"))
        return found.unionByName(skipped)


def _by_sheet(found: DataFrame, *columns: str) -> DataFrame:
    return found.select(f"{KEY}.{KEY}", f"{KEY}.sheet", *columns)


def spreadsheet_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs of every uploaded sheet by what it lists and its business's vertical."""
    return _by_sheet(SheetReports(spark, data_dir).kpis, "entity", "metric", "value")


def rank_sheets(lines: DataFrame, sheets: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` names of every sheet.  Measure and dimension are data here, chosen per sheet from
    the fields that it has, so one plan ranks all sheets."""
    has = lambda name: F.array_contains("fields", name)
    first = lambda *names: F.coalesce(*[F.when(has(n), F.lit(n)) for n in names])
    chosen = sheets.select(KEY, first("revenue", "quantity").alias("measure"), first("product", "category", "customer").alias("dimension")).where("measure is not null and dimension is not null")
    value = F.when(F.col("measure") == "revenue", F.col("revenue")).otherwise(F.col("quantity"))
    name = F.when(F.col("dimension") == "product", F.col("product")).when(F.col("dimension") == "category", F.col("category")).otherwise(F.col("customer"))
    rows = lines.select(KEY, "revenue", "quantity", "product", "category", "customer").join(chosen, KEY).select(KEY, "measure", "dimension", name.alias("name"), value.alias("value"))
    ranked = sh.ranked_shares(rows, "name", "value", top)
    return ranked.join(chosen, KEY).select(KEY, "measure", "dimension", F.col("rank").cast("int"), "name", rnd("total").alias("value"), pct("total", "grand").alias("pct"), F.col("groups").cast("long"))


def spreadsheet_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main dimension of every uploaded sheet ranked by its main measure, with shares."""
    reports = SheetReports(spark, data_dir)
    return _by_sheet(rank_sheets(reports.rows, reports.sheets), "measure", "dimension", "rank", "name", "value", "pct", "groups")


def spreadsheet_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of all numeric fields, monthly totals, trend and profit of every uploaded sheet."""
    reports = SheetReports(spark, data_dir)
    lines = reports.lines
    bought, sold = (F.col("entity") == "purchases") & F.col("spend_field").isNotNull(), F.col("has_revenue")
    measured = lines.withColumn("revenue", F.when(bought, F.col("spend")).when(sold, F.col("revenue")).otherwise(F.col("quantity")))

    def section(name: str, rows: DataFrame, item: str | None, *metrics: str) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
        return rows.select(KEY, F.lit(name).alias("section"), (F.lit(None) if item is None else F.col(item)).cast("string").alias("item"), F.inline(cells)).where("value is not null")

    found = section("statistics", qa.describe_numeric(lines, columns=NUMERIC_FIELDS), "column_name", "count", "sum", "mean", "median", "min", "max", "std", "q25", "q75") \
        .unionByName(section("monthly", ts.monthly_totals(measured), "month", "total")) \
        .unionByName(section("trend", ts.trend_slope(measured), None, "slope")).unionByName(section("trend", ts.mom_change(measured), None, "change_pct")) \
        .unionByName(section("profit", pf.profitability(lines.withColumn("cost", F.col("line_cost"))), None, "total_revenue", "total_cost", "gross_profit", "gross_margin_pct"))
    return _by_sheet(found, "section", "item", "metric", "value")


def spreadsheet_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked findings of every business from its uploaded sheets; each kind of sheet that could not
    be analysed is a finding too."""
    reports = SheetReports(spark, data_dir)
    skipped = reports.kpis.where("metric = 'skipped'").select(KEY, F.lit("skipped").alias("rule"), F.lit("info").alias("severity"), F.col("entity").alias("subject"), "value")
    useful = reports.sheets.join(skipped.select(KEY), KEY, "left_anti")
    nameless = useful.where((F.col("entity") == "purchases") & (F.col("vertical") == "wholesale") & ~F.array_contains("fields", "supplier")).select(KEY)
    by_product = fd.purchase_findings(sh.purchase_shares(reports.purchases.join(nameless, KEY).withColumn("supplier", F.col("product")))).withColumn("rule", F.lit("product_concentration"))
    for part in ("sales", "purchases", "stock"):
        setattr(reports, part, getattr(reports, part).join(useful.select(KEY), KEY, "left_semi"))
    unsold = useful.where(~F.array_contains("fields", "revenue")).select(KEY, F.lit("revenue_summary").alias("rule"))  # no revenue is not a revenue of 0
    described = lj.all_findings(reports, None, skipped, by_product).join(unsold, [KEY, "rule"], "left_anti")
    ordered = fd.findings_by_severity(fd.merge_findings(described, reports.uploads))
    return ordered.select("business_id", F.col("position").cast("int").alias("rank"), f"{KEY}.{KEY}", f"{KEY}.sheet", "rule", "severity", "subject", "value", "title", "explanation", "action")


def report_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The head of each business's report: period, number of sources, and counts of findings."""
    ledgers = Ledgers(spark, data_dir, persist=True)
    uploads = ledgers.uploads.select(KEY, "business_id")
    used = ledgers.sales.select(KEY).union(ledgers.purchases.select(KEY)).union(ledgers.stock.select(KEY)).distinct()
    sources = used.join(uploads, KEY).groupBy("business_id").agg(F.count(F.lit(1)).alias("sources"))
    combined = lj.combined_profitability(ledgers).select("business_id", F.lit(1).alias("combined"))
    counts = fd.finding_counts(fd.merge_findings(lj.all_findings(ledgers), ledgers.uploads)).select("business_id", F.col("total").alias("findings"), "critical", "high")
    found = sources.join(lj.reporting_period(ledgers), "business_id", "left").join(combined, "business_id", "left").join(counts, "business_id", "left")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return found.select("business_id", "period_start", "period_end", (F.col("sources") + F.coalesce("combined", F.lit(0))).alias("sources"), zero("findings"), zero("critical"), zero("high"))
