"""Jobs over raw spreadsheet rows: inventory and junk-row reports, cell parsing, header
detection and naming, column mapping, entity classification, canonical typed rows and
the per-sheet quality report.

Every job takes ``(spark, data_dir)``.  The cleaning steps share one ``SheetRun`` so a
composite job detects headers and maps columns once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.dates import is_ambiguous_date, parse_date
from bizlens.functions.numbers import parse_number
from bizlens.functions.text import is_empty_cell, squish
from bizlens.operators import mapping as mp
from bizlens.operators import sheets as sh
from bizlens.operators.sheets import SHEET, join_on_sheet
from bizlens.session import landed, spread
from bizlens.sources import tables as tb
from bizlens.sources.spreadsheets import parse_uploads, received_files

# Expected type of each canonical field decides how its text is parsed.
FIELD_KIND = {
    "date": "date", "order_time": "date",
    "quantity": "number", "unit_price": "number", "revenue": "number", "cost": "number", "unit_cost": "number",
    "total_cost": "number", "discount": "number", "stock_level": "number", "reorder_level": "number",
    "invoice_id": "id", "customer_id": "id", "product_id": "id", "table_number": "id",
    "customer": "name", "product": "name", "category": "name", "supplier": "name",
    "payment_method": "name", "waiter": "name",
}


class SheetRun:
    """Shared intermediate results of one cleaning run over a data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, persist: bool = False, supported_only: bool = False):
        self.spark, self.data_dir, self.persist = spark, data_dir, persist
        self.supported_only = supported_only

    @classmethod
    def over(cls, rows: DataFrame, aliases: DataFrame) -> SheetRun:
        """A run over any raw rows instead of a data folder's."""
        run = cls(rows.sparkSession, "", persist=True)
        run.rows, run.aliases = rows, aliases
        return run

    def _keep(self, df: DataFrame) -> DataFrame:
        return landed(df, "sheets") if self.persist else df

    @cached_property
    def uploads(self) -> DataFrame:
        return tb.uploads(self.spark, self.data_dir)

    @cached_property
    def rows(self) -> DataFrame:
        r = spread(tb.sheet_rows(self.spark, self.data_dir))
        if self.supported_only:
            fmt = F.lower(F.regexp_replace("file_format", r"^\s+|\s+$", ""))
            ok = self.uploads.where(fmt.isin(sh.SUPPORTED_FORMATS)).select("upload_id")
            r = r.join(ok, "upload_id", "left_semi")
        return r

    @cached_property
    def aliases(self) -> DataFrame:
        return tb.field_aliases(self.spark, self.data_dir)

    @cached_property
    def head(self) -> DataFrame:
        """The first rows of every sheet, enough to find its header and to guess what it lists."""
        return self._keep(sh.head_rows(self.rows, sh.HINT_ROWS).drop("pos")) if self.persist else self.rows

    @cached_property
    def widths(self) -> DataFrame:
        return self._keep(sh.sheet_widths(self.rows))

    @cached_property
    def detected(self) -> DataFrame:
        words = sh.header_words([alias for alias, _ in mp.alias_rows(self.aliases)])
        return self._keep(sh.header_row_detect(self.head, words, self.widths))

    @cached_property
    def names(self) -> DataFrame:
        return self._keep(sh.header_name_dedupe(self.head, self.detected, self.widths))

    @cached_property
    def tagged(self) -> DataFrame:
        return self._keep(sh.tag_rows(self.rows, self.names))

    @cached_property
    def cells(self) -> DataFrame:
        return sh.kept_cells(self.tagged)

    @cached_property
    def empty_cols(self) -> DataFrame:
        """Columns without a value; ``types`` has counted the values already."""
        filled = self.types.where("values > 0").select(*SHEET, "col_pos")
        return join_on_sheet(self.names, filled, "left_anti", extra=("col_pos",)).select(*SHEET, "col_pos", "name")

    @cached_property
    def kept_names(self) -> DataFrame:
        return join_on_sheet(self.names, self.empty_cols.select(*SHEET, "col_pos"), "left_anti", extra=("col_pos",))

    @cached_property
    def types(self) -> DataFrame:
        return self._keep(mp.column_types(self.cells))

    @cached_property
    def mapping(self) -> DataFrame:
        return self._keep(mp.greedy_column_mapping(self.kept_names, self.types, self.aliases))


def _run(spark, data_dir, **kw) -> SheetRun:
    return spark if isinstance(spark, SheetRun) else SheetRun(spark, data_dir, **kw)


def spreadsheet_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows of all received files, with an error row for each file or sheet that cannot be read."""
    return parse_uploads(received_files(tb.table(spark, data_dir, "inbox_files")))


# --- per-row and per-cell reports ---------------------------------------------------------

def sheet_row_counts(spark, data_dir=None):
    r = _run(spark, data_dir)
    return sh.sheet_row_counts(r.rows, r.uploads)


def empty_rows(spark, data_dir=None):
    return sh.empty_rows(_run(spark, data_dir).rows)


def footer_rows(spark, data_dir=None):
    return sh.footer_rows(_run(spark, data_dir).rows)


def null_token_cells(spark, data_dir=None):
    return sh.null_token_cells(_run(spark, data_dir).rows)


def ambiguous_date_cells(spark, data_dir=None):
    return sh.ambiguous_date_cells(_run(spark, data_dir).rows)


def entity_hint(spark, data_dir=None):
    r = _run(spark, data_dir)
    return sh.entity_hint(r.rows, r.uploads)


def parse_number_cells(spark, data_dir=None):
    return sh.parse_number_cells(_run(spark, data_dir).rows)


def parse_date_cells(spark, data_dir=None):
    return sh.parse_date_cells(_run(spark, data_dir).rows)


def upload_load_errors(spark, data_dir=None):
    r = _run(spark, data_dir)
    return sh.upload_load_errors(r.uploads, r.rows)


def alias_lookup(spark, data_dir=None):
    r = _run(spark, data_dir)
    return mp.alias_lookup(r.rows, r.aliases)


def fuzzy_alias_match(spark, data_dir=None):
    r = _run(spark, data_dir)
    return mp.fuzzy_alias_match(r.rows, r.aliases)


# --- structure ------------------------------------------------------------------------------

def header_row_detect(spark, data_dir=None):
    r = _run(spark, data_dir)
    d = r.detected
    hdr = sh._header_rows(r.rows, d)
    return join_on_sheet(d.select(*SHEET, "header_pos", "score"), hdr.select(*SHEET, "header_row_no", "header_cells"))


def header_name_dedupe(spark, data_dir=None):
    return _run(spark, data_dir).names


def repeated_header_rows(spark, data_dir=None):
    return sh.repeated_header_rows(_run(spark, data_dir).tagged)


def empty_columns(spark, data_dir=None):
    r = _run(spark, data_dir, persist=True)
    return sh.empty_columns(r.tagged, r.names)


def cleanup_audit(spark, data_dir=None):
    r = _run(spark, data_dir, persist=True)
    return sh.cleanup_audit(r.tagged, r.names, r.detected)


def column_type_inference(spark, data_dir=None):
    r = _run(spark, data_dir, persist=True)
    t = join_on_sheet(r.types, r.kept_names.select(*SHEET, "col_pos", "name"), extra=("col_pos",))
    return t.select(*SHEET, "col_pos", "name", "inferred_type", "values")


def greedy_column_mapping(spark, data_dir=None):
    return _run(spark, data_dir, persist=True).mapping


# --- canonical rows ---------------------------------------------------------------------------

def _typed(field: str, text):
    kind = FIELD_KIND[field]
    if kind == "date":
        return parse_date(text)
    if kind == "number":
        return parse_number(text)
    if kind == "name":
        return squish(text)
    return F.when(~F.lower(F.regexp_replace(text, r"^\s+|\s+$", "")).isin(sh.NULL_TOKENS), text)


def _placed(run: SheetRun) -> DataFrame:
    """Kept rows with their sheet's columns: ``at_<field>`` is a field's position in ``cells``, and
    ``extra_cols`` lists the unmapped columns."""
    extra = F.when(F.col("canonical").isNull(), F.struct("col_pos", "raw_name"))
    columns = run.mapping.groupBy(*SHEET).agg(
        *[F.max(F.when(F.col("canonical") == f, F.col("col_pos"))).alias(f"at_{f}") for f in mp.CANONICAL_FIELDS],
        F.array_sort(F.collect_list(extra)).alias("extra_cols"))
    return sh.join_rows(run.tagged.where(F.col("drop_reason").isNull()).select(*SHEET, "row_no", "cells"), columns, "left")


def canonical_rows(run: SheetRun) -> DataFrame:
    """Kept rows projected to the 21 canonical fields (typed) plus an ``extras`` map of
    unmapped columns; identical rows of a sheet kept once (the first in file order).

    The columns of a sheet are one small row joined to its rows, so values are
    picked from ``cells`` by position without exploding or regrouping the rows."""
    # Most sheets map only a few of the fields: skip parsing where nothing is mapped.
    cols = [F.when(F.col(f"at_{f}").isNotNull(), _typed(f, F.get("cells", F.col(f"at_{f}")))).alias(f) for f in mp.CANONICAL_FIELDS]
    extras = F.transform("extra_cols", lambda x: F.struct(x["raw_name"].alias("key"), F.get("cells", x["col_pos"]).alias("value")))
    none = F.array().cast("array<struct<key:string,value:string>>")
    typed = _placed(run).select(*SHEET, "row_no", *cols, F.coalesce(extras, none).alias("extras"))
    # Entries stand in column order, so equal maps are equal arrays; maps themselves cannot be grouped by.
    first = typed.groupBy(*SHEET, *mp.CANONICAL_FIELDS, "extras").agg(F.min("row_no").alias("row_no"))
    return first.select(*SHEET, "row_no", *mp.CANONICAL_FIELDS, F.map_from_entries("extras").alias("extras"))


def export_table_cleaning(spark, data_dir=None):
    return canonical_rows(_run(spark, data_dir, persist=True, supported_only=True))


def sheet_entity_type(spark, data_dir=None):
    """Entity of each cleaned sheet: the raw hint if any; else words in its category
    values (purchase / inventory, stock / sales, receipt); else by mapped fields: cost
    without revenue -> inventory, revenue or invoice_id -> sales, stock_level ->
    inventory, supplier -> purchases, product -> menu (restaurant) or products, customer
    -> customers; else sales when some column is numeric; else unknown."""
    r = _run(spark, data_dir, persist=True)
    hint = sh.entity_hint(r.head, r.uploads)
    fields = r.mapping.where(F.col("canonical").isNotNull()).groupBy(*SHEET).agg(
        F.collect_set("canonical").alias("fields"))
    numeric = r.types.groupBy(*SHEET).agg(F.max((F.col("inferred_type") == "numeric").cast("int")).alias("has_num"))
    cat_pos = r.mapping.where(F.col("canonical") == "category").select(*SHEET, "col_pos")
    cat_words = (sh.join_rows(r.tagged.where(F.col("drop_reason").isNull()).select(*SHEET, "row_no", "cells"), cat_pos)
                 .select(*SHEET, F.get("cells", F.col("col_pos")).alias("value"))
                 .groupBy(*SHEET).agg(
                     F.max(F.lower("value").contains("purchase").cast("int")).alias("w_purchase"),
                     F.max((F.lower("value").contains("inventory") | F.lower("value").contains("stock")).cast("int")).alias("w_inventory"),
                     F.max((F.lower("value").contains("sales") | F.lower("value").contains("receipt")).cast("int")).alias("w_sales")))
    vert = r.uploads.select("upload_id", "business_id").join(
        F.broadcast(tb.businesses(r.spark, r.data_dir).select("business_id", "vertical")), "business_id", "left")
    base = r.detected.select(*SHEET)
    j = join_on_sheet(join_on_sheet(join_on_sheet(join_on_sheet(base, hint, "left"), fields, "left"),
                                    numeric, "left"), cat_words, "left")
    j = j.join(vert.select("upload_id", "vertical"), "upload_id", "left")
    def has(f):
        return F.coalesce(F.array_contains("fields", f), F.lit(False))

    entity = (F.when(F.col("hint").isNotNull(), F.col("hint"))
              .when(F.col("w_purchase") == 1, "purchases")
              .when(F.col("w_inventory") == 1, "inventory")
              .when(F.col("w_sales") == 1, "sales")
              .when(has("cost") & ~has("revenue"), "inventory")
              .when(has("revenue") | has("invoice_id"), "sales")
              .when(has("stock_level"), "inventory")
              .when(has("supplier"), "purchases")
              .when(has("product") & (F.col("vertical") == "restaurant"), "menu")
              .when(has("product"), "products")
              .when(has("customer"), "customers")
              .when(F.col("has_num") == 1, "sales")
              .otherwise("unknown"))
    return j.select(*SHEET, entity.alias("entity_type"), "hint", F.coalesce("fields", F.array()).alias("fields"))


def sheet_quality_report(spark, data_dir=None):
    """Per cleaned sheet: rows and columns before/after cleanup, repeated rows removed,
    missing values per canonical field, number/date texts that failed to parse, ambiguous
    day/month dates, the business date range, and issue flags."""
    r = _run(spark, data_dir, persist=True, supported_only=True)
    audit = sh.cleanup_audit(r.tagged, r.names, r.detected)
    canon = canonical_rows(r)
    kept = r.tagged.where(F.col("drop_reason").isNull()).groupBy(*SHEET).agg(F.count(F.lit(1)).alias("kept"))
    miss = canon.groupBy(*SHEET).agg(
        F.count(F.lit(1)).alias("rows_after"),
        F.map_from_entries(F.filter(F.array(*[
            F.struct(F.lit(f).alias("k"), F.count_if(F.col(f).isNull()).alias("v")) for f in mp.CANONICAL_FIELDS
        ]), lambda x: x["v"] > 0)).alias("missing"),
        F.min(F.to_date("date")).alias("date_from"), F.max(F.to_date("date")).alias("date_to"))
    mapped = r.mapping.where(F.col("canonical").isNotNull()).select(*SHEET, "col_pos", "canonical")
    lost, ambiguous = F.lit(0), F.lit(0)
    for f, kind in FIELD_KIND.items():
        if kind in ("number", "date"):
            text = F.get("cells", F.col(f"at_{f}"))
            filled = F.col(f"at_{f}").isNotNull() & ~is_empty_cell(text)
            lost += F.when(filled, _typed(f, text).isNull().cast("int")).otherwise(0)
            if kind == "date":
                ambiguous += F.when(filled & is_ambiguous_date(text), 1).otherwise(0)
    coerce = _placed(r).select(*SHEET, lost.alias("lost"), ambiguous.alias("ambiguous")).groupBy(*SHEET).agg(
        F.sum("lost").alias("coercion_losses"), F.sum("ambiguous").alias("ambiguous_dates"))
    fields = mapped.groupBy(*SHEET).agg(F.collect_set("canonical").alias("fields"))
    out = join_on_sheet(join_on_sheet(join_on_sheet(join_on_sheet(audit, kept, "left"), miss, "left"), coerce, "left"), fields, "left")
    out = out.withColumn("missing", F.map_filter("missing", lambda k, _: F.coalesce(F.array_contains("fields", k), F.lit(False))))
    dup = F.coalesce(F.col("kept"), F.lit(0)) - F.coalesce(F.col("rows_after"), F.lit(0))
    issues = F.filter(F.array(
        F.when(F.coalesce(F.col("rows_after"), F.lit(0)) == 0, F.lit("empty_after_cleaning")),
        F.when(F.coalesce(F.col("coercion_losses"), F.lit(0)) > 0, F.lit("unparsed_values")),
        F.when(F.coalesce(F.col("ambiguous_dates"), F.lit(0)) > 0, F.lit("ambiguous_dates")),
        F.when(dup > 0, F.lit("duplicate_rows"))), lambda x: x.isNotNull())
    return out.select(
        *SHEET, "header_pos", "rows_in", F.coalesce("rows_after", F.lit(0)).alias("rows_after"),
        "columns_in", (F.col("columns_in") - F.col("empty_columns_removed")).alias("columns_after"),
        dup.alias("duplicates_removed"), F.coalesce("missing", F.create_map().cast("map<string,bigint>")).alias("missing"),
        F.coalesce("coercion_losses", F.lit(0)).alias("coercion_losses"),
        F.coalesce("ambiguous_dates", F.lit(0)).alias("ambiguous_dates"),
        F.date_format("date_from", "yyyy-MM-dd").alias("date_from"), F.date_format("date_to", "yyyy-MM-dd").alias("date_to"),
        issues.alias("issues"))
