"""Reports on uploaded sheets: hand-worked sheets, made up for the tests, and a plain recomputation
from the cleaned rows."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from bizlens.plans import ledger_jobs, spreadsheet_jobs
from bizlens.plans.spreadsheet_jobs import NUMERIC_FIELDS, SheetReports
from tests.small_business import SCHEMAS, write_folder

SHEETS = {  # business 1 is wholesale, 2 retail, 3 a restaurant
    (10, "Purchases"): [["Date", "Item", "Amount"], ["2025-01-02", "Tea", "50"], ["2025-01-03", "Cup", "30"], ["2025-02-03", "Pot", "15"], ["2025-02-04", "Lid", "5"]],
    (10, "People"): [["Customer", "Notes"], ["Ann", "a"], ["Bob", "b"], ["ann", "c"]],
    (20, "Goods"): [["Item", "Category"], ["Pen", "Office"], ["Ink", "Office"], ["Mug", "Home"]],
    (20, "People"): [["Customer", "Notes"], ["Ann", "a"], ["Bob", "b"]],
    (20, "Till"): [["Date", "Category", "Qty"], ["2025-01-02", "sales", "4"], ["2025-01-03", "Sales", "-1"], ["2025-01-03", "other", "1"]],
    (30, "Card"): [["Item", "Category"], ["Soup", "Warm"], ["Rice", "Warm"]],
    (30, "Till"): [["Date", "Category", "Qty"], ["2025-01-02", "sales", "4"], ["2025-01-03", "receipt", "2"]],
}
ALIASES = {"date": "DATE", "item": "TEXT", "amount": "NUMERIC", "qty": "NUMERIC", "customer": "TEXT", "category": "CATEGORICAL"}
FIELDS = {"item": "product", "amount": "revenue", "qty": "quantity"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("sheets"))
    tables = {
        "businesses": [(i + 1, "b", v, "EUR", None, dt.datetime(2024, 1, 1)) for i, v in enumerate(("wholesale", "retail", "restaurant"))],
        "uploads": [(u, u // 10, f"{u}.xlsx", "xlsx", 3, None, None, 1, dt.datetime(2025, 6, 1)) for u in (10, 20, 30)],
        "field_aliases": [(a, FIELDS.get(a, a), t, i) for i, (a, t) in enumerate(ALIASES.items())],
        "sheet_rows": [(u, s, i, cells) for (u, s), rows in SHEETS.items() for i, cells in enumerate(rows)]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return path


def test_kpis_of_every_kind_of_sheet(spark, folder):
    found = {}
    for r in spreadsheet_jobs.spreadsheet_kpis(spark, folder).collect():
        found.setdefault((r["upload_id"], r["sheet"], r["entity"]), {})[r["metric"]] = r["value"]
    assert found == {
        (10, "Purchases", "purchases"): {"total_purchases": 100, "avg_purchase_value": 25, "transaction_count": 4, "unique_products": 4},
        (10, "People", "customers"): {"unique_customers": 3},
        (20, "Goods", "products"): {"unique_products": 3, "unique_categories": 2},
        (20, "People", "customers"): {"skipped": None},
        (20, "Till", "sales"): {"units_sold": 4, "unique_categories": 3},
        (30, "Card", "menu"): {"unique_menu_items": 2, "unique_categories": 1},
        (30, "Till", "sales"): {"skipped": None}}


def test_findings_of_sheets(spark, folder):
    found = spreadsheet_jobs.spreadsheet_findings(spark, folder).orderBy("business_id", "rank")
    assert [tuple(r) for r in found.select("business_id", "rank", "upload_id", "sheet", "rule", "severity", "subject", "value").collect()] == [
        (1, 1, 10, "Purchases", "product_concentration", "high", "Tea, Cup, Pot", 95.0),
        (2, 1, 20, "People", "skipped", "info", "customers", None),
        (3, 1, 30, "Till", "skipped", "info", "sales", None)]


def test_ranking_picks_measure_and_dimension(spark, folder):
    found = spreadsheet_jobs.spreadsheet_ranking(spark, folder).where("sheet in ('Purchases', 'Till') and upload_id < 30").orderBy("upload_id", "rank")
    assert [tuple(r)[2:] for r in found.collect()] == [
        *(("revenue", "product", i, name, value, value, 4) for i, (name, value) in enumerate([("Tea", 50.0), ("Cup", 30.0), ("Pot", 15.0), ("Lid", 5.0)], 1)),
        ("quantity", "category", 1, "sales", 4.0, 100.0, 3), ("quantity", "category", 2, "other", 1.0, 25.0, 3), ("quantity", "category", 3, "Sales", -1.0, -25.0, 3)]


def _round(value, digits=2):
    return float(Decimal(repr(float(value))).quantize(Decimal(1).scaleb(-digits), ROUND_HALF_UP))


def test_tables_equal_a_plain_recomputation(spark, sf001, monkeypatch):
    reports = SheetReports(spark, sf001)
    monkeypatch.setattr(spreadsheet_jobs, "SheetReports", lambda *_: reports)
    rows = reports.cleaned.toPandas()
    entity = {(r[0]["upload_id"], r[0]["sheet"]): r[1:] for r in reports.sheets.select("upload_id", "entity", "vertical").collect()}
    ranking, tables = {}, {}
    for (upload, sheet), part in rows.groupby(["upload_id", "sheet"], dropna=False):
        sheet = sheet if isinstance(sheet, str) else None
        has = lambda f: part[f].notna().any()
        key = (upload, sheet)
        for f in filter(has, NUMERIC_FIELDS):
            values = part[f].dropna().to_numpy(float)
            tables |= {(*key, "statistics", f, "count"): len(values), (*key, "statistics", f, "median"): np.median(values), (*key, "statistics", f, "q25"): np.quantile(values, 0.25),
                       (*key, "statistics", f, "std"): values.std(ddof=1) if len(values) > 1 else 0}
        measure = next((f for f in ("revenue", "quantity") if has(f)), None)
        dimension = next((f for f in ("product", "category", "customer") if has(f)), None)
        if measure and dimension:
            totals = part.dropna(subset=[measure, dimension]).groupby(dimension)[measure].apply(lambda v: round(sum(map(Decimal, map(repr, v.astype(float)))), 6))
            for rank, (name, total) in enumerate(sorted(totals.items(), key=lambda x: (-x[1], x[0].encode()))[:10], 1):
                ranking[(*key, rank)] = (measure, dimension, name, _round(total), len(totals))
        kind, vertical = entity[key]
        spend = next((f for f in ("cost", "total_cost", *(["revenue"] if vertical == "wholesale" else [])) if has(f)), None) if kind == "purchases" else None
        value = spend or ("revenue" if has("revenue") else "quantity")
        if has("date") and has(value):
            for month, total in part.dropna(subset=["date", value]).groupby(part["date"].dt.strftime("%Y-%m"))[value].sum().items():
                tables[(*key, "monthly", month, "total")] = total
    got = {(r["upload_id"], r["sheet"], r["rank"]): (r["measure"], r["dimension"], r["name"], r["value"], r["groups"]) for r in spreadsheet_jobs.spreadsheet_ranking(spark, sf001).collect()}
    assert got == ranking and len(got) > 100
    found = {tuple(r)[:5]: r["value"] for r in spreadsheet_jobs.spreadsheet_report_tables(spark, sf001).collect()}
    assert {k for k in found if k[2] == "monthly" or k[4] in ("count", "median", "q25", "std")} == tables.keys()
    assert all(found[k] == pytest.approx(v, abs=0.0051) for k, v in tables.items())


def test_report_overview(spark, tmp_path):
    folder = write_folder(spark, str(tmp_path))
    counts = {r["business_id"]: r for r in ledger_jobs.finding_counts(spark, folder).collect()}
    found = spreadsheet_jobs.report_overview(spark, folder).orderBy("business_id").collect()
    day = dt.date
    assert [tuple(r)[:4] for r in found] == [(1, day(2025, 1, 5), day(2025, 2, 12), 4), (2, day(2025, 3, 1), day(2025, 3, 3), 2), (3, day(2025, 3, 7), day(2025, 3, 8), 1)]
    assert all((r["findings"], r["critical"], r["high"]) == tuple(counts[r["business_id"]][c] for c in ("total", "critical", "high")) for r in found)


def test_ranking_needs_no_second_copy_of_the_rows(spark, folder, monkeypatch):
    monkeypatch.setattr(SheetReports, "lines", property(lambda self: 1 / 0))
    found = spreadsheet_jobs.spreadsheet_ranking(spark, folder).where("upload_id = 10").orderBy("rank").collect()
    assert [(r["name"], r["value"]) for r in found] == [("Tea", 50), ("Cup", 30), ("Pot", 15), ("Lid", 5)]


def test_lines_do_not_repeat_the_list_of_fields(spark, folder):
    lines = SheetReports(spark, folder).lines
    assert "fields" not in lines.columns and {r["has_revenue"] for r in lines.where("upload_id.upload_id = 20").collect()} == {False}
