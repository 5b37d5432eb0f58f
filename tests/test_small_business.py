"""Findings and sheet cleaning of three small businesses, against results worked out by hand."""

import datetime as dt

import pytest

from bizlens.plans import business_jobs, ledger_jobs, sheet_jobs
from tests.small_business import PURCHASES, RESTAURANT, RETAIL, RETAIL_STOCK, STOCK, WHOLESALE, write_folder


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_folder(spark, str(tmp_path_factory.mktemp("business")))


def rows(df, *columns):
    return [tuple(r) for r in df.select(*columns).collect()]


FINDINGS = [  # business, upload, rule, severity, subject, value: in report order
    (1, WHOLESALE, "low_margin", "high", None, 4.0),  # costs of 960 against sales of 1,000
    (1, WHOLESALE, "customer_concentration", "high", "Ann, Bob, Cem", 85.0),
    (1, WHOLESALE, "customer_dominance", "high", "Ann", 50.0),
    (1, PURCHASES, "supplier_concentration", "high", "Mill, Dock, Farm", 90.0),
    (1, WHOLESALE, "negative_margin", "medium", None, 1.0),
    (1, WHOLESALE, "top_product_share", "medium", "Tea", 50.0),
    (1, WHOLESALE, "declining", "medium", None, -101.0),  # 500, 200, 150, 110, 40 a day
    (1, WHOLESALE, "mom_change", "medium", "2025-02", -57.1),  # 700 to 300
    (1, STOCK, "low_stock", "medium", "Tea", 5.0),
    (1, STOCK, "low_stock", "medium", "unnamed item", 1.0),
    (1, WHOLESALE, "weak_product", "low", "Lid", 4.0),
    (1, WHOLESALE, "revenue_summary", "info", None, 1000.0),
    (2, RETAIL, "concentration_anomaly", "high", "Ink", 40.0),  # Pen has 60 %, but is named as best seller
    (2, RETAIL, "best_seller", "low", "Pen", 60.0),
    (2, RETAIL_STOCK, "excess_stock", "low", "Pen", 96.0),  # the mean is 20
    (2, RETAIL, "revenue_summary", "info", None, 100.0),
    (2, RETAIL, "gross_margin", "info", None, 50.0),
    (2, RETAIL, "growing", "info", None, 10.0),  # 20, 40, 40 a day
    (3, RESTAURANT, "weak_item", "low", "Milk", 2.0),
    (3, RESTAURANT, "revenue_summary", "info", None, 100.0),
    (3, RESTAURANT, "best_seller", "info", "Soup", 60.0),
    (3, RESTAURANT, "peak_weekday", "info", "Friday", 60.0),
]


def test_findings_in_report_order(spark, folder):
    found = ledger_jobs.findings_by_severity(spark, folder).orderBy("business_id", "position")
    assert rows(found, "business_id", "upload_id", "rule", "severity", "subject", "value") == FINDINGS
    counts = ledger_jobs.finding_counts(spark, folder).orderBy("business_id")
    assert rows(counts, "business_id", "total", "critical", "high", "sources") == [(1, 12, 0, 4, 3), (2, 6, 0, 1, 2), (3, 4, 0, 0, 1)]


def test_actions_are_numbered_by_urgency(spark, folder):
    found = ledger_jobs.immediate_actions(spark, folder).orderBy("business_id", "number")
    assert rows(found, "business_id", "number", "rule") == [
        *((1, i, f[2]) for i, f in enumerate(FINDINGS[:8], start=1)),
        (2, 1, "concentration_anomaly"), (2, 2, "excess_stock"), (3, 1, "weak_item")]


def test_headline_figures(spark, folder):
    found = {}
    for upload, metric, value in rows(ledger_jobs.headline_kpis(spark, folder), "upload_id", "metric", "value"):
        found.setdefault(upload, {})[metric] = value
    assert found == {
        WHOLESALE: {"total_revenue": 1000, "avg_transaction_value": 200, "transaction_count": 5, "units_sold": 100, "unique_customers": 5,
                    "unique_products": 5, "customer_concentration": 85, "gross_margin_pct": 4},
        RETAIL: {"total_revenue": 100, "transaction_count": 3, "units_sold": 5, "unique_products": 2, "gross_margin_pct": 50},
        RESTAURANT: {"total_revenue": 100, "order_count": 5, "avg_order_value": 20, "unique_menu_items": 5, "total_items_sold": 12},
        STOCK: {"total_stock": 96, "unique_products": 2, "low_stock_count": 2},
        RETAIL_STOCK: {"total_stock": 100, "unique_products": 5, "low_stock_count": 0},
        PURCHASES: {"total_purchases": 100, "unique_suppliers": 4, "unique_products": 1, "transaction_count": 4}}


def test_header_and_junk_rows(spark, folder):
    assert rows(sheet_jobs.header_row_detect(spark, folder), "header_pos", "header_row_no") == [(1, 2)]
    assert [r["row_no"] for r in sheet_jobs.repeated_header_rows(spark, folder).collect()] == [5]
    assert rows(sheet_jobs.empty_columns(spark, folder), "col_pos", "name") == [(5, "unnamed_5")]
    audit = sheet_jobs.cleanup_audit(spark, folder)
    assert rows(audit, "rows_in", "rows_above_header", "empty_rows_removed", "footer_rows_removed", "repeated_headers_removed", "rows_out",
                "columns_in", "empty_columns_removed") == [(8, 1, 1, 1, 1, 3, 7, 1)]


def test_column_types_and_mapping(spark, folder):
    types = sheet_jobs.column_type_inference(spark, folder).orderBy("col_pos")
    assert rows(types, "name", "inferred_type") == [("Date", "date"), ("Item", "text"), ("Qty", "text"), ("Amount", "numeric"), ("Notes", "text"), ("Notes_1", "text")]
    mapped = sheet_jobs.greedy_column_mapping(spark, folder).where("canonical is not null").orderBy("col_pos")
    assert rows(mapped, "raw_name", "canonical") == [("Date", "date"), ("Item", "product"), ("Qty", "quantity"), ("Amount", "revenue")]
    assert rows(sheet_jobs.sheet_entity_type(spark, folder), "upload_id", "entity_type") == [(RETAIL, "sales")]


def test_clean_rows_and_quality(spark, folder):
    clean = sheet_jobs.export_table_cleaning(spark, folder).orderBy("row_no")
    assert rows(clean, "row_no", "date", "product", "quantity", "revenue", "extras") == [
        (3, dt.datetime(2025, 5, 1), "Tea", 2.0, 10.5, {"Notes": "x", "Notes_1": "n1"}),
        (6, dt.datetime(2025, 5, 2), "Cup", None, 9.0, {"Notes": "", "Notes_1": "n2"})]
    report = sheet_jobs.sheet_quality_report(spark, folder)
    assert rows(report, "rows_after", "columns_after", "duplicates_removed", "missing", "coercion_losses", "date_from", "date_to", "issues") == [
        (2, 6, 1, {"quantity": 1}, 1, "2025-05-01", "2025-05-02", ["unparsed_values", "duplicate_rows"])]


def test_analysis_of_uploaded_sheets(spark, folder):
    found = business_jobs.business_export_analysis(spark, folder)
    result = {r["metric"]: (r["business_id"], r["upload_id"], r["entity_type"], r["value"], r["severity"]) for r in found.collect()}
    assert result["total_revenue"] == (2, RETAIL, "sales", 19.5, None)
    assert result["best_seller"] == (2, RETAIL, "sales", 53.8, "low")  # tea brings 10.50 of 19.50
    assert result["concentration_anomaly"] == (2, RETAIL, "sales", 46.2, "high")
    assert result["revenue_summary"] == (2, RETAIL, "sales", 19.5, "info")
    assert "skipped" not in result
