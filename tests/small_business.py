"""A data folder with three small businesses, made up for the tests."""

import datetime as dt

SCHEMAS = {
    "businesses": "business_id long, business_name string, vertical string, currency string, country string, created_at timestamp",
    "uploads": "upload_id long, business_id long, file_name string, file_format string, sheet_count int, encoding string, delimiter string, byte_size long, uploaded_at timestamp",
    "field_aliases": "alias string, field string, expected_type string, alias_ord int",
    "sheet_rows": "upload_id long, sheet string, row_no long, cells array<string>",
    "txn_lines": "line_id long, upload_id long, sold_at timestamp, invoice_id string, customer string, customer_id string, product string, category string, quantity double, "
                 "unit_price double, revenue double, cost double, unit_cost double, discount double, payment_method string, waiter string, table_number string, loaded_at timestamp",
    "purchase_lines": "purchase_id long, upload_id long, bought_at timestamp, supplier string, product string, quantity double, total_cost double, loaded_at timestamp",
    "stock_counts": "count_id long, upload_id long, product string, category string, stock_level double, reorder_level double, unit_cost double, counted_at timestamp",
}
WHOLESALE, RETAIL, RESTAURANT = 10, 20, 30  # sales uploads of businesses 1, 2 and 3
STOCK, PURCHASES, RETAIL_STOCK = 11, 12, 21

SALES = [  # upload, day, customer, product, quantity, revenue, cost
    (WHOLESALE, (2025, 1, 10), "Ann", "Tea", 50, 500, 480), (WHOLESALE, (2025, 1, 11), "Bob", "Cup", 20, 200, 190),
    (WHOLESALE, (2025, 2, 10), "Cem", "Pot", 15, 150, 140), (WHOLESALE, (2025, 2, 11), "Dan", "Jug", 11, 110, 100),
    (WHOLESALE, (2025, 2, 12), "Eve", "Lid", 4, 40, 50),
    (RETAIL, (2025, 3, 1), None, "Pen", 1, 20, 10), (RETAIL, (2025, 3, 2), None, "Ink", 2, 40, 20), (RETAIL, (2025, 3, 3), None, "Pen", 2, 40, 20),
    (RESTAURANT, (2025, 3, 7), None, "Soup", 6, 60, None), (RESTAURANT, (2025, 3, 8), None, "Rice", 2, 18, None),
    (RESTAURANT, (2025, 3, 8), None, "Fish", 2, 12, None), (RESTAURANT, (2025, 3, 8), None, "Cake", 1, 8, None),
    (RESTAURANT, (2025, 3, 8), None, "Milk", 1, 2, None),
]
SHEET = [
    ["May report"],
    ["Date", "Item", "Qty", "Amount", "Notes", "", "Notes"],
    ["2025-05-01", " Tea ", "2", "10,50", "x", None, "n1"],
    ["2025-05-01", " Tea ", "2", "10,50", "x", None, "n1"],
    ["Date", "Item", "Qty", "Amount", "Notes", "", "Notes"],
    ["2025-05-02", "Cup", "three", "9.00", "", None, "n2"],
    [None, "", "-"],
    ["Total", "", "5", "19.50"],
]


def write_folder(spark, folder: str) -> str:
    day = lambda *d: dt.datetime(*d)
    tables = {
        "businesses": [{"business_id": i + 1, "vertical": v} for i, v in enumerate(("wholesale", "retail", "restaurant"))],
        "uploads": [{"upload_id": u, "business_id": u // 10, "file_name": f"{u}.csv", "file_format": "csv", "uploaded_at": day(2025, 6, u % 28 + 1)}
                    for u in (WHOLESALE, STOCK, PURCHASES, RETAIL, RETAIL_STOCK, RESTAURANT)],
        "field_aliases": [{"alias": a, "field": f, "expected_type": t, "alias_ord": i} for i, (a, f, t) in enumerate(
            [("date", "date", "DATE"), ("item", "product", "TEXT"), ("qty", "quantity", "NUMERIC"), ("amount", "revenue", "NUMERIC")])],
        "sheet_rows": [{"upload_id": RETAIL, "row_no": i, "cells": cells} for i, cells in enumerate(SHEET, start=1)],
        "txn_lines": [{"line_id": i, "upload_id": u, "sold_at": day(*d), "invoice_id": f"I{i}", "customer": c, "product": p, "quantity": float(q),
                       "revenue": float(r), "cost": None if k is None else float(k), "loaded_at": day(2025, 6, 1)} for i, (u, d, c, p, q, r, k) in enumerate(SALES)],
        "purchase_lines": [{"purchase_id": i, "upload_id": PURCHASES, "bought_at": day(2025, 1, 5), "supplier": s, "product": "Tea", "quantity": 1.0, "total_cost": c}
                           for i, (s, c) in enumerate([("Mill", 50.0), ("Farm", 20.0), ("Port", 10.0), ("Dock", 20.0)])],
        "stock_counts": [{"count_id": i, "upload_id": u, "product": p, "stock_level": s, "reorder_level": r}
                         for i, (u, p, s, r) in enumerate([(STOCK, "Tea", 5.0, 10.0), (STOCK, None, 1.0, 2.0), (STOCK, "Cup", 90.0, 10.0),
                                                           *((RETAIL_STOCK, f"P{n}", 1.0, None) for n in range(4)), (RETAIL_STOCK, "Pen", 96.0, None)])],
    }
    for name, rows in tables.items():
        columns = [c.split()[0] for c in SCHEMAS[name].split(", ")]
        spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
