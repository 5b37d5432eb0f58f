"""Landing the typed ledgers: repeated deliveries removed, names normalised.

Ledger feeds deliver about one row in a hundred twice.  Copies are identical in every
column and share their line id, so de-duplicating on the id gives exactly the distinct
rows while letting Catalyst prune every column a job does not read (a distinct over all
columns would force every column through the shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.functions.text import squish

SALES_NAME_COLUMNS = ("customer", "product", "category", "payment_method", "waiter")
SALES_NUMERIC_COLUMNS = ("quantity", "unit_price", "revenue", "cost", "unit_cost", "discount")
SALES_TEXT_COLUMNS = ("invoice_id", "customer", "customer_id", "product", "category",
                      "payment_method", "waiter", "table_number")
VERTICALS = ("wholesale", "retail", "restaurant")


def normalise_columns(df: DataFrame, columns) -> DataFrame:
    """Squish the given name columns in place, keeping column order."""
    return df.select(*[squish(c).alias(c) if c in columns else F.col(c) for c in df.columns])


def distinct_lines(df: DataFrame, key: str) -> DataFrame:
    """One row per ledger key (copies of a key are identical rows)."""
    return df.dropDuplicates([key])


def clean_sales(txn: DataFrame) -> DataFrame:
    """Sales ledger with repeats removed and names squished (identifiers untouched)."""
    return normalise_columns(distinct_lines(txn, "line_id"), SALES_NAME_COLUMNS)


def clean_purchases(purchases: DataFrame) -> DataFrame:
    return normalise_columns(distinct_lines(purchases, "purchase_id"), ("supplier", "product"))


def clean_stock(stock: DataFrame) -> DataFrame:
    """Stock counts have unique ids; only names are normalised."""
    return normalise_columns(stock, ("product", "category"))


def upload_verticals(uploads: DataFrame, businesses: DataFrame) -> DataFrame:
    """upload_id -> business_id, vertical.  ``businesses`` is a fixed-size dimension."""
    return (uploads.select("upload_id", "business_id")
            .join(F.broadcast(businesses.select("business_id", "vertical")), "business_id"))


def restrict_to_vertical(lines: DataFrame, verticals: DataFrame, *names: str) -> DataFrame:
    """Keep lines whose upload belongs to a business of one of the given verticals and
    add the ``vertical`` column.  The upload side is small; adaptive execution picks a
    broadcast or a skew-aware sort-merge join from its measured size."""
    chosen = verticals.where(F.col("vertical").isin(list(names))).select("upload_id", "vertical")
    return lines.join(chosen, "upload_id")
