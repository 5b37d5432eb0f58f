"""Parquet tables of a data folder.

Each table is read lazily with ``spark.read.parquet``; Catalyst prunes columns and
pushes filters into the scan, so callers select only what they use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "businesses", "field_aliases", "uploads", "sheet_rows",
    "txn_lines", "purchase_lines", "stock_counts",
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def txn_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "txn_lines")


def purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "purchase_lines")


def stock_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "stock_counts")


def sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "sheet_rows")


def uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "uploads")


def businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "businesses")


def field_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "field_aliases")
