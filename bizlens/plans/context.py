"""One run's view of the ledgers: cleaned tables built once and shared by every metric
and finding of the run.

Jobs that feed many branches from the same cleaned ledger (the findings pipeline, the
report datasets) set ``persist=True`` so the de-duplicating shuffle runs once and the clean
ledger is written to the shared checkpoint folder.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from bizlens.operators.ledger import (clean_purchases, clean_sales, clean_stock, restrict_to_vertical,
                                      upload_verticals)
from bizlens.session import landed
from bizlens.sources import tables as tb


class Ledgers:
    def __init__(self, spark: SparkSession, data_dir: str, persist: bool = False):
        self.spark, self.data_dir, self.persist = spark, data_dir, persist

    def _keep(self, df: DataFrame) -> DataFrame:
        return landed(df, "ledgers") if self.persist else df

    @cached_property
    def uploads(self) -> DataFrame:
        return tb.uploads(self.spark, self.data_dir)

    @cached_property
    def raw_sales(self) -> DataFrame:
        return tb.txn_lines(self.spark, self.data_dir)

    @cached_property
    def raw_purchases(self) -> DataFrame:
        return tb.purchase_lines(self.spark, self.data_dir)

    @cached_property
    def businesses(self) -> DataFrame:
        return tb.businesses(self.spark, self.data_dir)

    @cached_property
    def verticals(self) -> DataFrame:
        return upload_verticals(self.uploads, self.businesses)

    @cached_property
    def sales(self) -> DataFrame:
        return self._keep(clean_sales(tb.txn_lines(self.spark, self.data_dir)))

    @cached_property
    def purchases(self) -> DataFrame:
        return self._keep(clean_purchases(tb.purchase_lines(self.spark, self.data_dir)))

    @cached_property
    def stock(self) -> DataFrame:
        return clean_stock(tb.stock_counts(self.spark, self.data_dir))

    def sales_of(self, *verticals: str) -> DataFrame:
        return restrict_to_vertical(self.sales, self.verticals, *verticals)

    @cached_property
    def stock_v(self) -> DataFrame:
        return self.stock.join(self.verticals.select("upload_id", "vertical"), "upload_id")

    @cached_property
    def purchases_v(self) -> DataFrame:
        return self.purchases.join(self.verticals.select("upload_id", "vertical"), "upload_id")
