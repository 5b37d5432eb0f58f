"""Per-upload sales KPI table kept current as ledger uploads arrive.

State under ``state_dir``:
  table/v=<k>/    the full KPI table of version k  (upload_id, metric, value)
  done/v=<k>/     fingerprint of every upload included in version k
  commit/v=<k>/   marker written last; only committed versions are ever read

A run fingerprints every upload (distinct lines, latest load time), finds uploads that
are new or changed since the last committed version, and processes them in a few batches of
uploads: every batch reads the ledger, so their number does not grow with the uploads.  Each batch recomputes the KPIs of its uploads from *all* their lines and
replaces their rows (anti-join + union), then writes the next version and commits it.
A run stopped at any point leaves the last committed version intact; the next run
starts from it, so nothing is lost or counted twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from bizlens.operators.ledger import clean_sales
from bizlens.operators import kpis as kp
from bizlens.operators import profit as pf
from bizlens.session import landed

KEY = "upload_id"
MOST_BATCHES = 8


def _latest_version(spark: SparkSession, state_dir: str) -> int:
    try:
        row = spark.read.parquet(os.path.join(state_dir, "commit")).agg(F.max("v")).first()
    except AnalysisException:
        return 0
    return int(row[0]) if row and row[0] is not None else 0


def _read(spark: SparkSession, state_dir: str, part: str, version: int, schema: str) -> DataFrame:
    if version == 0:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(os.path.join(state_dir, part, f"v={version}"))


def fingerprints(txn: DataFrame) -> DataFrame:
    return txn.groupBy(KEY).agg(F.count_distinct("line_id").alias("lines"), F.max("loaded_at").alias("last_load"))


def run_kpi_upsert(spark: SparkSession, txn: DataFrame, state_dir: str, uploads_per_batch: int = 64) -> int:
    """Bring the KPI table up to date; returns the committed version.  Batches hold
    ``uploads_per_batch`` uploads, or more where that would take over ``MOST_BATCHES`` batches."""
    version = _latest_version(spark, state_dir)
    fp_schema = "upload_id bigint, lines bigint, last_load timestamp_ntz"
    done = _read(spark, state_dir, "done", version, fp_schema)
    fp = fingerprints(txn)
    pending = landed(fp.join(done, [KEY, "lines", "last_load"], "left_anti"), "uploads")
    n_pending = pending.count()
    if n_pending == 0:
        return version
    n_batches = min(MOST_BATCHES, -(-n_pending // uploads_per_batch))
    bucketed = pending.withColumn("b", F.pmod(F.xxhash64(KEY), F.lit(n_batches)))
    for b in range(n_batches):
        chunk = bucketed.where(F.col("b") == b).drop("b")
        lines = clean_sales(txn.join(chunk.select(KEY), KEY, "left_semi"))
        fresh = kp.kpis_generic(lines, pf.profitability(lines))
        table = _read(spark, state_dir, "table", version, "upload_id bigint, metric string, value double")
        new_table = table.join(chunk.select(KEY), KEY, "left_anti").unionByName(fresh)
        new_done = done.join(chunk.select(KEY), KEY, "left_anti").unionByName(chunk)
        nxt = version + 1
        new_table.write.mode("overwrite").parquet(os.path.join(state_dir, "table", f"v={nxt}"))
        new_done.write.mode("overwrite").parquet(os.path.join(state_dir, "done", f"v={nxt}"))
        spark.createDataFrame([(nxt,)], "committed int").write.mode("overwrite").parquet(
            os.path.join(state_dir, "commit", f"v={nxt}"))
        version = nxt
        done = _read(spark, state_dir, "done", version, fp_schema)
    return version


def kpi_table(spark: SparkSession, state_dir: str) -> DataFrame:
    version = _latest_version(spark, state_dir)
    return _read(spark, state_dir, "table", version, "upload_id bigint, metric string, value double")
