"""Incremental jobs wired to a data folder.  Their state lives below the shared
checkpoint folder (``spark.checkpoint.dir``), one sub-folder per input folder, so a
re-run resumes instead of starting over."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from bizlens.session import checkpoint_root
from bizlens.sources import tables as tb
from bizlens.sources.snapshots import Snapshots
from bizlens.streaming import daily_revenue as dr
from bizlens.streaming import inbox
from bizlens.streaming import kpi_upsert as ku


def _state(spark: SparkSession, job: str, data_dir: str) -> str:
    folder = _qualified(spark, data_dir)[1].toString()
    return os.path.join(checkpoint_root(spark), job, hashlib.sha1(folder.encode()).hexdigest()[:16])


def _qualified(spark: SparkSession, path: str):
    """A path's file system, and the path with its store's address and no relative part."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return files, files.makeQualified(path)


def _feed(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str, str]:
    """Folder and file pattern of a table's files as a stream reads them, and a name for the
    stream's progress.  A stream knows files by their path, so a table that is one file gets a new
    progress when that file is replaced."""
    files, path = _qualified(spark, os.path.join(data_dir, f"{name}.parquet"))
    status = files.getFileStatus(path)
    if status.isDirectory():
        return path.toString(), "*.parquet", "parts"
    return path.getParent().toString(), path.getName(), f"file-{status.getModificationTime()}-{status.getLen()}"


def daily_revenue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sales ledger and return the resulting daily revenue table."""
    folder, pattern, progress = _feed(spark, data_dir, "txn_lines")
    state = _state(spark, "daily_revenue_stream", data_dir)
    out = os.path.join(state, f"days-{progress}")
    dr.run_daily_revenue_stream(spark, folder, pattern, out, os.path.join(state, f"progress-{progress}"))
    return dr.daily_revenue_table(spark, out)


def inbox_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the received files that are new and return the monthly sales of all files."""
    folder, pattern, progress = _feed(spark, data_dir, "inbox_files")
    state = _state(spark, "inbox_refresh", data_dir)
    store = Snapshots(spark, os.path.join(state, "store"))
    files = tb.table(spark, data_dir, "inbox_files")
    feed = spark.readStream.schema(files.schema).option("pathGlobFilter", pattern).parquet(folder).select("file_id", "file_name", "content")
    inbox.refresh(feed, tb.field_aliases(spark, data_dir), store, os.path.join(state, f"checkpoint-{progress}"))
    totals = store.read("totals")
    return totals if totals is not None else spark.createDataFrame([], inbox.TOTALS_SCHEMA)


def upload_kpis_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the per-upload KPI table up to date and return it."""
    state = _state(spark, "upload_kpis_upsert", data_dir)
    ku.run_kpi_upsert(spark, tb.txn_lines(spark, data_dir), state)
    return ku.kpi_table(spark, state)
