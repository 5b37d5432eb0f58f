"""Daily revenue per upload, kept current from the sales-ledger feed.

The feed is read with Structured Streaming, many files at a time and in any order.  No line is
ever too late: there is no watermark.  Repeated deliveries of a line are identical rows, so a
copy has the same ``loaded_at``; each batch is compared only with the stored lines of the load
days that it touches.

A batch stores its new line ids, ordered by load day, under ``lines/batch_id=<n>``: so it writes
few files, however many days it has, and a later batch skips the days that it does not touch.
What the lines add to each day is stored under
``days/batch_id=<n>``.  A repeated batch overwrites its own folders, so it changes nothing.  The
daily table is the sum over all batches.  Progress lives in the streaming checkpoint, so a
stopped job resumes where it left off.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.money import DEC

KEY = ["upload_id", "day"]
LINE_SCHEMA = "line_id bigint, batch_id bigint, load_day date"


def _add_batch(out_dir: str):
    lines_dir, days_dir = os.path.join(out_dir, "lines"), os.path.join(out_dir, "days")

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = batch.dropDuplicates(["line_id"]).withColumn("load_day", F.to_date("loaded_at"))
        if batch_id:
            stored = spark.read.schema(LINE_SCHEMA).parquet(lines_dir).where(F.col("batch_id") < batch_id)
            first, last = batch.select(F.to_date("loaded_at").alias("day")).agg(F.min("day"), F.max("day")).first()
            lines = lines.join(stored.where(F.col("load_day").between(first, last)), ["load_day", "line_id"], "left_anti")
        lines = lines.persist()
        (lines.select("line_id", "load_day").repartitionByRange("load_day", "line_id").sortWithinPartitions("load_day")
         .write.mode("overwrite").parquet(os.path.join(lines_dir, f"batch_id={batch_id}")))
        (lines.where("sold_at is not null and revenue is not null")
         .groupBy("upload_id", F.to_date("sold_at").alias("day"))
         .agg(F.sum(F.col("revenue").cast(DEC)).alias("revenue"), F.count(F.lit(1)).alias("lines"))
         .write.mode("overwrite").parquet(os.path.join(days_dir, f"batch_id={batch_id}")))
        lines.unpersist()
    return add


def run_daily_revenue_stream(spark: SparkSession, feed_dir: str, feed_glob: str, out_dir: str,
                             checkpoint: str, files_per_batch: int = 1000) -> None:
    """Process everything available in the feed, then stop (re-running resumes)."""
    schema = spark.read.option("pathGlobFilter", feed_glob).parquet(feed_dir).schema
    feed = (spark.readStream.schema(schema).option("pathGlobFilter", feed_glob)
            .option("maxFilesPerTrigger", files_per_batch).parquet(feed_dir))
    q = (feed.select("line_id", "upload_id", "sold_at", "revenue", "loaded_at").writeStream.foreachBatch(_add_batch(out_dir))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def daily_revenue_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Revenue and number of lines of every (upload_id, day)."""
    return (spark.read.parquet(os.path.join(out_dir, "days")).groupBy(*KEY)
            .agg(F.sum("revenue").cast("double").alias("revenue"), F.sum("lines").cast("long").alias("lines")))
