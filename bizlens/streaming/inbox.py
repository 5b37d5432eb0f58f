"""Monthly sales of received spreadsheet files, kept current as files arrive.

A stream brings files in any order and number.  Each batch reads and cleans the files that no
earlier commit has, and commits their monthly totals, the reasons for whatever could not be used,
and their ids together.  So a batch that is repeated after a stop finds its files done, and a file
is read once however often it is delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.functions.money import DEC
from bizlens.plans.sheet_jobs import SheetRun, canonical_rows
from bizlens.session import landed
from bizlens.sources.snapshots import Snapshots
from bizlens.sources.spreadsheets import FILE_FORMATS, parse_uploads, received_files

TOTALS_SCHEMA = "file_id bigint, sheet string, month string, revenue double, lines bigint"


def monthly_sales(cleaned: DataFrame) -> DataFrame:
    """Revenue and number of cleaned rows per file, sheet and month; rows need a date and revenue."""
    return cleaned.where("date is not null and revenue is not null") \
        .groupBy(F.col("upload_id").alias("file_id"), "sheet", F.date_format("date", "yyyy-MM").alias("month")) \
        .agg(F.sum(F.col("revenue").cast(DEC)).cast("double").alias("revenue"), F.count(F.lit(1)).alias("lines"))


def take_files(files: DataFrame, aliases: DataFrame, store: Snapshots) -> None:
    """Read those of ``files(file_id, file_name, content)`` that ``store`` does not have yet, and
    commit their ``totals``, ``problems`` and ``files``."""
    done = store.read("files")
    fresh = files.join(done, "file_id", "left_anti") if done is not None else files
    if fresh.isEmpty():
        return
    if not fresh.groupBy("file_id").count().where("count > 1").isEmpty():  # the usual case need not shuffle the files
        fresh = fresh.dropDuplicates(["file_id"])
    # Many received files can lie in one stored file, which one task would read and parse alone.
    raw = landed(parse_uploads(received_files(fresh.repartition("file_id"))), "inbox")
    run = SheetRun.over(raw.where("error is null").drop("error"), aliases)
    totals = landed(monthly_sales(canonical_rows(run)), "inbox")
    kind = F.lower(F.regexp_extract("file_name", r"\.([^.]*)$", 1))
    unread = raw.where("error is not null").select(F.col("upload_id").alias("file_id"), "sheet", F.col("error").alias("reason")) \
        .unionByName(fresh.where(~kind.isin(*FILE_FORMATS)).select("file_id", F.lit(None).cast("string").alias("sheet"), F.concat(F.lit("unsupported format: "), kind).alias("reason")))
    sheets = raw.where("error is null").select(F.col("upload_id").alias("file_id"), "sheet").distinct()
    counted = totals.select(F.col("file_id").alias("id"), F.col("sheet").alias("name")).distinct()
    useless = sheets.join(counted, (F.col("file_id") == F.col("id")) & F.col("sheet").eqNullSafe(F.col("name")), "left_anti") \
        .select("file_id", "sheet", F.lit("no rows with both date and revenue").alias("reason"))
    store.commit(append={"totals": totals, "problems": unread.unionByName(useless), "files": fresh.select("file_id")})


def refresh(feed: DataFrame, aliases: DataFrame, store: Snapshots, checkpoint: str) -> None:
    """Take every file that the stream ``feed(file_id, file_name, content)`` has now, then stop.
    ``checkpoint`` keeps the stream's progress."""
    feed.writeStream.foreachBatch(lambda batch, _: take_files(batch, aliases, store)) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
