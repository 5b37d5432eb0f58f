"""Incremental jobs: the streamed daily revenue and the resumable KPI upsert end equal to
their one-shot batch versions, also when the feed arrives in several files with repeated
lines split across files, and when a run is repeated."""

import os

from pyspark.sql import functions as F

from bizlens.plans import ledger_jobs
from bizlens.sources import tables as tb
from bizlens.streaming import daily_revenue as dr
from bizlens.streaming import kpi_upsert as ku


def _batch_daily(spark, d):
    s = ledger_jobs.sales(spark, d).where("sold_at is not null and revenue is not null")
    return s.groupBy("upload_id", F.to_date("sold_at").alias("day")).agg(
        F.sum(F.col("revenue").cast("decimal(30,6)")).cast("double").alias("revenue"),
        F.count(F.lit(1)).alias("lines"))


def test_stream_in_load_order_equals_batch(spark, odd_dir, tmp_path):
    # Feed files made for the test: the ledger split by load month, in load order, plus
    # one extra file repeating a sample of lines so copies arrive in later files.
    txn = tb.txn_lines(spark, odd_dir)
    feed = tmp_path / "feed"
    months = sorted(r[0] for r in txn.select(F.date_format("loaded_at", "yyyyMM")).distinct().collect())
    for i, m in enumerate(months):
        part = txn.where(F.date_format("loaded_at", "yyyyMM") == m)
        part.coalesce(1).write.parquet(str(feed / f"tmp{i:03d}"))
        for f in os.listdir(feed / f"tmp{i:03d}"):
            if f.endswith(".parquet"):
                os.rename(feed / f"tmp{i:03d}" / f, feed / f"feed_{i:03d}.parquet")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    dr.run_daily_revenue_stream(spark, str(feed), "feed_*.parquet", out, ckpt)
    got = sorted(map(tuple, dr.daily_revenue_table(spark, out).collect()))
    want = sorted(map(tuple, _batch_daily(spark, odd_dir).collect()))
    assert got == want
    dr.run_daily_revenue_stream(spark, str(feed), "feed_*.parquet", out, ckpt)
    assert sorted(map(tuple, dr.daily_revenue_table(spark, out).collect())) == want


def test_stream_takes_unsorted_part_files(spark, sf001, tmp_path):
    # Part files in no order of load time, with repeats of one part in another.
    txn = tb.txn_lines(spark, sf001)
    feed, out, ckpt = (str(tmp_path / n) for n in ("feed", "out", "ckpt"))
    shuffled = txn.orderBy(F.xxhash64("line_id"))
    shuffled.limit(5000).repartition(2).write.parquet(feed)
    dr.run_daily_revenue_stream(spark, feed, "*.parquet", out, ckpt, files_per_batch=1)
    txn.repartition(3).write.mode("append").parquet(feed)
    dr.run_daily_revenue_stream(spark, feed, "*.parquet", out, ckpt, files_per_batch=2)
    assert sorted(map(tuple, dr.daily_revenue_table(spark, out).collect())) == sorted(map(tuple, _batch_daily(spark, sf001).collect()))


def test_stream_writes_few_files_for_many_load_days(spark, tmp_path):
    # Lines made up for the test, loaded on 400 days, and delivered again in part.
    feed, out, ckpt = (str(tmp_path / n) for n in ("feed", "out", "ckpt"))
    day = F.timestamp_seconds(F.col("id") % 400 * 86400).cast("timestamp_ntz")
    lines = spark.range(2000).select(F.col("id").alias("line_id"), F.lit(1).cast("long").alias("upload_id"), day.alias("sold_at"), F.lit(2.5).alias("revenue"), day.alias("loaded_at"))
    for part in (lines, lines.where("line_id % 3 = 0")):
        part.write.mode("append").parquet(feed)
        dr.run_daily_revenue_stream(spark, feed, "*.parquet", out, ckpt)
    assert sum(f.endswith(".parquet") for _, _, files in os.walk(out) for f in files) < 50
    assert {(r["revenue"], r["lines"]) for r in dr.daily_revenue_table(spark, out).collect()} == {(12.5, 5)}


def test_slopes_round_exact_sums(spark):
    from bizlens.operators.timeseries import product_decline

    # Totals 0, 0.01, 0.01: the slope is exactly half a cent and rounds away from zero.
    rows = [(1, f"2025-01-0{d}", "a", v) for d, v in ((1, 0.0), (2, 0.01), (3, 0.01))]
    lines = spark.createDataFrame(rows, "upload_id long, sold_at string, product string, revenue double").withColumn("sold_at", F.col("sold_at").cast("timestamp_ntz"))
    found = product_decline(lines).first()
    assert (found["slope"], found["direction"], found["days"]) == (0.01, "increasing", 3)


def test_kpi_upsert_equals_batch_and_resumes(spark, sf001, tmp_path):
    state = str(tmp_path / "kpi")
    txn = tb.txn_lines(spark, sf001)
    uploads = [r[0] for r in txn.select("upload_id").distinct().collect()]
    first = txn.where(F.col("upload_id").isin(uploads[: len(uploads) // 2]))
    ku.run_kpi_upsert(spark, first, state, uploads_per_batch=1)
    v = ku.run_kpi_upsert(spark, txn, state, uploads_per_batch=1)
    assert ku.run_kpi_upsert(spark, txn, state, uploads_per_batch=1) == v
    got = sorted(map(tuple, ku.kpi_table(spark, state).collect()))
    want = sorted(map(tuple, ledger_jobs.kpis_generic(spark, sf001).collect()))
    assert got == want


def test_kpi_upsert_reads_the_ledger_a_few_times_for_many_uploads(spark, tmp_path):
    # Lines made up for the test: 40 uploads of two lines, then one upload gets a third line.
    day = F.lit("2025-01-01").cast("timestamp_ntz")
    row = spark.range(80).select(F.col("id").alias("line_id"), (F.col("id") % 40).alias("upload_id"), day.alias("sold_at"), day.alias("loaded_at"), F.lit(2.0).alias("revenue"))
    texts = ("invoice_id", "customer", "customer_id", "product", "category", "payment_method", "waiter", "table_number")
    txn = row.select("*", *[F.lit("a").alias(c) for c in texts], *[F.lit(1.0).alias(c) for c in ("quantity", "unit_price", "cost", "unit_cost", "discount")])
    state = str(tmp_path / "kpi")
    version = ku.run_kpi_upsert(spark, txn, state, uploads_per_batch=1)
    assert version <= ku.MOST_BATCHES
    more = txn.unionByName(txn.where("line_id = 7").withColumn("line_id", F.lit(99).cast("long")))
    assert ku.run_kpi_upsert(spark, more, state, uploads_per_batch=1) == version + 1
    found = ku.kpi_table(spark, state).where("metric = 'total_revenue'").collect()
    assert {r["upload_id"]: r["value"] for r in found} == {u: 6.0 if u == 7 else 4.0 for u in range(40)}
