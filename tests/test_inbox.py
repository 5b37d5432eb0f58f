"""Monthly sales of received files.  All files are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from bizlens.plans import incremental_jobs
from bizlens.sources import tables as tb
from bizlens.sources.snapshots import Snapshots
from bizlens.sources.spreadsheets import folder_stream
from bizlens.streaming import inbox

HEAD = "Date,Invoice,Product,Quantity,Revenue\n"


def totals(store):
    return sorted((r["month"], r["revenue"], r["lines"]) for r in store.read("totals").collect())


def test_folder_is_read_file_by_file(spark, sf001, tmp_path):
    folder, aliases = tmp_path / "in", tb.field_aliases(spark, sf001)
    folder.mkdir()
    (folder / "a.csv").write_text(HEAD + "2025-01-03,i1,Tea,1,10.5\n2025-01-04,i2,Milk,1,-2\n2025-02-01,i3,Tea,1,0\n2025-02-02,i4,Tea,2,\n")
    (folder / "notes.pdf").write_bytes(b"%PDF")
    (folder / "bad.xlsx").write_bytes(b"no workbook")
    store, refresh = Snapshots(spark, str(tmp_path / "store")), lambda: inbox.refresh(folder_stream(spark, str(folder), 2), aliases, store, str(tmp_path / "progress"))
    refresh()
    first = [("2025-01", 8.5, 2), ("2025-02", 0.0, 1)]
    assert totals(store) == first
    assert sorted(r["reason"].split(":")[0] for r in store.read("problems").collect()) == ["BadZipFile", "unsupported format"]
    number = store.manifest()["number"]
    refresh()
    assert store.manifest()["number"] == number  # nothing new, nothing read
    (folder / "b.csv").write_text(HEAD + "2025-03-03,i9,Tea,1,7\n2025-03-04,i8,Milk,1,1\n")
    refresh()
    assert totals(store) == [*first, ("2025-03", 8.0, 2)] and store.read("files").count() == 4


def test_any_order_and_stops_give_the_batch_result(spark, odd_dir, tmp_path, monkeypatch):
    files, aliases = tb.table(spark, odd_dir, "inbox_files").select("file_id", "file_name", "content"), tb.field_aliases(spark, odd_dir)
    whole, parts = Snapshots(spark, str(tmp_path / "whole")), Snapshots(spark, str(tmp_path / "parts"))
    inbox.take_files(files, aliases, whole)
    odd, even = files.where("file_id % 2 = 1"), files.where("file_id % 2 = 0")
    with monkeypatch.context() as stopped:
        stopped.setattr(parts, "commit", lambda **_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            inbox.take_files(odd, aliases, parts)
    inbox.take_files(odd.union(odd), aliases, parts)
    inbox.take_files(even.union(odd), aliases, parts)
    for name in ("totals", "problems", "files"):
        assert sorted(map(str, whole.read(name).collect())) == sorted(map(str, parts.read(name).collect())), name
    assert whole.read("totals").count() > 0
    twice = [sorted(map(str, incremental_jobs.inbox_refresh(spark, odd_dir).collect())) for _ in range(2)]
    assert twice[0] == twice[1] == sorted(map(str, whole.read("totals").collect()))
    assert whole.read("totals").groupBy("file_id", "sheet", "month").count().where(F.col("count") > 1).count() == 0


def test_files_that_are_stored_together_are_parsed_by_several_tasks(spark, sf001, tmp_path, monkeypatch):
    files = spark.createDataFrame([(i, f"{i}.csv", (HEAD + "2025-01-03,i1,Tea,1,2\n2025-01-04,i2,Tea,1,3\n").encode()) for i in range(40)], "file_id long, file_name string, content binary")
    tasks, landed = [], inbox.landed
    monkeypatch.setattr(inbox, "landed", lambda df, job: tasks.append(df.rdd.getNumPartitions()) or landed(df, job))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so little data would else get one task
    try:
        store = Snapshots(spark, str(tmp_path / "store"))
        inbox.take_files(files.coalesce(1), tb.field_aliases(spark, sf001), store)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert tasks[0] > 4
    assert store.read("totals").agg(F.sum("revenue"), F.count("file_id")).first() == (200.0, 40)
