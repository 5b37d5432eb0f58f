"""Tables that change together: readers see whole commits only."""

import pytest

from bizlens.sources.snapshots import Snapshots


def ids(frame):
    return sorted(r["id"] for r in frame.collect())


def test_commits_are_whole(spark, tmp_path, monkeypatch):
    store, rows = Snapshots(spark, str(tmp_path / "s")), lambda *n: spark.createDataFrame([(i,) for i in n], "id long")
    assert store.read("a") is None and store.manifest()["number"] == 0
    assert store.commit({"a": rows(1), "b": rows(1)}, notes={"run": 1}) == 1
    old = store.manifest()
    assert store.commit({"a": rows(2)}, {"b": rows(2, 3)}) == 2
    assert ids(store.read("a")) == [2] and ids(store.read("b")) == [1, 2, 3] and store.manifest()["notes"] == {"run": 1}
    assert ids(store.read("a", old)) == ids(store.read("b", old)) == [1]

    broken = rows(9).selectExpr("id", "assert_true(id < 0)")
    with pytest.raises(Exception):  # stops after its first table is written
        store.commit({"a": rows(9), "b": broken})
    assert ids(store.read("a")) == [2] and store.manifest()["number"] == 2

    late = Snapshots(spark, str(tmp_path / "s"))
    monkeypatch.setattr(late, "manifest", lambda: old)
    with pytest.raises(RuntimeError):
        late.commit({"a": rows(5)})
    assert ids(store.read("a")) == [2]


def test_many_appends_become_one_folder(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("bizlens.sources.snapshots.MOST_FOLDERS", 2)
    store = Snapshots(spark, str(tmp_path / "s"))
    for i in range(5):
        store.commit(append={"a": spark.createDataFrame([(i,)], "id long")})
    assert ids(store.read("a")) == [0, 1, 2, 3, 4] and len(store.manifest()["tables"]["a"]["folders"]) <= 2
