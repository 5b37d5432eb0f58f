"""Several tables that change together.

Every commit writes its tables to new folders and then a manifest, a small file that names the
folders of all tables.  The manifest appears in one step and under the next free number, so a
reader sees the tables of one commit or of the one before it, never a mixture.  What a stopped
run has written without a manifest is never read."""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

#: With more folders than this, a table is written anew as one.
MOST_FOLDERS = 50


class Snapshots:
    """The tables below ``root``, a folder in any store that Spark writes to and that can rename a
    file in one step."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def _numbers(self) -> list[int]:
        folder = self._path(self.root, "manifests")
        names = [status.getPath().getName() for status in self._files.listStatus(folder)] if self._files.exists(folder) else []
        return sorted(int(name[:-5]) for name in names if name.endswith(".json"))

    def manifest(self) -> dict:
        """The last commit: its number, the folders and columns of every table, and its notes."""
        numbers = self._numbers()
        if not numbers:
            return {"number": 0, "tables": {}, "notes": {}}
        stream = self._files.open(self._path(self.root, f"manifests/{numbers[-1]:012}.json"))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def read(self, name: str, manifest: dict | None = None) -> DataFrame | None:
        """A table as of ``manifest`` (default: the last commit); None if no commit has it.  Tables
        read with the same manifest belong together."""
        table = (manifest or self.manifest())["tables"].get(name)
        return table and self.spark.read.schema(table["columns"]).parquet(*(os.path.join(self.root, folder) for folder in table["folders"]))

    def commit(self, replace: dict[str, DataFrame] | None = None, append: dict[str, DataFrame] | None = None, notes: dict | None = None) -> int:
        """Write tables and make them visible together; returns the commit's number.  Tables that
        are not named stay.  Fails, and changes nothing, if another run commits meanwhile."""
        before, run = self.manifest(), uuid.uuid4().hex
        tables = dict(before["tables"])
        for name, rows in {**(replace or {}), **(append or {})}.items():
            kept = tables[name]["folders"] if name in (append or {}) and name in tables else []
            if len(kept) >= MOST_FOLDERS:
                rows, kept = self.read(name, before).unionByName(rows), []
            rows.write.parquet(os.path.join(self.root, f"data/{run}/{name}"))
            tables[name] = {"folders": [*kept, f"data/{run}/{name}"], "columns": ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)}
        number = before["number"] + 1
        content = json.dumps({"number": number, "tables": tables, "notes": {**before["notes"], **(notes or {})}}).encode()
        draft, final = self._path(self.root, f"data/{run}/manifest"), self._path(self.root, f"manifests/{number:012}.json")
        stream = self._files.create(draft)
        stream.write(content)
        stream.close()
        self._files.mkdirs(final.getParent())
        if self._files.exists(final) or not self._files.rename(draft, final):
            raise RuntimeError(f"another run committed number {number} to {self.root}")
        return number
