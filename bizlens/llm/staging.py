"""Intermediate tables in the cluster's shared folder.

Iterative jobs cut their lineage by writing a table below ``spark.checkpoint.dir`` and reading
it again: a lost executor then costs a re-read, not a recomputation of all rounds."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from bizlens.session import scratch_path


class Staging:
    """One run's folder of intermediate tables; the name is new for every run."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = scratch_path(spark, f"{purpose}-{uuid.uuid4().hex}")
        self._written: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as a table of this run and return it read back."""
        df.write.parquet(self.path(name), compression="zstd")
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def drop(self, name: str) -> None:
        """Delete a table that this run wrote and no longer reads."""
        if name in self._written:
            self._written.remove(name)
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def small_batches(spark: SparkSession) -> None:
    """Let the session pass rows to Python a few megabytes at a time.  Spark's usual batches count
    rows, however long their texts, and their buffers stay allocated for later stages."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
