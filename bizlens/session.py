"""Session helpers: a tuned local/cluster SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on.  AQE coalesces small shuffles and splits skewed
# partitions (one upload can hold a third of all ledger lines); timestamps carry no
# zone, so the session zone is pinned to UTC to make day boundaries stable.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(master: str | None = None, app_name: str = "bizlens",
                shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Return (or create) a SparkSession with the engine's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    On a cluster this must be a shared file system every executor reaches; it is never
    replaced by a machine-local temporary folder.  A session on one machine without such a
    setting gets a new temporary folder."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="bizlens-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; configure a shared checkpoint folder")
    return root


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Keep the configured checkpoint folder; only when none is configured (as in local
    tests) set ``fallback`` on the context."""
    conf_root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(conf_root)
        return conf_root
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(fallback)
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder for job-owned intermediate tables."""
    return os.path.join(checkpoint_root(spark), *parts)


def landed(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a new folder below the shared checkpoint folder and read back.

    A job that uses a result many times so neither computes nor plans it again, and a lost
    executor costs a re-read."""
    path = scratch_path(df.sparkSession, job, uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """``df`` over at least as many partitions as there are cores: a small file is otherwise read
    and worked on by one task.  Larger inputs are left as they are."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
