"""Spark session settings and the shared working folder.

Jobs that write intermediate tables (sinks, streams, models) put them under
the folder the cluster names in ``spark.checkpoint.dir``; that folder is
shared by all executors, so the files survive the loss of any one of them.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with skew
# splitting, and Arrow for the few pandas-backed steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Remove checkpoint files once the DataFrames that wrote them are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Only applies when this call launches the JVM (local runs, tests, benchmarks).
    "spark.driver.memory": "8g",
}


def build_session(app_name: str = "brandtrace", master: str | None = None,
                  conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir``. When it is unset and Spark runs in
    local mode, a fresh folder is created and registered; on a cluster an
    unset folder is an error, because a machine-local folder would not be
    visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder")
        root = tempfile.mkdtemp(prefix="brandtrace-checkpoints-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    path = f"{root}/brandtrace/{purpose}-{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


@contextmanager
def freed_shuffles(spark: SparkSession):
    """Queries run inside remove their shuffle files when they end, not whenever the driver collects garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


class Stored:
    """A table in a new working folder of its own, which can be removed once nothing reads it any more."""

    def __init__(self, spark: SparkSession, purpose: str, schema):
        self.spark, self.schema, self.path = spark, schema, work_dir(spark, purpose)

    def add(self, rows: DataFrame, partition_by: tuple[str, ...] = ()) -> Stored:
        with freed_shuffles(self.spark):
            rows.select("*").write.option("compression", "zstd").mode("append").partitionBy(*partition_by).parquet(self.path)
        return self

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def remove(self, part: str = "") -> None:
        """Delete the table, or only the rows in the folder ``part`` of a partitioned one."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{part}")
        folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
