"""Spark session settings and the shared working folder.

Jobs that write files (exports, curated tables, stream checkpoints) put them
under the folder the cluster names in ``spark.checkpoint.dir``.  On a local
master with no such setting a private temporary folder is created once per
session, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session settings every job relies on: UTC timestamps, adaptive execution
# with skew-join splitting, and Arrow batches for the few Python steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "detframe", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="detframe-")
    sc.setCheckpointDir(local)
    return local


def shared_dir(spark: SparkSession) -> str:
    """Root of the shared working folder (the session's checkpoint folder)."""
    root = _checkpoint_dir(spark)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, never reused folder under the shared root, for one run's output."""
    path = f"{shared_dir(spark)}/detframe/{purpose}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1) if path.startswith("file:") else path, exist_ok=True)
    return path


def checkpoint(df, *partition_by: str):
    """Cut lineage: write the frame as Parquet in the shared folder and read it back.

    The plan runs once, the written table survives the loss of any executor,
    and later stages read only the columns they need.  With ``partition_by``
    columns, a filter on them reads only the files it needs.  Such a table has no
    files when it has no rows, so its columns are given when it is read.
    """
    path = f"{shared_dir(df.sparkSession)}/detframe/stage/{uuid.uuid4().hex}"
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(path)
    reader = df.sparkSession.read.schema(df.schema) if partition_by else df.sparkSession.read
    return reader.parquet(path)


class StageTables:
    """Tables between the steps of a long job, which are dropped as soon as no later step reads them.

    Like ``checkpoint``, but a job with many rounds does not keep all of its rounds on
    disk.  Only folders that this object has written are ever removed.
    """

    def __init__(self):
        self._written: list[tuple[DataFrame, str]] = []

    def write(self, df: DataFrame) -> DataFrame:
        """Write a frame in the shared folder and read it back."""
        path = f"{shared_dir(df.sparkSession)}/detframe/stage/{uuid.uuid4().hex}"
        df.write.option("compression", "zstd").parquet(path)
        table = df.sparkSession.read.parquet(path)
        self._written.append((table, path))
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Remove written tables; frames that still read them can no longer be used."""
        for table, path in [entry for entry in self._written if any(entry[0] is table for table in tables)]:
            context = table.sparkSession.sparkContext
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
        self._written = [entry for entry in self._written if all(entry[0] is not table for table in tables)]
