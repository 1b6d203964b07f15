"""Session construction and the shared work folder.

Jobs that write tables, archives or streaming progress keep them under a
folder on shared storage.  On a cluster that folder is the one named by
``spark.checkpoint.dir``; a local session without that setting gets a fresh
temporary folder (tests and single-machine runs only).
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "coinledger",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session configured the way the library expects: UTC, AQE on, no UI."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.variant.allowDuplicateKeys", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Root folder for tables, archives and checkpoints of this session.

    Uses ``spark.checkpoint.dir``.  Only a session whose executors run inside
    the driver process may leave it unset; it then gets a private temporary
    folder.  On a cluster such a folder would scatter files over the machines,
    so an unset folder is an error there.
    """
    context = spark.sparkContext
    configured = (spark.conf.get("spark.checkpoint.dir", None)
                  or context.getConf().get("spark.checkpoint.dir", None))
    if not configured:
        if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = "file://" + tempfile.mkdtemp(prefix="coinledger-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if context._jsc.sc().getCheckpointDir().isEmpty():
        context.setCheckpointDir(configured)
    return configured.rstrip("/")


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a folder through Spark's file systems, whatever store it is in."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(hadoop_path)


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    path = f"{shared_dir(spark)}/coinledger/{label}-{uuid.uuid4().hex[:12]}"
    make_dirs(spark, path)
    return path
