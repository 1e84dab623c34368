"""Session helpers: building a session and finding shared scratch space.

Jobs that write tables, stream checkpoints or models put them under the
folder the cluster names in ``spark.checkpoint.dir``; that folder must be on
storage every executor can reach (HDFS, S3, a shared mount).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "ledgerlens",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs expect.

    Adaptive execution re-plans joins and coalesces shuffle partitions at
    run time, and ANSI mode stays on: the jobs use ``try_*`` functions
    wherever bad input must become NULL.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if driver_memory:
        # Only takes effect when this call starts the JVM (local mode).
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    if checkpoint_dir and not _checkpoint_root(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def _checkpoint_root(spark: SparkSession) -> str | None:
    root = spark.sparkContext.getCheckpointDir()
    if root:
        # getCheckpointDir appends a per-application folder; keep using it.
        return root
    return spark.conf.get("spark.checkpoint.dir", None)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the session's checkpoint directory.

    Nothing is created here; Spark writers and streaming checkpoints create
    the folder when they first write to it.
    """
    root = _checkpoint_root(spark)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so "
            "written tables, models and stream checkpoints survive executor loss")
    return f"{root.rstrip('/')}/ledgerlens/{name}-{uuid.uuid4().hex}"
