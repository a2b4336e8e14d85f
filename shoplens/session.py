"""Session settings and the shared working folder for jobs that write files."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here is written for: UTC wall clock, adaptive execution
# (runtime broadcast choice, skew-join splitting, partition coalescing toward
# 128 MB shuffle partitions), 256 MB scan splits, Arrow for the few pandas
# steps, and no web UI. On a large cluster also set
# spark.sql.shuffle.partitions to about the largest shuffle's bytes / 128 MB
# (thousands at 100 TB); adaptive execution merges partitions that come out
# smaller.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "shoplens",
                  extra_conf: dict | None = None) -> SparkSession:
    """Create or get a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep stream checkpoints, hand-off tables, models and table versions
    below it, so they survive the loss of any executor. On a cluster the
    setting must be present. A local session without it gets a fresh folder,
    which is then registered as the session's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor shares before running jobs that write files")
    root = tempfile.mkdtemp(prefix="shoplens-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_folder_name(job: str) -> str:
    """A name that no other run of ``job`` has."""
    return f"{job}-{uuid.uuid4().hex[:12]}"


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the checkpoint root for one run of ``job``."""
    path = f"{checkpoint_root(spark)}/shoplens/{new_folder_name(job)}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return path
