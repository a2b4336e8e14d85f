"""Idempotent micro-batch output for ``foreachBatch`` jobs.

``foreachBatch`` runs at least once per batch id: after a failure Spark
replays the same batch. An attempt at batch N writes to a folder whose name
begins with ``_``, which Spark's file sources skip, and is renamed to
``microbatch=N`` once complete. A replayed batch that finds that folder writes
nothing. So readers and streams see each batch once and never a part of it.
The file system has to rename folders in one step, as HDFS and local disks do.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/microbatch={batch_id}"


def _file_system(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def write_batch_once(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> bool:
    """Write ``df`` for ``batch_id`` unless an earlier attempt completed it.

    Returns True when this call wrote the batch.
    """
    spark = df.sparkSession
    fs, target = _file_system(spark, batch_folder(root, batch_id))
    if fs.exists(target):
        return False
    attempt = f"{root.rstrip('/')}/_attempt-{batch_id}-{uuid.uuid4().hex}"
    df.write.format(fmt).save(attempt)
    if not fs.rename(_file_system(spark, attempt)[1], target):
        raise RuntimeError(f"could not complete {target}")
    return True


def read_batch(spark: SparkSession, root: str, batch_id: int, schema, fmt: str = "parquet") -> DataFrame:
    """One completed batch under ``root``; no rows if there is none of that number."""
    fs, folder = _file_system(spark, batch_folder(root, batch_id))
    if not fs.exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).load(batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema, fmt: str = "parquet") -> DataFrame:
    """All completed batches under ``root`` as one table."""
    fs, pattern = _file_system(spark, f"{root.rstrip('/')}/microbatch=*")
    folders = [str(status.getPath().toString()) for status in (fs.globStatus(pattern) or [])]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).load(folders).select(*schema.fieldNames())


def ensure_folder(spark: SparkSession, path: str) -> str:
    """Create ``path`` (and parents) when absent, so a file stream can start on it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)
    return path
