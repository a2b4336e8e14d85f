"""Writers: event archives, CSV exports, keyed snapshot tables and JDBC.

Keyed tables are kept as numbered snapshot versions under one folder. A new
version is written beside the old one and becomes visible only once its
``_SUCCESS`` marker exists, so a reader never sees a half-written table and a
writer never overwrites the version it is reading.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators.blocklist import merge_blocklist, upsert_blocklist
from shoplens.session import new_folder_name, new_work_dir
from shoplens.sources.files import ARCHIVE_TIME_FORMAT, path_exists
from shoplens.sources.schemas import BLOCKLIST_LOG_SCHEMA

_VERSION_PREFIX = "version="
# Below an appended blocklist. Readers of its JSON files skip names that begin with "_".
_COMPACTED = "_compacted"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below ``spark.checkpoint.dir`` and read it back.

    Later steps read the files, so what follows neither recomputes ``df`` nor
    depends on an executor that has gone since. The files stay until the
    owner of the checkpoint folder clears it.
    """
    spark = df.sparkSession
    path = f"{new_work_dir(spark, name)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_hour_folders(events: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Add UTC year, month, day and hour of ``ts`` as partition columns.

    Derived from epoch seconds, so they do not depend on the session zone.
    NULL times give NULL partition values, which land in a folder of their own.
    """
    secs = F.unix_seconds(F.col(ts))
    day = F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))
    return (events.withColumn("year", F.year(day)).withColumn("month", F.month(day))
            .withColumn("day", F.dayofmonth(day))
            .withColumn("hour", (F.floor(secs / F.lit(3600)) % F.lit(24)).cast("int")))


def archive_events(events: DataFrame, path: str, ts: str = "timestamp") -> None:
    """Append events as JSON lines, gzipped, in year/month/day/hour folders of ``ts``."""
    (with_hour_folders(events, ts).write.mode("append")
     .partitionBy("year", "month", "day", "hour").option("compression", "gzip")
     .option("timestampFormat", ARCHIVE_TIME_FORMAT).json(path))


def read_archive(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an archive written by ``archive_events``; partition columns kept."""
    full = T.StructType(schema.fields + [T.StructField(n, T.IntegerType())
                                         for n in ("year", "month", "day", "hour")])
    return spark.read.schema(full).option("timestampFormat", ARCHIVE_TIME_FORMAT).json(path)


def read_archive_day(spark: SparkSession, path: str, schema: T.StructType, day: dt.date) -> DataFrame:
    """One UTC day of an archive in hour folders; only that day's folders are read.

    A missing archive or day gives an empty table.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return read_archive(spark, path, schema).where(
        (F.col("year") == day.year) & (F.col("month") == day.month) & (F.col("day") == day.day)
    ).select(*schema.fieldNames())


def export_csv(df: DataFrame, prefix: str) -> None:
    """Append the result as new CSV files with a header under ``prefix``.

    Earlier files are never rewritten; NULL is written as an empty field. Outer
    spaces, quotes and line breaks in values are kept.
    """
    (df.write.mode("append").option("header", "true").option("emptyValue", '""').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(prefix))


def save_blocklist(flagged: DataFrame, target: str, mode: str) -> None:
    """Write flagged IPs: ``append`` JSON rows, or ``upsert`` into a keyed table.

    ``listed_at`` says from when on an entry blocks; without that column it
    blocks whatever arrived before its expiry. Read both with ``read_blocklist``.
    """
    if "listed_at" not in flagged.columns:
        flagged = flagged.withColumn("listed_at", F.lit(None).cast("timestamp"))
    rows = flagged.where(F.col("user_ip").isNotNull()).select(*BLOCKLIST_LOG_SCHEMA.fieldNames())
    if mode == "append":
        rows.write.mode("append").option("timestampFormat", ARCHIVE_TIME_FORMAT).json(target)
    elif mode == "upsert":
        old = read_latest_version(flagged.sparkSession, target)
        write_version(upsert_blocklist(rows) if old is None else merge_blocklist(old, rows), target)
    else:
        raise ValueError(f"unknown blocklist output mode: {mode!r}")


def read_blocklist(spark: SparkSession, path: str) -> DataFrame:
    """The blocklist as it is now, whichever way ``save_blocklist`` wrote it.

    An absent blocklist is empty (nothing blocked); one that exists but cannot
    be read raises, rather than letting blocked traffic through.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], BLOCKLIST_LOG_SCHEMA)
    keyed = read_latest_version(spark, path)
    if keyed is not None:
        return keyed
    kept, replaced = _compacted_entries(spark, path)
    if kept is None:
        return _read_entries(spark, [path])
    newer = [f"{path}/{name}" for name in _entry_files(spark, path) if name not in replaced]
    return kept.unionByName(_read_entries(spark, newer)) if newer else kept


def _read_entries(spark: SparkSession, paths: list[str]) -> DataFrame:
    return (spark.read.schema(BLOCKLIST_LOG_SCHEMA).option("timestampFormat", ARCHIVE_TIME_FORMAT)
            .option("mode", "FAILFAST").json(paths))


def _entry_files(spark: SparkSession, path: str) -> list[str]:
    fs, root = _fs(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(root)]
    return sorted(name for name in names if not name.startswith(("_", ".")))


def _compacted_entries(spark: SparkSession, path: str) -> tuple[DataFrame | None, set[str]]:
    """What the last ``expire_blocklist`` kept, and the appended files that it stands for."""
    index = read_latest_version(spark, f"{path}/{_COMPACTED}/index")
    if index is None:
        return None, set()
    rows = index.collect()
    folder = next(row.name for row in rows if row.kind == "kept")
    kept = spark.read.schema(BLOCKLIST_LOG_SCHEMA).parquet(f"{path}/{_COMPACTED}/{folder}")
    return kept, {row.name for row in rows if row.kind == "replaced"}


def expire_blocklist(spark: SparkSession, path: str, now_epoch: int) -> None:
    """Take entries that end at ``now_epoch`` or before out of the stored blocklist.

    What arrives from then on is judged as before. Run it with a clock that
    no stream still has to catch up with. Entries without expiry stay.

    In an appended blocklist, the entries that stay are written together, and
    an index names the files they stand for. Readers turn to them once the index
    is complete, and read files appended since along with them. Replaced files
    are no longer read; the owner may delete them later. A keyed blocklist gets
    a new version and must have no other writer meanwhile. A run that fails
    leaves the blocklist as it was.
    """
    if not path_exists(spark, path):
        return
    lasting = F.col("expires_on").isNull() | (F.col("expires_on") > F.lit(now_epoch))
    keyed = read_latest_version(spark, path)
    if keyed is not None:
        if not keyed.where(~lasting).isEmpty():
            write_version(keyed.where(lasting), path)
        return
    kept, replaced = _compacted_entries(spark, path)
    files = _entry_files(spark, path)
    newer = [f"{path}/{name}" for name in files if name not in replaced]
    if not newer and (kept is None or kept.where(~lasting).isEmpty()):
        return
    parts = ([] if kept is None else [kept]) + ([_read_entries(spark, newer)] if newer else [])
    folder = new_folder_name("kept")
    (reduce(DataFrame.unionByName, parts).where(lasting).hint("rebalance")
     .write.parquet(f"{path}/{_COMPACTED}/{folder}"))
    index = [("kept", folder)] + [("replaced", name) for name in files]
    write_version(spark.createDataFrame(index, "kind string, name string").coalesce(1), f"{path}/{_COMPACTED}/index")


def list_versions(spark: SparkSession, table: str) -> list[int]:
    """Complete snapshot versions of ``table``, oldest first."""
    if not path_exists(spark, table):
        return []
    fs, root = _fs(spark, table)
    versions = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_VERSION_PREFIX):
            marker = status.getPath().suffix("/_SUCCESS")
            if fs.exists(marker):
                versions.append(int(name[len(_VERSION_PREFIX):]))
    return sorted(versions)


def read_latest_version(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest complete snapshot of ``table``, or None when there is none."""
    versions = list_versions(spark, table)
    if not versions:
        return None
    return spark.read.parquet(f"{table.rstrip('/')}/{_VERSION_PREFIX}{versions[-1]}")


def write_version(df: DataFrame, table: str) -> int:
    """Write ``df`` as the next snapshot version of ``table``; return its number.

    The new version is materialised before it is published, which also cuts
    the lineage back to the version it was derived from.
    """
    spark = df.sparkSession
    fs, _ = _fs(spark, table)
    existing = []
    if path_exists(spark, table):
        existing = [int(s.getPath().getName()[len(_VERSION_PREFIX):])
                    for s in fs.listStatus(_fs(spark, table)[1])
                    if s.getPath().getName().startswith(_VERSION_PREFIX)]
    number = max(existing, default=-1) + 1
    df.write.mode("errorifexists").parquet(f"{table.rstrip('/')}/{_VERSION_PREFIX}{number}")
    return number


def copy_to_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
                 properties: dict | None = None) -> None:
    """Create ``table`` when absent and insert every row (or overwrite).

    The table has no key, so appending the same rows twice doubles them.
    Rows are sent in batches by the executors holding them; at most
    ``numPartitions`` (default 8) connections write at once, so a wide
    cluster does not flood the database.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError(f"unknown copy mode: {mode!r}")
    props = {"batchsize": "1000", "numPartitions": "8", **(properties or {})}
    df.write.mode(mode).jdbc(url, table, properties=props)


def read_jdbc(spark: SparkSession, url: str, table: str,
              properties: dict | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties or {})
