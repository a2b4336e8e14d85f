"""Readers for the shop's file formats: JSON-line archives and CSV files.

All readers pass a fixed schema, so no inference pass touches the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import text_after_first_tab
from shoplens.sources.schemas import CATALOG_SCHEMA, CORPUS_SCHEMA, VIEW_SCHEMA

# Archive timestamps are written with microseconds and an offset; the reader
# also accepts whole seconds with a 'Z'.
ARCHIVE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, asked of the path's own file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders right below ``path``; none if it doesn't exist."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(folder) if status.isDirectory())


def day_folder(base: str, day: dt.date) -> str:
    """``base/yyyy/MM/dd``, the bare date-folder layout of the views archive."""
    return f"{base.rstrip('/')}/{day:%Y/%m/%d}"


def read_view_day(spark: SparkSession, base: str, day: dt.date) -> DataFrame:
    """One day of archived views from ``base/yyyy/MM/dd/`` (JSON lines).

    The day is chosen by folder, so only that folder is listed and read. A
    day without a folder gives an empty table rather than an error.
    """
    folder = day_folder(base, day)
    if not path_exists(spark, folder):
        return spark.createDataFrame([], VIEW_SCHEMA)
    return (spark.read.schema(VIEW_SCHEMA).option("recursiveFileLookup", "true")
            .json(folder))


def register_log_table(spark: SparkSession, name: str, root: str,
                       schema=VIEW_SCHEMA) -> DataFrame:
    """Expose a whole JSON-line archive under ``root`` as table ``name``.

    Bare nested date folders carry no ``key=value`` names, so the reader looks
    through every level instead of expecting partition folders.
    """
    df = spark.read.schema(schema).option("recursiveFileLookup", "true").json(root)
    df.createOrReplaceTempView(name)
    return spark.table(name)


def read_items(spark: SparkSession, path: str) -> DataFrame:
    """The four-column item catalog from CSV with a header line.

    Lines may end in LF or CRLF, also within one file, and quoted fields may
    hold line breaks. Empty fields read as NULL.
    """
    rows = (spark.read.schema(CATALOG_SCHEMA).option("header", "true").option("lineSep", "\n")
            .option("multiLine", "true").option("quote", '"').option("escape", '"')
            .option("enforceSchema", "true").csv(path))
    # Lines are cut at LF, so that none is lost; what CRLF leaves stands in the last column.
    last = F.regexp_replace("category", r"\r\z", "")
    return rows.withColumn("category", F.when(last != "", last))


def read_labeled_corpus(spark: SparkSession, path: str) -> DataFrame:
    """The ``email,label`` corpus: quoted fields may span lines and be long."""
    return (spark.read.schema(CORPUS_SCHEMA).option("header", "true")
            .option("multiLine", "true").option("quote", '"').option("escape", '"')
            .option("maxCharsPerColumn", "-1").csv(path))


def text_corpus_messages(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Messages of tab-separated corpus lines, lower-cased."""
    return lines.select(F.lower(text_after_first_tab(line_col)).alias("message"))


def read_text_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read a tab-separated message file; one message per line."""
    return text_corpus_messages(spark.read.text(path).withColumnRenamed("value", "line"))


def read_event_stream(spark: SparkSession, path: str, schema, fmt: str = "json",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Views or reviews arriving as files under ``path``, as an unbounded table.

    The schema is fixed; ``max_files_per_trigger`` bounds a micro-batch. Times in
    JSON may be whole seconds or carry fractions.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.format(fmt).load(path)


def watch_results(spark: SparkSession, prefix: str, schema) -> DataFrame:
    """Each new ``.csv`` file under ``prefix`` (UTF-8, with header), as a stream.

    Fields are read as text exactly as written: an empty field stays ''.
    The file's name and modification time come with every row in
    ``_metadata``.
    """
    return (spark.readStream.schema(schema).option("header", "true")
            .option("pathGlobFilter", "*.csv").option("nullValue", "\u0000")
            .option("emptyValue", "").option("multiLine", "true").option("escape", '"').csv(prefix)
            .select(*schema.fieldNames(), "_metadata"))
