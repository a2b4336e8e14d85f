"""Tables stored by UTC day, of which single days are replaced at once.

The rows of a day lie in a folder of their own. An index, kept in versions like
any keyed table, says which folder that is. A writer first stores new folders
and then a new version of the index, so readers find all days as they were or
all as they are now, and a run that fails before that changes nothing. Folders
that the newest index no longer names stay for readers that began earlier; the
owner may clear them later. A table has one writer at a time.

Rows taken out of a table can be kept beside it. The same index names their
folders, so a row is found in one of the two places at any time, never in both.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.session import new_folder_name
from shoplens.sinks.files import read_latest_version, write_version
from shoplens.sources.files import subfolders

_PARTITION = "stored_day"
_INDEX_SCHEMA = "day date, folder string, batch long, aside boolean"


class _Index(NamedTuple):
    """Folder of each day, folders of rows taken out, and the number of the last batch taken in."""
    folders: dict[dt.date | None, str]
    aside: list[tuple[dt.date | None, str]]
    batch: int


def _index(spark: SparkSession, table: str) -> _Index:
    """The newest index; one row a folder."""
    index = read_latest_version(spark, f"{table}/index")
    rows = [] if index is None else index.collect()
    return _Index({row.day: row.folder for row in rows if row.folder and not row.aside},
                  [(row.day, row.folder) for row in rows if row.aside],
                  max((row.batch for row in rows if row.batch is not None), default=-1))


def _publish(spark: SparkSession, table: str, index: _Index) -> None:
    rows = ([(day, folder, None, False) for day, folder in index.folders.items()]
            + [(day, folder, None, True) for day, folder in index.aside] + [(None, None, index.batch, False)])
    write_version(spark.createDataFrame(rows, _INDEX_SCHEMA).coalesce(1), f"{table}/index")


def _write_days(rows: DataFrame, table: str, day: Column) -> dict[dt.date | None, str]:
    """Store rows by day, each day in as many files as its size calls for; the folder of each day."""
    path = f"{table}/{new_folder_name('days')}"
    (rows.withColumn(_PARTITION, day).hint("rebalance", _PARTITION)
     .write.partitionBy(_PARTITION).parquet(path))
    folders = {}
    for name in subfolders(rows.sparkSession, path):
        key, _, value = name.partition("=")
        if key == _PARTITION:
            folders[None if value.startswith("__") else dt.date.fromisoformat(value)] = f"{path}/{name}"
    return folders


def read_days(spark: SparkSession, table: str, schema: T.StructType,
              days: Collection[dt.date | None] | None = None) -> DataFrame:
    """All days of the table or those given; only their folders are read."""
    return _read(spark, [folder for day, folder in _index(spark, table).folders.items() if days is None or day in days],
                 schema)


def _read(spark: SparkSession, folders: list[str], schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def stored_days(spark: SparkSession, table: str) -> dict[dt.date | None, str]:
    """The days of the table with their folders."""
    return _index(spark, table).folders


def replace_days(rows: DataFrame, table: str, day: Column, days: Collection[dt.date | None] | None = None) -> None:
    """Make ``rows`` the whole content of the given days, or of the table; a day without rows goes.

    Rows of other days aren't expected and raise an error. Other days keep their files.
    """
    spark = rows.sparkSession
    index = _index(spark, table)
    new = _write_days(rows, table, day)
    if days is None:
        return _publish(spark, table, index._replace(folders=new))
    _publish(spark, table, index._replace(folders=_replaced(index.folders, new, days)))


def _replaced(folders: dict[dt.date | None, str], new: dict[dt.date | None, str],
              days: Collection[dt.date | None]) -> dict[dt.date | None, str]:
    if unexpected := set(new) - set(days):
        raise ValueError(f"rows of days that aren't replaced: {sorted(map(str, unexpected))}")
    return {d: f for d, f in folders.items() if d not in days} | new


def take_out(kept: DataFrame, taken: DataFrame, table: str, day: Column, days: Collection[dt.date | None]) -> None:
    """Make ``kept`` the whole content of the given days, and add ``taken`` to the rows beside the table."""
    spark = kept.sparkSession
    index = _index(spark, table)
    aside = _write_days(taken, table, day)
    folders = _replaced(index.folders, _write_days(kept, table, day), days)
    _publish(spark, table, index._replace(folders=folders, aside=index.aside + list(aside.items())))


def read_taken_out(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All rows that ``take_out`` took from the table."""
    return _read(spark, [folder for _, folder in _index(spark, table).aside], schema)


def add_to_days(rows: DataFrame, table: str, day: Column, batch: int) -> None:
    """Add a numbered batch of rows, once: a batch up to the last one taken in changes nothing.

    Days that had rows before are written anew, together with the new rows, so
    that they don't fall into ever more files.
    """
    spark = rows.sparkSession
    index = _index(spark, table)
    folders = index.folders
    if batch <= index.batch:
        return
    new = _write_days(rows, table, day)
    grown = sorted(set(new) & set(folders), key=str)
    if grown:
        parts = [found[d] for found in (folders, new) for d in grown]
        new |= _write_days(_read(spark, parts, rows.schema), table, day)
    _publish(spark, table, index._replace(folders=folders | new, batch=batch))
