"""Keeping a typed table of views by day up to date with an archive of many small files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions import utc_day
from shoplens.sinks.days import add_to_days, read_days
from shoplens.sources.files import ARCHIVE_TIME_FORMAT
from shoplens.sources.schemas import VIEW_EVENT_SCHEMA


def start_compaction(spark: SparkSession, archive: str, table: str, checkpoint: str,
                     schema: T.StructType = VIEW_EVENT_SCHEMA) -> StreamingQuery:
    """Take in all files that came to ``archive`` since the last run, then stop.

    The checkpoint records the files taken in, and the table the last batch, so
    each row is added once even if a run ends midway and is repeated. Only days
    with new rows are written. Rows without time have a folder of their own.
    """
    files = (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
             .option("timestampFormat", ARCHIVE_TIME_FORMAT).json(archive).select(*schema.fieldNames()))

    def add(batch: DataFrame, batch_id: int) -> None:
        add_to_days(batch, table, utc_day(F.col("timestamp")), batch_id)

    return (files.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_compacted(spark: SparkSession, table: str, schema: T.StructType = VIEW_EVENT_SCHEMA) -> DataFrame:
    """The compacted table as it is now."""
    return read_days(spark, table, schema)
