"""Rankings of windows, published once each, from counts carried from batch to batch.

A view counts in its window of event time if it arrived before the window's
end plus the allowed lateness (120 s). So a window is complete once the newest
arrival has reached that time, whatever the producers' clocks say. Every
micro-batch stores a state: the windows still open, made from the state before it
and its own counts, and the newest arrival so far. The windows that this arrival
completes are ranked. So a batch reads one earlier state, however long the stream
has run; a repeated batch publishes what it did before, and how the stream is cut
into batches makes no difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions import window_start
from shoplens.operators.ranking import (DEFAULT_ALLOWED_LATENESS_SECONDS,
                                        DEFAULT_WINDOW_SECONDS, counted_in_time)
from shoplens.streaming.batches import read_batch, write_batch_once

STATE_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("views_count", T.LongType()),
    T.StructField("newest_micros", T.LongType()),
    T.StructField("late", T.BooleanType()),
])


def batch_counts(batch: DataFrame, key: str, seconds: int = DEFAULT_WINDOW_SECONDS,
                 lateness_seconds: int = DEFAULT_ALLOWED_LATENESS_SECONDS) -> DataFrame:
    """Views per window and key. Views that don't count share a row without window.

    They still show how far the arrivals have come.
    """
    counts = F.coalesce(F.col("timestamp").isNotNull() & F.col(key).isNotNull()
                        & counted_in_time(batch, seconds, lateness_seconds), F.lit(False))
    return (batch.groupBy(F.when(counts, window_start("timestamp", seconds)).alias("window_start"),
                          F.when(counts, F.col(key).cast("string")).alias("key"))
            .agg(F.count("*").alias("views_count"),
                 F.max(F.unix_micros("arrived_at")).alias("newest_micros")))


def _newest(state: DataFrame) -> int:
    found = state.agg(F.max("newest_micros")).first()[0]
    return -(2 ** 62) if found is None else found


def completed_windows(batch: DataFrame, batch_id: int, key: str, state_root: str, late_root: str,
                      seconds: int = DEFAULT_WINDOW_SECONDS,
                      lateness_seconds: int = DEFAULT_ALLOWED_LATENESS_SECONDS) -> DataFrame:
    """Counts (window_start, key, views_count) of the windows that this batch completes.

    Views that come out of order, after their window was published, are counted
    below ``late_root`` instead.
    """
    spark = batch.sparkSession
    before = read_batch(spark, state_root, batch_id - 1, STATE_SCHEMA)
    earlier = _newest(before)
    complete_at = F.unix_micros("window_start") + (seconds + lateness_seconds) * 1_000_000
    still_open = before.where(~F.col("late") & (complete_at > earlier))
    arrived = spark.createDataFrame([(None, None, 0, earlier, False)], STATE_SCHEMA)
    own = batch_counts(batch, key, seconds, lateness_seconds).withColumn(
        "late", F.coalesce(complete_at <= earlier, F.lit(False)))
    state = still_open.union(arrived).union(own).groupBy("window_start", "key", "late").agg(
        F.sum("views_count").alias("views_count"), F.max("newest_micros").alias("newest_micros"))
    write_batch_once(state.select(*STATE_SCHEMA.fieldNames()), state_root, batch_id)
    now = read_batch(spark, state_root, batch_id, STATE_SCHEMA)
    counts = ["window_start", "key", "views_count"]
    write_batch_once(now.where("late").select(counts), late_root, batch_id)
    return now.where(~F.col("late") & (complete_at > earlier) & (complete_at <= _newest(now))).select(counts)
