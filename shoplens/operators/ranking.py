"""Per-window counts, top-k rankings and popularity alerts.

Windows are epoch-aligned tumbling windows [s, s + size) on a timestamp
column; ``window_start`` is s. Rankings order keys by count descending and
break ties on the smaller key in string order, so '10' beats '9'.

Plan shape: one partial/final aggregation on (window, key), then a
``row_number`` filter partitioned by window. Spark turns the filter into a
window group limit that keeps only the top k per window before the second
shuffle, so the ranking shuffle carries at most k rows per window and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import window_end, window_start

DEFAULT_K = 10
DEFAULT_WINDOW_SECONDS = 60
DEFAULT_ALERT_THRESHOLD = 1000
# Views may arrive this long after their window ends and still be counted.
DEFAULT_ALLOWED_LATENESS_SECONDS = 120


def window_counts(events: DataFrame, key: str, time_col: str = "timestamp",
                  seconds: int = DEFAULT_WINDOW_SECONDS,
                  out_key: str | None = None) -> DataFrame:
    """Rows per (window_start, key); NULL keys and times are left out."""
    rows = events.where(F.col(time_col).isNotNull() & F.col(key).isNotNull())
    return (rows.groupBy(window_start(time_col, seconds).alias("window_start"),
                         F.col(key).alias(out_key or key))
            .agg(F.count(F.lit(1)).alias("views_count")))


def rank_per_window(counts: DataFrame, key: str, k: int = DEFAULT_K,
                    count_col: str = "views_count") -> DataFrame:
    """Top ``k`` keys per window with ``rank`` 1..k (fewer when fewer keys)."""
    order = Window.partitionBy("window_start").orderBy(F.desc(count_col), F.asc(key))
    return (counts.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("window_start", F.col("rank").cast("int").alias("rank"), key, count_col))


def top_k_per_window(events: DataFrame, key: str, k: int = DEFAULT_K,
                     time_col: str = "timestamp", seconds: int = DEFAULT_WINDOW_SECONDS,
                     out_key: str | None = None) -> DataFrame:
    """The k most frequent keys in each tumbling window."""
    name = out_key or key
    return rank_per_window(window_counts(events, key, time_col, seconds, name), name, k)


def counted_in_time(events: DataFrame, seconds: int = DEFAULT_WINDOW_SECONDS,
                    lateness_seconds: int = DEFAULT_ALLOWED_LATENESS_SECONDS) -> Column:
    """True when a view arrived before its window's end plus the lateness."""
    limit = window_end("timestamp", seconds) + F.expr(f"INTERVAL {lateness_seconds} SECONDS")
    return F.col("arrived_at") < limit


def window_totals(ranked: DataFrame, count_col: str = "views_count") -> DataFrame:
    """Sum of the ranked counts per window."""
    return ranked.groupBy("window_start").agg(F.sum(count_col).alias("top_10_views_count"))


def popularity_alerts(ranked: DataFrame, threshold: int = DEFAULT_ALERT_THRESHOLD,
                      count_col: str = "views_count") -> DataFrame:
    """Windows whose top-k counts sum to strictly more than ``threshold``."""
    return (window_totals(ranked, count_col)
            .where(F.col("top_10_views_count") > F.lit(threshold))
            .select("window_start", F.col("top_10_views_count").cast("bigint")))


def alert_message(total: str | Column = "top_10_views_count") -> Column:
    """The alert text, a JSON object with one field ``default``."""
    total = F.col(total) if isinstance(total, str) else total
    return F.to_json(F.struct(
        F.format_string("Too many views for top 10 items: %d", total).alias("default")))


def late_views_per_window(views: DataFrame, seconds: int = DEFAULT_WINDOW_SECONDS,
                          lateness_seconds: int = DEFAULT_ALLOWED_LATENESS_SECONDS
                          ) -> DataFrame:
    """Per window, views that arrived too late to be ranked, and the worst delay."""
    rows = views.where(F.col("timestamp").isNotNull() & F.col("item_id").isNotNull())
    end_us = F.unix_micros(window_end("timestamp", seconds))
    delay_us = F.unix_micros(F.col("arrived_at")) - end_us
    late = rows.where(delay_us >= F.lit(lateness_seconds * 1_000_000))
    return (late.groupBy(window_start("timestamp", seconds).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("late_views"),
                 F.max(F.floor(delay_us / F.lit(1_000_000))).cast("bigint")
                 .alias("max_delay_seconds")))
