"""Approximate top-k per window with a bounded count error.

For very high view rates the exact ranking has to keep one count per window and
item. A frequent-items sketch per window keeps a bounded number of them, is
merged like any other aggregate, and never holds more for a busier window.

With room for M items, a sketch of N rows misjudges a count by at most
3.5 * N / M. Room for 1024 items keeps that below 0.0035 * N, and windows with
fewer than 768 distinct items are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import window_start
from shoplens.operators.ranking import DEFAULT_K, DEFAULT_WINDOW_SECONDS

TRACKED_ITEMS = 1024


def approx_top_k_per_window(events: DataFrame, key: str = "item_id", k: int = DEFAULT_K,
                            time_col: str = "timestamp",
                            seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Top ``k`` keys per window by estimated count (``est_count``)."""
    rows = (events.where(F.col(time_col).isNotNull() & F.col(key).isNotNull())
            .select(window_start(time_col, seconds).alias("window_start"),
                    F.col(key).alias("item_key")))
    top = rows.groupBy("window_start").agg(
        F.expr(f"approx_top_k(item_key, {k}, {TRACKED_ITEMS})").alias("top"))
    return top.select("window_start", F.posexplode("top").alias("at", "found")).select(
        "window_start", (F.col("at") + 1).alias("rank"), F.col("found.item").alias(key),
        F.col("found.count").alias("est_count"))
