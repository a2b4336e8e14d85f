"""What a visitor did before: visits, and the last look at a reviewed item.

Both follow rows in order of time. To keep a busy visitor, such as a crawler,
from filling one task, rows are followed within UTC days first, and only one
or a few rows per day are then followed across days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_GAP_SECONDS = 1800
_DAY_MICROS = 86_400_000_000


def _opened(at: str, last: Column, gap: int) -> Column:
    """The time ``at`` where a new visit begins, else NULL."""
    return F.when(last.isNull() | (F.col(at) - last >= gap), F.col(at))


def view_sessions(views: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Visits of each (user_ip, device_id); one ends after ``gap_seconds`` without a view.

    Views without IP, device or time are left out. Columns: the visitor,
    ``session_start``, ``session_end``, ``views_count`` and ``items_count``,
    the number of different items.

    Only what lies within the gap of midnight is followed across days; all other
    visits are complete within the task that has the visitor's day.
    """
    visitor, gap = ["user_ip", "device_id"], gap_seconds * 1_000_000
    at = F.unix_micros("timestamp")
    rows = views.dropna(subset=[*visitor, "timestamp"]).select(
        *visitor, "item_id", at.alias("at"), F.floor(at / _DAY_MICROS).alias("day"))
    in_day = Window.partitionBy(*visitor, "day").orderBy("at")
    whole_day = Window.partitionBy(*visitor, "day")
    parts = (rows.withColumn("opened", _opened("at", F.lag("at").over(in_day), gap))
             .withColumn("part", F.max("opened").over(in_day))
             .withColumn("last_part", F.max("opened").over(whole_day))
             .withColumn("day_last", F.max("at").over(whole_day)))
    midnight = F.col("day") * _DAY_MICROS
    at_midnight = (F.col("part") - midnight < gap) | (
        (F.col("part") == F.col("last_part")) & (midnight + _DAY_MICROS - F.col("day_last") < gap))

    # Rows of a part in order of item: a hash table of all its items would take more memory.
    by_item = Window.partitionBy(*visitor, "day", "part").orderBy("item_id")
    whole_part = Window.partitionBy(*visitor, "day", "part")
    new_item = F.col("item_id").isNotNull() & ~F.lag("item_id").over(by_item).eqNullSafe(F.col("item_id"))
    whole = (parts.where(~at_midnight).select(*visitor, "day", "part", "item_id", "at")
             .withColumn("new_item", new_item).withColumn("place", F.row_number().over(by_item))
             .withColumn("last", F.max("at").over(whole_part)).withColumn("views_count", F.count("*").over(whole_part))
             .withColumn("items_count", F.count_if("new_item").over(whole_part)).where("place = 1")
             .select(*visitor, F.col("part").alias("session"), "last", "views_count", "items_count"))

    cut = parts.where(at_midnight).groupBy(*visitor, "part", "item_id").agg(
        F.max("at").alias("last"), F.count("*").alias("views_count"))
    across = Window.partitionBy(*visitor).orderBy("part")
    sessions = (cut.groupBy(*visitor, "part").agg(F.max("last").alias("last"))
                .withColumn("opened", _opened("part", F.lag("last").over(across), gap))
                .select(*visitor, "part", F.max("opened").over(across).alias("session")))
    joined = cut.join(sessions, [*visitor, "part"]).groupBy(*visitor, "session").agg(
        F.max("last").alias("last"), F.sum("views_count").alias("views_count"),
        F.count_distinct("item_id").alias("items_count"))
    return whole.union(joined).select(
        *visitor, F.timestamp_micros("session").alias("session_start"),
        F.timestamp_micros("last").alias("session_end"), "views_count", "items_count")


def with_last_view(reviews: DataFrame, views: DataFrame) -> DataFrame:
    """Add ``last_viewed_at``: when the review's IP last viewed its item, up to the review's time.

    NULL where it never did. Every review stays one row.
    """
    key = ["_ip", "_item"]
    at = F.unix_micros("timestamp")
    seen = views.dropna(subset=["user_ip", "item_id", "timestamp"]).select(
        F.col("user_ip").alias("_ip"), F.col("item_id").alias("_item"), at.alias("_at"),
        at.alias("_seen")).distinct()
    rows = reviews.select("*", F.col("user_ip").alias("_ip"), F.col("item_id").alias("_item"),
                          at.alias("_at"), F.lit(True).alias("_review"))
    day = F.floor(F.col("_at") / _DAY_MICROS)
    # The frame ends with all rows of the same time, so a view at the review's time counts.
    in_day = Window.partitionBy(*key, "_day").orderBy("_at").rangeBetween(Window.unboundedPreceding, 0)
    today = (rows.unionByName(seen, allowMissingColumns=True).withColumn("_day", day)
             .withColumn("_today", F.max("_seen").over(in_day)).where("_review"))
    newest = seen.groupBy(*key, day.alias("_day")).agg(F.max("_seen").alias("_newest"))
    days = today.select(*key, "_day").distinct().unionByName(newest, allowMissingColumns=True)
    before = Window.partitionBy(*key).orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
    earlier = days.withColumn("_earlier", F.max("_newest").over(before)).groupBy(*key, "_day").agg(
        F.max("_earlier").alias("_earlier"))
    return today.join(earlier, [*key, "_day"], "left").select(
        *reviews.columns, F.timestamp_micros(F.coalesce("_today", "_earlier")).alias("last_viewed_at"))
