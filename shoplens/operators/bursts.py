"""Sudden activity: IPs that send many views within a second, and items that many visitors view at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.abuse import DEFAULT_MIN_RATE

_HOUR_MICROS = 3_600_000_000
MIN_VIEWERS = 10
TIMES_USUAL = 5
USUAL_MINUTES = 60


def burst_ips(views: DataFrame, min_views: int = DEFAULT_MIN_RATE, seconds: int = 1) -> DataFrame:
    """IPs with ``min_views`` or more views in some interval of ``seconds``, whatever else they did.

    ``peak_views`` is the largest number in any interval, and ``peak_start`` the
    first view that begins one. An IP's views are followed hour by hour, so that a
    crawler's don't meet in one task; what an interval needs of the next hour is
    there twice.
    """
    length = seconds * 1_000_000
    moments = views.dropna(subset=["user_ip", "timestamp"]).groupBy(
        "user_ip", F.unix_micros("timestamp").alias("at")).agg(F.count("*").alias("n"))
    hour = F.floor(F.col("at") / _HOUR_MICROS)
    reaching = F.floor((F.col("at") - (length - 1)) / _HOUR_MICROS)
    spread = moments.select("*", F.explode(F.sequence(reaching, hour)).alias("hour"))
    interval = Window.partitionBy("user_ip", "hour").orderBy("at").rangeBetween(0, length - 1)
    counted = spread.withColumn("views", F.sum("n").over(interval)).where(F.col("hour") == hour)
    peak = F.max(F.struct("views", (-F.col("at")).alias("before")))
    return counted.groupBy("user_ip").agg(peak.alias("peak")).where(F.col("peak.views") >= min_views).select(
        "user_ip", F.timestamp_micros(-F.col("peak.before")).alias("peak_start"), F.col("peak.views").alias("peak_views"))


def item_surges(views: DataFrame, min_viewers: int = MIN_VIEWERS, times_usual: int = TIMES_USUAL) -> DataFrame:
    """Minutes in which at least ``min_viewers`` IPs view an item, over ``times_usual`` times the usual number.

    Usual is the median of the hour before. Minutes without views count as 0,
    without being filled in: they come first in the order of the 60 values.
    """
    minute = F.floor(F.unix_seconds("timestamp") / 60)
    counts = views.dropna(subset=["user_ip", "item_id", "timestamp"]).groupBy(
        "item_id", minute.alias("minute")).agg(F.count_distinct("user_ip").alias("viewers_count"))
    hour_before = Window.partitionBy("item_id").orderBy("minute").rangeBetween(-USUAL_MINUTES, -1)
    found = counts.withColumn("before", F.sort_array(F.collect_list("viewers_count").over(hour_before), asc=False))
    middle = lambda place: F.coalesce(F.get("before", F.lit(place)), F.lit(0))
    usual = (middle(USUAL_MINUTES // 2 - 1) + middle(USUAL_MINUTES // 2)) / F.lit(2.0)
    return found.select("item_id", F.timestamp_seconds(F.col("minute") * 60).alias("minute_start"), "viewers_count",
                        usual.alias("usual_viewers")).where(
        (F.col("viewers_count") >= min_viewers) & (F.col("viewers_count") > times_usual * F.col("usual_viewers")))
