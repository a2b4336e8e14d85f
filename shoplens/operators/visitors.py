"""Visitors, told apart by IP: how many there are over any days, how many return, and who they are.

Numbers over a range of days come from one small sketch per day, which can be
merged, so that no view has to be read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions import utc_day
from shoplens.operators.components import linked_groups
from shoplens.sinks.days import read_days, replace_days

# 2 ** 14 registers: a standard error of 0.8%; small numbers are exact.
SKETCH_SIZE = 14
# Devices seen with more IPs than this are too common to tell visitors by.
MOST_IPS = 10

SUMMARY_SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("visitors", T.BinaryType())])


def save_visitor_summaries(views: DataFrame, table: str, first: dt.date, last: dt.date) -> None:
    """Sum up the visitors of each day from ``first`` to ``last`` and replace these days' summaries."""
    begin = dt.datetime.combine(first, dt.time(), dt.timezone.utc)
    end = dt.datetime.combine(last + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    known = views.where((F.col("timestamp") >= F.lit(begin)) & (F.col("timestamp") < F.lit(end))
                        & F.col("user_ip").isNotNull())
    summaries = known.groupBy(utc_day("timestamp").alias("day")).agg(
        F.hll_sketch_agg("user_ip", SKETCH_SIZE).alias("visitors"))
    replace_days(summaries, table, F.col("day"), [first + dt.timedelta(days=n) for n in range((last - first).days + 1)])


def visitors_by_range(spark: SparkSession, table: str, first: dt.date, last: dt.date) -> DataFrame:
    """About how many different visitors came from one day to another, for all pairs of days in a range."""
    days = spark.range((last - first).days + 1).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("first_day"))
    ranges = days.select("first_day", F.explode(F.sequence("first_day", F.lit(last))).alias("last_day"))
    each = ranges.select("*", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    return each.join(read_days(spark, table, SUMMARY_SCHEMA), "day", "left").groupBy("first_day", "last_day").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("visitors")), F.lit(0)).cast("long").alias("est_visitors"))


def visitor_retention(views: DataFrame) -> DataFrame:
    """Of the visitors first seen on each day, how many have a view so many days later."""
    days = views.dropna(subset=["user_ip", "timestamp"]).select("user_ip", utc_day("timestamp").alias("day")).distinct()
    counts = days.withColumn("first_day", F.min("day").over(Window.partitionBy("user_ip"))).groupBy(
        "first_day", F.date_diff("day", "first_day").alias("days_later")).agg(F.count("*").alias("visitors_count"))
    everyone = F.max("visitors_count").over(Window.partitionBy("first_day"))  # all of them have a view on day 0
    return counts.withColumn("returned_percentage", F.col("visitors_count") * F.lit(100.0) / everyone)


def linked_ips(views: DataFrame, blocklist: DataFrame, most_ips: int = MOST_IPS) -> DataFrame:
    """Groups of IPs that share devices, to find blocked visitors who return under another address.

    A device is a type, an id and a network, the first part of the IP. One that was
    seen with more than ``most_ips`` IPs links nothing. ``group_ip`` is the smallest
    IP of the group, and ``listed_ips`` says how many of it are on the blocklist.
    """
    device = ["device_type", "device_id", "network"]
    seen = views.dropna(subset=["user_ip", *device[:2]]).select(
        "user_ip", *device[:2], F.substring_index("user_ip", ".", 1).alias("network")).distinct()
    rare = seen.groupBy(*device).agg(F.min("user_ip").alias("b"), F.count("*").alias("ips")).where(
        F.col("ips").between(2, most_ips))
    links = seen.join(rare, device).where("user_ip != b").select(F.col("user_ip").alias("a"), "b").distinct()
    listed = blocklist.select("user_ip").distinct().withColumn("is_listed", F.lit(True))
    members = linked_groups(links).select(F.col("id").alias("user_ip"), F.col("group").alias("group_ip")).join(
        listed, "user_ip", "left").fillna(False, ["is_listed"])
    counts = members.groupBy("group_ip").agg(F.count_if("is_listed").alias("listed_ips"))
    return members.join(counts, "group_ip").select("user_ip", "group_ip", "is_listed", "listed_ips")
