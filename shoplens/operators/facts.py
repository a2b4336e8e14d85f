"""The shop's daily item table: views, viewers and ratings of each item on each day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions import utc_day
from shoplens.sinks.days import read_days, replace_days

ITEM_DAY_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("item_id", T.StringType()),
    T.StructField("title", T.StringType()), T.StructField("category", T.StringType()),
    T.StructField("views_count", T.LongType()), T.StructField("viewers_count", T.LongType()),
    T.StructField("reviews_count", T.LongType()), T.StructField("average_rating", T.DoubleType())])


def item_day_facts(views: DataFrame, reviews: DataFrame, items: DataFrame) -> DataFrame:
    """One row per UTC day and item with a view or a review that day.

    Views and reviews are counted in one aggregation. Events without time or item
    are left out. Catalog rows with equal ids are copies; unknown items have no
    title and category.
    """
    events = views.select("timestamp", "item_id", "user_ip", F.lit(True).alias("is_view"),
                          F.lit(None).cast("double").alias("stars")).union(
        reviews.select("timestamp", "item_id", F.lit(None).cast("string"), F.lit(False),
                       F.col("review_stars").cast("double")))
    facts = events.dropna(subset=["timestamp", "item_id"]).groupBy(
        utc_day("timestamp").alias("day"), "item_id").agg(
        F.count_if("is_view").alias("views_count"), F.count_distinct("user_ip").alias("viewers_count"),
        F.count_if(~F.col("is_view")).alias("reviews_count"), F.avg("stars").alias("average_rating"))
    catalog = items.select("item_id", "title", "category").dropDuplicates(["item_id"])
    return facts.join(catalog, "item_id", "left").select(*ITEM_DAY_SCHEMA.fieldNames())


def save_item_days(facts: DataFrame, table: str) -> None:
    """Store a count of all days as the whole table."""
    replace_days(facts, table, F.col("day"))


def rebuild_item_days(views: DataFrame, reviews: DataFrame, items: DataFrame, table: str,
                      first: dt.date, last: dt.date) -> None:
    """Count the days from ``first`` to ``last`` anew and replace them in the stored table."""
    begin = dt.datetime.combine(first, dt.time(), dt.timezone.utc)
    end = dt.datetime.combine(last + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    # A range of times reaches the scan, which then reads these days only.
    in_days = (F.col("timestamp") >= F.lit(begin)) & (F.col("timestamp") < F.lit(end))
    days = [first + dt.timedelta(days=n) for n in range((last - first).days + 1)]
    replace_days(item_day_facts(views.where(in_days), reviews.where(in_days), items), table, F.col("day"), days)


def read_item_days(spark: SparkSession, table: str) -> DataFrame:
    return read_days(spark, table, ITEM_DAY_SCHEMA)
