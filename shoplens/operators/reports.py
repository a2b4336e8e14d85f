"""Traffic and rating reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import utc_day


def device_share(views: DataFrame) -> DataFrame:
    """Percent of views per device type (exact strings, NULL is a group).

    The views are counted per device type; the total is a scalar subquery
    summing those grouped counts (partial sums per task, then one row), so
    no step moves the groups into a single task, and the subquery's shuffle
    has the same shape as the report's, which adaptive execution reuses.
    """
    counts = views.groupBy("device_type").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return counts.select("device_type",
                         (F.col("n") * F.lit(100.0) / total).alias("distribution_percentage"))


def average_ratings(reviews: DataFrame, skip_null_items: bool = False) -> DataFrame:
    """Mean of non-NULL stars per item; 0 is a rating, NULL when none."""
    rows = reviews.where(F.col("item_id").isNotNull()) if skip_null_items else reviews
    return rows.groupBy("item_id").agg(
        F.avg(F.col("review_stars").cast("double")).alias("average_rating"))


def blocked_traffic_by_day(tagged_views: DataFrame, flag: str = "blocked") -> DataFrame:
    """Per UTC day: views, blocked views, their share and distinct blocked IPs."""
    rows = tagged_views.where(F.col("timestamp").isNotNull())
    blocked = F.col(flag)
    return (rows.groupBy(utc_day("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("views_count"),
                 F.count(F.when(blocked, 1)).alias("blocked_views"),
                 F.count_distinct(F.when(blocked, F.col("user_ip"))).alias("blocked_ips"))
            .select("day", "views_count", "blocked_views",
                    (F.col("blocked_views") * F.lit(100.0) / F.col("views_count"))
                    .alias("blocked_percentage"),
                    "blocked_ips"))


def ratings_by_category(reviews: DataFrame, items: DataFrame) -> DataFrame:
    """Per UTC day and catalog category: reviews with stars and their mean.

    Catalog rows with the same item_id are copies, so the catalog is reduced
    to one row per item before the join; reviews of unknown items and items
    without a category are left out.
    """
    catalog = (items.where(F.col("category").isNotNull())
               .select("item_id", "category").dropDuplicates(["item_id"]))
    rated = reviews.where(F.col("timestamp").isNotNull()).join(catalog, "item_id", "inner")
    return (rated.groupBy(utc_day("timestamp").alias("day"), "category")
            .agg(F.count(F.col("review_stars")).alias("rated_reviews"),
                 F.avg(F.col("review_stars").cast("double")).alias("average_rating")))


def traffic_totals(views: DataFrame) -> DataFrame:
    """Views and viewers per day and device type, per day, per device type and overall.

    ``level`` tells subtotals from groups whose day or device type is NULL. Views
    are counted per IP first, so the four levels are made from far fewer rows. Each
    IP is then marked where it comes first in a group, so that no level has to
    hold its different IPs.
    """
    per_ip = views.groupBy(utc_day("timestamp").alias("day"), "device_type", "user_ip").agg(
        F.count("*").alias("n"))

    def first(group: list[str], order: list[str]) -> Column:
        place = F.row_number().over(Window.partitionBy("user_ip", *group).orderBy(*order))
        return ((place == 1) & F.col("user_ip").isNotNull()).cast("long")

    marked = (per_ip.withColumn("in_all", first([], ["day", "device_type"]))
              .withColumn("in_day", first(["day"], ["device_type"]))
              .withColumn("in_device", first(["device_type"], ["day"]))
              .withColumn("in_both", F.col("user_ip").isNotNull().cast("long")))

    def by_level(both: Column, day: Column, device: Column, total: Column) -> Column:
        return (F.when(F.grouping("day") + F.grouping("device_type") == 0, both)
                .when(F.grouping("day") == 0, day).when(F.grouping("device_type") == 0, device).otherwise(total))

    return marked.cube("day", "device_type").agg(
        by_level(*map(F.lit, ("day_device", "day", "device", "total"))).alias("level"), F.sum("n").alias("views_count"),
        by_level(*map(F.sum, ("in_both", "in_day", "in_device", "in_all"))).alias("viewers_count")
    ).select("level", "day", "device_type", "views_count", "viewers_count")


def device_share_by_day(views: DataFrame) -> DataFrame:
    """Per UTC day: percent of the day's views per device type.

    One aggregation on (day, device type); the day totals come from a window
    over those grouped rows, partitioned by day, so no step gathers all days
    in one task.
    """
    counts = (views.where(F.col("timestamp").isNotNull())
              .groupBy(utc_day("timestamp").alias("day"), "device_type")
              .agg(F.count(F.lit(1)).alias("n")))
    day_total = F.sum("n").over(Window.partitionBy("day"))
    return counts.select("day", "device_type",
                         (F.col("n") * F.lit(100.0) / day_total).alias("distribution_percentage"))
