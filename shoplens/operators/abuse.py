"""Per-IP activity and the request-rate check behind the blocklist.

The rate of an IP is its number of views divided by the whole seconds between
its first and last view, plus one. It is an average over the whole span, so a
single view hours later hides an earlier burst; that is the rule the blocklist
has always used and it is kept as is. Repeated rows and rows without a time
all count as views.

Every aggregation here is a plain ``groupBy``: Spark combines partial counts on
the map side, so a crawler that sends a large share of all views costs one
partial row per task, not a hot shuffle partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import epoch_seconds, utc_day

DEFAULT_MIN_RATE = 5
DEFAULT_TTL_SECONDS = 86400

_STAT_COLUMNS = ("views_count", "first_second", "last_second")


def ip_activity(views: DataFrame, by: Sequence[str | Column] = ()) -> DataFrame:
    """Per IP (and the ``by`` keys): views, first and last epoch second.

    NULL IPs form a group of their own; NULL times count as views but do not
    move the first and last second.
    """
    seconds = epoch_seconds("timestamp")
    return (views.groupBy(*by, "user_ip")
            .agg(F.count(F.lit(1)).alias("views_count"),
                 F.min(seconds).alias("first_second"),
                 F.max(seconds).alias("last_second")))


def rate_reaches(min_rate: float = DEFAULT_MIN_RATE) -> Column:
    """views_count / (last_second - first_second + 1) >= min_rate.

    Compared as ``views >= rate * span`` so the boundary is exact; NULL spans
    (no timed view) never qualify.
    """
    span = F.col("last_second") - F.col("first_second") + F.lit(1)
    return F.coalesce(F.col("views_count") >= F.lit(min_rate) * span, F.lit(False))


def ip_activity_by_day(views: DataFrame, min_rate: float = DEFAULT_MIN_RATE) -> DataFrame:
    """Per UTC day and IP: views, first and last second, and the rate flag."""
    timed = views.where(F.col("timestamp").isNotNull() & F.col("user_ip").isNotNull())
    return (ip_activity(timed, by=[utc_day("timestamp").alias("day")])
            .withColumn("suspicious", rate_reaches(min_rate))
            .select("day", "user_ip", "views_count", "first_second", "last_second",
                    "suspicious"))


def suspicious_ips(views: DataFrame, min_rate: float = DEFAULT_MIN_RATE,
                   by: Sequence[str | Column] = ()) -> DataFrame:
    """IPs whose average rate over their span reaches ``min_rate`` views/s."""
    activity = ip_activity(views.where(F.col("user_ip").isNotNull()), by=by)
    keys = [c for c in activity.columns if c not in _STAT_COLUMNS]
    return activity.where(rate_reaches(min_rate)).select(*keys)


def with_expiry(flagged: DataFrame, now: Column | None = None,
                ttl_seconds: int = DEFAULT_TTL_SECONDS) -> DataFrame:
    """Add ``expires_on``: the job's clock plus the block length, epoch seconds."""
    clock = now if now is not None else F.current_timestamp()
    return flagged.withColumn("expires_on", F.unix_seconds(clock) + F.lit(ttl_seconds))


def distinct_ips_per_day(views: DataFrame) -> DataFrame:
    """Exact distinct IPs and views per UTC day."""
    return (views.where(F.col("timestamp").isNotNull())
            .groupBy(utc_day("timestamp").alias("day"))
            .agg(F.count_distinct("user_ip").alias("distinct_ips"),
                 F.count(F.lit(1)).alias("views_count")))


def approx_distinct_ips_per_day(views: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct IPs per UTC day.

    With a 1% relative standard deviation the estimate stays within a few
    percent, using a fixed-size sketch per day instead of a shuffle of every
    (day, IP) pair.
    """
    return (views.where(F.col("timestamp").isNotNull() & F.col("user_ip").isNotNull())
            .groupBy(utc_day("timestamp").alias("day"))
            .agg(F.approx_count_distinct("user_ip", rsd).alias("est_distinct_ips")))


def ip_rate_percentiles_by_day(views: DataFrame, percentages=(0.5, 0.9, 0.99),
                               accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of per-IP daily view counts.

    ``percentile_approx`` keeps a bounded summary per day; its rank error is
    about 1/accuracy of the day's IPs.
    """
    per_ip = (views.where(F.col("timestamp").isNotNull() & F.col("user_ip").isNotNull())
              .groupBy(utc_day("timestamp").alias("day"), "user_ip")
              .agg(F.count(F.lit(1)).alias("c")))
    pct = F.percentile_approx("c", list(percentages), accuracy)
    out = per_ip.groupBy("day").agg(F.count(F.lit(1)).alias("ips"), pct.alias("p"))
    names = [f"p{int(round(p * 100))}" for p in percentages]
    return out.select("day", "ips", *[F.col("p")[i].cast("bigint").alias(n)
                                      for i, n in enumerate(names)])
