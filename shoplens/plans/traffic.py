"""Batch reports over the view traffic.

Each ``run_*`` function reads the tables it needs from ``tables_dir`` (one
Parquet table per name) and returns the report as a DataFrame. The ``*_SQL``
constants state the same reports in DuckDB SQL over the same tables; the test
suite checks the Spark plans against them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import (abuse, also_viewed, bursts, catalog, facts, heavy_hitters, ranking, reports,
                                visitors, visits)
from shoplens.session import new_work_dir
from shoplens.sources import tables

FIRST_DAY, LAST_DAY = dt.date(2026, 3, 1), dt.date(2026, 3, 28)


def run_ip_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per IP over all views: views and first and last second seen."""
    return abuse.ip_activity(tables.view_events(spark, tables_dir))


IP_ACTIVITY_SQL = """
SELECT user_ip, count(*) AS views_count,
       min(epoch_us("timestamp") // 1000000) AS first_second,
       max(epoch_us("timestamp") // 1000000) AS last_second
FROM view_events GROUP BY user_ip
"""


def run_ip_activity_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and IP: views, first and last second, and the rate flag."""
    return abuse.ip_activity_by_day(tables.view_events(spark, tables_dir))


IP_ACTIVITY_BY_DAY_SQL = """
WITH a AS (
  SELECT DATE '1970-01-01' + CAST(epoch_us("timestamp") // 86400000000 AS INTEGER) AS day,
         user_ip, count(*) AS views_count,
         min(epoch_us("timestamp") // 1000000) AS first_second,
         max(epoch_us("timestamp") // 1000000) AS last_second
  FROM view_events WHERE "timestamp" IS NOT NULL AND user_ip IS NOT NULL
  GROUP BY 1, 2)
SELECT *, views_count >= 5 * (last_second - first_second + 1) AS suspicious FROM a
"""


def run_suspicious_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IPs averaging five or more views per second over the whole table."""
    return abuse.suspicious_ips(tables.view_events(spark, tables_dir))


SUSPICIOUS_IPS_SQL = """
SELECT user_ip FROM view_events WHERE user_ip IS NOT NULL GROUP BY user_ip
HAVING count(*) >= 5 * (max(epoch_us("timestamp") // 1000000)
                        - min(epoch_us("timestamp") // 1000000) + 1)
"""


def run_distinct_ips_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct IPs and views per UTC day."""
    return abuse.distinct_ips_per_day(tables.view_events(spark, tables_dir))


DISTINCT_IPS_PER_DAY_SQL = """
SELECT DATE '1970-01-01' + CAST(epoch_us("timestamp") // 86400000000 AS INTEGER) AS day,
       count(DISTINCT user_ip) AS distinct_ips, count(*) AS views_count
FROM view_events WHERE "timestamp" IS NOT NULL GROUP BY 1
"""


def run_approx_distinct_ips_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct IPs per UTC day, within a few percent."""
    return abuse.approx_distinct_ips_per_day(tables.view_events(spark, tables_dir))


def run_ip_rate_percentiles_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 of per-IP daily view counts."""
    return abuse.ip_rate_percentiles_by_day(tables.view_events(spark, tables_dir))


def run_device_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent of all views per device type."""
    return reports.device_share(tables.view_events(spark, tables_dir))


DEVICE_SHARE_SQL = """
SELECT device_type, count(*) * 100.0 / (SELECT count(*) FROM view_events)
       AS distribution_percentage
FROM view_events GROUP BY device_type
"""


def run_item_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per item in each one-minute window."""
    return ranking.window_counts(tables.view_events(spark, tables_dir), "item_id")


_WINDOW_COUNTS_CTE = """
counts AS (
  SELECT to_timestamp((epoch_us("timestamp") // 60000000) * 60) AS window_start,
         item_id, count(*) AS views_count
  FROM view_events WHERE "timestamp" IS NOT NULL AND item_id IS NOT NULL GROUP BY 1, 2)
"""

ITEM_WINDOW_COUNTS_SQL = f"WITH {_WINDOW_COUNTS_CTE} SELECT * FROM counts"


def run_top_items_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most viewed items in each one-minute window."""
    return ranking.top_k_per_window(tables.view_events(spark, tables_dir), "item_id")


TOP_ITEMS_PER_WINDOW_SQL = f"""
WITH {_WINDOW_COUNTS_CTE},
ranked AS (
  SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start
           ORDER BY views_count DESC, item_id) AS INTEGER) AS rank, item_id, views_count
  FROM counts)
SELECT * FROM ranked WHERE rank <= 10
"""


def run_popularity_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows whose ten most viewed items sum to more than 1000 views."""
    top = ranking.top_k_per_window(tables.view_events(spark, tables_dir), "item_id")
    return ranking.popularity_alerts(top)


POPULARITY_ALERTS_SQL = f"""
WITH {_WINDOW_COUNTS_CTE},
ranked AS (
  SELECT window_start, views_count, row_number() OVER (PARTITION BY window_start
           ORDER BY views_count DESC, item_id) AS rank
  FROM counts)
SELECT window_start, sum(views_count) AS top_10_views_count FROM ranked
WHERE rank <= 10 GROUP BY window_start HAVING sum(views_count) > 1000
"""


def run_top_catalog_items_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog-matched item ranking: the top item ids among views of known
    items, published under the column name ``category`` for the consumers
    that read that feed."""
    joined = catalog.with_item_details(tables.view_events(spark, tables_dir),
                                       tables.catalog_items(spark, tables_dir))
    return ranking.top_k_per_window(joined, "item_id", out_key="category")


TOP_CATALOG_ITEMS_PER_WINDOW_SQL = """
WITH counts AS (
  SELECT to_timestamp((epoch_us(v."timestamp") // 60000000) * 60) AS window_start,
         v.item_id AS category, count(*) AS views_count
  FROM view_events v JOIN catalog_items c ON v.item_id = c.item_id
  WHERE v."timestamp" IS NOT NULL GROUP BY 1, 2),
ranked AS (
  SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start
           ORDER BY views_count DESC, category) AS INTEGER) AS rank, category, views_count
  FROM counts)
SELECT * FROM ranked WHERE rank <= 10
"""


def run_top_categories_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most viewed catalog categories in each one-minute window."""
    joined = catalog.with_item_details(tables.view_events(spark, tables_dir),
                                       tables.catalog_items(spark, tables_dir))
    return ranking.top_k_per_window(joined, "category")


TOP_CATEGORIES_PER_WINDOW_SQL = """
WITH counts AS (
  SELECT to_timestamp((epoch_us(v."timestamp") // 60000000) * 60) AS window_start,
         c.category, count(*) AS views_count
  FROM view_events v JOIN catalog_items c ON v.item_id = c.item_id
  WHERE v."timestamp" IS NOT NULL AND c.category IS NOT NULL GROUP BY 1, 2),
ranked AS (
  SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start
           ORDER BY views_count DESC, category) AS INTEGER) AS rank, category, views_count
  FROM counts)
SELECT * FROM ranked WHERE rank <= 10
"""


def run_top_items_by_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten items per minute of arrival time, as arrival-time windows see them."""
    return ranking.top_k_per_window(tables.view_events(spark, tables_dir), "item_id",
                                    time_col="arrived_at")


TOP_ITEMS_BY_ARRIVAL_SQL = """
WITH counts AS (
  SELECT to_timestamp((epoch_us(arrived_at) // 60000000) * 60) AS window_start,
         item_id, count(*) AS views_count
  FROM view_events WHERE item_id IS NOT NULL GROUP BY 1, 2),
ranked AS (
  SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start
           ORDER BY views_count DESC, item_id) AS INTEGER) AS rank, item_id, views_count
  FROM counts)
SELECT * FROM ranked WHERE rank <= 10
"""


def run_approx_top_items_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate top ten items per minute with a count error of 1% of the window."""
    return heavy_hitters.approx_top_k_per_window(tables.view_events(spark, tables_dir))


def run_late_views_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window, views that arrived too late for the streaming rankings."""
    return ranking.late_views_per_window(tables.view_events(spark, tables_dir))


LATE_VIEWS_PER_WINDOW_SQL = """
WITH v AS (
  SELECT (epoch_us("timestamp") // 60000000) * 60 AS ws, epoch_us(arrived_at) AS arr_us
  FROM view_events WHERE "timestamp" IS NOT NULL AND item_id IS NOT NULL),
d AS (SELECT ws, arr_us - (ws + 60) * 1000000 AS delay_us FROM v)
SELECT to_timestamp(ws) AS window_start, count(*) AS late_views,
       max(CAST(floor(delay_us / 1000000.0) AS BIGINT)) AS max_delay_seconds
FROM d WHERE delay_us >= 120000000 GROUP BY ws
"""


def run_views_with_item_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views joined to their catalog rows; unknown items vanish."""
    return catalog.with_item_details(tables.view_events(spark, tables_dir),
                                     tables.catalog_items(spark, tables_dir))


VIEWS_WITH_ITEM_DETAILS_SQL = """
SELECT v.item_id, v.user_ip, v.device_type, v.device_id, v."timestamp", v.arrived_at,
       c.title, c.description, c.category
FROM view_events v JOIN catalog_items c ON v.item_id = c.item_id
"""


def run_views_missing_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per item id that the catalog does not know."""
    return catalog.views_missing_catalog(tables.view_events(spark, tables_dir),
                                         tables.catalog_items(spark, tables_dir))


VIEWS_MISSING_CATALOG_SQL = """
SELECT item_id, count(*) AS views_count FROM view_events v
WHERE NOT EXISTS (SELECT 1 FROM catalog_items c WHERE c.item_id = v.item_id)
GROUP BY item_id
"""


def run_conform_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views under the ranking input's names with an over-width flag."""
    return catalog.conform_views(tables.view_events(spark, tables_dir))


CONFORM_VIEWS_SQL = """
SELECT item_id, user_ip, device_type, device_id, "timestamp" AS COL_timestamp,
       coalesce(length(item_id) > 16, false) OR coalesce(length(user_ip) > 16, false)
       OR coalesce(length(device_type) > 16, false) OR coalesce(length(device_id) > 16, false)
       AS too_long
FROM view_events
"""


def run_conform_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows with the names of columns over their declared widths."""
    return catalog.conform_catalog(tables.catalog_items(spark, tables_dir))


CONFORM_CATALOG_SQL = """
SELECT item_id, title, description, category,
       list_filter([CASE WHEN length(item_id) > 16 THEN 'item_id' END,
                    CASE WHEN length(title) > 16 THEN 'title' END,
                    CASE WHEN length(description) > 64 THEN 'description' END,
                    CASE WHEN length(category) > 16 THEN 'category' END],
                   lambda x: x IS NOT NULL) AS too_long
FROM catalog_items
"""


def run_view_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each visitor's views grouped into visits that end after 30 minutes without a view."""
    return visits.view_sessions(tables.view_events(spark, tables_dir))


VIEW_SESSIONS_SQL = """
WITH v AS (
  SELECT *, CASE WHEN epoch_us("timestamp") - lag(epoch_us("timestamp")) OVER w < 1800000000
                 THEN 0 ELSE 1 END AS opens
  FROM view_events
  WHERE user_ip IS NOT NULL AND device_id IS NOT NULL AND "timestamp" IS NOT NULL
  WINDOW w AS (PARTITION BY user_ip, device_id ORDER BY "timestamp")),
s AS (SELECT *, sum(opens) OVER (PARTITION BY user_ip, device_id ORDER BY "timestamp") AS visit FROM v)
SELECT user_ip, device_id, min("timestamp") AS session_start, max("timestamp") AS session_end,
       count(*) AS views_count, count(DISTINCT item_id) AS items_count
FROM s GROUP BY user_ip, device_id, visit
"""


def run_also_viewed_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every item the ten others that most of its viewers also viewed."""
    return also_viewed.also_viewed_items(tables.view_events(spark, tables_dir))


ALSO_VIEWED_ITEMS_SQL = """
WITH seen AS (SELECT DISTINCT user_ip, item_id FROM view_events
              WHERE user_ip IS NOT NULL AND item_id IS NOT NULL),
counts AS (SELECT a.item_id, b.item_id AS also_viewed_id, count(*) AS viewers_count
           FROM seen a JOIN seen b ON a.user_ip = b.user_ip AND a.item_id <> b.item_id GROUP BY 1, 2),
ranked AS (SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id
                    ORDER BY viewers_count DESC, also_viewed_id) AS INTEGER) AS rank,
                  also_viewed_id, viewers_count FROM counts)
SELECT * FROM ranked WHERE rank <= 10
"""


def run_item_day_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily item table: all days counted, stored by day and read back."""
    table = f"{new_work_dir(spark, 'item-days')}/table"
    counted = facts.item_day_facts(tables.view_events(spark, tables_dir), tables.review_events(spark, tables_dir),
                                   tables.catalog_items(spark, tables_dir))
    facts.save_item_days(counted, table)
    return facts.read_item_days(spark, table)


_DAY_SQL = """DATE '1970-01-01' + CAST(epoch_us("timestamp") // 86400000000 AS INTEGER)"""

ITEM_DAY_FACTS_SQL = f"""
WITH v AS (SELECT {_DAY_SQL} AS day, item_id, count(*) AS views_count, count(DISTINCT user_ip) AS viewers_count
           FROM view_events WHERE "timestamp" IS NOT NULL AND item_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT {_DAY_SQL} AS day, item_id, count(*) AS reviews_count, avg(review_stars) AS average_rating
      FROM review_events WHERE "timestamp" IS NOT NULL AND item_id IS NOT NULL GROUP BY 1, 2),
c AS (SELECT DISTINCT item_id, title, category FROM catalog_items)
SELECT day, item_id, title, category, coalesce(views_count, 0) AS views_count,
       coalesce(viewers_count, 0) AS viewers_count, coalesce(reviews_count, 0) AS reviews_count, average_rating
FROM v FULL JOIN r USING (day, item_id) LEFT JOIN c USING (item_id)
"""


def run_burst_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IPs with five or more views within any one second."""
    return bursts.burst_ips(tables.view_events(spark, tables_dir))


BURST_IPS_SQL = """
WITH counted AS (
  SELECT user_ip, "timestamp", count(*) OVER (PARTITION BY user_ip ORDER BY epoch_us("timestamp")
           RANGE BETWEEN CURRENT ROW AND 999999 FOLLOWING) AS n
  FROM view_events WHERE user_ip IS NOT NULL AND "timestamp" IS NOT NULL),
peaks AS (SELECT *, max(n) OVER (PARTITION BY user_ip) AS peak FROM counted)
SELECT user_ip, min("timestamp") AS peak_start, max(peak) AS peak_views
FROM peaks WHERE n = peak GROUP BY user_ip HAVING max(peak) >= 5
"""


def run_item_surges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes in which far more visitors than usual view an item."""
    return bursts.item_surges(tables.view_events(spark, tables_dir))


ITEM_SURGES_SQL = """
WITH counts AS (
  SELECT item_id, epoch_us("timestamp") // 60000000 AS minute, count(DISTINCT user_ip) AS viewers_count
  FROM view_events WHERE user_ip IS NOT NULL AND item_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2),
many AS (SELECT * FROM counts WHERE viewers_count >= 10),
before AS (
  SELECT m.item_id, m.minute, m.viewers_count, coalesce(c.viewers_count, 0) AS earlier
  FROM (SELECT *, unnest(range(1, 61)) AS ago FROM many) m
  LEFT JOIN counts c ON c.item_id = m.item_id AND c.minute = m.minute - m.ago)
SELECT item_id, to_timestamp(minute * 60) AS minute_start, viewers_count, median(earlier) AS usual_viewers
FROM before GROUP BY item_id, minute, viewers_count HAVING viewers_count > 5 * median(earlier)
"""


def run_traffic_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views and viewers per day and device type, with subtotals and the total."""
    return reports.traffic_totals(tables.view_events(spark, tables_dir))


TRAFFIC_TOTALS_SQL = f"""
WITH v AS (SELECT {_DAY_SQL} AS day, device_type, user_ip FROM view_events)
SELECT CASE GROUPING(day, device_type) WHEN 0 THEN 'day_device' WHEN 1 THEN 'day' WHEN 2 THEN 'device'
       ELSE 'total' END AS level, day, device_type, count(*) AS views_count, count(DISTINCT user_ip) AS viewers_count
FROM v GROUP BY CUBE (day, device_type) HAVING count(*) > 0
"""


def run_visitors_by_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About how many visitors came in each range of days, from one stored sketch a day."""
    table = f"{new_work_dir(spark, 'visitor-days')}/table"
    visitors.save_visitor_summaries(tables.view_events(spark, tables_dir), table, FIRST_DAY, LAST_DAY)
    return visitors.visitors_by_range(spark, table, FIRST_DAY, LAST_DAY)


def run_visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the visitors first seen on each day come back later, and how many days later."""
    return visitors.visitor_retention(tables.view_events(spark, tables_dir))


VISITOR_RETENTION_SQL = f"""
WITH days AS (SELECT DISTINCT user_ip, {_DAY_SQL} AS day FROM view_events
              WHERE user_ip IS NOT NULL AND "timestamp" IS NOT NULL),
firsts AS (SELECT user_ip, min(day) AS first_day FROM days GROUP BY 1),
sizes AS (SELECT first_day, count(*) AS visitors FROM firsts GROUP BY 1)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, count(*) AS visitors_count,
       count(*) * 100.0 / max(visitors) AS returned_percentage
FROM days JOIN firsts USING (user_ip) JOIN sizes USING (first_day) GROUP BY 1, 2
"""


def run_linked_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IPs that share devices, in groups, with how many of each group are on the blocklist."""
    return visitors.linked_ips(tables.view_events(spark, tables_dir), tables.blocklist_log(spark, tables_dir))
