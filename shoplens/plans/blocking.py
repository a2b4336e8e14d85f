"""Blocklist jobs: detection, the keyed blocklist and traffic filtering.

The clock and the day are arguments. Defaults describe the reporting period
of the shop's stored traffic (March 2026), so the reports are reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions import utc_day
from shoplens.operators import abuse, blocklist as bl, reports
from shoplens.session import new_work_dir
from shoplens.sinks.days import read_days, replace_days, take_out
from shoplens.sinks.files import read_archive_day, read_blocklist, save_blocklist, stored
from shoplens.sources import tables
from shoplens.sources.schemas import VIEW_COLUMNS, VIEW_EVENT_SCHEMA

# Reporting clock for the blocklist reports: 2026-03-20T00:00:00Z.
REPORT_CLOCK_EPOCH = 1773964800
# The daily detection job's day and start time.
DETECTION_DAY = dt.date(2026, 3, 12)
DETECTION_CLOCK_EPOCH = 1773356400  # 2026-03-12T23:00:00Z
DETECTION_HOUR_UTC = 23
BACKFILL_FIRST_DAY = dt.date(2026, 3, 1)
BACKFILL_LAST_DAY = dt.date(2026, 3, 7)
REPLAY_FIRST_DAY = dt.date(2026, 3, 1)
REPLAY_LAST_DAY = dt.date(2026, 3, 28)


def _clock(epoch: int):
    return F.timestamp_seconds(F.lit(epoch))


def _epoch(day: dt.date, hour: int = 0) -> int:
    return int(dt.datetime(day.year, day.month, day.day, hour,
                           tzinfo=dt.timezone.utc).timestamp())


_IN_FORCE_SQL = """
blocked AS (
  SELECT DISTINCT user_ip FROM blocklist_log
  WHERE user_ip IS NOT NULL AND (listed_at IS NULL OR listed_at <= to_timestamp(1773964800))
    AND expires_on > 1773964800)
"""


def run_active_blocklist(spark: SparkSession, tables_dir: str,
                         now_epoch: int = REPORT_CLOCK_EPOCH) -> DataFrame:
    """Blocklist entries in force at the clock, with their latest expiry."""
    return bl.entries_in_force(tables.blocklist_log(spark, tables_dir), _clock(now_epoch))


ACTIVE_BLOCKLIST_SQL = """
SELECT user_ip, max(expires_on) AS expires_on FROM blocklist_log
WHERE user_ip IS NOT NULL AND (listed_at IS NULL OR listed_at <= to_timestamp(1773964800))
GROUP BY user_ip HAVING max(expires_on) > 1773964800
"""


def run_upsert_blocklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the appended blocklist rows into a keyed table, one row per IP.

    The merged table is written as a new snapshot version and read back from
    the newest complete version, as every reader of the table does.
    """
    table = new_work_dir(spark, "blocklist-table")
    save_blocklist(tables.blocklist_log(spark, tables_dir), table, "upsert")
    return read_blocklist(spark, table).select("user_ip", "expires_on")


UPSERT_BLOCKLIST_SQL = """
SELECT user_ip, max(expires_on) AS expires_on FROM blocklist_log
WHERE user_ip IS NOT NULL GROUP BY user_ip
"""


def _blocked_now(spark: SparkSession, tables_dir: str, now_epoch: int) -> DataFrame:
    return bl.blocked_ips_at(tables.blocklist_log(spark, tables_dir), _clock(now_epoch))


def run_blocked_ips_seen(spark: SparkSession, tables_dir: str,
                         now_epoch: int = REPORT_CLOCK_EPOCH) -> DataFrame:
    """Distinct view IPs that are on the blocklist in force."""
    views = tables.view_events(spark, tables_dir)
    return bl.blocked_ips_seen(views, _blocked_now(spark, tables_dir, now_epoch))


BLOCKED_IPS_SEEN_SQL = f"""
WITH {_IN_FORCE_SQL}
SELECT DISTINCT v.user_ip FROM view_events v JOIN blocked b ON v.user_ip = b.user_ip
"""


def run_tag_blocked_views(spark: SparkSession, tables_dir: str,
                          now_epoch: int = REPORT_CLOCK_EPOCH) -> DataFrame:
    """Every view with result Ok or Dropped by the blocklist in force."""
    views = tables.view_events(spark, tables_dir)
    tagged = bl.tag_blocked(views, _blocked_now(spark, tables_dir, now_epoch))
    result = F.when(F.col("blocked"), F.lit("Dropped")).otherwise(F.lit("Ok"))
    return tagged.select(*views.columns, result.alias("result"))


TAG_BLOCKED_VIEWS_SQL = f"""
WITH {_IN_FORCE_SQL}
SELECT v.*, CASE WHEN b.user_ip IS NULL THEN 'Ok' ELSE 'Dropped' END AS result
FROM view_events v LEFT JOIN blocked b ON v.user_ip = b.user_ip
"""


def run_drop_blocked_views(spark: SparkSession, tables_dir: str,
                           now_epoch: int = REPORT_CLOCK_EPOCH) -> DataFrame:
    """Views from IPs not on the blocklist in force."""
    views = tables.view_events(spark, tables_dir)
    return bl.drop_blocked(views, _blocked_now(spark, tables_dir, now_epoch))


DROP_BLOCKED_VIEWS_SQL = f"""
WITH {_IN_FORCE_SQL}
SELECT v.* FROM view_events v
WHERE v.user_ip IS NULL OR v.user_ip NOT IN (SELECT user_ip FROM blocked)
"""

# An event is blocked at its own time t (arrival, in epoch micros) when an
# entry of its IP was listed by t and expires after t.
_BLOCKED_AT_ARRIVAL_SQL = """
EXISTS (SELECT 1 FROM blocklist_log b
        WHERE b.user_ip = v.user_ip AND (b.listed_at IS NULL OR b.listed_at <= v.arrived_at)
          AND b.expires_on * 1000000 > epoch_us(v.arrived_at))
"""


def run_archived_device_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device share over the views that passed the blocklist at arrival."""
    views = tables.view_events(spark, tables_dir)
    kept = bl.drop_blocked_at(views, tables.blocklist_log(spark, tables_dir), "arrived_at")
    return reports.device_share(kept)


ARCHIVED_DEVICE_SHARE_SQL = f"""
WITH kept AS (SELECT * FROM view_events v WHERE NOT {_BLOCKED_AT_ARRIVAL_SQL})
SELECT device_type, count(*) * 100.0 / (SELECT count(*) FROM kept) AS distribution_percentage
FROM kept GROUP BY device_type
"""


def run_blocked_traffic_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, views the live blocklist dropped and their share."""
    views = tables.view_events(spark, tables_dir)
    tagged = bl.tag_blocked_at(views, tables.blocklist_log(spark, tables_dir), "arrived_at")
    return reports.blocked_traffic_by_day(tagged)


BLOCKED_TRAFFIC_BY_DAY_SQL = f"""
WITH t AS (
  SELECT DATE '1970-01-01' + CAST(epoch_us("timestamp") // 86400000000 AS INTEGER) AS day,
         user_ip, {_BLOCKED_AT_ARRIVAL_SQL} AS blocked
  FROM view_events v WHERE "timestamp" IS NOT NULL)
SELECT day, count(*) AS views_count, count(*) FILTER (WHERE blocked) AS blocked_views,
       count(*) FILTER (WHERE blocked) * 100.0 / count(*) AS blocked_percentage,
       count(DISTINCT user_ip) FILTER (WHERE blocked) AS blocked_ips
FROM t GROUP BY day
"""


def views_of_day(views: DataFrame, day: dt.date) -> DataFrame:
    """The five-column views whose timestamp falls on the UTC ``day``.

    Expressed as a range on ``timestamp`` so that the filter reaches the scan
    and skips files and row groups outside the day.
    """
    start = _epoch(day)
    in_day = ((F.col("timestamp") >= F.timestamp_seconds(F.lit(start)))
              & (F.col("timestamp") < F.timestamp_seconds(F.lit(start + 86400))))
    return views.where(in_day).select(*VIEW_COLUMNS)


def flag_day(day_views: DataFrame, now_epoch: int,
             min_rate: float = abuse.DEFAULT_MIN_RATE,
             ttl_seconds: int = abuse.DEFAULT_TTL_SECONDS) -> DataFrame:
    """IPs of one day's views whose rate reaches ``min_rate``, blocked from now until they expire."""
    flagged = abuse.suspicious_ips(day_views, min_rate)
    return abuse.with_expiry(flagged, _clock(now_epoch), ttl_seconds).select(
        "user_ip", "expires_on", _clock(now_epoch).alias("listed_at"))


def refresh_blocklist(views: DataFrame, target: str, day: dt.date, now_epoch: int,
                      mode: str = "append") -> DataFrame:
    """The daily job: flag one day's abusive IPs and save them to the blocklist.

    ``mode`` is ``append`` (JSON rows added to the blocklist folder) or
    ``upsert`` (a new version of the keyed blocklist, re-flagged IPs taking
    the new expiry). Returns the flagged rows.
    """
    if mode not in ("append", "upsert"):
        raise ValueError(f"unknown blocklist output mode: {mode!r}")
    flagged = flag_day(views_of_day(views, day), now_epoch)
    save_blocklist(flagged, target, mode)
    return flagged


def refresh_from_archive(spark: SparkSession, archive: str, target: str, day: dt.date,
                         now_epoch: int, mode: str = "append") -> DataFrame:
    """The daily job over the archive that the live filter fills.

    Only the day's folders are read, and of them what arrived before the run.
    """
    archived = read_archive_day(spark, archive, VIEW_EVENT_SCHEMA, day)
    return refresh_blocklist(archived.where(F.col("arrived_at") < _clock(now_epoch)), target, day,
                             now_epoch, mode)


def scrub_bot_views(spark: SparkSession, table: str, schema: T.StructType = VIEW_EVENT_SCHEMA,
                    min_rate: float = abuse.DEFAULT_MIN_RATE) -> None:
    """Take the views of IPs that broke the rate rule on a day out of that day of a table by day.

    Blocking an IP stops later views only; reports would go on counting those
    that led to the block. They are kept beside the table
    (``read_taken_out``). Only days that lose views are written anew.
    """
    activity = abuse.ip_activity_by_day(read_days(spark, table, schema), min_rate)
    bots = stored(activity.where("suspicious").select(F.col("day").alias("_day"), F.col("user_ip").alias("_ip")),
                  "bot-days")
    days = [row[0] for row in bots.select("_day").distinct().collect()]
    if not days:
        return
    views = read_days(spark, table, schema, days)
    day = utc_day("timestamp")
    of_bot = (day == F.col("_day")) & (F.col("user_ip") == F.col("_ip"))
    take_out(views.join(bots, of_bot, "left_anti"), views.join(bots, of_bot, "left_semi"), table, day, days)


def run_scrub_bot_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views left in a table by day after those of bots were taken out."""
    table = new_work_dir(spark, "scrubbed-views")
    replace_days(tables.view_events(spark, tables_dir), table, utc_day("timestamp"))
    scrub_bot_views(spark, table)
    return read_days(spark, table, VIEW_EVENT_SCHEMA)


SCRUB_BOT_VIEWS_SQL = """
WITH bots AS (
  SELECT epoch_us("timestamp") // 86400000000 AS d, user_ip FROM view_events
  WHERE user_ip IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY 1, 2
  HAVING count(*) >= 5 * (max(epoch_us("timestamp") // 1000000)
                          - min(epoch_us("timestamp") // 1000000) + 1))
SELECT v.* FROM view_events v
LEFT JOIN bots b ON v.user_ip = b.user_ip AND epoch_us(v."timestamp") // 86400000000 = b.d
WHERE b.user_ip IS NULL
"""


def run_refresh_blocklist(spark: SparkSession, tables_dir: str,
                          day: dt.date = DETECTION_DAY,
                          now_epoch: int = DETECTION_CLOCK_EPOCH,
                          mode: str = "append") -> DataFrame:
    """Run the daily detection for ``day`` into a fresh blocklist folder and
    return what it wrote."""
    target = new_work_dir(spark, "blocklist")
    refresh_blocklist(tables.view_events(spark, tables_dir), target, day, now_epoch, mode)
    return read_blocklist(spark, target).select("user_ip", "expires_on")


REFRESH_BLOCKLIST_SQL = """
SELECT user_ip, CAST(1773442800 AS BIGINT) AS expires_on FROM view_events
WHERE user_ip IS NOT NULL AND "timestamp" >= TIMESTAMPTZ '2026-03-12 00:00:00+00'
  AND "timestamp" < TIMESTAMPTZ '2026-03-13 00:00:00+00'
GROUP BY user_ip
HAVING count(*) >= 5 * (max(epoch_us("timestamp") // 1000000)
                        - min(epoch_us("timestamp") // 1000000) + 1)
"""


def backfill_blocklist(views: DataFrame, first_day: dt.date, last_day: dt.date,
                       run_hour: int = DETECTION_HOUR_UTC,
                       ttl_seconds: int = abuse.DEFAULT_TTL_SECONDS) -> DataFrame:
    """Rebuild a blocklist for a range of days from archived views in one pass.

    Every day of the range is checked at once (the day is a grouping key), and
    each IP flagged on some day expires ``ttl_seconds`` after the run of its
    last flagged day.
    """
    start, end = _epoch(first_day), _epoch(last_day) + 86400
    rows = views.where((F.col("timestamp") >= F.timestamp_seconds(F.lit(start)))
                       & (F.col("timestamp") < F.timestamp_seconds(F.lit(end))))
    daily = abuse.suspicious_ips(rows, by=[utc_day("timestamp").alias("day")])
    last_run = (F.unix_date(F.max("day")).cast("bigint") * F.lit(86400)
                + F.lit(run_hour * 3600))
    return daily.groupBy("user_ip").agg(
        F.count(F.lit(1)).cast("int").alias("flagged_days"),
        (last_run + F.lit(ttl_seconds)).alias("expires_on"))


def run_backfill_blocklist(spark: SparkSession, tables_dir: str,
                           first_day: dt.date = BACKFILL_FIRST_DAY,
                           last_day: dt.date = BACKFILL_LAST_DAY) -> DataFrame:
    """A week's blocklist rebuilt from the archived views."""
    return backfill_blocklist(tables.view_events(spark, tables_dir), first_day, last_day)


BACKFILL_BLOCKLIST_SQL = """
WITH daily AS (
  SELECT epoch_us("timestamp") // 86400000000 AS d, user_ip FROM view_events
  WHERE user_ip IS NOT NULL AND "timestamp" >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
    AND "timestamp" < TIMESTAMPTZ '2026-03-08 00:00:00+00'
  GROUP BY 1, 2
  HAVING count(*) >= 5 * (max(epoch_us("timestamp") // 1000000)
                          - min(epoch_us("timestamp") // 1000000) + 1))
SELECT user_ip, CAST(count(*) AS INTEGER) AS flagged_days,
       max(d) * 86400 + 23 * 3600 + 86400 AS expires_on
FROM daily GROUP BY user_ip
"""


def replay_cells(views: DataFrame, first_day: dt.date, last_day: dt.date,
                 run_hour: int = DETECTION_HOUR_UTC) -> DataFrame:
    """Views of the replayed days reduced to (day, IP, arrival period) cells.

    Runs happen daily at ``run_hour`` and a flag blocks whole days from its
    run on, so whether a view is blocked depends only on its IP and on which
    run-to-run period it arrived in: period p covers arrivals in
    [p run_hour, p + 1 run_hour). Each cell keeps the views, first and last
    second of its rows. Only arrivals before the day's own run are kept.
    """
    start, end = _epoch(first_day), _epoch(last_day) + 86400
    shift_us = run_hour * 3600 * 1_000_000
    period = F.floor((F.unix_micros("arrived_at") - F.lit(shift_us)) / F.lit(86400 * 1_000_000))
    rows = (views.where((F.col("timestamp") >= F.timestamp_seconds(F.lit(start)))
                        & (F.col("timestamp") < F.timestamp_seconds(F.lit(end)))
                        & F.col("user_ip").isNotNull() & F.col("arrived_at").isNotNull())
            .select(F.unix_date(utc_day("timestamp")).alias("day"), "user_ip",
                    period.cast("int").alias("period"), "timestamp"))
    seconds = F.unix_seconds("timestamp")
    return (rows.where(F.col("period") < F.col("day"))
            .groupBy("day", "user_ip", "period")
            .agg(F.count(F.lit(1)).alias("views_count"), F.min(seconds).alias("first_second"),
                 F.max(seconds).alias("last_second")))


def blocklist_feedback_replay(spark: SparkSession, views: DataFrame, first_day: dt.date,
                              last_day: dt.date, work_dir: str,
                              run_hour: int = DETECTION_HOUR_UTC,
                              ttl_seconds: int = abuse.DEFAULT_TTL_SECONDS,
                              min_rate: float = abuse.DEFAULT_MIN_RATE) -> DataFrame:
    """Replay the daily detection in order, feeding each day's flags back.

    Day d's run (at ``run_hour`` UTC) checks the views timestamped on d that
    arrived before the run and that the flags of earlier runs did not block
    at their arrival. Its flags block their IPs for arrivals in
    [run, run + ttl), a whole number of days.

    One pass reduces the views to (day, IP, arrival period) cells, written
    partitioned by day below ``work_dir``; that also cuts the lineage. Each
    day depends on all earlier ones, so the days then run in sequence, each
    reading only its own partition of cells and the flags written so far, and
    appending its flags. A lost executor recomputes from the stored cells and
    flags, never from the raw views.
    """
    if ttl_seconds % 86400:
        raise ValueError("the replay needs blocks of whole days")
    block_days = ttl_seconds // 86400
    root = work_dir.rstrip("/")
    replay_cells(views, first_day, last_day, run_hour).write.partitionBy("day") \
        .parquet(f"{root}/cells")
    cells = spark.read.parquet(f"{root}/cells")
    flags_path = f"{root}/flags"
    day = first_day
    written = False
    while day <= last_day:
        day_number = (day - dt.date(1970, 1, 1)).days
        rows = cells.where(F.col("day") == F.lit(day_number))
        if written:
            blocked = (spark.read.parquet(flags_path)
                       .select("user_ip", F.explode(F.sequence(
                           F.unix_date("day"), F.unix_date("day") + F.lit(block_days - 1)))
                           .alias("period")))
            rows = rows.join(blocked, ["user_ip", "period"], "left_anti")
        per_ip = (rows.groupBy("user_ip")
                  .agg(F.sum("views_count").alias("views_count"),
                       F.min("first_second").alias("first_second"),
                       F.max("last_second").alias("last_second")))
        run_epoch = _epoch(day, run_hour)
        flags = per_ip.where(abuse.rate_reaches(min_rate)).select(
            F.lit(day).alias("day"), "user_ip",
            F.lit(run_epoch + ttl_seconds).cast("bigint").alias("expires_on"))
        flags.write.mode("append").parquet(flags_path)
        written = True
        day += dt.timedelta(days=1)
    return spark.read.parquet(flags_path)


def run_blocklist_feedback_replay(spark: SparkSession, tables_dir: str,
                                  first_day: dt.date = REPLAY_FIRST_DAY,
                                  last_day: dt.date = REPLAY_LAST_DAY) -> DataFrame:
    """Day-by-day detection where blocked views never extend their own block."""
    return blocklist_feedback_replay(spark, tables.view_events(spark, tables_dir),
                                     first_day, last_day,
                                     new_work_dir(spark, "feedback-replay"))


def run_blocklist_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views each blocklist entry dropped while in force (by arrival time).

    Entries with 0 are worth a look: an IP with a stray space or line break,
    or one that never sent traffic, blocks nothing.
    """
    return bl.entry_hits(tables.view_events(spark, tables_dir),
                         tables.blocklist_log(spark, tables_dir))


BLOCKLIST_HIT_RATE_SQL = """
WITH entries AS (
  SELECT DISTINCT user_ip, listed_at, expires_on FROM blocklist_log WHERE user_ip IS NOT NULL)
SELECT e.user_ip, e.listed_at, e.expires_on,
       (SELECT count(*) FROM view_events v
        WHERE v.user_ip = e.user_ip
          AND (e.listed_at IS NULL OR e.listed_at <= v.arrived_at)
          AND epoch_us(v.arrived_at) < e.expires_on * 1000000) AS blocked_views
FROM entries e
"""


def run_device_share_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily device mix of the views that passed the blocklist at arrival."""
    views = tables.view_events(spark, tables_dir)
    kept = bl.drop_blocked_at(views, tables.blocklist_log(spark, tables_dir), "arrived_at")
    return reports.device_share_by_day(kept)


DEVICE_SHARE_BY_DAY_SQL = f"""
WITH kept AS (
  SELECT DATE '1970-01-01' + CAST(epoch_us("timestamp") // 86400000000 AS INTEGER) AS day,
         device_type
  FROM view_events v WHERE "timestamp" IS NOT NULL AND NOT {_BLOCKED_AT_ARRIVAL_SQL})
SELECT day, device_type,
       count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY day) AS distribution_percentage
FROM kept GROUP BY day, device_type
"""
